import json
import random

import pyarrow as pa
import pytest
from tokenizers import Tokenizer

from shelfmark.llm.bpe import BytePairCodec, decode, encode, encode_and_decode
from shelfmark.llm.chunks import resolve_tokenizer_path
from tests.llm.corpora import (
    EDGE_CASE_ROWS,
    SYLLABLES,
    documents,
    sorted_rows,
    make_prose,
)

TEXT_FRAGMENTS = [
    *(
        " ",
        " ",
        "  ",
        "\n",
        "\t",
        "\r\n",
        " ",
        "\u0085",
        " ",
        "　",
        "​",
        "\x1c",
        "\x00",
    ),
    *(
        "a",
        "The",
        "aaaa",
        "'s",
        "'LL",
        "'",
        "!!",
        "<",
        "42",
        "½",
        "Σ",
        "ΑΣ",
        "İ",
        "ẞ",
        "ǅ",
        "e",
        "́",
        "Å",
    ),
    *(
        "하",
        "日本語",
        "😀",
        "�",
        "</w>",
        "<|endoftext|>",
        "<|startoftext|>",
        "<|ENDOFTEXT|>",
    ),
]


@pytest.fixture(scope="module", params=["word_bpe_49k.json", "byte_bpe_50k.json"])
def pair(request) -> tuple[BytePairCodec, Tokenizer]:
    path = resolve_tokenizer_path(request.param)
    return BytePairCodec.load(path), Tokenizer.from_file(str(path))


def reference_round_trip(
    tokenizer: Tokenizer, text: str | None
) -> tuple[list[int], str]:
    ids = tokenizer.encode(text or "", add_special_tokens=False).ids
    return ids, tokenizer.decode(ids, skip_special_tokens=False)


def test_random_text_round_trip_matches_tokenizers_library(pair):
    codec, tokenizer = pair
    rng = random.Random(0)
    texts = [
        "".join(rng.choices(TEXT_FRAGMENTS, k=rng.randint(0, 15))) for _ in range(3000)
    ]
    (ids,) = codec.encode(pa.array(texts))
    assert list(zip(ids.to_pylist(), codec.decode(ids).to_pylist())) == [
        reference_round_trip(tokenizer, text) for text in texts
    ]


def test_encoding_matches_tokenizers_library_across_unicode_versions(pair):
    codec, tokenizer = pair
    texts = [
        f"a{chr(code_point)}\u0323b {chr(code_point)}1"
        for code_point in [*range(0x2C00), *range(0x10000, 0x20000, 13)]
    ]
    (ids,) = codec.encode(pa.array(texts))
    assert ids.to_pylist() == [
        tokenizer.encode(text, add_special_tokens=False).ids for text in texts
    ]


def test_handles_edge_case_rows_and_long_documents(spark, pair):
    codec, tokenizer = pair
    rows = [
        (seed, make_prose(seed, 300, lang)) for seed, lang in enumerate(SYLLABLES)
    ] + EDGE_CASE_ROWS
    rows += [
        (10, make_prose(10, 2000) * 90),
        (11, "ab" * 50_000 + "a" * 50_001),
        (12, "after the long ones"),
    ]
    result_df = encode_and_decode(documents(spark, rows), codec).select(
        "doc_id", "ids", "decoded"
    )
    assert sorted_rows(result_df) == sorted_rows(
        [(doc_id, *reference_round_trip(tokenizer, text)) for doc_id, text in rows]
    )


def test_byte_level_round_trip_is_lossless(spark):
    codec = BytePairCodec.load(resolve_tokenizer_path("byte_bpe_50k.json"))
    result_df = documents(spark, EDGE_CASE_ROWS).select(
        "doc_id", decode(encode("text", codec), codec)
    )
    assert sorted_rows(result_df) == sorted_rows(
        [(doc_id, text or "") for doc_id, text in EDGE_CASE_ROWS]
    )


def test_decoding_skips_nulls_and_unknown_ids(pair):
    codec, tokenizer = pair
    ids = pa.array(
        [[7], None, [], [500, None, -3, 10**6, 160, 501]], pa.list_(pa.int32())
    )[1:]
    assert codec.decode(ids).to_pylist() == ["", "", tokenizer.decode([500, 160, 501])]


def test_invalid_utf8_is_encoded_as_replacement_characters(spark, pair):
    codec, tokenizer = pair
    invalid_df = spark.sql("SELECT string(X'61FF62') AS text")
    assert (
        invalid_df.select(encode("text", codec)).first()[0]
        == reference_round_trip(tokenizer, "a�b")[0]
    )


def test_rejects_unsupported_tokenizer_config():
    config = json.loads(
        resolve_tokenizer_path("word_bpe_49k.json").read_text(encoding="utf-8")
    )
    with pytest.raises(ValueError, match="not supported"):
        BytePairCodec(config | {"normalizer": {"type": "StripAccents"}})


def test_null_text_and_empty_table_produce_no_tokens(spark, pair):
    assert sorted_rows(
        encode_and_decode(documents(spark, [(1, None)]), pair[0]).select(
            "ids", "decoded"
        )
    ) == [([], "")]
    assert encode_and_decode(documents(spark, []), pair[0]).collect() == []
