import random
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.errors import AnalysisException, PythonException

from shelfmark.llm import training_order
from shelfmark.llm.chunks import resolve_tokenizer_path
from shelfmark.llm.feistel import FeistelPermutation
from shelfmark.llm.training_order import (
    RECORD_END,
    RankTokenizer,
    read_layout,
    read_training_shards,
    write_training_shards,
)
from shelfmark.operators import joins
from tests.llm.corpora import EDGE_CASE_ROWS, documents, sorted_rows, make_prose
from tests.llm.test_bpe import TEXT_FRAGMENTS

ROWS = [
    *((seed, make_prose(seed, 7 * seed, "bb")) for seed in range(30)),
    (50, make_prose(50, 20_000, "dd")),
    (51, "a  b   c <|endoftext|>  é\n\n d 's  "),
    *EDGE_CASE_ROWS,
]
SHARD_OPTIONS = {"sequence_length": 100, "sequences_per_shard": 256}


@pytest.fixture(scope="module")
def tokenizer():
    return RankTokenizer(resolve_tokenizer_path("byte_bpe_multi_50k.tiktoken"))


@pytest.fixture(scope="module")
def target(spark, tokenizer, tmp_path_factory) -> str:
    output_dir = str(tmp_path_factory.mktemp("shards"))
    write_training_shards(
        documents(spark, ROWS), tokenizer, output_dir, **SHARD_OPTIONS
    )
    return output_dir


def read_shard_bytes(output_dir: str) -> list[bytes]:
    shard_dirs = sorted(
        Path(output_dir).glob("shards/shard=*"),
        key=lambda path: int(path.name.partition("=")[2]),
    )
    return [
        file.read_bytes()
        for shard_dir in shard_dirs
        for file in shard_dir.glob("part-*")
    ]


@pytest.mark.parametrize("size", [0, 1, 2, 3, 4, 5, 17, 1000, 4097])
def test_permutation_is_bijective_and_round_trips(size):
    permutation = FeistelPermutation(size, "key")
    indices = np.arange(size)
    assert sorted(permutation.forward(indices)) == list(indices)
    assert list(permutation.backward(permutation.forward(indices))) == list(indices)


@pytest.mark.parametrize("gap", [" ", "\n", "\r\n", "\t\u00a0\u2003\x85 ", "\x1c"])
def test_long_whitespace_runs_encode_same_as_unsplit_text(tokenizer, gap):
    lengths = range(
        training_order.LONG_WHITESPACE_CHARS - 2,
        training_order.LONG_WHITESPACE_CHARS + 3,
    )
    texts = [
        (gap * n).join([affix, word, affix])
        for n in lengths
        for affix in ("", "a")
        for word in ("b", "'s", "?")
    ]
    (token_ids,) = tokenizer.encode(pa.array(texts))
    assert token_ids.to_pylist() == [
        tokenizer.encoding.encode_ordinary(text) for text in texts
    ]


@pytest.mark.parametrize("gap", [" ", "\n"])
def test_whitespace_run_over_a_million_characters_round_trips(tokenizer, gap):
    text = f"before{gap * 1_100_000}after"
    (token_ids,) = tokenizer.encode(pa.array([text]))
    assert tokenizer.encoding.decode(token_ids[0].as_py()) == text


def test_permutation_decorrelates_adjacent_indices_and_depends_on_key():
    indices = np.arange(10_000)
    epoch_0, epoch_1 = (
        FeistelPermutation(10**12, key).forward(indices)
        for key in ("epoch-0", "epoch-1")
    )
    assert (
        np.abs(
            np.corrcoef([indices, epoch_0, epoch_1, np.roll(epoch_0, 1)]) - np.eye(4)
        ).max()
        < 0.04
    )


def test_batch_encoding_matches_per_text_encoding(tokenizer):
    rng = random.Random(0)
    random_texts = [
        "".join(rng.choices(TEXT_FRAGMENTS, k=rng.randint(0, 15))) for _ in range(3000)
    ]
    for texts in (random_texts, [""], ["1,2"], [" only spaced words"]):
        (token_ids,) = tokenizer.encode(pa.array(texts))
        assert token_ids.to_pylist() == list(
            map(tokenizer.encoding.encode_ordinary, texts)
        )


def test_shards_contain_every_document_once_in_slot_order(spark, tokenizer, target):
    layout = read_layout(spark, target)
    shards = read_shard_bytes(target)
    assert len(shards) > 2 and {len(shard) for shard in shards[:-1]} == {
        256 * layout.record.itemsize
    }
    records = np.frombuffer(b"".join(shards), layout.record)
    assert set(records["end"]) == {RECORD_END.encode()}
    assert list(layout.permutation.forward(records["sequence"])) == list(
        range(layout.n_sequences)
    )
    assert records["n_tokens"].sum() == layout.n_tokens

    stream = records["tokens"][np.argsort(records["sequence"])].ravel().tolist()
    assert set(stream[layout.n_tokens - 1 :]) == {tokenizer.end_of_text}
    doc_offsets = (
        spark.read.parquet(f"{target}/documents").orderBy("doc_id", "start").collect()
    )
    assert [row.start for row in doc_offsets[1:]] == [
        row.start + row.n_tokens for row in doc_offsets[:-1]
    ]
    actual = [
        (doc_id, stream[start : start + n_tokens])
        for doc_id, start, n_tokens in doc_offsets
    ]
    encode = tokenizer.encoding.encode_ordinary
    eot_id = tokenizer.end_of_text
    assert sorted_rows(actual) == sorted_rows(
        [(doc_id, [*encode(text or ""), eot_id]) for doc_id, text in set(ROWS)]
    )


def test_reading_resumes_at_any_slot(spark, target):
    layout = read_layout(spark, target)
    shards = read_shard_bytes(target)
    remaining_rows = (
        read_training_shards(spark, target, first_slot=300).orderBy("slot").collect()
    )
    assert [row.slot for row in remaining_rows] == list(range(300, layout.n_sequences))
    for row in remaining_rows:
        assert layout.locate(row.slot) == (row.shard, row.byte_offset)
        sequence, n_tokens, tokens, _ = np.frombuffer(
            shards[row.shard], layout.record, 1, row.byte_offset
        )[0]
        assert (row.sequence, row.n_tokens, row.tokens) == (
            sequence,
            n_tokens,
            tokens.tobytes(),
        )


def test_shard_bytes_are_independent_of_row_order_and_join_strategy(
    spark, tokenizer, target, tmp_path, monkeypatch
):
    monkeypatch.setattr(joins, "BROADCAST_BYTES", 0)
    write_training_shards(
        documents(spark, ROWS[::-1]).repartition(5),
        tokenizer,
        str(tmp_path),
        **SHARD_OPTIONS,
    )
    assert read_shard_bytes(str(tmp_path)) == read_shard_bytes(target)


def test_empty_input_writes_no_shards_and_completed_output_is_not_overwritten(
    spark, tokenizer, tmp_path
):
    assert (
        write_training_shards(
            documents(spark, []), tokenizer, str(tmp_path)
        ).n_sequences
        == 0
    )
    assert read_training_shards(spark, str(tmp_path)).collect() == []
    with pytest.raises(AnalysisException, match="already exists"):
        write_training_shards(documents(spark, []), tokenizer, str(tmp_path))


@pytest.fixture(scope="module")
def stored(spark, tmp_path_factory):
    """Return reversed ROWS from two Parquet files with small row groups and a column shadowing Spark's `_metadata`."""
    input_dir = tmp_path_factory.mktemp("stored")
    table = (
        documents(spark, ROWS[::-1])
        .selectExpr("*", "1 AS _metadata", "2 AS split")
        .toArrow()
    )
    pq.write_table(table[:15], input_dir / "a.parquet", row_group_size=2)
    pq.write_table(table[15:], input_dir / "b.parquet", row_group_size=2)
    return spark.read.parquet(str(input_dir))


@pytest.mark.parametrize(
    ("split_bytes", "most_splits"), [("128m", 100), ("24k", 100), ("24k", 0)]
)
def test_stored_order_matches_file_order_regardless_of_input_splits(
    spark, tokenizer, stored, tmp_path, monkeypatch, split_bytes, most_splits
):
    monkeypatch.setattr(training_order, "MOST_SPLITS", most_splits)
    if most_splits:
        monkeypatch.setattr(
            training_order,
            "lookup_table",
            lambda *_: pytest.fail("texts were joined one by one"),
        )
    settings = {
        "spark.sql.files.maxPartitionBytes": split_bytes,
        "spark.sql.execution.arrow.maxRecordsPerBatch": 4,
    }
    for setting, value in settings.items():
        spark.conf.set(setting, value)
    try:
        docs = stored.where("NOT doc_id <=> 20")
        layout = write_training_shards(
            docs, tokenizer, str(tmp_path), order="stored", **SHARD_OPTIONS
        )
    finally:
        for setting in settings:
            spark.conf.unset(setting)
    records = np.frombuffer(b"".join(read_shard_bytes(str(tmp_path))), layout.record)
    stream = (
        records["tokens"][np.argsort(records["sequence"])]
        .ravel()[: layout.n_tokens]
        .tolist()
    )
    encode = tokenizer.encoding.encode_ordinary
    eot_id = tokenizer.end_of_text
    assert stream == [
        token
        for doc_id, text in ROWS[::-1]
        if doc_id != 20
        for token in [*encode(text or ""), eot_id]
    ]
    assert spark.conf.get("spark.sql.files.minPartitionNum", None) is None


def test_stored_order_accepts_empty_scan_and_rejects_shuffled_input(
    tokenizer, stored, tmp_path
):
    empty_df = stored.where("doc_id = 12345")
    assert (
        write_training_shards(
            empty_df, tokenizer, f"{tmp_path}/empty", order="stored"
        ).n_sequences
        == 0
    )
    with pytest.raises(PythonException, match="as they are read"):
        write_training_shards(
            stored.repartition(2), tokenizer, f"{tmp_path}/shuffled", order="stored"
        )
