import random

import numpy as np
import pytest

from shelfmark.llm.language_id import (
    BLOCK_BYTES,
    count_phrases,
    identify_languages,
    build_reference_texts,
    build_transition_table,
)
from tests.llm.corpora import (
    EDGE_CASE_ROWS,
    SYLLABLES,
    documents,
    sorted_rows,
    make_prose,
)

TRAINING_ROWS = [
    (seed, make_prose(seed, 150, lang), lang)
    for seed, lang in enumerate(list(SYLLABLES) * 8)
]


@pytest.fixture(scope="module")
def references(spark):
    edge_cases = [
        (100, None, "aa"),
        (101, "12 34", "digits"),
        (102, make_prose(1, 50, "cc"), None),
        TRAINING_ROWS[0],
    ]
    return build_reference_texts(documents(spark, TRAINING_ROWS + edge_cases, "lang"))


def count_greedy_phrases(text: bytes, reference: bytes) -> int:
    phrase_count = start = 0
    while start < len(text):
        end = start + 1
        while end < len(text) and text[start : end + 1] in reference:
            end += 1
        phrase_count, start = phrase_count + 1, end
    return phrase_count


@pytest.mark.parametrize("seed", range(10))
def test_automaton_phrase_counts_match_greedy_substring_search(seed):
    rng = random.Random(seed)
    reference = bytes(rng.choices(b"abc", k=rng.choice([1, 20, 400])))
    texts = [
        bytes(rng.choices(b"aabbccx", k=length))
        for length in (0, 1, 7, BLOCK_BYTES, 0, BLOCK_BYTES + 1, 900)
    ] + [reference]
    lengths = np.array([len(text) for text in texts])
    phrase_counts = count_phrases(
        np.frombuffer(b"".join(texts), np.uint8),
        lengths,
        [build_transition_table(reference)],
    )
    assert phrase_counts[:, 0].tolist() == [
        count_greedy_phrases(text, reference) for text in texts
    ]


@pytest.mark.parametrize(("longest", "phrases"), [(7, 1000), (1000, 7), (7000, 1)])
def test_phrases_span_block_boundaries_when_parses_never_synchronize(longest, phrases):
    text = np.frombuffer(b"a" * 7000, np.uint8)
    assert count_phrases(
        text, np.array([len(text)]), [build_transition_table(b"a" * longest)]
    ).tolist() == [[phrases]]


def test_identifies_language_of_held_out_texts(spark, references):
    assert sorted(references) == sorted(SYLLABLES)
    held_out_rows = [
        (seed, make_prose(1000 + seed, 3 + seed, lang).upper(), lang)
        for seed, lang in enumerate(list(SYLLABLES) * 9)
    ]
    predictions = identify_languages(
        documents(spark, held_out_rows, "lang"), references
    ).collect()
    assert [row.lang_pred for row in predictions] == [row.lang for row in predictions]
    assert all(0.5 < row.score <= 1 for row in predictions)


def test_classifies_long_document_by_full_text_not_prefix(spark, references):
    text = make_prose(1, 20_000, "aa") + make_prose(2, 1000, "cc") * 400
    assert (
        identify_languages(documents(spark, [(1, text)]), references).first().lang_pred
        == "cc"
    )


def test_texts_without_letters_are_undetermined(spark, references):
    predictions = identify_languages(
        documents(spark, [*EDGE_CASE_ROWS, (9010, "12 + 3 ́")]), references
    ).collect()
    assert len(predictions) == len(EDGE_CASE_ROWS) + 1
    assert {
        row.doc_id for row in predictions if (row.lang_pred, row.score) == ("und", 0)
    } == {9001, 9002, 9003, 9010}


def test_breaks_ties_alphabetically(spark):
    result_df = identify_languages(
        documents(spark, [(1, "abc")]), {"y": b" abc ", "x": b" abc "}
    )
    assert sorted_rows(result_df.select("lang_pred", "score")) == [("x", 0.5)]


def test_references_are_bounded_and_do_not_depend_on_row_order(spark):
    forward, backward = (
        build_reference_texts(
            documents(spark, rows, "lang"), sample_rows=6, model_bytes=6000
        )
        for rows in (TRAINING_ROWS, TRAINING_ROWS[::-1])
    )
    assert forward == backward
    assert [len(reference) for reference in forward.values()] == [1500] * 4


def test_empty_tables(spark, references):
    assert build_reference_texts(documents(spark, [], "lang")) == {}
    assert identify_languages(documents(spark, []), references).collect() == []
    assert (
        identify_languages(documents(spark, [(1, "word")]), {}).first().lang_pred
        == "und"
    )
