import random
import re

import pytest
from pyspark.sql import functions as F

from shelfmark.llm.decontamination import (
    compute_benchmark_overlap,
    drop_contaminated,
    winnow,
)
from shelfmark.operators import joins
from tests.llm.corpora import EDGE_CASE_ROWS, documents, sorted_rows, make_prose


def reference_words(text: str | None) -> list[str]:
    return re.findall(
        r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", (text or "").encode().lower().decode()
    )


def brute_force_overlap(text: str | None, items: list[tuple]) -> tuple:
    """Compute ``n_words``, ``n_hit``, ``spans`` and ``item_ids`` by checking every position."""
    ngram_index: dict[tuple, set] = {}
    for item_id, item_text in items:
        words = reference_words(item_text)
        for start in range(max(len(words) - 9, bool(words))):
            ngram_index.setdefault(tuple(words[start : start + 10]), set()).add(item_id)
    words = reference_words(text)
    hits = set()
    matched_ids = set()
    for length in set(map(len, ngram_index)):
        for start in range(len(words) - length + 1):
            if item_ids := ngram_index.get(tuple(words[start : start + length])):
                hits.update(range(start, start + length))
                matched_ids |= item_ids
    starts = sorted(i for i in hits if i - 1 not in hits)
    ends = sorted(i + 1 for i in hits if i + 1 not in hits)
    return len(words), len(hits), list(zip(starts, ends)), sorted(matched_ids - {None})


def make_repetitive_text(seed: int, n_words: int) -> str:
    """Generate text from a two-word vocabulary to force frequent hash ties and overlapping n-grams."""
    return " ".join(random.Random(seed).choices(["x", "y"], [4, 1], k=n_words))


QUESTION = make_prose(500, 40).split()
ITEMS = [
    (1, " ".join(QUESTION)),
    (1, " ".join(QUESTION)),
    (2, " ".join(QUESTION[15:30]) + " and then something else"),
    (3, "Éclair of 42"),
    (4, None),
    (5, "?!"),
    (6, " ".join(QUESTION[31:40])),
    (7, "y y x y y x"),
    (None, "zebra"),
    *((10 + seed, make_repetitive_text(seed, 14)) for seed in range(6)),
]
ROWS = [
    *(
        (i, " ".join([make_prose(i, i), *QUESTION[i : i + 10], make_prose(9, i % 3)]))
        for i in range(31)
    ),
    (40, " ".join(QUESTION[:9])),
    (41, "_".join(QUESTION).upper()),
    (42, "an Éclair-OF-42, a ZEBRA"),
    (43, "an éclair of 42"),
    (44, make_prose(44, 100_000, "cc") + " " + " ".join(QUESTION[-12:])),
    *((100 + seed, make_repetitive_text(100 + seed, 5 * seed)) for seed in range(30)),
    (9006, " ".join(QUESTION[3:13])),
    (None, " ".join(QUESTION[5:20])),
    *EDGE_CASE_ROWS,
]


def make_benchmark(spark, items):
    return documents(spark, items).withColumnRenamed("doc_id", "item_id")


@pytest.mark.parametrize(
    ("items", "gram_words", "broadcast_bytes"),
    [
        (ITEMS, 5, joins.BROADCAST_BYTES),
        ([item for item in ITEMS if item[0] not in (3, None)], 2, 0),
    ],
)
def test_overlap_matches_brute_force(
    spark, monkeypatch, items, gram_words, broadcast_bytes
):
    monkeypatch.setattr(joins, "BROADCAST_BYTES", broadcast_bytes)
    result_df = compute_benchmark_overlap(
        documents(spark, ROWS), make_benchmark(spark, items), gram_words=gram_words
    )
    assert sorted_rows(result_df) == sorted_rows(
        [(doc_id, *brute_force_overlap(text, items)) for doc_id, text in ROWS]
    )


def test_only_contaminated_rows_are_dropped(spark):
    clean_df = drop_contaminated(
        documents(spark, ROWS), make_benchmark(spark, ITEMS)
    ).select("doc_id", "text", "key")
    assert sorted_rows(clean_df) == sorted_rows(
        [(*row, "clash") for row in ROWS if not brute_force_overlap(row[1], ITEMS)[1]]
    )


def test_winnowing_keeps_two_of_seven_positions(spark):
    words_df = documents(spark, [(1, make_prose(1, 7000))]).select(
        F.split("text", r"\s").alias("words")
    )
    assert winnow(words_df, length=10, gram_words=5).count() == pytest.approx(
        2000, rel=0.05
    )


def test_empty_tables(spark):
    assert (
        compute_benchmark_overlap(
            documents(spark, []), make_benchmark(spark, ITEMS[:1])
        ).collect()
        == []
    )
    assert sorted_rows(
        compute_benchmark_overlap(
            documents(spark, [(1, "a b")]), make_benchmark(spark, [])
        )
    ) == [(1, 2, 0, [], [])]
