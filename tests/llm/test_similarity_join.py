import random
from itertools import combinations

import numpy as np
import pyarrow as pa
import pytest

from shelfmark.llm.lsh_forest import MINHASH_DTYPE, LSHForest, SortedTries
from shelfmark.llm.similarity_join import SimilarityJoin
from tests.llm.corpora import EDGE_CASE_ROWS, documents, sorted_rows, make_prose


def shingles(text: str | None) -> frozenset:
    words = (text or "").lower().encode().split()
    return frozenset(
        tuple(words[start : start + 5])
        for start in range(max(len(words) - 4, bool(words)))
    )


def jaccard(left: frozenset, right: frozenset) -> float:
    n_common = len(left & right)
    return n_common and n_common / (len(left) + len(right) - n_common)


def apply_random_edits(text: str, seed: int, n_edits: int) -> str:
    words = text.split()
    for index in random.Random(seed).sample(range(len(words)), n_edits):
        words[index] = f"edit{seed}"
    return " ".join(words)


def make_numbered_words(start: int, end: int) -> str:
    return " ".join(f"w{i}" for i in range(start, end))


ROWS = [
    *((seed, make_prose(seed, 60)) for seed in range(20)),
    *(
        (100 + seed, apply_random_edits(make_prose(100, 120), seed, seed % 4))
        for seed in range(90)
    ),
    *((200 + i, make_prose(3, 60).upper()) for i in range(60)),
    # A transitive chain whose endpoints share no shingles, then pairs exactly at and just below the Jaccard threshold.
    *(
        (330 - step, make_numbered_words(10 * step, 10 * step + 104))
        for step in range(15)
    ),
    (400, make_numbered_words(1000, 1104)),
    (401, make_numbered_words(1000, 1084)),
    (402, make_numbered_words(2000, 2104)),
    (403, make_numbered_words(2000, 2083)),
    (500, "two words"),
    (501, "Two\nwords "),
    (502, "two words more"),
    (600, make_numbered_words(10_000, 210_000)),
    (601, make_numbered_words(25_000, 215_000)),
    (None, make_prose(4, 60)),
    *EDGE_CASE_ROWS,
]
SHINGLE_SETS = [
    shingles(text) if doc_id is not None else frozenset() for doc_id, text in ROWS
]
SIMILAR_PAIRS = [
    (a, b)
    for a, b in combinations(range(len(ROWS)), 2)
    if jaccard(SHINGLE_SETS[a], SHINGLE_SETS[b]) >= 0.8
]


@pytest.fixture(scope="module")
def join(spark):
    """Build a join with blocks small enough that the large near-duplicate cluster spans many tiles."""
    return SimilarityJoin(documents(spark, ROWS), block_weight=4000)


@pytest.fixture(scope="module")
def class_ids():
    classes = {doc_id: doc_id for doc_id, _ in ROWS}
    for pair in SIMILAR_PAIRS:
        min_id, max_id = sorted(classes[ROWS[index][0]] for index in pair)
        classes = {
            doc_id: min_id if class_id == max_id else class_id
            for doc_id, class_id in classes.items()
        }
    return classes


def test_classes_and_link_counts_match_brute_force(join, class_ids):
    link_counts = [
        sum(index in pair for pair in SIMILAR_PAIRS) for index in range(len(ROWS))
    ]
    expected = [
        (doc_id, class_ids[doc_id], count)
        for (doc_id, _), count in zip(ROWS, link_counts)
    ]
    assert sorted_rows(join.classes()) == sorted_rows(expected)
    assert [class_ids[doc_id] for doc_id in (330, 401, 403, 501, 502, 601)] == [
        316,
        400,
        403,
        500,
        502,
        600,
    ]


def test_representative_pairs_and_membership_cover_all_links(join):
    representatives = {}
    for (doc_id, _), shingle_set in zip(ROWS, SHINGLE_SETS):
        if shingle_set:
            representatives[shingle_set] = min(
                doc_id, representatives.get(shingle_set, doc_id)
            )
    members = [
        (doc_id, representatives.get(shingle_set, doc_id))
        for (doc_id, _), shingle_set in zip(ROWS, SHINGLE_SETS)
    ]
    assert sorted_rows(join.membership()) == sorted_rows(members)
    pairs = [
        (*sorted([representatives[a], representatives[b]]), jaccard(a, b))
        for a, b in combinations(representatives, 2)
    ]
    assert sorted_rows(join.pairs()) == sorted_rows(
        [pair for pair in pairs if pair[2] >= 0.8]
    )


def test_keeps_one_document_per_class_and_preserves_columns(join, class_ids):
    expected = [
        (doc_id, text, "clash")
        for doc_id, text in set(ROWS)
        if class_ids[doc_id] == doc_id
    ]
    assert sorted_rows(
        join.distinct_documents().select("doc_id", "text", "key")
    ) == sorted_rows(expected)


def test_duplicate_ids_do_not_merge_dissimilar_texts_or_prevent_deduplication(spark):
    text_a, text_b, text_c = (make_prose(seed, 200) for seed in (701, 702, 703))
    rows = [
        (1, text_a),
        (5, f"{text_a} more"),
        (5, text_b),
        (7, text_b),
        (8, text_c),
        (8, text_c),
        (8, f"{text_c} more"),
    ]
    join = SimilarityJoin(
        documents(spark, rows).selectExpr("int(doc_id) AS doc_id", "text")
    )
    assert sorted_rows(join.classes()) == [
        (1, 1, 1),
        (5, 1, 1),
        (5, 5, 1),
        (7, 5, 1),
        (8, 8, 2),
        (8, 8, 2),
        (8, 8, 2),
    ]
    deduplicated = [
        (doc_id, text.removesuffix(" more"))
        for doc_id, text in sorted_rows(join.distinct_documents())
    ]
    assert deduplicated == [(1, text_a), (5, text_b), (8, text_c)]


def test_empty_input_returns_no_classes(spark):
    assert SimilarityJoin(documents(spark, [])).classes().collect() == []


def test_routing_prefix_shortens_to_meet_target_recall():
    assert [
        LSHForest(recall=recall).routing_prefix
        for recall in (0.99, 0.999, 0.99999, 1 - 1e-9)
    ] == [8, 7, 5, 3]
    with pytest.raises(ValueError, match="cannot reach"):
        LSHForest(trees=2)


def test_minhash_collision_rate_matches_recall_bound_assumption():
    forest = LSHForest()
    texts = [
        make_numbered_words(start, start + length)
        for start in range(0, 100_000, 200)
        for length in (104, 84)
    ]
    signatures = b"".join(forest.sign(pa.array(texts)).field("labels").to_pylist())
    left, right = (
        np.frombuffer(signatures, MINHASH_DTYPE)
        .reshape(-1, 2, forest.trees, forest.depth)
        .swapaxes(0, 1)
    )
    collisions = (left == right)[:, :, : forest.routing_prefix].all(axis=2)
    assert collisions.mean() == pytest.approx(0.8**forest.routing_prefix, abs=0.02)
    assert collisions.any(axis=1).all()


def test_sorted_tries_group_signatures_by_common_prefix():
    signatures = (
        np.random.default_rng(0).integers(0, 3, (40, 2, 4)).astype(MINHASH_DTYPE)
    )
    for prefix_len in range(5):
        expected = (
            (signatures[:, None, :, :prefix_len] == signatures[None, :, :, :prefix_len])
            .all(axis=3)
            .any(axis=2)
        )
        assert (SortedTries(signatures).sharing(prefix_len) == expected).all()
