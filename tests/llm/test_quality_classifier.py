import numpy as np
import pyarrow as pa
import pytest

from shelfmark.llm.corpus import sample_labelled_docs
from shelfmark.llm.quality_classifier import (
    fit_quality_model,
    fit_svm,
    log_count_ratios,
    extract_ngram_features,
    score_quality,
)
from tests.llm.corpora import (
    EDGE_CASE_ROWS,
    documents,
    sorted_rows,
    make_low_quality_text,
    make_labels,
    make_prose,
)


def make_examples(doc_ids: range) -> list[tuple]:
    return [
        (
            i,
            (
                make_prose(i, 20 + i % 90)
                if i % 4
                else make_low_quality_text(i, 20 + i % 90)
            ),
        )
        for i in doc_ids
    ]


TRAINING_ROWS = make_examples(range(200))
LABELS = [(doc_id, int(doc_id % 4 > 0)) for doc_id, _ in TRAINING_ROWS]
EDGE_CASE_LABELS = [
    (9001, 0),
    (9004, None),
    (9005, 1),
    (9005, 1),
    (9006, 1),
    (9006, 0),
    (None, 1),
    (-7, 5),
    (123_456, 0),
]


@pytest.fixture(scope="module")
def model(spark):
    return fit_quality_model(
        documents(spark, TRAINING_ROWS + EDGE_CASE_ROWS),
        make_labels(spark, LABELS + EDGE_CASE_LABELS),
    )


def test_classifies_unseen_documents(spark, model):
    scored = score_quality(
        documents(spark, make_examples(range(1000, 1200))), model
    ).collect()
    assert sum(row.predicted == (row.doc_id % 4 > 0) for row in scored) >= 198


def test_scores_edge_case_rows_and_treats_null_text_as_empty(spark, model):
    scored = score_quality(
        documents(spark, [*EDGE_CASE_ROWS, (1, make_prose(1, 300_000))]), model
    ).collect()
    assert len(scored) == len(EDGE_CASE_ROWS) + 1
    assert all(
        0 <= row.score <= 1 and row.predicted == (row.score >= 0.3) for row in scored
    )
    scores = {row.doc_id: row.score for row in scored}
    assert scores[9001] == scores[9002] == scores[9003]
    assert scores[1] >= 0.3


def test_ngram_features_do_not_truncate_long_text_or_cross_rows():
    long_text = make_prose(1, 50_000)
    row_indices, features = extract_ngram_features(
        pa.array([long_text, "", f"{long_text} ZZZ", "a b"])
    )
    assert set(features[row_indices == 2]) - set(features[row_indices == 0])
    assert list(features[row_indices == 3]) == list(
        extract_ngram_features(pa.array(["a b"]))[1]
    )


def test_log_count_ratio_sign_matches_class_with_higher_feature_frequency():
    ratios = log_count_ratios(
        [np.array([0, 2]), np.array([0, 2]), np.array([1, 2])],
        np.array([True, True, False]),
    )
    assert np.sign(ratios[:4].round(6)).tolist() == [1, -1, 0, 0]


def test_coordinate_descent_minimizes_hinge_objective():
    rng = np.random.default_rng(0)
    is_positive = rng.random(80) < 0.5
    indicators = rng.random((80, 10)) < np.where(
        is_positive[:, None] == (np.arange(10) < 5), 0.6, 0.35
    )
    svm = fit_svm(
        [np.flatnonzero(row) for row in indicators],
        is_positive,
        cost=1.0,
        tolerance=1e-4,
        max_epochs=5000,
    )
    scaled = indicators * svm.ratios[:10]
    inputs = np.column_stack(
        [scaled / np.linalg.norm(scaled, axis=1, keepdims=True).clip(1e-9), np.ones(80)]
    )

    def objective(weights: np.ndarray) -> float:
        return (
            weights @ weights / 2
            + np.maximum(0, 1 - np.where(is_positive, 1, -1) * (inputs @ weights)).sum()
        )

    solution = np.append(svm.weights[:10], svm.bias)
    assert all(
        objective(solution) <= objective(solution + step) + 1e-3
        for step in rng.normal(0, 0.03, (500, 11))
    )


def test_sampling_respects_size_limit_and_ignores_invalid_labels(spark):
    docs = documents(spark, TRAINING_ROWS + EDGE_CASE_ROWS)
    assert sample_labelled_docs(docs, make_labels(spark, LABELS), 30).count() == 30
    edge_case_df = sample_labelled_docs(
        docs, make_labels(spark, EDGE_CASE_LABELS), 30
    ).select("text", "label")
    assert sorted_rows(edge_case_df) == [
        ("", 0),
        ("one id", 0),
        (dict(EDGE_CASE_ROWS)[9005], 1),
    ]


def test_row_order_does_not_change_the_model(spark, model):
    refitted = fit_quality_model(
        documents(spark, (TRAINING_ROWS + EDGE_CASE_ROWS)[::-1]),
        make_labels(spark, EDGE_CASE_LABELS + LABELS),
    )
    assert refitted.bias == model.bias and (refitted.weights == model.weights).all()


@pytest.mark.parametrize(
    ("known", "score"), [([], 0.5), ([(1, 1), (2, 1)], 0.75), ([(4, 0), (8, 0)], 0.25)]
)
def test_score_falls_back_to_prior_when_a_class_is_missing(spark, known, score):
    docs = documents(spark, TRAINING_ROWS[:10])
    scored_df = score_quality(docs, fit_quality_model(docs, make_labels(spark, known)))
    assert [row.score for row in scored_df.collect()] == pytest.approx([score] * 10)


def test_fits_with_one_example_per_class(spark):
    docs = documents(spark, TRAINING_ROWS[:2])
    negative, positive = (
        score_quality(docs, fit_quality_model(docs, make_labels(spark, LABELS)))
        .orderBy("doc_id")
        .collect()
    )
    assert negative.score < positive.score


def test_empty_input_returns_no_scores(spark):
    docs = documents(spark, [])
    assert (
        score_quality(
            docs, fit_quality_model(docs, make_labels(spark, LABELS))
        ).collect()
        == []
    )
