"""A quality classifier: a support vector machine on naive Bayes features (Wang and Manning, 2012).

Each text is represented as a set of hashed n-grams: case-sensitive word 1-2-grams and word-shape 1-3-grams. Indicators
are scaled by their log-count ratio between classes, then L2-normalised so that long and short texts are comparable.
"""

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shelfmark.llm.batches import (
    WordBatch,
    hash_strings,
    map_texts,
    mix_hashes,
    sorted_distinct,
)
from shelfmark.llm.corpus import sample_labelled_docs
from shelfmark.sources.scratch import materialize

FEATURE_BITS = 20
N_FEATURES = 1 << FEATURE_BITS

# Replacement symbol for each run of characters in a word shape. All other characters are left unchanged.
WORD_SHAPE_PATTERNS = {
    r"[\p{Ll}\p{Lo}\p{Lm}\p{M}]+": "a",
    r"[\p{Lu}\p{Lt}]+": "A",
    r"\p{N}+": "0",
}

# Pseudocount added to every n-gram, split in proportion to class size. Shrinks the log ratios of rare n-grams towards 0.
SMOOTHING = 10.0
CALIBRATION_FOLDS = 3
SCORE_THRESHOLD = 0.3


@dataclass(frozen=True)
class QualityModel:
    """A fitted classifier. Its score is the logistic function of the margin."""

    ratios: np.ndarray
    weights: np.ndarray
    bias: float

    def margins(
        self, rows: np.ndarray, features: np.ndarray, n_rows: int
    ) -> np.ndarray:
        """Compute each text's margin from the output of `extract_ngram_features`."""
        values = self.ratios[features]
        norms = np.sqrt(np.bincount(rows, values * values, n_rows))
        return (
            np.bincount(rows, values * self.weights[features], n_rows)
            / np.where(norms > 0, norms, 1)
            + self.bias
        )

    def score(self, text: Column | str) -> Column:
        """Return the probability of label 1. Null and empty texts have no n-grams and are scored on the bias alone."""

        def score_texts(texts: pa.Array) -> pa.Array:
            return pa.array(
                _logistic(self.margins(*extract_ngram_features(texts), len(texts)))
            )

        return map_texts(text, score_texts, "double")


def fit_quality_model(
    docs: DataFrame,
    labels: DataFrame,
    max_rows: int = 5000,
    max_ngrams: int = 8_000_000,
    cost: float = 4.0,
) -> QualityModel:
    """Fit on up to `max_rows` full texts from `sample_labelled_docs`, capped at `max_ngrams` n-grams in total.

    `cost` is the SVM's C parameter, the weight of the hinge loss. Scores are calibrated on out-of-fold margins.
    If either class is missing, every text scores the smoothed proportion of label 1, or 0.5 for an empty sample.
    """
    sample = sample_labelled_docs(docs, labels, max_rows)
    sample = materialize(
        sample.select(
            "draw",
            "label",
            map_texts("text", _build_ngram_lists, "array<int>").alias("ngrams"),
        )
    )
    sizes = sorted(sample.select("draw", F.size("ngrams")).collect())
    n_rows = int(
        np.searchsorted(
            np.cumsum([size for _, size in sizes]), max_ngrams, side="right"
        )
    )
    if n_rows < len(sizes):
        sample = sample.where(F.col("draw") < sizes[n_rows].draw)
    table = sample.toArrow().sort_by("draw")
    texts = [ngrams.values.to_numpy() for ngrams in table["ngrams"]]
    is_positive = table["label"].to_numpy() == 1
    if is_positive.all() or not is_positive.any():
        zeros = np.zeros(N_FEATURES, np.float32)
        return QualityModel(
            zeros,
            zeros,
            float(np.log((is_positive.sum() + 1) / ((~is_positive).sum() + 1))),
        )

    folds = (
        np.where(is_positive, np.cumsum(is_positive), np.cumsum(~is_positive))
        % CALIBRATION_FOLDS
    )
    margins = np.zeros(len(texts))
    for test_fold in np.unique(folds):
        train_idx, test_idx = np.flatnonzero(folds != test_fold), np.flatnonzero(
            folds == test_fold
        )
        model = fit_svm([texts[row] for row in train_idx], is_positive[train_idx], cost)
        margins[test_idx] = [
            model.margins(np.zeros_like(texts[row]), texts[row], 1)[0]
            for row in test_idx
        ]
    slope, intercept = _calibrate(margins, is_positive)
    model = fit_svm(texts, is_positive, cost)
    return QualityModel(
        model.ratios, slope * model.weights, slope * model.bias + intercept
    )


def score_quality(
    docs: DataFrame, model: QualityModel, threshold: float = SCORE_THRESHOLD
) -> DataFrame:
    """Add ``score`` and ``predicted``, which is 1 when the score is at least `threshold`. Requires no shuffle."""
    score = model.score("text")
    return docs.withColumns(
        {"score": score, "predicted": (score >= threshold).cast("int")}
    )


def extract_ngram_features(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return sorted, distinct (row, feature) pairs as two arrays. An immediately repeated word gets a separate shape."""
    words = WordBatch(texts)
    shapes = words.distinct
    for pattern, symbol in WORD_SHAPE_PATTERNS.items():
        shapes = pc.replace_substring_regex(shapes, pattern, symbol)
    ngram_hashes = [
        *words.gram_hashes(hash_strings(words.distinct)[words.codes], 2),
        *words.gram_hashes(
            ~hash_strings(shapes)[words.codes] + words.repeated_next(), 3
        ),
    ]
    features = (
        mix_hashes(np.stack(ngram_hashes)) >> np.uint64(64 - FEATURE_BITS)
    ).astype(np.int64)
    pairs = sorted_distinct((features | (words.rows << FEATURE_BITS)).ravel())
    return pairs >> FEATURE_BITS, pairs & (N_FEATURES - 1)


def log_count_ratios(
    texts: Sequence[np.ndarray], is_positive: np.ndarray
) -> np.ndarray:
    """Return each feature's smoothed log ratio of document frequency in the positive class to the negative class."""
    counts = np.zeros((2, N_FEATURES), np.float32)
    for features, label in zip(texts, is_positive):
        counts[int(label), features] += 1
    class_sizes = np.maximum([[(~is_positive).sum()], [is_positive.sum()]], 1)
    log_freq_neg, log_freq_pos = np.log(
        counts / class_sizes + SMOOTHING / class_sizes.sum()
    )
    return (log_freq_pos - log_freq_neg).astype(np.float32)


def fit_svm(
    texts: Sequence[np.ndarray],
    is_positive: np.ndarray,
    cost: float,
    tolerance: float = 0.05,
    max_epochs: int = 60,
) -> QualityModel:
    """Minimise the regularised hinge loss by dual coordinate descent with shrinking (Hsieh et al., 2008)."""
    ratios = log_count_ratios(texts, is_positive)
    vectors = [
        values / (np.linalg.norm(values) or 1)
        for values in (ratios[features] for features in texts)
    ]
    # The bias is treated as the weight of an extra feature that is always 1.
    curvatures = [float(vector @ vector) + 1 for vector in vectors]
    signs = np.where(is_positive, 1.0, -1.0).tolist()
    duals = [0.0] * len(texts)
    weights = np.zeros(N_FEATURES, np.float32)
    bias = 0.0

    rng = np.random.default_rng(0)
    active_rows = range(len(texts))
    for _ in range(max_epochs):
        updated_rows, max_violation = [], 0.0
        for row in rng.permutation(active_rows).tolist():
            gradient = (
                signs[row] * (float(weights.take(texts[row]) @ vectors[row]) + bias) - 1
            )
            step = (
                min(max(duals[row] - gradient / curvatures[row], 0.0), cost)
                - duals[row]
            )
            if step:
                duals[row] += step
                weights[texts[row]] += step * signs[row] * vectors[row]
                bias += step * signs[row]
                updated_rows.append(row)
                max_violation = max(max_violation, abs(gradient))
        if max_violation < tolerance and len(active_rows) == len(texts):
            break
        active_rows = updated_rows if max_violation >= tolerance else range(len(texts))
    return QualityModel(ratios, weights, bias)


def _build_ngram_lists(texts: pa.Array) -> pa.Array:
    rows, features = extract_ngram_features(texts)
    return pa.ListArray.from_arrays(
        rows.searchsorted(range(len(texts) + 1)), features.astype(np.int32)
    )


def _logistic(values: np.ndarray) -> np.ndarray:
    return 0.5 + 0.5 * np.tanh(values / 2)


def _calibrate(margins: np.ndarray, is_positive: np.ndarray) -> tuple[float, float]:
    """Fit the slope and intercept that map margins to log odds (Platt, 1999). The slope is never negative."""
    targets = np.where(
        is_positive,
        (is_positive.sum() + 1) / (is_positive.sum() + 2),
        1 / ((~is_positive).sum() + 2),
    )
    inputs = np.column_stack([margins, np.ones(len(margins))])
    coefs = np.zeros(2)
    # Using the curvature's upper bound of 1/4 converges more slowly than Newton's method but cannot overshoot.
    step = np.linalg.pinv(inputs.T @ inputs / 4) @ inputs.T
    for _ in range(1000):
        coefs += step @ (targets - _logistic(inputs @ coefs))
    return (float(coefs[0]), float(coefs[1])) if coefs[0] > 0 else (1.0, 0.0)
