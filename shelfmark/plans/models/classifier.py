"""A logistic regression over named columns, returned as a plain column expression."""

import math
from collections.abc import Sequence
from typing import Any

from pyspark.ml.classification import LogisticRegression
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shelfmark.plans.models.features import training_set, weighted_sum


def fit_probability(
    examples: DataFrame, label: str, features: Sequence[str], **params: Any
) -> Column:
    """Fit a model on finite `features` and return the predicted probability of the boolean `label`.

    Falls back to the smoothed base rate unless both classes are present.
    """
    weights, intercept = fit_log_odds(examples, label, features, **params)
    return 1 / (1 + F.exp(-weighted_sum(features, weights.values()) - intercept))


def fit_log_odds(
    examples: DataFrame, label: str, features: Sequence[str], **params: Any
) -> tuple[dict[str, float], float]:
    """Fit the model and return the feature weights and intercept used by `fit_probability`."""
    positives, total = examples.agg(F.count_if(label), F.count(label)).first()
    if positives in (0, total):
        return dict.fromkeys(features, 0.0), math.log(
            (positives + 1) / (total - positives + 1)
        )
    model = LogisticRegression(maxIter=50, tol=1e-4, **params).fit(
        training_set(examples, label, features)
    )
    return (
        dict(zip(features, map(float, model.coefficients), strict=True)),
        model.intercept,
    )
