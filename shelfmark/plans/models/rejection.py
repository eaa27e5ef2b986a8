"""Classifier that predicts, at submission time, the probability that a price change is rejected."""

from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shelfmark.functions.formats import to_utc_date
from shelfmark.operators.joins import null_safe_join
from shelfmark.plans.changes.prices import EFFECTIVE_COST
from shelfmark.plans.changes.steps import CHANGE, get_submissions
from shelfmark.plans.models.classifier import fit_probability
from shelfmark.plans.models.features import clipped, log_ratio
from shelfmark.sources.scratch import materialize

RATIOS = {"move": "current_price", "markup": "cost", "override": "calculated_price"}
KNOTS = (-1.0, -0.3, -0.1, 0.0, 0.1, 0.3, 1.0)
PRIOR_REJECTIONS = 10


def predict_rejection_risk(lines: DataFrame, cutoff: date) -> DataFrame:
    """Train on changes decided before `cutoff` and return a ``risk`` score for those submitted on or after it.

    Features use only information available at submission: the operating group's strictness, the lead time, and the log
    ratios of the new price to the current price, the cost and the calculated price. Each log ratio is encoded as
    piecewise linear features, since a price change can be too large in either direction.
    """
    submissions = get_submissions(lines)
    changes = submissions.withColumn("cost", F.expr(EFFECTIVE_COST)).select(
        *CHANGE,
        to_utc_date("workflow_time").alias("submitted_on"),
        to_utc_date("decided_at").alias("decided_on"),
        F.expr("decision = 'REJECTED' AS rejected"),
        *(
            log_ratio("new_price", base_col).alias(name)
            for name, base_col in RATIOS.items()
        ),
    )
    changes = materialize(changes)
    is_train = F.col("decided_on") < cutoff
    features = _build_features()
    features_df = null_safe_join(
        changes, _compute_strictness(changes.where(is_train)), ["rog"], "left"
    ).withColumns(features)
    risk = fit_probability(
        features_df.where(is_train), "rejected", list(features), regParam=0.003
    )
    return features_df.where(F.col("submitted_on") >= cutoff).select(
        *CHANGE, "rejected", risk.alias("risk")
    )


def _compute_strictness(decisions: DataFrame) -> DataFrame:
    """Compute each operating group's log ratio of observed to expected rejections, smoothed toward 0.

    The expected count is based on the overall rejection rate.
    """
    counts = decisions.groupBy("rog").agg(
        F.count_if("rejected").alias("rejections"), F.count("*").alias("decisions")
    )
    expected_rejections = (
        F.col("decisions") * decisions.selectExpr("avg(int(rejected))").scalar()
    )
    strictness = F.ln(
        (F.col("rejections") + PRIOR_REJECTIONS)
        / (expected_rejections + PRIOR_REJECTIONS)
    )
    return counts.select("rog", strictness.alias("strictness"))


def _build_features() -> dict[str, Column]:
    piecewise_features = {
        f"{name}_{i}": clipped(F.col(name), low, high)
        for name in RATIOS
        for i, (low, high) in enumerate(zip(KNOTS, KNOTS[1:]))
    }
    null_indicators = {
        f"{name}_unknown": F.isnull(name).cast("double") for name in RATIOS
    }
    lead_days = clipped(F.datediff("effective_date", "submitted_on"), -30, 30)
    return (
        piecewise_features
        | null_indicators
        | {"lead_days": lead_days, "strictness": F.zeroifnull("strictness")}
    )
