"""Regression model that predicts the approved price of a price change."""

from datetime import date

from pyspark.ml.regression import LinearRegression
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shelfmark.functions.formats import to_utc_date
from shelfmark.operators.joins import null_safe_join
from shelfmark.plans.changes.prices import EFFECTIVE_COST
from shelfmark.plans.changes.steps import CHANGE, get_approvals
from shelfmark.plans.models.features import (
    clipped,
    log_ratio,
    training_set,
    weighted_sum,
)
from shelfmark.sources.scratch import materialize

# Both limits are log ratios. A calculated price at least OUTLIER_THRESHOLD away from both the current price and the
# cost-based estimate is treated as a data entry error, such as a misplaced decimal point.
OUTLIER_THRESHOLD = 1.0
MAX_LOG_CHANGE = 3.0


def predict_prices(lines: DataFrame, cutoff: date) -> DataFrame:
    """Train on approvals before `cutoff` and return a ``predicted_price`` for those on or after it.

    The log change from the current price is regressed on two estimates: one from the calculated price, and one from
    the cost times the price group's median markup. Huber loss makes the fit robust to manual overrides.
    """
    approvals = get_approvals(lines).where("current_price > 0")
    approvals = materialize(
        approvals.withColumn("cost", F.expr(EFFECTIVE_COST)).select(
            *CHANGE,
            "current_price",
            "new_price",
            (to_utc_date("workflow_time") < cutoff).alias("known"),
            log_ratio("new_price", "current_price").alias("move"),
            log_ratio("calculated_price", "current_price").alias("calculated_move"),
            log_ratio("cost", "current_price").alias("cost_share"),
        )
    )
    markups = (
        approvals.where("known")
        .groupBy("price_group_id")
        .agg(F.expr("percentile_approx(move - cost_share, 0.5, 100) AS markup"))
    )
    features = _build_features()
    features_df = null_safe_join(
        approvals, markups, ["price_group_id"], "left"
    ).withColumns(features)
    log_change = clipped(
        _fit_log_change(
            features_df.where("known AND move IS NOT NULL"), list(features)
        ),
        -MAX_LOG_CHANGE,
        MAX_LOG_CHANGE,
    )
    predicted_price = (F.col("current_price") * F.exp(log_change)).alias(
        "predicted_price"
    )
    return features_df.where("NOT known").select(
        *CHANGE, "current_price", "new_price", predicted_price
    )


def _build_features() -> dict[str, Column]:
    calculated_change = F.col("calculated_move")
    cost_based_change = F.expr("cost_share + markup")
    is_plausible = (
        F.least(F.abs(calculated_change), F.abs(calculated_change - cost_based_change))
        < OUTLIER_THRESHOLD
    )
    log_changes = {
        "by_calculation": F.when(is_plausible, calculated_change),
        "by_cost_as_well": F.when(is_plausible, cost_based_change),
        "by_cost_alone": F.when(is_plausible, None).otherwise(cost_based_change),
    }
    return {
        name: clipped(log_change, -MAX_LOG_CHANGE, MAX_LOG_CHANGE)
        for name, log_change in log_changes.items()
    }


def _fit_log_change(labeled_df: DataFrame, feature_cols: list[str]) -> Column:
    """Fit the regression and return the predicted log change as a column expression.

    Falls back to the calculated price change if no training row has a nonzero ``by_calculation``.
    """
    train_df = materialize(labeled_df.select(*feature_cols, "move"))
    if train_df.where("by_calculation != 0").isEmpty():
        return F.col("by_calculation")
    regression = LinearRegression(
        loss="huber", epsilon=1.1, maxIter=25, tol=1e-3, fitIntercept=False
    )
    return weighted_sum(
        feature_cols,
        regression.fit(training_set(train_df, "move", feature_cols)).coefficients,
    )
