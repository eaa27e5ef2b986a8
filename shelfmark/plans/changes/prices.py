"""Reports on approved prices, built from raw audit lines.

Windows are partitioned by price area and price group, so each partition has at most one approval per day.
"""

from datetime import date

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from shelfmark.functions.formats import to_utc_date
from shelfmark.functions.keys import concat_key_skip_nulls
from shelfmark.plans.changes.steps import (
    CHANGE,
    IS_APPROVAL,
    PRICE_KEY,
    STEP_ORDER,
    get_approvals,
    parse_steps,
)

EFFECTIVE_COST = "coalesce(if(future_cost_effective_date <= effective_date, future_cost, NULL), current_cost)"

# Shortfalls within this tolerance are treated as rounding error.
SHORTFALL_TOLERANCE = 0.0001


def build_price_versions(lines: DataFrame) -> DataFrame:
    """Build an SCD Type 2 price history, merging consecutive approvals of the same price into one version."""
    date_window = Window.partitionBy(*PRICE_KEY).orderBy("effective_date")
    return (
        get_approvals(lines)
        .withColumn("moved", F.col("new_price") != F.lag("new_price").over(date_window))
        .withColumn("version", F.count_if("moved").over(date_window))
        .groupBy(*PRICE_KEY, "version")
        .agg(
            F.min("effective_date").alias("valid_from"),
            F.min("new_price").alias("price"),
            F.count("*").alias("changes"),
        )
        .withColumn(
            "valid_to",
            F.lead("valid_from").over(
                Window.partitionBy(*PRICE_KEY).orderBy("valid_from")
            ),
        )
        .select(*PRICE_KEY, "valid_from", "valid_to", "price", "changes")
    )


def compute_price_spread(lines: DataFrame, as_of_date: date) -> DataFrame:
    """Compute each price group's price range, median, and cheapest and most expensive areas on `as_of_date`."""
    prices = (
        get_approvals(lines)
        .where(F.col("effective_date") <= as_of_date)
        .groupBy(*PRICE_KEY)
        .agg(F.max_by("new_price", "effective_date").alias("price"))
    )
    area_id = concat_key_skip_nulls("rog", "price_area")
    return prices.groupBy("price_group_id").agg(
        F.count("*").alias("areas"),
        F.min("price").alias("min_price"),
        F.median("price").alias("median_price"),
        F.max("price").alias("max_price"),
        F.min_by(area_id, F.expr("struct(price, rog, price_area)")).alias(
            "cheapest_area"
        ),
        F.min_by(area_id, F.expr("struct(-price, rog, price_area)")).alias(
            "dearest_area"
        ),
    )


def find_current_price_mismatches(lines: DataFrame) -> DataFrame:
    """Find changes whose first step has a current price that differs from the approved price in effect that day.

    Each change is unpivoted into a start event and an approval event. A window over each area and price group then
    gives every start an as-of lookup of the latest approval. That may be the change's own approval, so the previous
    approval is also carried forward as a fallback.
    """
    sort_key = F.struct(*STEP_ORDER)
    is_approval = F.expr(IS_APPROVAL)
    changes = (
        parse_steps(lines)
        .groupBy(*CHANGE)
        .agg(
            F.min(to_utc_date("workflow_time")).alias("started_on"),
            F.min_by("current_price", sort_key).alias("current_price"),
            F.max_by("new_price", F.when(is_approval, sort_key)).alias(
                "approved_price"
            ),
        )
    )
    events = changes.selectExpr(
        *CHANGE,
        "stack(2, effective_date, false, approved_price, started_on, true, current_price) AS (day, is_start, price)",
    ).dropna(subset="price")
    prior_window = (
        Window.partitionBy(*PRICE_KEY)
        .orderBy("day", "is_start")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    return (
        events.withColumn(
            "latest",
            F.last(F.expr("if(is_start, NULL, struct(price, day))"), True).over(
                prior_window
            ),
        )
        .withColumn(
            "before_latest",
            F.last(F.expr("if(is_start, NULL, latest)"), True).over(prior_window),
        )
        .withColumn(
            "expected", F.expr("if(latest.day = effective_date, before_latest, latest)")
        )
        .where("is_start AND price != expected.price")
        .selectExpr(
            *CHANGE,
            "day AS started_on",
            "price AS current_price",
            "expected.price AS expected_price",
            "expected.day AS expected_since",
        )
    )


def find_below_cost_approvals(lines: DataFrame) -> DataFrame:
    """Find approvals whose lowest unit price, including multi-unit offers, is below cost on the effective date."""
    offer_price = "if(multi_factor_price > 0 AND multi_factor_quantity > 0, multi_factor_price / multi_factor_quantity, NULL)"
    return (
        get_approvals(lines)
        .selectExpr(
            *CHANGE,
            f"least(new_price, {offer_price}) AS unit_price",
            f"{EFFECTIVE_COST} AS unit_cost",
        )
        .withColumn("shortfall", F.expr("unit_cost - unit_price"))
        .where(F.col("shortfall") > SHORTFALL_TOLERANCE)
    )


def aggregate_monthly_changes(approvals: DataFrame, *extra_aggs: str) -> DataFrame:
    """Count approvals, price increases and decreases per area and effective month, and compute any `extra_aggs`."""
    count_aggs = [
        "count(*) AS changes",
        "count_if(new_price > current_price) AS increases",
        "count_if(new_price < current_price) AS decreases",
    ]
    month = F.trunc("effective_date", "month").alias("effective_month")
    return approvals.groupBy("rog", "price_area", month).agg(
        *map(F.expr, [*count_aggs, *extra_aggs])
    )


def build_price_change_rollup(lines: DataFrame) -> DataFrame:
    """Roll up approved changes and calculated-price overrides by operating group, area and month, with subtotals."""
    group_cols = ["rog", "price_area", "effective_month"]
    count_cols = ["changes", "increases", "decreases", "overrides"]
    approvals = get_approvals(lines).where("current_price > 0")
    monthly_changes = aggregate_monthly_changes(
        approvals,
        "count_if(calculated_price != new_price) AS overrides",
        "sum(new_price / current_price) AS ratios",
    )
    totals = monthly_changes.rollup(*group_cols).agg(
        F.expr("3 - bit_count(grouping_id()) AS depth"),
        *(F.sum(name).alias(name) for name in count_cols),
        F.expr("sum(ratios) / sum(changes) AS mean_ratio"),
    )
    return totals.select("depth", *group_cols, *count_cols, "mean_ratio")
