"""Store impact of approved price changes. Both reports pre-aggregate to avoid a change-by-store join fan-out."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfmark.operators.joins import null_safe_join
from shelfmark.operators.versions import count_covering
from shelfmark.plans.changes.prices import aggregate_monthly_changes
from shelfmark.plans.changes.steps import CHANGE, get_approvals
from shelfmark.plans.price_areas.areas import AREA_KEY
from shelfmark.plans.price_areas.tables import STORE_ID


def compute_store_exposure(lines: DataFrame, memberships: DataFrame) -> DataFrame:
    """Count approved changes per store and effective month, using area memberships from `get_store_areas`."""
    monthly_changes = aggregate_monthly_changes(get_approvals(lines))
    sum_aggs = (
        F.sum(name).alias(name) for name in ("changes", "increases", "decreases")
    )
    store_changes = null_safe_join(memberships, monthly_changes, AREA_KEY)
    return store_changes.groupBy(STORE_ID, "effective_month").agg(
        *sum_aggs, F.count("*").alias("areas")
    )


def count_affected_stores(lines: DataFrame, intervals: DataFrame) -> DataFrame:
    """Count the stores whose intervals from `build_membership_intervals` cover each approval's effective date."""
    approvals = get_approvals(lines).withColumn("day", F.unix_date("effective_date"))
    store_counts = count_covering(intervals, approvals, AREA_KEY)
    return null_safe_join(approvals, store_counts, [*AREA_KEY, "day"]).selectExpr(
        *CHANGE, "new_price", "covering AS stores"
    )
