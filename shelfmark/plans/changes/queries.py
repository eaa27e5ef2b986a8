"""Entry points that run the price-change reports against a source's tables."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from shelfmark.plans.changes import prices, stores, workflow
from shelfmark.plans.price_areas.areas import (
    build_membership_intervals,
    get_store_areas,
)
from shelfmark.plans.price_areas.tables import read_live, read_versions
from shelfmark.sources.schemas import LINES_TABLE
from shelfmark.sources.scratch import create_scratch_folder
from shelfmark.sources.stored import StoredTable
from shelfmark.sources.tables import read_table

REPORT_DAY = date(2024, 12, 31)


def change_latest_state(
    spark: SparkSession, source: str, day: date = REPORT_DAY
) -> DataFrame:
    """Return the latest workflow state of each price change, flagging those still open after their effective date."""
    return workflow.get_latest_states(read_table(spark, source, LINES_TABLE), day)


def workflow_transitions(spark: SparkSession, source: str) -> DataFrame:
    """Summarize workflow state transitions and their durations per operating group."""
    return workflow.summarize_transitions(read_table(spark, source, LINES_TABLE))


def approval_cycle_times(spark: SparkSession, source: str) -> DataFrame:
    """Summarize submission outcomes and time to decision per operating group and month."""
    return workflow.compute_cycle_times(read_table(spark, source, LINES_TABLE))


def approval_control_breaches(spark: SparkSession, source: str) -> DataFrame:
    """Find changes that were self-approved, published without approval or approved after their effective date."""
    return workflow.find_control_breaches(read_table(spark, source, LINES_TABLE))


def user_change_activity(spark: SparkSession, source: str) -> DataFrame:
    """Summarize audit trail activity per user and month."""
    return workflow.summarize_user_activity(read_table(spark, source, LINES_TABLE))


def price_history(
    spark: SparkSession, source: str, target: str | None = None
) -> DataFrame:
    """Write and return a history table of approved prices with their validity intervals."""
    versions = prices.build_price_versions(read_table(spark, source, LINES_TABLE))
    table = StoredTable(
        spark,
        target or create_scratch_folder(spark),
        versions.schema.toNullable().toDDL(),
    )
    table.replace(versions)
    return table.read()


def price_spread_across_areas(
    spark: SparkSession, source: str, day: date = REPORT_DAY
) -> DataFrame:
    """Compare each price group's approved price across price areas as of `day`."""
    return prices.compute_price_spread(read_table(spark, source, LINES_TABLE), day)


def current_price_mismatches(spark: SparkSession, source: str) -> DataFrame:
    """Find changes whose reported current price differs from the approved price in effect on their start date."""
    return prices.find_current_price_mismatches(read_table(spark, source, LINES_TABLE))


def below_cost_approvals(spark: SparkSession, source: str) -> DataFrame:
    """Find approved prices that are below cost on their effective date."""
    return prices.find_below_cost_approvals(read_table(spark, source, LINES_TABLE))


def price_change_rollup(spark: SparkSession, source: str) -> DataFrame:
    """Roll up approved price changes and manual overrides by operating group, price area and month, with subtotals."""
    return prices.build_price_change_rollup(read_table(spark, source, LINES_TABLE))


def store_price_change_exposure(spark: SparkSession, source: str) -> DataFrame:
    """Count the approved price changes in each store's price areas by effective month."""
    memberships = get_store_areas(
        *read_live(spark, source, "retail_store", "retail_store_section_price_area")
    )
    return stores.compute_store_exposure(
        read_table(spark, source, LINES_TABLE), memberships
    )


def price_change_store_reach(spark: SparkSession, source: str) -> DataFrame:
    """Return each approved change with the number of stores in its area on its effective date."""
    intervals = build_membership_intervals(
        *read_versions(spark, source, "retail_store", "retail_store_section_price_area")
    )
    return stores.count_affected_stores(
        read_table(spark, source, LINES_TABLE), intervals
    )
