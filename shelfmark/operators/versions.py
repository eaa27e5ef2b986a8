"""Operators for versioned (SCD Type 2) warehouse tables and their validity intervals.

A *span* is a half-open interval of day numbers, [``start_day``, ``end_day``). Spans are aggregated to one per key and
start day before any window runs, so window size is bounded by the number of days rather than the rows per key.
"""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

IS_LIVE = "dw_current_version_ind = true AND dw_logical_delete_ind = false"
NOT_DELETED = "dw_logical_delete_ind = false"
OPEN_END_DAY = 2**31 - 1


def filter_current_versions(versions_df: DataFrame) -> DataFrame:
    """Return the current, non-deleted versions. Rows with a null flag are dropped."""
    return versions_df.where(IS_LIVE)


def filter_versions_as_of(versions_df: DataFrame, as_of: date) -> DataFrame:
    """Return the non-deleted versions valid on `as_of`, whether or not they are current."""
    return versions_df.where(
        f"{NOT_DELETED} AND (dw_valid_from IS NULL OR dw_valid_from <= DATE '{as_of}')"
        f" AND (dw_valid_to IS NULL OR dw_valid_to > DATE '{as_of}')"
    )


def validity_span() -> list[Column]:
    """Return a version's ``start_day`` and ``end_day`` columns, treating null bounds as unbounded."""
    return [
        F.expr(f"coalesce(unix_date(dw_valid_from), {-OPEN_END_DAY}) AS start_day"),
        F.expr(f"coalesce(unix_date(dw_valid_to), {OPEN_END_DAY}) AS end_day"),
    ]


def merge_spans(spans_df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Merge overlapping and adjacent spans for each key."""
    window = Window.partitionBy(*keys).orderBy("start_day")
    return (
        spans_df.where("start_day < end_day")
        .groupBy(*keys, "start_day")
        .agg(F.max("end_day").alias("end_day"))
        .withColumn("_reach", _max_previous_end(window))
        .withColumn("_run", F.count_if(F.expr("start_day > _reach")).over(window))
        .groupBy(*keys, "_run")
        .agg(F.min("start_day").alias("start_day"), F.max("end_day").alias("end_day"))
        .drop("_run")
    )


def count_overlapping(
    spans_df: DataFrame, keys: Sequence[str], **counts: Column
) -> DataFrame:
    """Count each key's spans that overlap another as ``overlapping``, alongside the given `counts` aggregates."""
    window = Window.partitionBy(*keys).orderBy("start_day")
    bounds = {
        name: F.expr(f"CASE WHEN start_day < end_day THEN {name} END")
        for name in ("start_day", "end_day")
    }
    overlaps = "start_day IS NOT NULL AND (_spans > 1 OR _reach > start_day OR _next_start < end_day)"
    return (
        spans_df.withColumns(bounds)
        .groupBy(*keys, "start_day")
        .agg(
            F.count("*").alias("_spans"),
            F.max("end_day").alias("end_day"),
            *(count.alias(name) for name, count in counts.items()),
        )
        .withColumns(
            {
                "_reach": _max_previous_end(window),
                "_next_start": F.lead("start_day").over(window),
            }
        )
        .groupBy(*keys)
        .agg(
            *(F.sum(name).alias(name) for name in counts),
            F.expr(f"sum(if({overlaps}, _spans, 0)) AS overlapping"),
        )
    )


def count_covering(
    spans_df: DataFrame, days_df: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """For each distinct key and ``day`` in `days_df`, count the key's spans that cover that day, as ``covering``.

    Uses a running sum of +1 at each span start and -1 at each end, which avoids a range join between spans and days.
    """
    deltas_df = spans_df.where("start_day < end_day").selectExpr(
        *keys, "stack(2, start_day, 1, end_day, -1) AS (day, move)"
    )
    return (
        deltas_df.unionByName(days_df.selectExpr(*keys, "day", "0 AS move"))
        .groupBy(*keys, "day")
        .agg(F.sum("move").alias("net"), F.expr("bool_or(move = 0) AS asked"))
        .withColumn(
            "covering", F.sum("net").over(Window.partitionBy(*keys).orderBy("day"))
        )
        .where("asked")
        .select(*keys, "day", "covering")
    )


def _max_previous_end(window: WindowSpec) -> Column:
    return F.max("end_day").over(window.rowsBetween(Window.unboundedPreceding, -1))
