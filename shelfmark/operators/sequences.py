"""Ordered window operations for groups that may be too large for one task.

A window shuffles all rows of a group to one task. These operators reduce each group first, usually by splitting it
into *blocks*: the values of an expression that is non-decreasing in the sort order, such as a timestamp's hour.
Blocks are processed in parallel, and only a few rows per block reach the final per-group window.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from shelfmark.operators.joins import null_safe_join


def first_per_key(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[Column | str]
) -> DataFrame:
    """Return the first row for each key, ordered by `order_by`.

    Spark also applies the ``row_number`` limit before the shuffle, so each task emits one row per key. Sorting on
    the key hash first resolves most comparisons with a single number.
    """
    row_number = F.row_number().over(
        Window.partitionBy(F.xxhash64(*keys), *keys).orderBy(*order_by)
    )
    return df.withColumn("_place", row_number).where("_place = 1").drop("_place")


def last_per_key(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[str]
) -> DataFrame:
    """Return the last row for each key, ordered by `order_by`."""
    return first_per_key(df, keys, [F.desc(name) for name in order_by])


def first_run_starts(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[str],
    block: Column,
    value: Column,
    limit: int,
) -> DataFrame:
    """Return the rows starting each key's first `limit` runs of equal, non-null `value`, numbered from 1 in ``turn``."""

    def find_starts(input_df: DataFrame, *partition_cols: Column | str) -> DataFrame:
        window = Window.partitionBy(*partition_cols).orderBy(*order_by)
        flagged_df = input_df.withColumn(
            "_starts", ~value.eqNullSafe(F.lag(value).over(window))
        )
        return flagged_df.withColumn("turn", F.count_if("_starts").over(window)).where(
            f"_starts AND turn <= {limit}"
        )

    return find_starts(
        find_starts(df.withColumn("_block", block), "_block", *keys), *keys
    ).drop("_block", "_starts")


def with_previous(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[str],
    block: Column,
    columns: Sequence[str],
) -> DataFrame:
    """Add ``previous``, a struct of `columns` from the preceding row, or null for the first row of a key."""
    value = F.struct(*columns)
    block_window = Window.partitionBy("_block", *keys).orderBy(*order_by)
    lag_lead_cols = {
        "previous": F.lag(value).over(block_window),
        "_next": F.lead(F.lit(True)).over(block_window),
    }
    lagged_df = df.withColumn("_block", block).withColumns(lag_lead_cols)
    block_starts_df = (
        lagged_df.where("previous IS NULL OR _next IS NULL")
        .withColumn(
            "_before", F.lag(value).over(Window.partitionBy(*keys).orderBy(*order_by))
        )
        .where("previous IS NULL")
        .select(*df.columns, F.col("_before").alias("previous"))
    )
    return (
        lagged_df.where("previous IS NOT NULL")
        .drop("_block", "_next")
        .unionByName(block_starts_df)
    )


def with_running_total(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[str],
    block: Column,
    amount_col: str,
) -> DataFrame:
    """Add ``running_total``, the cumulative sum of `amount_col` per key, including the current row."""
    blocks_df = df.withColumn("_block", block)
    offset_window = (
        Window.partitionBy(*keys)
        .orderBy("_block")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    offsets_df = (
        blocks_df.groupBy(*keys, "_block")
        .agg(F.sum(amount_col).alias("_sum"))
        .select(*keys, "_block", F.sum("_sum").over(offset_window).alias("_offset"))
    )
    window = (
        Window.partitionBy(*keys, "_block")
        .orderBy(*order_by)
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    totals_df = null_safe_join(
        blocks_df.withColumn("_in_block", F.sum(amount_col).over(window)),
        offsets_df,
        [*keys, "_block"],
    )
    return totals_df.select(
        *df.columns, F.expr("coalesce(_offset, 0) + _in_block AS running_total")
    )
