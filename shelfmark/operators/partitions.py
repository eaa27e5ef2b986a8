"""Repartitioning helpers that size shuffles by row count."""

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

# Target number of rows for one task to sort, assuming a few hundred bytes per row.
ROWS_PER_TASK = 500_000

PARTITION_COL = "_task"


def count_rows(*dfs: DataFrame) -> int:
    """Count the total rows across all DataFrames in a single job."""
    return reduce(DataFrame.union, (df.select(F.lit(1)) for df in dfs)).count()


def is_large(count: int) -> bool:
    """Return whether `count` rows are too many for a single task."""
    return count > ROWS_PER_TASK


def get_num_partitions(spark: SparkSession, count: int) -> int:
    """Return a partition count for `count` rows that uses every core and stays within `ROWS_PER_TASK`."""
    return max(spark.sparkContext.defaultParallelism, 1 + count // ROWS_PER_TASK)


def repartition_by_count(df: DataFrame, count: int, *keys: str) -> DataFrame:
    """Repartition by `keys` ahead of an aggregation or join, sized for `count` rows by `get_num_partitions`.

    Spark sizes partitions by compressed bytes and never exceeds its configured partition count. Repetitive rows take
    ten times that space when sorted, so partitions would otherwise grow with the table until they spill.
    """
    return df.repartition(get_num_partitions(df.sparkSession, count), *keys)


def repartition_if_large(df: DataFrame, count: int, *keys: str) -> DataFrame:
    """Apply `repartition_by_count` if the rows do not fit in one task; otherwise leave partitioning to Spark."""
    return repartition_by_count(df, count, *keys) if is_large(count) else df


def repartition_by_slice(
    df: DataFrame, count: int, number: Column, slices: int, *keys: str
) -> DataFrame:
    """Repartition `count` rows for writing in roughly equal `slices`; `number` is a row's zero-based slice index.

    Each partition covers an equal, contiguous range of the slices, so a task writes few files and a large slice is
    split across many tasks. An aggregation preserves this partitioning if its keys include the added `PARTITION_COL`.
    """
    num_tasks = get_num_partitions(df.sparkSession, count)
    bucket = number * num_tasks + F.pmod(F.hash(*keys), F.lit(num_tasks))
    return df.withColumn(
        PARTITION_COL, F.floor(bucket / slices).cast("int")
    ).repartitionById(num_tasks, PARTITION_COL)
