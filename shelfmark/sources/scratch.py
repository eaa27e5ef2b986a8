"""Scratch space in the shared directory configured by ``spark.checkpoint.dir``."""

import tempfile
from collections.abc import Iterator
from contextlib import ExitStack, contextmanager
from contextvars import ContextVar

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfmark.sources.files import TemporaryFolder

SETTING = "spark.checkpoint.dir"
SHUFFLE_CLEANUP_KEY = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"

_scope: ContextVar[ExitStack | None] = ContextVar("scratch_scope", default=None)


@contextmanager
def scratch_scope() -> Iterator[None]:
    """On exit, delete the scratch directories created within the block. Required for long-running applications."""
    with ExitStack() as exit_stack:
        exit_stack.callback(_scope.reset, _scope.set(exit_stack))
        yield


@contextmanager
def short_lived_shuffles(spark: SparkSession) -> Iterator[None]:
    """Temporarily make Spark delete shuffle files after each action instead of waiting for garbage collection.

    Shuffle disk usage for a job with many `materialize` steps is then bounded by its largest step, not their sum.
    """
    original_value = spark.conf.get(SHUFFLE_CLEANUP_KEY)
    spark.conf.set(SHUFFLE_CLEANUP_KEY, "true")
    try:
        yield
    finally:
        spark.conf.set(SHUFFLE_CLEANUP_KEY, original_value)


def create_scratch_folder(spark: SparkSession) -> str:
    """Create an empty directory shared by all executors, deleted when the `scratch_scope` or application exits."""
    folder = TemporaryFolder(spark, _shared_root(spark))
    if exit_stack := _scope.get():
        exit_stack.callback(folder.discard)
    return folder.path


def materialize(df: DataFrame) -> DataFrame:
    """Compute `df` once by writing it to a scratch Parquet table and reading it back.

    Unlike caching, this survives executor loss, truncates the lineage and gives the planner accurate size statistics.
    """
    spark = df.sparkSession
    path = f"{create_scratch_folder(spark)}/rows"
    df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(path)


class PartitionedLookupTable:
    """A lookup table for streaming micro-batches, written once and hash-partitioned by the lookup key."""

    def __init__(self, df: DataFrame, key: str):
        spark = df.sparkSession
        self._key = key
        self._slice = F.pmod(
            F.xxhash64(key), F.lit(spark.sparkContext.defaultParallelism)
        )
        partitioned_df = df.withColumn("slice", self._slice)
        path = f"{create_scratch_folder(spark)}/rows"
        partitioned_df.hint("rebalance", "slice").write.partitionBy("slice").parquet(
            path
        )
        self._rows = spark.read.schema(partitioned_df.schema).parquet(path)

    def matching(self, batch_df: DataFrame) -> DataFrame:
        """Return the rows whose key appears in `batch_df`, pruning the scan to the partitions of those keys."""
        keys_df = batch_df.select(self._key).distinct()
        partition_filter = F.col("slice").isin(
            keys_df.agg(F.collect_set(self._slice)).first()[0]
        )
        return (
            self._rows.where(partition_filter)
            .drop("slice")
            .join(keys_df, self._key, "left_semi")
        )


def _shared_root(spark: SparkSession) -> str:
    sc = spark.sparkContext
    if root := spark.conf.get(SETTING, None) or sc.getCheckpointDir():
        return root
    if sc.master.partition("[")[0] != "local":
        raise ValueError(f"set {SETTING} to a folder that all executors share")
    return tempfile.gettempdir()
