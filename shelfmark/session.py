"""Spark session setup for the CLI."""

from collections.abc import Iterator, Mapping
from contextlib import contextmanager

from pyspark.sql import SparkSession

STARTUP_SETTINGS = {
    "spark.ui.enabled": "false",
    # Recording a Python call site for each expression takes longer than planning the query.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}

RECOMMENDED_SETTINGS = {
    "spark.sql.session.timeZone": "UTC",
    # Split skewed join partitions even if that introduces an extra shuffle.
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    # The vectorized reader buffers 4,096 rows, too many when each is an audit document with thousands of events.
    "spark.sql.parquet.enableNestedColumnVectorizedReader": "false",
    # The streaming queries never evict keys, so keep their state on disk rather than on the heap.
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}


def build_session(
    app_name: str, master: str | None = None, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Start a session and apply any recommended settings the cluster leaves unset. They do not affect job results."""
    builder = SparkSession.builder.appName(app_name).config(
        map={**STARTUP_SETTINGS, **(settings or {})}
    )
    spark = (builder.master(master) if master else builder).getOrCreate()
    spark_conf = spark.sparkContext.getConf()
    for key, value in RECOMMENDED_SETTINGS.items():
        if not spark_conf.contains(key):
            spark.conf.set(key, value)
    return spark


@contextmanager
def lowered_settings(spark: SparkSession, limits: Mapping[str, int]) -> Iterator[None]:
    """Temporarily cap count or byte-size settings at `limits`, restoring the original values on exit."""
    original_values = {key: spark.conf.get(key) for key in limits}
    parse_size = (
        spark.sparkContext._jvm.org.apache.spark.network.util.JavaUtils.byteStringAsBytes
    )
    try:
        for key, limit in limits.items():
            spark.conf.set(key, min(parse_size(original_values[key]), limit))
        yield
    finally:
        for key, value in original_values.items():
            spark.conf.set(key, value)
