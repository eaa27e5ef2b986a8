"""Read source tables by name.

A *source* is a catalog namespace such as ``warehouse.pricing`` or, if it contains a slash, a folder that holds each
table as ``<name>.parquet``.
"""

from string import Formatter
from typing import Any

from pyspark.sql import DataFrame, SparkSession

from shelfmark.sources.schemas import SCHEMAS


def read_table(spark: SparkSession, source: str, name: str) -> DataFrame:
    """Read a full table from the source."""
    if "/" not in source:
        return spark.table(f"{source}.{name}")
    return spark.read.schema(SCHEMAS[name]).parquet(
        f"{source.rstrip('/')}/{name}.parquet"
    )


def read_tables(spark: SparkSession, source: str, *names: str) -> list[DataFrame]:
    """Read several tables from the source, in the order given."""
    return [read_table(spark, source, name) for name in names]


def run_warehouse_query(
    spark: SparkSession, source: str, sql: str, **parameters: Any
) -> DataFrame:
    """Run a SELECT that references source tables as ``{table}`` and parameters as ``:name``."""
    table_names = {name for _, name, _, _ in Formatter().parse(sql) if name}
    return spark.sql(
        sql,
        args=parameters,
        **{name: read_table(spark, source, name) for name in table_names},
    )
