"""Operators that select and transform DataFrame columns by name."""

from collections.abc import Iterable, Mapping
from functools import reduce

from pyspark.sql import DataFrame

from shelfmark.functions.formats import FieldReader


def select_rename(df: DataFrame, columns: Mapping[str, str]) -> DataFrame:
    """Select, reorder and rename columns, given a mapping from new name to existing name."""
    return df.selectExpr(
        *(f"`{old_name}` AS `{new_name}`" for new_name, old_name in columns.items())
    )


def cast_columns(df: DataFrame, readers: Mapping[str, FieldReader]) -> DataFrame:
    """Parse each named string column with its reader in a single projection, leaving other columns unchanged."""
    return df.withColumns({name: reader(name) for name, reader in readers.items()})


def filter_without_pushdown(df: DataFrame, condition: str) -> DataFrame:
    """Filter without predicate pushdown, for columns that are expensive to compute and also needed downstream.

    Spark would push a plain filter below the projection and compute those columns twice. It leaves an explode in place.
    """
    return df.selectExpr(
        "*", f"explode(if({condition}, array(true), NULL)) AS _kept"
    ).drop("_kept")


def union_batches(batches: Iterable[DataFrame]) -> DataFrame:
    """Union the batches by column name, keeping duplicates and filling missing columns with null."""
    return reduce(
        lambda left, right: left.unionByName(right, allowMissingColumns=True), batches
    )
