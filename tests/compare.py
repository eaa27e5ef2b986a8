"""Compare a Spark result with a DuckDB reference query over the same tables."""

from collections import Counter
from datetime import UTC, datetime
from typing import Any

import duckdb
import pyarrow as pa
from pyspark.sql import DataFrame

from shelfmark.sources.schemas import SCHEMAS

RUN_TIMESTAMP_COLUMNS = ("createdTimestamp", "updatedTimestamp")


def run_sql(source: str, sql: str) -> pa.Table:
    with duckdb.connect() as connection:
        connection.execute("SET TimeZone = 'UTC'")
        for name in SCHEMAS:
            connection.execute(
                f"CREATE VIEW {name} AS FROM read_parquet('{source}/{name}.parquet')"
            )
        return connection.sql(sql).to_arrow_table()


def to_multiset(table: pa.Table) -> Counter:
    """Return the rows as a multiset, with timestamps in UTC and doubles rounded so summation order does not matter."""
    return Counter(_normalize_value(row) for row in table.to_pylist())


def _normalize_value(value: Any) -> Any:
    match value:
        case dict():
            return tuple((name, _normalize_value(item)) for name, item in value.items())
        case list():
            return tuple(map(_normalize_value, value))
        case float():
            return float(f"{value:.11g}")
        case datetime() if value.tzinfo:
            return value.astimezone(UTC).replace(tzinfo=None)
        case _:
            return value


def assert_same_rows(actual: pa.Table, expected: pa.Table) -> None:
    assert actual.column_names == expected.column_names
    actual_rows = to_multiset(actual)
    expected_rows = to_multiset(expected)
    missing = sorted(expected_rows - actual_rows, key=str)
    surplus = sorted(actual_rows - expected_rows, key=str)
    assert (
        not missing and not surplus
    ), f"{len(missing)} missing: {missing[:2]}\n{len(surplus)} surplus: {surplus[:2]}"


def assert_matches_sql(df: DataFrame, source: str, sql: str) -> None:
    """Assert that `df` has the same columns and rows as the SQL result, ignoring run timestamps."""
    expected = run_sql(source, sql)
    assert expected.num_rows, "the tables give this comparison nothing to check"
    assert_same_rows(df.drop(*RUN_TIMESTAMP_COLUMNS).toArrow(), expected)


def rows(df: DataFrame) -> list[tuple]:
    """Collect the rows as sorted tuples for comparison with a literal."""
    return [tuple(row) for row in df.orderBy(*df.columns).collect()]
