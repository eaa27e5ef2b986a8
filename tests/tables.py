"""Helpers for building small source tables in tests. All names, addresses and text are synthetic."""

import gzip
from collections.abc import Iterable, Mapping
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from shelfmark.sources.schemas import SCHEMAS

ACTIVE_RECORD_FLAGS = {"dw_current_version_ind": True, "dw_logical_delete_ind": False}


def create_arrow_table(name: str, rows: Iterable[Mapping]) -> pa.Table:
    """Create an Arrow table with the named table's schema, filling missing columns with null."""
    return pa.Table.from_pylist(
        list(rows), to_arrow_schema(StructType.fromDDL(SCHEMAS[name]))
    )


def table(spark: SparkSession, name: str, *rows: Mapping) -> DataFrame:
    return spark.createDataFrame(create_arrow_table(name, rows))


def create_dataframe(
    spark: SparkSession, schema: str, rows: Iterable[tuple]
) -> DataFrame:
    arrow_schema = to_arrow_schema(StructType.fromDDL(schema))
    records = [dict(zip(arrow_schema.names, row)) for row in rows]
    return spark.createDataFrame(pa.Table.from_pylist(records, arrow_schema))


def write_source(folder: Path, **tables: Iterable[Mapping]) -> str:
    """Write every source table to `folder` as Parquet; omitted tables are written empty."""
    folder.mkdir(exist_ok=True)
    for name in SCHEMAS:
        pq.write_table(
            create_arrow_table(name, tables.get(name, [])), folder / f"{name}.parquet"
        )
    return str(folder)


def make_audit_lines(*line_overrides: Mapping) -> list[dict]:
    """Build numbered audit lines that default to the same file and price change."""
    defaults = {
        "file_id": 1,
        "rog": "NW",
        "price_area": "01",
        "price_group_id": "G1",
        "new_price": "2.00",
        "new_price_effective_date": "2024-03-10",
        "workflow_state": "APPROVED",
        "workflow_time_stamp": "2024-03-01 10:00:00",
        "export_time_stamp": "2024-03-01 11:00:00",
    }
    return [
        {**defaults, "line_no": line_no, **overrides}
        for line_no, overrides in enumerate(line_overrides, 1)
    ]


def make_delivery_name(timestamp: int | str, suffix: str = ".csv.gz") -> str:
    return f"PRICE_CHG_AUD_{timestamp}{suffix}"


def write_gzip(path: Path, *lines: str) -> str:
    path.parent.mkdir(exist_ok=True)
    path.write_bytes(gzip.compress("".join(f"{line}\n" for line in lines).encode()))
    return str(path)


def write_delivery(folder: Path | str, timestamp: int | str, *price_groups: str) -> str:
    """Write a delivery file with one line per price group and return its file name."""
    lines = (f"NW|{group}|2024-01-05 10:00:00" for group in price_groups)
    write_gzip(
        Path(folder, make_delivery_name(timestamp)),
        "ROG|PRICE_GROUP_ID|EXPORT_TIME_STAMP",
        *lines,
    )
    return make_delivery_name(timestamp)
