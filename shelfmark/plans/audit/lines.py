"""Cast raw audit feed lines to typed columns."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfmark.functions.formats import as_day_of_time, as_integer, as_number, as_text
from shelfmark.operators.columns import cast_columns, select_rename
from shelfmark.plans.feeds.headers import parse_header_names
from shelfmark.sources.schemas import LINE_FIELDS, LINES_TABLE
from shelfmark.sources.stored import StoredTable
from shelfmark.sources.tables import read_table

# Parsers for non-text fields. The collection schema defines the calculated price as an integer, so its cents are lost.
FORMATTED_FIELDS = {
    "price_area": as_integer,
    "new_price": as_number,
    "current_price": as_number,
    "calculated_price": as_integer,
    "current_cost": as_number,
    "future_cost": as_number,
    "multi_factor_price": as_number,
    "multi_factor_quantity": as_number,
    "workflow_time_stamp": as_day_of_time,
    "export_time_stamp": as_day_of_time,
    "msgseqnbr": as_integer,
    "totalmsgcount": as_integer,
}
FIELD_READERS = {name: FORMATTED_FIELDS.get(name, as_text) for name in LINE_FIELDS}

_READER_TYPES = {
    as_text: "STRING",
    as_number: "DOUBLE",
    as_integer: "INT",
    as_day_of_time: "DATE",
}
FIELD_TYPES = {name: _READER_TYPES[reader] for name, reader in FIELD_READERS.items()}
TYPED_FIELDS_SCHEMA = ", ".join(
    f"{name} {field_type}" for name, field_type in FIELD_TYPES.items()
)

# The fields of the reporting extract, in order. Only newer deliveries have the two next-price fields.
EXTRACT_FIELDS = (
    "rog",
    "price_area",
    "price_group_id",
    "new_price",
    "new_price_effective_date",
    "next_price",
    "next_price_effective_date",
    "current_price",
    "calculated_price",
    "current_cost",
    "current_cost_effective_date",
    "future_cost",
    "future_cost_effective_date",
    "multi_factor_price",
    "multi_factor_quantity",
    "workflow_state",
    "workflow_time_stamp",
    "export_time_stamp",
    "workflow_transition_comments",
)


def cast_lines(lines_df: DataFrame) -> DataFrame:
    """Cast each field to its type. Empty and malformed values become null, and no rows are dropped."""
    return cast_columns(lines_df, FIELD_READERS)


def typed_history(spark: SparkSession, source: str) -> DataFrame:
    """Read all price-change lines from the source and cast their fields."""
    return cast_lines(read_table(spark, source, LINES_TABLE))


def build_audit_extract(lines_df: DataFrame) -> DataFrame:
    """Select the typed reporting fields of each line and rename them to upper case."""
    column_mapping = {"file_id": "file_id", "line_no": "line_no"} | {
        name.upper(): name for name in EXTRACT_FIELDS
    }
    return select_rename(cast_lines(lines_df), column_mapping)


def get_extract_table(spark: SparkSession, path: str) -> StoredTable:
    """Return the reporting extract table with its full schema."""
    fields_ddl = ", ".join(
        f"{name.upper()} {FIELD_TYPES[name]}" for name in EXTRACT_FIELDS
    )
    return StoredTable(spark, path, f"file_id BIGINT, line_no BIGINT, {fields_ddl}")


def write_widened_extract(
    lines_df: DataFrame, entries_df: DataFrame, extract_table: StoredTable
) -> None:
    """Overwrite the extract with legacy deliveries, omitting the next-price columns, then append newer ones in full.

    The schema evolves without rewriting the legacy rows, which read as null in the added columns.
    """
    new_schema_files_df = entries_df.where(
        F.array_contains(parse_header_names(), "NEXT_PRICE")
    ).select("file_id")
    legacy_df = build_audit_extract(
        lines_df.join(new_schema_files_df, "file_id", "left_anti")
    ).drop("NEXT_PRICE", "NEXT_PRICE_EFFECTIVE_DATE")
    extract_table.replace(legacy_df)
    extract_table.append(
        build_audit_extract(lines_df.join(new_schema_files_df, "file_id", "left_semi"))
    )
