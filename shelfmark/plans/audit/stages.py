"""Individual stages of the audit load, run on the stored history to inspect intermediate results."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfmark.functions.keys import hash_columns
from shelfmark.operators.joins import lookup_table
from shelfmark.plans.audit import documents
from shelfmark.plans.audit.lines import build_audit_extract, typed_history, cast_lines
from shelfmark.plans.audit.load import get_staging_table
from shelfmark.plans.feeds.headers import get_feed_files
from shelfmark.sources.schemas import LINE_FIELDS, LINES_TABLE
from shelfmark.sources.scratch import create_scratch_folder
from shelfmark.sources.stored import InputFile
from shelfmark.sources.tables import read_table

FOLDERS = ("archive", "inbound")


def reporting_fields(spark: SparkSession, source: str) -> DataFrame:
    """Return the 19 typed fields used by the audit documents and the reporting extract."""
    return build_audit_extract(read_table(spark, source, LINES_TABLE))


def line_document_ids(spark: SparkSession, source: str) -> DataFrame:
    """Return the document ``_id`` of each publishable line."""
    return documents.build_document_parts(typed_history(spark, source)).select(
        "file_id", "line_no", "_id"
    )


def events_per_id(spark: SparkSession, source: str) -> DataFrame:
    """Return the sorted workflow events for each price area, price group and export date."""
    return documents.aggregate_audit_events(typed_history(spark, source))


def staged_history(
    spark: SparkSession, source: str, target: str | None = None
) -> DataFrame:
    """Truncate the staging table, append the archived and inbound lines, and return its contents."""
    staging = get_staging_table(spark, target or create_scratch_folder(spark))
    staging.clear()
    for folder in FOLDERS:
        staging.append(cast_lines(_read_delivered_lines(spark, source, folder)))
    return staging.read()


def appended_history(
    spark: SparkSession, source: str, target: str | None = None
) -> DataFrame:
    """Append the archived and inbound deliveries to a JSON collection in two runs, and return its contents.

    Previously loaded deliveries, matched by file name, line count and checksum, are skipped. The output is
    gzipped because every document repeats the field names and all events for its ``_id``.
    """
    collection = documents.get_audit_collection(
        spark, target or create_scratch_folder(spark), "json", {"compression": "gzip"}
    )
    checksum = F.sum(hash_columns(LINE_FIELDS)["low"].cast("decimal(38, 0)")).cast(
        "string"
    )
    for folder in FOLDERS:
        lines = _read_delivered_lines(spark, source, folder)
        input_files = {
            InputFile(*row)
            for row in lines.groupBy("file_name").agg(F.count("*"), checksum).collect()
        }
        loaded_files = (
            collection.inputs(named=[file.name for file in input_files]) & input_files
        )
        if input_files - loaded_files:
            new_lines = cast_lines(
                lines.where(
                    ~F.col("file_name").isin([file.name for file in loaded_files])
                )
            )
            collection.append(
                documents.build_audit_documents(new_lines),
                inputs=sorted(input_files - loaded_files),
            )
    return collection.read()


def _read_delivered_lines(spark: SparkSession, source: str, folder: str) -> DataFrame:
    feed_files = get_feed_files(read_table(spark, source, "feed_files")).where(
        f"folder = '{folder}'"
    )
    file_names = lookup_table(
        feed_files.select("file_id", "file_name"), 64 + F.length("file_name")
    )
    return (
        read_table(spark, source, LINES_TABLE)
        .join(file_names, "file_id")
        .select("file_name", *LINE_FIELDS)
    )
