"""Data quality checks for the raw audit feed: malformed values, field drift, duplicate messages and skipped lines."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfmark.functions.arrays import matching_labels
from shelfmark.functions.formats import as_day_of_time, as_text
from shelfmark.functions.keys import hash_columns
from shelfmark.operators.columns import filter_without_pushdown
from shelfmark.plans.audit.documents import PUBLISHABLE
from shelfmark.plans.audit.lines import FORMATTED_FIELDS, cast_lines
from shelfmark.plans.feeds.headers import get_feed_files
from shelfmark.plans.feeds.marks import with_load_status
from shelfmark.sources.schemas import LINE_FIELDS


def validate(lines_df: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Split lines into typed valid rows and raw malformed or unpublishable rows with their rejection reasons."""
    cast_failures = {
        name: F.expr(f"{name} IS NULL AND raw.{name} != ''")
        for name in sorted(FORMATTED_FIELDS)
    }
    reasons = {
        "malformed": matching_labels(cast_failures),
        "unpublishable": ~F.expr(PUBLISHABLE),
    }
    flagged_df = cast_lines(lines_df.withColumn("raw", F.struct("*"))).withColumns(
        reasons
    )
    valid_df = filter_without_pushdown(
        flagged_df, "size(malformed) = 0 AND NOT unpublishable"
    )
    invalid_df = filter_without_pushdown(
        flagged_df, "size(malformed) > 0 OR unpublishable"
    )
    return valid_df.select(lines_df.columns), invalid_df.select("raw.*", *reasons)


def profile_fields(lines_df: DataFrame) -> DataFrame:
    """Profile each field by export month: empty count, plus exact distinct count and length range of other values."""
    month = F.trunc(as_day_of_time("export_time_stamp"), "month").alias("export_month")
    fields_df = lines_df.select(
        month, *(as_text(name).alias(name) for name in LINE_FIELDS)
    )
    unpivoted_df = fields_df.unpivot(
        "export_month", list(LINE_FIELDS), "field_name", "value"
    )
    return (
        unpivoted_df.groupBy("export_month", "field_name", "value")
        .count()
        .groupBy("export_month", "field_name")
        .agg(
            F.expr("sum(count) AS line_count"),
            F.expr("sum(if(value IS NULL, count, 0)) AS empty_count"),
            F.expr("count(value) AS distinct_count"),
            F.expr("min(length(value)) AS min_length"),
            F.expr("max(length(value)) AS max_length"),
        )
    )


def deduplicate_messages(lines_df: DataFrame, entries_df: DataFrame) -> DataFrame:
    """Keep the first copy of each message to arrive on the file share, adding ``copies`` and ``files`` counts.

    Files missing from the listing sort last. Duplicates are detected by hash, so the full rows are shuffled only
    once, on a unique join key.
    """
    per_file_df = lines_df.groupBy(
        hash_columns(LINE_FIELDS).alias("message"), "file_id"
    ).agg(F.min("line_no").alias("line_no"), F.count("*").alias("copies"))
    messages_df = (
        per_file_df.join(entries_df.select("file_id", "modified_at"), "file_id", "left")
        .groupBy("message.high", "message.low")
        .agg(
            F.expr(
                "min(struct(modified_at IS NULL, modified_at, file_id, line_no)) AS first"
            ),
            F.sum("copies").alias("copies"),
            F.count("*").alias("files"),
        )
    )
    earliest_df = messages_df.select(
        "first.file_id", "first.line_no", "copies", "files"
    )
    return lines_df.join(earliest_df, ["file_id", "line_no"])


def summarise_load_outcomes(
    lines_df: DataFrame, entries_df: DataFrame, control_df: DataFrame
) -> DataFrame:
    """Count lines and files per operating group and next-load outcome: published, or the first skip reason."""
    line_outcome_sql = """CASE WHEN price_group_id IS NULL THEN 'no_group'
                      WHEN export_time_stamp IS NULL THEN 'no_export_date'
                      ELSE 'published' END AS line_outcome"""
    file_outcome_sql = """CASE WHEN folder IS NULL THEN 'unlisted'
                      WHEN folder != 'inbound' THEN 'archived'
                      WHEN status != 'new' THEN status
                      ELSE line_outcome END AS outcome"""
    return (
        cast_lines(lines_df)
        .groupBy("file_id", "rog", F.expr(line_outcome_sql))
        .count()
        .join(
            with_load_status(get_feed_files(entries_df), control_df), "file_id", "left"
        )
        .groupBy("rog", F.expr(file_outcome_sql))
        .agg(
            F.sum("count").alias("line_count"),
            F.count_distinct("file_id").alias("files"),
        )
    )
