"""Audit jobs for a source's price-change history. Jobs write to a scratch folder if no `target` is given."""

from pyspark.sql import DataFrame, SparkSession

from shelfmark.plans.audit import completeness, documents, merge, quality, statistics
from shelfmark.plans.audit.lines import (
    TYPED_FIELDS_SCHEMA,
    get_extract_table,
    write_widened_extract,
    typed_history,
)
from shelfmark.plans.feeds.headers import get_feed_files
from shelfmark.sources.schemas import LINES_TABLE, SCHEMAS
from shelfmark.sources.scratch import create_scratch_folder
from shelfmark.sources.stored import Options, StoredTable
from shelfmark.sources.tables import read_table, read_tables


def audit_documents_backfill(
    spark: SparkSession,
    source: str,
    target: str | None = None,
    format: str = "parquet",
    options: Options = None,
) -> DataFrame:
    """Rebuild and return the priceChangeAudit collection from the full history, with one document per line."""
    collection = documents.get_audit_collection(
        spark, target or create_scratch_folder(spark), format, options
    )
    collection.replace(documents.build_audit_documents(typed_history(spark, source)))
    return collection.read()


def audit_documents_per_key(
    spark: SparkSession,
    source: str,
    target: str | None = None,
    format: str = "parquet",
    options: Options = None,
) -> DataFrame:
    """Rebuild and return the collection with one document per ``_id``, for sinks that require unique keys."""
    collection = documents.get_audit_collection(
        spark, target or create_scratch_folder(spark), format, options
    )
    collection.replace(documents.build_documents_per_key(typed_history(spark, source)))
    return collection.read()


def audit_collection_upsert(
    spark: SparkSession, source: str, target: str | None = None
) -> DataFrame:
    """Upsert inbound deliveries by ``_id``, first seeding the collection from the archive if it does not exist."""
    feed_files = get_feed_files(read_table(spark, source, "feed_files"))
    history = typed_history(spark, source)
    collection = merge.MergedCollection(spark, target or create_scratch_folder(spark))
    if not collection.table.exists():
        collection.merge_delivery(
            history.join(feed_files.where("folder = 'archive'"), "file_id", "left_semi")
        )
    merged_at = collection.merge_delivery(
        history.join(feed_files.where("folder = 'inbound'"), "file_id", "left_semi")
    )
    return collection.read_with_actions(merged_at)


def audit_collection_events(
    spark: SparkSession, source: str, target: str | None = None
) -> DataFrame:
    """Export one JSON document per ``_id``, read the export back and flatten it to an event table."""
    return documents.explode_events(
        audit_documents_per_key(spark, source, target, "json")
    )


def audit_id_conflicts(spark: SparkSession, source: str) -> DataFrame:
    """Find ``_id`` values with conflicting documents, which would lose data in a sink with unique keys."""
    return documents.find_id_conflicts(typed_history(spark, source))


def audit_next_price_extract(
    spark: SparkSession, source: str, target: str | None = None
) -> DataFrame:
    """Write the reporting extract, add the two next-price columns to its schema and return the combined table."""
    extract = get_extract_table(spark, target or create_scratch_folder(spark))
    write_widened_extract(
        *read_tables(spark, source, LINES_TABLE, "feed_files"), extract
    )
    return extract.read()


def audit_delivery_completeness(spark: SparkSession, source: str) -> DataFrame:
    """Check each delivery's lines against the sender's message counters."""
    lines, entries = read_tables(spark, source, LINES_TABLE, "feed_files")
    return completeness.check_delivery_completeness(
        lines, get_feed_files(entries).where("stamp IS NOT NULL")
    )


def audit_sequence_gaps(spark: SparkSession, source: str) -> DataFrame:
    """Find the missing sequence number ranges in each delivery, so that a resend can be requested."""
    return completeness.find_sequence_gaps(read_table(spark, source, LINES_TABLE))


def audit_feed_quarantine(
    spark: SparkSession, source: str, target: str | None = None
) -> DataFrame:
    """Write valid lines to ``passed`` and invalid lines to ``quarantine`` under `target`, and return the failures."""
    target = target or create_scratch_folder(spark)
    valid, invalid = quality.validate(read_table(spark, source, LINES_TABLE))
    StoredTable(
        spark,
        f"{target}/passed",
        f"file_id BIGINT, line_no BIGINT, {TYPED_FIELDS_SCHEMA}",
    ).replace(valid)
    reasons_schema = "malformed ARRAY<STRING>, unpublishable BOOLEAN"
    quarantine = StoredTable(
        spark, f"{target}/quarantine", f"{SCHEMAS[LINES_TABLE]}, {reasons_schema}"
    )
    quarantine.replace(invalid)
    return quarantine.read().select("file_id", "line_no", "malformed", "unpublishable")


def audit_feed_profile(spark: SparkSession, source: str) -> DataFrame:
    """Profile every feed field by month to detect fields that disappear, appear or change format."""
    return quality.profile_fields(read_table(spark, source, LINES_TABLE))


def audit_redelivery_dedup(
    spark: SparkSession, source: str, target: str | None = None
) -> DataFrame:
    """Deduplicate messages, write each first occurrence in full and return its position and occurrence counts."""
    table = StoredTable(
        spark,
        target or create_scratch_folder(spark),
        f"{SCHEMAS[LINES_TABLE]}, copies BIGINT, files BIGINT",
    )
    table.replace(
        quality.deduplicate_messages(
            *read_tables(spark, source, LINES_TABLE, "feed_files")
        )
    )
    return table.read().select("file_id", "line_no", "copies", "files")


def audit_load_reconciliation(spark: SparkSession, source: str) -> DataFrame:
    """Count all feed lines by their outcome in the next load: published, or the reason for exclusion."""
    return quality.summarise_load_outcomes(
        *read_tables(spark, source, LINES_TABLE, "feed_files", "file_check")
    )


def audit_distinct_estimates(spark: SparkSession, source: str) -> DataFrame:
    """Estimate distinct counts of price groups, users and documents per operating group and month, with totals."""
    return statistics.estimate_distinct_counts(typed_history(spark, source))


def price_move_quantiles(spark: SparkSession, source: str) -> DataFrame:
    """Estimate quantiles of the proposed-to-current price ratio per operating group, to set approval thresholds."""
    return statistics.estimate_price_ratio_quantiles(typed_history(spark, source))


def busiest_price_groups(spark: SparkSession, source: str) -> DataFrame:
    """Find the price groups that account for at least 0.1% of the feed lines that have a price group."""
    return statistics.find_frequent_price_groups(typed_history(spark, source))
