"""File feed jobs that run on a source's file listing and control table."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from shelfmark.plans.feeds import archive, freshness, headers, marks
from shelfmark.sources.scratch import create_scratch_folder
from shelfmark.sources.tables import read_table, read_tables


def inbox_scan(spark: SparkSession, source: str) -> DataFrame:
    """Report whether the next run will load each inbox entry of every feed, or why it will be skipped."""
    entries, control = read_tables(spark, source, "feed_files", "file_check")
    inbox = marks.with_load_status(entries.where("folder = 'inbound'"), control)
    return inbox.select("file_id", "feed", "file_name", "stamp", "mark", "status")


def feed_mark_advance(
    spark: SparkSession, source: str, target: str | None = None
) -> DataFrame:
    """Advance each feed's watermark to its latest inbound timestamp. A new control table is seeded from the source."""
    control = marks.ControlTable(spark, target or create_scratch_folder(spark))
    if not control.table.exists():
        control.table.replace(read_table(spark, source, "file_check"))
    return marks.advance_watermarks(
        control,
        marks.find_new_files(read_table(spark, source, "feed_files"), control.read()),
    )


def archive_retention(
    spark: SparkSession, source: str, keep: int = archive.MAX_RETAINED_FILES
) -> DataFrame:
    """Return the archived files, flagging all but the newest `keep` of each feed as expired."""
    files = read_table(spark, source, "feed_files").where(
        "folder = 'archive' AND NOT is_directory"
    )
    return archive.plan_retention(
        files.select("file_id", "feed", "file_name", "modified_at"), keep
    )


def audit_header_drift(spark: SparkSession, source: str) -> DataFrame:
    """Return the audit feed files in which columns were added, removed or reordered."""
    return headers.detect_header_drift(
        headers.get_feed_files(read_table(spark, source, "feed_files"))
    )


def current_marks(spark: SparkSession, source: str) -> DataFrame:
    """Return the watermark of each feed in the control table."""
    return marks.get_feed_watermarks(read_table(spark, source, "file_check"))


def waiting_files(spark: SparkSession, source: str) -> DataFrame:
    """Return the pending files that each feed's next run will load."""
    pending_files = marks.find_new_files(
        *read_tables(spark, source, "feed_files", "file_check")
    )
    return pending_files.select("file_id", "feed", "file_name", "stamp", "mark")


def feed_freshness(
    spark: SparkSession,
    source: str,
    time: datetime = freshness.REPORT_TIME,
    grace: float = freshness.GRACE_FACTOR,
) -> DataFrame:
    """Report each feed's median gap between files and whether the next file is overdue at `time`."""
    return freshness.check_feed_freshness(
        *read_tables(spark, source, "feed_files", "file_check"), time, grace
    )
