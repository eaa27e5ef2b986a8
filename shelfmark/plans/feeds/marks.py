"""Watermarks for incremental loads: each feed's last loaded file timestamp determines what the next run loads."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfmark.functions.keys import extract_file_timestamp
from shelfmark.operators.joins import null_safe_join
from shelfmark.sources.catalog import open_table
from shelfmark.sources.schemas import SCHEMAS
from shelfmark.sources.scratch import materialize
from shelfmark.sources.stored import StoredTable

# The audit feed's name in the listing and in the control table.
AUDIT_FEED = "pchg_audit"


class ControlTable:
    """Watermark table with the feed name in ``file_name`` and its last loaded timestamp in ``uploaded_time``.

    `location` is a catalog table name or, if it contains a slash, a folder path.
    """

    def __init__(self, spark: SparkSession, location: str):
        self.spark, self.where = spark, location
        self.table = open_table(spark, location, SCHEMAS["file_check"])
        if isinstance(self.table, StoredTable):
            self.table.adopt_plain_files()

    def read(self) -> DataFrame:
        """Read the control table."""
        return self.table.read()

    def mark(self, feed: str) -> int:
        """Return the feed's watermark, or 0 if it has none."""
        return (
            self.read()
            .where(F.col("file_name") == feed)
            .agg(F.max("uploaded_time"))
            .first()[0]
            or 0
        )

    def set_mark(self, feed: str, watermark: int) -> None:
        """Upsert the feed's watermark, leaving the rows of other feeds unchanged."""
        other_feeds = self.read().where(~F.col("file_name").eqNullSafe(feed))
        new_row = self.spark.sql(
            "SELECT ? AS file_name, CAST(? AS BIGINT) AS uploaded_time",
            [feed, watermark],
        )
        self.table.replace(
            other_feeds.unionByName(new_row, allowMissingColumns=True).coalesce(1)
        )


def get_feed_watermarks(control: DataFrame) -> DataFrame:
    """Return the watermark (``mark``) of each ``feed`` in the control table: its maximum timestamp, or 0."""
    valid_rows = control.where("file_name IS NOT NULL")
    return valid_rows.groupBy(F.col("file_name").alias("feed")).agg(
        F.expr("coalesce(max(uploaded_time), 0) AS mark")
    )


def with_load_status(entries: DataFrame, control: DataFrame) -> DataFrame:
    """Add each entry's ``stamp``, its feed's ``mark`` and a ``status``; only ``new`` entries are loaded."""
    status = """CASE WHEN is_directory THEN 'directory'
                     WHEN stamp IS NULL THEN 'unstamped'
                     WHEN stamp <= mark THEN 'late'
                     ELSE 'new' END"""
    return (
        null_safe_join(entries, get_feed_watermarks(control), ["feed"], "left")
        .withColumns(
            {"stamp": extract_file_timestamp("file_name"), "mark": F.zeroifnull("mark")}
        )
        .withColumn("status", F.expr(status))
    )


def find_new_files(entries: DataFrame, control: DataFrame) -> DataFrame:
    """Return the inbound files timestamped strictly after their feed's watermark."""
    return (
        with_load_status(entries.where("folder = 'inbound'"), control)
        .where("status = 'new'")
        .drop("status")
    )


def advance_watermarks(control: ControlTable, loaded_files: DataFrame) -> DataFrame:
    """Advance each feed's stored watermark to its maximum ``stamp`` in `loaded_files`; return old and new values."""
    load_stats = loaded_files.groupBy("feed").agg(
        F.max("stamp").alias("stamp"), F.count("*").alias("files")
    )
    changes = (
        get_feed_watermarks(control.read())
        .join(load_stats, "feed", "full")
        .selectExpr(
            "feed AS file_name",
            "coalesce(mark, 0) AS old_mark",
            "greatest(mark, stamp) AS uploaded_time",
            "coalesce(files, 0) AS files_loaded",
            "CASE WHEN mark IS NULL THEN 'inserted' WHEN stamp > mark THEN 'advanced' ELSE 'unchanged' END AS action",
        )
    )
    changes = materialize(changes)
    control.table.replace(changes.select("file_name", "uploaded_time"))
    return (
        changes.drop("uploaded_time")
        .join(control.read(), "file_name")
        .select(changes.columns)
    )
