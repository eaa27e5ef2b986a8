"""Feed freshness checks: how often each feed delivers and whether its next file is overdue."""

from datetime import UTC, datetime

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from shelfmark.functions.formats import as_timestamp
from shelfmark.functions.keys import FILE_TIMESTAMP_PATTERN
from shelfmark.operators.sequences import with_previous

REPORT_TIME = datetime(2025, 1, 1, tzinfo=UTC)
GRACE_FACTOR = 2.0


def check_feed_freshness(
    entries: DataFrame, control: DataFrame, report_time: datetime, grace_factor: float
) -> DataFrame:
    """Return the file count, median delivery gap and ``status`` of each feed in the listing or control table.

    Only valid UTC file timestamps up to `report_time` are considered. A feed is ``overdue`` if its latest timestamp
    is older than `grace_factor` times its median gap, ``unknown`` if it has only one distinct timestamp, and
    ``no_files`` if it has none. A naive `report_time` is treated as UTC.
    """
    now = int(
        (
            report_time if report_time.tzinfo else report_time.replace(tzinfo=UTC)
        ).timestamp()
    )
    digits = F.regexp_extract("file_name", FILE_TIMESTAMP_PATTERN, 1)
    formatted_time = F.regexp_replace(
        digits, "(....)(..)(..)(..)(..)(..)", "$1-$2-$3 $4:$5:$6"
    )
    file_times = entries.where("NOT is_directory").select(
        "feed", formatted_time.alias("time")
    )
    timestamps = (
        file_times.groupBy("feed", F.unix_seconds(as_timestamp("time")).alias("second"))
        .count()
        .where(f"second <= {now}")
    )
    feed_stats = timestamps.groupBy("feed").agg(
        F.sum("count").alias("files"), F.max("second").alias("latest")
    )

    feeds = (
        entries.select("feed").union(control.select("file_name")).dropna().distinct()
    )
    status = (
        F.when(F.isnull("files"), "no_files")
        .when(F.isnull("gap"), "unknown")
        .when(now - F.col("latest") > grace_factor * F.col("gap"), "overdue")
        .otherwise("on_time")
    )
    return (
        feeds.join(feed_stats, "feed", "left")
        .join(_compute_median_gaps(timestamps), "feed", "left")
        .select(
            "feed",
            F.zeroifnull("files").alias("file_count"),
            F.timestamp_seconds("latest").alias("last_time"),
            F.col("gap").alias("usual_gap_seconds"),
            F.timestamp_seconds(F.col("latest") + F.col("gap")).alias("next_due"),
            status.alias("status"),
        )
    )


def _compute_median_gaps(timestamps: DataFrame) -> DataFrame:
    """Compute each feed's lower median gap. Gaps are computed in daily buckets, and only distinct values are ranked."""
    lagged = with_previous(
        timestamps, ["feed"], ["second"], F.floor(F.col("second") / 86400), ["second"]
    )
    histogram = (
        lagged.dropna()
        .groupBy("feed", F.expr("second - previous.second").alias("gap"))
        .count()
    )
    feed_window = Window.partitionBy("feed")
    reaches_median = 2 * F.sum("count").over(feed_window.orderBy("gap")) >= F.sum(
        "count"
    ).over(feed_window)
    return (
        histogram.withColumn("past_half", reaches_median)
        .where("past_half")
        .groupBy("feed")
        .agg(F.min("gap").alias("gap"))
    )
