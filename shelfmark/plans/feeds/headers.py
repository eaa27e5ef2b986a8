"""Track schema drift in the audit feed's file headers."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shelfmark.functions.keys import extract_file_timestamp
from shelfmark.operators.sequences import with_previous
from shelfmark.plans.feeds.marks import AUDIT_FEED


def get_feed_files(entries: DataFrame, feed: str = AUDIT_FEED) -> DataFrame:
    """Return the feed's files from all folders, with the file name timestamp in a nullable ``stamp`` column."""
    return entries.where((F.col("feed") == feed) & ~F.col("is_directory")).withColumn(
        "stamp", extract_file_timestamp("file_name")
    )


def parse_header_names(header_col: str = "header_line") -> Column:
    """Split a header into distinct column names, in order of first occurrence."""
    return F.array_distinct(F.split(header_col, r"\|"))


def detect_header_drift(files: DataFrame) -> DataFrame:
    """Report header changes between consecutive timestamped files from `get_feed_files`."""
    valid_files = files.select("feed", "file_id", "stamp", "header_line").dropna()
    day = F.expr("stamp DIV 1000000")
    lagged = with_previous(
        valid_files, ["feed"], ["stamp", "file_id"], day, ["file_id", "header_line"]
    )
    old_names = parse_header_names("previous.header_line")
    new_names = parse_header_names()
    return lagged.where("header_line != previous.header_line").select(
        "file_id",
        "stamp",
        F.col("previous.file_id").alias("previous_file_id"),
        F.sort_array(F.array_except(new_names, old_names)).alias("added"),
        F.sort_array(F.array_except(old_names, new_names)).alias("removed"),
        (
            F.array_intersect(old_names, new_names)
            != F.array_intersect(new_names, old_names)
        ).alias("reordered"),
    )


def summarize_delivered_columns(files: DataFrame) -> DataFrame:
    """Count the timestamped files containing each ``column_name``, with their first and last timestamps."""
    return (
        files.where("stamp IS NOT NULL")
        .select("stamp", F.explode(parse_header_names()).alias("column_name"))
        .groupBy("column_name")
        .agg(
            F.count("*").alias("deliveries"),
            F.min("stamp").alias("first_stamp"),
            F.max("stamp").alias("last_stamp"),
        )
    )
