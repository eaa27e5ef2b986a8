"""Archiving and retention of consumed files.

This module never deletes files. Files that exceed the retention limit or are replaced by a newer file of the same name
move to the archive's ``_expired`` subfolder. The archive owner decides whether to delete the paths returned by
`list_expired_paths`.
"""

import time
from collections.abc import Iterable
from concurrent.futures import ThreadPoolExecutor
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from shelfmark.functions.keys import extract_file_timestamp
from shelfmark.sources.files import CONCURRENT_CALLS, Folder, read_file_manifest

MAX_RETAINED_FILES = 30
EXPIRED_FOLDER = "_expired"


def plan_retention(files: DataFrame, max_files: int = MAX_RETAINED_FILES) -> DataFrame:
    """Flag all but the newest `max_files` files of each ``feed`` as ``expired``, breaking ties by ascending name.

    Only retained files are ranked, so each task shuffles at most `max_files` rows per feed for the window.
    """
    newest_first = Window.partitionBy("feed").orderBy(
        F.desc("modified_at"), "file_name"
    )
    retained = files.select(
        "feed", "file_name", F.row_number().over(newest_first).alias("place")
    ).where(f"place <= {max_files}")
    return files.join(retained, ["feed", "file_name"], "left").select(
        *files.columns, F.isnull("place").alias("expired")
    )


def trim_archive(
    spark: SparkSession, archive: str, max_files: int = MAX_RETAINED_FILES
) -> None:
    """Expire all but the newest `max_files` files in an archive folder, breaking ties by ascending name."""
    excess_files = (
        read_file_manifest(spark, archive)
        .orderBy(F.desc("modified_at"), "file_name")
        .offset(max_files)
        .collect()
    )
    if excess_files:
        _expire_files(Folder(spark, archive), [file.file_name for file in excess_files])


def list_expired_paths(spark: SparkSession, archive: str) -> list[str]:
    """List the paths of expired or replaced files that the archive owner has not yet deleted."""
    folder = Folder(spark, archive)
    return [f"{folder.path}/{path}" for path in folder.paths(f"{EXPIRED_FOLDER}/*/*")]


def _expire_files(archive: Folder, names: Iterable[str]) -> None:
    batch_folder = f"{EXPIRED_FOLDER}/{uuid4().hex}"
    archive.create(batch_folder)
    for name in names:
        archive.move(name, f"{archive.path}/{batch_folder}/{name}")


def list_timestamped_files(spark: SparkSession, folder: str) -> DataFrame:
    """Return a folder's manifest with the timestamp from each file name in a nullable ``stamp`` column."""
    return read_file_manifest(spark, folder).withColumn(
        "stamp", extract_file_timestamp("file_name")
    )


def archive_new_files(
    spark: SparkSession, inbox: str, archive: str, watermark: int
) -> None:
    """Archive inbox files timestamped after `watermark`, leaving all other entries in place."""
    new_files = (
        list_timestamped_files(spark, inbox)
        .where(F.col("stamp") > watermark)
        .select("file_name")
    )
    archive_files(
        spark, inbox, archive, (file.file_name for file in new_files.collect())
    )


def archive_files(
    spark: SparkSession, inbox: str, archive: str, names: Iterable[str]
) -> None:
    """Move files from the inbox to the archive, assigning them the latest modification times in name order.

    Files are renamed, so this process never reads their contents. An archived file of the same name is expired.
    """
    if not (names := sorted(names)):
        return
    source = Folder(spark, inbox)
    target = Folder(spark, archive)
    target.create()
    latest_ms = (
        read_file_manifest(spark, archive)
        .selectExpr("max(unix_millis(modified_at))")
        .first()[0]
        or 0
    )
    start_ms = max(latest_ms + 1, time.time_ns() // 1_000_000)

    def archive_file(offset_ms: int, name: str) -> None:
        if target.exists(name):
            _expire_files(target, [name])
        source.set_modified(name, start_ms + offset_ms)
        source.move(name, f"{target.path}/{name}")

    with ThreadPoolExecutor(CONCURRENT_CALLS) as pool:
        list(pool.map(archive_file, range(len(names)), names))


def locate_entries(entries: DataFrame, inbox: str, archive: str) -> DataFrame:
    """Reconcile an earlier feed listing with its folders, returning each entry's ``consumed`` flag and location.

    ``ends_in`` is ``deleted`` if the file is missing from the archive or was replaced by a newer one of the same name.
    """
    spark = entries.sparkSession
    inbox_files = read_file_manifest(spark, inbox).selectExpr(
        "file_name", "true AS in_inbox"
    )
    archived_files = read_file_manifest(spark, archive).selectExpr(
        "file_name", "modified_at AS archived_at"
    )
    ends_in = """CASE WHEN consumed THEN if(archived_at IS NULL, 'deleted', 'archive')
                      WHEN is_directory OR folder != 'archive' OR archived_at <= modified_at THEN folder
                      ELSE 'deleted' END AS ends_in"""
    return (
        entries.join(inbox_files, "file_name", "left")
        .join(archived_files, "file_name", "left")
        .withColumn(
            "consumed",
            F.expr("folder = 'inbound' AND NOT is_directory AND in_inbox IS NULL"),
        )
        .selectExpr("file_id", "file_name", "consumed", ends_in)
    )
