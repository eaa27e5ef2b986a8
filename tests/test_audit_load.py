"""Integration tests for the incremental audit load on the local filesystem."""

import os
from dataclasses import replace
from hashlib import sha256
from pathlib import Path

import pyarrow.parquet as pq
import pytest

from shelfmark.plans.audit.load import AuditLoad, RunReport
from shelfmark.plans.feeds.archive import archive_files
from tests.compare import rows
from tests.tables import create_arrow_table, write_delivery, make_delivery_name

WATERMARK = 20240115000000


@pytest.fixture
def load(spark, tmp_path) -> AuditLoad:
    watermarks = [
        {"file_name": "pchg_audit", "uploaded_time": WATERMARK},
        {"file_name": "other", "uploaded_time": 5},
    ]
    (tmp_path / "control").mkdir()
    pq.write_table(
        create_arrow_table("file_check", watermarks),
        tmp_path / "control" / "marks.parquet",
    )
    return AuditLoad(
        spark,
        *(
            str(tmp_path / name)
            for name in ("inbox", "archive", "control", "target", "staging")
        ),
    )


def names(folder: str) -> list[str]:
    return sorted(path.name for path in Path(folder).iterdir() if path.is_file())


def published(load: AuditLoad) -> list[tuple]:
    return rows(
        load.collection.read().selectExpr(
            "_id.priceGroupId", "size(auditEvents) AS events"
        )
    )


def test_run_loads_only_files_after_watermark_and_is_idempotent(load):
    new_files = [
        write_delivery(load.inbox, WATERMARK + 2, "G1"),
        write_delivery(load.inbox, WATERMARK + 1, "G1", ""),
        write_delivery(load.inbox, WATERMARK + 3),
    ]
    skipped_files = [
        write_delivery(load.inbox, WATERMARK, "late"),
        write_delivery(load.inbox, "2024011X000000", "unstamped"),
    ]

    assert load.run() == RunReport(
        WATERMARK,
        WATERMARK + 3,
        3,
        1,
        lines_staged=3,
        documents=2,
        events=4,
        expired=[],
    )
    assert (names(load.inbox), names(load.archive)) == (
        sorted(skipped_files),
        sorted(new_files),
    )
    assert rows(load.marks.read()) == [("other", 5), ("pchg_audit", WATERMARK + 3)]

    assert load.run() == RunReport(
        WATERMARK + 3,
        WATERMARK + 3,
        0,
        1,
        lines_staged=0,
        documents=0,
        events=0,
        expired=[],
    )
    assert published(load) == [("G1", 2), ("G1", 2)]
    assert (
        load.staged_lines.read().isEmpty()
        and load.spark.read.parquet(load.staging).isEmpty()
    )
    assert load.spark.read.parquet(load.control).count() == 2


def test_header_only_files_are_archived_without_advancing_watermark(load):
    file_name = write_delivery(load.inbox, WATERMARK + 1)
    report = replace(load, keep=0).run()
    assert (report.mark_after, report.expired, names(load.archive)) == (
        WATERMARK,
        [],
        [file_name],
    )
    assert not load.collection.exists()


@pytest.mark.parametrize("files_archived", [0, 1, 2])
def test_next_run_completes_load_interrupted_after_publish(load, files_archived):
    processed_files = [
        write_delivery(load.inbox, WATERMARK + 5, "G1"),
        write_delivery(load.inbox, WATERMARK + 1, "G1"),
    ]
    load.publish(load.stage())
    archive_files(
        load.spark, load.inbox, load.archive, processed_files[:files_archived]
    )
    assert load.marks.mark(load.feed) == WATERMARK
    write_delivery(load.inbox, WATERMARK + 3, "G2")

    assert replace(load).run().mark_after == WATERMARK + 5
    assert published(load) == [("G1", 2), ("G1", 2), ("G2", 1)]
    assert names(load.inbox) == []


def test_expired_files_are_reported_without_data_loss(load):
    oldest, tied, redelivered = (
        write_delivery(load.archive, timestamp, "old")
        for timestamp in (WATERMARK - 1, WATERMARK - 2, WATERMARK + 1)
    )
    for name in (oldest, tied, redelivered):
        os.utime(Path(load.archive, name), (4e9, 4e9))
    write_delivery(load.inbox, WATERMARK + 1, "new")
    new_content, old_content = (
        Path(folder, redelivered).read_bytes() for folder in (load.inbox, load.archive)
    )

    expired = {
        Path(path).name: Path(path).read_bytes()
        for path in replace(load, keep=2).run().expired
    }
    assert (sorted(expired), expired[redelivered]) == (
        [oldest, redelivered],
        old_content,
    )
    assert names(load.archive) == [tied, redelivered]
    assert Path(load.archive, redelivered).read_bytes() == new_content


def test_recovery_publishes_each_missed_file_once(load):
    write_delivery(load.inbox, WATERMARK, "missed")
    write_delivery(load.archive, WATERMARK + 1, "missed")
    write_delivery(load.archive, WATERMARK - 1, "loaded long ago")
    pending_file = write_delivery(load.inbox, WATERMARK + 2, "not yet")
    assert load.recover() == [
        make_delivery_name(WATERMARK),
        make_delivery_name(WATERMARK + 1),
    ]
    assert load.recover() == []

    late_file = write_delivery(load.inbox, WATERMARK - 5, "later")
    assert load.recover() == [late_file]
    assert published(load) == [("later", 1), ("missed", 2), ("missed", 2)]
    assert (load.marks.mark(load.feed), names(load.inbox)) == (
        WATERMARK,
        [pending_file],
    )


def test_file_in_both_inbox_and_archive_is_published_once(load):
    for folder in (load.archive, load.inbox):
        write_delivery(folder, WATERMARK + 1, "G1")
    load.recover()
    assert load.run().mark_after == WATERMARK + 1
    assert (published(load), names(load.inbox)) == ([("G1", 1)], [])


def test_feeds_sharing_a_collection_have_independent_watermarks(load, tmp_path):
    load_a, load_b = (
        replace(load, feed=feed, inbox=str(tmp_path / feed)) for feed in "ab"
    )
    write_delivery(load_a.inbox, 20240901000000, "a")
    write_delivery(load_b.inbox, 20240101000000, "b")
    assert [load_a.run().mark_after, load_b.run().mark_after] == [
        20240901000000,
        20240101000000,
    ]
    write_delivery(load_b.inbox, 20240201000000, "b again")
    assert load_b.run().files_loaded == 1


def test_recovery_publishes_corrected_redelivery_and_skips_exact_duplicate(load):
    file_name = write_delivery(load.inbox, WATERMARK + 1, "G1")
    load.run()
    write_delivery(load.inbox, WATERMARK + 1, "G1")
    assert load.recover() == []
    write_delivery(load.inbox, WATERMARK + 1, "G2")
    assert load.recover() == [file_name]
    assert (published(load), names(load.inbox)) == ([("G1", 1), ("G2", 1)], [])


def test_catalog_load_state_can_be_queried_and_updated_with_sql(
    spark, namespace, tmp_path
):
    folders = (str(tmp_path / name) for name in ("inbox", "archive", "target"))
    load = AuditLoad.in_catalog(
        spark,
        namespace,
        *folders,
        keep=1,
        format="json",
        options={"compression": "gzip"},
    )
    spark.sql(
        f"CREATE TABLE {namespace}.stg_file_check (file_name STRING, uploaded_time BIGINT) USING parquet"
    )
    spark.sql(
        f"INSERT INTO {load.control} VALUES ('pchg_audit', {WATERMARK}), (NULL, 1), (NULL, 1)"
    )
    write_delivery(load.inbox, WATERMARK + 1, "new", "new")
    late_file = write_delivery(load.inbox, WATERMARK, "late")

    def run_and_read_tables() -> tuple[list, list]:
        load.run()
        staged_df = spark.sql(f"SELECT price_group_id FROM {namespace}.stg_pchg_audit")
        return rows(staged_df), rows(spark.sql(f"SELECT * FROM {load.control}"))

    assert run_and_read_tables() == (
        [("new",), ("new",)],
        [(None, 1), (None, 1), ("pchg_audit", WATERMARK + 1)],
    )
    spark.newSession().sql(f"INSERT OVERWRITE {load.control} VALUES ('pchg_audit', 0)")
    assert run_and_read_tables() == ([("late",)], [("pchg_audit", WATERMARK)])
    assert run_and_read_tables() == ([], [("pchg_audit", WATERMARK)])
    assert (spark.read.json(load.target).count(), names(load.archive)) == (
        3,
        [late_file],
    )
    assert {path.suffix for path in Path(load.target).glob("part=*/part-*")} == {".gz"}


def test_staging_distributes_large_deliveries_across_tasks(spark, load):
    num_cores = spark.sparkContext.defaultParallelism
    original_open_cost = spark.conf.get("spark.sql.files.openCostInBytes")
    groups = [sha256(bytes(i)).hexdigest() for i in range(8000)]
    for i in range(4 * num_cores):
        write_delivery(
            load.inbox, WATERMARK + 1 + i, *(groups if i < num_cores else groups[:1])
        )
    assert load.stage().lines == num_cores * (len(groups) + 3)
    counts_per_task = (
        load.staged_lines.read().groupBy("_metadata.file_path").count().collect()
    )
    assert max(line_count for _, line_count in counts_per_task) < 2 * len(groups)
    assert spark.conf.get("spark.sql.files.openCostInBytes") == original_open_cost
