from datetime import UTC, datetime

import pytest

from shelfmark.plans.feeds import queries, sql
from tests.compare import assert_matches_sql, rows
from tests.tables import make_delivery_name, write_source

REFERENCE_SQL = {
    queries.inbox_scan: sql.INBOX_SCAN,
    queries.feed_mark_advance: sql.FEED_MARK_ADVANCE,
    queries.archive_retention: sql.ARCHIVE_RETENTION,
    queries.audit_header_drift: sql.AUDIT_HEADER_DRIFT,
    queries.feed_freshness: sql.FEED_FRESHNESS,
    queries.current_marks: sql.CURRENT_MARKS,
    queries.waiting_files: sql.WAITING_FILES,
}


@pytest.mark.parametrize("query", REFERENCE_SQL)
def test_query_matches_reference_sql(spark, source, query):
    assert_matches_sql(query(spark, source), source, REFERENCE_SQL[query])


def make_feed_entry(feed: str, timestamp: int | str, **overrides) -> dict:
    name = make_delivery_name(
        f"{timestamp:014}" if isinstance(timestamp, int) else timestamp
    )
    defaults = {
        "folder": "inbound",
        "is_directory": False,
        "modified_at": datetime(2024, 1, 1, tzinfo=UTC),
    }
    return {"feed": feed, "file_name": name, **defaults, **overrides}


def write_feed_listing(
    output_dir, entries: list[dict], watermarks: list[tuple] = ()
) -> str:
    return write_source(
        output_dir,
        feed_files=[
            {"file_id": file_id, **entry} for file_id, entry in enumerate(entries, 1)
        ],
        file_check=[
            {"file_name": feed, "uploaded_time": watermark}
            for feed, watermark in watermarks
        ],
    )


@pytest.fixture(scope="module")
def inbox(spark, tmp_path_factory) -> str:
    entries = [
        make_feed_entry("a", 20),
        make_feed_entry("a", 21),
        make_feed_entry("a", 99, is_directory=True),
        make_feed_entry("a", "2024010100000"),
        make_feed_entry("a", 98, folder="archive"),
        make_feed_entry("A", 1),
        make_feed_entry("null", 0),
    ]
    return write_feed_listing(
        tmp_path_factory.mktemp("inbox"),
        entries,
        [("a", 10), ("a", 20), ("null", None), (None, 50)],
    )


def test_file_at_watermark_is_late_and_missing_watermark_defaults_to_zero(spark, inbox):
    assert rows(
        queries.inbox_scan(spark, inbox).select("file_id", "stamp", "mark", "status")
    ) == [
        (1, 20, 20, "late"),
        (2, 21, 20, "new"),
        (3, 99, 20, "directory"),
        (4, None, 20, "unstamped"),
        (6, 1, 0, "new"),
        (7, 0, 0, "late"),
    ]
    assert rows(queries.waiting_files(spark, inbox).select("file_id", "mark")) == [
        (2, 20),
        (6, 0),
    ]
    assert rows(queries.current_marks(spark, inbox)) == [("a", 20), ("null", 0)]


def test_watermark_advance_is_idempotent(spark, inbox, tmp_path):
    first_run, second_run = (
        rows(queries.feed_mark_advance(spark, inbox, str(tmp_path))) for _ in range(2)
    )
    assert first_run == [
        ("A", 0, 1, 1, "inserted"),
        ("a", 20, 21, 1, "advanced"),
        ("null", 0, 0, 0, "unchanged"),
    ]
    assert second_run == [
        ("A", 1, 1, 0, "unchanged"),
        ("a", 21, 21, 0, "unchanged"),
        ("null", 0, 0, 0, "unchanged"),
    ]


def test_retention_breaks_ties_by_name_and_counts_only_archived_files_per_feed(
    spark, tmp_path
):
    entries = [
        make_feed_entry(feed, ts, folder="archive")
        for feed, count in (("a", 31), ("b", 30))
        for ts in range(count)
    ]
    entries += [
        make_feed_entry(
            "a",
            "newest",
            folder="archive",
            modified_at=datetime(2024, 1, 2, tzinfo=UTC),
        )
    ]
    entries += [
        make_feed_entry("b", 50),
        make_feed_entry("b", 51, folder="archive", is_directory=True),
    ]
    retention_df = queries.archive_retention(
        spark, write_feed_listing(tmp_path, entries)
    )
    assert (
        retention_df.count(),
        rows(retention_df.where("expired").select("file_id")),
    ) == (62, [(30,), (31,)])


def test_header_drift_compares_consecutive_files_by_timestamp(spark, tmp_path):
    headers = [
        (3, "B|A|C|B"),
        (1, "A|B"),
        (2, None),
        (2, "A|B"),
        (3, "B|c|A"),
        ("unstamped", "Z"),
    ]
    source = write_feed_listing(
        tmp_path,
        [
            make_feed_entry("pchg_audit", ts, header_line=header)
            for ts, header in headers
        ],
    )
    drift_df = queries.audit_header_drift(spark, source)
    assert rows(drift_df) == [
        (1, 3, 4, ["C"], [], True),
        (5, 3, 1, ["c"], ["C"], False),
    ]


def test_freshness_uses_lower_median_interval_and_inclusive_grace_period(
    spark, tmp_path
):
    timestamps_by_feed = {
        "just in time": [
            20241226000000,
            20241229000000,
            20241230000000,
            20241230000000,
        ],
        "a second late": [20241228235959, 20241229235959, 20250101000001],
        "single": [20250101000000, 20240230000000, 20240101240000],
    }
    entries = [
        make_feed_entry(feed, ts)
        for feed, timestamps in timestamps_by_feed.items()
        for ts in timestamps
    ]
    entries.append(make_feed_entry("folders", 20240101000000, is_directory=True))
    freshness_df = queries.feed_freshness(
        spark, write_feed_listing(tmp_path, entries, [("idle", 1), (None, 1)])
    )
    assert rows(
        freshness_df.drop("last_time").withColumn(
            "next_due", freshness_df.next_due.cast("long")
        )
    ) == [
        ("a second late", 2, 86400, 1735603199, "overdue"),
        ("folders", 0, None, None, "no_files"),
        ("idle", 0, None, None, "no_files"),
        ("just in time", 4, 86400, 1735603200, "on_time"),
        ("single", 1, None, None, "unknown"),
    ]
