"""Streaming output must match the batch result, even after a restart that replays a micro-batch."""

from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException

from shelfmark.plans.audit.documents import get_audit_collection
from shelfmark.plans.audit.merge import MergedCollection
from shelfmark.plans.audit.sql import AUDIT_DOCUMENTS_PER_KEY
from shelfmark.plans.price_areas.snapshot import open_price_area_collection
from shelfmark.plans.price_areas.sql import PRICE_AREA_DOCUMENTS
from shelfmark.plans.triage.sql import ISSUE_TRIAGE
from shelfmark.sources.files import Folder
from shelfmark.streaming import sql
from shelfmark.streaming.audit_files import load_arriving_files
from tests.compare import rows
from tests.tables import write_delivery

ASSIGNMENTS_TABLE = "retail_store_section_price_area"


def inject_failure_after_rename(monkeypatch, fail_after: int) -> None:
    """Raise after rename number `fail_after` to simulate a crash before Spark commits the batch."""
    original_move, moved_names = Folder.move, []

    def move_then_fail(folder: Folder, name: str, target: str) -> None:
        original_move(folder, name, target)
        moved_names.append(name)
        if len(moved_names) == fail_after:
            raise OSError("power cut")

    monkeypatch.setattr(Folder, "move", move_then_fail)


@pytest.mark.parametrize(
    "last_move", [1, 2], ids=["after publishing", "after archiving"]
)
def test_arriving_files_are_published_exactly_once_and_archived(
    spark, tmp_path, monkeypatch, last_move
):
    inbox, archive, target, checkpoint = (
        str(tmp_path / name) for name in ("inbox", "archive", "target", "checkpoint")
    )

    def run_stream() -> None:
        load_arriving_files(
            spark, inbox, archive, target, checkpoint
        ).awaitTermination()

    first_file = write_delivery(inbox, 20240301000000, "G1", "G1")
    no_timestamp_file = write_delivery(inbox, "unstamped", "G1")
    inject_failure_after_rename(monkeypatch, last_move)
    with pytest.raises(StreamingQueryException, match="power cut"):
        run_stream()
    late_file = write_delivery(inbox, 20230101000000, "G1")
    Folder(spark, inbox).set_modified(late_file, 1000)
    run_stream()
    run_stream()
    assert rows(
        get_audit_collection(spark, target)
        .read()
        .selectExpr("size(auditEvents) AS events")
    ) == [(1,), (2,), (2,)]
    assert sorted(path.name for path in Path(archive).iterdir()) == [
        late_file,
        first_file,
    ]
    assert [path.name for path in Path(inbox).iterdir()] == [no_timestamp_file]


def test_publishes_hidden_and_corrected_files_and_only_archives_duplicates(
    spark, tmp_path
):
    inbox, archive, target, checkpoint = (
        str(tmp_path / name) for name in ("inbox", "archive", "target", "checkpoint")
    )

    def run_and_get_published_groups() -> list[tuple]:
        load_arriving_files(
            spark, inbox, archive, target, checkpoint
        ).awaitTermination()
        assert not list(Path(inbox).iterdir())
        return rows(
            get_audit_collection(spark, target).read().select("_id.priceGroupId")
        )

    for group, expected in (("G1", ["G1"]), ("G1", ["G1"]), ("G2", ["G1", "G2"])):
        write_delivery(inbox, 20240301000000, group)
        assert run_and_get_published_groups() == [(group_id,) for group_id in expected]
    name = write_delivery(inbox, 20240302000000, "G3")
    Path(inbox, name).rename(Path(inbox, f"_{name[1:]}"))
    assert run_and_get_published_groups() == [("G1",), ("G2",), ("G3",)]
