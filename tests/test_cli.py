import inspect
import json

import pyarrow.parquet as pq
import pytest
from pyspark.sql import DataFrame

from shelfmark import cli
from tests.compare import rows
from tests.tables import make_audit_lines, write_delivery, write_source

REPORT_JOBS = [
    job
    for job in cli.list_jobs()
    if inspect.signature(job).return_annotation is DataFrame
]


def run(spark, command: str, **options) -> None:
    args = cli.build_parser().parse_args(
        [command, *(f"--{name}={value}" for name, value in options.items())]
    )
    cli.run(spark, **vars(args))


def test_report_parses_typed_options_and_writes_output(spark, tmp_path):
    source = write_source(
        tmp_path / "source",
        price_change_lines=make_audit_lines({"workflow_state": "DRAFT"}),
    )
    for day, overdue in {"2024-03-10": False, "2024-03-11": True}.items():
        run(spark, "change-latest-state", source=source, day=day, output=tmp_path / day)
        assert pq.read_table(tmp_path / day)["overdue"].to_pylist() == [overdue]


def test_audit_load_prints_run_report(spark, tmp_path, capsys):
    write_delivery(tmp_path / "inbox", 20240117000000, "G1")
    run(
        spark,
        "audit-load",
        **{name: tmp_path / name for name in ("inbox", "archive", "control", "target")},
    )
    report = json.loads(capsys.readouterr().out)
    assert (report["mark_before"], report["mark_after"], report["documents"]) == (
        0,
        20240117000000,
        1,
    )


@pytest.mark.parametrize("report", REPORT_JOBS)
def test_report_returns_no_rows_for_empty_tables(spark, empty_tables, report):
    assert report(spark, empty_tables).collect() == []
