"""Tests that the number of file listing tasks does not grow with the number of deliveries."""

from py4j.protocol import CALL_COMMAND_NAME

from shelfmark.operators.partitions import ROWS_PER_TASK
from shelfmark.sources.deliveries import read_gzip_delimited
from shelfmark.sources.files import Folder
from tests.compare import rows
from tests.tables import write_gzip
from tests.task_sizes import get_max_stage_tasks

SETTING = "spark.sql.sources.parallelPartitionDiscovery.parallelism"


def test_file_listing_uses_at_most_one_task_per_core(spark, tmp_path):
    num_cores = spark.sparkContext.defaultParallelism
    original_parallelism = spark.conf.get(SETTING)
    dfs = []
    expected = [
        (f"{number:04}{' +%_'[number % 4]}.gz", str(number))
        for number in range(num_cores + 40)
    ]
    paths = [write_gzip(tmp_path / name, "A", value) for name, value in expected]
    assert (
        get_max_stage_tasks(
            spark,
            lambda: dfs.append(read_gzip_delimited(spark, paths, ["a"])),
            ROWS_PER_TASK,
        )
        <= num_cores
    )
    assert rows(dfs[0]) == expected
    assert spark.conf.get(SETTING) == original_parallelism


def test_file_listing_avoids_per_file_jvm_calls(spark, tmp_path, monkeypatch):
    names = sorted(f"{number}, [é]\n%20.gz" for number in range(200))
    for name in names:
        write_gzip(tmp_path / "inbox" / name)
    folder = Folder(spark, str(tmp_path))
    client = spark.sparkContext._gateway._gateway_client
    calls = []
    original_send = client.send_command
    monkeypatch.setattr(
        client,
        "send_command",
        lambda command, **kwargs: calls.append(command)
        or original_send(command, **kwargs),
    )
    assert folder.names("inbox/*") == names
    assert folder.paths("inbox/*") == [f"inbox/{name}" for name in names]
    assert folder.paths("missing/*") == folder.names("missing") == []
    assert 0 < sum(command.startswith(CALL_COMMAND_NAME) for command in calls) < 20
