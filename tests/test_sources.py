"""Tests for readers, stored tables and scratch space. The corrupt files are synthetic."""

import gzip
import json
import random
from pathlib import Path

import pytest
from pyspark.sql import functions as F

from shelfmark.sources import scratch
from shelfmark.sources.catalog import CatalogTable
from shelfmark.sources.deliveries import read_gzip_delimited
from shelfmark.sources.files import Folder, read_file_manifest
from shelfmark.sources.scratch import (
    PartitionedLookupTable,
    materialize,
    create_scratch_folder,
    scratch_scope,
)
from shelfmark.sources.stored import InputFile, KeyedTable, StoredTable
from shelfmark.sources.tables import run_warehouse_query
from tests.compare import rows
from tests.tables import create_dataframe, write_gzip, write_source

KEY_VALUE_SCHEMA = "k INT, v STRING"


def read_table_directly(table: StoredTable) -> list[tuple]:
    """Return the rows visible to a plain Spark reader that bypasses this library."""
    return rows(
        table.spark.read.load(table.path, table.format, KEY_VALUE_SCHEMA).select(
            "k", "v"
        )
    )


def test_each_file_is_parsed_with_its_own_header(spark, tmp_path):
    paths = [
        write_gzip(tmp_path / "old.gz", "A|B", "1|2"),
        write_gzip(tmp_path / "new [1]+%20.gz", "c|EXTRA|B|A", "5|x|4|3"),
        write_gzip(tmp_path / "misnamed.dat", "B|EXTRA|A", "7|x|6"),
        write_gzip(tmp_path / "_hidden.gz", "C", "8"),
        write_gzip(tmp_path / ".hidden", "C", "9"),
        write_gzip(tmp_path / "Odd [é]+%20 ${x}.GZ", "A", "0"),
        write_gzip(tmp_path / "bare.gz", "A|B"),
        write_gzip(tmp_path / "bare.dat", "A|B"),
        write_gzip(tmp_path / "blank.gz"),
        write_gzip(tmp_path / "blank.dat"),
    ]
    assert rows(read_gzip_delimited(spark, paths, ["a", "b", "c"])) == [
        (".hidden", None, None, "9"),
        ("Odd [é]+%20 ${x}.GZ", "0", None, None),
        ("_hidden.gz", None, None, "8"),
        ("misnamed.dat", "6", "7", None),
        ("new [1]+%20.gz", "3", "4", "5"),
        ("old.gz", "1", "2", None),
    ]


@pytest.mark.parametrize("name", ["lines.gz", "lines.dat"])
def test_preserves_text_values(spark, tmp_path, name):
    raw_values = [
        "007",
        " x ",
        "null",
        "N/A",
        "#1",
        "back\\",
        '"a|b"',
        '"say ""no"""',
        '"A|B\nA|B\r\nc"',
        "",
        '""',
    ]
    expected = [
        "007",
        " x ",
        "null",
        "N/A",
        "#1",
        "back\\",
        "a|b",
        'say "no"',
        "A|B\nA|B\r\nc",
        None,
        None,
    ]
    path = write_gzip(
        tmp_path / name,
        "B|A",
        *(f"{text}|{index:02}" for index, text in enumerate(raw_values)),
    )
    assert [
        b for _, _, b in rows(read_gzip_delimited(spark, [path], ["a", "b"]))
    ] == expected


def test_reads_files_with_bom_and_crlf(spark, tmp_path):
    (tmp_path / "windows.gz").write_bytes(
        gzip.compress("\ufeffA|B\r\n1|2\r\n".encode())
    )
    assert rows(read_gzip_delimited(spark, [f"{tmp_path}/windows.gz"], ["a", "b"])) == [
        ("windows.gz", "1", "2")
    ]


def test_truncated_file_fails_on_read(spark, tmp_path):
    (tmp_path / "cut.gz").write_bytes(
        gzip.compress(b"A\n" + b"\n".join(b"%d" % n for n in range(5000)))[:-200]
    )
    with pytest.raises(Exception, match="cut.gz"):
        read_gzip_delimited(spark, [f"{tmp_path}/cut.gz"], ["a"]).count()


def test_header_read_decompresses_only_start_of_file(spark, tmp_path):
    compressed = gzip.compress(b"\nA|B\n" + random.Random(0).randbytes(1 << 20))
    (tmp_path / "cut.gz").write_bytes(compressed[: 1 << 16])
    assert Folder(spark, str(tmp_path)).first_gzip_line("cut.gz") == "A|B"


def test_manifest_lists_only_top_level_files(spark, tmp_path):
    for name in ("a b.gz", "_b.gz", "_sub/c.gz", "sub/c.gz", "day=1/d.gz"):
        write_gzip(tmp_path / name, "A")
    assert rows(read_file_manifest(spark, str(tmp_path)).select("file_name")) == [
        ("_b.gz",),
        ("a b.gz",),
    ]
    assert read_file_manifest(spark, f"{tmp_path}/missing").isEmpty()


def test_warehouse_query_binds_tables_and_parameters(spark, tmp_path):
    source = write_source(
        tmp_path,
        file_check=[{"file_name": "it's", "uploaded_time": 1}, {"file_name": "other"}],
    )
    sql = "SELECT uploaded_time FROM {file_check} WHERE file_name = :feed"
    assert rows(run_warehouse_query(spark, source, sql, feed="it's")) == [(1,)]


@pytest.mark.parametrize("format", ["parquet", "json", "orc"])
def test_stored_table_append_replace_and_clear(spark, tmp_path, format):
    table = StoredTable(spark, str(tmp_path), KEY_VALUE_SCHEMA, format)
    assert rows(table.read()) == []
    for label in ("first", "first", "second"):
        table.append(
            create_dataframe(spark, KEY_VALUE_SCHEMA, [(1, label)]),
            label,
            inputs=[InputFile(f"{label}.gz", 1, "ab")],
        )
    assert rows(table.read()) == [(1, "first"), (1, "second")]
    assert table.inputs() == {("first.gz", 1, "ab"), ("second.gz", 1, "ab")}
    assert (
        table.inputs(named=["first.gz", "other.gz"])
        == table.inputs("f*")
        == {("first.gz", 1, "ab")}
    )

    table.replace(table.read().where("v = 'second'"))
    assert rows(table.read()) == read_table_directly(table) == [(1, "second")]
    table.clear()
    assert read_table_directly(table) == []
    assert (rows(table.read()), table.read().dtypes) == (
        [],
        [("k", "int"), ("v", "string")],
    )
    assert [Path(path).exists() for path in table.superseded()] == [True] * 3


def test_json_documents_preserve_null_fields(spark, tmp_path):
    StoredTable(spark, str(tmp_path), KEY_VALUE_SCHEMA, "json").replace(
        create_dataframe(spark, KEY_VALUE_SCHEMA, [(1, None)])
    )
    assert json.loads(
        "".join(file.read_text() for file in tmp_path.glob("part=*/part-*"))
    ) == {"k": 1, "v": None}


@pytest.mark.parametrize("write", ["replace", "append", "upsert"])
def test_failed_write_preserves_existing_rows(spark, tmp_path, write):
    keyed_table = KeyedTable(
        spark, str(tmp_path), KEY_VALUE_SCHEMA, key=["k"], slice_by="k % 2"
    )
    table = (
        keyed_table
        if write == "upsert"
        else StoredTable(spark, str(tmp_path), KEY_VALUE_SCHEMA)
    )
    table.replace(create_dataframe(spark, KEY_VALUE_SCHEMA, [(1, "old")]))
    failing_df = spark.range(0, 8, 1, 4).selectExpr(
        "int(id) AS k", "if(id < 7, 'new', raise_error('disk full')) AS v"
    )
    with pytest.raises(Exception, match="disk full"):
        getattr(table, write)(failing_df)
    assert rows(table.read()) == read_table_directly(table) == [(1, "old")]


@pytest.mark.parametrize("slice_by", ["0", "k % 2"])
def test_upsert_replaces_and_deletes_all_rows_for_key(spark, tmp_path, slice_by):
    table = KeyedTable(
        spark, str(tmp_path), KEY_VALUE_SCHEMA, key=["k"], slice_by=slice_by
    )
    table.upsert(
        create_dataframe(
            spark,
            KEY_VALUE_SCHEMA,
            [(1, "a"), (1, "b"), (2, "c"), (3, "d"), (None, "e")],
        )
    )
    table.upsert(
        create_dataframe(spark, KEY_VALUE_SCHEMA, [(1, "f"), (None, "g")]),
        "once",
        deleted_keys=create_dataframe(spark, "k INT", [(2,)]),
    )
    table.upsert(create_dataframe(spark, KEY_VALUE_SCHEMA, [(3, "ignored")]), "once")
    assert (
        rows(table.read())
        == read_table_directly(table)
        == [(None, "g"), (1, "f"), (3, "d")]
    )
    assert rows(
        table.lookup(create_dataframe(spark, "k INT", [(None,), (2,), (3,), (3,)]))
    ) == [(None, "g"), (3, "d")]

    table.upsert(create_dataframe(spark, KEY_VALUE_SCHEMA, []))
    table.upsert(create_dataframe(spark, KEY_VALUE_SCHEMA, [(2, "back")]))
    assert (
        rows(table.read())
        == read_table_directly(table)
        == [(None, "g"), (1, "f"), (2, "back"), (3, "d")]
    )
    assert table.superseded()


def test_upsert_rewrites_only_affected_slices(spark, tmp_path):
    table = KeyedTable(
        spark, str(tmp_path), KEY_VALUE_SCHEMA, key=["k"], slice_by="k DIV 1000"
    )
    table.replace(spark.range(5000).selectExpr("int(id) AS k", "md5(string(id)) AS v"))
    for key in range(2):
        table.upsert(
            create_dataframe(spark, KEY_VALUE_SCHEMA, [(-1, str(key))]),
            deleted_keys=create_dataframe(spark, "k INT", [(key,)]),
        )
    assert (rows(table.read().where("k < 2")), len(read_table_directly(table))) == (
        [(-1, "1")],
        4999,
    )
    assert len(list(tmp_path.glob("part=*.replace.all/slice=*"))) == 4
    input_files = table.lookup(create_dataframe(spark, "k INT", [(3500,)])).inputFiles()
    assert {Path(file).parent.name for file in input_files} == {"slice=s-3"}


def test_retry_of_write_interrupted_after_rename_hides_superseded_rows(
    spark, tmp_path, monkeypatch
):
    table = KeyedTable(spark, str(tmp_path), KEY_VALUE_SCHEMA, key=["k"], slice_by="k")
    table.replace(create_dataframe(spark, KEY_VALUE_SCHEMA, [(1, "old")]))
    with monkeypatch.context() as patch:
        patch.setattr(KeyedTable, "_set_aside", lambda *_: None)
        table.upsert(create_dataframe(spark, KEY_VALUE_SCHEMA, [(1, "new")]), "batch")
    assert rows(table.read()) == [(1, "new")]
    table.upsert(create_dataframe(spark, KEY_VALUE_SCHEMA, [(1, "again")]), "batch")
    assert read_table_directly(table) == [(1, "new")]


def test_catalog_table_exposes_only_current_rows_and_retains_superseded_files(
    spark, namespace
):
    table = CatalogTable(spark, f"{namespace}.pairs", KEY_VALUE_SCHEMA)
    assert rows(table.read()) == []
    table.replace(create_dataframe(spark, KEY_VALUE_SCHEMA, [(1, "a")]))
    spark.sql(f"INSERT INTO {table.name} VALUES (2, 'b')")
    table.replace(table.read().where("k = 2"))
    table.append(create_dataframe(spark, KEY_VALUE_SCHEMA, [(3, "c")]))
    with pytest.raises(Exception, match="disk full"):
        table.replace(
            spark.range(1).selectExpr(
                "int(id) AS k", "string(raise_error('disk full')) AS v"
            )
        )
    assert rows(spark.table(table.name)) == [(2, "b"), (3, "c")]
    table.clear()
    assert (rows(spark.table(table.name)), spark.table(table.name).columns) == (
        [],
        ["k", "v"],
    )
    assert spark.read.parquet(*table.superseded()).count() == 4


def test_lookup_table_prunes_partitions_by_batch_key(spark):
    lookup_table = PartitionedLookupTable(
        spark.range(1000).selectExpr("id % 100 AS k", "id AS v"), "k"
    )
    matched_df = lookup_table.matching(spark.range(7, 8).toDF("k"))
    assert sorted(row.v for row in matched_df.collect()) == list(range(7, 1000, 100))
    (matched_file,) = matched_df.select(F.input_file_name()).distinct().first()
    for other_file in set(matched_df.inputFiles()) - {matched_file}:
        Path(other_file.removeprefix("file://")).write_bytes(b"unreadable")
    assert matched_df.count() == 10


def test_local_session_gets_scratch_space_without_setting_checkpoint_dir(
    spark, monkeypatch
):
    monkeypatch.setattr(scratch, "SETTING", "never.set")
    monkeypatch.setattr(spark.sparkContext, "getCheckpointDir", lambda: None)
    monkeypatch.setattr(spark.sparkContext, "setCheckpointDir", pytest.fail)
    assert materialize(spark.range(3)).count() == 3


def test_scratch_scope_deletes_only_its_own_folders(spark):
    outer_df = materialize(spark.range(3))
    with scratch_scope():
        folder = Path(create_scratch_folder(spark).removeprefix("file:"))
        assert folder.is_dir()
    assert not folder.exists() and folder.parent.is_dir()
    assert outer_df.count() == 3
