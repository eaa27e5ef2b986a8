"""Tables and document collections stored as folders that any Spark reader can open.

Every write is staged in a hidden folder and committed by renaming it to ``part=<number>.<mode>.<label>``. A job that
fails midway therefore leaves the table unchanged, and a retry uses the label to detect an existing commit.
Replaced data is then moved to ``_superseded``, which readers ignore; nothing is ever deleted. A plain Spark reader can
see both old and new rows only between those renames. If a job fails at that point, the next write finishes the cleanup.

A table requires a single writer at a time and a file system with atomic renames. As with Spark's own overwrite, a
DataFrame loaded before a replace or upsert must be reloaded.
"""

import json
import re
from collections.abc import Callable, Collection, Mapping, Sequence
from dataclasses import dataclass
from functools import cached_property
from posixpath import dirname
from typing import NamedTuple
from uuid import uuid4

from pyspark.sql import DataFrame, DataFrameWriter, GroupedData, SparkSession
from pyspark.sql import functions as F

from shelfmark.operators.joins import null_safe_join
from shelfmark.operators.partitions import get_num_partitions
from shelfmark.sources.files import Folder, escape_glob, empty_dataframe
from shelfmark.sources.scratch import materialize, scratch_scope

FORMAT_OPTIONS = {
    "json": {
        "ignoreNullFields": "false",
        "timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX",
    }
}
INPUTS = "_inputs"
SETTLED = "_settled"
SUPERSEDED = "_superseded"

# A merge hash-partitions its splits across tasks, so use several splits per task to balance the load.
SPLITS_PER_TASK = 4

Options = Mapping[str, str] | None


class InputFile(NamedTuple):
    """An ingested file. Size and checksum distinguish a corrected file from an earlier one with the same name."""

    name: str
    size: int
    checksum: str


class Commit(NamedTuple):
    """A committed write. Its mode is ``replace``, ``append`` or ``upsert``."""

    number: str
    mode: str
    label: str

    @property
    def name(self) -> str:
        return "part=" + ".".join(self)


@dataclass
class StoredTable:
    """A table that supports overwrite and append. `options` are passed to Spark's reader and writer for `format`."""

    spark: SparkSession
    path: str
    schema: str
    format: str = "parquet"
    options: Options = None

    def read(self) -> DataFrame:
        """Read the current rows with the declared schema. Columns missing from older commits are null."""
        return self._scan(self._live_folders())

    def replace(self, df: DataFrame) -> None:
        """Overwrite the table with `df`. It may be derived from this table, but then cannot be reused afterwards."""
        self._commit(self._write_hidden(self._writer(df)), "replace", "all")

    def clear(self) -> None:
        """Truncate the table, keeping its schema."""
        self.replace(empty_dataframe(self.spark, self.schema))

    def append(
        self, df: DataFrame, label: str | None = None, inputs: Sequence[InputFile] = ()
    ) -> None:
        """Append `df`, unless a write with this label is already committed.

        The source files in `inputs` are recorded atomically with the data, so the two are always consistent.
        """
        if self.completes(label):
            return
        staging_dir = self._write_hidden(self._writer(df))
        if inputs:
            lines = (json.dumps(file._asdict()) for file in inputs)
            self._folder.write_text(
                f"{staging_dir}/{INPUTS}/files.json", "\n".join(lines)
            )
        self._commit(staging_dir, "append", label or "rows")

    def adopt_plain_files(self) -> None:
        """Import top-level data files, as left by a plain Spark write, as the table's first commit."""
        if files := self._folder.names(f"*.{self.format}"):
            if not self.exists():
                self.replace(self._scan(files))
            self._set_aside(files)

    def exists(self) -> bool:
        """Return whether the table has at least one commit."""
        return bool(self._folder.names("part=*"))

    def completes(self, label: str | None) -> bool:
        """Return whether a write with this label was committed. If so, finish any pending cleanup."""
        if label is None or not self._folder.names(f"part=*.*.{label}"):
            return False
        self._set_aside(self._dead_folders())
        return True

    def inputs(
        self, label_pattern: str = "*", named: Collection[str] | None = None
    ) -> set[InputFile]:
        """Return the input files of appends whose label matches a glob, optionally limited to those in `named`."""
        pattern = f"part=*.append.{label_pattern}/{INPUTS}"
        if (named is not None and not named) or not self._folder.has_any(pattern):
            return set()
        schema = "name STRING, size BIGINT, checksum STRING"
        inputs_df = self.spark.read.json(
            f"{escape_glob(self._folder.path)}/{pattern}/*", schema
        )
        if named is not None:
            names_df = self.spark.sql(
                "SELECT explode(from_json(?, 'array<string>')) AS name",
                [json.dumps(list(named))],
            )
            inputs_df = inputs_df.join(names_df, "name", "left_semi")
        return {InputFile(*row) for row in inputs_df.collect()}

    def unsettled(self, label_pattern: str) -> list[str]:
        """Return the append labels that match a glob pattern and have not been marked complete by `settle`."""
        completed = set(
            map(dirname, self._folder.paths(f"part=*.append.{label_pattern}/{SETTLED}"))
        )
        commit_dirs = self._folder.names(f"part=*.append.{label_pattern}")
        return [name.split(".", 2)[2] for name in commit_dirs if name not in completed]

    def settle(self, label_pattern: str) -> None:
        """Mark the matching appends as complete, meaning their job has finished all post-commit steps."""
        for name in self._folder.names(f"part=*.append.{label_pattern}"):
            self._folder.create(f"{name}/{SETTLED}")

    def superseded(self) -> list[str]:
        """Return the paths of superseded data that the table's owner can safely delete."""
        return [
            f"{self._folder.path}/{path}"
            for path in self._folder.paths(f"{SUPERSEDED}/*")
        ]

    @cached_property
    def _folder(self) -> Folder:
        return Folder(self.spark, self.path)

    @property
    def _options(self) -> dict[str, str]:
        merged_options = {**FORMAT_OPTIONS.get(self.format, {}), **(self.options or {})}
        return dict(
            {
                name.lower(): (name, value) for name, value in merged_options.items()
            }.values()
        )

    def _parts(self) -> list[Commit]:
        return [
            Commit(*name.removeprefix("part=").split(".", 2))
            for name in self._folder.names("part=*")
        ]

    def _replaced_and_live_parts(self) -> tuple[list[str], list[str]]:
        commits = self._parts()
        last_replace = max(
            (index for index, commit in enumerate(commits) if commit.mode == "replace"),
            default=0,
        )
        return [commit.name for commit in commits[:last_replace]], [
            commit.name for commit in commits[last_replace:]
        ]

    def _live_folders(self) -> list[str]:
        return self._replaced_and_live_parts()[1]

    def _dead_folders(self) -> list[str]:
        return self._replaced_and_live_parts()[0]

    def _scan(self, folders: Sequence[str]) -> DataFrame:
        if not folders:
            return empty_dataframe(self.spark, self.schema)
        paths = [escape_glob(f"{self._folder.path}/{folder}") for folder in folders]
        return self.spark.read.options(**self._options).load(
            paths, self.format, self.schema
        )

    def _writer(self, df: DataFrame) -> DataFrameWriter:
        return df.write

    def _write_hidden(self, writer: DataFrameWriter) -> str:
        staging_dir = f"_pending-{uuid4().hex}"
        writer.options(**self._options).save(
            f"{self._folder.path}/{staging_dir}", self.format
        )
        return staging_dir

    def _commit(self, staging_dir: str, mode: str, label: str) -> None:
        if not re.fullmatch(r"[\w-]+", label):
            raise ValueError(
                f"a label takes only letters, digits, '_' and '-', not {label!r}"
            )
        commit = Commit(
            f"{max((int(commit.number) for commit in self._parts()), default=0) + 1:09d}",
            mode,
            label,
        )
        self._folder.move(staging_dir, f"{self._folder.path}/{commit.name}")
        self._set_aside(self._dead_folders())

    def _set_aside(self, entries: Sequence[str]) -> None:
        for entry in entries:
            self._folder.create(SUPERSEDED)
            self._folder.move(
                entry,
                f"{self._folder.path}/{SUPERSEDED}/{entry.replace('/', '.').replace('=', '-')}",
            )


@dataclass(kw_only=True)
class KeyedTable(StoredTable):
    """A copy-on-write table that is updated by key, rewriting the partitions that contain the changed keys.

    `slice_by` is the partition expression: low-cardinality SQL over the key, such as a month. The latest commit that
    contains a partition holds all of its rows, so `lookup` and `upsert` only touch the partitions of their keys.
    """

    key: Sequence[str]
    slice_by: str

    def lookup(self, keys_df: DataFrame) -> DataFrame:
        """Return the current rows whose key appears in `keys_df`."""
        return null_safe_join(
            self._rows_in(self._slices_of(keys_df)),
            keys_df.select(*self.key).distinct(),
            self.key,
            "left_semi",
        )

    def replace(self, df: DataFrame, by_slice: bool = False) -> None:
        """Overwrite the table with `df`. Set `by_slice` to skip the shuffle if `df` is partitioned by `slice_by`."""
        writer = (
            self._sliced(df).write.partitionBy("slice")
            if by_slice
            else self._writer(df)
        )
        self._commit(self._write_hidden(writer), "replace", "all")

    def append(
        self, df: DataFrame, label: str | None = None, inputs: Sequence[InputFile] = ()
    ) -> None:
        """Raise `TypeError`, because appended rows would shadow the existing rows in their partitions."""
        raise TypeError("a keyed table is changed by upsert")

    @scratch_scope()
    def upsert(
        self,
        df: DataFrame,
        label: str | None = None,
        deleted_keys: DataFrame | None = None,
    ) -> None:
        """Replace the rows for every key in `df` and delete `deleted_keys`, unless this label is already committed."""
        if self.completes(label):
            return
        partitions = []
        if self.exists():
            df = materialize(df)
            changed_keys = df.select(*self.key)
            changed_keys = (
                changed_keys
                if deleted_keys is None
                else changed_keys.unionByName(deleted_keys)
            )
            partitions = self._slices_of(changed_keys)
            df = null_safe_join(
                self._rows_in(partitions),
                changed_keys.distinct(),
                self.key,
                "left_anti",
            ).unionByName(df)
        staging_dir = self._write_hidden(self._writer(df))
        # A partition that is now empty still needs a folder to supersede its previous version.
        for partition in partitions:
            self._folder.create(f"{staging_dir}/{partition}")
        self._commit(staging_dir, "upsert", label or "rows")

    def merge(
        self,
        df: DataFrame,
        keys_df: DataFrame,
        merge_fn: Callable[[GroupedData], DataFrame],
        label: str | None = None,
    ) -> None:
        """Merge `df` with the current rows by key using `merge_fn`, unless this label is already committed.

        `keys_df` holds the keys of `df`. `merge_fn` receives every key in the affected partitions, with an ``is_new``
        flag on each row, and must keep the grouping columns. The partitions are split by key hash and shuffled once
        for both the grouping and the write.
        """
        if self.completes(label):
            return
        partitions, incoming_count = keys_df.selectExpr(
            f"collect_set('slice=' || {self._slice})", "count(*)"
        ).first()
        current_df = self._rows_in(partitions).withColumn("is_new", F.lit(False))
        # Each task sorts its rows twice: once for the grouping and once for the write.
        num_tasks = get_num_partitions(
            self.spark, 2 * (current_df.count() + incoming_count)
        )
        num_splits = 1 + SPLITS_PER_TASK * num_tasks // max(len(partitions), 1)
        shuffle_keys = {
            "slice": F.expr(self._slice),
            "_piece": F.pmod(F.xxhash64(*self.key), F.lit(num_splits)),
        }
        combined_df = current_df.unionByName(
            df.withColumn("is_new", F.lit(True))
        ).withColumns(shuffle_keys)
        merged_df = merge_fn(
            combined_df.repartition(num_tasks, *shuffle_keys).groupBy(
                *shuffle_keys, *self.key
            )
        ).drop("_piece")
        self._commit(
            self._write_hidden(merged_df.write.partitionBy("slice")),
            "upsert",
            label or "rows",
        )

    @property
    def _slice(self) -> str:
        return f"regexp_replace(concat_ws('-', 's', CAST({self.slice_by} AS STRING)), '[^A-Za-z0-9]', '-')"

    def _slices_of(self, keys_df: DataFrame) -> list[str]:
        return [
            f"slice={value}"
            for value in keys_df.selectExpr(f"collect_set({self._slice})").first()[0]
        ]

    def _rows_in(self, slices: Sequence[str]) -> DataFrame:
        return self._scan(
            [
                folder
                for folder in self._live_folders()
                if folder.partition("/")[2] in slices
            ]
        )

    def _slice_folders(self) -> list[str]:
        """Return the partition folders written since the last overwrite, oldest first."""
        commit_dirs = set(super()._live_folders())
        return [
            folder
            for folder in self._folder.paths("part=*/slice=*")
            if dirname(folder) in commit_dirs
        ]

    def _live_folders(self) -> list[str]:
        return list(
            {
                folder.partition("/")[2]: folder for folder in self._slice_folders()
            }.values()
        )

    def _dead_folders(self) -> list[str]:
        return [
            *super()._dead_folders(),
            *sorted(set(self._slice_folders()) - set(self._live_folders())),
        ]

    def _sliced(self, df: DataFrame) -> DataFrame:
        return df.withColumn("slice", F.expr(self._slice))

    def _writer(self, df: DataFrame) -> DataFrameWriter:
        return self._sliced(df).hint("rebalance", "slice").write.partitionBy("slice")


def hash_bucket_expr(*columns: str, slices: int = 16) -> str:
    """Return a hash-bucket ``slice_by`` expression for keys without a natural partition."""
    return f"pmod(xxhash64({', '.join(columns)}), {slices})"
