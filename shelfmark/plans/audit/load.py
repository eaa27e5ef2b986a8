"""Incremental audit load: read gzip files from an inbox, append their documents and advance the watermark."""

import hashlib
import logging
from collections.abc import Iterable, Sequence
from dataclasses import dataclass, fields
from functools import cached_property
from typing import Self
from uuid import uuid4

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfmark.functions.keys import stamp_of
from shelfmark.plans.audit.documents import (
    get_audit_collection,
    build_audit_documents,
    count_documents,
)
from shelfmark.plans.audit.lines import TYPED_FIELDS_SCHEMA, cast_lines
from shelfmark.plans.feeds.archive import (
    MAX_RETAINED_FILES,
    archive_files,
    list_expired_paths,
    list_timestamped_files,
    trim_archive,
)
from shelfmark.plans.feeds.marks import AUDIT_FEED, ControlTable
from shelfmark.sources.catalog import CatalogTable, open_table
from shelfmark.sources.deliveries import (
    balanced_scans,
    fingerprint_files,
    read_gzip_delimited,
)
from shelfmark.sources.schemas import LINE_FIELDS
from shelfmark.sources.scratch import materialize, create_scratch_folder, scratch_scope
from shelfmark.sources.stored import InputFile, Options, StoredTable

log = logging.getLogger(__name__)

# Control and staging table names within a catalog namespace.
CONTROL_TABLE = "stg_file_check"
STAGING_TABLE = "stg_pchg_audit"


def read_deliveries(spark: SparkSession, paths: Sequence[str]) -> DataFrame:
    """Read gzip files into typed lines, including their ``file_name``."""
    return cast_lines(read_gzip_delimited(spark, paths, LINE_FIELDS))


def get_staging_table(spark: SparkSession, location: str) -> CatalogTable | StoredTable:
    """Return the staging table for one run's typed lines. `location` is a catalog name or directory."""
    return open_table(spark, location, f"file_name STRING, {TYPED_FIELDS_SCHEMA}")


@scratch_scope()
def publish_unseen(
    collection: StoredTable, paths: Sequence[str], label: str
) -> list[str]:
    """Append the files not yet loaded into the collection as a single run, and return their names.

    Files are identified by name, size and checksum, so a corrected file is published even if its name is unchanged.
    """
    paths_by_file = {
        file: path for path, file in fingerprint_files(collection.spark, paths).items()
    }
    new_files = sorted(
        paths_by_file.keys() - collection.inputs(named=_file_names(paths_by_file))
    )
    if new_files:
        with balanced_scans(collection.spark):
            lines_df = materialize(
                read_deliveries(
                    collection.spark, [paths_by_file[file] for file in new_files]
                )
            )
        collection.append(
            build_audit_documents(lines_df), f"{label}-{uuid4().hex}", new_files
        )
    return _file_names(new_files)


def _file_names(files: Iterable[InputFile]) -> list[str]:
    return [file.name for file in files]


@dataclass(frozen=True)
class StagedRun:
    """A run's `staged` files, plus files above the watermark already `published` by an interrupted run or recovery."""

    mark: int
    in_inbox: list[str]
    staged: list[InputFile]
    published: set[InputFile]
    files_late: int
    lines: int

    @property
    def new_mark(self) -> int:
        """The latest loaded file timestamp, including header-only files, or the old watermark if no lines loaded."""
        timestamps = map(stamp_of, _file_names([*self.staged, *self.published]))
        return max(timestamps) if self.lines or self.published else self.mark


@dataclass(frozen=True)
class RunReport:
    """Metrics for one run. `expired` holds the paths of files evicted from the archive, which are safe to delete."""

    mark_before: int
    mark_after: int
    files_loaded: int
    files_late: int
    lines_staged: int
    documents: int
    events: int
    expired: list[str]


def build_report_table(spark: SparkSession, reports: Sequence[RunReport]) -> DataFrame:
    """Build a DataFrame of run metrics, with runs numbered from 1."""
    metric_names = [field.name for field in fields(RunReport) if field.type is int]
    columns = {
        name: pa.array([getattr(report, name) for report in reports], pa.int64())
        for name in metric_names
    }
    return spark.createDataFrame(
        pa.table(
            {"run_no": pa.array(range(1, len(reports) + 1), pa.int32()), **columns}
        )
    )


@dataclass(frozen=True)
class AuditLoad:
    """Exactly-once loader for inbox files with a timestamp above the feed's watermark.

    A run can be safely restarted after failing at any point. Files leave the inbox only after their documents and names
    are committed together, and the watermark advances last. `control` and `staging` are catalog names, or directories
    if they contain a slash. Without `staging`, lines are staged in scratch space. `options` go to the `format` writer.
    """

    spark: SparkSession
    inbox: str
    archive: str
    control: str
    target: str
    staging: str | None = None
    feed: str = AUDIT_FEED
    keep: int = MAX_RETAINED_FILES
    format: str = "parquet"
    options: Options = None

    @classmethod
    def in_catalog(
        cls,
        spark: SparkSession,
        namespace: str,
        inbox: str,
        archive: str,
        target: str,
        **kwargs,
    ) -> Self:
        """Create a loader that uses the default control and staging table names in a catalog namespace."""
        control = f"{namespace}.{CONTROL_TABLE}"
        staging = f"{namespace}.{STAGING_TABLE}"
        return cls(spark, inbox, archive, control, target, staging, **kwargs)

    @cached_property
    def marks(self) -> ControlTable:
        return ControlTable(self.spark, self.control)

    @cached_property
    def collection(self) -> StoredTable:
        return get_audit_collection(self.spark, self.target, self.format, self.options)

    @cached_property
    def staged_lines(self) -> CatalogTable | StoredTable:
        return get_staging_table(
            self.spark, self.staging or create_scratch_folder(self.spark)
        )

    def run(self) -> RunReport:
        """Run the stage, publish and finish steps, and return a report."""
        run = self.stage()
        num_documents, num_events = self.publish(run)
        expired = self.finish(run)
        log.info(
            "loaded %d lines of %s; the mark went from %d to %d",
            run.lines,
            self.feed,
            run.mark,
            run.new_mark,
        )
        return RunReport(
            run.mark,
            run.new_mark,
            len(run.staged),
            run.files_late,
            run.lines,
            num_documents,
            num_events,
            expired,
        )

    def stage(self) -> StagedRun:
        """Overwrite the staging table with the typed lines of the new files."""
        watermark = self.marks.mark(self.feed)
        inbox = (
            list_timestamped_files(self.spark, self.inbox)
            .selectExpr(
                f"collect_list(file_name) FILTER (WHERE stamp > {watermark}) AS new",
                f"count_if(stamp <= {watermark}) AS late",
            )
            .first()
        )
        new_files = fingerprint_files(
            self.spark, [f"{self.inbox}/{name}" for name in inbox.new]
        )
        interrupted_runs = self.collection.unsettled(f"{self._label(watermark)}-*")
        published_files = {
            file for label in interrupted_runs for file in self.collection.inputs(label)
        }
        published_files |= self.collection.inputs("recovery-*", inbox.new).intersection(
            new_files.values()
        )
        staged_files = {
            path: file
            for path, file in new_files.items()
            if file not in published_files
        }
        with balanced_scans(self.spark):
            self.staged_lines.replace(read_deliveries(self.spark, list(staged_files)))
        num_lines = self.staged_lines.read().count() if staged_files else 0
        return StagedRun(
            watermark,
            inbox.new,
            list(staged_files.values()),
            published_files,
            inbox.late,
            num_lines,
        )

    @scratch_scope()
    def publish(self, run: StagedRun) -> tuple[int, int]:
        """Append the staged lines to the collection, and return the document and event counts."""
        if not run.lines:
            return 0, 0
        lines_df = self.staged_lines.read()
        counts = count_documents(lines_df)
        label = f"{self._label(run.mark)}-{uuid4().hex}"
        self.collection.append(
            build_audit_documents(lines_df, counts=counts), label, run.staged
        )
        return counts.documents, counts.events

    def finish(self, run: StagedRun) -> list[str]:
        """Archive the processed files and, if anything was loaded, trim the archive and advance the watermark.

        Returns the expired paths.
        """
        archive_files(self.spark, self.inbox, self.archive, run.in_inbox)
        if run.new_mark != run.mark:
            trim_archive(self.spark, self.archive, self.keep)
            self.marks.set_mark(self.feed, run.new_mark)
            # Mark the run complete so it is not treated as interrupted if the watermark is later rolled back.
            self.collection.settle(f"{self._label(run.mark)}-*")
        return list_expired_paths(self.spark, self.archive)

    def recover(self) -> list[str]:
        """Backfill files missed by the incremental load in one run, and return their names. The watermark is unchanged.

        Covers late-arriving inbox files, which are then archived, and archived files above the watermark. Files
        already in the collection are skipped, so recovery is idempotent.
        """
        watermark = self.marks.mark(self.feed)
        late_df = list_timestamped_files(self.spark, self.inbox).where(
            f"stamp <= {watermark}"
        )
        candidates = late_df.unionByName(
            list_timestamped_files(self.spark, self.archive).where(
                f"stamp > {watermark}"
            )
        ).collect()
        recovered_names = publish_unseen(
            self.collection, [file.path for file in candidates], "recovery"
        )
        archive_files(
            self.spark,
            self.inbox,
            self.archive,
            (file.file_name for file in candidates if file.stamp <= watermark),
        )
        return recovered_names

    def summary(self) -> DataFrame:
        """Return stored document, distinct id and event counts per export date, with the feed's watermark."""
        return (
            self.collection.read()
            .groupBy(F.col("_id.exportTimeStamp").alias("export_date"))
            .agg(
                F.count("*").alias("documents"),
                F.count_distinct("_id").alias("ids"),
                # Count one narrow event field so that nested column pruning skips the others.
                F.sum(F.size("auditEvents.workflowTs")).alias("events"),
                F.lit(self.marks.mark(self.feed)).cast("bigint").alias("mark"),
            )
        )

    def _label(self, watermark: int) -> str:
        """Return the label prefix for this feed's runs starting at `watermark`, unique across a collection's feeds."""
        return (
            f"after-{hashlib.sha256(self.feed.encode()).hexdigest()[:16]}-{watermark}"
        )
