"""Streaming triage of incoming tickets."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from shelfmark.plans.triage.backlog import prepare_candidates, triage_with_candidates
from shelfmark.plans.triage.files import with_name_ngrams
from shelfmark.sources.scratch import PartitionedLookupTable, scratch_scope
from shelfmark.sources.stored import StoredTable
from shelfmark.sources.tables import read_tables
from shelfmark.streaming.runner import write_batches

SCHEMA = (
    "issue_id BIGINT, summary STRING, description STRING, source_file_id BIGINT, file_name STRING, score INT, "
    "add_columns ARRAY<STRING>, remove_columns ARRAY<STRING>"
)


def open_triage_table(spark: SparkSession, path: str) -> StoredTable:
    """Return the table that `triage_arrivals` appends to."""
    return StoredTable(spark, path, SCHEMA)


def triage_arrivals(
    issues: DataFrame,
    source: str,
    target: str,
    checkpoint: str,
    every: str | None = None,
) -> StreamingQuery:
    """Append one triaged row per incoming ticket. The files and hints in `source` are read once at startup.

    File name n-grams are also computed at startup. Each batch reads only the files in its tickets' repositories.
    """
    spark = issues.sparkSession
    table = open_triage_table(spark, target)
    files_df = prepare_candidates(
        *read_tables(spark, source, "source_files", "repo_hints")
    )
    candidates = PartitionedLookupTable(with_name_ngrams(files_df), "repo_id")

    @scratch_scope()
    def append_batch(batch_df: DataFrame, label: str) -> None:
        table.append(
            triage_with_candidates(batch_df, candidates.matching(batch_df)), label
        )

    return write_batches(issues, table, append_batch, checkpoint, every)
