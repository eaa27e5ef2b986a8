"""Upsert new lines into an audit collection with one document per ``_id``."""

from datetime import UTC, datetime
from functools import partial

from pyspark.sql import DataFrame, GroupedData, SparkSession
from pyspark.sql import functions as F

from shelfmark.plans.audit.documents import (
    DOCUMENT_SCHEMA,
    SCALAR_FIELDS,
    build_document_parts,
    build_ranked_documents,
)
from shelfmark.sources.stored import KeyedTable

_METADATA_SCHEMA = "updatedTimestamp TIMESTAMP, precedence STRUCT<msgseqnbr: INT, file_id: BIGINT, line_no: BIGINT>"

# Events are sorted, so duplicates are adjacent.
_DISTINCT_EVENTS = (
    "filter(auditEvents, (event, i) -> i = 0 OR NOT event <=> auditEvents[i - 1])"
)


class MergedCollection:
    """Audit documents, partitioned by export month so that a merge reads only the affected partitions."""

    def __init__(self, spark: SparkSession, path: str):
        schema = f"{DOCUMENT_SCHEMA}, {_METADATA_SCHEMA}"
        self.table = KeyedTable(
            spark,
            path,
            schema,
            key=["_id"],
            slice_by="trunc(_id.exportTimeStamp, 'month')",
        )

    def read(self) -> DataFrame:
        """Read the documents. ``createdTimestamp`` is when the ``_id`` was first inserted."""
        return self.table.read().drop("updatedTimestamp", "precedence")

    def read_with_actions(self, merged_at: datetime) -> DataFrame:
        """Read the documents with the latest merge's action on each: ``kept``, ``inserted`` or ``merged``."""
        upsert_action = F.when(
            F.col("createdTimestamp") == merged_at, "inserted"
        ).otherwise("merged")
        action = F.when(
            F.col("updatedTimestamp") == merged_at, upsert_action
        ).otherwise("kept")
        return (
            self.table.read()
            .withColumn("action", action)
            .drop("updatedTimestamp", "precedence")
        )

    def add_lines(self, typed_df: DataFrame, label: str) -> None:
        """Upsert lines to match a full rebuild: keep duplicate events and take scalars from the top-ranked line.

        Adding the same lines twice would duplicate their events, so each `label` is applied only once.
        """
        now = datetime.now(UTC)
        num_lines = typed_df.count()
        updates_df = build_ranked_documents(typed_df, now, lines=num_lines).withColumn(
            "updatedTimestamp", F.lit(now)
        )
        self.table.merge(
            updates_df,
            build_document_parts(typed_df),
            partial(_merge_documents, winner="precedence"),
            label,
        )

    def merge_delivery(self, typed_df: DataFrame) -> datetime:
        """Upsert lines that may have been delivered before, and return the merge timestamp.

        Events are deduplicated, and scalars are taken from the incoming lines.
        """
        now = datetime.now(UTC)
        updates_df = build_ranked_documents(
            typed_df, now, distinct_events=True
        ).withColumn("updatedTimestamp", F.lit(now))
        self.table.merge(
            updates_df,
            build_document_parts(typed_df),
            partial(_merge_documents, winner="is_new", events=_DISTINCT_EVENTS),
        )
        return now


def _merge_documents(
    documents: GroupedData, winner: str, events: str = "auditEvents"
) -> DataFrame:
    """Merge the existing and incoming documents per ``_id``, taking scalars from the one with the higher `winner`.

    For ids with an incoming document, the SQL expression `events` is applied to the combined, sorted events.
    """
    version = F.struct(
        F.col(winner).alias("rank"), *SCALAR_FIELDS, "auditEvents", "precedence"
    )
    versions_df = documents.agg(
        F.collect_list(version).alias("both"),
        F.bool_or("is_new").alias("touched"),
        F.min("createdTimestamp").alias("createdTimestamp"),
        F.max_by("updatedTimestamp", "is_new").alias("updatedTimestamp"),
    )
    return (
        versions_df.withColumns(
            {
                "top": F.array_max("both"),
                "auditEvents": F.sort_array(F.flatten("both.auditEvents")),
            }
        )
        .withColumns(
            {name: F.col(f"top.{name}") for name in [*SCALAR_FIELDS, "precedence"]}
        )
        .withColumn("auditEvents", F.expr(f"if(touched, {events}, auditEvents)"))
        .drop("both", "touched", "top")
    )
