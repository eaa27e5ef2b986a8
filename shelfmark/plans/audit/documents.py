"""Build priceChangeAudit documents: workflow events grouped by price area, price group and export date.

The document schema requires collecting all events of an ``_id`` into one array. All other work for a skewed ``_id``
is distributed across the cluster, as is the work for any skewed price group, price area or file.
"""

from datetime import datetime
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfmark.functions.arrays import sorted_list, sorted_set, varying_columns
from shelfmark.functions.keys import concat_key_skip_nulls, load_timestamp, record
from shelfmark.operators.joins import lookup_table
from shelfmark.operators.partitions import repartition_by_count
from shelfmark.sources.stored import Options, StoredTable

# Mappings from document field names to typed source columns.
ID_FIELDS = {
    "priceAreaId": "price_area_id",
    "priceGroupId": "price_group_id",
    "exportTimeStamp": "export_time_stamp",
}
SCALAR_FIELDS = {
    "currentPrice": "current_price",
    "calculatedPrice": "calculated_price",
    "currentCost": "current_cost",
    "currentCostEffectiveDate": "current_cost_effective_date",
    "futureCost": "future_cost",
    "futureCostEffectiveDate": "future_cost_effective_date",
    "multiFactorPrice": "multi_factor_price",
    "multiFactorQuantity": "multi_factor_quantity",
}
EVENT_FIELDS = {
    "newPrice": "new_price",
    "newPriceEffectiveDate": "new_price_effective_date",
    "multiFactorPrice": "multi_factor_price",
    "multiFactorQuantity": "multi_factor_quantity",
    "workflowTs": "workflow_time_stamp",
    "workflowState": "workflow_state",
    "workflowTransitionComments": "workflow_transition_comments",
}

DOCUMENT_SCHEMA = (
    "_id STRUCT<priceAreaId: STRING, priceGroupId: STRING, exportTimeStamp: DATE>, currentPrice DOUBLE, "
    "calculatedPrice INT, currentCost DOUBLE, currentCostEffectiveDate STRING, futureCost DOUBLE, "
    "futureCostEffectiveDate STRING, multiFactorPrice DOUBLE, multiFactorQuantity DOUBLE, "
    "auditEvents ARRAY<STRUCT<newPrice: DOUBLE, newPriceEffectiveDate: STRING, multiFactorPrice: DOUBLE, "
    "multiFactorQuantity: DOUBLE, workflowTs: DATE, workflowState: STRING, workflowTransitionComments: STRING>>, "
    "createdTimestamp TIMESTAMP"
)

PUBLISHABLE = "price_group_id IS NOT NULL AND export_time_stamp IS NOT NULL"
DOCUMENTS_PER_CHUNK = 256


def get_audit_collection(
    spark: SparkSession, path: str, format: str = "parquet", options: Options = None
) -> StoredTable:
    """Return the stored audit collection, in which ``_id`` is not necessarily unique."""
    return StoredTable(spark, path, DOCUMENT_SCHEMA, format, options)


def build_document_parts(typed_df: DataFrame) -> DataFrame:
    """Filter to publishable lines and add the ``_id``, ``scalars`` and ``event`` structs."""
    return (
        typed_df.where(PUBLISHABLE)
        .withColumn("price_area_id", concat_key_skip_nulls("rog", "price_area"))
        .withColumns(
            {
                "_id": record(ID_FIELDS),
                "scalars": record(SCALAR_FIELDS),
                "event": record(EVENT_FIELDS),
            }
        )
    )


def count_lines_per_id(typed_df: DataFrame) -> DataFrame:
    """Count the ``lines`` per ``_id``. Reads only four narrow columns and pre-aggregates before the shuffle."""
    counts_df = (
        build_document_parts(typed_df)
        .groupBy(*ID_FIELDS.values())
        .agg(F.count("*").alias("lines"))
    )
    return counts_df.select(record(ID_FIELDS).alias("_id"), "lines")


class DocumentCounts(NamedTuple):
    """Document and event counts for the output of `build_audit_documents`, and the maximum lines per ``_id``."""

    documents: int
    events: int
    most_lines: int


def count_documents(typed_df: DataFrame) -> DocumentCounts:
    """Count the documents without building them."""
    counts_df = count_lines_per_id(typed_df).selectExpr(
        "sum(lines)", "sum(lines * lines)", "max(lines)"
    )
    return DocumentCounts._make(count or 0 for count in counts_df.first())


def build_audit_documents(
    typed_df: DataFrame,
    as_of: datetime | None = None,
    counts: DocumentCounts | None = None,
) -> DataFrame:
    """Build one document per publishable line, with that line's scalars and all sorted events for its ``_id``.

    An ``_id`` with *n* lines expands to *n* documents of *n* events after the shuffle. Skewed ids, identified by
    `count_lines_per_id`, are processed separately so that no single task writes all of their documents. If the result
    of `count_documents` is already available, pass it as `counts` to avoid recounting.
    """
    parts_df = build_document_parts(typed_df).select("_id", "event", "scalars")
    counts = counts or count_documents(typed_df)
    if counts.most_lines <= DOCUMENTS_PER_CHUNK:
        documents_df = _build_documents_by_id(parts_df, counts.documents)
    else:
        skewed_ids_df = count_lines_per_id(typed_df).where(
            F.col("lines") > DOCUMENTS_PER_CHUNK
        )
        joined_df = parts_df.join(
            lookup_table(skewed_ids_df, 64 + F.length(F.to_json("_id"))), "_id", "left"
        )
        regular_df = joined_df.where("lines IS NULL")
        skewed_df = joined_df.where("lines IS NOT NULL")
        documents_df = _build_documents_by_id(regular_df, counts.documents).unionByName(
            _build_documents_in_chunks(skewed_df)
        )
    return documents_df.withColumn("createdTimestamp", load_timestamp(as_of))


def _build_documents_by_id(parts_df: DataFrame, lines: int) -> DataFrame:
    """Build documents from one list of (event, scalars) pairs per ``_id``, twice as fast as collecting two lists.

    Collecting does not reduce data size, so it runs after the shuffle and no task sorts an entire input split.
    The hash does not affect grouping. It comes first because Spark sorts numbers much faster than structs.
    """
    grouped = repartition_by_count(parts_df, lines, "_id").groupBy(
        F.xxhash64("_id"), "_id"
    )
    pairs_df = grouped.agg(sorted_list(F.struct("event", "scalars")).alias("pairs"))
    arrays_df = pairs_df.selectExpr(
        "_id", "pairs.scalars AS scalars", "pairs.event AS auditEvents"
    )
    return arrays_df.select("_id", F.inline("scalars"), "auditEvents")


def _build_documents_in_chunks(parts_df: DataFrame) -> DataFrame:
    """Build documents with a salted join. Only an id's events are collected in one task, then replicated per chunk."""
    chunk_size = DOCUMENTS_PER_CHUNK
    events_df = parts_df.groupBy("_id", "lines").agg(
        sorted_list("event").alias("auditEvents")
    )
    events_df = events_df.selectExpr(
        "_id",
        "auditEvents",
        f"explode(sequence(0, (lines - 1) DIV {chunk_size})) AS chunk",
    )
    scalar_counts_df = parts_df.groupBy("_id", "lines", "scalars").agg(
        F.count("*").alias("copies")
    )
    chunks_df = scalar_counts_df.selectExpr(
        "*", f"explode(sequence(0, copies - 1, {chunk_size})) AS first"
    ).selectExpr(
        "_id",
        "scalars",
        f"least(copies - first, {chunk_size}) AS copies",
        f"pmod(xxhash64(scalars, first), (lines - 1) DIV {chunk_size} + 1) AS chunk",
    )
    # The chunks are still small here, so Spark would coalesce them into one partition without an explicit count.
    num_partitions = int(parts_df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    chunks_df, events_df = (
        df.repartition(num_partitions, "_id", "chunk").hint("merge")
        for df in (chunks_df, events_df)
    )
    exploded_scalars = F.inline(F.array_repeat("scalars", F.col("copies").cast("int")))
    return chunks_df.join(events_df, ["_id", "chunk"]).select(
        "_id", exploded_scalars, "auditEvents"
    )


def aggregate_audit_events(typed_df: DataFrame) -> DataFrame:
    """Collect ``auditEvents`` per ``_id``: one event per line, sorted ascending field by field, nulls first."""
    return (
        build_document_parts(typed_df)
        .groupBy("_id")
        .agg(sorted_list("event").alias("auditEvents"))
    )


def build_documents_per_key(
    typed_df: DataFrame, as_of: datetime | None = None
) -> DataFrame:
    """Build one document per ``_id``, with scalars from the line with the highest ``(msgseqnbr, file_id, line_no)``."""
    return build_ranked_documents(typed_df, as_of).drop("precedence")


def build_ranked_documents(
    typed_df: DataFrame,
    as_of: datetime | None = None,
    distinct_events: bool = False,
    lines: int | None = None,
) -> DataFrame:
    """Build documents like `build_documents_per_key`, keeping the top-ranked line's ``precedence`` for later merges.

    If `distinct_events` is set, events are deduplicated, starting before the shuffle. If the row count `lines` is
    given, the input is first repartitioned to bound the size of each task.
    """
    parts_df = build_document_parts(typed_df)
    ranked_scalars = F.expr(
        "struct(struct(msgseqnbr, file_id, line_no) AS precedence, scalars)"
    )
    if lines is not None:
        parts_df = repartition_by_count(parts_df, lines, "_id")
    events = (sorted_set if distinct_events else sorted_list)("event")
    aggregated_df = parts_df.groupBy("_id").agg(
        events.alias("auditEvents"), F.max(ranked_scalars).alias("top")
    )
    created_at = load_timestamp(as_of).alias("createdTimestamp")
    return aggregated_df.select(
        "_id", "top.scalars.*", "auditEvents", created_at, "top.precedence"
    )


def explode_events(documents_df: DataFrame) -> DataFrame:
    """Flatten each document into one row per event, numbered from 1."""
    events_df = documents_df.selectExpr(
        "_id.*",
        "currentPrice",
        "currentCost",
        "posexplode(auditEvents) AS (place, event)",
    )
    return events_df.selectExpr(
        *ID_FIELDS, "place + 1 AS event_no", "currentPrice", "currentCost", "event.*"
    )


def find_id_conflicts(typed_df: DataFrame) -> DataFrame:
    """Find ``_id`` values with conflicting scalars in `build_audit_documents`, without building the event arrays."""
    variants_df = (
        build_document_parts(typed_df)
        .select("_id", "scalars.*")
        .groupBy("_id", *SCALAR_FIELDS)
        .count()
    )
    return (
        variants_df.groupBy("_id")
        .agg(
            F.sum("count").alias("documents"),
            F.count("*").alias("variants"),
            varying_columns(SCALAR_FIELDS).alias("differing"),
        )
        .where("variants > 1")
    )
