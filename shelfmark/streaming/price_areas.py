"""Incrementally update the priceArea collection from a stream of section assignments."""

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from shelfmark.operators.versions import filter_current_versions
from shelfmark.plans.price_areas.snapshot import (
    build_assignment_documents,
    merge_documents,
    open_price_area_collection,
)
from shelfmark.plans.price_areas.tables import (
    STORE_ID,
    StoreTables,
    build_store_profiles,
)
from shelfmark.sources.scratch import PartitionedLookupTable, materialize, scratch_scope
from shelfmark.streaming.runner import write_batches


def refresh_price_areas(
    assignments: DataFrame,
    source: str,
    target: str,
    checkpoint: str,
    every: str | None = None,
) -> StreamingQuery:
    """Join incoming active assignments to the other four store tables in `source` and upsert their documents.

    The static tables are read and joined once at startup. Each batch reads and writes only its stores' partitions.
    """
    spark = assignments.sparkSession
    collection = open_price_area_collection(spark, target)
    tables = StoreTables.read(spark, source).live()
    lookup_tables = [
        PartitionedLookupTable(df, STORE_ID)
        for df in (build_store_profiles(tables), tables.sections)
    ]

    @scratch_scope()
    def upsert_batch(batch_df: DataFrame, label: str) -> None:
        active_df = filter_current_versions(batch_df)
        updates_df = materialize(
            build_assignment_documents(
                active_df, *(table.matching(active_df) for table in lookup_tables)
            )
        )
        collection.upsert(
            merge_documents(collection.lookup(updates_df).unionByName(updates_df)),
            label,
        )

    return write_batches(assignments, collection, upsert_batch, checkpoint, every)
