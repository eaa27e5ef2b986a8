"""Price-area jobs over a source's tables. Jobs that write output use scratch space if no `target` is given."""

import logging
from datetime import date

from pyspark.sql import DataFrame, SparkSession

from shelfmark.plans.price_areas import areas, borders, quality, snapshot
from shelfmark.plans.price_areas.tables import StoreTables, read_live, read_versions
from shelfmark.sources.scratch import create_scratch_folder
from shelfmark.sources.stored import Options
from shelfmark.sources.tables import read_table

log = logging.getLogger(__name__)

SNAPSHOT_DAY = date(2024, 6, 30)


def price_area_extract(spark: SparkSession, source: str) -> DataFrame:
    """Build the flat store, section and price-area extract from the live versions of the five store tables."""
    return snapshot.build_flat_extract(StoreTables.read(spark, source).live())


def price_area_documents(spark: SparkSession, source: str) -> DataFrame:
    """Build documents listing the sections each store currently carries in each price area, without writing them."""
    return snapshot.build_price_area_documents(StoreTables.read(spark, source).live())


def price_area_snapshot_load(
    spark: SparkSession,
    source: str,
    target: str | None = None,
    format: str = "parquet",
    options: Options = None,
) -> DataFrame:
    """Overwrite the priceArea collection and return it. A failed run is logged and leaves the existing data intact."""
    collection = snapshot.open_price_area_collection(
        spark, target or create_scratch_folder(spark), format, options
    )
    try:
        collection.replace(price_area_documents(spark, source), by_slice=True)
    except Exception:
        log.exception(
            "publishing the priceArea collection from %s to %s failed",
            source,
            collection.path,
        )
        raise
    return collection.read()


def price_area_json_export(
    spark: SparkSession, source: str, target: str | None = None
) -> DataFrame:
    """Publish the collection as JSON Lines, including null fields, for import into a document store."""
    return price_area_snapshot_load(spark, source, target, "json")


def price_area_snapshot_as_of(
    spark: SparkSession, source: str, day: date = SNAPSHOT_DAY
) -> DataFrame:
    """Build a point-in-time snapshot of the priceArea documents as of `day` from the version history."""
    return snapshot.build_price_area_documents(
        StoreTables.read(spark, source).in_force(day)
    )


def price_area_collection_upsert(
    spark: SparkSession,
    source: str,
    target: str | None = None,
    since: date = SNAPSHOT_DAY,
) -> DataFrame:
    """Upsert the current documents by ``_id``, delete obsolete ones and return the changes.

    If the collection does not exist, it is first initialized from the snapshot as of `since`.
    """
    collection = snapshot.open_price_area_collection(
        spark, target or create_scratch_folder(spark)
    )
    if not collection.exists():
        collection.replace(
            price_area_snapshot_as_of(spark, source, since), by_slice=True
        )
    return snapshot.synchronize(collection, price_area_documents(spark, source))


def price_area_duplicate_ids(spark: SparkSession, source: str) -> DataFrame:
    """Return the ``_id`` values that multiple documents would share, with their conflicting attributes."""
    return quality.find_duplicate_ids(StoreTables.read(spark, source).live())


def price_area_dropped_stores(spark: SparkSession, source: str) -> DataFrame:
    """Return the live stores missing from the snapshot, with the reasons they were dropped."""
    return quality.find_dropped_stores(StoreTables.read(spark, source).live())


def dimension_version_check(spark: SparkSession, source: str) -> DataFrame:
    """Return stores, facilities and assignments whose version history would duplicate or drop snapshot rows."""
    versions = read_versions(
        spark, source, "retail_store", "facility", "retail_store_section_price_area"
    )
    return quality.find_invalid_histories(*versions)


def section_coverage_gaps(spark: SparkSession, source: str) -> DataFrame:
    """Return store sections that are not carried, not priced, or priced in multiple areas at once."""
    assignments, sections = read_live(
        spark, source, "retail_store_section_price_area", "facility_department_section"
    )
    return quality.find_coverage_gaps(assignments, sections)


def price_area_roster(spark: SparkSession, source: str) -> DataFrame:
    """Summarize each price area's stores, banners, sections and geographic extent."""
    return areas.build_area_roster(StoreTables.read(spark, source).live())


def price_area_key_reconciliation(spark: SparkSession, source: str) -> DataFrame:
    """Reconcile price-area keys between the store tables and the audit feed, including unmatched keys."""
    stores, assignments = read_live(
        spark, source, "retail_store", "retail_store_section_price_area"
    )
    return areas.reconcile_keys(
        stores, assignments, read_table(spark, source, "price_change_lines")
    )


def linked_price_areas(spark: SparkSession, source: str) -> DataFrame:
    """Group price areas that share stores into zones that must be repriced together."""
    stores, assignments = read_live(
        spark, source, "retail_store", "retail_store_section_price_area"
    )
    return areas.assign_zones(areas.get_store_areas(stores, assignments))


def price_area_borders(spark: SparkSession, source: str) -> DataFrame:
    """For each store, return the nearest store with no price area in common and the distance to it."""
    tables = StoreTables.read(spark, source).live()
    return borders.find_nearest_cross_area_stores(
        areas.get_store_areas(tables.stores, tables.assignments), tables.addresses
    )
