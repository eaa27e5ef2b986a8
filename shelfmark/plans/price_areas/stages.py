"""Intermediate stages of the price-area snapshot, for debugging where rows fan out or are dropped."""

from pyspark.sql import DataFrame, SparkSession

from shelfmark.plans.price_areas import snapshot, tables
from shelfmark.plans.price_areas.tables import read_live
from shelfmark.sources.tables import run_warehouse_query

STORES_PER_AREA = """
SELECT rog_id, price_area_cd, count(DISTINCT facility_integration_id) AS stores, count(*) AS assignments
FROM {retail_store} AS store JOIN {retail_store_section_price_area} AS assignment USING (facility_integration_id)
WHERE store.dw_current_version_ind AND NOT store.dw_logical_delete_ind
    AND assignment.dw_current_version_ind AND NOT assignment.dw_logical_delete_ind
GROUP BY rog_id, price_area_cd"""


def stores_per_area(spark: SparkSession, source: str) -> DataFrame:
    """Count live stores and assignments per price area in SQL, before later stages drop any rows."""
    return run_warehouse_query(spark, source, STORES_PER_AREA)


def live_stores(spark: SparkSession, source: str) -> DataFrame:
    """Return the current, non-deleted store versions."""
    return read_live(spark, source, "retail_store")[0]


def grouped_stores(spark: SparkSession, source: str) -> DataFrame:
    """Return the live stores that have an operating group."""
    return tables.stores_with_rog(live_stores(spark, source))


def named_stores(spark: SparkSession, source: str) -> DataFrame:
    """Return stores that have an operating group and a facility in the same division, with the facility name."""
    return tables.join_facilities(
        grouped_stores(spark, source), *read_live(spark, source, "facility")
    )


def addressed_stores(spark: SparkSession, source: str) -> DataFrame:
    """Return publishable stores, with one row per live address."""
    return tables.join_addresses(
        named_stores(spark, source), *read_live(spark, source, "facility_address")
    )


def assigned_stores(spark: SparkSession, source: str) -> DataFrame:
    """Return stores that have an operating group, with one row per live section-to-price-area assignment."""
    (assignments,) = read_live(spark, source, "retail_store_section_price_area")
    return tables.join_price_areas(grouped_stores(spark, source), assignments)


def carried_sections(spark: SparkSession, source: str) -> DataFrame:
    """Return live assignments, with one row per store department that carries the section."""
    assignments, sections = read_live(
        spark, source, "retail_store_section_price_area", "facility_department_section"
    )
    return tables.join_sections(assignments, sections)


def area_section_lists(spark: SparkSession, source: str) -> DataFrame:
    """Collect the carried section codes per store ID and area code, keeping duplicates."""
    return snapshot.collect_section_lists(carried_sections(spark, source))
