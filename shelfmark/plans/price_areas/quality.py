"""Data quality checks that explain duplicate or missing stores in the price-area snapshot."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfmark.functions.arrays import matching_labels, sorted_set, varying_columns
from shelfmark.functions.formats import as_text
from shelfmark.operators.columns import union_batches
from shelfmark.operators.versions import IS_LIVE, count_overlapping, validity_span
from shelfmark.plans.price_areas.snapshot import ATTRIBUTES, select_document_attributes
from shelfmark.plans.price_areas.tables import (
    STORE_ID,
    StoreTables,
    get_carried_assignments,
    join_price_areas,
    build_store_profiles,
)

# Reasons a store can be missing from the snapshot, in reporting order.
DROP_REASONS = {
    "no_rog": "NOT has_rog",
    "no_assignment": "NOT has_assignment",
    "no_address": "NOT has_address",
    "no_facility": "NOT has_facility",
    "division_mismatch": "has_rog AND has_facility AND NOT division_matches",
    "no_carried_section": "has_assignment AND NOT section_matches",
}


def find_duplicate_ids(tables: StoreTables) -> DataFrame:
    """Return the ``_id`` values that multiple documents would share, with their conflicting attributes."""
    profiles = build_store_profiles(tables._make(table.distinct() for table in tables))
    areas = get_carried_assignments(tables).select(STORE_ID, "price_area_cd").distinct()
    return (
        select_document_attributes(join_price_areas(profiles, areas))
        .distinct()
        .groupBy("_id")
        .agg(
            F.count("*").alias("documents"),
            varying_columns(ATTRIBUTES).alias("differing"),
        )
        .where("documents > 1")
    )


def find_dropped_stores(tables: StoreTables) -> DataFrame:
    """Return the store ids missing from the snapshot, with all applicable reasons.

    The tables are unioned and aggregated into flags, first per division or section code and then per store. This
    avoids joins, so duplicate rows cannot cause fan-out.
    """
    flags = [
        "has_store",
        "has_rog",
        "has_facility",
        "has_address",
        "has_assignment",
        "has_section",
    ]
    flag_aggs = [F.expr(f"bool_or({flag} IS TRUE) AS {flag}") for flag in flags]
    has_rog = "rog_id IS NOT NULL AS has_rog"
    combined = union_batches(
        [
            tables.stores.selectExpr(
                STORE_ID, "division_id AS code", "true AS has_store", has_rog
            ),
            tables.facilities.selectExpr(
                STORE_ID, "division_id AS code", "true AS has_facility"
            ),
            tables.addresses.selectExpr(STORE_ID, "true AS has_address"),
            tables.assignments.selectExpr(
                STORE_ID, "section_cd AS code", "true AS has_assignment"
            ),
            tables.sections.selectExpr(
                STORE_ID, "section_cd AS code", "true AS has_section"
            ),
        ]
    )
    code_flags = (
        combined.dropna(subset=STORE_ID).groupBy(STORE_ID, "code").agg(*flag_aggs)
    )
    store_flags = code_flags.groupBy(STORE_ID).agg(
        *flag_aggs,
        F.expr(
            "bool_or(code IS NOT NULL AND has_rog AND has_facility) AS division_matches"
        ),
        F.expr(
            "bool_or(code IS NOT NULL AND has_assignment AND has_section) AS section_matches"
        ),
    )
    reasons = matching_labels(
        {reason: F.expr(condition) for reason, condition in DROP_REASONS.items()}
    )
    return (
        store_flags.where("has_store")
        .select(STORE_ID, reasons.alias("reasons"))
        .where("size(reasons) > 0")
    )


def find_invalid_histories(
    stores: DataFrame, facilities: DataFrame, assignments: DataFrame
) -> DataFrame:
    """Return stores, facilities and assignments with multiple live versions, null flags or overlapping date ranges."""
    tables = {
        "retail_store": stores,
        "facility": facilities,
        "retail_store_section_price_area": assignments.dropna(subset="section_cd"),
    }
    combined = union_batches(
        table.withColumn("table_name", F.lit(name)) for name, table in tables.items()
    )
    counts = count_overlapping(
        combined.dropna(subset=STORE_ID).select("*", *validity_span()),
        ["table_name", STORE_ID, "section_cd"],
        versions=F.count("*"),
        live_versions=F.count_if(F.expr(IS_LIVE)),
        null_flags=F.expr(
            "count_if(dw_current_version_ind IS NULL OR dw_logical_delete_ind IS NULL)"
        ),
    )
    return counts.where("live_versions > 1 OR null_flags > 0 OR overlapping > 0")


def find_coverage_gaps(assignments: DataFrame, sections: DataFrame) -> DataFrame:
    """Return store sections that are priced but not carried, carried but unpriced, or priced in multiple areas."""
    key_cols = [STORE_ID, "section_cd"]
    combined = union_batches(
        [
            assignments.select(*key_cols, "price_area_cd"),
            sections.selectExpr(*key_cols, "true AS carried"),
        ]
    )
    problem = """CASE WHEN carried IS NULL THEN 'not_carried'
                      WHEN size(price_areas) = 0 THEN 'unpriced'
                      WHEN size(price_areas) > 1 THEN 'several_areas' END AS problem"""
    return (
        combined.dropna(subset=key_cols)
        .groupBy(*key_cols)
        .agg(
            F.bool_or("carried").alias("carried"),
            sorted_set(as_text("price_area_cd")).alias("price_areas"),
        )
        .selectExpr(*key_cols, problem, "price_areas")
        .dropna(subset="problem")
    )
