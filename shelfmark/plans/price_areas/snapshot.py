"""Build and synchronize the priceArea collection, which lists the sections each store carries in each price area."""

from datetime import datetime

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfmark.functions.arrays import sorted_list, sorted_set
from shelfmark.functions.keys import default_if_null, load_timestamp, record, concat_key
from shelfmark.operators.joins import null_safe_join, hint_sort_merge_join
from shelfmark.operators.partitions import (
    PARTITION_COL,
    is_large,
    repartition_by_count,
    repartition_by_slice,
    repartition_if_large,
)
from shelfmark.plans.price_areas.tables import (
    STORE_ID,
    StoreTables,
    count_section_rows,
    join_price_areas,
    join_sections,
    build_store_profiles,
)
from shelfmark.sources.scratch import materialize
from shelfmark.sources.stored import KeyedTable, Options, hash_bucket_expr

# Value of the createdBy and updatedBy audit fields in every document.
AUTHOR = "Pricing System"

# Weight for partition sizing: with its names, address and sections, a document uses the memory of several typical rows.
ROWS_PER_DOCUMENT = 4

NUM_BUCKETS = 16
STORE_BUCKET = hash_bucket_expr("_id.rog", "_id.aciFacilityId", slices=NUM_BUCKETS)

DOCUMENT_SCHEMA = (
    "_id STRUCT<rog: STRING, aciFacilityId: STRING, priceAreaId: STRING>, aciBannerName STRING, priceAreaName STRING, "
    "facilityName STRING, priceArea STRING, division STRING, addressLine1 STRING, addressLine2 STRING, city STRING, "
    "state STRING, country STRING, geoLongitude DECIMAL(38, 9), geoLatitude DECIMAL(38, 9), postalCode STRING, "
    "createdTimestamp TIMESTAMP, createdBy STRING, updatedTimestamp TIMESTAMP, updatedBy STRING, "
    "retailSection ARRAY<STRING>"
)

# Mappings from document field names to flat extract columns.
ID_FIELDS = {
    "rog": "ROG_ID",
    "aciFacilityId": "aciFacilityId",
    "priceAreaId": "priceAreaId",
}
ATTRIBUTES = {
    "aciBannerName": "BANNER_NM",
    "priceAreaName": "priceAreaName",
    "facilityName": "FACILITY_NM",
    "priceArea": "PRICE_AREA_CD",
    "division": "DIVISION_ID",
    "addressLine1": "ADDRESS_LINE1_TXT",
    "addressLine2": "ADDRESS_LINE2_TXT",
    "city": "CITY_NM",
    "state": "STATE_NM",
    "country": "COUNTRY_NM",
    "geoLongitude": "LONGITUDE_DGR",
    "geoLatitude": "LATITUDE_DGR",
    "postalCode": "POSTAL_ZONE_CD",
}


def open_price_area_collection(
    spark: SparkSession, path: str, format: str = "parquet", options: Options = None
) -> KeyedTable:
    """Open the stored collection, bucketed by store. Documents that share an ``_id`` are replaced together."""
    return KeyedTable(
        spark,
        path,
        DOCUMENT_SCHEMA,
        format,
        options,
        key=["_id"],
        slice_by=STORE_BUCKET,
    )


def build_flat_extract(tables: StoreTables, as_of: datetime | None = None) -> DataFrame:
    """Return one flat row per store, address, assignment and department that carries the assigned section."""
    row_count = count_section_rows(tables.assignments, tables.sections)
    profiles = build_store_profiles(tables)
    if is_large(row_count):
        # Spark would otherwise broadcast the stores, or shuffle the sections down to the stores' lower partition count.
        profiles = hint_sort_merge_join(
            repartition_by_count(profiles, row_count, STORE_ID)
        )
    joined = join_price_areas(
        profiles,
        _join_sections_by_store(tables.assignments, tables.sections, row_count),
    )
    return joined.select(
        *(expr.alias(name) for name, expr in _extract_columns(as_of).items())
    )


def build_price_area_documents(
    tables: StoreTables, as_of: datetime | None = None
) -> DataFrame:
    """Return the rows of `build_flat_extract` as documents, with section codes sorted ascending and duplicates kept.

    Codes are aggregated before the join, so names and addresses are shuffled once per area, not once per section.
    The result is partitioned by the collection's buckets, so it can be written without another shuffle.
    """
    return build_assignment_documents(
        tables.assignments, build_store_profiles(tables), tables.sections, as_of
    )


def build_assignment_documents(
    assignments: DataFrame,
    profiles: DataFrame,
    sections: DataFrame,
    as_of: datetime | None = None,
) -> DataFrame:
    """Build documents as in `build_price_area_documents`, using precomputed `build_store_profiles` output."""
    row_count = count_section_rows(assignments, sections)
    area_sections = collect_section_lists(
        _join_sections_by_store(assignments, sections, row_count)
    )
    partial_documents = select_document_attributes(
        join_price_areas(profiles, area_sections), "retailSection"
    )
    partitioned = repartition_by_slice(
        partial_documents, row_count, F.expr(STORE_BUCKET), NUM_BUCKETS, "_id"
    )
    return _aggregate_documents(
        partitioned, load_timestamp(as_of), load_timestamp(as_of), PARTITION_COL
    ).drop(PARTITION_COL)


def collect_section_lists(assignments: DataFrame) -> DataFrame:
    """Collect the section codes for each store id and area code into a sorted ``retailSection`` array."""
    return assignments.groupBy(STORE_ID, "price_area_cd").agg(
        sorted_list("section_cd").alias("retailSection")
    )


def select_document_attributes(store_areas: DataFrame, *extra_cols: str) -> DataFrame:
    """Select ``_id``, the document attributes and `extra_cols` from store profiles that have a ``price_area_cd``."""
    exprs = _extract_columns()
    flat_df = store_areas.select(
        *(exprs[name].alias(name) for name in {**ID_FIELDS, **ATTRIBUTES}.values()),
        *extra_cols,
    )
    rename_exprs = (f"{column} AS {field}" for field, column in ATTRIBUTES.items())
    return flat_df.withColumn("_id", record(ID_FIELDS)).selectExpr(
        "_id", *rename_exprs, *extra_cols
    )


def merge_documents(documents: DataFrame) -> DataFrame:
    """Merge documents that differ only in their sections and timestamps."""
    return _aggregate_documents(
        documents, F.min("createdTimestamp"), F.max("updatedTimestamp")
    )


def compare_collections(old_df: DataFrame, new_df: DataFrame) -> DataFrame:
    """Return each ``_id`` whose documents differ, ignoring timestamps, with its action and added and removed sections.

    Map-side aggregation would hold all of an input split's documents in memory without reducing the row count. Large
    inputs are therefore first repartitioned by ``_id`` into bounded-size partitions that both aggregations reuse.
    """
    combined = old_df.withColumn("is_new", F.lit(False)).unionByName(
        new_df.withColumn("is_new", F.lit(True))
    )
    combined = repartition_if_large(
        combined, ROWS_PER_DOCUMENT * combined.count(), "_id"
    )
    document_counts = combined.groupBy(
        "_id", *ATTRIBUTES, "createdBy", "updatedBy", "retailSection"
    ).agg(
        F.expr("count_if(NOT is_new) AS in_old"), F.expr("count_if(is_new) AS in_new")
    )
    sections = document_counts.selectExpr(
        "*", "posexplode(array_distinct(retailSection)) AS (place, code)"
    )
    diff_by_id = sections.groupBy("_id").agg(
        F.expr("bool_or(in_old = 0 OR in_new = 0) AS differs"),
        F.expr("sum(in_old) FILTER (WHERE place = 0) AS old_documents"),
        F.expr("sum(in_new) FILTER (WHERE place = 0) AS new_documents"),
        sorted_set(F.expr("if(in_old > 0, code, NULL)")).alias("old_codes"),
        sorted_set(F.expr("if(in_new > 0, code, NULL)")).alias("new_codes"),
    )
    return diff_by_id.where("differs").selectExpr(
        "_id",
        "CASE WHEN old_documents = 0 THEN 'insert' WHEN new_documents = 0 THEN 'delete' ELSE 'update' END AS action",
        "old_documents",
        "new_documents",
        "array_except(new_codes, old_codes) AS sections_added",
        "array_except(old_codes, new_codes) AS sections_removed",
    )


def synchronize(collection: KeyedTable, documents: DataFrame) -> DataFrame:
    """Apply only the upserts and deletes needed for the collection to match `documents`, and return the changes."""
    documents = materialize(documents)
    changes = materialize(compare_collections(collection.read(), documents))
    collection.upsert(
        null_safe_join(documents, changes.select("_id"), ["_id"], "left_semi"),
        deleted_keys=changes.where("action = 'delete'").select("_id"),
    )
    return changes


def _join_sections_by_store(
    assignments: DataFrame, sections: DataFrame, row_count: int
) -> DataFrame:
    """Run `join_sections` and repartition large results by store into bounded-size partitions for later steps."""
    return repartition_if_large(
        join_sections(assignments, sections, row_count), row_count, STORE_ID
    )


def _extract_columns(as_of: datetime | None = None) -> dict[str, Column]:
    """Return the flat extract's output columns in order. Missing text defaults to '' and missing coordinates to 0."""
    return {
        "ROG_ID": F.col("rog_id"),
        "aciFacilityId": F.col("facility_nbr"),
        "priceAreaId": concat_key("rog_id", "price_area_cd"),
        "BANNER_NM": default_if_null("banner_nm", ""),
        "priceAreaName": F.lit(""),
        "SECTION_CD": F.col("section_cd"),
        "FACILITY_NM": default_if_null("facility_nm", ""),
        "PRICE_AREA_CD": default_if_null("price_area_cd", ""),
        "DIVISION_ID": F.col("division_id"),
        "ADDRESS_LINE1_TXT": default_if_null("address_line1_txt", ""),
        "ADDRESS_LINE2_TXT": default_if_null("address_line2_txt", ""),
        "CITY_NM": default_if_null("city_nm", ""),
        "COUNTRY_NM": default_if_null("country_cd", ""),
        "POSTAL_ZONE_CD": default_if_null("postal_zone_cd", ""),
        "LATITUDE_DGR": default_if_null("latitude_dgr", 0),
        "LONGITUDE_DGR": default_if_null("longitude_dgr", 0),
        "STATE_NM": default_if_null("state_cd", ""),
        "CREATEDTIMESTAMP": load_timestamp(as_of),
        "CREATEDBY": F.lit(AUTHOR),
        "UPDATEDTIMESTAMP": load_timestamp(as_of),
        "UPDATEDBY": F.lit(AUTHOR),
    }


def _aggregate_documents(
    documents: DataFrame, created_at: Column, updated_at: Column, *extra_keys: str
) -> DataFrame:
    return documents.groupBy(*extra_keys, "_id", *ATTRIBUTES).agg(
        created_at.alias("createdTimestamp"),
        F.lit(AUTHOR).alias("createdBy"),
        updated_at.alias("updatedTimestamp"),
        F.lit(AUTHOR).alias("updatedBy"),
        F.sort_array(F.flatten(F.collect_list("retailSection"))).alias("retailSection"),
    )
