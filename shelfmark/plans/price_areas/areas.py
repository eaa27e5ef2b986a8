"""Price-area store membership, rosters, key reconciliation and zones of connected areas."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfmark.functions.arrays import empty_if_null, sorted_set
from shelfmark.functions.formats import as_integer, as_text
from shelfmark.functions.keys import concat_key_skip_nulls, concat_key
from shelfmark.operators.graphs import connected_components
from shelfmark.operators.joins import null_safe_join
from shelfmark.operators.versions import NOT_DELETED, merge_spans, validity_span
from shelfmark.plans.price_areas.tables import (
    STORE_ID,
    StoreTables,
    get_carried_assignments,
    stores_with_rog,
)
from shelfmark.sources.scratch import materialize

AREA_KEY = ["rog", "price_area"]


def get_store_areas(stores: DataFrame, assignments: DataFrame) -> DataFrame:
    """Return distinct (store id, area) pairs, with the area code parsed as an integer to match the audit feed."""
    return _join_area_codes(stores, assignments).select(STORE_ID, *AREA_KEY).distinct()


def _join_area_codes(stores: DataFrame, assignments: DataFrame) -> DataFrame:
    store_rogs = stores.selectExpr(STORE_ID, "rog_id AS rog").dropna().distinct()
    area_codes = assignments.select(STORE_ID, "price_area_cd").distinct()
    return store_rogs.join(
        area_codes.withColumn("price_area", as_integer("price_area_cd")).dropna(),
        STORE_ID,
    )


def build_membership_intervals(
    store_versions: DataFrame, assignment_versions: DataFrame
) -> DataFrame:
    """Return the non-overlapping date intervals during which each store belonged to each area."""

    def build_intervals(versions: DataFrame, col_name: str) -> DataFrame:
        spans = (
            versions.where(NOT_DELETED)
            .select(STORE_ID, col_name, *validity_span())
            .dropna()
        )
        return merge_spans(spans, [STORE_ID, col_name])

    rog_intervals = build_intervals(
        store_versions.withColumnRenamed("rog_id", "rog"), "rog"
    )
    area_intervals = build_intervals(
        assignment_versions.withColumn("price_area", as_integer("price_area_cd")),
        "price_area",
    )
    joined = rog_intervals.withColumnsRenamed(
        {"start_day": "joined", "end_day": "departed"}
    ).join(area_intervals, STORE_ID)
    overlap_exprs = [
        "greatest(start_day, joined) AS start_day",
        "least(end_day, departed) AS end_day",
    ]
    return joined.selectExpr(STORE_ID, *AREA_KEY, *overlap_exprs).where(
        "start_day < end_day"
    )


def build_area_roster(tables: StoreTables) -> DataFrame:
    """Summarize each price area in the snapshot: stores, banners, sections and bounding box of known coordinates."""
    bounds = [
        (agg, axis) for axis in ("latitude", "longitude") for agg in ("min", "max")
    ]
    has_coordinates = "latitude_dgr != 0 AND longitude_dgr != 0"
    bounding_boxes = tables.addresses.groupBy(STORE_ID).agg(
        *(
            F.expr(
                f"{agg}({axis}_dgr) FILTER (WHERE {has_coordinates}) AS {agg}_{axis}"
            )
            for agg, axis in bounds
        )
    )
    stores = (
        stores_with_rog(tables.stores)
        .join(tables.facilities, [STORE_ID, "division_id"], "left_semi")
        .distinct()
    )
    joined = null_safe_join(stores, bounding_boxes, [STORE_ID]).join(
        get_carried_assignments(tables).dropna(), STORE_ID
    )
    return joined.groupBy(
        concat_key("rog_id", "price_area_cd").alias("priceAreaId")
    ).agg(
        F.count_distinct("facility_nbr").alias("stores"),
        F.count_distinct("facility_nbr", "section_cd").alias("store_sections"),
        sorted_set(as_text("banner_nm")).alias("banners"),
        sorted_set(as_text("section_cd")).alias("sections"),
        *(F.expr(f"{agg}({agg}_{axis}) AS {agg}_{axis}") for agg, axis in bounds),
    )


def reconcile_keys(
    stores: DataFrame, assignments: DataFrame, lines: DataFrame
) -> DataFrame:
    """Reconcile area keys between the store tables (``NW-07``) and the audit feed (``NW-7``), flagging orphans."""
    store_keys = (
        _join_area_codes(stores, assignments)
        .groupBy(*AREA_KEY)
        .agg(
            sorted_set(concat_key("rog", "price_area_cd")).alias("spellings"),
            F.count_distinct(STORE_ID).alias("stores"),
        )
    )
    feed_keys = (
        lines.groupBy(
            as_text("rog").alias("rog"), as_integer("price_area").alias("price_area")
        )
        .count()
        .dropna()
    )
    status = (
        F.when(F.isnull("stores"), "feed_only")
        .when(F.isnull("count"), "stores_only")
        .otherwise("both")
    )
    return store_keys.join(feed_keys, AREA_KEY, "full").select(
        *AREA_KEY,
        concat_key_skip_nulls(*AREA_KEY).alias("audit_area_id"),
        empty_if_null("spellings").alias("store_area_ids"),
        F.zeroifnull("stores").alias("stores"),
        F.zeroifnull("count").alias("line_count"),
        status.alias("status"),
    )


def assign_zones(memberships: DataFrame) -> DataFrame:
    """Assign each area from `get_store_areas` to a zone: a connected component of areas linked by shared stores.

    Each store adds edges only from its areas to its lowest area, and is counted in that area. This yields the same
    components as linking all pairs, and the size of the aggregated graph does not depend on the number of stores.
    """
    store_areas = memberships.select(STORE_ID, F.struct(*AREA_KEY).alias("source"))
    min_areas = store_areas.groupBy(STORE_ID).agg(F.min("source").alias("target"))
    edges = materialize(
        null_safe_join(store_areas, min_areas, [STORE_ID])
        .groupBy("source", "target")
        .count()
    )
    area_zones = (
        edges.groupBy(F.col("source").alias("node"))
        .agg(F.expr("sum(if(source = target, count, 0)) AS home_stores"))
        .join(connected_components(edges), "node", "left")
        .selectExpr("node", "coalesce(root, node) AS zone", "home_stores")
    )
    zone_sizes = area_zones.groupBy("zone").agg(
        F.count("*").alias("zone_areas"), F.sum("home_stores").alias("zone_stores")
    )
    return null_safe_join(area_zones, zone_sizes, ["zone"]).selectExpr(
        "node.*",
        "zone.rog AS zone_rog",
        "zone.price_area AS zone_area",
        "zone_areas",
        "zone_stores",
    )
