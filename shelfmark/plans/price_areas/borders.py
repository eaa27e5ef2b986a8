"""Exact nearest-neighbor search across price areas, using a hierarchical grid to avoid comparing all pairs.

Stores are mapped to points on the unit sphere, so the poles and the date line need no special handling. A *site* is a
distinct combination of location and price areas. The search for each site starts from the root cell and, at each
level, prunes the cells that are farther away than the best match found so far.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from shelfmark.functions.arrays import sorted_set
from shelfmark.operators.columns import union_batches
from shelfmark.operators.joins import null_safe_join
from shelfmark.plans.price_areas.areas import AREA_KEY
from shelfmark.plans.price_areas.tables import STORE_ID
from shelfmark.sources.scratch import materialize

EARTH_RADIUS_KM = 6371

# Each level splits a cell into CUTS parts along each axis. Cells at the last level are about a centimetre wide.
CUTS, LEVELS = 8, 10
# A cell with at most this many sites is a leaf: it is searched exhaustively instead of being split.
MAX_LEAF_SITES = 32
# Tolerance that prevents floating-point error from pruning a cell that contains a tie.
EPSILON = 1e-12

_AXES = ("x", "y", "z")


def find_nearest_cross_area_stores(
    memberships: DataFrame, addresses: DataFrame, max_leaf_sites: int = MAX_LEAF_SITES
) -> DataFrame:
    """For each store from `get_store_areas`, return the nearest store with no area in common and the distance to it.

    Stores without valid coordinates are excluded. Ties are broken by lowest store id. The neighbor and distance are
    both null if there is no such store.
    """
    areas = memberships.groupBy(STORE_ID).agg(
        sorted_set(F.concat_ws(" ", *AREA_KEY)).alias("areas")
    )
    stores = materialize(_get_store_locations(addresses).join(areas, STORE_ID))
    site_key = ["latitude", "longitude", "areas"]
    sites = materialize(
        stores.groupBy(*site_key)
        .agg(F.min(STORE_ID).alias("id"))
        .withColumns(_unit_vector())
    )
    nearest = (
        _find_candidate_neighbors(sites, max_leaf_sites)
        .where("NOT arrays_overlap(own.areas, other.areas)")
        .groupBy("own.id")
        .agg(
            F.min(
                F.struct(
                    _haversine_km().alias("distance_km"),
                    F.col("other.id").alias("neighbour_id"),
                )
            ).alias("best")
        )
    )
    stores_with_neighbors = null_safe_join(
        stores, sites.join(nearest, "id", "left"), site_key
    )
    return stores_with_neighbors.select(
        STORE_ID, "best.neighbour_id", "best.distance_km"
    )


def _get_store_locations(addresses: DataFrame) -> DataFrame:
    """Return the minimum valid (latitude, longitude) pair for each store. A zero coordinate is treated as missing."""
    valid_addresses = addresses.where(
        "abs(latitude_dgr) <= 90 AND abs(longitude_dgr) <= 180"
    )
    valid_addresses = valid_addresses.where("latitude_dgr != 0 AND longitude_dgr != 0")
    min_location = "min(struct(CAST(latitude_dgr AS DEC(12, 9)) AS latitude, CAST(longitude_dgr AS DEC(12, 9)) AS longitude))"
    return (
        valid_addresses.groupBy(STORE_ID)
        .agg(F.expr(min_location).alias("at"))
        .select(STORE_ID, "at.*")
    )


def _unit_vector() -> dict[str, Column]:
    lat = F.radians("latitude")
    lon = F.radians("longitude")
    return dict(
        zip(_AXES, (F.cos(lat) * F.cos(lon), F.cos(lat) * F.sin(lon), F.sin(lat)))
    )


def _cell_id(level: int) -> Column:
    """Return the id of a site's grid cell at `level`. Level 0 is a single root cell that covers the globe."""
    return F.array(
        *(F.floor(F.col(axis) * (CUTS**level if level else 0)) for axis in _AXES)
    )


def _find_candidate_neighbors(sites: DataFrame, max_leaf_sites: int) -> DataFrame:
    """Pair each site (``own``) with the sites (``other``) in the leaf cells that remain after pruning."""
    frontier = sites.select(
        F.struct("*").alias("own"),
        _cell_id(0).alias("parent"),
        F.lit(2.0).alias("reach"),
    )
    candidate_pairs = []
    for level in range(1, LEVELS + 1):
        candidate_cells = materialize(
            _within_reach(frontier.join(_summarize_cells(sites, level), "parent"))
        )
        is_leaf = (F.col("sites") <= max_leaf_sites) | F.lit(level == LEVELS)
        cell_sites = sites.select(
            F.struct("*").alias("other"), _cell_id(level).alias("cell")
        )
        candidate_pairs.append(
            candidate_cells.where(is_leaf)
            .join(cell_sites, "cell")
            .select("own", "other")
        )
        frontier = candidate_cells.where(~is_leaf).selectExpr(
            "own", "cell AS parent", "reach"
        )
        if frontier.isEmpty():
            break
    return union_batches(candidate_pairs)


def _summarize_cells(sites: DataFrame, level: int) -> DataFrame:
    """Compute each cell's site count, bounding box, representative sites and the areas ``common`` to all its sites.

    The two representatives (``witnesses``) have the minimum and maximum area lists, so their areas differ if any do.
    """
    cell_sites = sites.withColumns(
        {"parent": _cell_id(level - 1), "cell": _cell_id(level)}
    )
    site_struct = F.struct("areas", *_AXES)
    cells = cell_sites.groupBy("parent", "cell").agg(
        F.count("*").alias("sites"),
        F.array(F.min(site_struct), F.max(site_struct)).alias("witnesses"),
        *(
            agg(axis).alias(f"{agg.__name__}_{axis}")
            for agg in (F.min, F.max)
            for axis in _AXES
        ),
    )
    grouped_areas = cell_sites.select("cell", F.explode("areas").alias("area")).groupBy(
        "cell", "area"
    )
    common_areas = grouped_areas.agg(F.count("*").alias("sites")).join(
        cells, ["cell", "sites"], "left_semi"
    )
    return cells.join(
        common_areas.groupBy("cell").agg(F.array_agg("area").alias("common")),
        "cell",
        "left",
    )


def _within_reach(site_cell_pairs: DataFrame) -> DataFrame:
    """Tighten each site's search radius (``reach``) and prune the cells outside it.

    The radius is capped at the distance to the nearest representative that shares no area with the site.
    """
    chord_sq = " + ".join(f"pow(witness.{axis} - own.{axis}, 2)" for axis in _AXES)
    cross_area_sites = (
        "filter(witnesses, witness -> NOT arrays_overlap(witness.areas, own.areas))"
    )
    radius = F.expr(
        f"least(reach, array_min(transform({cross_area_sites}, witness -> sqrt({chord_sq}))))"
    )
    box_distance_sq = " + ".join(
        f"pow(greatest(min_{axis} - own.{axis}, own.{axis} - max_{axis}, 0), 2)"
        for axis in _AXES
    )
    candidates = site_cell_pairs.where("arrays_overlap(common, own.areas) IS NOT TRUE")
    with_radius = candidates.withColumn(
        "reach", F.min(radius).over(Window.partitionBy("own.id"))
    )
    return with_radius.where(f"sqrt({box_distance_sq}) <= reach + {EPSILON}").select(
        "own", "cell", "sites", "reach"
    )


def _haversine_km() -> Column:
    """Return the haversine distance in km between ``own`` and ``other``.

    Coordinates are subtracted as decimals so that floating-point error does not break ties.
    """

    def haversine(col_name: str) -> Column:
        delta_degrees = F.abs(F.col(f"own.{col_name}") - F.col(f"other.{col_name}"))
        return F.pow(
            F.sin(F.radians(F.least(delta_degrees, 360 - delta_degrees)) / 2), 2
        )

    cos_product = F.cos(F.radians("own.latitude")) * F.cos(F.radians("other.latitude"))
    half_chord = F.sqrt(haversine("latitude") + cos_product * haversine("longitude"))
    return 2 * EARTH_RADIUS_KM * F.asin(F.least(half_chord, F.lit(1.0)))
