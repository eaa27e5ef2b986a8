import random
from datetime import UTC, datetime
from decimal import Decimal

import pytest
from pyspark.errors import AnalysisException

from shelfmark.plans.price_areas import queries, snapshot, sql, stages
from shelfmark.plans.price_areas.tables import TABLE_NAMES, StoreTables
from tests.compare import assert_matches_sql, rows
from tests.tables import ACTIVE_RECORD_FLAGS, write_source

REFERENCE_SQL = {
    queries.price_area_extract: sql.PRICE_AREA_EXTRACT,
    queries.price_area_documents: sql.PRICE_AREA_DOCUMENTS,
    queries.price_area_snapshot_load: sql.PRICE_AREA_DOCUMENTS,
    queries.price_area_snapshot_as_of: sql.PRICE_AREA_SNAPSHOT_AS_OF,
    queries.price_area_collection_upsert: sql.PRICE_AREA_COLLECTION_CHANGES,
    queries.price_area_duplicate_ids: sql.PRICE_AREA_DUPLICATE_IDS,
    queries.price_area_dropped_stores: sql.PRICE_AREA_DROPPED_STORES,
    queries.dimension_version_check: sql.DIMENSION_VERSION_CHECK,
    queries.section_coverage_gaps: sql.SECTION_COVERAGE_GAPS,
    queries.price_area_roster: sql.PRICE_AREA_ROSTER,
    queries.price_area_key_reconciliation: sql.PRICE_AREA_KEY_RECONCILIATION,
    queries.linked_price_areas: sql.LINKED_PRICE_AREAS,
    queries.price_area_borders: sql.PRICE_AREA_BORDERS,
    queries.price_area_json_export: sql.PRICE_AREA_DOCUMENTS,
    stages.stores_per_area: sql.STORES_PER_AREA,
    stages.live_stores: sql.LIVE_STORES,
    stages.grouped_stores: sql.GROUPED_STORES,
    stages.named_stores: sql.NAMED_STORES,
    stages.addressed_stores: sql.ADDRESSED_STORES,
    stages.assigned_stores: sql.ASSIGNED_STORES,
    stages.carried_sections: sql.CARRIED_SECTIONS,
    stages.area_section_lists: sql.AREA_SECTION_LISTS,
}


@pytest.mark.parametrize("query", REFERENCE_SQL)
def test_query_matches_reference_sql(spark, source, query):
    assert_matches_sql(query(spark, source), source, REFERENCE_SQL[query])


def test_single_store_documents_match_expected_values(spark, tmp_path):
    store = {"facility_integration_id": 1, **ACTIVE_RECORD_FLAGS}
    area_by_section = {"301": "01", "302": "01", "303": "01", "304": None}
    source = write_source(
        tmp_path,
        retail_store=[
            {**store, "rog_id": "NW", "facility_nbr": "0001", "division_id": "D1"}
        ],
        facility=[
            {
                **ACTIVE_RECORD_FLAGS,
                "aci_facility_integration_id": 1,
                "division_id": division,
            }
            for division in ("D1", "D2")
        ],
        facility_address=[store],
        retail_store_section_price_area=[
            *(
                {**store, "section_cd": section, "price_area_cd": area}
                for section, area in area_by_section.items()
            ),
            {
                **store,
                "section_cd": "305",
                "price_area_cd": "01",
                "dw_logical_delete_ind": True,
            },
        ],
        facility_department_section=[
            {**store, "section_cd": code}
            for code in ("302", "301", "301", "304", "305")
        ],
    )
    documents_df = snapshot.build_price_area_documents(
        StoreTables.read(spark, source).live(), datetime.fromtimestamp(60, UTC)
    )
    select_exprs = [
        "_id",
        "aciBannerName",
        "priceArea",
        "geoLatitude",
        "retailSection",
        "unix_seconds(updatedTimestamp) AS t",
    ]
    assert rows(documents_df.selectExpr(*select_exprs)) == [
        (("NW", "0001", None), "", "", 0, ["304"], 60),
        (("NW", "0001", "NW-01"), "", "01", 0, ["301", "301", "302"], 60),
    ]


def test_reads_tables_from_catalog_namespace(spark, odd_tables):
    spark.sql("CREATE DATABASE locations")
    for name in TABLE_NAMES:
        spark.catalog.createTable(f"locations.{name}", f"{odd_tables}/{name}.parquet")
    assert_matches_sql(
        queries.price_area_extract(spark, "locations"),
        odd_tables,
        sql.PRICE_AREA_EXTRACT,
    )


def test_snapshot_load_overwrites_collection_and_logs_failures(
    spark, odd_tables, tmp_path, caplog
):
    for _ in range(2):
        queries.price_area_snapshot_load(spark, odd_tables, str(tmp_path))
    with pytest.raises(AnalysisException):
        queries.price_area_snapshot_load(spark, "no_such_namespace", str(tmp_path))
    assert "publishing the priceArea collection from no_such_namespace" in caplog.text
    stored_df = snapshot.open_price_area_collection(spark, str(tmp_path)).read()
    assert_matches_sql(stored_df, odd_tables, sql.PRICE_AREA_DOCUMENTS)
    assert (
        stored_df.selectExpr("explode(array(createdTimestamp, updatedTimestamp))")
        .distinct()
        .count()
        == 1
    )


def test_upsert_applies_changes_and_preserves_unchanged_documents(
    spark, odd_tables, tmp_path
):
    collection = snapshot.open_price_area_collection(spark, str(tmp_path))
    snapshot_tables = StoreTables.read(spark, odd_tables).in_force(queries.SNAPSHOT_DAY)
    collection.replace(
        snapshot.build_price_area_documents(
            snapshot_tables, datetime.fromtimestamp(0, UTC)
        )
    )
    changed_ids = {
        row["_id"]
        for row in queries.price_area_collection_upsert(
            spark, odd_tables, str(tmp_path)
        ).collect()
    }

    assert_matches_sql(collection.read(), odd_tables, sql.PRICE_AREA_DOCUMENTS)
    for _id, written_at in (
        collection.read().selectExpr("_id", "unix_seconds(createdTimestamp)").collect()
    ):
        assert (written_at > 0) == (_id in changed_ids)
    assert queries.price_area_collection_upsert(
        spark, odd_tables, str(tmp_path)
    ).isEmpty()


def write_store_locations(output_dir, stores: list[tuple]) -> str:
    """Write source tables from (store ID, area code, latitude, longitude) tuples and return the source path."""
    records = [
        ({**ACTIVE_RECORD_FLAGS, "facility_integration_id": store_id}, *rest)
        for store_id, *rest in stores
    ]
    return write_source(
        output_dir,
        retail_store=[{**base_row, "rog_id": "NW"} for base_row, *_ in records],
        retail_store_section_price_area=[
            {**base_row, "price_area_cd": area_code}
            for base_row, area_code, *_ in records
        ],
        facility_address=[
            {
                **base_row,
                "latitude_dgr": Decimal(f"{lat:.6f}"),
                "longitude_dgr": Decimal(f"{lon:.6f}"),
            }
            for base_row, _, lat, lon in records
        ],
    )


def test_borders_match_expected_values(spark, tmp_path):
    stores = [
        (1, "07", 10, 180),
        (2, "7", 10, 180),
        (4, "8", 10, 179),
        (3, "8", 10, -179),
        (5, "7", 11, 179),
        (5, "8", 50, 1),
        (6, "9", 0, 180),
        (7, "9", 91, 180),
    ]
    actual = rows(
        queries.price_area_borders(spark, write_store_locations(tmp_path, stores))
    )
    one_degree_km = pytest.approx(109.5056, abs=1e-3)
    assert actual == [
        (1, 3, one_degree_km),
        (2, 3, one_degree_km),
        (3, 1, one_degree_km),
        (4, 1, one_degree_km),
        (5, None, None),
    ]


def test_borders_are_exact_for_dense_and_globally_dispersed_stores(spark, tmp_path):
    rng, stores = random.Random(0), []
    regions = [
        (40, -100, 0.01, "1"),
        (40.5, -100, 1, "123"),
        (-89, 0.5, 0.4, "45"),
        (5, 90, 80, "16"),
    ]
    for lat, lon, spread, area_codes in regions:
        for store_id in range(len(stores), len(stores) + 150):
            coordinates = lat + rng.uniform(-spread, spread), lon + rng.uniform(
                -spread, spread
            )
            stores += [
                (store_id, rng.choice(area_codes), *coordinates) for _ in range(2)
            ]
    source = write_store_locations(tmp_path, stores)
    assert_matches_sql(
        queries.price_area_borders(spark, source), source, sql.PRICE_AREA_BORDERS
    )
