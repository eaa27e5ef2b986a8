"""Each price-area snapshot stage scales by task count, not task size, as stores are added. Store data is synthetic."""

from collections import Counter
from datetime import date
from pathlib import Path

import pytest

from shelfmark.plans import exports
from shelfmark.plans.price_areas import queries, snapshot
from shelfmark.plans.price_areas.tables import (
    STORE_ID,
    StoreTables,
    get_carried_assignments,
    build_store_profiles,
)
from tests.tables import ACTIVE_RECORD_FLAGS, write_source
from tests.task_sizes import collect_job_stages

STORES, CODES = 40, ["a", "b", "c"]


@pytest.fixture(scope="module")
def chain(spark, tmp_path_factory) -> str:
    base_record = {
        **ACTIVE_RECORD_FLAGS,
        "dw_valid_from": date(2020, 1, 1),
        "rog_id": "NW",
        "division_id": "1",
        "price_area_cd": "01",
    }
    stores = [
        {
            **base_record,
            STORE_ID: n,
            "aci_facility_integration_id": n,
            "facility_nbr": str(n),
        }
        for n in range(STORES)
    ]
    sections = [{**store, "section_cd": code} for store in stores for code in CODES]
    return write_source(
        tmp_path_factory.mktemp("chain"),
        **dict.fromkeys(["retail_store", "facility", "facility_address"], stores),
        **dict.fromkeys(
            ["retail_store_section_price_area", "facility_department_section"], sections
        ),
    )


def run_and_count_split_stages(spark, query) -> tuple[int, list]:
    """Run the query and return the number of executed 49-task stages (240 rows at five per task) and the result rows."""
    results = []
    stages = collect_job_stages(
        spark, lambda: results.extend(query().collect()), rows_per_task=5
    )
    return (
        sum(stage.numTasks == 49 and stage.numCompletedTasks > 0 for stage in stages),
        results,
    )


def test_carried_assignments_have_bounded_task_size(spark, chain):
    stage_count, results = run_and_count_split_stages(
        spark, lambda: get_carried_assignments(StoreTables.read(spark, chain).live())
    )
    assert stage_count == 1
    assert sorted(results) == [
        (store, code, "01") for store in range(STORES) for code in CODES
    ]


def test_extract_section_and_store_joins_have_bounded_task_size(spark, chain):
    stage_count, results = run_and_count_split_stages(
        spark, lambda: queries.price_area_extract(spark, chain)
    )
    assert stage_count == 2
    assert sorted(row.SECTION_CD for row in results) == sorted(CODES * STORES)


def test_document_join_and_aggregations_have_bounded_task_size(spark, chain):
    stage_count, results = run_and_count_split_stages(
        spark, lambda: queries.price_area_documents(spark, chain)
    )
    assert stage_count == 3
    assert [document.retailSection for document in results] == [CODES] * STORES


def test_collection_comparison_has_bounded_task_size(spark, chain, tmp_path):
    old_df = queries.price_area_snapshot_load(spark, chain, str(tmp_path))
    stage_count, results = run_and_count_split_stages(
        spark,
        lambda: snapshot.compare_collections(
            old_df, old_df.where("_id.aciFacilityId >= 20")
        ),
    )
    assert stage_count == 1
    assert sorted((int(row._id.aciFacilityId), row.action) for row in results) == [
        (n, "delete") for n in range(20)
    ]


def test_export_builds_both_snapshots_with_bounded_task_size(spark, chain):
    stage_count, results = run_and_count_split_stages(
        spark, lambda: exports.collections_consumer_export(spark, chain)
    )
    assert stage_count == 6
    assert [(row.documents, row.elements) for row in results] == [
        (STORES, STORES * len(CODES))
    ]


def test_json_export_has_bounded_task_size(spark, chain):
    stage_count, results = run_and_count_split_stages(
        spark, lambda: queries.price_area_json_export(spark, chain)
    )
    assert stage_count == 3
    assert [document.retailSection for document in results] == [CODES] * STORES


def test_snapshot_load_has_bounded_task_size(spark, chain):
    stage_count, results = run_and_count_split_stages(
        spark, lambda: queries.price_area_snapshot_load(spark, chain)
    )
    assert stage_count == 3
    assert [document.retailSection for document in results] == [CODES] * STORES


def slices_per_task(folder: Path) -> Counter:
    """Count the slices written by each task, for the parts directly under `folder`."""
    return Counter(
        file.name.split("-")[1] for file in folder.glob("part*/slice=*/part-*")
    )


def test_snapshot_is_built_and_written_in_same_bounded_tasks(spark, chain, tmp_path):
    _, results = run_and_count_split_stages(
        spark, lambda: queries.price_area_snapshot_load(spark, chain, str(tmp_path))
    )
    slice_counts = slices_per_task(tmp_path)
    assert len(slice_counts) > 16 and max(slice_counts.values()) <= 2
    collection = snapshot.open_price_area_collection(spark, str(tmp_path))
    assert len(results) == STORES
    assert (
        collection.lookup(collection.read().where("_id.aciFacilityId = '7'")).count()
        == 1
    )


def test_store_facility_and_address_joins_have_bounded_task_size(spark, chain):
    profiles = []
    tables = StoreTables.read(spark, chain).live()
    stages = collect_job_stages(
        spark,
        lambda: profiles.extend(build_store_profiles(tables).collect()),
        rows_per_task=5,
    )
    assert (
        sum(stage.numTasks == 25 and stage.numCompletedTasks > 0 for stage in stages)
        == 2
    )
    assert sorted(profile[STORE_ID] for profile in profiles) == list(range(STORES))


def test_export_builds_and_writes_both_snapshots_in_same_bounded_tasks(
    spark, chain, tmp_path
):
    run_and_count_split_stages(
        spark, lambda: exports.collections_consumer_export(spark, chain, str(tmp_path))
    )
    for slice_counts in map(slices_per_task, (tmp_path / "_superseded", tmp_path)):
        assert len(slice_counts) > 16 and max(slice_counts.values()) <= 2
