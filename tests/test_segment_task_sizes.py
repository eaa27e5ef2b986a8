"""Test that task count, rather than task size, grows with the number of stores to cluster."""

from shelfmark.plans.models.segments import segment_stores
from shelfmark.plans.price_areas.tables import STORE_ID
from tests.task_sizes import get_max_stage_tasks


def test_per_store_section_aggregation_has_bounded_task_size(spark):
    sections_df = spark.range(200).selectExpr(
        f"id DIV 5 AS {STORE_ID}", "string(id % 10) AS section_cd"
    )
    actual = []
    assert (
        get_max_stage_tasks(
            spark,
            lambda: actual.extend(segment_stores(sections_df, 2).collect()),
            rows_per_task=8,
        )
        >= 25
    )
    assert [(store.sections, store.distance) for store in actual] == [(5, 0)] * 40
