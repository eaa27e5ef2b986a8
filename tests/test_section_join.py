"""Test that task count, rather than task size, grows with the number of store sections."""

from shelfmark.plans.price_areas.tables import STORE_ID, join_sections
from tests.task_sizes import get_max_stage_tasks


def test_assignment_department_join_has_bounded_task_size(spark):
    columns = (
        f"id DIV 5 AS {STORE_ID}",
        "string(id % 5) AS section_cd",
        "id AS price_area_cd",
    )
    assignments_df = spark.range(100).selectExpr(*columns)
    departments_df = assignments_df.union(assignments_df).drop("price_area_cd")
    actual = []
    assert (
        get_max_stage_tasks(
            spark,
            lambda: actual.extend(
                join_sections(assignments_df, departments_df).collect()
            ),
            rows_per_task=6,
        )
        >= 50
    )
    assert sorted(row.price_area_cd for row in actual) == sorted([*range(100)] * 2)
