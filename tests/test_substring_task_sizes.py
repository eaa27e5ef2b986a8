"""The substring join scales by task count, not task size, as the number of names grows."""

from shelfmark.operators.joins import substring_join
from tests.tables import create_dataframe
from tests.task_sizes import get_max_stage_tasks


def test_substring_join_has_bounded_task_size(spark):
    names_df = create_dataframe(
        spark,
        "repo INT, name STRING",
        [(1, "price_load.py"), (2, "price.sql"), (None, "reload.py")],
    )
    words_df = create_dataframe(
        spark,
        "repo INT, word STRING",
        [(1, "price"), (1, "loader"), (2, "load"), (None, "load")],
    )
    results = []

    def run_join() -> None:
        results.extend(
            substring_join(
                words_df, names_df, ["repo"], "word", "name", (3, 4)
            ).collect()
        )

    assert get_max_stage_tasks(spark, run_join, rows_per_task=2) >= 30
    assert sorted(results, key=lambda row: row.name) == [
        (1, "price_load.py", "price"),
        (None, "reload.py", "load"),
    ]
