"""Tests of the work that keyword scoring does for each group or file joined to a ticket."""

from shelfmark.plans.triage import ranking
from tests.tables import create_dataframe


def test_ticket_language_is_detected_once_before_join(spark):
    tickets_df = create_dataframe(
        spark,
        "issue_id BIGINT, repo_id BIGINT, keywords ARRAY<STRING>",
        [(1, 1, ["price", "query"])],
    )
    schema = "source_file_id BIGINT, repo_id BIGINT, lower_name STRING, suffix STRING, hint_points INT"
    files_df = create_dataframe(
        spark, schema, [(1, 1, "price.sql", ".sql", 0), (2, 1, "load.py", ".py", 2)]
    )
    matches_df = ranking.find_index_matches(
        tickets_df, ranking.build_name_index(tickets_df, files_df, rare_limit=0)
    )
    scores = matches_df.select(
        "source_file_id", "base_points", "combined_points"
    ).collect()
    assert sorted(scores) == [(1, 1, 0), (1, 1, 1), (2, 2, 0)]
    post_join_plan = (
        matches_df._jdf.queryExecution().optimizedPlan().toString().partition("Join")[0]
    )
    assert "arrays_overlap" not in post_join_plan and "regexp" not in post_join_plan
