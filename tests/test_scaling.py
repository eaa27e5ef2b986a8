"""Test the mechanisms that keep disk and memory usage proportional to input size. All data is synthetic."""

from pyspark.sql import functions as F

from shelfmark.plans.triage import index
from shelfmark.sources.scratch import (
    SHUFFLE_CLEANUP_KEY,
    materialize,
    short_lived_shuffles,
)
from tests.tables import create_dataframe


def test_index_matches_all_group_leaders_without_enumerating_every_keyword_subset(
    spark,
):
    words = [f"word{i:02}" for i in range(12)]
    files_df = spark.range(7).selectExpr(
        "id AS source_file_id", "1L AS repo_id", "'.py' AS suffix", "0 AS hint_points"
    )
    term_rows = [
        (file_id, 1, word)
        for file_id in range(7)
        for word in words[file_id : file_id + 6]
    ]
    terms_df = create_dataframe(
        spark, "source_file_id BIGINT, repo_id BIGINT, keyword STRING", term_rows
    )
    ticket_rows = [(1, 1, words), (2, 1, words[5:9]), (3, 1, [])]
    tickets_df = create_dataframe(
        spark, "issue_id BIGINT, repo_id BIGINT, keywords ARRAY<STRING>", ticket_rows
    )
    file_index = index.FileIndex(
        files_df, index.with_document_frequency(terms_df), rare_limit=0
    )
    file_order = F.expr("source_file_id * 6 % 7")

    group_matches = (
        file_index.meet_groups(tickets_df, file_order)
        .select("issue_id", "source_file_id")
        .collect()
    )
    leader_matches = file_index.meet_leaders(tickets_df, file_order).collect()
    assert (
        set(leader_matches) == set(group_matches)
        and len(leader_matches) < len(group_matches) / 4
    )


def test_shuffles_are_cleaned_up_after_materialization(spark):
    def get_shuffle_ids() -> set[str]:
        shuffle_statuses = (
            spark._jvm.org.apache.spark.SparkEnv.get()
            .mapOutputTracker()
            .shuffleStatuses()
        )
        return set(shuffle_statuses.keys().mkString(" ").split())

    initial_shuffle_ids = get_shuffle_ids()
    original_setting = spark.conf.get(SHUFFLE_CLEANUP_KEY)
    with short_lived_shuffles(spark):
        materialized_df = materialize(spark.range(1000).repartition(3))
    assert get_shuffle_ids() <= initial_shuffle_ids
    assert (
        materialized_df.count() == 1000
        and spark.conf.get(SHUFFLE_CLEANUP_KEY) == original_setting
    )
