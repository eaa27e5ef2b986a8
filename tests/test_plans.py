"""Test the physical plan properties that the jobs rely on to scale."""

import re
from contextlib import contextmanager

import pytest
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfmark.operators.joins import null_safe_join
from shelfmark.operators.sequences import first_per_key
from shelfmark.plans.audit import queries as audit
from shelfmark.plans.audit.documents import DOCUMENTS_PER_CHUNK, build_audit_documents
from shelfmark.plans.audit.lines import typed_history
from shelfmark.plans.changes import queries as changes
from shelfmark.plans.feeds import queries as feeds
from shelfmark.plans.price_areas import queries as price_areas
from shelfmark.plans.triage import queries as triage
from tests.tables import make_audit_lines, write_source


def get_executed_plan(df: DataFrame) -> str:
    df.collect()
    return (
        df._jdf.queryExecution()
        .executedPlan()
        .toString()
        .partition("== Initial Plan ==")[0]
    )


@contextmanager
def settings(spark, values: dict[str, str]):
    original_values = {name: spark.conf.get(name) for name in values}
    for name, value in values.items():
        spark.conf.set(name, value)
    try:
        yield
    finally:
        for name, value in original_values.items():
            spark.conf.set(name, value)


def document_per_line(spark, source):
    return build_audit_documents(typed_history(spark, source))


@pytest.mark.parametrize(
    "query",
    [
        document_per_line,
        audit.audit_id_conflicts,
        audit.audit_sequence_gaps,
        audit.audit_feed_profile,
        audit.audit_distinct_estimates,
        changes.workflow_transitions,
        changes.approval_cycle_times,
        changes.approval_control_breaches,
        changes.user_change_activity,
        changes.current_price_mismatches,
        changes.price_change_rollup,
    ],
)
def test_lines_are_scanned_once_without_joins_or_python_udfs(spark, odd_tables, query):
    plan = get_executed_plan(query(spark, odd_tables))
    assert plan.count("FileScan") == 1
    assert not re.search("Join|Cartesian|Python", plan)


@pytest.mark.parametrize(
    "query",
    [
        triage.keyword_file_matches,
        triage.requested_feed_columns,
        triage.rich_text_nodes,
    ],
)
def test_payloads_are_parsed_once_without_cross_joins(spark, odd_tables, query):
    plan = get_executed_plan(query(spark, odd_tables))
    assert plan.count("read_payloads(") == 1
    assert not re.search("NestedLoop|Cartesian|BatchEvalPython", plan)


def test_current_version_filter_is_pushed_down_to_all_five_scans(spark, odd_tables):
    with settings(spark, {"spark.sql.maxMetadataStringLength": "1000"}):
        plan = get_executed_plan(price_areas.price_area_documents(spark, odd_tables))
    assert plan.count("EqualTo(dw_current_version_ind,true)") == 5
    assert "dw_valid_from" not in plan


def test_window_group_limit_is_applied_before_shuffle(spark, odd_tables):
    hot_keys_df = spark.range(100).withColumn("key", F.col("id") % 2)
    for result_df in (
        first_per_key(hot_keys_df, ["key"], ["id"]),
        feeds.archive_retention(spark, odd_tables),
    ):
        assert re.search("WindowGroupLimit.*Partial", get_executed_plan(result_df))


def test_aqe_splits_skewed_partition_in_self_join_with_aggregate(spark):
    skewed_df = spark.range(0, 30_000, 1, 8).selectExpr(
        "if(id % 3 = 0, NULL, id) AS key", "sha2(string(id), 512) AS load"
    )
    skew_join_conf = {
        "spark.sql.autoBroadcastJoinThreshold": "-1",
        "spark.sql.adaptive.forceOptimizeSkewedJoin": "false",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": "100k",
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "100k",
        "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "2",
    }
    with settings(spark, skew_join_conf):
        joined_df = null_safe_join(skewed_df, skewed_df.groupBy("key").count(), ["key"])
        assert "skew=true" in get_executed_plan(
            joined_df.groupBy("key").agg(F.max_by("load", "count"))
        )


def test_hot_key_and_regular_lines_are_each_aggregated_once(spark, tmp_path):
    lines = [{}] * (3 * DOCUMENTS_PER_CHUNK) + [{"price_group_id": "quiet"}] * 2
    documents_df = document_per_line(
        spark, write_source(tmp_path, price_change_lines=make_audit_lines(*lines))
    )
    sizes_df = documents_df.selectExpr(
        "size(auditEvents) AS events", "spark_partition_id() AS task"
    )
    plan_prefix, regular_plan, hot_key_plan = get_executed_plan(sizes_df).split(
        "partial_collect_list"
    )
    assert (
        re.search(r"Filter isnull\(lines", regular_plan)
        and "BroadcastHashJoin" in hot_key_plan
        and "FileScan" not in plan_prefix
    )
    assert sorted(sizes_df.groupBy("events").count().collect()) == [
        (2, 2),
        (len(lines) - 2, len(lines) - 2),
    ]
    assert sizes_df.where("events > 2").distinct().count() > 1


def test_uses_single_aggregate_without_hot_keys(spark, odd_tables):
    assert (
        get_executed_plan(document_per_line(spark, odd_tables)).count(
            "functions=[collect_list"
        )
        == 1
    )


def test_hints_are_matched_to_file_names_with_equi_join(spark, odd_tables):
    plan = get_executed_plan(triage.hinted_files(spark, odd_tables))
    assert (
        re.search(r"Join \[repo_id#\d+L, lower_name#", plan) and "Contains" not in plan
    )


def test_lines_are_sorted_by_id_hash_and_collisions_do_not_merge_ids(
    spark, tmp_path, monkeypatch
):
    lines = make_audit_lines(*({"price_group_id": group} for group in "ABBCCC"))
    source = write_source(tmp_path, price_change_lines=lines)
    assert re.search(
        r"ObjectHashAggregate\(keys=\[\w+#\d+L, _id#",
        get_executed_plan(document_per_line(spark, source)),
    )
    monkeypatch.setattr(F, "xxhash64", lambda _: F.length("_id.priceGroupId"))
    actual = (
        document_per_line(spark, source)
        .selectExpr("_id.priceGroupId", "size(auditEvents)")
        .collect()
    )
    assert sorted(actual) == [("A", 1)] + [("B", 2)] * 2 + [("C", 3)] * 3
