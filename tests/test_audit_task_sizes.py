"""Tests that task count scales with the number of audit lines, keeping task size bounded."""

from shelfmark.plans.audit.documents import build_audit_documents
from shelfmark.plans.audit.lines import typed_history
from shelfmark.plans.audit.merge import MergedCollection
from tests.tables import make_audit_lines, write_source
from tests.task_sizes import get_max_stage_tasks


def create_paired_lines(spark, folder):
    lines = make_audit_lines(*({"price_group_id": f"G{i // 2}"} for i in range(400)))
    return typed_history(spark, write_source(folder, price_change_lines=lines))


def test_document_aggregation_task_count_scales_with_input_size(spark, tmp_path):
    lines_df = create_paired_lines(spark, tmp_path)
    documents = []
    assert (
        get_max_stage_tasks(
            spark,
            lambda: documents.extend(build_audit_documents(lines_df).collect()),
            rows_per_task=10,
        )
        >= 40
    )
    assert [len(document.auditEvents) for document in documents] == [2] * 400


def test_small_batch_merge_task_count_scales_with_collection_size(spark, tmp_path):
    lines_df = create_paired_lines(spark, tmp_path)
    collection = MergedCollection(spark, f"{tmp_path}/collection")
    collection.add_lines(lines_df.where("line_no > 1"), "first")
    assert (
        get_max_stage_tasks(
            spark,
            lambda: collection.add_lines(lines_df.where("line_no = 1"), "late"),
            rows_per_task=10,
        )
        >= 40
    )
    assert [len(document.auditEvents) for document in collection.read().collect()] == [
        2
    ] * 200
