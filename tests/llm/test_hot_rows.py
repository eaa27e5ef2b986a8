"""Data skew tests: a hot key covering a third of the corpus must not go to one task when results are joined back."""

import pytest

from shelfmark.llm.decontamination import compute_benchmark_overlap
from shelfmark.llm.line_dedup import dedup_lines
from shelfmark.llm.personal_data import PersonalDataDetector
from shelfmark.sources.scratch import materialize

N_ROWS = 1500

# Scale down the adaptive query execution thresholds to reproduce cluster behavior on a few kilobytes of data.
SMALL_SCALE_SETTINGS = {
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "100",
    "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "100",
    "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "0.5",
    "spark.sql.files.minPartitionNum": "4",
}


@pytest.fixture
def docs(spark):
    for setting, value in SMALL_SCALE_SETTINGS.items():
        spark.conf.set(setting, value)
    # The email addresses and handles are synthetic test data.
    text_expr = r"concat('one\ntwo\nmailbox user', doc_id, if(doc_id % 5 = 0, '_x', '@example.org')) AS text"
    ids_df = spark.range(N_ROWS, numPartitions=4).selectExpr(
        "if(id % 3 = 0, 0, id) AS doc_id"
    )
    yield materialize(ids_df.selectExpr("doc_id", text_expr))
    for setting in SMALL_SCALE_SETTINGS:
        spark.conf.unset(setting)


def overlap_with_one_item(docs):
    return compute_benchmark_overlap(
        docs, docs.sparkSession.sql("SELECT 1 AS item_id, 'mailbox user0' AS text")
    )


def personal_spans(docs):
    return PersonalDataDetector(docs).spans()


@pytest.mark.parametrize(
    "operator", [dedup_lines, overlap_with_one_item, personal_spans]
)
def test_final_join_splits_skewed_partitions_and_duplicates_get_same_result(
    docs, operator
):
    result_df = operator(docs)
    rows = result_df.collect()
    assert len(rows) == N_ROWS
    assert len({repr(row) for row in rows if row.doc_id == 0}) == 1
    plan = result_df._jdf.queryExecution().executedPlan().toString()
    assert "skew=true" in next(line for line in plan.splitlines() if "Join" in line)
