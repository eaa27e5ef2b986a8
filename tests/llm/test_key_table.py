import pytest
from pyspark.sql import functions as F

from shelfmark.llm.corpus import row_key
from shelfmark.llm.key_table import LookupTable
from shelfmark.llm.personal_data import PersonalDataDetector
from shelfmark.operators import joins
from tests.llm.corpora import EDGE_CASE_ROWS, documents, sorted_rows

N_ROWS, STEP = 20_000, 10
TABLE_KEYS = list(range(0, N_ROWS, STEP))


def sparse_key_table(spark) -> LookupTable:
    return LookupTable(
        spark.range(0, N_ROWS, STEP).selectExpr("id", "-id AS value"), "id", 32
    )


@pytest.mark.parametrize(
    "limit",
    [joins.BROADCAST_BYTES, 8192, 0],
    ids=["broadcast", "filter", "overfull filter"],
)
def test_results_do_not_depend_on_broadcast_threshold(spark, monkeypatch, limit):
    monkeypatch.setattr(joins, "BROADCAST_BYTES", limit)
    table = sparse_key_table(spark)
    df = spark.range(N_ROWS).selectExpr("nullif(id, 1) AS id")
    assert sorted_rows(table.join(df)) == sorted_rows(
        [(key, -key) for key in TABLE_KEYS]
    )
    unmatched_rows = [(None,), *((key,) for key in range(2, N_ROWS) if key % STEP)]
    assert sorted_rows(table.exclude(df, F.col("id"))) == sorted_rows(unmatched_rows)


def test_table_too_large_to_broadcast_prefilters_rows_without_shuffle(
    spark, monkeypatch
):
    monkeypatch.setattr(joins, "BROADCAST_BYTES", 8192)
    filtered_df = sparse_key_table(spark).sift(spark.range(N_ROWS))
    candidate_ids = {row.id for row in filtered_df.collect()}
    assert candidate_ids >= set(TABLE_KEYS)
    assert len(candidate_ids) - len(TABLE_KEYS) < 0.02 * N_ROWS
    assert (
        "Exchange hashpartitioning"
        not in filtered_df._jdf.queryExecution().executedPlan().toString()
    )


@pytest.mark.parametrize(
    "listed", [[], EDGE_CASE_ROWS[::2]], ids=["no keys", "odd keys"]
)
def test_exclude_handles_edge_case_rows_and_column_name_collisions(
    spark, monkeypatch, listed
):
    monkeypatch.setattr(joins, "BROADCAST_BYTES", 0)
    docs = documents(spark, EDGE_CASE_ROWS)
    unmatched_df = LookupTable(
        documents(spark, listed).select(row_key().alias("key")), "key", 64
    ).exclude(docs, row_key())
    assert unmatched_df.dtypes == docs.dtypes
    assert sorted_rows(unmatched_df.select("doc_id", "text")) == sorted_rows(
        [row for row in EDGE_CASE_ROWS if row not in listed]
    )


def test_pattern_confidence_is_exact_with_prefiltering(spark, monkeypatch):
    monkeypatch.setattr(joins, "BROADCAST_BYTES", 0)
    # The email addresses are synthetic test data.
    rows = [(doc_id, f"mailbox user{doc_id}@example.org") for doc_id in range(3)] + [
        (3, "an empty mailbox")
    ]
    assert sorted_rows(PersonalDataDetector(documents(spark, rows)).patterns) == [
        ("before", "mailbox", 3, 0.75)
    ]
