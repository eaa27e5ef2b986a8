from datetime import date
from math import ceil, floor

import pytest

from shelfmark.plans.audit import documents, queries, sql, stages
from shelfmark.plans.audit.lines import typed_history, cast_lines
from shelfmark.plans.audit.merge import MergedCollection
from shelfmark.sources.schemas import LINES_TABLE
from tests.compare import assert_matches_sql, assert_same_rows, rows, run_sql
from tests.tables import make_audit_lines, make_delivery_name, table, write_source

REFERENCE_SQL = {
    typed_history: sql.TYPED_HISTORY,
    queries.audit_documents_backfill: sql.AUDIT_DOCUMENTS,
    queries.audit_documents_per_key: sql.AUDIT_DOCUMENTS_PER_KEY,
    queries.audit_collection_upsert: sql.AUDIT_COLLECTION_UPSERT,
    queries.audit_collection_events: sql.AUDIT_COLLECTION_EVENTS,
    queries.audit_id_conflicts: sql.AUDIT_ID_CONFLICTS,
    queries.audit_next_price_extract: sql.AUDIT_NEXT_PRICE_EXTRACT,
    queries.audit_delivery_completeness: sql.AUDIT_DELIVERY_COMPLETENESS,
    queries.audit_sequence_gaps: sql.AUDIT_SEQUENCE_GAPS,
    queries.audit_feed_quarantine: sql.AUDIT_FEED_QUARANTINE,
    queries.audit_feed_profile: sql.AUDIT_FEED_PROFILE,
    queries.audit_redelivery_dedup: sql.AUDIT_REDELIVERY_DEDUP,
    queries.audit_load_reconciliation: sql.AUDIT_LOAD_RECONCILIATION,
    queries.busiest_price_groups: sql.BUSIEST_PRICE_GROUPS,
    stages.reporting_fields: sql.AUDIT_EXTRACT,
    stages.line_document_ids: sql.LINE_DOCUMENT_IDS,
    stages.events_per_id: sql.EVENTS_PER_ID,
    stages.staged_history: sql.STAGED_HISTORY,
    stages.appended_history: sql.APPENDED_HISTORY,
}


@pytest.mark.parametrize("query", REFERENCE_SQL)
def test_query_matches_reference_sql(spark, source, query):
    assert_matches_sql(query(spark, source), source, REFERENCE_SQL[query])


def create_typed_lines(spark, *line_overrides):
    return cast_lines(table(spark, LINES_TABLE, *make_audit_lines(*line_overrides)))


def test_documents_match_hand_computed_results(spark):
    lines_df = create_typed_lines(
        spark,
        {"new_price": "3.59", "calculated_price": "4.99", "msgseqnbr": "10"},
        {
            "new_price": "N/A",
            "calculated_price": "3.99",
            "msgseqnbr": "9",
            "export_time_stamp": "2024-03-01T23:00:00",
        },
        {"price_area": ""},
        {"price_group_id": ""},
    )
    export_date = date(2024, 3, 1)
    columns = ["_id", "calculatedPrice", "auditEvents.newPrice"]
    expected = [
        (("NW", "G1", export_date), None, [2.0]),
        *(
            (("NW-1", "G1", export_date), truncated_price, [None, 3.59])
            for truncated_price in (3, 4)
        ),
    ]
    assert rows(documents.build_audit_documents(lines_df).select(columns)) == expected
    assert rows(documents.build_documents_per_key(lines_df).select(columns)) == [
        expected[0],
        expected[2],
    ]


@pytest.mark.parametrize("surplus", [0, 1, 300])
def test_every_document_for_hot_key_contains_all_events(spark, surplus):
    count = documents.DOCUMENTS_PER_CHUNK + surplus
    documents_df = documents.build_audit_documents(
        create_typed_lines(spark, *({"calculated_price": str(n)} for n in range(count)))
    )
    event_counts_df = documents_df.selectExpr(
        "calculatedPrice", "size(auditEvents) AS events"
    )
    assert rows(event_counts_df) == [(n, count) for n in range(count)]


def test_merge_preserves_created_timestamp_and_is_idempotent(spark, tmp_path):
    collection = MergedCollection(spark, str(tmp_path))
    collection.merge_delivery(
        create_typed_lines(
            spark, {"current_price": "9", "msgseqnbr": "5"}, {"price_group_id": "G2"}
        )
    )
    created_at = collection.read().first().createdTimestamp
    batch_df = create_typed_lines(
        spark, {}, {"new_price": "1"}, {"price_group_id": "G3"}
    )

    merged_df = collection.read_with_actions(collection.merge_delivery(batch_df))
    assert rows(
        merged_df.select(
            "_id.priceGroupId", "action", "currentPrice", "auditEvents.newPrice"
        )
    ) == [
        ("G1", "merged", None, [1.0, 2.0]),
        ("G2", "kept", None, [2.0]),
        ("G3", "inserted", None, [2.0]),
    ]
    assert merged_df.where("action = 'merged'").first().createdTimestamp == created_at
    before_replay = merged_df.drop("action").toArrow()
    collection.merge_delivery(batch_df)
    assert_same_rows(collection.read().toArrow(), before_replay)


def test_input_is_split_into_passed_and_quarantined_lines(spark, odd_tables, tmp_path):
    queries.audit_feed_quarantine(spark, odd_tables, str(tmp_path))
    passed_df, quarantined_df = (
        spark.read.parquet(f"{tmp_path}/{name}").drop("part")
        for name in ("passed", "quarantine")
    )
    quarantine_join = f"JOIN ({sql.AUDIT_FEED_QUARANTINE}) USING (file_id, line_no)"
    assert_matches_sql(
        passed_df, odd_tables, f"FROM ({sql.TYPED_HISTORY}) ANTI {quarantine_join}"
    )
    assert_matches_sql(
        quarantined_df, odd_tables, f"FROM {LINES_TABLE} {quarantine_join}"
    )


def test_dedup_writes_first_occurrences_with_all_columns(spark, odd_tables, tmp_path):
    queries.audit_redelivery_dedup(spark, odd_tables, str(tmp_path))
    expected_sql = f"FROM {LINES_TABLE} JOIN ({sql.AUDIT_REDELIVERY_DEDUP}) USING (file_id, line_no)"
    assert_matches_sql(
        spark.read.parquet(str(tmp_path)).drop("part"), odd_tables, expected_sql
    )


def test_distinct_estimates_are_close_to_exact_counts(spark, source):
    exact = {
        row[:4]: row[4:]
        for row in zip(*run_sql(source, sql.EXACT_DISTINCT_COUNTS).to_pydict().values())
    }
    estimated = {
        row[:4]: row[4:]
        for row in rows(queries.audit_distinct_estimates(spark, source))
    }
    assert estimated == {
        group: pytest.approx(counts, rel=0.03, abs=1) for group, counts in exact.items()
    }


def test_approximate_quantiles_are_within_rank_error(spark, source):
    ratios = dict(zip(*run_sql(source, sql.SORTED_PRICE_RATIOS).to_pydict().values()))
    actual = rows(queries.price_move_quantiles(spark, source))
    assert {row[:4] for row in actual} == {
        (rog, len(values), values[0], values[-1]) for rog, values in ratios.items()
    }
    for rog, count, _, _, *estimates in actual:
        for quantile, estimate in zip(
            (0.01, 0.25, 0.5, 0.75, 0.99), estimates, strict=True
        ):
            min_rank = floor((quantile - 0.001) * count)
            max_rank = ceil((quantile + 0.001) * count)
            assert estimate in ratios[rog][max(min_rank - 1, 0) : max_rank + 1]


def test_incremental_append_adds_only_new_and_corrected_deliveries(spark, tmp_path):
    def append_and_read_groups(*groups: str) -> list[tuple]:
        defaults = {"feed": "pchg_audit", "folder": "inbound", "is_directory": False}
        source = write_source(
            tmp_path / "-".join(groups),
            feed_files=[
                {**defaults, "file_id": i, "file_name": make_delivery_name(i)}
                for i in range(len(groups))
            ],
            price_change_lines=make_audit_lines(
                *({"file_id": i, "price_group_id": g} for i, g in enumerate(groups))
            ),
        )
        return rows(
            stages.appended_history(spark, source, f"{tmp_path}/target").select(
                "_id.priceGroupId"
            )
        )

    assert append_and_read_groups("a", "b") == [("a",), ("b",)]
    assert append_and_read_groups("a", "b2", "c") == [("a",), ("b",), ("b2",), ("c",)]
