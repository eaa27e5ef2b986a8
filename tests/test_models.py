"""Test the ML jobs for holdout accuracy, absence of label leakage and valid output on edge-case input."""

import json
import random
from datetime import UTC, datetime
from pathlib import Path

import numpy as np
import pandas as pd
import pytest

from shelfmark.plans.changes.sql import SUBMISSIONS
from shelfmark.plans.changes.steps import CHANGE
from shelfmark.plans.models import queries
from shelfmark.plans.models.file_ranker import build_ticket_file_pairs
from shelfmark.plans.models.segments import segment_stores
from shelfmark.plans.sql import LIVE, STEPS
from shelfmark.plans.triage.sql import FIXABLE_FILES, ISSUE_BEST_FILE
from shelfmark.sources.schemas import LINES_TABLE
from shelfmark.sources.tables import read_tables
from tests.compare import assert_matches_sql, rows, run_sql
from tests.tables import create_dataframe, table, write_source

HOLDOUT_CONDITION = f">= DATE '{queries.CUTOFF}'"


def write_modified_source(source: str, output_dir: Path, **table_queries: str) -> str:
    return write_source(
        output_dir,
        **{
            name: run_sql(source, query).to_pylist()
            for name, query in table_queries.items()
        },
    )


def test_file_ranker_beats_keyword_baseline_without_label_leakage(
    spark, sample_tables, tmp_path
):
    masked_source = write_modified_source(
        sample_tables,
        tmp_path,
        issues=f"SELECT * REPLACE (if(created_at {HOLDOUT_CONDITION}, NULL, fixed_file_id) AS fixed_file_id) FROM issues",
        source_files="FROM source_files",
        repo_hints="FROM repo_hints",
    )
    predictions, masked_predictions = (
        queries.issue_file_ranker(spark, source).orderBy("issue_id").toPandas()
        for source in (sample_tables, masked_source)
    )
    pd.testing.assert_frame_equal(predictions, masked_predictions)

    labels_sql = f"""
        SELECT issue_id, fixed_file_id, b.source_file_id AS by_rule
        FROM issues i JOIN ({ISSUE_BEST_FILE}) b USING (issue_id)
        SEMI JOIN ({FIXABLE_FILES}) f ON f.source_file_id = fixed_file_id AND f.repo_id = i.repo_id"""
    holdout = predictions.merge(run_sql(sample_tables, labels_sql).to_pandas())
    accuracy = (
        holdout[["source_file_id", "by_rule"]].eq(holdout.fixed_file_id, axis=0).mean()
    )
    assert len(holdout) >= 100 and accuracy.source_file_id > accuracy.by_rule + 0.25


def test_file_ranker_learns_from_keywords_with_high_document_frequency(spark, tmp_path):
    rng = random.Random(0)
    words = [f"word{i:02}" for i in range(40)]
    texts = [rng.sample(words, 4) for _ in range(2000)]
    fixed_file_ids = rng.sample(range(2000), 400)
    issues = [
        {
            "issue_id": i,
            "repo_id": 1,
            "created_at": datetime(2024, 1 if i < 250 else 11, 1, tzinfo=UTC),
            "payload": json.dumps(
                {"fields": {"summary": " ".join([*texts[file_id], rng.choice(words)])}}
            ),
            "fixed_file_id": file_id,
        }
        for i, file_id in enumerate(fixed_file_ids)
    ]
    files = [
        {
            "source_file_id": i,
            "repo_id": 1,
            "file_name": f"m{i}.py",
            "source_text": " ".join(text),
        }
        for i, text in enumerate(texts)
    ]
    source = write_source(tmp_path, issues=issues, source_files=files)

    pairs_df = build_ticket_file_pairs(
        *read_tables(spark, source, "issues", "source_files", "repo_hints"),
        queries.CUTOFF,
    )
    n_pairs, n_positives = pairs_df.selectExpr("count(*)", "count_if(fixed)").first()
    assert n_positives == 250 and n_pairs <= 2**5 * len(issues)
    baseline = run_sql(
        source,
        f"SELECT issue_id, source_file_id FROM ({ISSUE_BEST_FILE}) WHERE issue_id >= 250",
    )
    baseline_hits = sum(
        fixed_file_ids[row["issue_id"]] == row["source_file_id"]
        for row in baseline.to_pylist()
    )
    model_hits = sum(
        fixed_file_ids[row.issue_id] == row.source_file_id
        for row in queries.issue_file_ranker(spark, source).collect()
    )
    assert model_hits / 150 > baseline_hits / 150 + 0.7


def test_file_ranker_predicts_one_file_per_holdout_ticket_with_candidates(
    spark, odd_tables
):
    predictions = queries.issue_file_ranker(spark, odd_tables).toPandas()
    candidates = run_sql(
        odd_tables,
        f"FROM issues JOIN ({FIXABLE_FILES}) USING (repo_id) WHERE created_at {HOLDOUT_CONDITION}",
    )
    assert sorted(predictions.merge(candidates.to_pandas()).issue_id) == sorted(
        set(candidates["issue_id"].to_pylist())
    )
    assert predictions.issue_id.is_unique and np.isfinite(predictions.score).all()


def test_rejection_model_meets_holdout_auc_threshold_without_label_leakage(
    spark, sample_tables, tmp_path
):
    masked_sql = f"""FROM {LINES_TABLE} WHERE upper(trim(workflow_state)) = 'SUBMITTED'
        OR NOT try_cast(workflow_time_stamp AS TIMESTAMP) {HOLDOUT_CONDITION}"""
    predictions, masked_predictions = (
        queries.change_rejection_model(spark, source).orderBy(CHANGE).toPandas()
        for source in (
            sample_tables,
            write_modified_source(
                sample_tables, tmp_path, price_change_lines=masked_sql
            ),
        )
    )
    assert masked_predictions.rejected.isna().all()
    np.testing.assert_allclose(predictions.risk, masked_predictions.risk, atol=1e-9)

    rejected_risks, approved_risks = (
        predictions.risk[predictions.rejected == label].to_numpy()
        for label in (True, False)
    )
    assert np.greater.outer(rejected_risks, approved_risks).mean() > 0.78


def test_rejection_model_scores_every_holdout_submission(spark, odd_tables):
    predictions_df = queries.change_rejection_model(spark, odd_tables)
    expected_sql = f"SELECT {', '.join(CHANGE)}, decision = 'REJECTED' AS rejected FROM ({SUBMISSIONS})"
    valid_df = predictions_df.where("risk BETWEEN 0 AND 1").drop("risk")
    assert_matches_sql(
        valid_df, odd_tables, f"{expected_sql} WHERE workflow_time {HOLDOUT_CONDITION}"
    )


def test_price_model_roughly_halves_error_of_current_price_baseline(
    spark, sample_tables
):
    prices = queries.new_price_model(spark, sample_tables).toPandas()
    errors = (
        np.log(
            prices[["predicted_price", "current_price"]].div(prices.new_price, axis=0)
        )
        .abs()
        .mean()
    )
    assert len(prices) >= 100 and errors.predicted_price < 0.55 * errors.current_price


def test_price_model_predicts_price_for_every_holdout_approval(spark, odd_tables):
    valid_df = queries.new_price_model(spark, odd_tables).where(
        "predicted_price > 0 AND predicted_price < 1000"
    )
    expected_sql = f"""WITH {STEPS} SELECT {", ".join(CHANGE)}, current_price, new_price
        FROM approvals WHERE current_price > 0 AND workflow_time {HOLDOUT_CONDITION}"""
    assert_matches_sql(valid_df.drop("predicted_price"), odd_tables, expected_sql)


@pytest.mark.parametrize(
    "tables, most_left", [("sample_tables", 0.45), ("odd_tables", 1.0)]
)
def test_segments_explain_assortment_variance_and_centroid_distances_are_exact(
    spark, request, tables, most_left
):
    source = request.getfixturevalue(tables)
    store_sections = f"""SELECT DISTINCT facility_integration_id AS id, trim(section_cd) AS code
        FROM facility_department_section WHERE {LIVE} AND id IS NOT NULL AND code <> ''"""
    store_sections = run_sql(source, store_sections).to_pandas()
    vectors = pd.crosstab(store_sections.id, store_sections.code)
    stores = (
        queries.store_segments(spark, source)
        .toPandas()
        .set_index("facility_integration_id")
        .sort_index()
    )

    assert stores.sections.to_dict() == vectors.sum(axis=1).to_dict() and set(
        stores.segment
    ) <= set(range(5))
    centroids = vectors.groupby(stores.segment).transform("mean")
    np.testing.assert_allclose(
        stores.distance, ((vectors - centroids) ** 2).sum(axis=1), atol=1e-9
    )
    assert (
        stores.distance.sum()
        < most_left * ((vectors - vectors.mean()) ** 2).to_numpy().sum()
    )


def test_identical_stores_share_one_segment(spark):
    sections_df = create_dataframe(
        spark,
        "facility_integration_id BIGINT, section_cd STRING",
        [(1, "301"), (2, "301 ")],
    )
    assert rows(segment_stores(sections_df, 5)) == [(1, 1, 0, 0.0), (2, 1, 0, 0.0)]
