"""Test the reports and pipeline on the generated corpus against pure Python reference implementations."""

from hashlib import sha256
from zlib import crc32

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

import corpus_pipeline
from shelfmark.llm import queries
from shelfmark.llm.chunks import resolve_tokenizer_path
from shelfmark.operators import joins
from shelfmark.sources.scratch import materialize
from tests.llm.corpora import (
    EDGE_CASE_ROWS,
    documents,
    sorted_rows,
    make_low_quality_text,
    make_labels,
    make_prose,
)
from tests.llm.test_bpe import reference_round_trip
from tests.llm.test_decontamination import brute_force_overlap
from tests.llm.test_line_dedup import reference_dedup
from tests.llm.test_personal_data import seed_spans
from tests.llm.test_quality_rules import reference_counts
from tests.llm.test_secret_scan import fixed_spans
from tests.llm.test_similarity_join import jaccard, shingles


def read(source_dir: str, table: str) -> list[dict]:
    return pq.read_table(f"{source_dir}/{table}.parquet").to_pylist()


def digest(text: str) -> str:
    return sha256(text.encode()).hexdigest()


@pytest.fixture(scope="module")
def texts(sample_tables) -> dict[int, str]:
    return {row["doc_id"]: row["text"] for row in read(sample_tables, "documents")}


@pytest.fixture(scope="module")
def quality(sample_tables) -> dict[int, int]:
    return {row["doc_id"]: row["quality"] for row in read(sample_tables, "labels")}


def test_language_accuracy_on_held_out_documents(spark, sample_tables):
    true_langs = {
        row["doc_id"]: row["lang"] for row in read(sample_tables, "documents")
    }
    held_out = [
        row
        for row in queries.language_predictions(spark, sample_tables).collect()
        if row.held_out
    ]
    assert {row.doc_id for row in held_out} == {
        doc_id for doc_id in true_langs if crc32(str(doc_id).encode()) % 3 == 1
    }
    assert sum(
        row.lang_pred == true_langs[row.doc_id] for row in held_out
    ) >= 0.98 * len(held_out)


def test_quality_accuracy_on_held_out_documents(spark, sample_tables, quality):
    rows = [
        row
        for row in queries.quality_scores(spark, sample_tables).collect()
        if row.doc_id in quality
    ]
    assert all(
        row.held_out == (crc32(str(row.doc_id).encode()) % 5 == 0) for row in rows
    )
    correct = [row.predicted == quality[row.doc_id] for row in rows if row.held_out]
    assert sum(correct) >= 0.97 * len(correct)


def test_quality_verdicts(spark, sample_tables, texts, quality):
    rows = queries.quality_verdicts(spark, sample_tables).collect()
    assert sorted_rows([row[:7] for row in rows]) == sorted_rows(
        [(doc_id, *reference_counts(texts[doc_id])[:6]) for doc_id in texts]
    )
    correct = [
        row.kept == quality[row.doc_id]
        for row in rows
        if row.doc_id in quality and not row.base_failed
    ]
    assert sum(correct) >= 0.98 * len(correct)


def test_similarity_classes(spark, sample_tables, texts):
    shingle_sets = {
        doc_id: frozenset(map(hash, shingles(text))) for doc_id, text in texts.items()
    }
    rows_by_id = {
        row.doc_id: row
        for row in queries.similarity_classes(spark, sample_tables).collect()
    }
    for doc_id, shingle_set in shingle_sets.items():
        candidate_ids = (
            other_id
            for other_id, other_set in shingle_sets.items()
            if 0.79 <= len(other_set) / len(shingle_set) <= 1.26
        )
        similar_ids = [
            other_id
            for other_id in candidate_ids
            if jaccard(shingle_set, shingle_sets[other_id]) >= 0.8
        ]
        assert rows_by_id[doc_id].n_links == len(similar_ids) - 1
        assert {rows_by_id[other_id].class_id for other_id in similar_ids} == {
            rows_by_id[rows_by_id[doc_id].class_id].doc_id
        }


def test_training_shards_list_every_slot_once(spark, sample_tables):
    rows = queries.training_shards(spark, sample_tables).collect()
    assert (
        sorted(row.slot for row in rows)
        == sorted(row.sequence for row in rows)
        == list(range(len(rows)))
    )
    assert sum(row.n_tokens < 2048 for row in rows) <= 1 < len(rows)


def test_benchmark_contamination(spark, sample_tables, texts):
    items = [(row["item_id"], row["text"]) for row in read(sample_tables, "benchmark")]
    expected = []
    for doc_id, text in texts.items():
        n_words, n_hit, _, item_ids = brute_force_overlap(text, items)
        expected.append(
            (
                doc_id,
                n_words,
                n_hit,
                len(item_ids),
                digest(",".join(sorted(map(str, item_ids)))),
                n_hit > 0,
            )
        )
    assert sorted_rows(
        queries.benchmark_contamination(spark, sample_tables)
    ) == sorted_rows(expected)
    assert any(row[-1] for row in expected)


def test_deduplicated_lines(spark, sample_tables, texts):
    result_df = queries.deduplicated_lines(spark, sample_tables).drop("n_lines")
    assert sorted_rows(result_df) == sorted_rows(reference_dedup(list(texts.items())))


@pytest.mark.parametrize(
    ("query", "plain_spans"),
    [
        (queries.secret_findings, fixed_spans),
        (queries.personal_data_findings, seed_spans),
    ],
)
def test_span_reports(spark, sample_tables, texts, query, plain_spans):
    report_df = query(spark, sample_tables)
    kinds = [name.removeprefix("n_") for name in report_df.columns[1:-2]]
    rows = report_df.collect()
    assert sorted(row.doc_id for row in rows) == sorted(texts)
    for row in rows:
        spans = plain_spans(texts[row.doc_id])
        serialized = [":".join(map(str, span)) for span in spans]
        assert row[1:-1] == (
            *(sum(span[0] == kind for span in spans) for kind in kinds),
            digest(",".join(serialized)),
        )
        assert [
            span for span in row.spans.split(",") if span.startswith(tuple(kinds))
        ] == serialized
        assert bool(row.spans) == bool(spans)


QUESTION = make_prose(77, 30, line_words=30)


@pytest.fixture(scope="module")
def planted(spark, tmp_path_factory) -> str:
    """Write 40 clean documents, 20 low-quality ones and one test case per stage, and return the corpus directory."""
    rows = [
        (
            doc_id,
            (
                make_prose(doc_id, 90)
                if doc_id < 40
                else make_low_quality_text(doc_id, 90)
            ),
        )
        for doc_id in range(60)
    ]
    rows += [
        (100, make_low_quality_text(100, 90)),
        (101, make_prose(1, 90)),
        (102, f"{make_prose(102, 48)}\n{make_prose(2, 36)}"),
        (103, make_prose(3, 90).replace("\n", " ") + " Thon."),
        (104, f"{make_prose(104, 48)} {QUESTION}"),
    ]
    corpus_dir = tmp_path_factory.mktemp("planted")
    docs = documents(spark, rows + EDGE_CASE_ROWS).withColumn(
        "n_chars", F.length("text").cast("long")
    )
    docs.write.parquet(f"{corpus_dir}/documents.parquet")
    labels_df = make_labels(spark, [(doc_id, int(doc_id < 40)) for doc_id in range(60)])
    labels_df.withColumnRenamed("label", "quality").write.parquet(
        f"{corpus_dir}/labels.parquet"
    )
    benchmark_df = documents(spark, [(1, QUESTION)]).selectExpr(
        "doc_id AS item_id", "text"
    )
    benchmark_df.write.parquet(f"{corpus_dir}/benchmark.parquet")
    return str(corpus_dir)


def expected_token_row(tokenizer: Tokenizer, doc_id: int, text: str) -> tuple:
    token_ids, decoded = reference_round_trip(tokenizer, text)
    return (
        doc_id,
        len(token_ids),
        digest(" ".join(map(str, token_ids))),
        digest(decoded),
    )


@pytest.fixture(scope="module")
def library() -> Tokenizer:
    return Tokenizer.from_file(str(resolve_tokenizer_path(queries.WORD_VOCABULARY)))


def test_token_digests(spark, sample_tables, texts, library):
    expected = [expected_token_row(library, *row) for row in texts.items()]
    assert sorted_rows(queries.token_digests(spark, sample_tables)) == sorted_rows(
        expected
    )


@pytest.mark.parametrize(
    "limit", [joins.BROADCAST_BYTES, 0], ids=["broadcast", "sorted"]
)
def test_tokenized_output_reflects_every_pipeline_stage(
    spark, planted, library, monkeypatch, limit
):
    monkeypatch.setattr(joins, "BROADCAST_BYTES", limit)
    result_df = (
        corpus_pipeline.run(spark, planted)
        .where("doc_id BETWEEN 0 AND 8999")
        .drop("ids")
    )
    expected_docs = [(doc_id, make_prose(doc_id, 90)) for doc_id in range(40)] + [
        (102, make_prose(102, 48))
    ]
    assert sorted_rows(result_df) == sorted_rows(
        [expected_token_row(library, *row) for row in expected_docs]
    )


@pytest.mark.parametrize("stage", [stage for _, stage in corpus_pipeline.STAGES[:-1]])
def test_stage_preserves_schema_and_handles_edge_case_rows_and_empty_input(
    spark, planted, stage
):
    docs = spark.read.parquet(f"{planted}/documents.parquet")
    result_df = materialize(stage(spark, docs, planted))
    assert result_df.dtypes == docs.dtypes
    assert result_df.where(
        "NOT (n_chars <=> length(text)) OR key != 'clash' OR n_removed != 'clash'"
    ).isEmpty()
    if stage is not corpus_pipeline.keep_quality:
        edge_case_df = result_df.where(
            "doc_id IS NULL OR doc_id NOT BETWEEN 0 AND 8999"
        )
        expected = (
            list(set(EDGE_CASE_ROWS))
            if stage is corpus_pipeline.drop_near_duplicates
            else EDGE_CASE_ROWS
        )
        assert sorted_rows(edge_case_df.select("doc_id", "text")) == sorted_rows(
            expected
        )
    assert stage(spark, docs.limit(0), planted).isEmpty()
