"""Corpus pipeline from raw documents to token IDs: quality filtering, deduplication, decontamination, tokenization.

Each stage takes ``(spark, docs, sf_dir)``, where `sf_dir` contains the ``documents``, ``labels`` and ``benchmark``
tables. All stages but the last preserve the columns of `docs`, including any extra ones. Null and empty texts are
scored by the classifier, pass through the next three stages and produce no tokens. Empty input yields empty output.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfmark.llm.corpus import read_corpus
from shelfmark.llm.decontamination import drop_contaminated
from shelfmark.llm.line_dedup import dedup_lines
from shelfmark.llm.quality_classifier import SCORE_THRESHOLD
from shelfmark.llm.queries import train_quality_model, tokenize_documents
from shelfmark.llm.similarity_join import SimilarityJoin
from shelfmark.sources.scratch import materialize


def keep_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Filter out low-quality documents using a classifier trained on the labelled documents in `sf_dir`."""
    return docs.where(
        train_quality_model(spark, sf_dir).score("text") >= SCORE_THRESHOLD
    )


def remove_repeated_lines(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove duplicates of earlier three-line spans, update ``n_chars``, and drop documents that become blank."""
    deduped_df = dedup_lines(
        docs.select("doc_id", "text", F.struct("*").dropFields("text").alias("rest"))
    )
    is_changed = F.col("n_removed") > 0
    columns = {name: F.col("rest")[name] for name in docs.columns} | {
        "text": F.col("text")
    }
    if "n_chars" in columns:
        columns["n_chars"] = F.when(is_changed, F.length("text")).otherwise(
            columns["n_chars"]
        )
    filtered_df = deduped_df.where(~is_changed | F.col("text").rlike(r"\S"))
    return filtered_df.select(*(column.alias(name) for name, column in columns.items()))


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove exact duplicates, near-duplicates and repeated rows, keeping the lowest ``doc_id`` in each group."""
    return SimilarityJoin(docs).distinct_documents()


def decontaminate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that share a word 10-gram with a benchmark item or contain a shorter item in full."""
    return drop_contaminated(docs, read_corpus(spark, sf_dir, "benchmark"))


def encode_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return each document's token ``ids``, token count, and digests of the IDs and the decoded text."""
    return tokenize_documents(docs)


STAGES = [
    ("quality_classifier", keep_quality),
    ("line_dedup", remove_repeated_lines),
    ("jaccard_join", drop_near_duplicates),
    ("decontamination", decontaminate),
    ("bpe", encode_documents),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on ``documents``, materializing each result to shared Parquet storage for the next stage."""
    docs = read_corpus(spark, sf_dir)
    for _, stage in STAGES:
        docs = materialize(stage(spark, docs, sf_dir))
    return docs
