"""Corpus table reader, with deterministic row keys, fold assignment and sampling."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F


def read_corpus(
    spark: SparkSession, source: str, table: str = "documents"
) -> DataFrame:
    """Read the ``documents``, ``labels`` or ``benchmark`` table.

    `source` is a catalog namespace, or a directory of Parquet tables if it contains a slash.
    """
    if "/" not in source:
        return spark.table(f"{source}.{table}")
    return spark.read.parquet(f"{source.rstrip('/')}/{table}.parquet")


def text_or_empty() -> Column:
    """Return the ``text`` column with nulls replaced by empty strings."""
    return F.coalesce("text", F.lit(""))


def row_key() -> Column:
    """Build a key for joining results back to their rows, even if ``doc_id`` is null or shared by different texts."""
    return F.struct(F.col("doc_id"), F.xxhash64(text_or_empty()).alias("text_hash"))


def assign_fold(n_folds: int) -> Column:
    """Assign a fold from 0 to ``n_folds - 1`` by hashing ``doc_id``. Null ids get -1."""
    return F.coalesce(F.crc32(F.col("doc_id").cast("string")) % n_folds, F.lit(-1))


def sample_labelled_docs(
    docs: DataFrame, labels: DataFrame, max_rows: int
) -> DataFrame:
    """Return ``text`` and ``label`` for up to `max_rows` documents with the lowest ``draw``, a hash of ``doc_id``.

    `labels` has ``doc_id`` and ``label`` columns. Labels other than 0 and 1 and labels of unknown documents are
    ignored. Conflicting labels resolve to 0. Only the sampled texts are shuffled.
    """
    valid = (
        labels.where(F.col("label").isin(0, 1))
        .groupBy("doc_id")
        .agg(F.min("label").cast("int").alias("label"))
    )
    matched = valid.join(docs.select("doc_id"), "doc_id", "left_semi").withColumn(
        "draw", F.xxhash64("doc_id")
    )
    sampled = F.broadcast(matched.orderBy("draw", "doc_id").limit(max_rows))
    texts = docs.select("doc_id", text_or_empty().alias("text")).join(sampled, "doc_id")
    return texts.groupBy("draw", "label").agg(F.min("text").alias("text"))
