"""Report queries, one per operator, over a source's full ``documents`` table. Large outputs are reduced to digests."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfmark.llm import mentions, secret_scan
from shelfmark.llm.bpe import BytePairCodec, encode_and_decode
from shelfmark.llm.chunks import resolve_tokenizer_path
from shelfmark.llm.corpus import assign_fold, read_corpus
from shelfmark.llm.decontamination import compute_benchmark_overlap
from shelfmark.llm.language_id import identify_languages, build_reference_texts
from shelfmark.llm.line_dedup import dedup_lines
from shelfmark.llm.personal_data import PersonalDataDetector
from shelfmark.llm.quality_classifier import (
    QualityModel,
    fit_quality_model,
    score_quality,
)
from shelfmark.llm.quality_rules import apply_quality_rules, learn_quality_rules
from shelfmark.llm.similarity_join import SimilarityJoin
from shelfmark.llm.training_order import (
    RankTokenizer,
    read_training_shards,
    write_training_shards,
)
from shelfmark.sources.scratch import create_scratch_folder

WORD_VOCABULARY = "word_bpe_49k.json"
TRAINING_VOCABULARY = "byte_bpe_multi_50k.tiktoken"


def language_predictions(spark: SparkSession, source: str) -> DataFrame:
    """Predict each document's language. One third of the documents are ``held_out`` from training for evaluation."""
    docs = read_corpus(spark, source)
    held_out = assign_fold(3) == 1
    predictions = identify_languages(docs, build_reference_texts(docs.where(~held_out)))
    return predictions.select(
        "doc_id", held_out.alias("held_out"), "lang_pred", "score", "bits_per_byte"
    )


def similarity_classes(spark: SparkSession, source: str) -> DataFrame:
    """Return each document's near-duplicate cluster and its number of matches with Jaccard similarity of at least 0.8."""
    return SimilarityJoin(read_corpus(spark, source)).classes()


def training_shards(
    spark: SparkSession,
    source: str,
    target: str | None = None,
    tokenizer_dir: str | None = None,
    order: str = "stored",
) -> DataFrame:
    """Write the tokenised corpus as shards in training order and return one row per written sequence.

    The default `order` avoids shuffling the text. Tables not backed by Parquet files require ``order="id"``.
    """
    target = target or create_scratch_folder(spark)
    tokenizer = RankTokenizer(
        resolve_tokenizer_path(TRAINING_VOCABULARY, tokenizer_dir)
    )
    write_training_shards(read_corpus(spark, source), tokenizer, target, order=order)
    return (
        read_training_shards(spark, target)
        .withColumn("tokens_sha256", F.sha2("tokens", 256))
        .drop("tokens")
    )


def benchmark_contamination(spark: SparkSession, source: str) -> DataFrame:
    """Report how many words in each document overlap the benchmark, with a count and digest of the matched items."""
    overlap = compute_benchmark_overlap(
        read_corpus(spark, source), read_corpus(spark, source, "benchmark")
    )
    return overlap.select(
        "doc_id",
        "n_words",
        "n_hit",
        F.size("item_ids").cast("long").alias("n_items"),
        _digest(F.sort_array(F.col("item_ids").cast("array<string>")), ",").alias(
            "items_sha256"
        ),
        (F.col("n_hit") > 0).alias("contaminated"),
    )


def deduplicated_lines(spark: SparkSession, source: str) -> DataFrame:
    """Return each document's text after removing three-line passages that occurred earlier in the corpus."""
    return dedup_lines(read_corpus(spark, source).select("doc_id", "text")).drop(
        "removed"
    )


def quality_scores(spark: SparkSession, source: str) -> DataFrame:
    """Score each document's quality. One fifth of the documents are ``held_out`` from training for evaluation."""
    scored = score_quality(
        read_corpus(spark, source), train_quality_model(spark, source)
    )
    return scored.select(
        "doc_id", _is_quality_holdout().alias("held_out"), "score", "predicted"
    )


def secret_findings(spark: SparkSession, source: str) -> DataFrame:
    """Report the offsets of credentials in each document. The matched text is never included."""
    docs = read_corpus(spark, source)
    scanned = secret_scan.scan_secrets(docs, secret_scan.find_common_identifiers(docs))
    return _build_span_report(scanned, "secrets", list(secret_scan.FIXED_KINDS))


def personal_data_findings(spark: SparkSession, source: str) -> DataFrame:
    """Report the offsets of personal data in each document. The matched text is never included."""
    return _build_span_report(
        PersonalDataDetector(read_corpus(spark, source)).spans(),
        "spans",
        list(mentions.FIXED_KINDS),
    )


def quality_verdicts(spark: SparkSession, source: str) -> DataFrame:
    """Report each document's statistics, whether it passes the base and learned rules, and any rule that rejects it."""
    docs = read_corpus(spark, source)
    return apply_quality_rules(
        docs, learn_quality_rules(docs, _read_training_labels(spark, source))
    ).select(
        "doc_id",
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
        "base_failed",
        "kept",
        "rejected_by",
    )


def token_digests(
    spark: SparkSession, source: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Return each document's BPE token count, with digests of the token IDs and the decoded text."""
    return tokenize_documents(read_corpus(spark, source), tokenizer_dir).drop("ids")


def tokenize_documents(docs: DataFrame, tokenizer_dir: str | None = None) -> DataFrame:
    """Return the `token_digests` columns for the given documents, followed by the token ``ids``."""
    codec = BytePairCodec.load(resolve_tokenizer_path(WORD_VOCABULARY, tokenizer_dir))
    return encode_and_decode(docs, codec).select(
        "doc_id",
        F.size("ids").cast("long").alias("n_tokens"),
        _digest(F.col("ids").cast("array<string>"), " ").alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"),
        "ids",
    )


def train_quality_model(spark: SparkSession, source: str) -> QualityModel:
    """Fit the quality classifier on the source's ``labels`` table, excluding the holdout set."""
    return fit_quality_model(
        read_corpus(spark, source), _read_training_labels(spark, source)
    )


def _is_quality_holdout() -> Column:
    return assign_fold(5) == 0


def _read_training_labels(spark: SparkSession, source: str) -> DataFrame:
    return (
        read_corpus(spark, source, "labels")
        .where(~_is_quality_holdout())
        .selectExpr("doc_id", "quality AS label")
    )


def _digest(strings: Column, separator: str) -> Column:
    return F.sha2(F.concat_ws(separator, strings), 256)


def _build_span_report(
    docs: DataFrame, spans_col: str, fixed_kinds: Sequence[str]
) -> DataFrame:
    """Return a count per fixed kind, a digest of those kinds' spans, and all spans formatted as ``kind:start:end``."""

    def filter_by_kind(*kinds: str) -> Column:
        return F.filter(spans_col, lambda span: span.kind.isin(*kinds))

    def format_spans(spans: Column | str) -> Column:
        return F.transform(
            spans, lambda span: F.concat_ws(":", span.kind, span.start, span.end)
        )

    return docs.select(
        "doc_id",
        *(
            F.size(filter_by_kind(kind)).cast("long").alias(f"n_{kind}")
            for kind in fixed_kinds
        ),
        _digest(format_spans(filter_by_kind(*fixed_kinds)), ",").alias("base_sha256"),
        F.concat_ws(",", format_spans(spans_col)).alias("spans"),
    )
