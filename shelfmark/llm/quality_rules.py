"""Interpretable quality filters: two fixed base rules, then a decision list learned from labelled text statistics."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shelfmark.llm.corpus import sample_labelled_docs
from shelfmark.llm.decision_list import DecisionList, learn_decision_list
from shelfmark.llm.text_statistics import COUNTS, compute_text_statistics

MIN_WORDS = 50
MAX_REPEAT_PERCENT = 50

# Features available to learned rules, each defined as a (numerator, denominator) pair of counts.
RATIO_FEATURES = {
    "symbols_per_word": ("n_symbols", "n_words"),
    "marks_per_word": ("n_marks", "n_words"),
    "mean_word_length": ("word_chars", "n_words"),
    "upper_word_share": ("n_upper_words", "n_words"),
    "digit_share": ("n_digits", "word_chars"),
    "stutter_share": ("n_stutters", "n_words"),
    "repeat_word_share": ("n_repeat_words", "n_words"),
    "distinct_word_share": ("n_distinct_words", "n_words"),
    "duplicate_line_share": ("n_dup_lines", "n_lines"),
    "words_per_line": ("n_words", "n_lines"),
}


def learn_quality_rules(
    docs: DataFrame, labels: DataFrame, max_rows: int = 20_000
) -> DecisionList:
    """Sample up to `max_rows` labelled documents and learn rules that reject label 0 from those passing the base rules."""
    sample = sample_labelled_docs(docs, labels, max_rows).withColumn(
        "counts", compute_text_statistics("text")
    )
    counts = F.col("counts")
    feature_cols = [
        feature.alias(name) for name, feature in _compute_features(counts).items()
    ]
    table = sample.select(
        "draw", "label", (~_fails_base_rules(counts)).alias("passed"), *feature_cols
    ).toArrow()
    table = table.filter(table["passed"]).sort_by("draw")
    return learn_decision_list(
        {name: table[name].to_numpy() for name in RATIO_FEATURES},
        table["label"].to_numpy() == 0,
    )


def apply_quality_rules(docs: DataFrame, rules: DecisionList) -> DataFrame:
    """Add the `COUNTS` columns, ``base_failed``, ``rejected_by`` and ``kept``. Requires no shuffle.

    ``base_failed`` is true below `MIN_WORDS` (including null and empty texts) or above `MAX_REPEAT_PERCENT`.
    For all other documents, ``rejected_by`` describes the first matching learned rule, if any.
    """
    counts = compute_text_statistics("text")
    base_failed = _fails_base_rules(counts)
    rejected_by = F.when(~base_failed, rules.first_match(_compute_features(counts)))
    result_cols = {
        "base_failed": base_failed,
        "rejected_by": rejected_by,
        "kept": ~base_failed & rejected_by.isNull(),
    }
    return docs.withColumns({name: counts[name] for name in COUNTS} | result_cols)


def _fails_base_rules(counts: Column) -> Column:
    return (counts.n_words < MIN_WORDS) | (
        100 * counts.n_repeat_words > MAX_REPEAT_PERCENT * counts.n_words
    )


def _compute_features(counts: Column) -> dict[str, Column]:
    return {
        name: counts[num] / F.greatest(counts[denom], F.lit(1))
        for name, (num, denom) in RATIO_FEATURES.items()
    }
