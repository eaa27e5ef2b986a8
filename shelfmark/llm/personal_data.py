"""PII detection by bootstrapped contextual extraction (after Agichtein and Gravano, 2000), using the DataFrame API.

Email addresses, IP addresses, card numbers and phone numbers are the seeds. Their context words induce *patterns*
such as "reach me _". Patterns and the identifiers they match, the *instances*, form a bipartite graph whose sides are
scored alternately, so confidence propagates from the seeds to identifiers in formats that no rule covers.

A pattern's confidence is the product of two factors. *Specificity* is the fraction of its phrase's occurrences in
the corpus that are adjacent to an identifier; this rules out "of the _". *Reliability* is the mean score of its
distinct instances; this rules out "version _". Seeds score 1; other instances take their highest pattern confidence.
"""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shelfmark.functions.arrays import indices, evaluate_once, empty_if_null
from shelfmark.llm.corpus import row_key, text_or_empty
from shelfmark.llm.key_table import LookupTable
from shelfmark.llm.mentions import FIXED_KINDS, extract_mentions
from shelfmark.operators.joins import null_safe_join
from shelfmark.sources.scratch import materialize

LEARNED = "learned"
KINDS = (*FIXED_KINDS, LEARNED)

WORD_PATTERN = r"\p{L}+"


@dataclass(frozen=True)
class BootstrapConfig:
    """Thresholds for trusting a pattern: `min_support` distinct scored instances and a confidence of `min_confidence`.

    `iterations` caps the number of propagation rounds, since every hop away from the seeds risks semantic drift.
    """

    min_support: int = 3
    min_confidence: float = 0.4
    iterations: int = 4


class PersonalDataDetector:
    """Detects personal data by scoring the pattern-instance graph of `docs` over the whole corpus.

    `patterns` holds the trusted patterns, with columns ``side``, ``phrase``, ``support`` and ``confidence``. Instances
    are only ever stored as hashes.
    """

    def __init__(self, docs: DataFrame, config: BootstrapConfig = BootstrapConfig()):
        self._docs, self._bootstrap = docs, config
        mentions = F.transform(
            extract_mentions(text_or_empty(), LEARNED), _to_instance_patterns
        )
        self._rows = materialize(
            docs.select(row_key().alias("key"), mentions.alias("mentions"))
        )
        self._uses = self._rows.select("key", F.inline("mentions")).withColumn(
            "pattern", F.explode("patterns")
        )
        self._trusted = self._score_graph()
        self.patterns = self._trusted.select("pattern.*", "support", "confidence")

    def spans(self) -> DataFrame:
        """Return ``doc_id`` and ``spans`` (``kind``, ``start``, ``end``, ``confidence``) for each document.

        Spans are sorted by start offset, then by `KINDS` order, and include every seed. An identifier discovered by a
        trusted pattern is marked ``learned`` wherever it occurs. Null and empty texts have no spans. Duplicate rows
        get the same spans and add no support to a pattern.
        """
        candidates = self._rows.select("key", F.inline("mentions")).where(
            F.col("kind") == LEARNED
        )
        discovered = null_safe_join(
            candidates, self._instance_scores(self._uses, self._trusted), ["instance"]
        )
        learned = discovered.groupBy("key").agg(
            F.collect_set(_build_sortable_span(F.struct("*"), F.col("score"))).alias(
                "learned"
            )
        )
        seed_spans = F.transform(
            F.filter("mentions", lambda m: m.kind != LEARNED),
            lambda m: _build_sortable_span(m),
        )
        sorted_spans = F.sort_array(F.concat(seed_spans, empty_if_null("learned")))
        spans = F.transform(sorted_spans, lambda entry: entry.span)
        return null_safe_join(self._rows, learned, ["key"], "left").select(
            "key.doc_id", spans.alias("spans")
        )

    def _score_graph(self) -> DataFrame:
        """Return the trusted patterns. Confidence is frozen on acceptance, so a pattern cannot reinforce itself."""
        config = self._bootstrap
        is_seed = F.bool_or(F.col("kind") != LEARNED).alias("seed")
        edges = materialize(
            self._uses.groupBy("pattern", "instance").agg(
                F.count("*").alias("uses"), is_seed
            )
        )
        edges = materialize(edges.join(self._specific_patterns(edges), "pattern"))

        def select_trusted(scored_edges: DataFrame) -> DataFrame:
            score = F.when(F.col("seed"), 1.0).otherwise(F.col("score"))
            # Decimal sums are order-independent, so partitioning cannot change the result for a borderline pattern.
            confidence = (
                F.sum(score.cast("decimal(10, 9)")).cast("double")
                / F.count("*")
                * F.max("specificity")
            )
            stats = scored_edges.groupBy("pattern").agg(
                F.count(score).alias("support"), confidence.alias("confidence")
            )
            is_trusted = (F.col("support") >= config.min_support) & (
                F.col("confidence") >= config.min_confidence
            )
            return materialize(stats.where(is_trusted))

        trusted = newly_trusted = select_trusted(edges.withColumn("score", F.lit(None)))
        for _ in range(config.iterations - 1):
            if newly_trusted.isEmpty():
                break
            pending = edges.join(trusted, "pattern", "left_anti")
            newly_trusted = select_trusted(
                null_safe_join(
                    pending, self._instance_scores(edges, trusted), ["instance"], "left"
                )
            )
            trusted = trusted.unionByName(newly_trusted)
        return trusted

    def _specific_patterns(self, edges: DataFrame) -> DataFrame:
        """Return ``pattern`` and ``specificity`` for patterns that would qualify if all their instances were seeds."""
        stats = edges.groupBy("pattern").agg(
            F.count("*").alias("instances"), F.sum("uses").alias("uses")
        )
        stats = stats.where(F.col("instances") >= self._bootstrap.min_support)
        stats = materialize(
            stats.withColumn("phrase_hash", F.xxhash64(F.split("pattern.phrase", " ")))
        )
        phrase_lookup = LookupTable(
            stats.select("phrase_hash").distinct(), "phrase_hash", 32
        )

        tokenized = self._docs.select(_words(text_or_empty()).alias("words"))
        positions = tokenized.select(
            "words", F.explode(indices(F.size("words"))).alias("at")
        )
        word = F.col("words")[F.col("at")]
        next_word = F.get("words", F.col("at") + 1)
        phrase_hashes = F.array(
            F.xxhash64(word), F.when(next_word.isNotNull(), F.xxhash64(word, next_word))
        )
        # Aggregate before the exact join, so each task shuffles only one row even for the most frequent word.
        occurrences = phrase_lookup.sift(
            positions.select(F.explode(phrase_hashes).alias("phrase_hash"))
        )
        with_counts = stats.join(
            occurrences.groupBy("phrase_hash").count(), "phrase_hash"
        )
        scored = with_counts.select(
            "pattern",
            F.least(F.col("uses") / F.col("count"), F.lit(1.0)).alias("specificity"),
        )
        return materialize(
            scored.where(F.col("specificity") >= self._bootstrap.min_confidence)
        )

    @staticmethod
    def _instance_scores(edges: DataFrame, trusted: DataFrame) -> DataFrame:
        return (
            edges.join(trusted, "pattern")
            .groupBy("instance")
            .agg(F.max("confidence").alias("score"))
        )


def _words(text: Column) -> Column:
    return F.regexp_extract_all(F.lower(text), F.lit(WORD_PATTERN), 0)


def _to_instance_patterns(mention: Column) -> Column:
    """Return a mention's span, ``instance`` hash and ``patterns`` (preceding unigram and bigram, following bigram)."""

    def build_pattern(side: str, words: Column, start: int, length: int) -> Column:
        phrase = F.concat_ws(" ", F.slice(words, start, length))
        return F.when(
            F.size(words) >= length,
            F.struct(F.lit(side).alias("side"), phrase.alias("phrase")),
        )

    before = evaluate_once(
        _words(mention.before),
        lambda words: F.array(*(build_pattern("before", words, -n, n) for n in (1, 2))),
    )
    after = evaluate_once(
        _words(mention.after),
        lambda words: F.array(build_pattern("after", words, 1, 2)),
    )
    return F.struct(
        *(mention[name].alias(name) for name in ("kind", "start", "end")),
        F.xxhash64(mention.value).alias("instance"),
        F.array_compact(F.concat(before, after)).alias("patterns"),
    )


def _build_sortable_span(mention: Column, confidence: Column | float = 1.0) -> Column:
    """Wrap a ``span`` in a struct whose leading fields are its sort keys."""
    fields = (mention[name].alias(name) for name in ("kind", "start", "end"))
    return F.struct(
        mention.start.alias("start"),
        F.array_position(F.lit(list(KINDS)), mention.kind).alias("rank"),
        F.struct(*fields, F.lit(confidence).alias("confidence")).alias("span"),
    )
