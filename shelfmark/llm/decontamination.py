"""Benchmark decontamination by winnowing (Schleimer, Wilkerson and Aiken, 2003), using only DataFrame operations.

The fingerprint of a word window is the minimum hash of its k-grams. Equal windows have equal fingerprints, so joining
on fingerprints has no false negatives. Adjacent windows usually share a fingerprint, so fewer than a third of the
positions enter the join. Each match is expanded to the windows that selected it, which are compared word for word.
"""

from functools import reduce
from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shelfmark.functions.arrays import indices, empty_if_null, find_consecutive_ranges
from shelfmark.llm.corpus import row_key, text_or_empty
from shelfmark.llm.key_table import LookupTable
from shelfmark.operators.joins import null_safe_join, lookup_table
from shelfmark.sources.scratch import materialize

# A run of ASCII letters, digits and non-ASCII characters.
WORD_PATTERN = r"[0-9a-zA-Z\x80-\x{10FFFF}]+"

WINDOW_WORDS = 10
GRAM_WORDS = 5


def compute_benchmark_overlap(
    docs: DataFrame,
    benchmark: DataFrame,
    window_words: int = WINDOW_WORDS,
    gram_words: int = GRAM_WORDS,
) -> DataFrame:
    """Compute each document's overlap with the benchmark items (``item_id``, ``text``).

    A window is `window_words` consecutive words of an item, or the whole item if shorter. Only A to Z are lowercased.
    The result has ``doc_id``, ``n_words``, ``spans`` (the zero-based, end-exclusive word ranges covered by matching
    windows), their total length ``n_hit``, and the sorted ``item_ids`` of those windows.

    Items without words never match. Items with a null id count towards ``spans`` but are omitted from ``item_ids``,
    and duplicate items count once. `gram_words` affects performance only, not the result.
    """
    matches = _find_occurrences(docs, benchmark, window_words, gram_words)
    overlaps = matches.groupBy("key").agg(
        find_consecutive_ranges(
            F.flatten(
                F.collect_set(F.sequence("start", F.col("start") + F.col("length") - 1))
            )
        ).alias("spans"),
        F.sort_array(F.array_distinct(F.flatten(F.collect_set("item_ids")))).alias(
            "item_ids"
        ),
    )
    word_counts = docs.select(
        row_key().alias("key"),
        F.regexp_count(text_or_empty(), F.lit(WORD_PATTERN))
        .cast("long")
        .alias("n_words"),
    )
    spans = empty_if_null("spans")
    return null_safe_join(word_counts, overlaps, ["key"], "left").select(
        "key.doc_id",
        "n_words",
        F.aggregate(
            spans,
            F.lit(0).cast("long"),
            lambda total, span: total + span.end - span.start,
        ).alias("n_hit"),
        spans.alias("spans"),
        empty_if_null("item_ids").alias("item_ids"),
    )


def drop_contaminated(
    docs: DataFrame,
    benchmark: DataFrame,
    window_words: int = WINDOW_WORDS,
    gram_words: int = GRAM_WORDS,
) -> DataFrame:
    """Drop documents that contain any benchmark window. See `compute_benchmark_overlap`."""
    contaminated_keys = (
        _find_occurrences(docs, benchmark, window_words, gram_words)
        .select("key")
        .distinct()
    )
    return LookupTable(contaminated_keys, "key", 64).exclude(docs, row_key())


def winnow(
    df: DataFrame, length: int, gram_words: int, extra_words: int = 0
) -> DataFrame:
    """Fingerprint the windows of `length` words in the ``words`` array column, keeping the other columns.

    Each ``fingerprint`` is emitted once, at the ``start`` of the first window that selects it. Ties between hashes go
    to the rightmost. ``context`` holds enough words from ``start`` to cover every window that could select that
    fingerprint, plus `extra_words` more.
    """
    gram_size = min(gram_words, length)
    grams_per_window = length - gram_size + 1
    words = F.col("words")
    hashes = F.col("hashes")
    start = F.col("start")

    def hash_gram(pos: Column) -> Column:
        return F.xxhash64(
            words[pos], *(words[pos + offset] for offset in range(1, gram_size))
        )

    hashed = df.withColumn(
        "hashes", F.transform(indices(F.size(words) - gram_size + 1), hash_gram)
    )
    windows = hashed.withColumn(
        "start", F.explode(indices(F.size(hashes) - grams_per_window + 1))
    )
    min_hash = reduce(
        F.least, (hashes[start + offset] for offset in range(grams_per_window))
    )
    is_new = (
        (start == 0)
        | (hashes[start + grams_per_window - 1] == min_hash)
        | (F.get(hashes, start - 1) < min_hash)
    )
    context = F.slice(words, start + 1, length + grams_per_window - 1 + extra_words)
    return (
        windows.where(is_new)
        .withColumns({"fingerprint": min_hash, "context": context})
        .drop("words", "hashes")
    )


def _expand_hits_to_windows(
    hits: DataFrame, lengths: list[int], gram_words: int
) -> DataFrame:
    """Expand each fingerprint hit to candidate windows (``start``, ``length``, ``passage``) of the given `lengths`."""
    with_length = hits.withColumn("length", F.explode(F.lit(lengths)))
    n_starts = (
        F.least(
            F.size("context") - F.col("length"),
            F.lit(max(min(lengths) - gram_words, 0)),
        )
        + 1
    )
    shifted = with_length.withColumn("shift", F.explode(indices(n_starts)))
    passage = F.concat_ws(" ", F.slice("context", F.col("shift") + 1, F.col("length")))
    return shifted.withColumns(
        {"start": F.col("start") + F.col("shift"), "passage": passage}
    )


def _find_occurrences(
    docs: DataFrame, benchmark: DataFrame, window_words: int, gram_words: int
) -> DataFrame:
    """Return ``key``, ``start``, ``length`` and ``item_ids`` for each window match. May contain duplicates."""
    words = F.regexp_extract_all(
        F.translate(text_or_empty(), ascii_uppercase, ascii_lowercase),
        F.lit(WORD_PATTERN),
        0,
    )
    windows = materialize(
        _build_item_windows(
            benchmark.select("item_id", words.alias("words")), window_words
        )
    )
    doc_words = docs.select(row_key().alias("key"), words.alias("words"))
    passages = windows.select(F.concat_ws(" ", "words").alias("passage"), "item_ids")
    passages = lookup_table(
        passages,
        64 + 2 * F.octet_length("passage") + 8 * F.length(F.to_json("item_ids")),
    )

    def find_candidates(lengths: list[int]) -> DataFrame:
        """Find candidate matches by fingerprinting the first ``min(lengths)`` words of each window."""
        min_len, max_len = min(lengths), max(lengths)
        prefixes = windows.where(F.size("words").isin(lengths)).select(
            F.slice("words", 1, min_len).alias("words")
        )
        lookup = LookupTable(
            winnow(prefixes, min_len, gram_words).select("fingerprint").distinct(),
            "fingerprint",
            32,
        )
        return _expand_hits_to_windows(
            lookup.join(winnow(doc_words, min_len, gram_words, max_len - min_len)),
            lengths,
            gram_words,
        )

    # Items shorter than a window need denser fingerprints, so match them in a separate pass.
    candidates = find_candidates([window_words])
    if short_lengths := [
        n
        for (n,) in windows.select(F.size("words")).distinct().collect()
        if n < window_words
    ]:
        candidates = candidates.unionByName(find_candidates(short_lengths))
    return candidates.join(passages, "passage").select(
        "key", "start", "length", "item_ids"
    )


def _build_item_windows(items: DataFrame, window_words: int) -> DataFrame:
    """Return each distinct window as ``words``, with the ``item_ids`` of the items that contain it."""
    starts = indices(
        F.greatest(
            F.size("words") - window_words + 1, F.least(F.size("words"), F.lit(1))
        )
    )
    window = F.slice("words", F.col("start") + 1, window_words)
    windows = items.withColumn("start", F.explode(starts)).groupBy(
        window.alias("words")
    )
    return windows.agg(F.sort_array(F.collect_set("item_id")).alias("item_ids"))
