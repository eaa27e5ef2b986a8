"""Joins that avoid key skew and all-pairs comparisons."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shelfmark.operators import partitions
from shelfmark.sources.scratch import materialize

BROADCAST_BYTES = 32 << 20
SUBSTRINGS_COL = "_pieces"


def null_safe_join(
    left: DataFrame, right: DataFrame, keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Join on same-named keys using null-safe equality. Supports inner, left, semi and anti joins.

    Also use this to join rows to an aggregate over the same keys. A plain join would reuse the aggregate's
    partitioning, which prevents adaptive query execution (AQE) from splitting a skewed key. Here each side is shuffled
    separately, unless Spark finds one small enough to broadcast.
    """
    right_keys = {key: f"_right_{key}" for key in keys}
    condition = " AND ".join(
        f"`{key}` <=> `{right_key}`" for key, right_key in right_keys.items()
    )
    return left.join(right.withColumnsRenamed(right_keys), F.expr(condition), how).drop(
        *right_keys.values()
    )


def with_substrings(df: DataFrame, text_col: str, lengths: Sequence[int]) -> DataFrame:
    """Add `SUBSTRINGS_COL`, the distinct substrings of `text_col` with the given `lengths`."""
    return df.withColumn(SUBSTRINGS_COL, _extract_substrings(text_col, lengths))


def _extract_substrings(text_col: str, lengths: Sequence[int]) -> Column:
    starts = F.sequence(F.lit(1), F.length(text_col))

    def extract_ngrams(length: int) -> Column:
        valid_starts = F.slice(
            starts, 1, F.greatest(F.length(text_col) - length + 1, F.lit(0))
        )
        return F.transform(
            valid_starts, lambda start: F.substring(text_col, start, length)
        )

    return F.array_distinct(F.concat(*map(extract_ngrams, lengths)))


def substring_join(
    terms_df: DataFrame,
    texts_df: DataFrame,
    keys: Sequence[str],
    term_col: str,
    text_col: str,
    lengths: Sequence[int],
) -> DataFrame:
    """Join rows with equal `keys` where `text_col` contains the search term in `term_col`.

    Each text is exploded into substrings of the given `lengths`; no term may be shorter than the smallest length.
    Terms are joined on their longest prefix of one of those lengths, then checked in full. The result is an exact
    equi-join whose input grows linearly with text length. For texts that are searched repeatedly, store the output of
    `with_substrings` for the same lengths to avoid recomputing it. Substrings far outnumber the texts, so the
    partition count is derived from the total text length.
    """
    ngrams = (
        F.col(SUBSTRINGS_COL)
        if SUBSTRINGS_COL in texts_df.columns
        else _extract_substrings(text_col, lengths)
    )
    prefix_length = F.array_max(
        F.array(*(F.when(F.length(term_col) >= length, length) for length in lengths))
    )
    ngrams_df = texts_df.withColumn("_piece", F.explode(ngrams)).drop(SUBSTRINGS_COL)
    prefixes_df = terms_df.withColumn("_piece", F.substring(term_col, 1, prefix_length))
    max_ngrams = len(lengths) * (
        texts_df.agg(F.sum(F.length(text_col))).first()[0] or 0
    )
    if max_ngrams <= partitions.ROWS_PER_TASK:
        candidates_df = null_safe_join(
            hint_sort_merge_join(ngrams_df), prefixes_df, [*keys, "_piece"]
        )
    else:
        # Struct fields compare null-safely, as in `null_safe_join`, and the join preserves the partitioning.
        keyed_dfs = (
            df.withColumn("_keys", F.struct(*keys)) for df in (ngrams_df, prefixes_df)
        )
        ngrams_df, prefixes_df = (
            partitions.repartition_by_count(df, max_ngrams, "_piece", "_keys")
            for df in keyed_dfs
        )
        candidates_df = (
            hint_sort_merge_join(ngrams_df)
            .join(prefixes_df.drop(*keys), ["_piece", "_keys"])
            .drop("_keys")
        )
    return candidates_df.where(F.contains(text_col, term_col)).drop("_piece")


def hint_sort_merge_join(df: DataFrame) -> DataFrame:
    """Hint a sort-merge join. Use for exploded or highly compressed data, whose size Spark greatly underestimates."""
    return df.hint("merge")


def lookup_table(df: DataFrame, row_bytes: Column | int) -> DataFrame:
    """Materialize `df` for use as the small side of a join.

    `row_bytes` is an upper bound on a row's size in memory. The table is broadcast if the total is at most
    `BROADCAST_BYTES`. Otherwise it uses a sort-merge join, which can spill and lets AQE handle skew on the other side.
    """
    lookup_df = materialize(df)
    total_bytes = lookup_df.agg(F.sum(F.lit(row_bytes))).first()[0] or 0
    return (
        F.broadcast(lookup_df)
        if total_bytes <= BROADCAST_BYTES
        else hint_sort_merge_join(lookup_df)
    )
