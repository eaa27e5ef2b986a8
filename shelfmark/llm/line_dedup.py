"""Corpus-wide deduplication of three-line windows, keeping the first occurrence of each."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shelfmark.functions.arrays import (
    indices,
    evaluate_once,
    empty_if_null,
    find_consecutive_ranges,
)
from shelfmark.llm.corpus import row_key
from shelfmark.operators.joins import null_safe_join

WINDOW_LINES = 3


def dedup_lines(docs: DataFrame, window_lines: int = WINDOW_LINES) -> DataFrame:
    """Remove duplicate passages from ``text`` and add ``n_lines``, ``n_removed`` and ``removed`` columns.

    Lines are split on ``\\n`` and compared verbatim using a 128-bit hash. A window is `window_lines` consecutive
    non-blank lines. Its first occurrence is determined by ``doc_id`` (nulls first), then position. Lines covered by
    any later occurrence are removed, along with the blank lines between them; ``removed`` lists them as merged
    ranges (zero-based, end-exclusive).

    Texts with too few lines for a window are unchanged. Null text stays null and, like empty text, has zero lines.
    Rows with the same ``doc_id`` and ``text`` count as one occurrence and get the same result.

    Only first occurrences are joined back to their documents; all other windows are inferred to be duplicates. This
    avoids skew: even the most frequent window shuffles one row per task, and the window hash is never a join key.
    """
    doc_lines = docs.select(
        row_key().alias("key"), _split_lines(F.col("text")).alias("lines")
    )
    windows = doc_lines.select(
        "key", F.inline(_hash_windows(F.col("lines"), window_lines))
    )
    first_seen = (
        windows.groupBy("digest")
        .agg(F.min(F.struct("key", "first")).alias("at"))
        .select("at.*")
    )
    first_seen = first_seen.groupBy("key").agg(F.collect_list("first").alias("firsts"))

    # Pack the input row into a struct to avoid name collisions with intermediate columns.
    joined = null_safe_join(
        docs.select(row_key().alias("key"), F.struct("*").alias("row")),
        first_seen,
        ["key"],
        "left",
    )
    text = F.col("row.text")
    result = evaluate_once(
        _split_lines(text),
        lambda lines: _remove_duplicate_windows(
            text, lines, empty_if_null("firsts"), window_lines
        ),
    )
    # Use explode to avoid re-evaluation: Spark inlines projections into downstream filters, but not generators.
    joined = joined.select("row", F.explode(F.array(result)).alias("result"))
    result_cols = {
        name: F.col("result")[name] for name in joined.schema["result"].dataType.names
    }
    doc_cols = {
        name: F.col("row")[name]
        for name in docs.columns
        if name == "text" or name.lower() not in result_cols
    }
    return joined.select(
        *(column.alias(name) for name, column in (doc_cols | result_cols).items())
    )


def _remove_duplicate_windows(
    text: Column, lines: Column, first_seen: Column, window_lines: int
) -> Column:
    """Build a struct of the result columns, given the indices of the windows first seen in this document."""

    def find_duplicate_positions(non_blank: Column) -> Column:
        duplicates = F.array_except(
            indices(F.size(non_blank) - window_lines + 1), first_seen
        )
        ranges = F.transform(
            duplicates,
            lambda i: F.sequence(non_blank[i], non_blank[i + window_lines - 1]),
        )
        return F.array_distinct(F.flatten(ranges))

    def remove_lines(positions: Column) -> Column:
        remaining_lines = F.transform(
            F.array_except(indices(F.size(lines)), positions), lambda pos: lines[pos]
        )
        return F.struct(
            F.when(F.size(positions) > 0, F.concat_ws("\n", remaining_lines))
            .otherwise(text)
            .alias("text"),
            F.size(lines).cast("long").alias("n_lines"),
            F.size(positions).cast("long").alias("n_removed"),
            find_consecutive_ranges(positions).alias("removed"),
        )

    return evaluate_once(
        evaluate_once(_non_blank_positions(lines), find_duplicate_positions),
        remove_lines,
    )


def _split_lines(text: Column) -> Column:
    return F.when(text != "", F.split(text, "\n")).otherwise(F.array())


def _non_blank_positions(lines: Column) -> Column:
    """Return the positions of lines that contain non-whitespace characters."""
    # The comparison short-circuits on the first byte for most lines, which avoids decoding them for the regex.
    return F.filter(
        indices(F.size(lines)),
        lambda pos: (lines[pos] >= "!") | lines[pos].rlike(r"\S"),
    )


def _hash_windows(lines: Column, window_lines: int) -> Column:
    """Return each window's ``digest`` and ``first``, its start index among the non-blank lines."""

    def hash_all_windows(non_blank_lines: Column) -> Column:
        def hash_window(start: Column) -> Column:
            content = [
                non_blank_lines[start + offset] for offset in range(window_lines)
            ]
            digest = F.struct(
                *(
                    F.xxhash64(F.lit(half), *content).alias(half)
                    for half in ("high", "low")
                )
            )
            return F.struct(start.alias("first"), digest.alias("digest"))

        return F.transform(
            indices(F.size(non_blank_lines) - window_lines + 1), hash_window
        )

    return evaluate_once(
        F.transform(_non_blank_positions(lines), lambda pos: lines[pos]),
        hash_all_windows,
    )
