"""Exact per-document text statistics, used to define quality rules."""

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column

from shelfmark.llm.batches import (
    WordBatch,
    factorize,
    map_texts,
    sorted_distinct,
    get_text_buffers,
)

SYMBOLS = b"#*$%&|<>"
DIGITS = b"0123456789"
SENTENCE_MARKS = b".,;:!?"
REPEAT_WORDS = 3

COUNTS = {
    "n_words": "runs of characters other than ASCII white space",
    "word_chars": "code points in words",
    "n_symbols": "characters among the SYMBOLS",
    "n_dup_lines": "lines with a word that equal an earlier line",
    "n_repeat_words": "words inside a window of REPEAT_WORDS that the text holds twice or more",
    "n_lines": "lines with a word",
    "n_distinct_words": "different words",
    "n_stutters": "words that are followed by themselves",
    "n_upper_words": "words with capitals and no small letters",
    "n_digits": "characters among the DIGITS",
    "n_marks": "characters among the SENTENCE_MARKS",
}


def compute_text_statistics(text: Column | str) -> Column:
    """Return a struct column with the fields in `COUNTS`. All counts are 0 for null or empty text."""
    return map_texts(
        text, _compute_counts, ", ".join(f"{name} long" for name in COUNTS)
    )


def _compute_counts(texts: pa.Array) -> pa.Array:
    words = WordBatch(texts)
    data, offsets = get_text_buffers(words.distinct)

    def sum_per_text(per_distinct_word: np.ndarray) -> np.ndarray:
        return words.totals(per_distinct_word[words.codes])

    def count_chars(charset: bytes) -> np.ndarray:
        return sum_per_text(
            np.diff(
                np.flatnonzero(np.isin(data, list(charset), kind="table")).searchsorted(
                    offsets
                )
            )
        )

    n_lines, n_distinct_lines = _count_lines(texts)
    counts = {
        "n_words": words.counts,
        "word_chars": sum_per_text(pc.utf8_length(words.distinct).to_numpy()),
        "n_symbols": count_chars(SYMBOLS),
        "n_dup_lines": n_lines - n_distinct_lines,
        "n_repeat_words": words.totals(_in_repeated_window(words)),
        "n_lines": n_lines,
        "n_distinct_words": _count_distinct_per_row(
            words.rows, words.codes, len(texts)
        ),
        "n_stutters": words.totals(words.repeated_next()),
        "n_upper_words": sum_per_text(
            pc.utf8_is_upper(words.distinct).to_numpy(zero_copy_only=False)
        ),
        "n_digits": count_chars(DIGITS),
        "n_marks": count_chars(SENTENCE_MARKS),
    }
    return pa.StructArray.from_arrays(
        [counts[name].astype(np.int64) for name in COUNTS], list(COUNTS)
    )


def _count_distinct_per_row(
    row_indices: np.ndarray, codes: np.ndarray, n_rows: int
) -> np.ndarray:
    return np.bincount(
        sorted_distinct(codes * n_rows + row_indices) % n_rows, minlength=n_rows
    )


def _count_lines(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the total and distinct counts of non-blank lines in each text."""
    lines = pc.split_pattern(texts, "\n")
    is_non_blank = pc.and_not(
        pc.greater(pc.binary_length(lines.values), 0), pc.ascii_is_space(lines.values)
    )
    row_indices = lines.value_parent_indices().filter(is_non_blank).to_numpy()
    codes = factorize(lines.values.filter(is_non_blank))
    return np.bincount(row_indices, minlength=len(texts)), _count_distinct_per_row(
        row_indices, codes, len(texts)
    )


def _in_repeated_window(words: WordBatch) -> np.ndarray:
    ngram_codes = factorize(
        words.gram_ids(REPEAT_WORDS) * len(words.counts) + words.rows
    )
    # Truncated n-grams at the end of a text are unique within it, so np.roll never shifts a flag into the next text.
    is_repeated = np.bincount(ngram_codes)[ngram_codes] > 1
    return np.logical_or.reduce(
        [np.roll(is_repeated, shift) for shift in range(REPEAT_WORDS)]
    )
