"""Vectorized text processing on executors, using size-bounded slices of Arrow batches."""

from collections.abc import Callable, Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import Column
from pyspark.sql import functions as F

# Intermediate arrays use tens of bytes per byte of text, so this limits Python worker memory for any batch size.
SLICE_BYTES = 1 << 20


def sanitize_text(text: Column | str) -> Column:
    """Replace null with an empty string and invalid UTF-8 bytes with U+FFFD."""
    return F.make_valid_utf8(F.coalesce(text, F.lit("")))


def map_texts(
    text: Column | str, kernel: Callable[[pa.Array], pa.Array], return_type: str
) -> Column:
    """Apply `kernel` to a sanitized text column. It must produce one `return_type` value per text."""
    return map_slices(sanitize_text(text), kernel, return_type)


def map_slices(
    values: Column | str, kernel: Callable[[pa.Array], pa.Array], return_type: str
) -> Column:
    """Apply `kernel` to a text or array column, one `split_batch` slice at a time."""
    return map_batches(
        values,
        lambda batch: (kernel(batch[part]) for part in split_batch(batch)),
        return_type,
    )


def map_batches(
    values: Column | str,
    kernel: Callable[[pa.Array], Iterator[pa.Array]],
    return_type: str,
) -> Column:
    """Apply `kernel` to each Arrow batch of a column. It must yield the batch's results in chunks."""

    def apply(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in batches:
            yield from kernel(batch)

    return F.arrow_udf(apply, return_type)(values)


def split_batch(values: pa.Array) -> list[slice]:
    """Split texts or arrays into one or more contiguous slices, each under `SLICE_BYTES` excluding its last value."""
    is_text = pa.types.is_string(values.type) or pa.types.is_large_string(values.type)
    sizes = (
        pc.binary_length(values)
        if is_text
        else pc.multiply(pc.list_value_length(values), 4)
    )
    sizes = sizes.fill_null(0).to_numpy()
    boundaries = np.flatnonzero(np.diff((np.cumsum(sizes) - sizes) // SLICE_BYTES)) + 1
    return [
        slice(start, end)
        for start, end in pairwise([0, *boundaries.tolist(), len(values)])
    ]


def get_text_buffers(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated UTF-8 bytes of all texts and their start offsets, followed by the final end offset."""
    texts = texts.cast(pa.large_binary())
    _, offsets, data = texts.buffers()
    offsets = np.frombuffer(offsets, np.int64)[
        texts.offset : texts.offset + len(texts) + 1
    ]
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def hash_strings(strings: pa.Array) -> np.ndarray:
    """Compute a 64-bit hash of each string."""
    encoded = strings.cast(pa.large_binary()).to_numpy(zero_copy_only=False)
    return np.fromiter(map(xxhash.xxh3_64_intdigest, encoded), np.uint64, len(strings))


def mix_hashes(hashes: np.ndarray) -> np.ndarray:
    """Mix 64-bit values with the bijective SplitMix64 finalizer."""
    hashes = (hashes ^ (hashes >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    hashes = (hashes ^ (hashes >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return hashes ^ (hashes >> np.uint64(31))


def factorize(values: np.ndarray) -> np.ndarray:
    """Dictionary-encode values as zero-based integer codes, one per distinct value."""
    return pa.array(values).dictionary_encode().indices.to_numpy().astype(np.int64)


def sorted_distinct(values: np.ndarray) -> np.ndarray:
    """Return the sorted distinct values. Sorting is many times faster here than the hash table in ``np.unique``."""
    values = np.sort(values)
    return np.delete(values, np.flatnonzero(values[1:] == values[:-1]))


class WordBatch:
    """A batch of texts split into words on ASCII whitespace and stored as flat arrays.

    `codes` holds each word's index in `distinct`, and `rows` its text's index. `counts` holds the word count per text.
    """

    def __init__(self, texts: pa.Array):
        tokens = pc.ascii_split_whitespace(texts)
        is_nonempty = pc.greater(pc.binary_length(tokens.values), 0)
        encoded = tokens.values.filter(is_nonempty).dictionary_encode()
        self.distinct = encoded.dictionary
        self.codes = encoded.indices.to_numpy().astype(np.int64)
        self.rows = tokens.value_parent_indices().filter(is_nonempty).to_numpy()
        self.counts = np.bincount(self.rows, minlength=len(texts))
        self.words_after = (
            np.cumsum(self.counts)[self.rows] - np.arange(len(self.rows)) - 1
        )

    def ahead(self, values: np.ndarray, offset: int) -> np.ndarray:
        """Return the value `offset` words after each word, like SQL ``lead``, or 0 past the end of its text."""
        return np.roll(values, -offset) * (self.words_after >= offset)

    def repeated_next(self) -> np.ndarray:
        """Return a mask of words that equal the next word in the same text."""
        return self.ahead(self.codes + 1, 1) == self.codes + 1

    def totals(self, values: np.ndarray) -> np.ndarray:
        """Sum per-word counts for each text."""
        return np.diff(
            np.concatenate([[0], np.cumsum(values)])[np.cumsum(self.counts)], prepend=0
        )

    def gram_hashes(self, hashes: np.ndarray, max_n: int) -> list[np.ndarray]:
        """Combine word hashes into n-gram hashes for n = 1 to `max_n`, truncating n-grams at the end of each text."""
        ngram_hashes = [hashes]
        for offset in range(1, max_n):
            ngram_hashes.append(
                mix_hashes(ngram_hashes[-1]) + self.ahead(hashes, offset)
            )
        return ngram_hashes

    def gram_ids(self, n: int) -> np.ndarray:
        """Return a collision-free ID for the n-gram starting at each word, truncated at the end of its text."""
        ids = self.codes
        for offset in range(1, n):
            ids = factorize(
                ids * (len(self.distinct) + 1) + self.ahead(self.codes + 1, offset)
            )
        return ids
