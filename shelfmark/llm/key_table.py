"""Joins between a corpus and a lookup table that avoid shuffling unmatched rows."""

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shelfmark.operators import joins
from shelfmark.sources.scratch import materialize

FILTER_BYTES_PER_KEY = 2
PAGE_WORDS = 64
NUM_PROBES = 3


class LookupTable:
    """Materialized lookup table with join key `key`. `row_bytes` bounds the memory per row. Null keys never match.

    Tables up to `joins.BROADCAST_BYTES` are broadcast. For larger tables, a Bloom filter of at most that size is
    broadcast instead, and only rows that pass it enter a sort-merge join. The false positive rate is under 1% for up
    to 16 million keys and about a third at 100 million. This affects performance only, not the result.
    """

    def __init__(self, df: DataFrame, key: str, row_bytes: int):
        self._rows, self._key = materialize(df), key
        n_rows = self._rows.count()
        can_broadcast = n_rows * row_bytes <= joins.BROADCAST_BYTES
        filter_bytes = min(n_rows * FILTER_BYTES_PER_KEY, joins.BROADCAST_BYTES)
        self._filter = (
            None
            if can_broadcast
            else _BloomFilter(self._rows, F.col(key), filter_bytes)
        )

    def sift(self, df: DataFrame) -> DataFrame:
        """Prefilter `df` to rows whose join key is in the table, without a shuffle. May keep false positives."""
        if self._filter:
            return self._filter.probe(df, F.col(self._key), "left_semi")
        return df.join(F.broadcast(self._rows), self._key, "left_semi")

    def join(self, df: DataFrame) -> DataFrame:
        """Inner join `df` with the table on the shared key column."""
        if self._filter:
            return self.sift(df).join(joins.hint_sort_merge_join(self._rows), self._key)
        return df.join(F.broadcast(self._rows), self._key)

    def exclude(self, df: DataFrame, key: Column) -> DataFrame:
        """Anti join `df` with the table on `key`. With a Bloom filter, `df` is scanned twice, for hits and misses."""
        keys = self._rows.select(F.col(self._key).alias("_listed"))
        join_condition = key == keys["_listed"]
        if self._filter:
            unmatched, candidates = (
                self._filter.probe(df, key, how) for how in ("left_anti", "left_semi")
            )
            return unmatched.union(
                candidates.join(
                    joins.hint_sort_merge_join(keys), join_condition, "left_anti"
                )
            )
        return df.join(F.broadcast(keys), join_condition, "left_anti")


class _BloomFilter:
    """Blocked Bloom filter stored as a table of pages of 64-bit words.

    Each key sets `NUM_PROBES` bits in a single word (Putze, Sanders and Singler, 2007).
    """

    def __init__(self, df: DataFrame, key: Column, n_bytes: int):
        self._n_pages = max(1, n_bytes // (8 * PAGE_WORDS))
        page, word, mask = self._address(key)
        words = df.groupBy(page.alias("page"), word.alias("word")).agg(
            F.bit_or(mask).alias("mask")
        )
        pages = words.groupBy("page").agg(
            F.map_from_entries(F.collect_list(F.struct("word", "mask"))).alias("masks")
        )
        bits = f"transform(sequence(0, {PAGE_WORDS - 1}), word -> ifnull(try_element_at(masks, word), 0L)) AS bits"
        self._pages = materialize(pages.selectExpr("page", bits))

    def probe(self, df: DataFrame, key: Column, how: str) -> DataFrame:
        """Return the rows whose key may be in the filter (``left_semi``) or is definitely absent (``left_anti``)."""
        page, word, mask = self._address(key)
        all_bits_set = mask.bitwiseAND(F.bitwise_not(self._pages["bits"][word])) == 0
        return df.join(
            F.broadcast(self._pages), (self._pages["page"] == page) & all_bits_set, how
        )

    def _address(self, key: Column) -> tuple[Column, Column, Column]:
        hashed = F.xxhash64(key)
        word, *bit_positions = (
            F.shiftright(hashed, 6 * i).bitwiseAND(63).cast("int")
            for i in range(NUM_PROBES + 1)
        )
        bits = (
            F.call_function("shiftleft", F.lit(1).cast("long"), pos)
            for pos in bit_positions
        )
        return (
            F.pmod(F.shiftright(hashed, 6 * (NUM_PROBES + 1)), self._n_pages),
            word,
            reduce(Column.bitwiseOR, bits),
        )
