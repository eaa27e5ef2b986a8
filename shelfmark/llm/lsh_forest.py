"""Task-local MinHash labels and sorted prefix tries for an LSH forest (Bawa, Condie and Ganesan, 2005).

A text gets one label per tree. Each digit of a label is a MinHash of the text's word shingles, so two texts with
Jaccard similarity *s* share a prefix of *d* digits with probability at least *s* ** *d*.
"""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

from shelfmark.llm.batches import WordBatch, hash_strings, mix_hashes, sorted_distinct

MINHASH_DTYPE = np.dtype(">u2")
SIGNATURE_SCHEMA = "digest binary, n_shingles long, labels binary"

SHINGLES_PER_BATCH = 1024
CELLS_PER_BATCH = 1 << 19


@dataclass(frozen=True)
class LSHForest:
    """An LSH forest for finding near-duplicate texts.

    Two texts match if their sets of lowercased `shingle_words`-word shingles have a Jaccard similarity of at least
    `threshold`. A pair exactly at the threshold is found with probability at least `recall`. Recall rises steeply with
    similarity: with the defaults, the false negative rate at 0.85 is below 1e-8.
    """

    threshold: float = 0.8
    shingle_words: int = 5
    trees: int = 32
    depth: int = 8
    recall: float = 0.99999

    def __post_init__(self) -> None:
        if not 0 < self.threshold <= 1:
            raise ValueError("threshold must be above 0 and at most 1")
        if self.miss_chance(self.threshold, 1) > 1 - self.recall:
            raise ValueError(
                f"{self.trees} trees cannot reach a recall of {self.recall} at {self.threshold}"
            )

    def miss_chance(
        self, similarity: float | np.ndarray, prefix_len: int
    ) -> float | np.ndarray:
        """Return the probability that a pair does not share a prefix of `prefix_len` digits in any tree."""
        return (1 - similarity**prefix_len) ** self.trees

    @property
    def routing_prefix(self) -> int:
        """The maximum prefix length that achieves the target `recall` for a pair at the threshold."""
        prefix_lengths = range(self.depth, 0, -1)
        return next(
            length
            for length in prefix_lengths
            if self.miss_chance(self.threshold, length) <= 1 - self.recall
        )

    def sign(self, texts: pa.Array) -> pa.Array:
        """Return a `SIGNATURE_SCHEMA` struct per text: its shingle set's 128-bit digest, size and MinHash labels."""
        words = WordBatch(pc.utf8_lower(texts))
        starts = self._shingle_starts(words)
        hashes = words.gram_hashes(
            hash_strings(words.distinct)[words.codes], self.shingle_words
        )[-1]
        ends = np.cumsum(words.totals(starts))
        multipliers = (
            mix_hashes(
                np.arange(1, self.trees * self.depth + 1, dtype=np.uint64)
            ).astype(np.uint32)
            | 1
        )
        shingle_sets = [
            sorted_distinct(shingles)
            for shingles in np.split(mix_hashes(hashes[starts]), ends[:-1])
        ]
        columns = [
            pa.array(
                [xxhash.xxh3_128_digest(shingles) for shingles in shingle_sets],
                pa.binary(),
            ),
            pa.array([len(shingles) for shingles in shingle_sets], pa.int64()),
            pa.array(
                [
                    _compute_minhashes(shingles, multipliers).tobytes()
                    for shingles in shingle_sets
                ],
                pa.binary(),
            ),
        ]
        return pa.StructArray.from_arrays(columns, ["digest", "n_shingles", "labels"])

    def search(
        self, texts: pa.Array, labels: pa.Array, pending_pairs: np.ndarray
    ) -> tuple[np.ndarray, ...]:
        """Return the left indices, right indices and similarities of matches within the square mask `pending_pairs`.

        The tries are traversed bottom-up, verifying the candidate pairs at each level. Each match is weighted by the
        inverse of its detection probability to estimate how many remain undetected. The traversal continues past
        `routing_prefix` while that estimate exceeds ``1 - recall``, so it checks shorter prefixes when many matches
        are close to the threshold.
        """
        digits = np.frombuffer(b"".join(labels.to_pylist()), MINHASH_DTYPE).reshape(
            -1, self.trees, self.depth
        )
        tries = SortedTries(digits)
        shingle_sets = self._shingle_sets(texts)
        matches = (np.empty(0, np.int32), np.empty(0, np.int32), np.empty(0))
        for prefix_len in range(self.depth, -1, -1):
            candidates = tries.sharing(prefix_len) & pending_pairs
            pending_pairs = pending_pairs & ~candidates
            left, right = (
                indices.astype(np.int32) for indices in np.nonzero(candidates)
            )
            similarity = shingle_sets.jaccard(left, right)
            is_match = similarity >= self.threshold
            matches = tuple(
                np.append(old, new[is_match])
                for old, new in zip(matches, (left, right, similarity))
            )
            if not pending_pairs.any():
                break
            if prefix_len <= self.routing_prefix:
                miss_probs = self.miss_chance(matches[2], prefix_len)
                if (miss_probs / (1 - miss_probs)).sum() <= 1 - self.recall:
                    break
        return matches

    def _shingle_starts(self, words: WordBatch) -> np.ndarray:
        """Return a mask of the words that start a shingle. A text shorter than the shingle size forms one shingle."""
        return (
            words.words_after + 1
            >= np.minimum(words.counts, self.shingle_words)[words.rows]
        )

    def _shingle_sets(self, texts: pa.Array) -> "ShingleSets":
        words = WordBatch(pc.utf8_lower(texts))
        starts = self._shingle_starts(words)
        return ShingleSets(
            words.rows[starts], words.gram_ids(self.shingle_words)[starts], len(texts)
        )


def _compute_minhashes(shingles: np.ndarray, multipliers: np.ndarray) -> np.ndarray:
    minhashes = np.full(len(multipliers), np.iinfo(np.uint32).max, np.uint32)
    for start in range(0, len(shingles), SHINGLES_PER_BATCH):
        permuted = np.multiply.outer(
            shingles[start : start + SHINGLES_PER_BATCH].astype(np.uint32), multipliers
        )
        minhashes = np.minimum(minhashes, permuted.min(axis=0))
    return minhashes.astype(MINHASH_DTYPE)


class SortedTries:
    """Prefix tries represented by sorted label order, so the texts under any node are contiguous."""

    def __init__(self, digits: np.ndarray):
        by_tree = digits.transpose(1, 0, 2)
        self._order = np.lexsort(by_tree.transpose(2, 0, 1)[::-1])
        sorted_labels = np.take_along_axis(by_tree, self._order[:, :, None], axis=1)
        self._shared_with_previous = np.cumprod(
            sorted_labels[:, 1:] == sorted_labels[:, :-1], axis=2
        ).sum(axis=2)

    def sharing(self, prefix_len: int) -> np.ndarray:
        """Return a square mask of the text pairs that share a prefix of `prefix_len` digits in at least one tree."""
        node_ids = np.zeros(self._order.shape, np.min_scalar_type(self._order.shape[1]))
        np.put_along_axis(
            node_ids,
            self._order[:, 1:],
            np.cumsum(self._shared_with_previous < prefix_len, axis=1),
            axis=1,
        )
        mask = np.zeros((node_ids.shape[1],) * 2, bool)
        trees_per_batch = max(1, CELLS_PER_BATCH // mask.size)
        for start in range(0, len(node_ids), trees_per_batch):
            batch = node_ids[start : start + trees_per_batch]
            mask |= (batch[:, :, None] == batch[:, None, :]).any(axis=0)
        return mask


class ShingleSets:
    """Exact shingle sets, stored as bitsets over the shingles that occur in more than one set."""

    def __init__(self, set_ids: np.ndarray, shingles: np.ndarray, n_sets: int):
        shingles, set_ids = np.divmod(
            sorted_distinct(shingles * n_sets + set_ids), n_sets
        )
        self._sizes = np.bincount(set_ids, minlength=n_sets)
        is_shared = np.bincount(shingles) > 1
        set_ids = set_ids[is_shared[shingles]]
        bits = (np.cumsum(is_shared) - 1)[shingles[is_shared[shingles]]]
        self._bits = np.zeros((n_sets, is_shared.sum() // 64 + 1), np.uint64)
        np.add.at(
            self._bits.ravel(),
            set_ids * self._bits.shape[1] + bits // 64,
            1 << (bits % 64).astype(np.uint64),
        )

    def jaccard(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Return the Jaccard similarity of each pair of sets."""
        intersection_sizes = np.empty(len(left), np.int64)
        pairs_per_batch = max(1, CELLS_PER_BATCH // 8 // self._bits.shape[1])
        for start in range(0, len(left), pairs_per_batch):
            batch = slice(start, start + pairs_per_batch)
            intersection_sizes[batch] = np.bitwise_count(
                self._bits[left[batch]] & self._bits[right[batch]]
            ).sum(axis=1)
        return intersection_sizes / (
            self._sizes[left] + self._sizes[right] - intersection_sizes
        )
