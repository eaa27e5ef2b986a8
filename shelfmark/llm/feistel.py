"""Stateless keyed permutation of an integer range, without a lookup table or a sort."""

import hashlib

import numpy as np

from shelfmark.llm.batches import mix_hashes

NUM_ROUNDS = 8


class FeistelPermutation:
    """Pseudorandom permutation of 0 to ``size - 1``, determined by `size` and `key`. Not cryptographically secure.

    A balanced Feistel network permutes a domain with an even bit width and fewer than four times `size` values.
    Out-of-range results are permuted again until they are in range (cycle-walking; Black and Rogaway, 2002).
    """

    def __init__(self, size: int, key: str):
        self.size = size
        self._half_bits = np.uint64(((size - 1).bit_length() + 1) // 2)
        self._keys = np.frombuffer(
            hashlib.shake_128(key.encode()).digest(8 * NUM_ROUNDS), "<u8"
        )

    def forward(self, indices: np.ndarray) -> np.ndarray:
        """Apply the permutation to each index."""
        return self._walk(indices, self._keys)

    def backward(self, indices: np.ndarray) -> np.ndarray:
        """Apply the inverse permutation to each index."""
        return self._walk(indices, self._keys[::-1])

    def _walk(self, indices: np.ndarray, round_keys: np.ndarray) -> np.ndarray:
        values = np.asarray(indices).astype(np.uint64)
        if (values >= self.size).any():
            raise ValueError(f"only 0 to {self.size - 1} can be permuted")
        pending = np.arange(len(values))
        while len(pending):
            values[pending] = self._network(values[pending], round_keys)
            pending = pending[values[pending] >= self.size]
        return values.astype(np.int64)

    def _network(self, values: np.ndarray, round_keys: np.ndarray) -> np.ndarray:
        mask = (np.uint64(1) << self._half_bits) - np.uint64(1)
        left = values >> self._half_bits
        right = values & mask
        for key in round_keys:
            left, right = right, left ^ (mix_hashes(right ^ key) & mask)
        return (right << self._half_bits) | left
