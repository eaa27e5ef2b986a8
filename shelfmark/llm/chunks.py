"""Batch tokenization that encodes only the distinct words in a batch, about a tenth of the total."""

import os
from abc import ABC, abstractmethod
from array import array
from collections.abc import Iterator
from functools import cached_property
from pathlib import Path
from string import ascii_letters, digits

import numpy as np
import pyarrow as pa

from shelfmark.llm.batches import split_batch, get_text_buffers


def _build_byte_mask(*byte_values: int) -> np.ndarray:
    return np.isin(np.arange(256), byte_values)


ASCII_LETTER = _build_byte_mask(*ascii_letters.encode())
ENDS_CLAUSE = _build_byte_mask(*b".,;:!?\n")
# UTF-8 lead bytes of ASCII letters and digits, and of the non-ASCII blocks that contain no whitespace.
STARTS_WORD = _build_byte_mask(
    *(ascii_letters + digits).encode(), *range(0xC3, 0xE1), *range(0xE4, 0xF5)
)


def resolve_tokenizer_path(filename: str, directory: str | None = None) -> Path:
    """Return the path of a vocabulary file in `directory` (default: the ``TOKENIZER_DIR`` environment variable)."""
    return Path(directory or os.environ["TOKENIZER_DIR"], filename)


def pack_ids(ids: list[int]) -> bytes:
    """Pack token ids as 32-bit integers for compact caching and fast concatenation."""
    return array("i", ids).tobytes()


def split_into_chunks(texts: pa.Array) -> tuple[pa.DictionaryArray, np.ndarray]:
    """Return the dictionary-encoded chunks of all texts, and each text's first chunk index plus a final end offset.

    A chunk starts at the space before a word, or at a clause delimiter that follows a letter.
    """
    data, offsets = get_text_buffers(texts)
    candidates = np.flatnonzero(data < ord("A"))
    before_word = (data[candidates] == ord(" ")) & STARTS_WORD.take(
        data.take(candidates + 1, mode="clip")
    )
    after_word = ENDS_CLAUSE.take(data[candidates]) & ASCII_LETTER.take(
        data[candidates - 1]
    )
    is_boundary = np.zeros(len(data) + 1, bool)
    is_boundary[candidates], is_boundary[offsets] = before_word | after_word, True
    boundaries = np.flatnonzero(is_boundary)
    chunks = pa.LargeStringArray.from_buffers(
        len(boundaries) - 1, pa.py_buffer(boundaries), pa.py_buffer(data)
    )
    return chunks.dictionary_encode(), boundaries.searchsorted(offsets)


class ChunkedTokenizer(ABC):
    """Base class for tokenizers that can encode the chunks from `split_into_chunks` separately and concatenate them."""

    @abstractmethod
    def encode_chunk(self, chunk: str) -> bytes:
        """Encode one chunk as token ids in the `pack_ids` format."""

    def encode(self, texts: pa.Array) -> Iterator[pa.ListArray]:
        """Yield each text's token ids, one `split_batch` slice at a time. Each distinct chunk is encoded once."""
        batches = [split_into_chunks(texts[part]) for part in split_batch(texts)]
        merged = pa.concat_arrays(
            [chunks.dictionary for chunks, _ in batches]
        ).dictionary_encode()
        encoded = pa.concat_arrays(
            [
                self._encode_each(merged.dictionary[part])
                for part in split_batch(merged.dictionary)
            ]
        )
        indices = merged.indices
        for chunks, chunk_offsets in batches:
            batch_indices = indices[: len(chunks.dictionary)]
            indices = indices[len(chunks.dictionary) :]
            ids, offsets = get_text_buffers(
                encoded.take(batch_indices).take(chunks.indices)
            )
            yield pa.ListArray.from_arrays(
                offsets[chunk_offsets] // 4, ids.view(np.int32)
            )

    def _encode_each(self, chunks: pa.Array) -> pa.Array:
        return pa.array(
            list(map(self.encode_chunk, chunks.to_numpy(zero_copy_only=False))),
            pa.large_binary(),
        )

    def __getstate__(self) -> dict:
        """Exclude cached properties from pickling so that each task builds its own caches."""
        cached = {
            name
            for name in vars(self)
            if isinstance(getattr(type(self), name, None), cached_property)
        }
        return {name: value for name, value in vars(self).items() if name not in cached}
