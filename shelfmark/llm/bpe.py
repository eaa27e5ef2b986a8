"""Byte-pair encoding (BPE) and decoding of text columns using a ``tokenizer.json`` vocabulary."""

import json
import unicodedata
from collections.abc import Callable, Iterator
from functools import cached_property, partial
from heapq import heapify, heappop, heappush
from itertools import count, pairwise
from pathlib import Path

import pyarrow as pa
import pyarrow.compute as pc
import regex
from pyspark.sql import Column, DataFrame
from tokenizers import Tokenizer

from shelfmark.llm.batches import map_batches, map_slices, sanitize_text
from shelfmark.llm.chunks import ChunkedTokenizer, split_into_chunks, pack_ids

# Default pre-tokenization pattern for byte-level vocabularies that do not define their own.
BYTE_LEVEL_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)

# Bytes that a byte-level vocabulary maps to the same code point. The rest map to U+0100 onwards, in order.
VISIBLE_BYTES = frozenset([*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)])

NO_SYMBOL = -1

WORD_CACHE_SIZE = 1 << 19
MAX_CACHED_WORD_LENGTH = 64


class BytePairCodec(ChunkedTokenizer):
    """Byte-level BPE tokenizer with an optional end-of-word suffix.

    Special tokens in the input are mapped to their ids. No special tokens are added, and the output is not truncated
    or padded. Raises `ValueError` if the config requires any other ``tokenizer.json`` feature.
    """

    def __init__(self, config: dict):
        model = config["model"]
        added_tokens = config.get("added_tokens", [])
        _require_supported(model["type"] == "BPE", "models other than BPE")
        for option in ("dropout", "continuing_subword_prefix", "ignore_merges"):
            _require_supported(not model.get(option), option)
        for option in ("single_word", "lstrip", "rstrip", "normalized"):
            _require_supported(
                not any(token.get(option) for token in added_tokens),
                f"special tokens with {option}",
            )

        self._special = {token["content"]: token["id"] for token in added_tokens}
        special_tokens = sorted(self._special, key=len, reverse=True)
        self._special_pattern = regex.compile(
            f"({'|'.join(map(regex.escape, special_tokens)) or '(?!)'})"
        )
        self._normalizers = [
            _build_normalizer(step)
            for step in _get_steps(config["normalizer"], "normalizers")
        ]
        self._word_pattern = regex.compile(
            _word_pattern(_get_steps(config["pre_tokenizer"], "pretokenizers"))
        )
        self._text_stages = {
            stage: config[stage] for stage in ("normalizer", "pre_tokenizer")
        }
        chunked_words = [
            word for chunk in ("a", ". ", " b") for word in self._words(chunk)
        ]
        _require_supported(
            self._words("a.  b") == chunked_words,
            "words that span a space or a full stop",
        )
        chunks, _ = split_into_chunks(pa.array(special_tokens, pa.string()))
        _require_supported(
            len(chunks) == len(special_tokens), "special tokens of several words"
        )

        vocab = model["vocab"]
        word_suffix = model.get("end_of_word_suffix") or ""
        code_points = count(0x100)
        byte_to_char = [
            chr(byte if byte in VISIBLE_BYTES else next(code_points))
            for byte in range(256)
        ]
        self._inner_ids = [vocab[char] for char in byte_to_char]
        self._final_ids = [vocab[char + word_suffix] for char in byte_to_char]
        pairs = [
            pair.split(" ") if isinstance(pair, str) else pair
            for pair in model["merges"]
        ]
        self._merges = [
            (vocab[left], vocab[right], vocab[left + right]) for left, right in pairs
        ]

        decoder = (config.get("decoder") or {}).get("type")
        _require_supported(decoder in (None, "ByteLevel"), f"the decoder {decoder}")
        self._separator = b"" if decoder else b" "
        char_to_byte = {char: byte for byte, char in enumerate(byte_to_char)}
        tokens = {
            idx: bytes(map(char_to_byte.get, text)) if decoder else text.encode()
            for text, idx in vocab.items()
        }
        tokens |= {idx: token.encode() for token, idx in self._special.items()}
        self._strings = pa.array(
            [tokens.get(idx, b"") for idx in range(max(tokens) + 1)], pa.binary()
        )

    @classmethod
    def load(cls, path: str | Path) -> "BytePairCodec":
        """Load a ``tokenizer.json`` file on the driver. Executors do not need a copy of the file."""
        return cls(json.loads(Path(path).read_text(encoding="utf-8")))

    def encode_chunk(self, chunk: str) -> bytes:
        """Encode a chunk of text as packed token ids."""
        text, *rest = self._special_pattern.split(chunk)
        parts = list(map(self._encode_word, self._words(text)))
        for special_token, text in zip(rest[::2], rest[1::2]):
            parts += [
                pack_ids([self._special[special_token]]),
                *map(self._encode_word, self._words(text)),
            ]
        return b"".join(parts)

    def merge(self, symbols: list[int]) -> list[int]:
        """Apply BPE merges in O(n log n), lowest rank first, breaking ties by leftmost position.

        Symbols are stored in a doubly linked list. Heap entries invalidated by an earlier merge are skipped when
        popped. A single `NO_SYMBOL` sentinel follows the last symbol and, at index -1, precedes the first. Each entry
        packs rank and position into one integer, which is smaller and faster to compare than a tuple.
        """
        get_rank = self._ranks.get
        merges = self._merges
        size = len(symbols)
        heap = [
            rank * size + pos
            for pos, rank in enumerate(map(get_rank, pairwise(symbols)))
            if rank is not None
        ]
        heapify(heap)
        prev_pos = list(range(-1, size))
        next_pos = list(range(1, size + 1))
        symbols = [*symbols, NO_SYMBOL]
        while heap:
            rank, left = divmod(heappop(heap), size)
            left_id, right_id, merged_id = merges[rank]
            if symbols[left] != left_id or symbols[right := next_pos[left]] != right_id:
                continue
            symbols[left], symbols[right] = merged_id, NO_SYMBOL
            preceding = prev_pos[left]
            following = next_pos[right]
            next_pos[left], prev_pos[following] = following, left
            if (rank := get_rank((symbols[preceding], merged_id))) is not None:
                heappush(heap, rank * size + preceding)
            if (rank := get_rank((merged_id, symbols[following]))) is not None:
                heappush(heap, rank * size + left)
        return [symbol for symbol in symbols if symbol != NO_SYMBOL]

    def decode(self, ids: pa.ListArray) -> pa.Array:
        """Decode each list of ids by concatenating its tokens, separated by spaces if no decoder is configured.

        Null lists decode to empty strings, null and unknown ids are skipped, and invalid UTF-8 becomes U+FFFD.
        """
        flat_ids = ids.flatten().fill_null(NO_SYMBOL)
        is_valid = pc.and_(
            pc.greater_equal(flat_ids, 0), pc.less(flat_ids, len(self._strings))
        )
        row_indices = ids.value_parent_indices().filter(is_valid).to_numpy()
        offsets = row_indices.searchsorted(range(len(ids) + 1))
        tokens = pa.ListArray.from_arrays(
            offsets, self._strings.take(flat_ids.filter(is_valid))
        )
        joined = pc.binary_join(tokens, self._separator).to_pylist()
        return pa.array([text.decode(errors="replace") for text in joined], pa.string())

    def _words(self, text: str) -> list[str]:
        if not text.isascii() and "Cn" in map(unicodedata.ucd_3_2_0.category, text):
            return self._words_with_recent_characters(text)
        for normalize in self._normalizers:
            text = normalize(text)
        return self._word_pattern.findall(text)

    def _words_with_recent_characters(self, text: str) -> list[str]:
        """Normalize and pre-tokenize text containing characters added after Unicode 3.2.

        Python, ``regex`` and ``tokenizers`` use different Unicode versions, which agree on the 3.2 character set.
        For newer characters, only ``tokenizers`` produces the words that the vocabulary expects.
        """
        tokenizer = self._splitter
        if tokenizer.normalizer is not None:
            text = tokenizer.normalizer.normalize_str(text)
        return [
            text[start:end]
            for _, (start, end) in tokenizer.pre_tokenizer.pre_tokenize_str(text)
        ]

    def _encode_word(self, word: str) -> bytes:
        cache = self._known_words
        if (ids := cache.get(word)) is None:
            data = word.encode()
            ids = pack_ids(
                self.merge(
                    [
                        *map(self._inner_ids.__getitem__, data[:-1]),
                        self._final_ids[data[-1]],
                    ]
                )
            )
            if len(cache) >= WORD_CACHE_SIZE:
                cache.clear()
            if len(data) <= MAX_CACHED_WORD_LENGTH:
                cache[word] = ids
        return ids

    @cached_property
    def _splitter(self) -> Tokenizer:
        return Tokenizer.from_str(
            json.dumps(
                self._text_stages
                | {"model": {"type": "BPE", "vocab": {}, "merges": []}}
            )
        )

    @cached_property
    def _known_words(self) -> dict[str, bytes]:
        return {}

    @cached_property
    def _ranks(self) -> dict[tuple[int, int], int]:
        return {
            (left, right): rank for rank, (left, right, _) in enumerate(self._merges)
        }


def encode(text: Column | str, codec: BytePairCodec) -> Column:
    """Encode a text column as token ids. Null text produces no tokens."""
    return map_batches(sanitize_text(text), codec.encode, "array<int>")


def decode(ids: Column | str, codec: BytePairCodec) -> Column:
    """Decode a column of token ids to text. See `BytePairCodec.decode`."""
    return map_slices(ids, codec.decode, "string")


def encode_and_decode(docs: DataFrame, codec: BytePairCodec) -> DataFrame:
    """Add token ``ids`` and their ``decoded`` text to each document, in one pass without a shuffle."""

    def round_trip(texts: pa.Array) -> Iterator[pa.Array]:
        for ids in codec.encode(texts):
            yield pa.StructArray.from_arrays(
                [ids, codec.decode(ids)], ["ids", "decoded"]
            )

    result = map_batches(
        sanitize_text("text"), round_trip, "ids array<int>, decoded string"
    )
    return docs.withColumns({"ids": result["ids"], "decoded": result["decoded"]})


def _require_supported(is_supported: bool, feature: str) -> None:
    if not is_supported:
        raise ValueError(
            f"this tokenizer definition needs what is not supported: {feature}"
        )


def _get_steps(stage: dict | None, steps_key: str) -> list[dict]:
    if not stage:
        return []
    return stage[steps_key] if stage["type"] == "Sequence" else [stage]


def _build_normalizer(step: dict) -> Callable[[str], str]:
    match step:
        case {"type": "NFC" | "NFD" as form}:
            return partial(unicodedata.normalize, form)
        case {"type": "Lowercase"}:
            # This normalizer lowercases each character independently, so capital sigma never becomes final sigma.
            return lambda text: text.replace("Σ", "σ").lower()
        case {"type": "Replace", "pattern": {"Regex": r"\s+"}, "content": " "}:
            return partial(regex.compile(r"\s\s+|[^\S ]").sub, " ")
    raise ValueError(
        f"this tokenizer definition needs a normalizer that is not supported: {step}"
    )


def _word_pattern(steps: list[dict]) -> str:
    match steps:
        case [{"type": "ByteLevel", "add_prefix_space": False, "use_regex": True}]:
            return BYTE_LEVEL_PATTERN
        case [
            {
                "type": "Split",
                "pattern": {"Regex": pattern},
                "behavior": "Removed",
                "invert": True,
            },
            {"type": "ByteLevel", "add_prefix_space": False, "use_regex": False},
        ]:
            return pattern
    raise ValueError(
        f"this tokenizer definition needs a pre-tokenizer that is not supported: {steps}"
    )
