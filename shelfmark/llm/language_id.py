"""Language identification by cross-parsing entropy (Ziv and Merhav, 1993).

Each text is greedily parsed into the longest phrases that occur in a language's reference text. Fewer phrases, after
adjusting for the size of the reference, indicate a better match.
"""

from collections.abc import Mapping

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from shelfmark.llm.batches import map_texts, get_text_buffers
from shelfmark.llm.corpus import text_or_empty

UNDETERMINED = "und"

# Parsing is vectorized across blocks of this many bytes. Both sizes affect performance only, not the result.
BLOCK_BYTES = 256
WARMUP_BYTES = 64
PADDING, UNSEEN = 0, 1


def normalize_text(text: Column) -> Column:
    """Return the lowercased words separated and padded by single spaces, or an empty string if there are no letters."""
    normalized = F.regexp_replace(
        F.concat(F.lit(" "), F.lower(text), F.lit(" ")), r"[^\p{L}\p{M}]+", " "
    )
    return F.when(text.rlike(r"\p{L}"), normalized).otherwise("")


def build_reference_texts(
    docs: DataFrame,
    sample_rows: int = 400,
    reference_bytes: int = 1 << 16,
    model_bytes: int = 1 << 19,
) -> dict[str, bytes]:
    """Build a reference text for each non-null ``lang`` from documents that contain a letter.

    About `sample_rows` documents per language are sampled by hash, so row order does not matter, and deduplicated.
    Each reference is capped at `reference_bytes`, or less if the total across languages would exceed `model_bytes`.
    """
    labelled = docs.where(F.col("lang").isNotNull())
    max_languages = model_bytes // BLOCK_BYTES
    doc_counts = dict(
        labelled.groupBy("lang").count().limit(max_languages + 1).collect()
    )
    if len(doc_counts) > max_languages:
        raise ValueError(
            f"more than {max_languages} languages do not fit into model_bytes={model_bytes}"
        )
    if not doc_counts:
        return {}
    max_bytes = min(reference_bytes, model_bytes // len(doc_counts))

    n_docs = F.map_from_arrays(
        F.lit(list(doc_counts)), F.lit(list(doc_counts.values()))
    )[F.col("lang")]
    sampled = labelled.where(
        (F.pmod(F.xxhash64("doc_id", "text"), n_docs) < sample_rows)
        & F.col("text").rlike(r"\p{L}")
    )
    sampled = sampled.select(
        "lang", F.left(normalize_text(F.col("text")), F.lit(max_bytes)).alias("text")
    ).distinct()
    # Sort long texts last so that one document does not dominate a reference when shorter ones are available.
    lang_window = Window.partitionBy("lang").orderBy(
        F.length("text") > max_bytes // 8, F.xxhash64("text")
    )
    byte_offset = F.sum(F.octet_length("text")).over(lang_window) - F.octet_length(
        "text"
    )
    parts = (
        sampled.withColumn("before", byte_offset)
        .where(F.col("before") < max_bytes)
        .collect()
    )

    references: dict[str, bytes] = {}
    for part in sorted(parts, key=lambda row: (row.lang, row.before)):
        references[part.lang] = (
            references.get(part.lang, b"") + part.text.encode() + b"\n"
        )[:max_bytes]
    return references


def identify_languages(docs: DataFrame, references: Mapping[str, bytes]) -> DataFrame:
    """Add the predicted language ``lang_pred``, its ``score`` from 0 to 1, and the estimated entropy ``bits_per_byte``.

    Ties are broken by language name. Texts that are null or contain no letters get ``und`` with score 0, as do all
    texts if there are no references.
    """
    langs = sorted(references)
    automata = docs.sparkSession.sparkContext.broadcast(
        [build_transition_table(references[lang]) for lang in langs]
    )
    # The encoding cost of a phrase is its offset in the reference plus one byte for its length.
    phrase_bits = np.log2([len(references[lang]) + 1 for lang in langs]) + 8

    def predict_batch(texts: pa.Array) -> pa.Array:
        data, offsets = get_text_buffers(texts)
        lengths = np.diff(offsets)
        lang_indices = np.full(len(texts), len(langs))
        scores = np.zeros(len(texts))
        entropies = np.zeros(len(texts))
        if langs and (non_empty := lengths > 0).any():
            bits = count_phrases(data, lengths, automata.value)[non_empty] * phrase_bits
            min_bits = bits.min(axis=1)
            lang_indices[non_empty], entropies[non_empty] = (
                bits.argmin(axis=1),
                min_bits / lengths[non_empty],
            )
            scores[non_empty] = 1 / np.exp(
                (min_bits[:, None] - bits) / phrase_bits.mean()
            ).sum(axis=1)
        predictions = pa.array([*langs, UNDETERMINED]).take(lang_indices)
        return pa.StructArray.from_arrays(
            [predictions, scores, entropies], ["lang_pred", "score", "bits_per_byte"]
        )

    result = map_texts(
        normalize_text(text_or_empty()),
        predict_batch,
        "lang_pred string, score double, bits_per_byte double",
    )
    return docs.withColumns(
        {name: result[name] for name in ("lang_pred", "score", "bits_per_byte")}
    )


def build_suffix_automaton(reference: bytes) -> list[dict[int, int]]:
    """Build the minimal suffix automaton's transitions. Paths from state 0 are exactly the reference's substrings."""
    transitions: list[dict[int, int]] = [{}]
    suffix_links, lengths, last = [-1], [0], 0
    for symbol in reference:
        state, last = last, len(transitions)
        transitions.append({})
        lengths.append(lengths[state] + 1)
        suffix_links.append(0)
        while state >= 0 and symbol not in transitions[state]:
            transitions[state][symbol] = last
            state = suffix_links[state]
        if state < 0:
            continue
        target = suffix_links[last] = transitions[state][symbol]
        if lengths[target] > lengths[state] + 1:
            clone = len(transitions)
            transitions.append(dict(transitions[target]))
            lengths.append(lengths[state] + 1)
            suffix_links.append(suffix_links[target])
            suffix_links[target] = suffix_links[last] = clone
            while state >= 0 and transitions[state].get(symbol) == target:
                transitions[state][symbol] = clone
                state = suffix_links[state]
    return transitions


def build_transition_table(reference: bytes) -> tuple[np.ndarray, np.ndarray]:
    """Build a byte-to-column mapping and a flat transition table that restarts whenever a match cannot be extended.

    Each entry is twice the offset of the next state's row, plus 1 if the byte starts a new phrase.
    """
    transitions = build_suffix_automaton(reference)
    alphabet = sorted(set(reference) - {PADDING})
    columns = np.full(256, UNSEEN, np.uint8)
    columns[PADDING], columns[alphabet] = PADDING, np.arange(len(alphabet)) + 2
    width = len(alphabet) + 2

    edges = [
        (state, symbol, target)
        for state, targets in enumerate(transitions)
        for symbol, target in targets.items()
    ]
    states, symbols, targets = np.array(edges, np.int32).reshape(-1, 3).T
    table = np.zeros((len(transitions), width), np.int32)
    table[states, columns[symbols]] = 2 * width * targets
    table[0] += 1
    table = np.where(table == 0, table[0], table)
    table[:, PADDING] = 0
    return columns, table.ravel()


def count_phrases(
    data: np.ndarray, lengths: np.ndarray, automata: list[tuple[np.ndarray, np.ndarray]]
) -> np.ndarray:
    """Count the phrases in each text concatenated in `data`, for each automaton from `build_transition_table`."""
    n_blocks = -(-lengths // BLOCK_BYTES)
    padded = np.full(n_blocks.sum() * BLOCK_BYTES, PADDING, np.uint8)
    for text, start in zip(
        np.split(data, np.cumsum(lengths)),
        (np.cumsum(n_blocks) - n_blocks) * BLOCK_BYTES,
    ):
        padded[start : start + len(text)] = text
    blocks = np.ascontiguousarray(padded.reshape(-1, BLOCK_BYTES).T)
    text_indices = np.repeat(np.arange(len(lengths)), n_blocks)
    is_continuation = np.diff(text_indices, prepend=-1) == 0
    phrase_counts = (
        _count_phrases_per_block(blocks, is_continuation, *automaton)
        for automaton in automata
    )
    return np.column_stack(
        [np.bincount(text_indices, counts, len(lengths)) for counts in phrase_counts]
    )


def _count_phrases_per_block(
    blocks: np.ndarray,
    is_continuation: np.ndarray,
    columns: np.ndarray,
    table: np.ndarray,
) -> np.ndarray:
    """Count the phrases that start in each block (a column of `blocks`), as if each text were parsed sequentially.

    Greedy parses from different offsets converge quickly, so the `WARMUP_BYTES` before a block almost always predict
    its start state. Mispredicted blocks are reparsed sequentially.
    """

    def parse_blocks(
        rows: np.ndarray, states: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        counts = np.zeros(len(states), np.int32)
        for symbols in rows:
            entries = table.take(states + columns.take(symbols))
            counts += entries & 1
            states = entries >> 1
        return counts, states

    _, warmup_states = parse_blocks(
        blocks[-WARMUP_BYTES:], np.zeros(len(is_continuation), np.int32)
    )
    predicted_states = np.roll(warmup_states, 1) * is_continuation
    phrase_counts, end_states = parse_blocks(blocks, predicted_states)

    predicted_states = predicted_states.tolist()
    end_states = end_states.tolist()
    get_entry = table.item
    for block in np.flatnonzero(is_continuation).tolist():
        if (state := end_states[block - 1]) != predicted_states[block]:
            count = 0
            for column in columns.take(blocks[:, block]).tolist():
                entry = get_entry(state + column)
                state, count = entry >> 1, count + (entry & 1)
            phrase_counts[block], end_states[block] = count, state
    return phrase_counts
