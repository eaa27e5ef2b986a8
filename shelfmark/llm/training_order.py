"""Store the tokenised corpus as binary shards in training order, so that a trainer can read sequentially.

The documents, each followed by an end-of-text token, are concatenated into one stream and split into fixed-length
sequences. A keyed permutation assigns each sequence a *slot*, and each shard holds a range of slots:

    <target>/shards/shard=<slot // sequences_per_shard>/part-*   fixed-stride records, sorted by slot
    <target>/documents/                                          Parquet: each document's offset in the stream
    <target>/_layout.json                                        the `ShardLayout`; written last

A record is little-endian: the sequence's index in the stream (8 bytes), its token count excluding padding (4 bytes),
the token ids, and `RECORD_END`. To resume, a reader needs only its next slot; see `ShardLayout.locate`.
"""

import base64
import json
from collections.abc import Iterable, Iterator
from contextlib import contextmanager
from dataclasses import asdict, dataclass
from functools import cached_property
from itertools import cycle, pairwise
from pathlib import Path

import numpy as np
import pyarrow as pa
import regex
import tiktoken
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from shelfmark.functions.arrays import indices
from shelfmark.llm.batches import map_batches, split_batch, sanitize_text
from shelfmark.llm.bpe import BYTE_LEVEL_PATTERN
from shelfmark.llm.chunks import ChunkedTokenizer, pack_ids
from shelfmark.llm.corpus import row_key
from shelfmark.llm.feistel import FeistelPermutation
from shelfmark.operators.joins import lookup_table
from shelfmark.sources.files import Folder, escape_glob, empty_dataframe
from shelfmark.sources.scratch import materialize

LAYOUT_FILE = "_layout.json"

# Spark's text writer passes bytes through and ends each row with this terminator. Using that writer gives the shards
# Spark's commit protocol on any file system, and the terminator lets a reader verify record alignment.
RECORD_END = "END\n"

MAX_WRITE_TASKS = 100_000

# Three numbers are broadcast per input file split. At Spark's default split size, this limit covers 256 TB.
MOST_SPLITS = 2_000_000

# Matches the pre-token `BYTE_LEVEL_PATTERN` yields for a long whitespace run, which could overflow tiktoken's stack.
LONG_WHITESPACE_CHARS = 1000
LONG_WHITESPACE_PATTERN = regex.compile(
    rf"(?<!\s)(\s{{{LONG_WHITESPACE_CHARS},}})(?!\S)"
)


class RankTokenizer(ChunkedTokenizer):
    """A byte-level tokenizer loaded from a ``.tiktoken`` file. The end-of-text id is the highest rank plus one."""

    def __init__(self, path: str | Path):
        lines = map(bytes.split, Path(path).read_bytes().splitlines())
        self._ranks = {base64.b64decode(token): int(rank) for token, rank in lines}
        self.end_of_text = max(self._ranks.values()) + 1

    def encode_chunk(self, chunk: str) -> bytes:
        """Encode a chunk of text as packed token ids. Never emits special tokens."""
        if len(chunk) >= LONG_WHITESPACE_CHARS:
            parts = zip(
                cycle([self.encoding, self._for_single_words]),
                LONG_WHITESPACE_PATTERN.split(chunk),
            )
            return b"".join(
                pack_ids(encoding.encode_ordinary(part)) for encoding, part in parts
            )
        encoding = (
            self._for_single_words
            if chunk.removeprefix(" ").isalpha()
            else self.encoding
        )
        return pack_ids(encoding.encode_ordinary(chunk))

    @cached_property
    def encoding(self) -> tiktoken.Encoding:
        """The ``tiktoken`` encoding for this vocabulary."""
        return tiktoken.Encoding(
            "ranks",
            pat_str=BYTE_LEVEL_PATTERN,
            mergeable_ranks=self._ranks,
            special_tokens={},
        )

    @cached_property
    def _for_single_words(self) -> tiktoken.Encoding:
        """The same encoding without pre-tokenisation, which accounts for a third of the cost."""
        return tiktoken.Encoding(
            "words", pat_str="(?s).+", mergeable_ranks=self._ranks, special_tokens={}
        )


@dataclass(frozen=True)
class ShardLayout:
    """The metadata needed to read a set of shards."""

    key: str
    n_tokens: int
    sequence_length: int
    sequences_per_shard: int
    end_of_text: int

    @property
    def n_sequences(self) -> int:
        """The number of sequences, which is also the number of slots."""
        return -(-self.n_tokens // self.sequence_length)

    @property
    def token(self) -> np.dtype:
        """The dtype of a token id: 16 bits if the vocabulary fits, otherwise 32."""
        return np.dtype("<u2" if self.end_of_text < 1 << 16 else "<u4")

    @property
    def record(self) -> np.dtype:
        """The dtype of a record, suitable for ``np.memmap``. Its ``itemsize`` is the stride."""
        tokens_field = ("tokens", self.token, (self.sequence_length,))
        return np.dtype(
            [
                ("sequence", "<i8"),
                ("n_tokens", "<i4"),
                tokens_field,
                ("end", f"S{len(RECORD_END)}"),
            ]
        )

    @property
    def permutation(self) -> FeistelPermutation:
        """The invertible mapping from sequence indices to slots."""
        return FeistelPermutation(self.n_sequences, self.key)

    def locate(self, slot: int) -> tuple[int, int]:
        """Return the shard and byte offset of a slot's record."""
        shard, record_index = divmod(slot, self.sequences_per_shard)
        return shard, record_index * self.record.itemsize


def write_training_shards(
    docs: DataFrame,
    tokenizer: RankTokenizer,
    target: str,
    key: str = "epoch-0",
    sequence_length: int = 2048,
    sequences_per_shard: int = 4096,
    order: str = "id",
) -> ShardLayout:
    """Write training shards to the directory `target`, which must not already contain any.

    `order` sets the document order in the stream. With either option, the output is independent of the partitioning:

    - ``id`` accepts any DataFrame. It sorts by id (nulls first) and then by text hash, and deduplicates rows that match
      on both. A large corpus is shuffled twice: as text to join with its offsets, and then as tokens.
    - ``stored`` requires a Parquet scan, optionally filtered. It sorts by file name and row index, and keeps duplicate
      rows. A task needs only its split's offset, so no text is shuffled. Prefer it for a large corpus.

    A null or empty text contributes only its end-of-text token, which also pads the last sequence. Empty input produces
    no shards. Texts are tokenised twice, the first time only for counts, to avoid storing a second copy of every token.
    """
    spark = docs.sparkSession
    texts = _with_sort_key(docs, order)
    n_tokens = (
        map_batches(
            "text",
            lambda batch: (ids.value_lengths() for ids in tokenizer.encode(batch)),
            "int",
        )
        + 1
    )
    with _pin_file_splits(spark):
        doc_offsets = _compute_stream_offsets(
            texts.withColumn("n_tokens", n_tokens).drop("text")
        )
        total_tokens = doc_offsets.agg(F.sum("n_tokens")).first()[0] or 0
        layout = ShardLayout(
            key,
            total_tokens,
            sequence_length,
            sequences_per_shard,
            tokenizer.end_of_text,
        )
        records = _build_records(
            _split_into_slots(
                _with_start_offsets(texts, doc_offsets), tokenizer, layout
            ),
            layout,
        )
        writer = records.write.partitionBy("shard").options(
            lineSep=RECORD_END, compression="none", maxRecordsPerFile=0
        )
        writer.text(f"{target}/shards")
    doc_offsets.select("doc_id", "start", "n_tokens").write.parquet(
        f"{target}/documents"
    )
    Folder(spark, target).write_text(LAYOUT_FILE, json.dumps(asdict(layout)))
    return layout


def read_layout(spark: SparkSession, target: str) -> ShardLayout:
    """Read the shard layout from `target`. The layout file exists only once all shards are written."""
    return ShardLayout(**json.loads(Folder(spark, target).read_text(LAYOUT_FILE)))


def read_training_shards(
    spark: SparkSession, target: str, first_slot: int = 0
) -> DataFrame:
    """Read the records starting at `first_slot`, without opening earlier shards.

    The columns are ``slot``, ``shard``, ``byte_offset``, ``sequence``, ``n_tokens`` and the padded ``tokens`` as bytes.
    """
    layout = read_layout(spark, target)
    if layout.n_sequences:
        files = spark.read.format("binaryFile").load(escape_glob(f"{target}/shards"))
    else:
        files = empty_dataframe(spark, "length BIGINT, content BINARY, shard BIGINT")
    files = files.where(F.col("shard") >= layout.locate(first_slot)[0]).withColumn(
        "shard", F.col("shard").cast("long")
    )
    stride = layout.record.itemsize
    records = files.withColumn(
        "place", F.explode(indices((F.col("length") / stride).cast("int")))
    )
    record_offset = F.col("place") * stride

    def extract_field(name: str) -> Column:
        dtype, field_offset = layout.record.fields[name]
        return F.substring("content", record_offset + field_offset + 1, dtype.itemsize)

    return records.select(
        (F.col("shard") * layout.sequences_per_shard + F.col("place")).alias("slot"),
        "shard",
        record_offset.cast("long").alias("byte_offset"),
        _from_little_endian(extract_field("sequence"), 8).alias("sequence"),
        _from_little_endian(extract_field("n_tokens"), 4).alias("n_tokens"),
        extract_field("tokens").alias("tokens"),
    ).where(F.col("slot") >= first_slot)


def _compute_stream_offsets(token_counts: DataFrame) -> DataFrame:
    """Deduplicate rows and add ``start``, a range-partitioned exclusive prefix sum of ``n_tokens`` in ``key`` order."""
    token_counts = materialize(token_counts.distinct())
    partitioned = materialize(
        token_counts.repartitionByRange("key").withColumn(
            "range", F.spark_partition_id()
        )
    )

    def sum_preceding(window: Window) -> Column:
        return F.sum("n_tokens").over(
            window.rowsBetween(Window.unboundedPreceding, 0)
        ) - F.col("n_tokens")

    # One row per shuffle partition, so both the unpartitioned window and the broadcast are bounded.
    range_totals = partitioned.groupBy("range").agg(F.sum("n_tokens").alias("n_tokens"))
    range_offsets = F.broadcast(
        range_totals.select(
            "range", sum_preceding(Window.orderBy("range")).alias("base")
        )
    )
    start = F.col("base") + sum_preceding(Window.partitionBy("range").orderBy("key"))
    return materialize(
        partitioned.join(range_offsets, "range").select(
            *token_counts.columns, start.alias("start")
        )
    )


def _with_sort_key(docs: DataFrame, order: str) -> DataFrame:
    """Select ``doc_id``, ``text``, the stream's sort ``key`` and, for stored order, the file ``split``."""
    text = sanitize_text("text").alias("text")
    if order == "id":
        return docs.select("doc_id", text, row_key().alias("key"))
    if order != "stored":
        raise ValueError(f"order is 'id' or 'stored', not {order!r}")
    metadata = docs.metadataColumn("_metadata")
    key = F.struct(metadata.file_path.alias("file"), metadata.row_index.alias("row"))
    split = F.xxhash64(metadata.file_path, metadata.file_block_start)
    return docs.select("doc_id", text, key.alias("key"), split.alias("split"))


def _with_start_offsets(texts: DataFrame, doc_offsets: DataFrame) -> DataFrame:
    """Return each ``text`` with either its own ``start``, or its ``row`` and split's ``start`` and ``first_row``."""
    if "split" in texts.columns:
        splits = doc_offsets.groupBy("split").agg(
            F.min("start").alias("start"), F.min("key.row").alias("first_row")
        )
        if splits.count() <= MOST_SPLITS:
            return texts.join(F.broadcast(splits), "split", "left").select(
                "text", "key.row", "start", "first_row"
            )
    offset_lookup = lookup_table(
        doc_offsets.select("key", "start"), 48 + F.octet_length(F.to_json("key"))
    )
    return texts.join(offset_lookup, "key").select("text", "start")


@contextmanager
def _pin_file_splits(spark: SparkSession) -> Iterator[None]:
    """Keep file splits stable across scans. By default they depend on the core count, which executor loss changes."""
    conf_key = "spark.sql.files.minPartitionNum"
    if was_unset := spark.conf.get(conf_key, None) is None:
        spark.conf.set(conf_key, spark.sparkContext.defaultParallelism)
    try:
        yield
    finally:
        if was_unset:
            spark.conf.unset(conf_key)


class _SplitCursor:
    """Tracks the stream offset as a task reads its splits, so that each text starts where the previous one ends."""

    def __init__(self) -> None:
        self._split_start = None
        self._row = -1
        self._position = 0

    def starts(self, batch: pa.RecordBatch, ids: pa.ListArray) -> Iterator[int]:
        """Yield the start offset of each row in the task's next `batch`, given the token `ids` of its texts."""
        columns = (
            batch["row"],
            batch["start"],
            batch["first_row"],
            ids.value_lengths(),
        )
        for row, split_start, first_row, n_ids in zip(
            *(column.to_pylist() for column in columns)
        ):
            if row == first_row and split_start != self._split_start:
                self._split_start = self._position = split_start
            elif (
                split_start is None
                or split_start != self._split_start
                or row <= self._row
            ):
                raise ValueError(
                    "order='stored' needs the rows as they are read from files that do not change"
                )
            yield self._position
            self._row, self._position = row, self._position + n_ids + 1


def _split_into_slots(
    texts: DataFrame, tokenizer: RankTokenizer, layout: ShardLayout
) -> DataFrame:
    """Tokenise documents and split them at sequence boundaries into ``slot``, stream ``start`` and ``tokens`` rows."""
    seq_len = layout.sequence_length
    permutation = layout.permutation
    by_split = "first_row" in texts.columns

    def build_segments(
        document_starts: Iterable[int], ids: pa.ListArray
    ) -> pa.RecordBatch:
        offsets = ids.offsets.to_numpy()
        tokens = np.insert(
            ids.values.to_numpy().astype(layout.token), offsets[1:], layout.end_of_text
        )
        bounds = pairwise((offsets + np.arange(len(offsets))).tolist())
        starts, segments = [], []
        for doc_start, (begin, end) in zip(document_starts, bounds, strict=True):
            for low, high in pairwise(
                [
                    begin,
                    *range(begin + seq_len - doc_start % seq_len, end, seq_len),
                    end,
                ]
            ):
                starts.append(doc_start + low - begin)
                segments.append(tokens[low:high].tobytes())
        slots = permutation.forward(np.array(starts) // seq_len)
        return pa.record_batch({"slot": slots, "start": starts, "tokens": segments})

    def segment_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        cursor = _SplitCursor()
        for batch in batches:
            for part, ids in zip(
                split_batch(batch["text"]), tokenizer.encode(batch["text"])
            ):
                yield build_segments(
                    (
                        cursor.starts(batch[part], ids)
                        if by_split
                        else batch["start"][part].to_pylist()
                    ),
                    ids,
                )

    return texts.mapInArrow(segment_partition, "slot long, start long, tokens binary")


def _build_records(segments: DataFrame, layout: ShardLayout) -> DataFrame:
    """Assemble segments into ``shard`` and ``record`` rows, giving each task a range of whole shards in slot order.

    Slots are dense, so partition boundaries are computed directly. Sampling for them would tokenise the corpus again.
    """
    n_shards = max(1, -(-layout.n_sequences // layout.sequences_per_shard))
    n_tasks = min(n_shards, MAX_WRITE_TASKS)
    segments = segments.withColumn(
        "shard", F.expr(f"slot DIV {layout.sequences_per_shard}")
    )
    segments = segments.withColumn(
        "task", F.expr(f"int(shard * {n_tasks} DIV {n_shards})")
    )
    parts = F.sort_array(
        F.collect_set(F.expr("struct(start, string(tokens) AS ids)"))
    ).alias("parts")
    sequences = (
        segments.repartitionById(n_tasks, "task")
        .groupBy("task", "shard", "slot")
        .agg(parts)
    )
    sequences = sequences.selectExpr(
        "shard",
        "slot",
        f"parts[0].start DIV {layout.sequence_length} AS sequence",
        "binary(concat_ws('', parts.ids)) AS tokens",
    )

    bytes_per_token = layout.token.itemsize
    padding = F.lit(np.array(layout.end_of_text, layout.token).tobytes())
    record = F.concat(
        _to_little_endian(F.col("sequence"), 8),
        _to_little_endian((F.octet_length("tokens") / bytes_per_token).cast("long"), 4),
        F.rpad("tokens", layout.sequence_length * bytes_per_token, padding),
    )
    return sequences.sortWithinPartitions("shard", "slot").select(
        "shard", record.cast("string").alias("record")
    )


def _reverse_bytes(data: Column, n_bytes: int) -> Column:
    return F.concat(
        *(F.substring(data, position, 1) for position in range(n_bytes, 0, -1))
    )


def _to_little_endian(number: Column, n_bytes: int) -> Column:
    return _reverse_bytes(F.unhex(F.lpad(F.hex(number), 2 * n_bytes, "0")), n_bytes)


def _from_little_endian(data: Column, n_bytes: int) -> Column:
    return F.conv(F.hex(_reverse_bytes(data, n_bytes)), 16, 10).cast("long")
