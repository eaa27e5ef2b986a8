"""Readers for gzipped, pipe-delimited files. Each uses its own header and is stream-decompressed once on executors."""

from collections import defaultdict
from collections.abc import Callable, Sequence
from concurrent.futures import ThreadPoolExecutor
from contextlib import AbstractContextManager
from posixpath import basename, dirname
from typing import TypeVar
from uuid import uuid4

from pyspark.sql import DataFrame, DataFrameReader, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructType

from shelfmark.operators.columns import union_batches
from shelfmark.session import lowered_settings
from shelfmark.sources.files import (
    CONCURRENT_CALLS,
    HIDDEN_PREFIXES,
    Folder,
    escape_glob,
    empty_dataframe,
)
from shelfmark.sources.stored import InputFile

SEPARATOR = "|"

# Quoted fields may span lines, and embedded quotes are escaped by doubling. Backslashes are literal.
CSV_OPTIONS = {"sep": SEPARATOR, "header": True, "multiLine": True, "escape": '"'}

# The gzip trailer holds the CRC-32 and size of the uncompressed data.
GZIP_TRAILER_BYTES = 8

LISTING_PARALLELISM_KEY = "spark.sql.sources.parallelPartitionDiscovery.parallelism"

# Estimated file open cost and maximum partition size (about 200,000 lines), in compressed bytes.
SCAN_LIMITS = {
    "spark.sql.files.openCostInBytes": 16 << 10,
    "spark.sql.files.maxPartitionBytes": 8 << 20,
}

Result = TypeVar("Result")


def read_gzip_delimited(
    spark: SparkSession, paths: Sequence[str], columns: Sequence[str]
) -> DataFrame:
    """Read every data line in the files, returning ``file_name`` and the lowercase `columns` as strings.

    Columns are resolved by name, regardless of order or case. Missing columns and empty fields are null, and extra
    columns are dropped. Spark maps CSV fields by position, so each distinct header gets its own scan. Header
    detection reads only the first block of each file.
    """
    paths_by_layout = defaultdict(list)
    for path, header in _map_files(spark, paths, Folder.first_gzip_line).items():
        if header:
            paths_by_layout[
                header,
                path.endswith(".gz") and not basename(path).startswith(HIDDEN_PREFIXES),
            ].append(path)
    batches = [
        empty_dataframe(
            spark, ", ".join(f"`{name}` STRING" for name in ["file_name", *columns])
        )
    ]
    for (header, is_directly_readable), batch_paths in paths_by_layout.items():
        schema = _schema_from_header(header)
        lines_df = (_read_csv if is_directly_readable else _read_under_aliases)(
            spark, batch_paths, schema
        )
        batches.append(
            lines_df.select(
                "file_name", *(column for column in columns if column in schema.names)
            )
        )
    return union_batches(batches)


def balanced_scans(spark: SparkSession) -> AbstractContextManager[None]:
    """Temporarily tune file partitioning so that scan tasks read roughly equal numbers of lines.

    Spark's default file open cost of 4 MB far exceeds the size of most deliveries, and it assigns the largest files
    first. Each task would therefore get the same number of files, making the one with the largest files a straggler.
    """
    return lowered_settings(spark, SCAN_LIMITS)


def fingerprint_files(
    spark: SparkSession, paths: Sequence[str]
) -> dict[str, InputFile]:
    """Return the name, size and checksum of each gzip file, keyed by path. Only the gzip trailer is read."""

    def read_fingerprint(folder: Folder, name: str) -> InputFile:
        size, trailer = folder.size_and_tail(name, GZIP_TRAILER_BYTES)
        return InputFile(name, size, trailer.hex())

    return _map_files(spark, paths, read_fingerprint)


def _map_files(
    spark: SparkSession, paths: Sequence[str], func: Callable[[Folder, str], Result]
) -> dict[str, Result]:
    paths = sorted(set(paths))
    folders = {path: Folder(spark, path) for path in set(map(dirname, paths))}
    with ThreadPoolExecutor(CONCURRENT_CALLS) as pool:
        return dict(
            zip(
                paths,
                pool.map(
                    lambda path: func(folders[dirname(path)], basename(path)), paths
                ),
            )
        )


def _schema_from_header(header: str) -> StructType:
    schema = StructType()
    for i, raw_name in enumerate(header.split(SEPARATOR)):
        name = raw_name.strip(' "').lower()
        schema.add(
            name if name not in ("", "file_name", *schema.names) else f"_c{i}",
            StringType(),
        )
    return schema


def _read_csv(
    spark: SparkSession, paths: Sequence[str], schema: StructType
) -> DataFrame:
    lines_df = _scan(spark, spark.read, [escape_glob(path) for path in paths], schema)
    name = F.col("_metadata.file_name")
    decoded_name = F.expr("url_decode(replace(_metadata.file_name, '+', '%2B'))")
    return lines_df.withColumn(
        "file_name", F.when(name.contains("%"), decoded_name).otherwise(name)
    )


def _read_under_aliases(
    spark: SparkSession, paths: Sequence[str], schema: StructType
) -> DataFrame:
    """Read files through a Hadoop ViewFS mount table that exposes each as its hex-encoded name plus ``.gz``.

    This is needed because Spark infers the codec from the extension and skips names that start with ``_`` or ``.``.
    """
    mount_table = f"deliveries-{uuid4().hex}"
    aliases = {
        f"/{i}/{basename(path).encode().hex()}.gz": path for i, path in enumerate(paths)
    }
    mounts = {
        f"fs.viewfs.mounttable.{mount_table}.link.{alias}": Folder(spark, path).url
        for alias, path in aliases.items()
    }
    reader = spark.read.options(**mounts, **{"fs.viewfs.impl.disable.cache": True})
    lines_df = _scan(
        spark, reader, [f"viewfs://{mount_table}{alias}" for alias in aliases], schema
    )
    return lines_df.withColumn(
        "file_name",
        F.expr("string(unhex(substring_index(_metadata.file_name, '.', 1)))"),
    )


def _scan(
    spark: SparkSession, reader: DataFrameReader, paths: list[str], schema: StructType
) -> DataFrame:
    """Read CSVs with one listing task per core. Spark's default of one per file costs far more than the listing."""
    with lowered_settings(
        spark, {LISTING_PARALLELISM_KEY: spark.sparkContext.defaultParallelism}
    ):
        return reader.csv(paths, schema, **CSV_OPTIONS)
