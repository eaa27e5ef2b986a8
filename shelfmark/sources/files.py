"""Utilities for listing and renaming files on any file system accessible to the Spark session."""

import gzip
import io
import re
import zlib
from collections.abc import Iterable
from datetime import UTC, datetime
from posixpath import basename
from types import SimpleNamespace
from typing import Any
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

HIDDEN_PREFIXES = ("_", ".")
CONCURRENT_CALLS = 16

# Reader options for listing files; content is only read if selected. Recursive lookup is enabled solely to disable
# partition discovery on subdirectories.
LISTING_OPTIONS = {
    "format": "binaryFile",
    "schema": "path STRING, modificationTime TIMESTAMP, length BIGINT, content BINARY",
    "recursiveFileLookup": True,
}


class Folder:
    """A directory accessed through the session's Hadoop file system and credentials."""

    def __init__(self, spark: SparkSession, path: str):
        self.path = path.rstrip("/")
        self._jvm = spark.sparkContext._jvm
        self._hadoop_path = self._jvm.org.apache.hadoop.fs.Path
        self._fs = self._entry().getFileSystem(
            spark._jsparkSession.sessionState().newHadoopConf()
        )

    def _entry(self, name: str = "") -> Any:
        return self._hadoop_path(f"{self.path}/{name}")

    def _statuses(self, pattern: str) -> Iterable[Any]:
        return (
            self._fs.globStatus(
                self._hadoop_path(f"{escape_glob(self.path)}/{pattern}")
            )
            or []
        )

    def _matches(self, pattern: str) -> list[str]:
        """Return the full matching paths, fetched from the JVM as one string to avoid several Py4J calls per file."""
        if not (statuses := self._statuses(pattern)):
            return []
        paths = self._jvm.org.apache.hadoop.fs.FileUtil.stat2Paths(statuses)
        return self._jvm.scala.Predef.genericWrapArray(paths).mkString("\0").split("\0")

    @property
    def uri(self) -> str:
        """The fully qualified path, including the scheme, as Spark reports it."""
        return self._fs.makeQualified(self._entry()).toString().rstrip("/")

    @property
    def url(self) -> str:
        """The percent-encoded form of `uri`."""
        return self._fs.makeQualified(self._entry()).toUri().toASCIIString()

    def exists(self, name: str = "") -> bool:
        """Return whether the directory, or the named entry in it, exists."""
        return self._fs.exists(self._entry(name))

    def create(self, name: str = "") -> None:
        """Create the directory, or the named subdirectory, if it does not exist."""
        if not self._fs.mkdirs(self._entry(name)):
            raise OSError(f"cannot create {self.path}/{name}")

    def names(self, pattern: str = "*") -> list[str]:
        """Return the sorted names of the entries that match a glob pattern."""
        return sorted(map(basename, self._matches(pattern)))

    def paths(self, pattern: str) -> list[str]:
        """Return the sorted paths that match a glob pattern, relative to this directory."""
        depth = pattern.count("/") + 1
        return sorted(
            "/".join(path.split("/")[-depth:]) for path in self._matches(pattern)
        )

    def has_any(self, pattern: str) -> bool:
        """Return whether any entry matches a glob pattern."""
        return bool(self._statuses(pattern))

    def hidden_files(self) -> dict[str, datetime]:
        """Return the modification time of each non-empty file that Spark's readers skip as hidden, keyed by name."""
        return {
            status.getPath().getName(): datetime.fromtimestamp(
                status.getModificationTime() / 1000, UTC
            )
            for status in self._statuses(f"[{''.join(HIDDEN_PREFIXES)}]*")
            if status.isFile() and status.getLen()
        }

    def size_and_tail(self, name: str, num_bytes: int) -> tuple[int, bytes]:
        """Return the size of a file and its last `num_bytes` bytes."""
        file_path = self._entry(name)
        size = self._fs.getFileStatus(file_path).getLen()
        stream = self._fs.open(file_path)
        try:
            stream.seek(max(0, size - num_bytes))
            return size, bytes(stream.readNBytes(num_bytes))
        finally:
            stream.close()

    def first_gzip_line(self, name: str) -> str:
        """Return the first non-empty line of a gzip file, or '' if there is none, without reading the rest."""
        stream = self._fs.open(self._entry(name))
        compressed_file = SimpleNamespace(
            read=lambda size: bytes(stream.readNBytes(min(size, 1024)))
        )
        try:
            lines = io.TextIOWrapper(
                gzip.GzipFile(fileobj=compressed_file), "utf-8-sig", "replace"
            )
            return next(filter(None, (line.rstrip("\n") for line in lines)), "")
        except (gzip.BadGzipFile, EOFError, zlib.error) as error:
            raise OSError(f"cannot unpack {self.path}/{name}: {error}") from error
        finally:
            stream.close()

    def move(self, name: str, target: str) -> None:
        """Rename an entry to the path `target`, which must not exist and must be on the same file system."""
        destination = self._hadoop_path(target)
        if self._fs.exists(destination):
            raise FileExistsError(target)
        if not self._fs.rename(self._entry(name), destination):
            raise OSError(f"cannot move {self.path}/{name} to {target}")

    def set_modified(self, name: str, epoch_millis: int) -> None:
        """Set the modification time of an entry."""
        self._fs.setTimes(self._entry(name), epoch_millis, -1)

    def write_text(self, name: str, text: str) -> None:
        """Write a small text file, failing if it already exists."""
        stream = self._fs.create(self._entry(name), False)
        try:
            stream.write(text.encode())
        finally:
            stream.close()

    def read_text(self, name: str) -> str:
        """Read a small text file."""
        stream = self._fs.open(self._entry(name))
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()


class TemporaryFolder(Folder):
    """A new, uniquely named directory under `parent` that is deleted on `discard` or application exit."""

    def __init__(self, spark: SparkSession, parent: str):
        super().__init__(spark, f"{parent.rstrip('/')}/shelfmark-{uuid4().hex}")
        self.create()
        self._fs.deleteOnExit(self._entry())

    def discard(self) -> None:
        """Delete the directory immediately."""
        self._fs.delete(self._entry(), True)
        self._fs.cancelDeleteOnExit(self._entry())


def escape_glob(path: str) -> str:
    """Escape glob metacharacters so that Spark's readers treat the path literally."""
    return re.sub(r"([\\*?\[\]{}])", r"\\\1", path)


def describe_files(listing_df: DataFrame, dir_path: str) -> DataFrame:
    """Return ``path``, ``file_name`` and ``modified_at`` for the files directly under `dir_path`.

    `listing_df` is a batch or streaming read of that directory with `LISTING_OPTIONS`.
    """
    file_name = F.substring_index("path", "/", -1)
    top_level_df = listing_df.where(
        F.col("path")
        == F.concat(
            F.lit(f"{Folder(listing_df.sparkSession, dir_path).uri}/"), file_name
        )
    )
    return top_level_df.select(
        "path",
        file_name.alias("file_name"),
        F.col("modificationTime").alias("modified_at"),
    )


def read_file_manifest(spark: SparkSession, path: str) -> DataFrame:
    """List the files directly under `path`, which need not exist. Empty files are skipped as incomplete uploads."""
    folder = Folder(spark, path)
    if not folder.exists():
        return describe_files(empty_dataframe(spark, LISTING_OPTIONS["schema"]), path)
    files_df = describe_files(
        spark.read.load(escape_glob(path), **LISTING_OPTIONS), path
    )
    if hidden_files := folder.hidden_files():
        rows = [
            (f"{folder.uri}/{name}", name, modified_at)
            for name, modified_at in hidden_files.items()
        ]
        return files_df.unionByName(spark.createDataFrame(rows, files_df.schema))
    return files_df


def empty_dataframe(spark: SparkSession, schema: str) -> DataFrame:
    """Create a DataFrame that the optimizer recognizes as an empty relation."""
    return spark.sql(
        f"SELECT row.* FROM (SELECT CAST(NULL AS STRUCT<{schema}>) AS row) WHERE false"
    )
