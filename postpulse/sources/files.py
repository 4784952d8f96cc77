"""File and directory operations on any Hadoop-compatible file system."""

from __future__ import annotations

import re
import uuid
from collections.abc import Iterable, Iterator
from contextlib import closing, contextmanager
from urllib.parse import unquote

from pyspark.sql import SparkSession

NULL_PARTITION_VALUE = "__HIVE_DEFAULT_PARTITION__"


def escape_glob(location: str) -> str:
    """Escape glob metacharacters so that ``location`` is matched literally."""
    return re.sub(r"[\\*?\[\]{}]", r"\\\g<0>", location)


def folder_value(name: str) -> str:
    """Unescape the value of a ``column=value`` partition name. Null becomes an empty string."""
    escaped = name.partition("=")[2]
    return "" if escaped == NULL_PARTITION_VALUE else unquote(escaped)


def first_line(spark: SparkSession, file: str) -> str:
    """Read only the first non-empty line of a text file, decompressing it if needed."""
    hadoop = spark._jvm.org.apache.hadoop
    conf = spark._jsc.hadoopConfiguration()
    path = hadoop.fs.Path(file)
    codec = hadoop.io.compress.CompressionCodecFactory(conf).getCodec(path)
    stream = path.getFileSystem(conf).open(path)
    decompressed = codec.createInputStream(stream) if codec else stream
    scanner = spark._jvm.java.util.Scanner(decompressed, "UTF-8")
    with closing(scanner.useDelimiter("\n+")):
        return scanner.next() if scanner.hasNext() else ""


class Folder:
    """A directory that may not exist yet. Names passed to its methods are relative to it."""

    def __init__(self, spark: SparkSession, location: str) -> None:
        self.location = str(location).rstrip("/")
        self._hadoop_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")
        self._fs = self._hadoop_path(self.location).getFileSystem(
            spark._jsc.hadoopConfiguration()
        )
        self._written: list[str] = []

    def path(self, name: str = "") -> str:
        """Return the full path of ``name`` for use with Spark readers and writers."""
        return f"{self.location}/{name}" if name else self.location

    def uri(self) -> str:
        """Return the fully qualified URI, which is unambiguous across processes and libraries."""
        return self._fs.makeQualified(self._resolve("")).toUri().toASCIIString()

    def is_same(self, other: Folder) -> bool:
        """Return whether ``other`` resolves to the same fully qualified URI."""
        return self.uri() == other.uri()

    def has(self, name: str = "") -> bool:
        """Return whether ``name`` (by default, the directory itself) exists."""
        return self._fs.exists(self._resolve(name))

    def names(self, prefix: str, inside: str = "") -> list[str]:
        """List sorted entry names starting with ``prefix``, here or in subdirectory ``inside``."""
        if not self.has(inside):
            return []
        entry_names = (
            entry.getPath().getName()
            for entry in self._fs.listStatus(self._resolve(inside))
        )
        return sorted(name for name in entry_names if name.startswith(prefix))

    def last_match(self, pattern: str, inside: str) -> str | None:
        """Return the last name matching a glob in a subdirectory. Scales better than ``names``."""
        glob = f"{escape_glob(self.path(inside))}/{pattern}"
        entries = self._fs.globStatus(self._hadoop_path(glob))
        return entries[len(entries) - 1].getPath().getName() if entries else None

    def make(self, name: str = "") -> None:
        """Create subdirectory ``name`` (by default, the directory itself) if it does not exist."""
        self._fs.mkdirs(self._resolve(name))

    def move(self, source: str, target: str) -> None:
        """Publish a staged file or directory with a single rename. Fail if ``target`` exists."""
        if self.has(target):
            raise FileExistsError(f"{self.path(target)} was written by another job")
        destination = self._resolve(target)
        self._fs.mkdirs(destination.getParent())
        if not self._fs.rename(self._resolve(source), destination):
            raise OSError(f"could not move {self.path(source)} to {self.path(target)}")
        self._written.append(target)

    def remove_written(self, names: Iterable[str]) -> None:
        """Delete only the entries in ``names`` that this instance published with ``move``."""
        for name in set(names).intersection(self._written):
            self._fs.delete(self._resolve(name), True)
            self._written.remove(name)

    @contextmanager
    def draft(self) -> Iterator[str]:
        """Yield a new staging directory name, hidden from readers. Delete the directory on exit."""
        name = f".draft-{uuid.uuid4().hex}"
        try:
            yield name
        finally:
            self._fs.delete(self._resolve(name), True)

    def _resolve(self, name: str):
        return self._hadoop_path(self.path(name))
