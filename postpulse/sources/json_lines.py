"""Read a directory tree of JSON Lines files, scaling to millions of small files.

Spark's reader collects every file's status on the driver and plans a task for every few files.
Here, executors list the tree into a table and read thousands of small files per task.
"""

from __future__ import annotations

import sys
from collections.abc import Iterator
from functools import partial
from itertools import islice
from urllib.parse import unquote

import pyarrow as pa
from pyarrow.fs import FileInfo, FileSelector, FileSystem, FileType
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, AtomicType, StructField, StructType

from postpulse.operators.partitions import FULL_TASK_BYTES
from postpulse.sources.files import NULL_PARTITION_VALUE, Folder, escape_glob
from postpulse.sources.scratch import Materializer

cloudpickle.register_pickle_by_value(sys.modules[__name__])

SMALL_FILE_BYTES = 4 * 1024 * 1024
# Estimated cost of opening a file, used when distributing files across tasks.
FILE_OPEN_COST_BYTES = 4 * 1024
NAMES_PER_BATCH = 10_000
# Compression formats that Spark can read but Arrow cannot.
HADOOP_CODECS = r"(?i)\.(deflate|gzip|lz4|snappy|zstd)$"
FILE_ENTRY_SCHEMA = "name string, size long"


def read_json_lines(
    spark: SparkSession,
    location: str,
    schema: StructType,
    materialize: Materializer,
    **options: str,
) -> DataFrame:
    """Return the same rows as ``spark.read.json``, including ``column=value`` partition values.

    Large files use Spark's reader, which splits them across tasks. It is also the fallback when
    Arrow cannot open ``location`` as a directory. The file listing is stored with ``materialize``.
    """
    folder = Folder(spark, location)
    uri = folder.uri()
    parallelism = spark.sparkContext.defaultParallelism
    reader = spark.read.schema(schema).options(**options)
    if not _is_accessible_directory(uri):
        return reader.json(location).select(*schema.names)

    root = spark.range(1, numPartitions=1).selectExpr("'' AS name")
    top_level = root.mapInArrow(
        partial(_list_entries, uri=uri, deep=False), FILE_ENTRY_SCHEMA
    ).repartition(parallelism)
    files = materialize(
        top_level.mapInArrow(
            partial(_list_entries, uri=uri, deep=True), FILE_ENTRY_SCHEMA
        )
    )
    is_small = (F.col("size") <= SMALL_FILE_BYTES) & ~F.col("name").rlike(HADOOP_CODECS)
    small_files = files.filter(is_small)
    cost_bytes = (
        small_files.agg(F.sum(F.col("size") + FILE_OPEN_COST_BYTES)).first()[0] or 0
    )
    small_files = small_files.repartition(
        max(parallelism, cost_bytes // FULL_TASK_BYTES + 1)
    )
    contents = small_files.mapInArrow(
        partial(_read_files, uri=uri), "folders map<string, string>, text string"
    )
    records = _parse_json_lines(contents, schema, options)

    large_paths = [
        escape_glob(folder.path(name)) for name, _ in files.filter(~is_small).collect()
    ]
    if not large_paths:
        return records
    return records.union(
        reader.option("basePath", location).json(large_paths).select(*schema.names)
    )


def _parse_json_lines(
    contents: DataFrame, schema: StructType, options: dict[str, str]
) -> DataFrame:
    """Parse each non-blank line into one row, or one row per element if it is a JSON array."""
    lines = contents.select(
        "folders", F.explode(F.split("text", r"[\r\n]")).alias("line")
    )
    is_array = F.col("line").rlike(r"^\s*\[")
    parsed_array = F.when(is_array, F.from_json("line", ArrayType(schema), options))
    record = F.explode(
        F.coalesce(parsed_array, F.array(F.from_json("line", schema, options)))
    )
    records = lines.filter(F.col("line").rlike(r"\S")).select(
        "folders", record.alias("record")
    )

    def resolve_field(field: StructField) -> Column:
        json_value = F.col("record")[field.name]
        if not isinstance(field.dataType, AtomicType):
            return json_value
        partition_value = F.col("folders")[field.name].cast(field.dataType)
        return F.when(
            F.map_contains_key("folders", field.name), partition_value
        ).otherwise(json_value)

    return records.select(*(resolve_field(field).alias(field.name) for field in schema))


def _is_accessible_directory(uri: str) -> bool:
    try:
        fs, root = FileSystem.from_uri(uri)
        return fs.get_file_info(root).type == FileType.Directory
    except (pa.ArrowException, OSError):
        return False


def _list_entries(
    batches: Iterator[pa.RecordBatch], uri: str, deep: bool
) -> Iterator[pa.RecordBatch]:
    """Expand each directory into its entries or, if ``deep``, recursively into its files."""
    fs, root = FileSystem.from_uri(uri)

    def walk(entry: FileInfo) -> Iterator[FileInfo]:
        if entry.type != FileType.Directory:
            yield entry
            return
        for child in fs.get_file_info(FileSelector(entry.path)):
            if not _is_hidden(child.base_name):
                yield from walk(child) if deep else [child]

    names = (name for batch in batches for name in batch["name"].to_pylist())
    entries = (
        entry for name in names for entry in walk(fs.get_file_info(f"{root}/{name}"))
    )
    rows = (
        {"name": entry.path[len(root) :].lstrip("/"), "size": entry.size}
        for entry in entries
    )
    schema = pa.schema({"name": pa.string(), "size": pa.int64()})
    while chunk := list(islice(rows, NAMES_PER_BATCH)):
        yield pa.RecordBatch.from_pylist(chunk, schema)


def _read_files(
    batches: Iterator[pa.RecordBatch], uri: str
) -> Iterator[pa.RecordBatch]:
    """Yield each file's partition values (``folders``) and ``text`` in batches of a few MB."""
    fs, root = FileSystem.from_uri(uri)
    schema = pa.schema(
        {"folders": pa.map_(pa.string(), pa.string()), "text": pa.string()}
    )
    rows, buffered_size = [], 0
    for name in (name for batch in batches for name in batch["name"].to_pylist()):
        with fs.open_input_stream(f"{root}/{name}") as stream:
            text = stream.read().decode("utf-8-sig", "replace")
        rows.append({"folders": _parse_partition_values(name), "text": text})
        buffered_size += len(text) + FILE_OPEN_COST_BYTES
        if buffered_size >= SMALL_FILE_BYTES:
            yield pa.RecordBatch.from_pylist(rows, schema)
            rows, buffered_size = [], 0
    yield pa.RecordBatch.from_pylist(rows, schema)


def _parse_partition_values(path: str) -> dict[str, str | None]:
    partitions = (
        segment.split("=", 1) for segment in path.split("/")[:-1] if "=" in segment
    )
    return {
        column.lower(): (
            None if value == NULL_PARTITION_VALUE else unquote(value, "latin-1")
        )
        for column, value in partitions
    }


def _is_hidden(name: str) -> bool:
    is_marker = name.startswith("_") and "=" not in name
    return is_marker or name.startswith(".") or name.endswith("._COPYING_")
