"""Access to the named tables and topics that a job reads and writes."""

from __future__ import annotations

from functools import partial, reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from postpulse import schemas
from postpulse.sources.files import Folder
from postpulse.sources.scratch import new_scratch_path
from postpulse.sources.tables import (
    PartitionSpec,
    Table,
    file_stream_reader,
    full_batch_bytes,
)
from postpulse.sources.topics import FolderTopics

POST_TOPICS = "post_messages"
SCORE_TOPIC = "sentiment_messages"


class Warehouse:
    """Reads tables from ``data_dir`` and writes under ``out_dir``.

    A table consists of immutable base Parquet at ``<name>.parquet`` plus the changes that jobs
    have written to the sibling ``<name>/`` directory. If ``out_dir`` equals ``data_dir``, jobs
    write in place. If it differs, changes are stored there as an overlay on ``data_dir``. If it is
    omitted, they go to a new scratch directory, which makes any job a dry run.
    """

    def __init__(
        self, spark: SparkSession, data_dir: str, out_dir: str | None = None
    ) -> None:
        self.spark = spark
        self._data = Folder(spark, data_dir)
        self._out = Folder(spark, out_dir) if out_dir else None
        if self._out and self._out.is_same(self._data):
            self._out = self._data

    @property
    def out(self) -> Folder:
        """The output directory for all writes."""
        self._out = self._out or Folder(self.spark, new_scratch_path(self.spark, "job"))
        return self._out

    def read(self, name: str) -> DataFrame:
        """Read the current state of a declared table, raising an error if it does not exist."""
        table_roots = [folder for folder in self._folders() if folder.has(name)]
        if not table_roots:
            return self.read_plain(name)
        if name not in (POST_TOPICS, SCORE_TOPIC):
            return self._table_in(table_roots[-1], name).read()
        layers = [self.read_plain(name)] if self._has_plain(name) else []
        for folder in table_roots:
            messages = FolderTopics(self.spark, folder.path(name)).read()
            layers.append(
                messages.withColumnRenamed("topic", "subject").to(
                    schemas.TABLE_SCHEMAS[name]
                )
            )
        return reduce(DataFrame.unionByName, layers)

    def read_plain(self, name: str) -> DataFrame:
        """Read only a table's base Parquet data."""
        reader = self.spark.read.schema(schemas.TABLE_SCHEMAS[name])
        return reader.parquet(self._data.path(f"{name}.parquet"))

    def stream_plain(self, name: str) -> DataFrame:
        """Stream a table's base Parquet data as whole files, in no particular order."""
        reader = file_stream_reader(self.spark, schemas.TABLE_SCHEMAS[name])
        reader = reader.option("maxBytesPerTrigger", full_batch_bytes(self.spark))
        # The braces make the path a glob, so the table can be a single file or a directory.
        return reader.parquet(self._data.path(f"{{{name}.parquet}}"))

    def table(self, name: str) -> Table:
        """Open a declared table for writing, with its rows in ``data_dir`` as the initial state."""
        return self._table_in(self.out, name)

    def output(
        self, name: str, schema: StructType, partition_by: PartitionSpec = ()
    ) -> Table:
        """Return a job-specific output table under ``out_dir``."""
        return Table(self.spark, self.out.path(name), schema, partition_by)

    def save(
        self, name: str, rows: DataFrame, partition_by: PartitionSpec = ()
    ) -> DataFrame:
        """Overwrite the table ``name`` with ``rows`` and read it back."""
        table = self.output(name, rows.schema, partition_by)
        table.replace(rows)
        return table.read()

    def topics(self, name: str) -> FolderTopics:
        """Return a topic group under ``out_dir``, containing only messages published there."""
        return FolderTopics(self.spark, self.out.path(name))

    def checkpoint(self, query_name: str) -> str:
        """Return the checkpoint location for a streaming query."""
        return self.out.path(f"checkpoints/{query_name}")

    def _folders(self) -> list[Folder]:
        return (
            [self._data] if self._out in (None, self._data) else [self._data, self._out]
        )

    def _has_plain(self, name: str) -> bool:
        return self._data.has(f"{name}.parquet")

    def _table_in(self, folder: Folder, name: str) -> Table:
        if folder is not self._data and self._data.has(name):
            base = self._table_in(self._data, name).read
        else:
            base = partial(self.read_plain, name) if self._has_plain(name) else None
        partition_spec = schemas.PARTITION_SPECS.get(name, ())
        return Table(
            self.spark,
            folder.path(name),
            schemas.TABLE_SCHEMAS[name],
            partition_spec,
            base,
        )
