"""Versioned Parquet tables with atomic writes."""

from __future__ import annotations

import re
import uuid
from collections.abc import Callable, Iterator, Mapping, Sequence
from contextlib import contextmanager
from functools import cached_property, reduce
from urllib.parse import unquote

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamReader
from pyspark.sql.types import StructType

from postpulse import schemas
from postpulse.functions.expressions import hashed_lookup
from postpulse.operators.keys import last_per_key
from postpulse.operators.partitions import repartition_for_write
from postpulse.sources.files import Folder, folder_value

SNAPSHOT_PREFIX = "snapshot-"
APPENDS_PREFIX = "appends-"
REWRITES_PREFIX = "rewrites-"
KEPT_VERSIONS = 20
KEY_SEPARATOR = "\x1f"
BATCH_BYTES_PER_CORE = 256 * 1024 * 1024

# Partition column names, or a mapping from each name to the SQL expression that derives it.
PartitionSpec = Sequence[str] | Mapping[str, str]


def empty_dataframe(spark: SparkSession, schema: StructType) -> DataFrame:
    """Return a DataFrame that the optimizer recognizes as empty."""
    return spark.range(0).select(F.inline(F.array(F.lit(None).cast(schema)))).limit(0)


def file_stream_reader(spark: SparkSession, schema: StructType) -> DataStreamReader:
    """Return a file stream reader that, unlike Spark's default, does not skip old files."""
    return spark.readStream.schema(schema).option("maxFileAge", "36500d")


def full_batch_bytes(spark: SparkSession) -> int:
    """Return the byte limit per micro-batch, so that a large backlog is committed incrementally."""
    return spark.sparkContext.defaultParallelism * BATCH_BYTES_PER_CORE


class Table:
    """A table made up of its latest snapshot plus subsequent appends and partition rewrites.

    ::

        location/snapshot-000002/...
        location/appends-000002/batch=<name>/...
        location/rewrites-000002/version=3/...
        location/appends-000003/batch=<name>/...

    A rewritten partition supersedes all earlier versions of that partition. Each write is staged
    in a hidden directory and committed by rename, so readers never see a partial write and an
    interrupted job leaves the table unchanged. Superseded directories are retained for active
    readers; a long-running writer deletes only those it wrote, beyond the last twenty versions.
    Concurrent writers are not supported.

    ``base`` supplies the table's rows before its first snapshot, which lets a job add to existing
    data without copying it. String columns in ``partition_by`` must not be null.
    """

    def __init__(
        self,
        spark: SparkSession,
        location: str,
        schema: StructType,
        partition_by: PartitionSpec = (),
        base: Callable[[], DataFrame] | None = None,
    ) -> None:
        self.spark = spark
        self.schema = schema
        self.partition_by = tuple(partition_by)
        self._derived = dict(partition_by) if isinstance(partition_by, Mapping) else {}
        self._folder = Folder(spark, location)
        self._base = base
        self._retired: list[str] = []

    def exists(self) -> bool:
        """Return whether the table has a base or has been written to."""
        return self._base is not None or bool(
            self._version() or self._folder.names(APPENDS_PREFIX)
        )

    def create(self) -> None:
        """Create an empty table if it does not exist."""
        if not self.exists():
            self.replace(empty_dataframe(self.spark, self.schema))

    def read(self, partition_filter: Column | str | None = None) -> DataFrame:
        """Read the current rows. Later writes are not visible in the returned DataFrame.

        ``partition_filter`` is a predicate on the partition columns, used for partition pruning.
        """
        layers = self._layers()
        if not layers:
            return empty_dataframe(self.spark, self.schema)
        rows = reduce(DataFrame.unionByName, layers)
        filtered = rows if partition_filter is None else rows.filter(partition_filter)
        return filtered.selectExpr(*self.schema.names)

    def read_stream(self) -> DataFrame:
        """Stream the batches appended since the last rewrite, including future appends."""
        appends_dir = f"{APPENDS_PREFIX}{self._version():06d}"
        self._folder.make(appends_dir)
        reader = file_stream_reader(
            self.spark, schemas.record(self.schema, batch=schemas.TEXT)
        )
        return reader.parquet(self._folder.path(appends_dir)).drop("batch")

    def has_batch(self, batch: str) -> bool:
        """Return whether a batch with this name has already been appended."""
        appends_dirs = self._folder.names(APPENDS_PREFIX)
        return any(
            self._folder.has(f"{appends_dir}/batch={batch}")
            for appends_dir in appends_dirs
        )

    def append(self, rows: DataFrame, batch: str | None = None) -> None:
        """Append rows. Passing a ``batch`` name makes the append idempotent on replay."""
        if batch is None or not self.has_batch(batch):
            self._write(rows, self._batch_folder(batch))

    @contextmanager
    def appending(
        self, rows: DataFrame, batch: str | None = None
    ) -> Iterator[DataFrame]:
        """Stage ``rows``, yield the staged data, and commit the append if the block succeeds."""
        with self._drafted(rows) as staging_dir:
            yield self._scan(staging_dir).selectExpr(*self.schema.names)
            self._folder.move(staging_dir, self._batch_folder(batch))

    def append_in_turn(self, rows: DataFrame, batch_column: str) -> Iterator[int]:
        """Append one batch per integer value of ``batch_column``, in order, yielding after each.

        The rows are computed and written in one pass, regardless of the number of batches.
        """
        with self._drafted(rows, batch_column) as staging_dir:
            batch_dirs = self._folder.names(f"{batch_column}=", inside=staging_dir)
            for batch_number in sorted(
                int(batch_dir.partition("=")[2]) for batch_dir in batch_dirs
            ):
                self._folder.move(
                    f"{staging_dir}/{batch_column}={batch_number}", self._batch_folder()
                )
                yield batch_number

    def replace(self, rows: DataFrame) -> None:
        """Overwrite the table with ``rows``, which may be derived from the table itself."""
        self._write(rows, f"{SNAPSHOT_PREFIX}{self._version() + 1:06d}")
        self._remove_own_old_versions()

    def rewrite_partitions(
        self, affected_rows: DataFrame, transform: Callable[[DataFrame], DataFrame]
    ) -> None:
        """Rewrite the partitions of ``affected_rows`` by applying ``transform`` to the stored rows.

        The result must have rows in every affected partition and in no others. An unpartitioned
        table is rewritten in full.
        """
        if not self.partition_by:
            self.replace(transform(self.read()))
            return
        key = self._partition_key()
        affected_keys = [
            name
            for (name,) in self._with_derived(affected_rows)
            .select(key)
            .distinct()
            .collect()
        ]
        if affected_keys:
            rows = self.clustered(transform(self.read(key.isin(affected_keys))))
            self._write(
                rows,
                f"{REWRITES_PREFIX}{self._snapshot():06d}/version={self._version() + 1}",
            )
            self._remove_own_old_versions()

    def update(self, updates: DataFrame, key: str) -> None:
        """Update the rows that match on ``key``, overwriting the columns present in ``updates``.

        Only affected partitions are rewritten. An update must not move a row to another partition.
        """
        columns = [name for name in updates.columns if name != key]
        new_values = F.col("_new")
        assignments = {
            name: F.when(new_values.isNull(), F.col(name)).otherwise(new_values[name])
            for name in columns
        }
        updates_by_key = updates.select(key, F.struct(*columns).alias("_new"))
        if not updates.isEmpty():
            self.rewrite_partitions(
                self.read().join(updates, key, "semi"),
                lambda existing: existing.join(updates_by_key, key, "left").withColumns(
                    assignments
                ),
            )

    def upsert(self, rows: DataFrame, key_columns: Sequence[str]) -> None:
        """Insert ``rows``, replacing existing rows that match on ``key_columns`` (null-safe).

        The key must determine a row's partition. For a partitioned table, ``rows`` are read twice.
        """

        def merge(existing: DataFrame) -> DataFrame:
            combined = existing.withColumn("_is_new", F.lit(False))
            combined = combined.unionByName(rows.withColumn("_is_new", F.lit(True)))
            return last_per_key(combined, key_columns, ["_is_new"])

        self.rewrite_partitions(rows, merge)

    def clustered(self, rows: DataFrame) -> DataFrame:
        """Repartition ``rows`` to limit the number of files written per table partition."""
        return repartition_for_write(self._with_derived(rows), *self.partition_by)

    def superseded(self) -> list[str]:
        """List the directories no longer visible to new readers, oldest first, for retention.

        Once an appended batch is deleted, ``has_batch`` no longer detects it.
        """
        return [self._folder.path(name) for name in self._superseded()]

    def _superseded(self) -> list[str]:
        snapshot = self._snapshot()
        names = [
            name
            for prefix in (SNAPSHOT_PREFIX, APPENDS_PREFIX)
            for name in self._folder.names(prefix)
        ]
        superseded = [name for name in names if _parse_version(name) < snapshot]
        active_versions = set(self._rewritten(snapshot)[1].values())
        for rewrites_dir in self._folder.names(REWRITES_PREFIX):
            versions = self._folder.names("version=", inside=rewrites_dir)
            superseded += [
                f"{rewrites_dir}/{name}"
                for name in versions
                if str(_parse_version(name)) not in active_versions
            ]
        return sorted(superseded, key=_parse_version)

    def _remove_own_old_versions(self) -> None:
        if self._version() > KEPT_VERSIONS:
            superseded = [
                name
                for name in self._superseded()
                if not name.startswith(APPENDS_PREFIX)
            ]
            # Order by when each was superseded, as readers may still be using the most recent.
            self._retired = [
                name
                for name in dict.fromkeys(self._retired + superseded)
                if name in superseded
            ]
            self._folder.remove_written(self._retired[: 1 - KEPT_VERSIONS])

    def _snapshot(self) -> int:
        return max(map(_parse_version, self._folder.names(SNAPSHOT_PREFIX)), default=0)

    def _version(self) -> int:
        snapshot = self._snapshot()
        rewrites = self._folder.names(
            "version=", inside=f"{REWRITES_PREFIX}{snapshot:06d}"
        )
        return max(map(_parse_version, rewrites), default=snapshot)

    def _layers(self) -> list[DataFrame]:
        """Return the active rows of the base or snapshot, each appends directory, and rewrites."""
        snapshot = self._snapshot()
        names = [
            name
            for prefix in (SNAPSHOT_PREFIX, APPENDS_PREFIX)
            for name in self._folder.names(prefix)
        ]
        layers = [
            (self._scan(name), _parse_version(name))
            for name in names
            if _parse_version(name) >= snapshot
        ]
        if self._base and not snapshot:
            layers.append((self._with_derived(self._base()), 0))
        columns = dict.fromkeys([*self.schema.names, *self.partition_by])
        rewritten, versions = self._rewritten(snapshot)
        if not versions:
            return [rows.selectExpr(*columns) for rows, _ in layers]
        latest_version = F.coalesce(
            hashed_lookup(versions)(self._partition_key()).cast("int"), F.lit(0)
        )
        layers.append((rewritten, F.col("version")))
        return [
            rows.filter(latest_version <= version).selectExpr(*columns)
            for rows, version in layers
        ]

    def _rewritten(self, snapshot: int) -> tuple[DataFrame | None, dict[str, str]]:
        """Return all rewrites since a snapshot, and each rewritten partition's latest version."""
        name = f"{REWRITES_PREFIX}{snapshot:06d}"
        if not self._folder.has(name):
            return None, {}
        rows = self._scan(name)
        depth = len(self.partition_by) + 1
        partition_paths = (
            unquote(file).split("/")[-1 - depth : -1] for file in rows.inputFiles()
        )
        sorted_paths = sorted(
            partition_paths, key=lambda parts: _parse_version(parts[0])
        )
        return rows, {
            KEY_SEPARATOR.join(map(folder_value, partition)): folder_value(version)
            for version, *partition in sorted_paths
        }

    def _partition_key(self) -> Column:
        values = (
            F.coalesce(F.col(name).cast("string"), F.lit(""))
            for name in self.partition_by
        )
        return F.concat_ws(KEY_SEPARATOR, *values)

    def _with_derived(self, rows: DataFrame) -> DataFrame:
        derived = self._derived.items()
        missing = [
            f"{sql} AS {name}" for name, sql in derived if name not in rows.columns
        ]
        return rows.selectExpr("*", *missing) if missing else rows

    @cached_property
    def _scanned_schema(self) -> StructType:
        schema = self.schema
        if self._derived:
            schema = self._with_derived(empty_dataframe(self.spark, schema)).schema
        return schemas.record(schema, _end=schemas.INT)

    def _scan(self, name: str) -> DataFrame:
        rows = self.spark.read.schema(self._scanned_schema).parquet(
            self._folder.path(name)
        )
        # Spark puts discovered partition columns last, so they follow the `_end` sentinel.
        partition_schema = rows.schema[rows.columns.index("_end") + 1 :]
        # Partition paths do not distinguish '' from null, so restore the empty strings.
        string_columns = [
            field.name for field in partition_schema if field.dataType == schemas.TEXT
        ]
        restored = rows.withColumns(
            {name: F.coalesce(name, F.lit("")) for name in string_columns}
        )
        columns = dict.fromkeys([*self.schema.names, *partition_schema.names])
        return self._with_derived(restored.selectExpr(*columns))

    def _batch_folder(self, batch: str | None = None) -> str:
        return f"{APPENDS_PREFIX}{self._version():06d}/batch={batch or uuid.uuid4()}"

    def _write(self, rows: DataFrame, name: str) -> None:
        with self._drafted(rows) as staging_dir:
            self._folder.move(staging_dir, name)

    @contextmanager
    def _drafted(self, rows: DataFrame, *outer_partition_columns: str) -> Iterator[str]:
        partition_columns = [*outer_partition_columns, *self.partition_by]
        columns = dict.fromkeys([*self.schema.names, *partition_columns])
        writer = (
            self._with_derived(rows)
            .selectExpr(*columns)
            .write.partitionBy(*partition_columns)
        )
        with self._folder.draft() as staging_dir:
            writer.parquet(self._folder.path(f"{staging_dir}/rows"))
            yield f"{staging_dir}/rows"


def _parse_version(name: str) -> int:
    """Parse the version number from the end of a directory name."""
    return int(re.search(r"\d+\Z", name)[0])
