"""Materialize intermediate results to shared storage so that they survive executor loss."""

from __future__ import annotations

import tempfile
import uuid
from collections.abc import Callable, Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession

from postpulse.session import is_single_process
from postpulse.sources.files import Folder

CHECKPOINT_DIR_CONF = "spark.checkpoint.dir"

Materializer = Callable[[DataFrame], DataFrame]


def get_scratch_dir(spark: SparkSession) -> str:
    """Return the shared scratch directory. Only single-process sessions default to a temp dir."""
    context = spark.sparkContext
    scratch_dir = (
        spark.conf.get(CHECKPOINT_DIR_CONF, None) or context.getCheckpointDir()
    )
    if scratch_dir:
        return scratch_dir.rstrip("/")
    if not is_single_process(spark):
        raise ValueError(
            f"set {CHECKPOINT_DIR_CONF} to a folder that all executors can reach"
        )
    context.setCheckpointDir(tempfile.mkdtemp(prefix="postpulse-"))
    return context.getCheckpointDir()


def new_scratch_path(spark: SparkSession, label: str) -> str:
    """Return a unique path in the scratch directory."""
    return f"{get_scratch_dir(spark)}/postpulse-{label}-{uuid.uuid4().hex}"


def pin(rows: DataFrame) -> DataFrame:
    """Eagerly checkpoint ``rows`` so that every later action sees the same data."""
    context = rows.sparkSession.sparkContext
    if context.getCheckpointDir() is None:
        context.setCheckpointDir(get_scratch_dir(rows.sparkSession))
    return rows.checkpoint()


def pin_as_table(rows: DataFrame) -> DataFrame:
    """Materialize like ``pin``, but as Parquet, for accurate size statistics and column pruning."""
    return _written(rows, new_scratch_path(rows.sparkSession, "rows"))


@contextmanager
def temporary_tables(spark: SparkSession) -> Iterator[Materializer]:
    """Yield a ``pin_as_table`` variant whose tables are deleted on exit, for recurring jobs."""
    scratch_folder = Folder(spark, get_scratch_dir(spark))
    with scratch_folder.draft() as temp_dir:
        yield lambda rows: _written(
            rows, scratch_folder.path(f"{temp_dir}/{uuid.uuid4().hex}")
        )


def _written(rows: DataFrame, location: str) -> DataFrame:
    rows.write.parquet(location)
    return rows.sparkSession.read.schema(rows.schema).parquet(location)
