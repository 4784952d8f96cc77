"""Helpers for size estimation, repartitioning and controlling predicate pushdown."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Minimum compressed input size per task, for text cleaning and for lighter work respectively.
MIN_TASK_BYTES = 32 * 1024
MIN_LIGHT_TASK_BYTES = 512 * 1024
FULL_TASK_BYTES = 32 * 1024 * 1024


def estimate_size_bytes(df: DataFrame) -> int:
    """Return the ``explain("cost")`` size, which is based on file sizes and tends to be high."""
    return int(df._jdf.queryExecution().optimizedPlan().stats().sizeInBytes())


def fits_broadcast(df: DataFrame) -> bool:
    """Whether ``rows`` are known to be within ``spark.sql.autoBroadcastJoinThreshold``."""
    conf = df.sparkSession._jsparkSession.sessionState().conf()
    return estimate_size_bytes(df) <= conf.autoBroadcastJoinThreshold()


def repartition_small_input(
    df: DataFrame, min_task_bytes: int = MIN_TASK_BYTES
) -> DataFrame:
    """Repartition a small input across cores before expensive per-row work.

    Spark reads a small file in one task, regardless of per-row cost. Inputs with enough bytes or
    files to use every core are returned unchanged, so the shuffle is always small.
    """
    num_tasks = _small_input_task_count(df, min_task_bytes)
    return (
        df.repartition(num_tasks)
        if num_tasks and num_tasks > max(len(df.inputFiles()), 1)
        else df
    )


def repartition_for_write(df: DataFrame, *columns: str) -> DataFrame:
    """Repartition by the output partition columns to avoid small files, splitting large partitions.

    Small tables skip the rebalance hint, which would write all partitions serially in one task.
    """
    num_tasks = _small_input_task_count(df, MIN_TASK_BYTES)
    return (
        df.repartition(num_tasks, *columns)
        if num_tasks
        else df.hint("rebalance", *columns)
    )


def compact_partitions(df: DataFrame) -> DataFrame:
    """Rebalance partitions after a selective filter to avoid writing a small file per task."""
    return df.hint("rebalance")


def with_column_no_pushdown(df: DataFrame, name: str, value: Column) -> DataFrame:
    """Add an expensive column without letting downstream filters recompute it.

    Predicate pushdown copies a projected expression into the filter once per reference. Wrapping
    the expression in a generator blocks the pushdown.
    """
    return df.withColumn(name, F.explode_outer(F.array(value)))


def _small_input_task_count(df: DataFrame, min_task_bytes: int) -> int | None:
    if df.isStreaming:
        return None
    cores = df.sparkSession.sparkContext.defaultParallelism
    size = estimate_size_bytes(df)
    return (
        min(cores, size // min_task_bytes + 1)
        if size < cores * FULL_TASK_BYTES
        else None
    )
