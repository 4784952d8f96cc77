"""Helpers for configuring and starting micro-batch queries."""

from __future__ import annotations

from collections.abc import Callable, Iterator
from contextlib import AbstractContextManager, contextmanager, nullcontext
from threading import RLock

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from postpulse.session import SHUFFLE_PARTITIONS

DEFAULT_TRIGGER = "30 seconds"
# Trigger that processes all available data, then stops.
AVAILABLE_NOW = "available-now"
MIN_STATE_PARTITIONS = 8
STATE_STORE_PROVIDER_CONF = "spark.sql.streaming.stateStore.providerClass"
ROCKSDB_PROVIDER = (
    "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
)

_CONF_LOCK = RLock()


def start_query(
    stream: DataFrame,
    name: str,
    write_batch: Callable[[DataFrame, str], None],
    checkpoint: str,
    trigger: str = DEFAULT_TRIGGER,
    output_mode: str = "append",
) -> StreamingQuery:
    """Start a query that calls ``write_batch(batch_df, batch_name)`` for each micro-batch.

    ``batch_name`` is stable when a batch is replayed after a restart, and unique across
    checkpoints. Tables and file-based topics use it as an idempotency key.
    """
    spark_context = stream.sparkSession.sparkContext

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        query_id = spark_context.getLocalProperty("sql.streaming.queryId")
        write_batch(batch_df, f"{query_id}-{batch_id:08d}")

    trigger_options = (
        {"availableNow": True}
        if trigger == AVAILABLE_NOW
        else {"processingTime": trigger}
    )
    writer = (
        stream.writeStream.foreachBatch(process_batch)
        .trigger(**trigger_options)
        .outputMode(output_mode)
    )
    return writer.queryName(f"{name} ({checkpoint})").start(
        checkpointLocation=checkpoint
    )


def limit_state_partitions(spark: SparkSession) -> AbstractContextManager:
    """Cap state partitions, based on the core count, for queries started in this context.

    A query commits files for every state partition in every batch, and its partition count is
    fixed at first start. A session tuned for large shuffles would give a small aggregation
    thousands of state partitions.
    """
    shuffle_partitions = int(spark.conf.get(SHUFFLE_PARTITIONS))
    max_partitions = max(spark.sparkContext.defaultParallelism, MIN_STATE_PARTITIONS)
    return (
        _override_conf(spark, SHUFFLE_PARTITIONS, max_partitions)
        if shuffle_partitions > max_partitions
        else nullcontext()
    )


def use_rocksdb_state_store(spark: SparkSession) -> AbstractContextManager:
    """Use the off-heap RocksDB state store for queries first started in this context."""
    return _override_conf(spark, STATE_STORE_PROVIDER_CONF, ROCKSDB_PROVIDER)


@contextmanager
def _override_conf(spark: SparkSession, name: str, value: object) -> Iterator[None]:
    # Without the lock, concurrent threads could restore each other's overrides.
    with _CONF_LOCK:
        original_value = spark.conf.get(name)
        spark.conf.set(name, value)
        try:
            yield
        finally:
            spark.conf.set(name, original_value)


def batch_number(batch_name: str) -> int:
    """Extract the zero-based micro-batch id from a batch name."""
    return int(batch_name.rpartition("-")[2])


@contextmanager
def cached(rows: DataFrame) -> Iterator[DataFrame]:
    """Persist ``rows`` for reuse across writes and unpersist on exit. Lost blocks are recomputed."""
    try:
        yield rows.persist()
    finally:
        rows.unpersist()
