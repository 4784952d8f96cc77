"""Reprocessing of stored messages by replaying them through a streaming job."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from postpulse.functions.expressions import collection_literal
from postpulse.operators.partitions import (
    MIN_LIGHT_TASK_BYTES,
    estimate_size_bytes,
    repartition_small_input,
)
from postpulse.sources.tables import full_batch_bytes
from postpulse.sources.warehouse import Warehouse
from postpulse.streaming.runner import AVAILABLE_NOW

MIN_BATCHES = 3


def arrival_bucket(df: DataFrame, order_column: str, num_buckets: int) -> Column:
    """Assign each row to one of up to ``num_buckets`` approximate quantiles of ``order_column``."""
    quantiles = [i / num_buckets for i in range(1, num_buckets + 1)]
    upper_bounds = df.agg(F.percentile_approx(order_column, quantiles)).first()[0] or []
    return F.size(
        F.filter(
            collection_literal(upper_bounds, "array<bigint>"),
            lambda bound: bound < F.col(order_column),
        )
    )


def replay(
    warehouse: Warehouse,
    table: str,
    job_name: str,
    start_job: Callable[..., StreamingQuery],
    min_batches: int = MIN_BATCHES,
) -> None:
    """Run a streaming job over a table's plain Parquet files, ordered by its first column.

    Spark's file source does not guarantee ordering, so rows are staged in the job's inbox table
    one batch at a time. After each, ``start_job(stream, checkpoint=..., trigger=...)`` resumes the
    job from its checkpoint. A rerun stages only the rows missing from the inbox, even if the
    table's files have changed.
    """
    source_df = warehouse.read_plain(table)
    order_column = source_df.columns[0]
    num_batches = max(
        estimate_size_bytes(source_df) // full_batch_bytes(source_df.sparkSession) + 1,
        min_batches,
    )
    inbox = warehouse.output(f"inboxes/{job_name}", source_df.schema)

    def process_available() -> None:
        checkpoint = warehouse.checkpoint(job_name)
        start_job(
            inbox.read_stream(), checkpoint=checkpoint, trigger=AVAILABLE_NOW
        ).awaitTermination()

    if inbox.exists():
        process_available()
        source_df = source_df.join(inbox.read(), order_column, "anti")
    batch_index = arrival_bucket(source_df, order_column, num_batches)
    batched_df = repartition_small_input(source_df, MIN_LIGHT_TASK_BYTES).withColumn(
        "turn", batch_index
    )
    for _ in inbox.append_in_turn(batched_df, "turn"):
        process_available()
