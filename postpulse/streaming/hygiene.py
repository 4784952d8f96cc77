"""Streaming deduplication and late-message detection, based on arrival order.

Both jobs require a ``message_id`` that is unique within its topic and increases in arrival order.
They store their state in a table rather than in a per-key stateful operator, which would skew all
of a subject's scores, or all duplicates of a payload, into one task. State is written last, so a
replayed batch is never compared against its own rows.
"""

from __future__ import annotations

from datetime import timedelta
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from postpulse import schemas
from postpulse.functions.times import seconds_between
from postpulse.operators.keys import last_per_key
from postpulse.operators.messages import get_valid_scores
from postpulse.operators.ordering import OrderedRows
from postpulse.schemas import BINARY, LONG, TEXT, TIME, record
from postpulse.sources.tables import Table
from postpulse.sources.warehouse import Warehouse
from postpulse.streaming.replay import replay
from postpulse.streaming.runner import (
    DEFAULT_TRIGGER,
    batch_number,
    cached,
    start_query,
)

DEDUP_KEY = ["subject", "digest"]
SEEN_MESSAGE_SCHEMA = record(message_id=LONG, subject=TEXT, digest=BINARY, sent_at=TIME)
LATEST_SCORE_SCHEMA = record(message_id=LONG, name=TEXT, scored_at=TIME)
LATE_SCORE_SCHEMA = record(LATEST_SCORE_SCHEMA, newest_before=TIME, late_seconds=LONG)


def _fill_missing_message_ids(messages: DataFrame) -> DataFrame:
    missing_id_error = F.raise_error(
        "a message without message_id has no place in the order of arrival"
    )
    return messages.withColumn("message_id", F.coalesce("message_id", missing_id_error))


def start_dropping_resends(
    messages: DataFrame,
    kept: Table,
    seen: Table,
    checkpoint: str,
    trigger: str = DEFAULT_TRIGGER,
    within_seconds: int = 600,
    compact_every: int = 500,
) -> StreamingQuery:
    """Append deduplicated messages to ``kept``, dropping those with a null payload.

    A message is a duplicate if it was sent within ``within_seconds`` of the previous message with
    the same subject and payload. If two messages share a subject, payload and id, their order is
    ambiguous and the query fails. ``seen`` is a ``SEEN_MESSAGE_SCHEMA`` state table, compacted
    every ``compact_every`` batches.
    """

    def write_batch(batch_messages: DataFrame, batch_name: str) -> None:
        if seen.has_batch(batch_name):
            return
        validated = _fill_missing_message_ids(batch_messages).withColumnRenamed(
            "topic", "subject"
        )
        validated = validated.filter("payload IS NOT NULL")
        with cached(
            validated.withColumn("digest", F.unhex(F.sha2("payload", 256)))
        ) as incoming:
            batch_digests = incoming.select(*SEEN_MESSAGE_SCHEMA.names)
            seen_digests = _prune_seen_messages(
                seen.read(), batch_digests, within_seconds
            )
            history = OrderedRows.of(
                seen_digests.unionByName(batch_digests), DEDUP_KEY, ["message_id"]
            )
            gap_seconds = F.abs(
                seconds_between(F.col("before.sent_at"), F.col("sent_at"))
            )
            duplicate_id_error = F.raise_error(
                "two equal messages of a subject have the same message_id"
            )
            has_same_id = F.col("before.message_id") == F.col("message_id")
            is_duplicate = F.when(has_same_id, duplicate_id_error).otherwise(
                gap_seconds <= within_seconds
            )
            duplicates = history.previous("before", "sent_at").rows.filter(is_duplicate)
            kept.append(
                incoming.join(duplicates, [*DEDUP_KEY, "message_id"], "anti"),
                batch_name,
            )
            seen.append(
                last_per_key(batch_digests, DEDUP_KEY, ["message_id"]), batch_name
            )
        if (batch_number(batch_name) + 1) % compact_every == 0:
            seen.replace(
                last_per_key(seen.read(), DEDUP_KEY, ["message_id"]).sort("message_id")
            )

    return start_query(messages, "drop resends", write_batch, checkpoint, trigger)


def _prune_seen_messages(
    seen: DataFrame, incoming: DataFrame, within_seconds: int
) -> DataFrame:
    """Filter ``seen`` to the id range relevant to ``incoming``; Parquet statistics skip the rest.

    The range starts at the first message recent enough to fall in the deduplication window. All
    later ids are included, since they may have superseded that message.
    """
    min_sent_at = incoming.agg(F.min("sent_at")).first()[0]
    if min_sent_at is None:
        return seen.limit(0)
    cutoff = F.lit(str(min_sent_at - timedelta(seconds=within_seconds))).cast(
        "timestamp_ntz"
    )
    first_id = (
        seen.filter(F.col("sent_at") >= cutoff).agg(F.min("message_id")).first()[0]
    )
    return seen.filter(F.col("message_id") >= F.lit(first_id))


def start_diverting_late_scores(
    messages: DataFrame,
    late: Table,
    newest: Table,
    checkpoint: str,
    trigger: str = DEFAULT_TRIGGER,
    limit_seconds: int = 600,
) -> StreamingQuery:
    """Append scores that are more than ``limit_seconds`` late to ``late``.

    Lateness is measured against the latest ``scored_at`` seen so far for the subject, which is
    tracked in ``newest``, a ``LATEST_SCORE_SCHEMA`` state table.
    """

    def write_batch(batch_messages: DataFrame, batch_name: str) -> None:
        decoded = get_valid_scores(_fill_missing_message_ids(batch_messages))
        with cached(decoded.select(*LATEST_SCORE_SCHEMA.names)) as incoming:
            # A subject's state row has a lower id than its incoming rows, so it is never late.
            scores = newest.read().unionByName(incoming)
            if not late.has_batch(batch_name):
                ordered_scores = OrderedRows.of(scores, ["name"], ["message_id"])
                annotated = ordered_scores.max_before(
                    "newest_before", F.col("scored_at")
                ).rows
                late_seconds = seconds_between(
                    F.col("scored_at"), F.col("newest_before")
                ).cast("long")
                annotated = annotated.withColumn("late_seconds", late_seconds)
                late.append(
                    annotated.filter(F.col("late_seconds") > limit_seconds), batch_name
                )
            max_exprs = (
                F.max(name).alias(name) for name in ("message_id", "scored_at")
            )
            newest.replace(scores.groupBy("name").agg(*max_exprs))

    return start_query(messages, "divert late scores", write_batch, checkpoint, trigger)


def stream_drop_resends(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Stream the stored input messages into ``unique_messages``, deduplicating producer resends."""
    warehouse = Warehouse(spark, data_dir, out_dir)
    unique_table = warehouse.output("unique_messages", schemas.POST_MESSAGE_SCHEMA)
    state_table = warehouse.output("seen_messages", SEEN_MESSAGE_SCHEMA)
    start_job = partial(start_dropping_resends, kept=unique_table, seen=state_table)
    replay(warehouse, "post_messages", "stream_drop_resends", start_job)
    return unique_table.read().drop("payload")


def stream_late_scores(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Stream the stored scores, and write those more than ten minutes late to ``late_scores``."""
    warehouse = Warehouse(spark, data_dir, out_dir)
    late_table = warehouse.output("late_scores", LATE_SCORE_SCHEMA)
    state_table = warehouse.output("newest_scores", LATEST_SCORE_SCHEMA)
    start_job = partial(
        start_diverting_late_scores, late=late_table, newest=state_table
    )
    replay(warehouse, "sentiment_messages", "stream_late_scores", start_job)
    return late_table.read()
