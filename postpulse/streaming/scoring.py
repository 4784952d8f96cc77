"""Streaming sentiment scoring of posts from the input topics."""

from __future__ import annotations

from dataclasses import dataclass, replace
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from postpulse import schemas
from postpulse.functions.measures import positive_share, score_counts
from postpulse.functions.text import clean_tokens
from postpulse.models.sentiment import CURRENT, Scorer
from postpulse.operators.messages import (
    to_score_records,
    decode_posts,
    encode_scores,
    is_scorable,
)
from postpulse.operators.partitions import compact_partitions, repartition_small_input
from postpulse.sources.tables import Table
from postpulse.sources.topics import StartingOffsets, Topics
from postpulse.sources.warehouse import SCORE_TOPIC, Warehouse
from postpulse.streaming.replay import replay
from postpulse.streaming.runner import (
    AVAILABLE_NOW,
    DEFAULT_TRIGGER,
    batch_number,
    cached,
    start_query,
)

CONSOLE_ROWS = 20
SCORING_QUERY = "score_posts"
# Timestamp at which rollout simulations split the stored messages into before and after.
DEFAULT_CUTOVER = "2024-04-15 00:00:00"
BATCH_TOTALS_SCHEMA = schemas.record(
    batch_no=schemas.INT, name=schemas.TEXT, scores=schemas.LONG, positives=schemas.LONG
)


def print_batch(
    scores: DataFrame, batch_name: str, num_rows: int = CONSOLE_ROWS
) -> None:
    """Print a batch's first ``num_rows`` scores to stdout without truncation."""
    print(f"Batch {batch_number(batch_name)}")
    scores.select(*schemas.SCORE_PAYLOAD_SCHEMA.names).show(num_rows, truncate=False)


def score_messages(messages: DataFrame, scorer: Scorer) -> DataFrame:
    """Decode and score messages. Only those that cannot be scored keep their ``payload``."""
    posts = decode_posts(repartition_small_input(messages)).withColumn(
        "tokens", clean_tokens(F.col("tweet"))
    )
    scored = scorer.score_tokens(posts)
    scored = scored.withColumn("payload", F.when(~is_scorable(), F.col("payload")))
    return to_score_records(scored, *schemas.REJECTED_MESSAGE_SCHEMA.names)


@dataclass(frozen=True)
class ScoringJob:
    """Scores every subject's messages and publishes them to one topic, keyed by ``key``.

    Each batch is scored once, so the topic and the console get the same rows. Messages that are
    malformed or have no text go to the ``rejects`` dead-letter table instead of failing the query.
    """

    scorer: Scorer
    output: Topics
    rejects: Table
    console_rows: int = 0
    key: str = "name"

    @classmethod
    def of(cls, warehouse: Warehouse, model_name: str = CURRENT) -> ScoringJob:
        """Create a job from a warehouse's stored model, sentiment topic and ``rejected_messages``."""
        scorer = Scorer.load(warehouse, model_name)
        return cls(
            scorer, warehouse.topics(SCORE_TOPIC), warehouse.table("rejected_messages")
        )

    def start(
        self, messages: DataFrame, checkpoint: str, trigger: str = DEFAULT_TRIGGER
    ) -> StreamingQuery:
        """Start scoring a stream of messages, or resume from ``checkpoint``."""
        return start_query(
            messages, "score posts", self.write_batch, checkpoint, trigger
        )

    def catch_up(
        self,
        topics: Topics,
        checkpoint: str,
        starting_offsets: StartingOffsets = "earliest",
    ) -> None:
        """Score the messages added to ``topics`` since the checkpoint, blocking until done."""
        messages = topics.subscribe(checkpoint, starting_offsets)
        self.start(messages, checkpoint, AVAILABLE_NOW).awaitTermination()

    def write_batch(self, messages: DataFrame, batch_name: str) -> None:
        """Score one batch and write it to every sink."""
        with cached(score_messages(messages, self.scorer)) as results:
            scores = results.filter(is_scorable())
            self.output.publish(encode_scores(scores, self.key), batch_name)
            self.rejects.append(
                compact_partitions(results.filter(~is_scorable())), batch_name
            )
            if self.console_rows:
                print_batch(scores, batch_name, self.console_rows)

    def published(self) -> DataFrame:
        """Read ``message_id``, ``message_key`` and the decoded score fields from the output topic."""
        score = F.from_json(
            F.col("payload").cast("string"), schemas.SCORE_PAYLOAD_SCHEMA
        )
        messages = self.output.read().withColumn("score", score)
        return messages.select("message_id", "message_key", "score.*")


def score_post_stream(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    model_name: str = CURRENT,
    console_rows: int = CONSOLE_ROWS,
) -> DataFrame:
    """Score the stored input messages as a stream, and return the sentiment topic's records.

    The first ``console_rows`` scores of each batch are also printed.
    """
    warehouse = Warehouse(spark, data_dir, out_dir)
    job = replace(ScoringJob.of(warehouse, model_name), console_rows=console_rows)
    messages = warehouse.stream_plain("post_messages")
    job.start(
        messages, warehouse.checkpoint("score_post_stream"), AVAILABLE_NOW
    ).awaitTermination()
    return job.published()


def score_stream_restart(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Simulate a restart: score half of the messages, stop, and resume once the rest arrive.

    In the returned counts, ``scores`` and ``distinct_messages`` should be equal.
    """
    warehouse = Warehouse(spark, data_dir, out_dir)
    job = ScoringJob.of(warehouse)
    replay(warehouse, "post_messages", "score_stream_restart", job.start, min_batches=2)
    return (
        job.published()
        .groupBy("name", "state")
        .agg(
            F.count("*").alias("scores"),
            F.count_distinct("message_id").alias("distinct_messages"),
            F.sum("sentiment").alias("positives"),
        )
    )


def split_at(messages: DataFrame, cutover: str) -> tuple[DataFrame, DataFrame]:
    """Split messages into those sent before ``cutover`` and those sent at or after it."""
    is_before = F.col("sent_at") < F.lit(cutover).cast("timestamp_ntz")
    return messages.filter(is_before), messages.filter(~is_before)


def score_stream_from_latest(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    cutover: str = DEFAULT_CUTOVER,
    start: StartingOffsets = "latest",
) -> DataFrame:
    """Simulate starting a new query at ``cutover``, and return the scores it publishes.

    Earlier messages are already on the topics. Starting from ``latest`` skips that backlog.
    """
    warehouse = Warehouse(spark, data_dir, out_dir)
    job = ScoringJob.of(warehouse)
    topics = warehouse.topics("inboxes/score_stream_from_latest")
    messages = warehouse.read("post_messages").selectExpr(
        "subject AS topic",
        "string(NULL) AS message_key",
        "payload",
        "message_id",
        "sent_at",
    )
    for phase, phase_messages in zip(("before", "after"), split_at(messages, cutover)):
        topics.publish(phase_messages, phase)
        job.catch_up(topics, warehouse.checkpoint("score_stream_from_latest"), start)
    return job.published().select(
        "message_id", "name", "state", "state_code", "sentiment"
    )


def stream_console_monitor(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    rows: int = CONSOLE_ROWS,
) -> DataFrame:
    """Print each batch of scores to the console for monitoring, without publishing them.

    Totals per batch and subject are written to ``monitored_batches`` and returned.
    """
    warehouse = Warehouse(spark, data_dir, out_dir)
    scorer = Scorer.load(warehouse)
    totals = warehouse.output("monitored_batches", BATCH_TOTALS_SCHEMA)

    def monitor_batch(messages: DataFrame, batch_name: str) -> None:
        with cached(score_messages(messages, scorer).filter(is_scorable())) as scores:
            counts = scores.groupBy("name").agg(*score_counts())
            totals.append(
                counts.withColumn("batch_no", F.lit(batch_number(batch_name))),
                batch_name,
            )
            print_batch(scores, batch_name, rows)

    start_job = partial(start_query, name="monitor scores", write_batch=monitor_batch)
    replay(warehouse, "post_messages", "stream_console_monitor", start_job)
    return totals.read().select("*", positive_share())
