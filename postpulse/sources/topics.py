"""Message topics backed by the file system or Kafka.

Producers supply ``topic``, ``message_key``, ``payload`` and ``message_id``. Consumers receive
those columns plus ``sent_at``. A subject's input topic is named after the subject.
"""

from __future__ import annotations

import uuid
from collections.abc import Mapping
from dataclasses import dataclass, field
from typing import Literal, Protocol

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from postpulse import schemas
from postpulse.functions.expressions import collection_literal
from postpulse.functions.times import to_utc_time
from postpulse.sources.files import Folder
from postpulse.sources.tables import file_stream_reader, full_batch_bytes

StartingOffsets = Literal["latest", "earliest"]

STORED_MESSAGE_SCHEMA = schemas.record(
    schemas.SCORE_MESSAGE_SCHEMA, topic=schemas.TEXT, segment=schemas.TEXT
)
TOPIC_PREFIX = "topic="
SEGMENT_PREFIX = "segment="
START_MARKER_PREFIX = "first-segment-"
SEGMENT_DIGITS = 10
SEGMENT_GLOB = SEGMENT_PREFIX + "?" * SEGMENT_DIGITS
BATCH_MESSAGES_PER_CORE = 1_000_000


class Topics(Protocol):
    """A group of topics that are written and read together."""

    def publish(self, messages: DataFrame, batch: str | None = None) -> None:
        """Publish each message to its topic. ``batch`` identifies a batch that may be replayed."""

    def read(self, batch: str | None = None) -> DataFrame:
        """Read all messages currently on the topics, optionally filtered by ``batch``."""

    def subscribe(
        self,
        checkpoint: str,
        start: StartingOffsets = "latest",
        max_per_batch: int | None = None,
    ) -> DataFrame:
        """Read the topics as a stream. ``start`` applies only to a query with a new checkpoint."""


class FolderTopics:
    """Topics stored as Parquet under ``location/topic=<name>/segment=<number>-<batch>/``.

    Publishing is atomic per topic and idempotent for named batches. Segment numbers increase
    with every published batch and serve as offsets.
    """

    def __init__(self, spark: SparkSession, location: str) -> None:
        self.spark = spark
        self._folder = Folder(spark, location)

    def publish(self, messages: DataFrame, batch: str | None = None) -> None:
        """Write one new segment per topic, skipping topics that already contain ``batch``."""
        batch = batch or uuid.uuid4().hex
        if "sent_at" not in messages.columns:
            messages = messages.withColumn(
                "sent_at", to_utc_time(F.current_timestamp())
            )
        records = messages.select(*schemas.SCORE_MESSAGE_SCHEMA.names, "topic")
        with self._folder.draft() as staging_dir:
            records.write.partitionBy("topic").parquet(self._folder.path(staging_dir))
            segment = f"{SEGMENT_PREFIX}{_format_segment_number(self._last_segment() + 1)}-{batch}"
            for topic in self._folder.names(TOPIC_PREFIX, inside=staging_dir):
                if not self._folder.last_match(f"{SEGMENT_GLOB}-{batch}", inside=topic):
                    self._folder.move(f"{staging_dir}/{topic}", f"{topic}/{segment}")

    def read(self, batch: str | None = None) -> DataFrame:
        """Read all messages currently on the topics, or only the segments of ``batch``."""
        self._folder.make()
        records = self.spark.read.schema(STORED_MESSAGE_SCHEMA).parquet(
            self._folder.path()
        )
        if batch:
            records = records.filter(
                F.substr("segment", F.lit(SEGMENT_DIGITS + 2)) == batch
            )
        return _to_messages(records)

    def subscribe(
        self,
        checkpoint: str,
        start: StartingOffsets = "latest",
        max_per_batch: int | None = None,
    ) -> DataFrame:
        """Stream from the offset in ``checkpoint``, up to ``max_per_batch`` files per trigger."""
        self._folder.make()
        reader = file_stream_reader(self.spark, STORED_MESSAGE_SCHEMA)
        if max_per_batch:
            reader = reader.option("maxFilesPerTrigger", max_per_batch)
        else:
            reader = reader.option("maxBytesPerTrigger", full_batch_bytes(self.spark))
        segment_filter = F.col("segment") >= self._starting_position(checkpoint, start)
        return _to_messages(reader.parquet(self._folder.path()).filter(segment_filter))

    def _starting_position(self, checkpoint: str, start: StartingOffsets) -> str:
        if start not in ("latest", "earliest"):
            raise ValueError(f"start must be 'latest' or 'earliest', not {start!r}")
        folder = Folder(self.spark, checkpoint)
        if not folder.names(START_MARKER_PREFIX):
            last_skipped_segment = self._last_segment() if start == "latest" else 0
            folder.make(
                START_MARKER_PREFIX + _format_segment_number(last_skipped_segment + 1)
            )
        return folder.names(START_MARKER_PREFIX)[0].removeprefix(START_MARKER_PREFIX)

    def _last_segment(self) -> int:
        """Return the highest segment number across topics, or 0 if nothing has been published."""
        topics = self._folder.names(TOPIC_PREFIX)
        names = filter(
            None,
            (self._folder.last_match(f"{SEGMENT_PREFIX}*", topic) for topic in topics),
        )
        return max(
            (int(name.removeprefix(SEGMENT_PREFIX)[:SEGMENT_DIGITS]) for name in names),
            default=0,
        )


def _format_segment_number(segment: int) -> str:
    return str(segment).zfill(SEGMENT_DIGITS)


def _to_messages(records: DataFrame) -> DataFrame:
    return records.withColumn("topic", F.coalesce("topic", F.lit(""))).drop("segment")


@dataclass(frozen=True)
class KafkaTopics:
    """Kafka topics with at-least-once delivery. Requires Spark's Kafka connector.

    ``names`` maps logical topic names to Kafka topic names. A consumer's ``message_id`` is the
    record's offset, so it orders messages only within a partition.
    """

    spark: SparkSession
    servers: str
    names: Mapping[str, str]
    options: Mapping[str, str] = field(default_factory=dict)

    def publish(self, messages: DataFrame, batch: str | None = None) -> None:
        """Publish the messages with ``batch`` as a header. Replays are not deduplicated."""
        records = self.to_records(messages)
        if batch:
            records = records.withColumn("headers", F.array(_batch_header(batch)))
        records.write.format("kafka").options(**self.connection()).save()

    def read(self, batch: str | None = None) -> DataFrame:
        """Read all messages that Kafka still retains, optionally filtered by ``batch``."""
        reader = self.spark.read.format("kafka").options(
            **self.subscription("earliest")
        )
        records = reader.option("includeHeaders", bool(batch)).load()
        if batch:
            records = records.filter(F.array_contains("headers", _batch_header(batch)))
        return self.from_records(records)

    def subscribe(
        self,
        checkpoint: str,
        start: StartingOffsets = "latest",
        max_per_batch: int | None = None,
    ) -> DataFrame:
        """Stream up to ``max_per_batch`` messages per trigger. Spark checkpoints start offsets."""
        default_limit = (
            self.spark.sparkContext.defaultParallelism * BATCH_MESSAGES_PER_CORE
        )
        options = self.subscription(start, max_per_batch or default_limit)
        return self.from_records(
            self.spark.readStream.format("kafka").options(**options).load()
        )

    def connection(self) -> dict[str, str]:
        """Return the connector options for a producer."""
        return {"kafka.bootstrap.servers": self.servers, **self.options}

    def subscription(
        self, start: StartingOffsets, max_per_batch: int | None = None
    ) -> dict[str, str]:
        """Return the connector options for a consumer."""
        options = {"subscribe": ",".join(self.names.values()), "startingOffsets": start}
        if max_per_batch:
            options["maxOffsetsPerTrigger"] = str(max_per_batch)
        return {**options, **self.connection()}

    def to_records(self, messages: DataFrame) -> DataFrame:
        """Convert messages to Kafka records. A topic missing from ``names`` fails the write."""
        unmapped_error = F.raise_error(
            F.concat(F.lit("no Kafka topic is set for "), "topic")
        )
        return messages.select(
            F.coalesce(_map_topic_name(self.names), unmapped_error).alias("topic"),
            F.col("message_key").alias("key"),
            F.col("payload").alias("value"),
        )

    def from_records(self, records: DataFrame) -> DataFrame:
        """Convert Kafka records to messages."""
        return records.select(
            F.col("offset").alias("message_id"),
            F.col("key").cast("string").alias("message_key"),
            to_utc_time(F.col("timestamp")).alias("sent_at"),
            F.col("value").alias("payload"),
            _map_topic_name(
                {kafka_name: name for name, kafka_name in self.names.items()}
            ).alias("topic"),
        )


def _map_topic_name(names: Mapping[str, str]) -> Column:
    return F.try_element_at(
        collection_literal(dict(names), "map<string, string>"), F.col("topic")
    )


def _batch_header(batch: str) -> Column:
    return F.struct(F.lit("batch").alias("key"), F.lit(batch.encode()).alias("value"))
