"""Decode raw topic messages into typed, validated tables."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from postpulse import schemas
from postpulse.functions.measures import score_date
from postpulse.operators.messages import (
    SCORE_COLUMNS,
    decode_posts,
    decode_scores,
    is_scorable,
)
from postpulse.operators.partitions import (
    repartition_for_write,
    compact_partitions,
    repartition_small_input,
)
from postpulse.sources.scratch import pin
from postpulse.sources.warehouse import Warehouse


def safe_partition_value(name: Column) -> Column:
    """Return ``name`` if it is short and safe in a partition path, otherwise its SHA-1 hash."""
    return F.when(name.rlike(r"\A[\w.-]{1,40}\z"), name).otherwise(F.sha1(name))


def decode_post_messages(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Decode input topic messages and label each with an outcome: ok, no_text or malformed.

    Messages that are not ok are written to ``quarantined_posts`` with their raw payload.
    """
    warehouse = Warehouse(spark, data_dir, out_dir)
    decoded = decode_posts(repartition_small_input(warehouse.read("post_messages")))
    decoded = pin(
        decoded.withColumn("payload", F.when(~is_scorable(), F.col("payload")))
    )
    rejected = decoded.filter(~is_scorable()).select(
        *schemas.REJECTED_MESSAGE_SCHEMA.names
    )
    warehouse.save("quarantined_posts", compact_partitions(rejected))
    return decoded.select(
        "message_id", "subject", *schemas.POST_PAYLOAD_SCHEMA.names, "outcome"
    )


def decode_sentiment_messages(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Write the sentiment topic to the typed ``scores`` table, partitioned by subject and day.

    Messages that are not valid scores are written to ``quarantined_scores`` with their raw payload.
    """
    warehouse = Warehouse(spark, data_dir, out_dir)
    decoded = decode_scores(
        repartition_small_input(warehouse.read("sentiment_messages"))
    )
    decoded = pin(
        decoded.withColumn("payload", F.when(~F.col("is_score"), F.col("payload")))
    )
    rejected = decoded.filter("NOT is_score").select(
        *schemas.SCORE_MESSAGE_SCHEMA.names
    )
    warehouse.save("quarantined_scores", compact_partitions(rejected))
    partition_cols = ["name_key", "score_date"]
    scores = decoded.filter("is_score").select(
        "message_id", *SCORE_COLUMNS, score_date()
    )
    scores = scores.withColumn("name_key", safe_partition_value(F.col("name")))
    saved = warehouse.save(
        "scores",
        repartition_for_write(scores, *partition_cols),
        partition_by=partition_cols,
    )
    return saved.drop(*partition_cols)
