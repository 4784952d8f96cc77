"""Encode and decode post messages (input topics) and score messages (shared output topic)."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from postpulse import schemas
from postpulse.functions.measures import score_counts
from postpulse.functions.payloads import (
    encode_payload,
    parse_object,
    parse_string_fields,
    decode_payload,
)
from postpulse.functions.times import parse_formatted_time, processing_time
from postpulse.operators.partitions import (
    repartition_small_input,
    with_column_no_pushdown,
)

SHARED_TOPIC = "sentiment"
SCORE_COLUMNS = ["name", "state", "state_code", "sentiment", "scored_at"]
# Parse the name as a variant to distinguish a JSON string from a number or an object.
SCORE_DECODE_SCHEMA = "state: string, state_code: string, sentiment: int, timestamp: string, name: variant"


def encode_posts(posts: DataFrame, id_col: str | None = None) -> DataFrame:
    """Encode posts as unkeyed messages on their subject's topic, with IDs from ``id_col``."""
    return posts.select(
        F.col("subject").alias("topic"),
        F.lit(None).cast("string").alias("message_key"),
        encode_payload(schemas.POST_PAYLOAD_SCHEMA.names, keep_nulls=True).alias(
            "payload"
        ),
        (F.col(id_col) if id_col else F.lit(None).cast("long")).alias("message_id"),
    )


def decode_posts(messages: DataFrame) -> DataFrame:
    """Add ``tweet``, ``state``, ``state_code`` and an ``outcome``: ok, no_text or malformed.

    The ``topic`` column, if present, is renamed to ``subject``.
    """
    post = parse_string_fields(
        decode_payload(F.col("payload")), schemas.POST_PAYLOAD_SCHEMA.names
    )
    parsed = with_column_no_pushdown(
        messages.withColumnRenamed("topic", "subject"), "post", post
    )
    outcome = (
        F.when(F.col("post").isNull(), "malformed")
        .when(F.col("post.tweet").isNull(), "no_text")
        .otherwise("ok")
    )
    return parsed.select("*", "post.*", outcome.alias("outcome")).drop("post")


def is_scorable() -> Column:
    """Return a predicate for decoded messages that have text to score."""
    return F.col("outcome") == "ok"


def to_score_records(
    scored: DataFrame, *extra_cols: str, stamp: Column | None = None
) -> DataFrame:
    """Select the published score fields, dropping the text and adding ``name`` and ``timestamp``.

    ``name`` is the subject, and ``timestamp`` is ``stamp``, defaulting to the processing time.
    The ``extra_cols`` come first in the output.
    """
    stamp = processing_time() if stamp is None else stamp
    enriched = scored.withColumns({"timestamp": stamp, "name": F.col("subject")})
    return enriched.select(*extra_cols, *schemas.SCORE_PAYLOAD_SCHEMA.names)


def encode_scores(scores: DataFrame, key: str = "name") -> DataFrame:
    """Encode scores for the shared topic, keyed by the column ``key``. Null fields are omitted."""
    return scores.select(
        F.lit(SHARED_TOPIC).alias("topic"),
        F.col(key).cast("string").alias("message_key"),
        encode_payload(schemas.SCORE_PAYLOAD_SCHEMA.names, keep_nulls=False).alias(
            "payload"
        ),
        "message_id",
    )


def decode_scores(messages: DataFrame) -> DataFrame:
    """Add the ``SCORE_COLUMNS`` and an ``is_score`` validity flag.

    A valid score has a name, a sentiment of 0 or 1 and a parseable timestamp. The state is not
    validated.
    """
    score = parse_object(decode_payload(F.col("payload")), SCORE_DECODE_SCHEMA)
    parsed = with_column_no_pushdown(messages, "score", score)
    name = F.col("score.name")
    decoded = parsed.select(
        *messages.columns,
        F.when(F.schema_of_variant(name) == "STRING", name.cast("string")).alias(
            "name"
        ),
        "score.state",
        "score.state_code",
        "score.sentiment",
        parse_formatted_time(F.col("score.timestamp")).alias("scored_at"),
    )
    is_score = (
        "name IS NOT NULL AND scored_at IS NOT NULL AND (sentiment IN (0, 1)) IS TRUE"
    )
    return decoded.withColumn("is_score", F.expr(is_score))


def get_valid_scores(messages: DataFrame) -> DataFrame:
    """Return ``message_id`` and the ``SCORE_COLUMNS`` for valid score messages."""
    return (
        decode_scores(repartition_small_input(messages))
        .filter("is_score")
        .select("message_id", *SCORE_COLUMNS)
    )


def aggregate_scores(messages: DataFrame, *group_cols: Column | str) -> DataFrame:
    """Count ``scores`` and ``positives`` in stored messages, grouped by ``group_cols``.

    The grouping expressions refer to the ``SCORE_COLUMNS``. Payloads are parsed in the scan
    stage, so only partial aggregates are shuffled.
    """
    return get_valid_scores(messages).groupBy(*group_cols).agg(*score_counts())
