"""Streaming aggregations that keep the dashboard tables up to date from the topics.

Running totals are held in Spark's state store. There is no watermark, because late messages must
always be counted; state size grows with the number of groups (e.g. subject x state x hour), not
with the number of messages. Each batch writes full totals rather than deltas, so replays are
idempotent. Tables that grow over time are partitioned by day, and a batch rewrites only the
affected partitions.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass
from functools import partial

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from postpulse.functions.measures import positive_share, score_counts
from postpulse.functions.text import hashtags
from postpulse.functions.times import seconds_between
from postpulse.operators.keys import top_per_key
from postpulse.operators.messages import decode_posts, is_scorable, get_valid_scores
from postpulse.schemas import DATE, DOUBLE, INT, LONG, TEXT, TIME, record
from postpulse.sources.tables import PartitionSpec, Table
from postpulse.sources.warehouse import POST_TOPICS, SCORE_TOPIC, Warehouse
from postpulse.streaming.replay import replay
from postpulse.streaming.runner import (
    DEFAULT_TRIGGER,
    cached,
    start_query,
    use_rocksdb_state_store,
    limit_state_partitions,
)

FEED_KEY_SCHEMA = record(name=TEXT, state=TEXT)
TOTALS_SCHEMA = record(scores=LONG, positives=LONG, positive_share=DOUBLE)
STATE_TOTALS_SCHEMA = record(FEED_KEY_SCHEMA, TOTALS_SCHEMA, last_scored_at=TIME)
HOURLY_TOTALS_SCHEMA = record(
    FEED_KEY_SCHEMA, record(window_start=TIME, window_end=TIME), TOTALS_SCHEMA
)
SLIDING_TOTALS_SCHEMA = record(record(name=TEXT, window_start=TIME), TOTALS_SCHEMA)
ACTIVITY_SCHEMA = record(
    FEED_KEY_SCHEMA,
    record(window_start=TIME, first_at=TIME, last_at=TIME),
    TOTALS_SCHEMA,
)
TRENDING_SCHEMA = record(
    subject=TEXT,
    sent_date=DATE,
    hashtag=TEXT,
    tag_rank=INT,
    messages=LONG,
    previous_messages=LONG,
)
WINDOW_DATE_PARTITION_SPEC = {"window_date": "date(window_start)"}
SESSION_GAP_SECONDS = 1800


def _start_upsert_query(
    totals: DataFrame,
    name: str,
    table: Table,
    key_columns: Sequence[str],
    checkpoint: str,
    trigger: str,
) -> StreamingQuery:
    def upsert_batch(updates: DataFrame, _batch_name: str) -> None:
        with cached(updates):
            table.upsert(updates.select("*", positive_share()), key_columns)

    with limit_state_partitions(totals.sparkSession):
        return start_query(totals, name, upsert_batch, checkpoint, trigger, "update")


def start_state_totals(
    messages: DataFrame, table: Table, checkpoint: str, trigger: str = DEFAULT_TRIGGER
) -> StreamingQuery:
    """Upsert totals per subject and state into a ``STATE_TOTALS_SCHEMA`` table."""
    last_scored_at = F.max("scored_at").alias("last_scored_at")
    totals = (
        get_valid_scores(messages)
        .groupBy(*FEED_KEY_SCHEMA.names)
        .agg(*score_counts(), last_scored_at)
    )
    return _start_upsert_query(
        totals, "state totals", table, FEED_KEY_SCHEMA.names, checkpoint, trigger
    )


def start_hourly_totals(
    messages: DataFrame, table: Table, checkpoint: str, trigger: str = DEFAULT_TRIGGER
) -> StreamingQuery:
    """Upsert totals per subject, state and scoring hour into an ``HOURLY_TOTALS_SCHEMA`` table."""
    totals = (
        get_valid_scores(messages)
        .groupBy(*FEED_KEY_SCHEMA.names, F.window("scored_at", "1 hour"))
        .agg(*score_counts())
        .selectExpr(
            "* EXCEPT (window)",
            "window.start AS window_start",
            "window.end AS window_end",
        )
    )
    key_columns = [*FEED_KEY_SCHEMA.names, "window_start"]
    return _start_upsert_query(
        totals, "hourly totals", table, key_columns, checkpoint, trigger
    )


def start_sliding_totals(
    messages: DataFrame,
    table: Table,
    checkpoint: str,
    trigger: str = DEFAULT_TRIGGER,
    length: str = "6 hours",
    slide: str = "1 hour",
) -> StreamingQuery:
    """Upsert totals per subject and sliding window into a ``SLIDING_TOTALS_SCHEMA`` table."""
    window_start = F.window("scored_at", length, slide)["start"].alias("window_start")
    totals = (
        get_valid_scores(messages).groupBy("name", window_start).agg(*score_counts())
    )
    key_columns = ["name", "window_start"]
    return _start_upsert_query(
        totals, "sliding totals", table, key_columns, checkpoint, trigger
    )


def compute_subject_gaps(sliding_totals: DataFrame) -> DataFrame:
    """Return the difference in positive share for each pair of subjects in the same window."""
    left, right = (
        sliding_totals.selectExpr(
            "window_start",
            f"name AS name_{suffix}",
            f"scores AS scores_{suffix}",
            f"positive_share AS share_{suffix}",
        )
        for suffix in "ab"
    )
    pairs = left.join(right, "window_start").filter("name_a < name_b")
    return pairs.selectExpr(
        "window_start",
        "name_a",
        "name_b",
        "scores_a",
        "scores_b",
        "share_a - share_b AS share_gap",
    )


def start_feed_activity(
    messages: DataFrame, table: Table, checkpoint: str, trigger: str = DEFAULT_TRIGGER
) -> StreamingQuery:
    """Upsert each state feed's activity into an ``ACTIVITY_SCHEMA`` table.

    Each row holds the totals and the first and last score timestamps of a 30-minute window.
    """
    window = F.window("scored_at", f"{SESSION_GAP_SECONDS} seconds")
    time_bounds = F.min("scored_at").alias("first_at"), F.max("scored_at").alias(
        "last_at"
    )
    totals = (
        get_valid_scores(messages)
        .filter("state IS NOT NULL")
        .groupBy(*FEED_KEY_SCHEMA.names, window["start"].alias("window_start"))
        .agg(*time_bounds, *score_counts())
    )
    key_columns = [*FEED_KEY_SCHEMA.names, "window_start"]
    return _start_upsert_query(
        totals, "feed activity", table, key_columns, checkpoint, trigger
    )


def sessionize_activity(activity: DataFrame) -> DataFrame:
    """Split each feed into sessions at gaps over 30 minutes, and report the gap before each.

    Such a gap cannot fall within one 30-minute window, so ``activity`` is enough to detect them
    all. A late score therefore updates a single stored row, even if it merges two sessions.
    """
    feed_window = Window.partitionBy(*FEED_KEY_SCHEMA.names).orderBy("window_start")
    gap_seconds = seconds_between(
        F.lag("last_at").over(feed_window), F.col("first_at")
    ).cast("long")
    return (
        activity.withColumn(
            "silence", F.when(gap_seconds > SESSION_GAP_SECONDS, gap_seconds)
        )
        .withColumn("session", F.count("silence").over(feed_window))
        .groupBy(*FEED_KEY_SCHEMA.names, "session")
        .agg(
            F.min("first_at").alias("session_start"),
            F.max("last_at").alias("session_end"),
            F.sum("scores").alias("scores"),
            F.max("silence").alias("silence_seconds"),
        )
        .drop("session")
    )


def start_trending_hashtags(
    messages: DataFrame,
    table: Table,
    checkpoint: str,
    trigger: str = DEFAULT_TRIGGER,
    top: int = 10,
) -> StreamingQuery:
    """Maintain the ``top`` hashtags per subject and day in a ``TRENDING_SCHEMA`` table.

    Each occurrence also counts towards the next day's ``previous_messages``. Counts only increase,
    so the new ranking can be computed from the stored ranking and the batch's updated counts.
    Counts for all other hashtags stay on disk in the RocksDB state store.
    """
    group_columns = ["subject", "sent_date"]
    counts = (
        decode_posts(messages)
        .filter(is_scorable())
        .withColumn("hashtag", F.explode(hashtags(F.col("tweet"))))
        .withColumn("days_on", F.explode(F.lit([0, 1])))
        .withColumn("sent_date", F.date_add(F.col("sent_at").cast("date"), "days_on"))
        .groupBy(*group_columns, "hashtag")
        .agg(
            F.count_if(F.col("days_on") == 0).alias("messages"),
            F.count_if(F.col("days_on") == 1).alias("previous_messages"),
        )
    )

    def rank_hashtags(updates: DataFrame, existing: DataFrame) -> DataFrame:
        candidates = (
            updates.unionByName(existing.drop("tag_rank"))
            .groupBy(*group_columns, "hashtag")
            .agg(
                *(F.max(name).alias(name) for name in ("messages", "previous_messages"))
            )
        )
        return top_per_key(
            candidates, group_columns, [F.desc("messages"), "hashtag"], top, "tag_rank"
        )

    def write_batch(batch_counts: DataFrame, _batch_name: str) -> None:
        with cached(batch_counts.filter("messages > 0")) as updates:
            table.rewrite_partitions(updates, partial(rank_hashtags, updates))

    with limit_state_partitions(counts.sparkSession), use_rocksdb_state_store(
        counts.sparkSession
    ):
        return start_query(
            counts, "trending hashtags", write_batch, checkpoint, trigger, "update"
        )


@dataclass(frozen=True)
class Dashboard:
    """A dashboard table's schema, message source, query start function and partition spec."""

    schema: StructType
    source: str
    start: Callable[..., StreamingQuery]
    layout: PartitionSpec = ()


DASHBOARDS = {
    "state_totals": Dashboard(STATE_TOTALS_SCHEMA, SCORE_TOPIC, start_state_totals),
    "hourly_totals": Dashboard(
        HOURLY_TOTALS_SCHEMA,
        SCORE_TOPIC,
        start_hourly_totals,
        WINDOW_DATE_PARTITION_SPEC,
    ),
    "sliding_totals": Dashboard(
        SLIDING_TOTALS_SCHEMA,
        SCORE_TOPIC,
        start_sliding_totals,
        WINDOW_DATE_PARTITION_SPEC,
    ),
    "feed_activity": Dashboard(
        ACTIVITY_SCHEMA, SCORE_TOPIC, start_feed_activity, WINDOW_DATE_PARTITION_SPEC
    ),
    "trending_hashtags": Dashboard(
        TRENDING_SCHEMA, POST_TOPICS, start_trending_hashtags, ["sent_date"]
    ),
}


def _replay_dashboard(warehouse: Warehouse, name: str) -> DataFrame:
    dashboard = DASHBOARDS[name]
    table = warehouse.output(name, dashboard.schema, dashboard.layout)
    replay(
        warehouse,
        dashboard.source,
        f"replayed_{name}",
        partial(dashboard.start, table=table),
    )
    return table.read()


def stream_state_totals(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Stream the stored scores into ``state_totals``: sentiment per subject and state."""
    return _replay_dashboard(Warehouse(spark, data_dir, out_dir), "state_totals")


def stream_hourly_sentiment(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Stream the stored scores into ``hourly_totals``: sentiment per subject, state and hour."""
    return _replay_dashboard(Warehouse(spark, data_dir, out_dir), "hourly_totals")


def stream_sliding_subject_gap(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Stream the stored scores into six-hour ``sliding_totals``, and compare the subjects."""
    return compute_subject_gaps(
        _replay_dashboard(Warehouse(spark, data_dir, out_dir), "sliding_totals")
    )


def stream_scoring_sessions(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Stream the stored scores into ``feed_activity``, and return sessions and inactivity gaps."""
    return sessionize_activity(
        _replay_dashboard(Warehouse(spark, data_dir, out_dir), "feed_activity")
    )


def stream_trending_hashtags(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Stream the stored input messages into ``trending_hashtags``: the daily top ten per subject."""
    return _replay_dashboard(Warehouse(spark, data_dir, out_dir), "trending_hashtags")
