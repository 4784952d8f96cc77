"""Validate, publish and score historical exports, and compare them with the live archive."""

from __future__ import annotations

from collections.abc import Mapping
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from postpulse import schemas
from postpulse.functions.measures import positive_share_where
from postpulse.functions.places import US_STATES, StateRule
from postpulse.functions.text import empty_as_null
from postpulse.models.sentiment import Scorer
from postpulse.operators.geocoding import filter_posts_with_state
from postpulse.operators.items import filter_posts_with_text
from postpulse.operators.messages import to_score_records, encode_posts
from postpulse.operators.partitions import compact_partitions
from postpulse.sources.exports import read_history_csv
from postpulse.sources.topics import Topics
from postpulse.sources.warehouse import Warehouse


def backfill(
    spark: SparkSession,
    export_paths: Mapping[str, str],
    topics: Topics,
    rule: StateRule = US_STATES,
) -> None:
    """Publish posts with a valid state from each subject's CSV export to that subject's topic.

    ``export_paths`` maps subjects to CSV paths. Records are not deduplicated and state codes are
    not validated. The backfill is not idempotent: rerunning it republishes the posts.
    """
    export_dfs = [
        read_history_csv(spark, path).withColumn("subject", F.lit(subject))
        for subject, path in export_paths.items()
    ]
    if export_dfs:
        posts = reduce(DataFrame.unionByName, export_dfs).filter(
            rule.is_state(F.col("state"))
        )
        # Each file is parsed by a single task, so repartition to encode and write in parallel.
        topics.publish(encode_posts(compact_partitions(posts)))


def _read_history(warehouse: Warehouse) -> DataFrame:
    cleaned_columns = {
        name: empty_as_null(F.col(name)) for name in schemas.HISTORY_CSV_SCHEMA.names
    }
    return warehouse.read("history_posts").withColumns(cleaned_columns)


def _read_history_with_state(warehouse: Warehouse) -> DataFrame:
    return _read_history(warehouse).filter(US_STATES.is_state(F.col("state")))


def _union_feeds(warehouse: Warehouse) -> DataFrame:
    columns = ["subject", *schemas.POST_PAYLOAD_SCHEMA.names]
    live_posts = filter_posts_with_state(warehouse.read("post_archive"))
    return live_posts.selectExpr(
        "'live' AS feed", "archive_id AS source_id", *columns
    ).unionByName(
        _read_history_with_state(warehouse).selectExpr(
            "'history' AS feed", "record_id AS source_id", *columns
        )
    )


def validate_history(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Count historical records by subject and verdict, and save invalid ones to ``flawed_history``.

    A backfill drops ``no_state`` and ``other_state`` records, but still publishes ``no_text`` and
    ``wrong_code`` records. ``repeats`` counts duplicates of an earlier record on all CSV columns.
    """
    warehouse = Warehouse(spark, data_dir, out_dir)
    expected_code = US_STATES.code(F.col("state"))
    verdict = (
        F.when(F.col("state").isNull(), "no_state")
        .when(expected_code.isNull(), "other_state")
        .when(F.col("tweet").isNull(), "no_text")
        .when(~expected_code.eqNullSafe(F.col("state_code")), "wrong_code")
        .otherwise("ok")
    )
    validated = _read_history(warehouse).withColumn("verdict", verdict)
    warehouse.save("flawed_history", validated.filter("verdict != 'ok'"))

    row_hash = F.unhex(
        F.sha2(F.to_json(F.struct(*schemas.HISTORY_CSV_SCHEMA.names)), 256)
    )
    counts_by_hash = validated.groupBy("subject", "verdict", row_hash).agg(
        F.count("*").alias("copies"), F.min("record_id").alias("record_id")
    )
    return counts_by_hash.groupBy("subject", "verdict").agg(
        F.sum("copies").alias("records"),
        F.sum(F.col("copies") - 1).alias("repeats"),
        F.min("record_id").alias("first_record_id"),
    )


def merge_post_feeds(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Union the archived and historical posts that have a US state into ``us_posts``."""
    warehouse = Warehouse(spark, data_dir, out_dir)
    return warehouse.save("us_posts", _union_feeds(warehouse), partition_by=["subject"])


def score_history(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Batch-score historical posts that have a US state and save them to ``history_scores``.

    Records without text are quarantined in ``textless_history``.
    """
    warehouse = Warehouse(spark, data_dir, out_dir)
    records = _read_history_with_state(warehouse)
    warehouse.save(
        "textless_history", compact_partitions(records.filter("tweet IS NULL"))
    )
    scored = Scorer.load(warehouse).score(filter_posts_with_text(records))
    return warehouse.save(
        "history_scores", to_score_records(scored, "record_id"), partition_by=["name"]
    )


def history_live_shift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the change in positive share from historical to live posts, per subject and state."""
    warehouse = Warehouse(spark, data_dir)
    scored = Scorer.load(warehouse).score(
        filter_posts_with_text(_union_feeds(warehouse))
    )
    is_live = F.col("feed") == "live"
    feed_stats = scored.groupBy("subject", "state").agg(
        F.count_if(~is_live).alias("history_posts"),
        F.count_if(is_live).alias("live_posts"),
        positive_share_where(~is_live).alias("history_share"),
        positive_share_where(is_live).alias("live_share"),
    )
    return feed_stats.withColumn(
        "share_shift", F.col("live_share") - F.col("history_share")
    )
