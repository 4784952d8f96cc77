"""Sentiment reports that score archived posts and use their author, time and engagement data."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from postpulse.functions.measures import (
    count_or_zero,
    engagement,
    mean_sentiment,
    post_and_author_counts,
    post_date,
    positive_share_where,
)
from postpulse.functions.times import SECONDS_PER_DAY, seconds_between
from postpulse.models.sentiment import Scorer
from postpulse.operators.geocoding import filter_posts_with_state, assign_grid_cells
from postpulse.operators.items import find_archive_duplicates, filter_posts_with_text
from postpulse.operators.joins import lookup_join
from postpulse.operators.keys import top_per_key
from postpulse.sources.warehouse import Warehouse

# Inclusive lower bounds of the account age buckets, in days.
ACCOUNT_AGE_BUCKETS = (0, 30, 365, 1825)


def engagement_weighted_sentiment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return daily sentiment by subject: unweighted, engagement-weighted and follower-weighted."""

    def weighted_share(weight: Column) -> Column:
        return F.try_divide(F.sum(weight * F.col("sentiment")), F.sum(weight))

    warehouse = Warehouse(spark, data_dir)
    scored = Scorer.load(warehouse).score(
        filter_posts_with_text(warehouse.read("post_archive"))
    )
    return scored.groupBy("subject", post_date()).agg(
        F.count("*").alias("posts"),
        F.sum(engagement()).alias("engagement"),
        mean_sentiment(),
        weighted_share(engagement()).alias("engagement_share"),
        weighted_share(count_or_zero(F.col("user_followers_count"))).alias(
            "follower_share"
        ),
    )


def author_stance_by_state(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each subject's supporters and opponents by state, counting every author once.

    An author's stance is the majority sentiment of their posts. Their state comes from their
    most recently archived post.
    """
    warehouse = Warehouse(spark, data_dir)
    posts = filter_posts_with_state(
        filter_posts_with_text(warehouse.read("post_archive"))
    ).filter("user_id IS NOT NULL")
    authors = (
        Scorer.load(warehouse)
        .score(posts)
        .groupBy("subject", "user_id")
        .agg(
            F.max_by("state", "archive_id").alias("state"),
            F.sum(2 * F.col("sentiment") - 1).alias("balance"),
        )
    )
    state_counts = authors.groupBy("subject", "state").agg(
        F.count("*").alias("authors"),
        F.count_if(F.col("balance") > 0).alias("supporters"),
        F.count_if(F.col("balance") < 0).alias("opponents"),
        F.count_if(F.col("balance") == 0).alias("undecided"),
    )
    return state_counts.withColumn(
        "supporter_share", F.col("supporters") / F.col("authors")
    )


def account_age_sentiment(
    spark: SparkSession, data_dir: str, age_buckets: Sequence[int] = ACCOUNT_AGE_BUCKETS
) -> DataFrame:
    """Aggregate each subject's sentiment by account age at the time of posting.

    High volume and one-sided sentiment from new accounts suggest a coordinated campaign.
    ``min_age_days`` is the bucket's lower bound; it is null if either date is missing or the post
    predates the account.
    """
    warehouse = Warehouse(spark, data_dir)
    age = seconds_between(F.col("user_join_date"), F.col("created_at"))
    lower_bounds = F.filter(
        F.lit(list(age_buckets)), lambda days: age >= days * SECONDS_PER_DAY
    )
    scored = Scorer.load(warehouse).score(
        filter_posts_with_text(warehouse.read("post_archive"))
    )
    grouped = scored.groupBy("subject", F.array_max(lower_bounds).alias("min_age_days"))
    return grouped.agg(*post_and_author_counts(), mean_sentiment())


def shared_post_sentiment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each subject's sentiment in single-subject posts and posts shared across subjects.

    Scores are per post, so a shared post's sentiment cannot be attributed to one subject.
    """
    warehouse = Warehouse(spark, data_dir)
    archive = warehouse.read("post_archive")
    shared_ids = (
        archive.groupBy("tweet_id")
        .agg((F.min("subject") != F.max("subject")).alias("shared"))
        .filter("shared")
    )
    scored = Scorer.load(warehouse).score(filter_posts_with_text(archive))
    is_shared = F.col("shared").isNotNull()
    return (
        lookup_join(scored, shared_ids, ["tweet_id"])
        .groupBy("subject")
        .agg(
            F.count_if(~is_shared).alias("own_posts"),
            F.count_if(is_shared).alias("shared_posts"),
            positive_share_where(~is_shared).alias("own_share"),
            positive_share_where(is_shared).alias("shared_share"),
            F.avg("sentiment").alias("overall_share"),
        )
    )


def sentiment_map_grid(
    spark: SparkSession, data_dir: str, cells_per_degree: int = 1
) -> DataFrame:
    """Aggregate each subject's sentiment on a global grid, including posts outside US states."""
    warehouse = Warehouse(spark, data_dir)
    posts = assign_grid_cells(
        filter_posts_with_text(warehouse.read("post_archive")), cells_per_degree
    )
    cells = (
        Scorer.load(warehouse).score(posts).groupBy("subject", "cell_lat", "cell_lon")
    )
    return cells.agg(*post_and_author_counts(), mean_sentiment())


def top_posts_by_state(spark: SparkSession, data_dir: str, top_n: int = 3) -> DataFrame:
    """Return the ``top_n`` posts by engagement for each subject, state and sentiment."""
    warehouse = Warehouse(spark, data_dir)
    archive = warehouse.read("post_archive")
    posts = filter_posts_with_state(filter_posts_with_text(archive)).join(
        find_archive_duplicates(archive), "archive_id", "anti"
    )
    group_cols = ["subject", "state", "sentiment"]
    scored = Scorer.load(warehouse).score(posts).withColumn("engagement", engagement())
    ranked = top_per_key(
        scored, group_cols, [F.desc("engagement"), "archive_id"], top_n, "post_rank"
    )
    return ranked.select(*group_cols, "post_rank", "archive_id", "engagement", "tweet")
