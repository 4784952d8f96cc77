"""Count and ratio metrics shared across reports."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def score_counts() -> list[Column]:
    """Return the aggregates ``scores`` (row count) and ``positives`` (rows with sentiment 1)."""
    return [F.count("*").alias("scores"), F.sum("sentiment").alias("positives")]


def post_and_author_counts() -> list[Column]:
    """Return the aggregates ``posts`` (row count) and ``authors`` (distinct ``user_id`` count)."""
    return [F.count("*").alias("posts"), F.count_distinct("user_id").alias("authors")]


def positive_share() -> Column:
    """Return ``positives / scores`` for an aggregated row, or null if there are no scores."""
    return F.try_divide("positives", "scores").alias("positive_share")


def mean_sentiment() -> Column:
    """Return the aggregate ``positive_share``, the fraction of rows with sentiment 1."""
    return F.avg("sentiment").alias("positive_share")


def positive_share_where(condition: Column) -> Column:
    """Return the fraction of rows with sentiment 1 among those matching ``condition``."""
    return F.avg(F.when(condition, F.col("sentiment")))


def post_date() -> Column:
    """Return ``post_date``, an archived post's creation date in the archive time zone."""
    return F.col("created_at").cast("date").alias("post_date")


def score_date() -> Column:
    """Return ``score_date``, the date on which a row was scored."""
    return F.col("scored_at").cast("date").alias("score_date")


def count_or_null(count: Column) -> Column:
    """Replace a negative count, the scraper's sentinel for "unknown", with null."""
    return F.when(count >= 0, count)


def count_or_zero(count: Column) -> Column:
    """Cast a scraped count to long, replacing null and negative values with 0."""
    return F.greatest(count.cast("long"), F.lit(0))


def engagement() -> Column:
    """Return the sum of an archived post's likes and reposts."""
    return count_or_zero(F.col("likes")) + count_or_zero(F.col("retweet_count"))
