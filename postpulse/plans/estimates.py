"""Approximate aggregations over large tables, using sketches and sampling."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from postpulse.functions.measures import post_date
from postpulse.models.sentiment import Scorer
from postpulse.operators.geocoding import (
    build_gazetteer,
    geocode,
    filter_posts_with_state,
)
from postpulse.operators.items import flatten_items, filter_posts_with_text
from postpulse.operators.joins import lookup_join
from postpulse.operators.keys import top_per_key
from postpulse.operators.lexicon import (
    explode_tokens,
    build_lemma_lookup,
    with_clean_tokens,
)
from postpulse.sources.scratch import pin, pin_as_table
from postpulse.sources.warehouse import Warehouse

# Sketches of 2^13 entries have a standard error of about 1.1%.
SKETCH_SIZE_LOG2 = 13
PERCENTILES = (50, 90, 99)
# Approximate percentiles have a relative rank error of at most 1 / RANK_ACCURACY.
RANK_ACCURACY = 10_000


def approx_authors_by_state(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the number of distinct authors of scraped posts by subject and state.

    A theta sketch depends only on the set of authors, not on row order or duplicates.
    """
    warehouse = Warehouse(spark, data_dir)
    state_lookup = filter_posts_with_state(
        build_gazetteer(warehouse.read("geocoder_responses"))
    )
    items = flatten_items(warehouse.read("scraped_posts")).filter("user_id IS NOT NULL")
    authors = F.theta_sketch_estimate(
        F.theta_sketch_agg(F.xxhash64("user_id"), SKETCH_SIZE_LOG2)
    )
    grouped = geocode(items, state_lookup, how="inner").groupBy("subject", "state")
    return grouped.agg(F.count("*").alias("item_rows"), authors.alias("authors"))


def approx_rolling_authors(
    spark: SparkSession, data_dir: str, out_dir: str | None = None, days: int = 7
) -> DataFrame:
    """Estimate each subject's distinct authors over a rolling window, one week by default.

    Each day's authors are stored as an HLL sketch of a few kilobytes in ``daily_authors``.
    Sketches are mergeable, so any date range can be queried without rescanning the posts.
    """
    warehouse = Warehouse(spark, data_dir, out_dir)
    posts = warehouse.read("post_archive").filter(
        "user_id IS NOT NULL AND created_at IS NOT NULL"
    )
    sketch = F.hll_sketch_agg(F.xxhash64("user_id"), SKETCH_SIZE_LOG2).alias(
        "author_sketch"
    )
    daily = posts.groupBy("subject", post_date()).agg(
        F.count("*").alias("posts"), sketch
    )
    window = (
        Window.partitionBy("subject")
        .orderBy(F.unix_date("post_date"))
        .rangeBetween(1 - days, 0)
    )
    authors = F.hll_sketch_estimate(F.hll_union_agg("author_sketch").over(window))
    stored = warehouse.save("daily_authors", daily)
    return stored.select("subject", "post_date", "posts", authors.alias("week_authors"))


def approx_engagement_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate percentiles of likes, reposts and followers for each subject's scraped posts."""
    metrics = ["like_count AS likes", "retweet_count AS retweets", "author.followers"]
    items = (
        Warehouse(spark, data_dir).read("scraped_posts").selectExpr("subject", *metrics)
    )
    quantiles = [percentile / 100 for percentile in PERCENTILES]
    estimates = F.percentile_approx(
        F.col("value").cast("long"), quantiles, RANK_ACCURACY
    )
    summaries = (
        items.unpivot("subject", None, "metric", "value")
        .filter("value >= 0")
        .groupBy("subject", "metric")
        .agg(F.count("*").alias("observations"), estimates.alias("estimates"))
    )
    by_percentile = F.explode(F.map_from_arrays(F.lit(list(PERCENTILES)), "estimates"))
    exploded = summaries.select("*", by_percentile.alias("percentile", "estimate"))
    return exploded.select(
        "subject", "metric", "percentile", "observations", "estimate"
    )


def approx_frequent_terms(
    spark: SparkSession, data_dir: str, one_in_n: int = 200
) -> DataFrame:
    """Return lemmas that account for at least ``1 / one_in_n`` of a subject's scraped tokens.

    Tokens are partially aggregated before the shuffle, and only distinct tokens are lemmatized.
    This is cheap compared with text cleaning, so the counts are exact rather than approximate.
    """
    warehouse = Warehouse(spark, data_dir)
    items = with_clean_tokens(warehouse.read("scraped_posts"), "text")
    counts = pin(
        explode_tokens(items, "tokens", "token").groupBy("subject", "token").count()
    )
    lemma_counts = (
        counts.join(build_lemma_lookup(warehouse.read("lexicon")), "token", "left")
        .groupBy("subject", F.coalesce("lemma", "token").alias("token"))
        .agg(F.sum("count").alias("occurrences"))
    )
    totals = pin_as_table(
        counts.groupBy("subject").agg(F.sum("count").alias("total_tokens"))
    )
    is_frequent = F.col("occurrences") * one_in_n >= F.col("total_tokens")
    return lookup_join(lemma_counts, totals, ["subject"]).filter(is_frequent)


def sampled_state_sentiment(
    spark: SparkSession, data_dir: str, sample_size: int = 400, seed: int = 7
) -> DataFrame:
    """Estimate sentiment by subject and state by scoring a stratified sample of posts.

    Selecting the posts with the lowest seeded ID hashes gives a uniform sample of each group
    that is independent of partitioning.
    """
    warehouse = Warehouse(spark, data_dir)
    group_cols = ["subject", "state"]
    posts = filter_posts_with_state(
        filter_posts_with_text(warehouse.read("post_archive"))
    )
    hashed = posts.withColumn("lot", F.xxhash64(F.lit(seed), "archive_id"))
    sample = top_per_key(hashed, group_cols, ["lot", "archive_id"], sample_size, "draw")
    estimates = (
        Scorer.load(warehouse)
        .score(sample)
        .groupBy(*group_cols)
        .agg(
            F.count("*").alias("sample_size"),
            F.avg("sentiment").alias("estimated_share"),
        )
    )
    return (
        posts.groupBy(*group_cols)
        .agg(F.count("*").alias("posts"))
        .join(estimates, group_cols)
    )
