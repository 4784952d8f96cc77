"""Author profiles, location history, posting bursts and mention graph analysis."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from postpulse import schemas
from postpulse.functions.text import mentioned_handles
from postpulse.functions.times import epoch_seconds, seconds_between
from postpulse.operators.graphs import connected_components, page_rank
from postpulse.operators.items import DOWNLOAD_ORDER, get_downloaded_items
from postpulse.operators.joins import lookup_join
from postpulse.operators.keys import last_per_key
from postpulse.operators.ordering import OrderedRows
from postpulse.sources.scratch import pin
from postpulse.sources.tables import Table
from postpulse.sources.warehouse import Warehouse

PROFILE_SCHEMA = schemas.record(
    user_id=schemas.TEXT,
    user_name=schemas.TEXT,
    user_screen_name=schemas.TEXT,
    user_followers_count=schemas.INT,
    user_location=schemas.TEXT,
)
STORED_PROFILE_SCHEMA = schemas.record(PROFILE_SCHEMA, origin=schemas.TEXT)


def author_profiles(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Write the latest profile for each author, preferring scraped profiles to archived ones.

    ``origin`` records where the author was found: ``archive``, ``scrape`` or ``both``.
    """
    warehouse = Warehouse(spark, data_dir, out_dir)
    profiles = warehouse.output("author_profiles", STORED_PROFILE_SCHEMA)
    archived = _get_latest_profiles(warehouse.read("post_archive"), ["archive_id"])
    profiles.replace(archived.withColumn("origin", F.lit("archive")))
    items = get_downloaded_items(
        warehouse.read("scraped_posts"), warehouse.read("dataset_fetches")
    )
    upsert_scraped_profiles(profiles, items)
    return profiles.read()


def upsert_scraped_profiles(profiles: Table, items: DataFrame) -> None:
    """Upsert the latest profile of each author in ``items``, overwriting all columns."""
    archived = (
        profiles.read()
        .filter("origin != 'scrape'")
        .selectExpr("user_id", "'both' AS origin")
    )
    scraped = _get_latest_profiles(items, DOWNLOAD_ORDER).join(
        archived, "user_id", "left"
    )
    profiles.upsert(scraped.fillna({"origin": "scrape"}), ["user_id"])


def _get_latest_profiles(posts: DataFrame, order: list[str]) -> DataFrame:
    snapshots = posts.filter("user_id IS NOT NULL").select(
        *PROFILE_SCHEMA.names, *order
    )
    return last_per_key(snapshots, ["user_id"], order).select(*PROFILE_SCHEMA.names)


def author_location_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build an SCD Type 2 history of each author's location, which sets their posts' state."""
    posts = (
        Warehouse(spark, data_dir)
        .read("post_archive")
        .filter("user_id IS NOT NULL AND created_at IS NOT NULL")
        .select("user_id", "created_at", "archive_id", "user_location")
    )
    is_new_period = F.expr(
        "before IS NULL OR before.user_location IS DISTINCT FROM user_location"
    )
    ordered = OrderedRows.of(posts, ["user_id"], ["created_at", "archive_id"])
    ordered = ordered.previous("before", "user_location").running_count(
        "period_no", is_new_period
    )
    periods = pin(
        ordered.rows.groupBy("user_id", "period_no", "user_location").agg(
            F.min("created_at").alias("valid_from"), F.count("*").alias("posts")
        )
    )
    period_ends = periods.filter("period_no > 1").selectExpr(
        "user_id", "period_no - 1 AS period_no", "valid_from AS valid_to"
    )
    return periods.join(period_ends, ["user_id", "period_no"], "left").select(
        "user_id", "period_no", "user_location", "valid_from", "valid_to", "posts"
    )


def author_bursts(
    spark: SparkSession, data_dir: str, gap_seconds: int = 600, min_posts: int = 3
) -> DataFrame:
    """Sessionize each author's posts into bursts, which can indicate automation.

    Consecutive posts in a burst are at most ``gap_seconds`` apart. Posts in a time bucket of that
    length always share a burst, so they are pre-aggregated per bucket. The window then processes
    one row per bucket, regardless of the author's post volume.
    """
    buckets = (
        Warehouse(spark, data_dir)
        .read("post_archive")
        .filter(
            "user_id IS NOT NULL AND tweet_id IS NOT NULL AND created_at IS NOT NULL"
        )
        .groupBy("user_id", "tweet_id")
        .agg(F.min("created_at").alias("posted"))
        .groupBy(
            "user_id",
            F.floor(epoch_seconds(F.col("posted")) / gap_seconds).alias("slot"),
        )
        .agg(
            F.min("posted").alias("first"),
            F.max("posted").alias("last"),
            F.count("*").alias("posts"),
        )
    )
    user_window = Window.partitionBy("user_id").orderBy("slot")
    gap = seconds_between(F.lag("last").over(user_window), F.col("first"))
    bursts = (
        buckets.withColumn("opens", gap > gap_seconds)
        .withColumn("burst", F.count_if("opens").over(user_window))
        .groupBy("user_id", "burst")
        .agg(
            F.min("first").alias("burst_start"),
            F.max("last").alias("burst_end"),
            F.sum("posts").alias("posts"),
        )
    )
    return bursts.filter(F.col("posts") >= min_posts).drop("burst")


def extract_mention_links(archive: DataFrame) -> DataFrame:
    """Return edges from an author's handle (``source``) to others they mention (``target``)."""
    posts = archive.filter(
        F.col("user_name").isNotNull() & F.col("tweet").contains("@")
    )
    mentions = F.explode(mentioned_handles(F.col("tweet"))).alias("target")
    return posts.select(F.lower("user_name").alias("source"), mentions).filter(
        "source != target"
    )


def mention_influence(
    spark: SparkSession, data_dir: str, iterations: int = 20, damping: float = 0.85
) -> DataFrame:
    """Compute each handle's influence as its PageRank in the mention graph."""
    edges = extract_mention_links(
        Warehouse(spark, data_dir).read("post_archive")
    ).distinct()
    return page_rank(edges, iterations, damping).selectExpr(
        "node AS handle",
        "rank AS influence",
        "in_links AS mentioned_by",
        "out_links AS mentions",
    )


def mention_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the connected components of the mention graph. Small ones are isolated communities."""
    edges = extract_mention_links(Warehouse(spark, data_dir).read("post_archive"))
    members = connected_components(edges).withColumnRenamed("node", "handle")
    components = members.groupBy("component").agg(
        F.min("handle").alias("group_handle"), F.count("*").alias("group_size")
    )
    return lookup_join(members, components, ["component"]).drop("component")
