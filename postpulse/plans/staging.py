"""Individual load steps, each run over the full history of scraped posts."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from postpulse.functions.times import to_archive_time
from postpulse.operators.items import (
    ITEM_KEY,
    POST_KEY,
    deduplicate_items,
    flatten_items,
    is_valid_item,
    rejected_items,
)
from postpulse.operators.joins import lookup_join
from postpulse.operators.keys import first_per_key
from postpulse.operators.ledger import LEDGER_KEY, get_first_registrations
from postpulse.sources.warehouse import Warehouse


def quarantine_bad_items(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Write the valid items, then quarantine and return those missing an id or an author."""
    warehouse = Warehouse(spark, data_dir, out_dir)
    items = warehouse.read("scraped_posts")
    warehouse.save("accepted_items", items.filter(is_valid_item()).distinct())
    quarantined = warehouse.save("quarantined_items", rejected_items(items))
    return flatten_items(quarantined).select(*ITEM_KEY, *POST_KEY, "tweet", "reason")


def dedup_scraped_posts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the first occurrence of each scraped post, with its occurrence and dataset counts.

    Datasets are ordered by registration; those missing from the ledger sort last.
    """
    warehouse = Warehouse(spark, data_dir)
    valid_items = flatten_items(warehouse.read("scraped_posts").filter(is_valid_item()))
    valid_items = valid_items.select(*POST_KEY, *ITEM_KEY, "tweet", "likes")
    registrations = get_first_registrations(warehouse.read("dataset_ledger"))
    joined = lookup_join(valid_items, registrations, LEDGER_KEY)
    joined = joined.withColumn("unregistered", F.col("ledger_id").isNull())
    deduped = first_per_key(joined, POST_KEY, ["unregistered", "ledger_id", *ITEM_KEY])
    counts = (
        valid_items.groupBy(*POST_KEY, "dataset_id")
        .agg(F.count_distinct("item_pos").alias("sightings"))
        .groupBy(*POST_KEY)
        .agg(F.sum("sightings").alias("sightings"), F.count("*").alias("datasets"))
    )
    return deduped.join(counts, POST_KEY).select(
        *POST_KEY, *ITEM_KEY, "tweet", "likes", "sightings", "datasets"
    )


def local_post_times(spark: SparkSession, data_dir: str) -> DataFrame:
    """Convert each item's post and account creation timestamps to the archive's time zone.

    The archive ignores a scraped UTC offset; ``created_at_corrected`` applies it.
    """
    items = Warehouse(spark, data_dir).read("scraped_posts")
    return deduplicate_items(items, "created_at", "user_join_date").select(
        *ITEM_KEY,
        to_archive_time(F.col("created_at")).alias("created_at"),
        to_archive_time(F.col("user_join_date")).alias("user_join_date"),
        to_archive_time(F.col("created_at"), apply_offset=True).alias(
            "created_at_corrected"
        ),
    )
