"""Validate, flatten and deduplicate scraped items, and identify posts not yet archived."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from postpulse.operators.joins import lookup_join, prune_lookup_table
from postpulse.operators.keys import first_per_key
from postpulse.operators.ledger import LEDGER_KEY, get_completed_downloads

ITEM_KEY = ["dataset_id", "item_pos"]
POST_KEY = ["subject", "tweet_id"]
INGEST_ORDER = ["ledger_id", "item_pos"]
DOWNLOAD_ORDER = ["fetched_at", "dataset_id", "item_pos"]

# Limits on dataset ids in a pushed-down IN filter, and on keys broadcast as 64-bit hashes.
MAX_NAMED_DATASETS = 100
MAX_BROADCAST_KEYS = 2_000_000

# Maps each scraped item field to its archive column name.
ARCHIVE_COLUMN_MAPPING = {
    "id": "tweet_id",
    "created_at": "created_at",
    "text": "tweet",
    "like_count": "likes",
    "retweet_count": "retweet_count",
    "author.id": "user_id",
    "author.user_name": "user_name",
    "author.name": "user_screen_name",
    "author.description": "user_description",
    "author.created_at": "user_join_date",
    "author.followers": "user_followers_count",
    "author.location": "user_location",
}


def is_valid_item() -> Column:
    """Check that an item has the id and author required for archiving; either may be empty."""
    return F.col("id").isNotNull() & F.col("author").isNotNull()


def rejected_items(items: DataFrame) -> DataFrame:
    """Return the distinct invalid items with all their columns and a rejection ``reason``."""
    reason = F.when(F.col("id").isNull(), "missing_id").otherwise("missing_author")
    return items.filter(~is_valid_item()).distinct().withColumn("reason", reason)


def flatten_items(items: DataFrame) -> DataFrame:
    """Flatten items to the archive's column names, leaving values and other columns unchanged."""
    passthrough_cols = [
        name
        for name in items.columns
        if name not in ARCHIVE_COLUMN_MAPPING and name != "author"
    ]
    return items.selectExpr(
        *passthrough_cols,
        *(f"{source} AS {target}" for source, target in ARCHIVE_COLUMN_MAPPING.items()),
    )


def deduplicate_items(items: DataFrame, *columns: str) -> DataFrame:
    """Return one row per item, with its key and the given flattened ``columns``.

    Rows at the same position in a dataset are duplicates, so only these columns are shuffled.
    """
    return flatten_items(items).select(*ITEM_KEY, *columns).distinct()


def get_downloaded_items(items: DataFrame, fetches: DataFrame) -> DataFrame:
    """Return the flattened items of fully downloaded datasets, with their ``fetched_at`` time."""
    downloads = get_completed_downloads(fetches)
    return lookup_join(flatten_items(items), downloads, ["dataset_id"], "inner")


def prefilter_items(
    items: DataFrame, datasets: DataFrame, dataset_count: int
) -> DataFrame:
    """Filter items to the given ``datasets`` on a best-effort basis, without a shuffle.

    A short list of ids is pushed down to the scan to skip Parquet row groups. A longer list is
    broadcast. If it is too large to broadcast, all items are kept and filtering is left to
    ``get_dataset_items``.
    """
    dataset_ids = datasets.select("dataset_id")
    if dataset_count <= MAX_NAMED_DATASETS:
        return items.filter(
            F.col("dataset_id").isin(
                [dataset_id for (dataset_id,) in dataset_ids.collect()]
            )
        )
    return prefilter_by_keys(items, dataset_ids, dataset_count)


def prefilter_by_keys(items: DataFrame, keys: DataFrame, key_count: int) -> DataFrame:
    """Semi-join items to the hashes of ``keys``, if there are few enough to broadcast.

    Hash collisions may let a few non-matching items through.
    """
    if key_count > MAX_BROADCAST_KEYS:
        return items
    key_hash = F.xxhash64(*keys.columns)
    broadcast_hashes = F.broadcast(keys.select(key_hash.alias("wanted")))
    return items.join(broadcast_hashes, key_hash == F.col("wanted"), "semi")


def get_dataset_items(items: DataFrame, datasets: DataFrame) -> DataFrame:
    """Inner-join items to ``datasets``, which must be unique by subject and dataset id."""
    return lookup_join(items, datasets, LEDGER_KEY, "inner")


def get_post_occurrences(items: DataFrame, datasets: DataFrame) -> DataFrame:
    """Select the columns that determine the ingestion outcome of each item in ``datasets``.

    These are the post and item keys, ``user_location`` and the ``accepted`` flag. The text and
    other profile fields are omitted.
    """
    flattened = flatten_items(items.withColumn("accepted", is_valid_item()))
    return get_dataset_items(
        flattened.select(*POST_KEY, *ITEM_KEY, "user_location", "accepted"), datasets
    )


def filter_posts_with_text(posts: DataFrame) -> DataFrame:
    """Keep the posts with a non-null ``tweet``, including empty strings."""
    return posts.filter("tweet IS NOT NULL")


def get_archived_post_keys(archive: DataFrame) -> DataFrame:
    """Return the distinct ``subject`` and ``tweet_id`` pairs in the archive."""
    return archive.filter("tweet_id IS NOT NULL").select(*POST_KEY).distinct()


def find_new_posts(occurrences: DataFrame, archive: DataFrame) -> DataFrame:
    """Return the first occurrence, in ingest order, of each post not archived for its subject."""
    archived_keys = prune_lookup_table(
        get_archived_post_keys(archive), occurrences, POST_KEY
    )
    return first_per_key(occurrences, POST_KEY, INGEST_ORDER).join(
        archived_keys, POST_KEY, "anti"
    )


def find_archive_duplicates(archive: DataFrame) -> DataFrame:
    """Return the archive rows whose post key also appears with a lower ``archive_id``."""
    duplicate_keys = (
        archive.groupBy(*POST_KEY)
        .agg(F.min("archive_id").alias("first_id"), F.count("*").alias("copies"))
        .filter("copies > 1")
    )
    duplicate_rows = lookup_join(archive, duplicate_keys, POST_KEY, "inner")
    return duplicate_rows.filter("archive_id > first_id").select(*archive.columns)
