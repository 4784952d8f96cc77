"""Incrementally load scraper output into the archive and the input topics."""

from __future__ import annotations

import logging
from collections.abc import Iterator
from dataclasses import dataclass
from functools import cached_property

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from postpulse import schemas
from postpulse.functions.payloads import answered
from postpulse.functions.places import US_STATES, StateRule
from postpulse.functions.times import ARCHIVE_ZONE, to_archive_time
from postpulse.operators.geocoding import (
    build_gazetteer,
    geocode,
    filter_posts_with_state,
    resolve_state,
)
from postpulse.operators.items import (
    ITEM_KEY,
    POST_KEY,
    INGEST_ORDER,
    get_archived_post_keys,
    flatten_items,
    is_valid_item,
    get_dataset_items,
    find_new_posts,
    prefilter_by_keys,
    prefilter_items,
    rejected_items,
    get_post_occurrences,
)
from postpulse.operators.joins import lookup_join
from postpulse.operators.ledger import (
    LEDGER_KEY,
    DONE,
    PENDING,
    update_status,
    get_downloaded_datasets,
    get_first_registrations,
    build_pending_entries,
)
from postpulse.operators.messages import decode_posts, encode_posts
from postpulse.operators.ordering import next_id, assign_row_numbers
from postpulse.session import run_concurrently
from postpulse.sources.scratch import Materializer, pin_as_table, temporary_tables
from postpulse.sources.topics import Topics
from postpulse.sources.warehouse import POST_TOPICS, Warehouse

log = logging.getLogger(__name__)


@dataclass(frozen=True)
class LoadSettings:
    """The archive time zone, whether to apply scraped UTC offsets, and the state rule."""

    zone: str = ARCHIVE_ZONE
    apply_offset: bool = False
    states: StateRule = US_STATES


class IncrementalLoad:
    """Loads each subject's pending datasets into the archive and publishes their new posts.

    A load performs five writes with no enclosing transaction. They are ordered so that an
    interrupted load is safe to rerun: posts are published before they are archived, since an
    archived post no longer counts as new, and datasets are marked done last. Each post is thus
    archived exactly once and published at least once. Loads must not run concurrently.

    New-item detection, ID assignment and geocoding all run on a narrow projection. Full rows are
    shuffled only for new items, which are written by subject and day.
    """

    def __init__(
        self,
        warehouse: Warehouse,
        topics: Topics | None = None,
        settings: LoadSettings | None = None,
    ) -> None:
        self.warehouse = warehouse
        self.topics = topics or warehouse.topics(POST_TOPICS)
        self.settings = settings or LoadSettings()
        self.ledger = warehouse.table("dataset_ledger")
        self.archive = warehouse.table("post_archive")
        self.rejects = warehouse.table("rejected_items")
        # Starting archive ID of the latest run; None until a run finds a dataset to load.
        self.first_id: int | None = None

    def run(self, listings: DataFrame | None = None) -> None:
        """Register the datasets in ``listings``, if any, and load all pending datasets."""
        for step in self.writes(listings):
            log.info("incremental load: %s", step)

    def writes(self, listings: DataFrame | None = None) -> Iterator[str]:
        """Run the load one write at a time, yielding each step's name after it commits."""
        self.ledger.create()
        self.archive.create()
        if listings is not None:
            self.register(listings)
            yield "registered"
        with temporary_tables(self.warehouse.spark) as materialize:
            yield from self._load_pending(materialize)

    def register(self, listings: DataFrame) -> DataFrame:
        """Add newly listed datasets to the ledger as pending and return their entries."""
        entries = build_pending_entries(listings, self.ledger.read())
        self.ledger.append(entries)
        return entries

    def _load_pending(self, materialize: Materializer) -> Iterator[str]:
        ledger = self.ledger.read()
        archive = self.archive.read()
        fetches = self.warehouse.read("dataset_fetches")
        datasets = materialize(get_downloaded_datasets(ledger, fetches, PENDING))
        dataset_count = datasets.count()
        log.info("incremental load: %d datasets are ready", dataset_count)
        if not dataset_count:
            return
        items = prefilter_items(
            self.warehouse.read("scraped_posts"), datasets, dataset_count
        )

        occurrences, self.first_id, _ = run_concurrently(
            self.warehouse.spark,
            lambda: materialize(
                get_post_occurrences(items, datasets)
                .filter("accepted")
                .drop("accepted")
            ),
            lambda: next_id(archive, "archive_id"),
            lambda: self._quarantine(items, datasets),
        )
        yield "quarantined"
        new_posts = find_new_posts(occurrences, archive).drop("tweet_id")
        sort_keys = ["subject", *INGEST_ORDER]
        numbered = assign_row_numbers(
            new_posts, sort_keys, "archive_id", self.first_id, materialize
        )
        with self.archive.appending(self._archive_rows(items, numbered)) as posts:
            self.topics.publish(
                encode_posts(
                    filter_posts_with_state(posts, self.settings.states), "archive_id"
                )
            )
            yield "published"
        yield "archived"
        self.ledger.replace(update_status(ledger, datasets, PENDING, DONE))
        yield "marked done"

    def _quarantine(self, items: DataFrame, datasets: DataFrame) -> None:
        rejected = rejected_items(
            get_dataset_items(items.filter(~is_valid_item()), datasets)
        )
        self.rejects.append(rejected.join(self.rejects.read(), ITEM_KEY, "anti"))

    def _archive_rows(self, items: DataFrame, numbered: DataFrame) -> DataFrame:
        gazetteer = build_gazetteer(self.warehouse.read("geocoder_responses"))
        geocoded = geocode(numbered, gazetteer).select(
            *ITEM_KEY, "archive_id", *schemas.PLACE_SCHEMA.names
        )
        candidate_items = prefilter_by_keys(
            items, numbered.select(*ITEM_KEY), numbered.count()
        )
        posts = (
            flatten_items(candidate_items)
            .dropDuplicates(ITEM_KEY)
            .join(geocoded, ITEM_KEY)
        )
        key_renames = {name: f"source_{name}" for name in ITEM_KEY}
        posts = posts.withColumns(self._derived_columns).withColumnsRenamed(key_renames)
        return self.archive.clustered(posts)

    @cached_property
    def _derived_columns(self) -> dict[str, Column]:
        timestamp_columns = {
            name: to_archive_time(
                F.col(name), self.settings.zone, self.settings.apply_offset
            )
            for name in ("created_at", "user_join_date")
        }
        return {**timestamp_columns, "status": F.lit(0)}


def read_published_posts(topics: Topics) -> DataFrame:
    """Read ``subject``, ``tweet``, ``state`` and ``state_code`` from each input topic message."""
    return decode_posts(topics.read()).select(
        "subject", *schemas.POST_PAYLOAD_SCHEMA.names
    )


def ingest_posts(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Run an incremental load and return the posts that it added to the archive."""
    load = IncrementalLoad(Warehouse(spark, data_dir, out_dir))
    load.run(load.warehouse.read("run_listings"))
    new_posts = load.archive.read().filter(F.col("archive_id") >= F.lit(load.first_id))
    return new_posts.select(*schemas.ARCHIVED_POST_SCHEMA.names)


def ingest_publish_posts(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Run an incremental load and return the messages on the subjects' input topics."""
    load = IncrementalLoad(Warehouse(spark, data_dir, out_dir))
    load.run(load.warehouse.read("run_listings"))
    return read_published_posts(load.topics)


def discover_datasets(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Register newly listed datasets in the ledger and return them with their load order."""
    load = IncrementalLoad(Warehouse(spark, data_dir, out_dir))
    entries = load.register(load.warehouse.read("run_listings"))
    first_ids = entries.groupBy("subject").agg(F.min("ledger_id").alias("first_id"))
    return lookup_join(entries, first_ids, ["subject"]).selectExpr(
        *LEDGER_KEY, "ledger_id - first_id + 1 AS load_order", "status"
    )


def ingest_update_ledger(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Compute the ledger that a load would produce and save it as ``merged_ledger``.

    A single write inserts new datasets and marks downloaded pending datasets as done. No posts
    are archived, so ``dataset_ledger`` is left unchanged. ``old_ledger_id`` is null for the
    inserted entries.
    """
    warehouse = Warehouse(spark, data_dir, out_dir)
    merged_ledger = warehouse.output("merged_ledger", schemas.LEDGER_ENTRY_SCHEMA)
    existing = warehouse.table("dataset_ledger").read()
    registered = existing.unionByName(
        build_pending_entries(warehouse.read("run_listings"), existing)
    )
    downloaded = get_downloaded_datasets(
        registered, warehouse.read("dataset_fetches"), PENDING
    )
    merged_ledger.replace(update_status(registered, downloaded, PENDING, DONE))
    old_id = F.when(
        F.col("ledger_id") < next_id(existing, "ledger_id"), F.col("ledger_id")
    )
    return merged_ledger.read().select(
        "ledger_id", old_id.alias("old_ledger_id"), *LEDGER_KEY, "status"
    )


def ingest_restart(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    stop_after: str = "archived",
) -> DataFrame:
    """Simulate recovery: interrupt a load between writes, rerun it twice and return record counts.

    Each subject's archive, ledger and topic counts should match those of a single uninterrupted
    load, except that ``messages`` may include republished duplicates.
    """
    warehouse = Warehouse(spark, data_dir, out_dir)
    listings = warehouse.read("run_listings")
    for step in IncrementalLoad(warehouse).writes(listings):
        if step == stop_after:
            break
    IncrementalLoad(warehouse).run(listings)
    load = IncrementalLoad(warehouse)
    load.run(listings)
    return count_stored_records(load)


def count_stored_records(load: IncrementalLoad) -> DataFrame:
    """Count the records per subject in the archive, ledger and topics of ``load``."""

    def aggregate_by_subject(df: DataFrame, *agg_exprs: str) -> DataFrame:
        return df.groupBy("subject").agg(*map(F.expr, agg_exprs))

    archive_counts = aggregate_by_subject(
        load.archive.read(),
        "count(*) AS archive_rows",
        "count(DISTINCT tweet_id) AS distinct_posts",
    )
    ledger_counts = aggregate_by_subject(
        load.ledger.read(),
        "count(*) AS ledger_rows",
        f"count_if(status = {PENDING}) AS pending_rows",
    )
    topic_counts = aggregate_by_subject(
        read_published_posts(load.topics),
        "count(DISTINCT struct(tweet, state)) AS distinct_messages",
        "count(*) AS messages",
    )
    return (
        archive_counts.join(ledger_counts, "subject", "full")
        .join(topic_counts, "subject", "left")
        .fillna(0)
    )


def pending_datasets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ledger's pending datasets and the next step for each.

    ``waiting_for`` is ``load`` if the download completed, ``retry`` if it failed, and ``download``
    if none was attempted. ``items`` is the number of items landed so far.
    """
    warehouse = Warehouse(spark, data_dir)
    ledger = warehouse.read("dataset_ledger")
    pending = pin_as_table(
        get_first_registrations(ledger.filter(F.col("status") == PENDING))
    )
    items = prefilter_items(warehouse.read("scraped_posts"), pending, pending.count())
    item_counts = items.groupBy(*LEDGER_KEY).agg(
        F.count_distinct("item_pos").alias("items")
    )
    waiting_for = (
        F.when(answered(), "load")
        .when(F.col("fetched_at").isNull(), "download")
        .otherwise("retry")
    )
    return (
        pending.join(item_counts, LEDGER_KEY, "left")
        .join(warehouse.read("dataset_fetches"), "dataset_id", "left")
        .select(
            *LEDGER_KEY,
            "ledger_id",
            waiting_for.alias("waiting_for"),
            "http_status",
            "items",
        )
        .fillna({"items": 0})
    )


def ingest_funnel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the items the next load would read, by dataset and outcome. No table is modified.

    An item is ``rejected``, ``known`` (already archived), ``repeated`` (a duplicate within the
    load) or ``archived``. ``located`` is a subset of ``archived``, and ``published`` is a subset
    of ``located``.
    """
    warehouse = Warehouse(spark, data_dir)
    ledger = warehouse.read("dataset_ledger")
    archive = warehouse.read("post_archive")
    registered = ledger.unionByName(
        build_pending_entries(warehouse.read("run_listings"), ledger)
    )
    fetches = warehouse.read("dataset_fetches")
    datasets = pin_as_table(get_downloaded_datasets(registered, fetches, PENDING))
    items = prefilter_items(warehouse.read("scraped_posts"), datasets, datasets.count())
    occurrences = pin_as_table(get_post_occurrences(items, datasets).distinct())

    archived_keys = get_archived_post_keys(archive).withColumn("known", F.lit(True))
    input_counts = (
        lookup_join(occurrences, archived_keys, POST_KEY)
        .groupBy(*LEDGER_KEY)
        .agg(
            F.count("*").alias("items"),
            F.count_if(~F.col("accepted")).alias("rejected"),
            F.count_if(F.col("accepted") & F.col("known")).alias("known"),
        )
    )
    new_posts = pin_as_table(find_new_posts(occurrences.filter("accepted"), archive))
    output_counts = (
        resolve_state(
            geocode(new_posts, build_gazetteer(warehouse.read("geocoder_responses")))
        )
        .groupBy(*LEDGER_KEY)
        .agg(
            F.count("*").alias("archived"),
            F.count("country").alias("located"),
            F.count("state").alias("published"),
        )
    )
    funnel = (
        datasets.join(input_counts, LEDGER_KEY, "left")
        .join(output_counts, LEDGER_KEY, "left")
        .fillna(0)
    )
    duplicates_expr = "items - rejected - known - archived AS repeated"
    return funnel.selectExpr(
        *LEDGER_KEY,
        "items",
        "rejected",
        "known",
        duplicates_expr,
        "archived",
        "located",
        "published",
    )
