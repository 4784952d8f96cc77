"""Fetch the scraper datasets and geocoder responses needed by the next load."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from postpulse.operators.geocoding import geocoder_queue
from postpulse.operators.ledger import (
    LEDGER_KEY,
    PENDING,
    get_completed_downloads,
    find_unregistered_datasets,
)
from postpulse.operators.ordering import next_id
from postpulse.plans.landing import store_downloads
from postpulse.sources.landing import parse_download
from postpulse.sources.scratch import temporary_tables
from postpulse.sources.warehouse import Warehouse
from postpulse.sources.web import Service


def fetch_scrapes(
    warehouse: Warehouse,
    scraper_jobs: Mapping[str, str],
    listing_api: Service,
    dataset_api: Service,
) -> None:
    """List each subject's runs and fetch new or pending datasets not yet fully downloaded.

    ``scraper_jobs`` maps subjects to their job key in ``listing_api``. Listings are written last,
    so the datasets are complete before a new listing triggers a load.
    """
    table = warehouse.table("run_listings")
    numbered_jobs = enumerate(
        sorted(scraper_jobs.items()), next_id(table.read(), "listing_id")
    )
    requests = warehouse.spark.createDataFrame(
        [(listing_id, subject, job) for listing_id, (subject, job) in numbered_jobs],
        "listing_id long, subject string, job string",
    )
    with table.appending(listing_api.fetch(requests, "job")) as listings:
        responses = dataset_api.fetch(
            _find_missing_datasets(warehouse, listings), "dataset_id"
        )
        downloads = responses.withColumn("items", parse_download(F.col("body"))).drop(
            "body"
        )
        store_downloads(warehouse, downloads)


def _find_missing_datasets(warehouse: Warehouse, listings: DataFrame) -> DataFrame:
    ledger = warehouse.table("dataset_ledger").read()
    pending = ledger.filter(F.col("status") == PENDING).select(*LEDGER_KEY)
    candidates = (
        find_unregistered_datasets(listings, ledger).select(*LEDGER_KEY).union(pending)
    )
    completed = get_completed_downloads(warehouse.table("dataset_fetches").read())
    deduplicated = candidates.groupBy("dataset_id").agg(
        F.min("subject").alias("subject")
    )
    return deduplicated.join(completed, "dataset_id", "anti")


def fetch_locations(
    warehouse: Warehouse, geocoder: Service, max_requests: int | None = None
) -> None:
    """Geocode each distinct location string that has no final response yet.

    If ``max_requests`` is set, locations with the most items take priority; the rest stay queued.
    """
    response_table = warehouse.table("geocoder_responses")
    queue = geocoder_queue(warehouse.read("scraped_posts"), response_table.read())
    if max_requests is not None:
        queue = queue.orderBy(F.desc("items"), "user_location").limit(max_requests)
    requests = queue.select(F.col("user_location").alias("location_query"))
    with temporary_tables(warehouse.spark) as materialize:
        responses = materialize(geocoder.fetch(requests, "location_query"))
        if not responses.isEmpty():
            response_table.upsert(responses.drop("fetched_at"), ["location_query"])
