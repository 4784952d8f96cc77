"""Land raw scraper downloads in the source tables of the incremental load."""

from __future__ import annotations

from http import HTTPStatus

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from postpulse import schemas
from postpulse.functions.payloads import answered
from postpulse.functions.times import to_utc_time
from postpulse.operators.items import (
    ARCHIVE_COLUMN_MAPPING,
    ITEM_KEY,
    deduplicate_items,
    flatten_items,
)
from postpulse.operators.joins import lookup_join
from postpulse.operators.keys import last_per_key
from postpulse.operators.ledger import get_completed_downloads
from postpulse.operators.ordering import OrderedRows
from postpulse.operators.partitions import compact_partitions, repartition_small_input
from postpulse.sources.landing import (
    check_landed_items,
    explode_download_items,
    parse_download,
    read_downloaded_listings,
    read_downloads,
    read_landed_items,
)
from postpulse.sources.scratch import Materializer, temporary_tables
from postpulse.sources.warehouse import Warehouse


def land_downloads(warehouse: Warehouse, path: str) -> None:
    """Land downloaded files, skipping datasets that are already complete."""
    completed = get_completed_downloads(warehouse.table("dataset_fetches").read())
    new_downloads = read_downloads(warehouse.spark, path).join(
        completed, "dataset_id", "anti"
    )
    store_downloads(
        warehouse, new_downloads.withColumn("http_status", F.lit(HTTPStatus.OK.value))
    )


def store_downloads(warehouse: Warehouse, downloads: DataFrame) -> None:
    """Append downloaded ``items`` to ``scraped_posts`` and upsert outcomes into ``dataset_fetches``.

    A well-formed download is complete, even with no items. A truncated one counts as failed and is
    retried on the next run. Items are written first, so a load never sees a download as complete
    before its items are available.
    """
    status = F.when(F.col("items").isNotNull() | ~answered(), F.col("http_status"))
    with temporary_tables(warehouse.spark) as materialize:
        downloads = materialize(downloads)
        warehouse.table("scraped_posts").append(explode_download_items(downloads))
        outcomes = downloads.select(
            "dataset_id", "fetched_at", status.alias("http_status")
        )
        deduplicated = last_per_key(
            outcomes, ["dataset_id"], ["http_status", "fetched_at"]
        )
        warehouse.table("dataset_fetches").upsert(deduplicated, ["dataset_id"])


def assemble_pages(
    downloads: DataFrame, materialize: Materializer
) -> tuple[DataFrame, DataFrame]:
    """Return the items of complete datasets in ``raw_downloads``, and every dataset's outcome.

    Only the latest download of each page is used. A dataset is complete if its pages are contiguous
    from 0 and each is a valid JSON array; its items are numbered consecutively across pages. An
    incomplete dataset gets the highest HTTP status of its failed requests, or null. Pages are
    parsed independently, so no task holds an entire bulk scrape.
    """
    latest = downloads.groupBy("dataset_id", "page").agg(
        F.max("download_id").alias("download_id")
    )
    pages = repartition_small_input(downloads).join(
        materialize(latest.select("download_id")), "download_id", "semi"
    )
    pages = pages.withColumn("items", F.when(answered(), parse_download(F.col("body"))))
    pages = materialize(
        pages.drop("body").withColumn("item_count", F.array_size("items"))
    )

    is_complete = F.expr(
        "min(page) = 0 AND max(page) < count(*) AND count(item_count) = count(*)"
    )
    error_status = F.max(F.when(~answered(), F.col("http_status")))
    outcomes = pages.groupBy("dataset_id").agg(
        *(
            F.max_by(name, "download_id").alias(name)
            for name in ("subject", "fetched_at")
        ),
        F.when(is_complete, HTTPStatus.OK.value)
        .otherwise(error_status)
        .alias("http_status"),
    )
    outcomes = materialize(outcomes)

    page_sizes = pages.select("download_id", "dataset_id", "page", "item_count")
    page_sizes = lookup_join(
        page_sizes, outcomes.filter(answered()), ["dataset_id"], "inner"
    )
    ordered = OrderedRows.of(page_sizes, ["dataset_id"], ["page"])
    running_totals = ordered.running_sum("end", F.col("item_count")).rows
    page_offsets = materialize(
        running_totals.selectExpr(
            "download_id", "subject", "end - item_count AS first_pos"
        )
    )
    complete_pages = pages.drop("subject").join(page_offsets, "download_id")
    return explode_download_items(complete_pages, F.col("first_pos")), outcomes


def land_pages(warehouse: Warehouse) -> None:
    """Like ``land_downloads``, but for the paginated datasets in the ``raw_downloads`` table."""
    fetches = warehouse.table("dataset_fetches")
    landed = get_completed_downloads(fetches.read()).select(
        "dataset_id", F.lit(True).alias("landed")
    )
    downloads = lookup_join(warehouse.read("raw_downloads"), landed, ["dataset_id"])
    with temporary_tables(warehouse.spark) as materialize:
        items, outcomes = assemble_pages(
            downloads.filter("landed IS NULL").drop("landed"), materialize
        )
        warehouse.table("scraped_posts").append(items)
        fetches.upsert(outcomes.drop("subject"), ["dataset_id"])


def land_raw_downloads(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Parse raw scraper responses into ``landed_posts`` and ``landed_fetches`` for inspection.

    The pages of incomplete datasets go to ``quarantined_downloads`` with their bodies. Returns each
    item with its dataset's outcome. A dataset with no items gets one row with null item columns.
    """
    warehouse = Warehouse(spark, data_dir, out_dir)
    downloads = warehouse.read("raw_downloads")
    with temporary_tables(spark) as materialize:
        items, outcomes = assemble_pages(downloads, materialize)
        failed_ids = outcomes.filter(~answered()).select("dataset_id")
        quarantined = lookup_join(downloads, failed_ids, ["dataset_id"], "inner")
        warehouse.save("quarantined_downloads", compact_partitions(quarantined))
        items = warehouse.save("landed_posts", items)
        subjects = warehouse.save(
            "landed_datasets", outcomes.select("dataset_id", "subject")
        )
        fetches = warehouse.save(
            "landed_fetches", outcomes.select(*schemas.DATASET_FETCH_SCHEMA.names)
        )

    datasets = fetches.join(subjects, "dataset_id")
    flattened = flatten_items(
        items.withColumn("has_author", F.col("author").isNotNull())
    )
    item_rows = lookup_join(flattened, fetches, ["dataset_id"], "inner")
    empty_datasets = datasets.join(
        items.select("dataset_id").distinct(), "dataset_id", "anti"
    )
    return item_rows.unionByName(empty_datasets, allowMissingColumns=True).select(
        *ITEM_KEY,
        "subject",
        "fetched_at",
        "http_status",
        "has_author",
        *ARCHIVE_COLUMN_MAPPING.values(),
    )


def land_item_lines(warehouse: Warehouse, path: str) -> None:
    """Like ``land_downloads``, but for JSON Lines files, which are splittable and suit bulk scrapes.

    A dataset with a malformed line counts as failed and is retried on the next run.
    """
    fetches = warehouse.table("dataset_fetches")
    with temporary_tables(warehouse.spark) as materialize:
        items = read_landed_items(warehouse.spark, path, materialize)
        outcomes = (
            check_landed_items(warehouse.spark, path, materialize)
            .join(get_completed_downloads(fetches.read()), "dataset_id", "anti")
            .withColumn("http_status", F.when(F.col("sound"), HTTPStatus.OK.value))
            .withColumn("fetched_at", to_utc_time(F.current_timestamp()))
        )
        outcomes = materialize(outcomes.drop("sound"))
        new_items = lookup_join(
            items, get_completed_downloads(outcomes), ["dataset_id"], "inner"
        )
        warehouse.table("scraped_posts").append(new_items)
        fetches.upsert(outcomes, ["dataset_id"])


def land_listings(warehouse: Warehouse, path: str) -> None:
    """Append downloaded run listings to ``run_listings``, skipping existing ones."""
    table = warehouse.table("run_listings")
    listings = read_downloaded_listings(warehouse.spark, path)
    table.append(listings.join(table.read(), "listing_id", "anti"))


def stage_landed_items(warehouse: Warehouse, path: str) -> DataFrame:
    """Flatten and deduplicate the items in landed JSON Lines files into ``staged_posts``."""
    with temporary_tables(warehouse.spark) as materialize:
        items = read_landed_items(warehouse.spark, path, materialize)
        staged = deduplicate_items(items, "subject", *ARCHIVE_COLUMN_MAPPING.values())
        return warehouse.save("staged_posts", staged)
