"""Streaming ingestion and routing of scraped posts."""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from postpulse import schemas
from postpulse.functions.places import US_STATES, StateRule
from postpulse.operators.geocoding import build_gazetteer, geocode, resolve_state
from postpulse.operators.items import flatten_items, is_valid_item
from postpulse.operators.messages import encode_posts
from postpulse.operators.ordering import next_id
from postpulse.plans.ingest import IncrementalLoad
from postpulse.sources.scratch import pin_as_table
from postpulse.sources.tables import Table
from postpulse.sources.topics import Topics
from postpulse.sources.warehouse import POST_TOPICS, Warehouse
from postpulse.streaming.replay import replay
from postpulse.streaming.runner import AVAILABLE_NOW, DEFAULT_TRIGGER, start_query

ROUTED_ITEM_SCHEMA = schemas.record(
    dataset_id=schemas.TEXT,
    item_pos=schemas.LONG,
    subject=schemas.TEXT,
    tweet_id=schemas.TEXT,
    route=schemas.TEXT,
    state=schemas.TEXT,
    state_code=schemas.TEXT,
    tweet=schemas.TEXT,
    user_location=schemas.TEXT,
)


def start_loading(
    listings: DataFrame,
    load: IncrementalLoad,
    checkpoint: str,
    trigger: str = DEFAULT_TRIGGER,
) -> StreamingQuery:
    """Run ``load`` for each batch of run listings. Replaying a batch is idempotent."""
    return start_query(
        listings,
        "load posts",
        lambda batch_df, _: load.run(batch_df),
        checkpoint,
        trigger,
    )


def ingest_on_arrival(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Load pending posts, then each batch of listings, and return the newly archived records.

    Posts are deduplicated against the archive itself, so the deduplication state never expires.
    """
    warehouse = Warehouse(spark, data_dir, out_dir)
    load = IncrementalLoad(warehouse)
    first_new_id = next_id(load.archive.read(), "archive_id")
    load.run()
    start_job = partial(start_loading, load=load)
    replay(warehouse, "run_listings", "ingest_on_arrival", start_job)
    new_posts = load.archive.read().filter(F.col("archive_id") >= first_new_id)
    source_columns = ["source_dataset_id AS dataset_id", "source_item_pos AS item_pos"]
    return new_posts.selectExpr(
        "subject", "tweet_id", *source_columns, "likes", "country"
    )


def route_items(
    items: DataFrame, gazetteer: DataFrame, rule: StateRule = US_STATES
) -> DataFrame:
    """Assign each item a ``route``: rejected, unlocated, foreign, no_state or publish."""
    posts = flatten_items(items.withColumn("accepted", is_valid_item()))
    geocoded = resolve_state(geocode(posts, gazetteer), rule)
    route = (
        F.when(~F.col("accepted"), "rejected")
        .when(F.col("country").isNull(), "unlocated")
        .when(~rule.in_country(), "foreign")
        .when(F.col("state").isNull(), "no_state")
        .otherwise("publish")
    )
    state_columns = {
        name: F.when(F.col("accepted"), F.col(name)) for name in ("state", "state_code")
    }
    return (
        geocoded.withColumn("route", route)
        .withColumns(state_columns)
        .select(*ROUTED_ITEM_SCHEMA.names)
    )


def start_routing(
    items: DataFrame,
    gazetteer: DataFrame,
    topics: Topics,
    routes: Table,
    checkpoint: str,
    trigger: str = DEFAULT_TRIGGER,
) -> StreamingQuery:
    """Append every item to ``routes`` with its route, and publish those resolved to a state."""

    def write_batch(batch_items: DataFrame, batch_name: str) -> None:
        if routes.has_batch(batch_name):
            return
        with routes.appending(
            route_items(batch_items, gazetteer), batch_name
        ) as routed:
            topics.publish(encode_posts(routed.filter("route = 'publish'")), batch_name)

    return start_query(items, "route items", write_batch, checkpoint, trigger)


def stream_route_posts(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Stream scraped items to their subject's topic or a side output, without deduplication."""
    warehouse = Warehouse(spark, data_dir, out_dir)
    routes = warehouse.output(
        "routed_items", ROUTED_ITEM_SCHEMA, partition_by=["route"]
    )
    start_routing(
        warehouse.stream_plain("scraped_posts"),
        pin_as_table(build_gazetteer(warehouse.read("geocoder_responses"))),
        warehouse.topics(POST_TOPICS),
        routes,
        warehouse.checkpoint("stream_route_posts"),
        AVAILABLE_NOW,
    ).awaitTermination()
    return routes.read().drop("tweet", "user_location")
