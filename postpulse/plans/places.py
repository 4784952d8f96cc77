"""Geocoding jobs and post location reports."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from postpulse.functions.measures import post_and_author_counts
from postpulse.functions.places import US_STATES
from postpulse.functions.text import empty_as_null
from postpulse.operators.geocoding import (
    build_gazetteer,
    geocode,
    geocoder_queue,
    filter_posts_with_state,
    assign_grid_cells,
)
from postpulse.operators.graphs import connected_components
from postpulse.operators.items import deduplicate_items
from postpulse.operators.joins import lookup_join
from postpulse.sources.scratch import pin
from postpulse.sources.warehouse import Warehouse

FEDERAL_DISTRICT = "District of Columbia"
# Adjacency is symmetric, so only four of a cell's eight neighbours need to be checked.
NEIGHBOUR_OFFSETS = ((0, 1), (1, -1), (1, 0), (1, 1))


def parse_geocoder_responses(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Save the ``gazetteer``: the coordinates, regions and country of each location string."""
    warehouse = Warehouse(spark, data_dir, out_dir)
    return warehouse.save(
        "gazetteer", build_gazetteer(warehouse.read("geocoder_responses"))
    )


def geocode_posts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Geocode each scraped item from its author's free-text location."""
    warehouse = Warehouse(spark, data_dir)
    items = deduplicate_items(warehouse.read("scraped_posts"), "user_location")
    return geocode(items, build_gazetteer(warehouse.read("geocoder_responses")))


def locations_to_geocode(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Save the ``geocoder_queue``: locations never looked up, or whose lookup failed.

    The item and author counts for each location can be used to prioritize requests.
    """
    warehouse = Warehouse(spark, data_dir, out_dir)
    queue = geocoder_queue(
        warehouse.read("scraped_posts"), warehouse.read("geocoder_responses")
    )
    return warehouse.save("geocoder_queue", queue)


def geocode_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report how many archived posts per subject resolve to a US state, and why the rest do not."""
    outcome = (
        F.when(US_STATES.state().isNotNull(), "state")
        .when(US_STATES.in_country(), "us_no_state")
        .when(F.col("country").isNotNull(), "foreign")
        .when(empty_as_null(F.col("user_location")).isNull(), "no_location")
        .otherwise("not_found")
    )
    archive = Warehouse(spark, data_dir).read("post_archive")
    counts = archive.groupBy("subject", outcome.alias("outcome")).agg(
        *post_and_author_counts()
    )
    subject_total = F.sum("posts").over(Window.partitionBy("subject"))
    return counts.withColumn("post_share", F.col("posts") / subject_total)


def state_rule_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count posts assigned to the wrong state because their town or county has a state's name."""
    enclosing = F.col("state_2")
    is_conflict = (US_STATES.is_state(enclosing) | (enclosing == FEDERAL_DISTRICT)) & (
        enclosing != F.col("state")
    )
    counts = (
        filter_posts_with_state(Warehouse(spark, data_dir).read("post_archive"))
        .groupBy(
            "subject",
            F.col("state").alias("published_state"),
            F.when(is_conflict, enclosing).alias("enclosing_state"),
        )
        .agg(*post_and_author_counts())
    )
    state_total = F.sum("posts").over(Window.partitionBy("subject", "published_state"))
    shares = counts.withColumn("state_share", F.col("posts") / state_total)
    return shares.filter("enclosing_state IS NOT NULL")


def location_hotspots(
    spark: SparkSession, data_dir: str, cells_per_degree: int = 4, min_posts: int = 3
) -> DataFrame:
    """Cluster adjacent grid cells with at least ``min_posts`` posts each into hotspots.

    Returns each dense cell with its hotspot's size and minimum cell, which identifies the hotspot.
    """
    cell = F.struct("cell_lat", "cell_lon")
    dense_cells = pin(
        assign_grid_cells(
            Warehouse(spark, data_dir).read("post_archive"), cells_per_degree
        )
        .groupBy("cell_lat", "cell_lon")
        .agg(F.count("*").alias("posts"))
        .filter(F.col("posts") >= min_posts)
        .withColumn("node", cell)
    )
    neighbours = [
        F.expr(
            f"struct(cell_lat + {lat_offset} AS cell_lat, cell_lon + {lon_offset} AS cell_lon)"
        )
        for lat_offset, lon_offset in NEIGHBOUR_OFFSETS
    ]
    edges = dense_cells.select(
        cell.alias("source"), F.explode(F.array(neighbours)).alias("target")
    )
    edges = edges.join(dense_cells.select(cell.alias("target")), "target", "semi")
    hotspot_cells = dense_cells.join(connected_components(edges), "node", "left")
    hotspot_cells = pin(
        hotspot_cells.withColumn("component", F.coalesce("component", "node"))
    )
    hotspots = hotspot_cells.groupBy("component").agg(
        F.min("node")["cell_lat"].alias("hotspot_lat"),
        F.min("node")["cell_lon"].alias("hotspot_lon"),
        F.count("*").alias("hotspot_cells"),
        F.sum("posts").alias("hotspot_posts"),
    )
    return lookup_join(hotspot_cells, hotspots, ["component"]).drop("component", "node")
