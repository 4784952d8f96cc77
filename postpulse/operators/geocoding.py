"""Geocode authors' free-text locations and resolve them to US states."""

from __future__ import annotations

from typing import Literal

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from postpulse import schemas
from postpulse.functions.expressions import evaluate_once
from postpulse.functions.payloads import (
    answered,
    parse_tagged_array,
    tagged_fields,
    untag,
)
from postpulse.functions.places import (
    US_STATES,
    StateRule,
    grid_cell,
    extract_place_part,
)
from postpulse.operators.items import ITEM_KEY, flatten_items
from postpulse.operators.joins import lookup_join
from postpulse.operators.partitions import (
    MIN_LIGHT_TASK_BYTES,
    repartition_small_input,
    with_column_no_pushdown,
)

HIT_FIELDS = ("display_name", "lat", "lon")


def best_hit(body: Column) -> Column:
    """Return a geocoder response's first hit, or null unless it is a valid, non-empty array."""
    first_hit = tagged_fields(F.get(parse_tagged_array(body), 0), HIT_FIELDS)

    def untag_fields(hit: Column) -> Column:
        return F.when(
            hit.isNotNull(),
            F.struct(*(untag(hit[key]).alias(key) for key in HIT_FIELDS)),
        )

    return evaluate_once(first_hit, untag_fields)


def build_gazetteer(responses: DataFrame) -> DataFrame:
    """Parse each geocoder response into ``location_query``, ``found`` and the five place columns.

    Only the best hit is used, and it must have a name and both coordinates. Otherwise ``found`` is
    false and all place columns are null.
    """
    responses = repartition_small_input(responses, MIN_LIGHT_TASK_BYTES)
    hits = with_column_no_pushdown(
        responses, "hit", F.when(answered(), best_hit(F.col("body")))
    )
    name, latitude, longitude = (F.col(f"hit.{key}") for key in HIT_FIELDS)
    found = name.isNotNull() & latitude.isNotNull() & longitude.isNotNull()
    place = (
        latitude,
        longitude,
        extract_place_part(name, 3),
        extract_place_part(name, 2),
        extract_place_part(name, 1),
    )
    return hits.select(
        "location_query",
        found.alias("found"),
        *(
            F.when(found, value).alias(column)
            for column, value in zip(schemas.PLACE_SCHEMA.names, place)
        ),
    )


def geocode(
    posts: DataFrame, gazetteer: DataFrame, how: Literal["left", "inner"] = "left"
) -> DataFrame:
    """Add the place columns by joining to the gazetteer on an exact ``user_location`` match.

    An inner join drops the posts that cannot be geocoded.
    """
    places = gazetteer.filter("found").drop("found")
    places = places.withColumnRenamed("location_query", "user_location")
    geocoded = lookup_join(posts, places, ["user_location"], how)
    return geocoded.select(*posts.columns, *places.drop("user_location").columns)


def geocoder_queue(items: DataFrame, responses: DataFrame) -> DataFrame:
    """Return the ``unseen`` or ``failed`` locations to geocode, with item and author counts.

    A response with status 200 is never retried, even if it has no results.
    """
    requests = responses.select(
        F.col("location_query").alias("user_location"), answered().alias("answered")
    )
    reason = F.when(F.col("answered").isNull(), "unseen").when(
        ~F.col("answered"), "failed"
    )
    posts = flatten_items(items).filter("user_location IS NOT NULL")
    pending = (
        lookup_join(posts, requests, ["user_location"])
        .select(*ITEM_KEY, "user_location", "user_id", reason.alias("reason"))
        .filter("reason IS NOT NULL")
        .distinct()
    )
    return pending.groupBy("user_location", "reason").agg(
        F.count("*").alias("items"), F.count_distinct("user_id").alias("authors")
    )


def resolve_state(posts: DataFrame, rule: StateRule = US_STATES) -> DataFrame:
    """Add ``state`` and ``state_code`` to geocoded posts; both are null if there is no state."""
    posts = posts.withColumn("state", rule.state())
    return posts.withColumn("state_code", rule.code(F.col("state")))


def filter_posts_with_state(posts: DataFrame, rule: StateRule = US_STATES) -> DataFrame:
    """Keep the posts that resolve to a state, adding ``state`` and ``state_code``."""
    return resolve_state(posts.filter(rule.in_country()), rule).filter(
        "state IS NOT NULL"
    )


def assign_grid_cells(posts: DataFrame, cells_per_degree: int) -> DataFrame:
    """Add ``cell_lat`` and ``cell_lon``, dropping posts without valid coordinates."""
    with_cells = posts.withColumns(grid_cell(cells_per_degree))
    return with_cells.filter("cell_lat IS NOT NULL AND cell_lon IS NOT NULL")
