"""Shared helpers for near-duplicate detection: tiling of skewed buckets and connected components."""

from __future__ import annotations

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from postpulse.operators.graphs import connected_components
from postpulse.operators.joins import lookup_join
from postpulse.sources.scratch import pin_as_table


def replicate_to_tiles(df: DataFrame, part: Column, partners: Column) -> DataFrame:
    """Replicate each row of a bucket's ``part`` once per part in ``partners``, adding a ``tile`` key.

    Two parts that list each other as partners share a tile, and each tile holds at most two parts.
    ``mixed`` is false for the tile that pairs a part with itself.
    """
    paired = df.withColumn("part", part).withColumn("partner", F.explode(partners))
    tile = F.shiftleft(F.least("part", "partner").cast("long"), 32) + F.greatest(
        "part", "partner"
    )
    return paired.withColumns({"tile": tile, "mixed": F.expr("part != partner")}).drop(
        "partner"
    )


def local_connected_components(
    count: int, sources: np.ndarray, targets: np.ndarray
) -> np.ndarray:
    """Return the lowest node in the connected component of each of ``count`` nodes.

    Tasks emit these node-to-root edges instead of the full edge list, which preserves connectivity
    with at most one edge per node.
    """
    parent = np.arange(count)
    while len(sources):
        np.minimum.at(
            parent, np.maximum(sources, targets), np.minimum(sources, targets)
        )
        while not np.array_equal(parent, grandparent := parent[parent]):
            parent = grandparent
        sources = parent[sources]
        targets = parent[targets]
        unmerged = sources != targets
        sources = sources[unmerged]
        targets = targets[unmerged]
    return parent


def label_components(nodes: DataFrame, edges: DataFrame) -> DataFrame:
    """Label each ``node`` with ``lowest``, the minimum ``first`` in its connected component.

    ``nodes`` has one row per ``node`` and is read twice; ``edges`` has ``source`` and ``target``.
    The result is materialised with ``pin_as_table``.
    """
    components = nodes.select("node", "first").join(
        connected_components(edges), "node", "left"
    )
    labelled = components.withColumn("component", F.coalesce("component", "node"))
    labelled = pin_as_table(labelled)
    component_mins = pin_as_table(
        labelled.groupBy("component").agg(F.min("first").alias("lowest"))
    )
    return pin_as_table(
        lookup_join(labelled, component_mins, ["component"]).select("node", "lowest")
    )
