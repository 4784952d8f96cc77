"""Partition vectors into overlapping shards of bounded size, so that similar ones share a shard.

A cell with too many vectors is split recursively around k-means centroids. A vector is assigned to
its nearest centroid and to any that are almost as close, since a neighbour may be nearest to one
of those.

A large group of near-duplicates cannot be split without losing matches, so its cell is tiled
instead. Vectors within half the threshold angle of the cell's densest point form a clique (the
``crowd`` column): by the triangle inequality they all match, so they need no pairwise comparison,
and a clique of any size costs only linear work.
"""

from __future__ import annotations

import math
from collections.abc import Callable
from functools import partial, reduce

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from postpulse.llm.grouping import replicate_to_tiles
from postpulse.llm.proximity_graph import MEDOIDS, fit_centroids
from postpulse.operators.joins import lookup_join
from postpulse.sources.scratch import pin_as_table

MEMBER_SCHEMA = "cell long, node long, draw long, copies long, vector array<double>"
MAX_CENTROIDS = 256
FIT_SAMPLE_ROWS = 4096
ROWS_PER_ASSIGNMENT = 4096
# A cell that retains more than this fraction of its parent's vectors is not split again.
INSEPARABLE_SHARE = 0.75


def to_normalised_matrix(vectors: pa.Array | pa.ChunkedArray) -> np.ndarray:
    """Convert one or more non-zero vectors of equal dimension to a matrix of L2-normalised rows."""
    matrix = np.asarray(pc.list_flatten(vectors)).reshape(len(vectors), -1)
    # Scaling by a power of two is exact, and keeps the squares from overflowing.
    matrix = np.ldexp(matrix, -np.frexp(np.abs(matrix).max(axis=1, keepdims=True))[1])
    return matrix / np.linalg.norm(matrix, axis=1, keepdims=True)


def build_overlapping_shards(
    nodes: DataFrame, threshold: float, shard_rows: int, overlap: int, margin: float
) -> DataFrame:
    """Replicate ``nodes`` (``MEMBER_SCHEMA``) to their shards, adding any clique id as ``crowd``.

    A shard is keyed by ``cell`` and ``tile`` (see ``grouping.replicate_to_tiles``) and holds at
    most about twice ``shard_rows`` rows. Centroids are fitted to about ``FIT_SAMPLE_ROWS`` rows per
    cell. Each split assigns a vector to up to ``overlap`` centroids, whose similarity must be
    within ``margin`` times the typical variation between matching vectors of the best one's.
    """

    def fit_split(sample: np.ndarray, num_rows: int) -> np.ndarray:
        num_centroids = min(
            math.ceil((overlap + 1) * num_rows / shard_rows), MAX_CENTROIDS
        )
        return fit_centroids(sample, num_centroids, threshold)

    select_centres = partial(
        _near_centroids, threshold=threshold, overlap=overlap, margin=margin
    )
    columns, leaf_dfs = nodes.columns, []
    members = nodes.withColumn("parent_rows", F.lit(math.inf))
    while True:
        num_rows = F.count("*")
        to_split = (num_rows > shard_rows) & (
            num_rows <= INSEPARABLE_SHARE * F.max("parent_rows")
        )
        cells = members.groupBy("cell").agg(
            num_rows.alias("rows"), to_split.alias("to_split")
        )
        cells = pin_as_table(cells)
        with_sizes = lookup_join(members.select(*columns), cells, ["cell"])
        leaf_dfs.append(with_sizes.filter("NOT to_split").drop("to_split"))
        if cells.filter("to_split").isEmpty():
            return _assign_tiles(
                reduce(DataFrame.union, leaf_dfs), threshold, shard_rows
            )
        assignments = _assign_to_centres(
            with_sizes.filter("to_split").drop("to_split"), fit_split, select_centres
        )
        child_columns = {
            "cell": F.xxhash64("cell", "centre"),
            "parent_rows": F.col("rows"),
        }
        members = pin_as_table(assignments.withColumns(child_columns))


def _assign_tiles(members: DataFrame, threshold: float, shard_rows: int) -> DataFrame:
    clique_members = _assign_to_centres(
        members.filter(F.col("rows") > shard_rows),
        lambda sample, _: _densest_point(sample, threshold),
        partial(_within_half_angle, threshold=threshold),
    )
    cliques = pin_as_table(
        clique_members.groupBy("node").agg(F.min("cell").alias("crowd"))
    )
    clique_sizes = pin_as_table(cliques.groupBy(F.col("crowd").alias("cell")).count())
    with_cliques = (
        lookup_join(members, clique_sizes, ["cell"])
        .fillna({"count": 0})
        .join(cliques, "node", "left")
    )

    # A cell's own clique fills its last parts, which are compared only with the non-clique parts.
    num_outer_parts, num_clique_parts = (
        F.ceil(F.expr(size_expr) / shard_rows)
        for size_expr in ("rows - count", "count")
    )
    in_clique = F.col("crowd") == F.col("cell")
    part = F.when(
        in_clique, num_outer_parts + F.pmod("draw", num_clique_parts)
    ).otherwise(F.pmod("draw", num_outer_parts))
    outer_parts = F.array_remove(F.sequence(F.lit(0), num_outer_parts), num_outer_parts)
    paired_parts = F.when(in_clique, F.array_append(outer_parts, part))
    paired_parts = paired_parts.otherwise(
        F.sequence(F.lit(0), num_outer_parts + num_clique_parts - 1)
    )
    return replicate_to_tiles(with_cliques, part, paired_parts).drop("rows", "count")


def _assign_to_centres(
    members: DataFrame, fit_centres: Callable, select_centres: Callable
) -> DataFrame:
    """Fit centres to a sample of each cell, and emit one row per member and selected ``centre``."""

    def fit(sample):
        vectors = to_normalised_matrix(sample.sort_by("draw")["vector"])
        centres = fit_centres(vectors, sample["rows"][0].as_py())
        return sample.select(["cell", "rows"])[:1].append_column(
            "centres", [[centres.ravel()]]
        )

    def assign(bucket, cell_centres):
        if not len(bucket):
            return bucket.append_column("centre", pa.array([], pa.int64()))
        vectors = to_normalised_matrix(bucket["vector"])
        centres = np.asarray(cell_centres["centres"][0].values).reshape(
            -1, vectors.shape[1]
        )
        rows, centre_ids = select_centres(vectors, centres)
        return bucket.take(rows).append_column("centre", pa.array(centre_ids))

    sample_key = F.pmod(F.xxhash64("draw", "cell"), F.col("rows"))
    sample = members.filter(sample_key < FIT_SAMPLE_ROWS).groupBy("cell")
    centres_df = pin_as_table(
        sample.applyInArrow(fit, "cell long, rows long, centres array<double>")
    )
    # Replicate a cell's centres to each salted bucket of its vectors instead of collecting them.
    num_buckets = F.ceil(F.col("rows") / ROWS_PER_ASSIGNMENT)
    centres_df = centres_df.withColumn(
        "portion", F.explode(F.sequence(F.lit(0), num_buckets - 1))
    )
    salted_df = members.withColumn("portion", F.pmod("draw", num_buckets))
    cogrouped = salted_df.groupBy("cell", "portion").cogroup(
        centres_df.groupBy("cell", "portion")
    )
    return cogrouped.applyInArrow(
        assign, f"{MEMBER_SCHEMA}, rows long, portion long, centre long"
    )


def _near_centroids(
    vectors: np.ndarray,
    centroids: np.ndarray,
    threshold: float,
    overlap: int,
    margin: float,
) -> tuple[np.ndarray, np.ndarray]:
    """Return row and centroid indices that pair each vector with its nearest centroids."""
    # Standard deviation of the change in the gap between two centroids' cosines when a vector
    # moves by the distance that the similarity threshold allows.
    typical_shift = 2 * math.sqrt((1 - threshold) / vectors.shape[1])
    cosines = vectors @ centroids.T
    nearest = np.argsort(-cosines, axis=1)[:, :overlap]
    cosines = np.take_along_axis(cosines, nearest, axis=1)
    rows, ranks = np.nonzero(cosines >= cosines[:, :1] - margin * typical_shift)
    return rows, nearest[rows, ranks]


def _densest_point(sample: np.ndarray, threshold: float) -> np.ndarray:
    """Return the normalised mean of the vectors near the densest centroid, as a one-row matrix."""
    centroids = fit_centroids(sample, MEDOIDS, threshold)
    is_close = sample @ centroids.T >= threshold
    centre = is_close[:, np.argmax(is_close.sum(axis=0))] @ sample + centroids[0] * 1e-6
    return centre[None] / np.linalg.norm(centre)


def _within_half_angle(
    vectors: np.ndarray, centres: np.ndarray, threshold: float
) -> tuple[np.ndarray, np.ndarray]:
    return np.nonzero(vectors @ centres.T >= math.sqrt((1 + threshold) / 2) + 1e-9)
