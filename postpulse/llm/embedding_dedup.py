"""Near-duplicate detection for embeddings using range search on a sharded proximity graph.

1. Collapse exact duplicates into one node and partition the nodes into overlapping cluster shards.
2. Build a graph per shard with robust pruning, then merge each node's adjacency lists.
3. In each shard, search the merged graph for every member and verify the candidates. Emit only a
   link count and one spanning edge per node rather than all pairs.
4. Estimate recall by comparing a sample of nodes against all nodes by brute force. If recall is too
   low, retry with more overlap and a wider beam.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator
from dataclasses import dataclass, replace
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from postpulse.llm.batches import lookup_sorted, cache_per_worker
from postpulse.llm.documents import NULL_ID_SENTINEL
from postpulse.llm.grouping import label_components, local_connected_components
from postpulse.llm.proximity_graph import (
    NODES_PER_STEP,
    graph_from_edges,
    build_graph,
    range_search,
)
from postpulse.llm.sampling import bounded_sample
from postpulse.llm.vector_shards import (
    MEMBER_SCHEMA,
    build_overlapping_shards,
    to_normalised_matrix,
)
from postpulse.operators.joins import lookup_join
from postpulse.session import SHUFFLE_PARTITIONS
from postpulse.sources.scratch import pin_as_table

SHARD_KEY = ["cell", "tile"]
GRAPH_SCHEMA = f"{MEMBER_SCHEMA}, crowd long, part long, tile long, mixed boolean, neighbours array<long>"


@dataclass(frozen=True)
class GraphSearchSettings:
    """Graph search parameters and the minimum recall required on a sample of ``audit_nodes``."""

    shard_rows: int = 1024
    overlap: int = 3
    margin: float = 1.0
    degree: int = 16
    beam: int = 24
    audit_nodes: int = 1000
    min_recall: float = 0.95
    attempts: int = 3

    def widened(self) -> GraphSearchSettings:
        """Return settings for a retry, with the search parameters doubled and one fewer attempt."""
        param_names = ("overlap", "margin", "degree", "beam")
        doubled = {name: 2 * getattr(self, name) for name in param_names}
        return replace(self, attempts=self.attempts - 1, **doubled)


def near_duplicate_vectors(
    embeddings: DataFrame,
    threshold: float,
    within: str | None = None,
    search: GraphSearchSettings = GraphSearchSettings(),
) -> DataFrame:
    """Link rows whose ``embedding`` cosine similarity (double precision) is at least ``threshold``.

    Returns each row's ``vec_id``, ``n_links`` to other rows, ``component_id`` (the smallest id in
    its connected component), ``kept`` (whether that is the row's own id) and the search's
    ``audited_recall``. Raises ``RuntimeError`` if no attempt reaches ``search.min_recall``.

    Vectors are compared only if they have the same dimension and, when ``within`` is given, the
    same non-null value in that column. Null, empty or zero vectors, and those with a null or
    non-finite element, are never linked. Duplicate rows link to each other. Null ids sort last.
    Empty input produces an empty result.
    """
    if not -1 <= threshold <= 1:
        raise ValueError("a cosine threshold must be from -1 to 1")
    keyed_vectors = _with_cell_and_digest(embeddings, within)
    min_id = F.min(
        F.struct(F.coalesce("vec_id", F.lit(NULL_ID_SENTINEL)).alias("order"), "vec_id")
    )
    nodes = keyed_vectors.filter("digest IS NOT NULL").groupBy("digest", "cell", "draw")
    nodes = nodes.agg(
        min_id.alias("first"),
        F.count("*").alias("copies"),
        F.first("vector").alias("vector"),
    )
    nodes = pin_as_table(nodes.withColumn("node", F.monotonically_increasing_id()))

    members = nodes.select("cell", "node", "draw", "copies", "vector")
    while True:
        shard_results = pin_as_table(_search_all_shards(members, threshold, search))
        link_counts = shard_results.groupBy("node").agg(F.sum("links").alias("links"))
        recall = _estimate_recall(members, link_counts, threshold, search.audit_nodes)
        if recall >= search.min_recall:
            break
        if search.attempts <= 1:
            raise RuntimeError(
                f"the search finds only {recall:.1%} of the links with {search}"
            )
        search = search.widened()

    components = label_components(
        nodes, shard_results.selectExpr("node AS source", "root AS target")
    )
    node_stats = nodes.join(link_counts, "node").join(components, "node")
    node_stats = node_stats.selectExpr(
        "digest", "links + copies - 1 AS n_links", "lowest"
    )
    result = lookup_join(
        keyed_vectors.select("vec_id", "digest"), pin_as_table(node_stats), ["digest"]
    )
    component_id = F.coalesce("lowest.vec_id", "vec_id")
    return result.select(
        "vec_id",
        F.coalesce("n_links", F.lit(0)).alias("n_links"),
        component_id.alias("component_id"),
        component_id.eqNullSafe(F.col("vec_id")).alias("kept"),
        F.lit(recall).alias("audited_recall"),
    )


def _with_cell_and_digest(embeddings: DataFrame, within: str | None) -> DataFrame:
    """Add the initial ``cell`` and a deduplication ``digest``, which is null for invalid rows."""
    vectors = embeddings.select(
        F.col("vec_id").cast("long"),
        F.col("embedding").cast("array<double>").alias("vector"),
        (F.col(within) if within else F.lit(0)).alias("group"),
    )
    is_valid = F.expr(
        "group IS NOT NULL AND forall(vector, x -> abs(x) < double('inf'))"
        " AND exists(vector, x -> x != 0)"
    )
    digest_parts = (
        F.xxhash64(F.lit(name), "group", "vector").alias(name)
        for name in ("high", "low")
    )
    return vectors.withColumns(
        {
            "digest": F.when(is_valid, F.struct(*digest_parts)),
            "cell": F.xxhash64("group", F.size("vector")),
            "draw": F.xxhash64("group", "vector"),
        }
    )


def _search_all_shards(
    members: DataFrame, threshold: float, search: GraphSearchSettings
) -> DataFrame:
    """Return the count of shard-owned ``links`` and the component ``root`` per node and shard."""

    def build_shard_graph(shard):
        return _build_shard_graph(shard.sort_by("draw"), threshold, search)

    def search_shard(shard):
        return _search_shard(shard.sort_by("draw"), threshold, search.beam)

    def group_by_shard(df: DataFrame):
        # Shards are small but compute-heavy, so set the partition count explicitly.
        num_partitions = int(df.sparkSession.conf.get(SHUFFLE_PARTITIONS))
        return df.repartition(num_partitions, *SHARD_KEY).groupBy(*SHARD_KEY)

    shards = build_overlapping_shards(
        members, threshold, search.shard_rows, search.overlap, search.margin
    )
    graphs = pin_as_table(
        group_by_shard(shards).applyInArrow(build_shard_graph, GRAPH_SCHEMA)
    )
    adjacency = graphs.filter("NOT mixed").groupBy("node")
    adjacency = adjacency.agg(
        F.array_distinct(F.flatten(F.collect_list("neighbours"))).alias("united"),
        F.collect_list("cell").alias("cells"),
    )
    merged = graphs.join(adjacency, "node")
    merged = merged.withColumn(
        "neighbours", F.array_union("neighbours", "united")
    ).drop("united")
    shard_results = group_by_shard(merged).applyInArrow(
        search_shard, "node long, links long, root long"
    )

    clique_members = graphs.filter("crowd = cell AND NOT mixed").select(
        "node", "copies", "crowd"
    )
    clique_stats = clique_members.groupBy("crowd").agg(F.sum("copies"), F.min("node"))
    clique_results = lookup_join(
        clique_members,
        pin_as_table(clique_stats.toDF("crowd", "rows", "root")),
        ["crowd"],
    )
    return shard_results.union(
        clique_results.selectExpr("node", "rows - copies", "root")
    )


def _build_shard_graph(
    shard: pa.Table, threshold: float, search: GraphSearchSettings
) -> pa.Table:
    graph = build_graph(
        to_normalised_matrix(shard["vector"]), threshold, search.degree, search.beam
    )[:-1]
    is_edge = graph < len(shard)
    offsets = np.append(0, np.cumsum(is_edge.sum(axis=1)))
    neighbours = pa.ListArray.from_arrays(
        offsets, shard["node"].to_numpy()[graph[is_edge]]
    )
    return shard.append_column("neighbours", neighbours)


def _search_shard(shard: pa.Table, threshold: float, beam_width: int) -> pa.Table:
    nodes = shard["node"].to_numpy()
    id_order = np.argsort(nodes)
    sources, neighbours = _flatten_lists(shard["neighbours"])
    positions, is_member = lookup_sorted(nodes[id_order], neighbours)
    graph = np.sort(
        graph_from_edges(
            len(nodes), sources[is_member], id_order[positions[is_member]]
        ),
        axis=1,
    )
    links = range_search(
        to_normalised_matrix(shard["vector"]), graph, threshold, beam_width
    ) & _owned_pairs(shard)
    roots = local_connected_components(len(nodes), *np.nonzero(np.triu(links)))
    link_counts = links @ shard["copies"].to_numpy()
    return pa.table({"node": nodes, "links": link_counts, "root": nodes[roots]})


def _owned_pairs(shard: pa.Table) -> np.ndarray:
    """Return a mask of pairs counted here: those sharing no clique (``crowd``) or earlier shard."""
    row_indices, cells = _flatten_lists(shard["cells"])
    is_earlier = cells < shard["cell"][0].as_py()
    earlier_cells, col_indices = np.unique(cells[is_earlier], return_inverse=True)
    membership = np.zeros((len(shard), len(earlier_cells)), np.float32)
    membership[row_indices[is_earlier], col_indices] = 1
    clique_ids = pc.coalesce(shard["crowd"], shard["draw"]).to_numpy()
    owned = (membership @ membership.T == 0) & (clique_ids[:, None] != clique_ids)
    if shard["mixed"][0].as_py():
        part = shard["part"].to_numpy()
        owned &= part[:, None] != part
    return owned


def _flatten_lists(lists: pa.ChunkedArray) -> tuple[np.ndarray, np.ndarray]:
    row_indices = np.repeat(
        np.arange(len(lists)), pc.list_value_length(lists).to_numpy()
    )
    return row_indices, pc.list_flatten(lists).to_numpy()


def _estimate_recall(
    members: DataFrame, link_counts: DataFrame, threshold: float, sample_size: int
) -> float:
    """Estimate link recall on a sample as the lower of overall recall and mean per-node recall."""
    sample_hash = F.xxhash64("draw", F.lit("audit"))
    sample = bounded_sample(members, sample_hash, F.lit(1), sample_size).toArrow()
    queries = cache_per_worker(members.sparkSession, _group_by_cell, sample)
    count_links = partial(_count_exact_links, queries=queries, threshold=threshold)
    ground_truth = (
        members.mapInArrow(count_links, "node long, due long")
        .groupBy("node")
        .sum("due")
    )
    comparison = ground_truth.toDF("node", "due").join(link_counts, "node")
    recall = comparison.selectExpr(
        "least(sum(links) / sum(due), avg(links / due))"
    ).first()[0]
    return 1.0 if recall is None else recall


def _group_by_cell(sample: pa.Table) -> dict[int, tuple[np.ndarray, np.ndarray]]:
    cells = sample["cell"].to_numpy()
    groups = {cell: sample.filter(cells == cell) for cell in np.unique(cells).tolist()}
    return {
        cell: (group["node"].to_numpy(), to_normalised_matrix(group["vector"]))
        for cell, group in groups.items()
    }


def _count_exact_links(
    batches: Iterable[pa.RecordBatch], queries: Callable[[], dict], threshold: float
) -> Iterator[pa.RecordBatch]:
    exact_counts = {
        cell: np.zeros(len(nodes), np.int64) for cell, (nodes, _) in queries().items()
    }
    for batch in batches:
        cells = batch["cell"].to_numpy()
        for cell in exact_counts.keys() & set(cells.tolist()):
            (nodes, vectors), rows = queries()[cell], batch.filter(cells == cell)
            for start in range(0, len(rows), NODES_PER_STEP):
                block = rows[start : start + NODES_PER_STEP]
                is_linked = (
                    vectors @ to_normalised_matrix(block["vector"]).T >= threshold
                )
                not_self = nodes[:, None] != block["node"].to_numpy()
                exact_counts[cell] += (is_linked & not_self) @ block[
                    "copies"
                ].to_numpy()
    for cell, counts in exact_counts.items():
        yield pa.record_batch({"node": queries()[cell][0], "due": counts}).filter(
            counts > 0
        )
