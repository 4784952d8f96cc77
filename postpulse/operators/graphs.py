"""Connected components and PageRank over a DataFrame of ``source`` and ``target`` links."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Observation
from pyspark.sql import functions as F

from postpulse.operators.joins import lookup_join
from postpulse.sources.scratch import pin, pin_as_table

LINKS_PER_SHARD = 100_000


def connected_components(links: DataFrame) -> DataFrame:
    """Return each non-isolated ``node`` and its ``component``, identified by a member node.

    Uses local contraction (Lacki, Mirrokni and Wlodarczyk, 2018). Each iteration merges every
    node into the node with the lowest hash within two hops. The graph shrinks by a constant factor
    each time, so even a long chain takes O(log n) iterations. The result is pinned.
    """
    mappings: list[DataFrame] = []
    edges = pin_as_table(_to_undirected_edges(links))
    while not edges.isEmpty():
        mapping = pin_as_table(_min_two_hop_labels(edges, seed=len(mappings)))
        mappings.append(mapping)
        endpoint_labels = [
            mapping.toDF(endpoint, f"{endpoint}_component")
            for endpoint in ("source", "target")
        ]
        contracted = _join_endpoints(edges, *endpoint_labels).select(
            "source_component", "target_component"
        )
        edges = pin_as_table(_to_undirected_edges(contracted.toDF("source", "target")))

    # Propagate component labels back from the most contracted graph to the original one.
    components = mappings.pop() if mappings else edges.toDF("node", "component")
    for mapping in reversed(mappings):
        final_labels = components.toDF("component", "final")
        joined = lookup_join(mapping, final_labels, ["component"])
        final_component = F.coalesce("final", "component").alias("component")
        components = pin_as_table(joined.select("node", final_component))
    return components


def _join_endpoints(
    links: DataFrame, sources: DataFrame, targets: DataFrame
) -> DataFrame:
    with_source = lookup_join(links, sources, ["source"])
    return lookup_join(with_source, targets, ["target"])


def _to_undirected_edges(links: DataFrame) -> DataFrame:
    endpoints = ("source", "target")
    edges = links.filter("source != target").select(
        F.least(*endpoints), F.greatest(*endpoints)
    )
    return edges.toDF(*endpoints).distinct()


def _min_two_hop_labels(edges: DataFrame, seed: int) -> DataFrame:
    def build_sort_key(column: str) -> Column:
        return F.struct(
            F.xxhash64(F.lit(seed), column).alias("hash"), F.col(column).alias("node")
        )

    symmetric_edges = edges.toDF("node", "other").union(
        edges.select("target", "source")
    )
    min_endpoint = F.least(build_sort_key("node"), build_sort_key("other"))
    one_hop_min = symmetric_edges.groupBy("other").agg(
        F.min(min_endpoint).alias("lowest")
    )
    two_hop_candidates = lookup_join(symmetric_edges, one_hop_min, ["other"])
    return two_hop_candidates.groupBy("node").agg(
        F.min("lowest")["node"].alias("component")
    )


def page_rank(
    links: DataFrame,
    iterations: int,
    damping: float,
    links_per_shard: int = LINKS_PER_SHARD,
) -> DataFrame:
    """Compute PageRank over distinct links as ``node``, ``in_links``, ``out_links`` and ``rank``.

    Ranks sum to 1. A dangling node's rank is distributed evenly across all nodes. Links are
    partitioned once, with high out-degree sources split across several shards, so each iteration
    shuffles only ranks.
    """
    links = pin_as_table(links)
    nodes = pin_as_table(_compute_degrees(links))
    node_count = nodes.count()
    if not node_count:
        return nodes.withColumn("rank", F.lit(0.0))

    sharded_links = _shard_by_source(links, nodes, links_per_shard).persist()
    try:
        # A node's rank is the uniform `base_rank` plus the `contributions` of its incoming links.
        base_rank = 1 / node_count
        contributions = nodes.select(
            "node", F.lit(1).alias("shards"), F.lit(0.0).alias("received")
        )
        for _ in range(iterations):
            observation = Observation()
            contributions = _propagate_ranks(
                sharded_links, contributions, base_rank, damping
            )
            contributions = pin(
                contributions.observe(observation, F.sum("received").alias("total"))
            )
            base_rank = (1 - observation.get["total"]) / node_count
    finally:
        sharded_links.unpersist()
    ranked = nodes.join(contributions, "node", "left")
    return ranked.select(*nodes.columns, _rank(base_rank).alias("rank"))


def _compute_degrees(links: DataFrame) -> DataFrame:
    endpoints = links.select(
        F.posexplode(F.array("source", "target")).alias("is_target", "node")
    )
    return endpoints.groupBy("node").agg(
        F.sum("is_target").alias("in_links"),
        F.sum(1 - F.col("is_target")).alias("out_links"),
    )


def _shard_by_source(
    links: DataFrame, nodes: DataFrame, links_per_shard: int
) -> DataFrame:
    num_shards = (F.floor(F.col("out_links") / links_per_shard) + 1).cast("int")
    sources = nodes.select(
        F.col("node").alias("source"), "out_links", num_shards.alias("shards")
    )
    targets = nodes.select(
        F.col("node").alias("target"), num_shards.alias("target_shards")
    )
    enriched_links = _join_endpoints(links, sources, targets)
    shard = F.pmod(F.hash("target"), F.col("shards")).alias("shard")
    sharded_links = enriched_links.select(
        "source", shard, "out_links", "target", "target_shards"
    )
    return sharded_links.repartition("source", "shard")


def _propagate_ranks(
    sharded_links: DataFrame, contributions: DataFrame, base_rank: float, damping: float
) -> DataFrame:
    per_shard = contributions.selectExpr(
        "node AS source", "explode(sequence(0, shards - 1)) AS shard", "received"
    )
    return (
        sharded_links.join(per_shard.hint("shuffle_hash"), ["source", "shard"], "left")
        .groupBy("target", "target_shards")
        .agg(F.sum(_rank(base_rank) / F.col("out_links")) * damping)
        .toDF("node", "shards", "received")
    )


def _rank(base_rank: float) -> Column:
    return F.coalesce("received", F.lit(0.0)) + base_rank
