"""Tests for connected components and PageRank against brute-force reference results."""

import random

import numpy as np
import pytest

from postpulse.operators.graphs import connected_components, page_rank
from tests.support import make_df, collect_sorted

LINK_SCHEMA = "source int, target int"


def collect_components(spark, edges):
    components = {}
    for node, component in collect_sorted(
        connected_components(make_df(spark, LINK_SCHEMA, edges))
    ):
        components.setdefault(component, []).append(node)
    assert all(component in nodes for component, nodes in components.items())
    return sorted(components.values())


def test_finds_chain_star_and_pair_components(spark):
    chain = [(node, node + 1) for node in range(99)]
    star = [(leaf, 200) for leaf in range(201, 300)]
    pair_and_self_loop = [(400, 401), (401, 400), (400, 401), (500, 500)]
    expected = [list(range(100)), list(range(200, 300)), [400, 401]]
    assert collect_components(spark, chain + star + pair_and_self_loop) == expected


def test_empty_edge_list_returns_no_nodes(spark):
    assert collect_components(spark, []) == []
    assert (
        collect_sorted(
            page_rank(make_df(spark, LINK_SCHEMA, []), 3, 0.85), "node", "rank"
        )
        == []
    )


def test_page_rank_with_sharded_source_matches_power_iteration(spark):
    rng = random.Random(2)
    num_nodes, damping, iterations = 30, 0.8, 4
    edges = {(0, target) for target in range(1, num_nodes)}
    edges |= {
        (rng.randrange(1, 12), rng.randrange(12, num_nodes)) for _ in range(25)
    } | {(3, 0)}
    matrix = np.zeros((num_nodes, num_nodes))
    matrix[tuple(zip(*edges))] = 1
    matrix[matrix.sum(axis=1) == 0] = 1
    expected = np.full(num_nodes, 1 / num_nodes)
    for _ in range(iterations):
        expected = (1 - damping) / num_nodes + damping * (
            expected / matrix.sum(axis=1)
        ) @ matrix

    ranks = page_rank(
        make_df(spark, LINK_SCHEMA, edges), iterations, damping, links_per_shard=4
    )
    assert [rank for _, rank in collect_sorted(ranks, "node", "rank")] == pytest.approx(
        expected, rel=1e-12
    )
