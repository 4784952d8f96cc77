"""Test embedding deduplication against exact all-pairs cosine similarity."""

import math

import numpy as np
import pytest
from pyspark.sql import functions as F

from postpulse.llm.embedding_dedup import GraphSearchSettings, near_duplicate_vectors
from postpulse.llm.grouping import local_connected_components
from postpulse.llm.proximity_graph import build_graph, range_search
from postpulse.llm.vector_shards import build_overlapping_shards
from tests.support import make_df, collect_sorted

THRESHOLD = 0.93
EMBEDDING_SCHEMA = "vec_id long, embedding array<double>, label int"


def generate_vectors():
    """Generate unrelated vectors, pairs above and below the threshold, and a near-duplicate cluster."""
    rng = np.random.default_rng(3)
    base = rng.normal(size=(700, 32))
    perturbed = base[:300] + rng.normal(size=(300, 32)) * rng.uniform(
        0.1, 0.45, (300, 1)
    )
    vectors = np.vstack([base, perturbed, base[-1] + rng.normal(size=(300, 32)) * 0.15])
    return rng.permutation(vectors / np.linalg.norm(vectors, axis=1, keepdims=True))


VECTORS = generate_vectors()
ADJACENCY_MATRIX = (VECTORS @ VECTORS.T >= THRESHOLD) & ~np.eye(
    len(VECTORS), dtype=bool
)


def embeddings(spark):
    return make_df(
        spark,
        EMBEDDING_SCHEMA,
        [(n, vector.tolist(), 0) for n, vector in enumerate(VECTORS)],
    )


def to_nodes(df):
    node_exprs = [
        "vec_id AS node",
        "xxhash64(vec_id) AS draw",
        "1L AS copies",
        "embedding AS vector",
    ]
    return df.selectExpr("0L AS cell", *node_exprs)


def test_single_graph_search_has_high_recall_and_no_false_positives():
    graph = build_graph(VECTORS, THRESHOLD, degree=16, beam=24)
    matches = range_search(VECTORS, graph, THRESHOLD, beam=24)
    has_links = ADJACENCY_MATRIX.any(axis=1)
    assert graph.shape[1] == 16 and not (matches & ~ADJACENCY_MATRIX).any()
    assert (
        matches.sum(axis=1)[has_links] / ADJACENCY_MATRIX.sum(axis=1)[has_links]
    ).mean() >= 0.99


def test_search_finds_pairs_outside_dense_cluster():
    rng = np.random.default_rng(4)
    base = rng.normal(size=(600, 64))
    vectors = np.vstack(
        [base, base[[*range(100), *[-1] * 400]] + rng.normal(size=(500, 64)) / 10]
    )
    vectors = rng.permutation(vectors / np.linalg.norm(vectors, axis=1, keepdims=True))
    matches = range_search(
        vectors, build_graph(vectors, THRESHOLD, 16, 24), THRESHOLD, 24
    )
    assert np.count_nonzero(matches.sum(axis=1) == 1) >= 196


def test_shard_size_is_bounded_with_dense_cluster(spark):
    nodes = to_nodes(embeddings(spark))
    shards = build_overlapping_shards(
        nodes, THRESHOLD, shard_rows=80, overlap=3, margin=1.0
    ).cache()
    assert shards.groupBy("cell", "tile").count().agg(F.max("count")).first()[0] <= 200
    assert shards.select("node").distinct().count() == len(VECTORS)
    shards.unpersist()


def test_links_across_many_shards_are_counted_once(spark):
    search = GraphSearchSettings(shard_rows=128, audit_nodes=5_000)
    result = near_duplicate_vectors(embeddings(spark), THRESHOLD, "label", search)
    _, n_links, component, is_kept, audited_recall = map(
        np.array, zip(*collect_sorted(result))
    )
    expected_links = ADJACENCY_MATRIX.sum(axis=1)
    roots = local_connected_components(len(VECTORS), *np.nonzero(ADJACENCY_MATRIX))
    recall = min(
        n_links.sum() / expected_links.sum(),
        (n_links[expected_links > 0] / expected_links[expected_links > 0]).mean(),
    )
    assert (
        (n_links <= expected_links).all()
        and recall >= 0.95
        and audited_recall == pytest.approx(recall)
    )
    assert (roots[component] == roots).all() and (component == roots).mean() >= 0.98
    assert (is_kept == (component == np.arange(len(VECTORS)))).all()


def test_dense_cluster_is_fully_linked_without_pairwise_comparison(spark):
    vectors = (1 + np.random.default_rng(5).normal(size=(2_000, 32)) / 20).tolist()
    df = make_df(
        spark, EMBEDDING_SCHEMA, [(n, vector, 0) for n, vector in enumerate(vectors)]
    )
    assert (
        build_overlapping_shards(
            to_nodes(df), THRESHOLD, 50, overlap=3, margin=1.0
        ).count()
        == 2_000
    )
    result = near_duplicate_vectors(
        df, THRESHOLD, search=GraphSearchSettings(shard_rows=50)
    )
    assert set(collect_sorted(result, "n_links", "component_id")) == {(1_999, 0)}


def test_low_recall_search_fails_audit(spark):
    low_recall_settings = GraphSearchSettings(degree=1, beam=1, attempts=1)
    with pytest.raises(RuntimeError, match="finds only"):
        near_duplicate_vectors(embeddings(spark), THRESHOLD, search=low_recall_settings)


def test_handles_edge_case_vectors_labels_and_ids(spark):
    linked_rows = [(1, [1, 0], 7), (2, [1, 0], 7), (2, [1, 0], 7)]
    linked_rows += [(3, [1e200, 1e199], 7), (None, [2, 0], 7)]
    invalid_vectors = [
        None,
        [],
        [0, 0],
        [0, 0],
        [1, None],
        [1, math.nan],
        [1, math.nan],
        [math.inf, 0],
    ]
    unmatched = [
        ([1, 0], 8),
        ([1, 0], None),
        ([1, 0], None),
        ([1, 0, 0], 7),
        ([-1, 0], 7),
    ]
    unmatched += [(vector, 7) for vector in invalid_vectors]
    singleton_rows = [(vec_id, *row) for vec_id, row in enumerate(unmatched, 10)]
    df = make_df(spark, EMBEDDING_SCHEMA, linked_rows + singleton_rows)
    df = df.withColumns(dict.fromkeys(["cell", "vector", "node", "kept"], F.lit("own")))
    result = near_duplicate_vectors(df, THRESHOLD, "label").drop("audited_recall")
    expected = [(vec_id, 4, 1, vec_id == 1) for vec_id in (None, 1, 2, 2, 3)]
    assert collect_sorted(result) == expected + [
        (vec_id, 0, vec_id, True) for vec_id, _, _ in singleton_rows
    ]


def test_empty_input_returns_no_rows(spark):
    assert (
        near_duplicate_vectors(
            make_df(spark, EMBEDDING_SCHEMA, []), THRESHOLD
        ).collect()
        == []
    )
