"""Flat proximity graph with robust pruning for a shard of unit vectors (Subramanya et al., 2019).

A graph is a matrix with one row of neighbours per node. Empty slots hold a sentinel equal to the
node count, which indexes an extra row containing only sentinels. All steps are vectorized.

A dense cluster of near-duplicates would trap a greedy search, since its members' nearest neighbours
are all in the cluster. To avoid this, searches start from several medoids, and at most half of a
node's edges point to its near-duplicates.
"""

from __future__ import annotations

from functools import partial

import numpy as np

from postpulse.llm.batches import run_start_mask

# Prune an edge if an already selected neighbour is closer to its target by this factor.
ALPHA = 1.2
NODES_PER_STEP = 256
MEDOIDS = 8
KMEANS_ITERATIONS = 5
# Searches run in float32, so the threshold is relaxed by this margin before the exact check.
ROUNDING_TOLERANCE = 1e-4


def fit_centroids(vectors: np.ndarray, count: int, threshold: float) -> np.ndarray:
    """Run spherical k-means seeded by the first vectors, merging centroids within ``threshold``."""
    centroids = vectors[:count]
    for _ in range(KMEANS_ITERATIONS):
        sums = centroids * 1e-6
        np.add.at(sums, np.argmax(vectors @ centroids.T, axis=1), vectors)
        centroids = sums / np.linalg.norm(sums, axis=1, keepdims=True)
        centroids = centroids[
            ~np.tril(centroids @ centroids.T >= threshold, -1).any(axis=1)
        ]
    return centroids


def find_medoids(vectors: np.ndarray, threshold: float) -> np.ndarray:
    """Return the nodes nearest to the k-means centroids, for use as search entry points."""
    return np.unique(
        np.argmax(vectors @ fit_centroids(vectors, MEDOIDS, threshold).T, axis=0)
    )


def build_graph(
    vectors: np.ndarray, threshold: float, degree: int, beam: int
) -> np.ndarray:
    """Build the graph in growing batches: find candidates, prune them, and add reverse edges.

    A few random nodes are added to the candidates to provide long-range edges. Pass ``vectors`` in
    random order.
    """
    count = len(vectors)
    entry_nodes = find_medoids(vectors, threshold)
    points = _pad_with_zero_row(vectors)
    prune = partial(robust_prune, points, threshold=threshold, degree=degree)
    order = np.concatenate([entry_nodes, np.delete(np.arange(count), entry_nodes)])
    graph = np.full((count + 1, degree), count)
    n_inserted = 1
    rng = np.random.default_rng(0)
    while n_inserted < count:
        batch = order[n_inserted : n_inserted + min(n_inserted, NODES_PER_STEP)]
        nearest_nodes, _ = greedy_search(
            points, graph, batch, entry_nodes[:n_inserted], beam
        )
        random_nodes = rng.choice(order[:n_inserted], (len(batch), degree // 2))
        graph[batch] = prune(batch, np.hstack([nearest_nodes, random_nodes]))

        incoming = graph_from_edges(
            count, graph[batch].T.ravel(), np.tile(batch, degree)
        )[:, :degree]
        changed = np.flatnonzero(incoming[:, 0] < count)
        graph[changed] = prune(changed, np.hstack([graph, incoming])[changed])
        n_inserted += len(batch)
    return graph


def graph_from_edges(
    count: int, sources: np.ndarray, targets: np.ndarray
) -> np.ndarray:
    """Build a graph from an edge list, preserving the order of each node's neighbours."""
    order = np.argsort(sources, kind="stable")[: np.count_nonzero(sources < count)]
    sources = sources[order]
    targets = targets[order]
    positions = np.arange(len(order))
    column = positions - np.maximum.accumulate(positions * run_start_mask(sources))
    graph = np.full((count + 1, column.max(initial=0) + 1), count)
    graph[sources, column] = targets
    return graph


def robust_prune(
    points: np.ndarray,
    nodes: np.ndarray,
    candidates: np.ndarray,
    threshold: float,
    degree: int,
) -> np.ndarray:
    """Select up to ``degree`` neighbours per node, nearest first, skipping occluded candidates."""
    sentinel = len(points) - 1
    distance = np.where(
        candidates < sentinel, 1 - _cosines(points, nodes, candidates), np.inf
    )
    order = np.argsort(distance, axis=1)
    candidates, distance = (
        np.take_along_axis(a, order, axis=1) for a in (candidates, distance)
    )
    vectors = points[candidates]
    # For unit vectors, cosine distance is half the squared Euclidean distance.
    occludes = (
        ALPHA**2 * (1 - vectors @ vectors.transpose(0, 2, 1)) <= distance[:, None, :]
    )
    occludes |= candidates[:, :, None] == candidates[:, None, :]

    neighbours = np.full((len(nodes), degree), sentinel)
    degrees = np.zeros(len(nodes), np.int64)
    is_eligible = candidates < sentinel
    degree_limits = np.where(distance <= 1 - threshold, (degree + 1) // 2, degree)
    for column in range(candidates.shape[1]):
        rows = np.flatnonzero(
            is_eligible[:, column] & (degrees < degree_limits[:, column])
        )
        neighbours[rows, degrees[rows]] = candidates[rows, column]
        degrees[rows] += 1
        is_eligible[rows] &= ~occludes[rows, column]
    return neighbours


def greedy_search(
    points: np.ndarray,
    graph: np.ndarray,
    queries: np.ndarray,
    entry_nodes: np.ndarray,
    beam: int,
) -> tuple[np.ndarray, np.ndarray]:
    """Return each query's top ``beam`` nodes and cosine similarities using best-first search."""
    sentinel = len(points) - 1
    nodes = np.full((len(queries), beam), sentinel)
    nodes[:, : len(entry_nodes)] = entry_nodes[:beam]
    cosines = np.where(nodes < sentinel, _cosines(points, queries, nodes), -np.inf)
    unexplored = nodes < sentinel
    seen = np.zeros((len(queries), len(points)), bool)
    seen[:, [*entry_nodes[:beam], sentinel]] = True
    while len(rows := np.flatnonzero(unexplored.any(axis=1))):
        column = unexplored[rows].argmax(axis=1)
        unexplored[rows, column] = False
        neighbours = graph[nodes[rows, column]]
        is_new = ~seen[rows[:, None], neighbours]
        seen[rows[:, None], neighbours] = True
        scores = np.where(is_new, _cosines(points, queries[rows], neighbours), -np.inf)
        top_idx = np.argsort(-np.hstack([cosines[rows], scores]), axis=1)[:, :beam]
        for state, updates in (
            (nodes, neighbours),
            (cosines, scores),
            (unexplored, is_new),
        ):
            state[rows] = np.take_along_axis(
                np.hstack([state[rows], updates]), top_idx, axis=1
            )
    return nodes, cosines


def range_search(
    vectors: np.ndarray, graph: np.ndarray, threshold: float, beam: int
) -> np.ndarray:
    """Return a symmetric adjacency matrix of the pairs found with cosine at least ``threshold``.

    Each node is queried from the medoids. The search then expands along the incoming and outgoing
    edges of the node and its matches until no new match is found, so the beam width does not limit
    the number of matches. Similarities are verified in double precision.
    """
    count = len(vectors)
    entry_nodes = find_medoids(vectors, threshold)
    points = _pad_with_zero_row(vectors)
    matches = np.zeros((count, count), bool)
    adjacency = np.zeros((count + 1, count + 1), bool)
    np.put_along_axis(adjacency, graph, True, axis=1)
    adjacency |= adjacency.T
    for start in range(0, count, NODES_PER_STEP):
        queries = np.arange(start, min(start + NODES_PER_STEP, count))
        nodes, cosines = greedy_search(points, graph, queries, entry_nodes, beam)
        found = np.zeros((len(queries), count + 1), bool)
        rows, columns = np.nonzero(cosines >= threshold - ROUNDING_TOLERANCE)
        found[rows, nodes[rows, columns]] = found[np.arange(len(queries)), queries] = (
            True
        )
        _expand_frontier(
            points, adjacency, queries, found, threshold - ROUNDING_TOLERANCE
        )
        matches[queries] = _in_range(vectors, queries, found[:, :count], threshold)
    np.fill_diagonal(matches, False)
    return matches | matches.T


def _expand_frontier(
    points: np.ndarray,
    adjacency: np.ndarray,
    queries: np.ndarray,
    found: np.ndarray,
    threshold: float,
) -> None:
    frontier, visited = found.copy(), found.copy()
    visited[:, -1] = True
    while len(nodes := np.flatnonzero(frontier.any(axis=0))):
        is_neighbour = (
            np.matmul(frontier[:, nodes], adjacency[nodes], dtype=np.float32) > 0
        )
        frontier = _in_range(points, queries, is_neighbour & ~visited, threshold)
        visited |= is_neighbour
        found |= frontier


def _in_range(
    points: np.ndarray, queries: np.ndarray, candidates: np.ndarray, threshold: float
) -> np.ndarray:
    columns = np.flatnonzero(candidates.any(axis=0))
    meets_threshold = np.zeros_like(candidates)
    meets_threshold[:, columns] = points[queries] @ points[columns].T >= threshold
    return meets_threshold & candidates


def _cosines(
    points: np.ndarray, nodes: np.ndarray, candidates: np.ndarray
) -> np.ndarray:
    return (points[candidates] @ points[nodes][:, :, None])[:, :, 0]


def _pad_with_zero_row(vectors: np.ndarray) -> np.ndarray:
    return np.vstack([vectors, np.zeros(vectors.shape[1])]).astype(np.float32)
