"""TF-IDF weights and tree margins for Arrow batches of token arrays.

This is the only part of scoring that runs in Python. It is vectorised with NumPy and Arrow,
and the module is pickled by value, so executors do not need the package installed.

A ``vocabulary`` holds four arrays: the ``terms`` with their ``idf``, and word ``forms`` with their
``lemmas``. A ``forest`` holds one array per node property; see ``traverse_forest``.
"""

from __future__ import annotations

import sys
from collections import deque
from collections.abc import Iterator
from itertools import pairwise
from types import SimpleNamespace

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import cloudpickle

cloudpickle.register_pickle_by_value(sys.modules[__name__])

MAX_MATRIX_CELLS = 250_000


def sparse_weights(
    posts: pa.Array, vocabulary: SimpleNamespace
) -> tuple[np.ndarray, ...]:
    """Return the row, term id, count and L2-normalised TF-IDF weight of each post's known terms."""
    terms = vocabulary.terms
    tokens = posts.flatten().cast(terms.type)
    lemmas = vocabulary.lemmas.take(pc.index_in(tokens, vocabulary.forms))
    words = pc.ascii_lower(pc.coalesce(lemmas, tokens))
    word_rows = np.repeat(
        np.arange(len(posts)), posts.value_lengths().fill_null(0).to_numpy()
    )
    bigram_starts = np.flatnonzero(word_rows[:-1] == word_rows[1:])
    space = pa.scalar(" ", terms.type)
    bigrams = pc.binary_join_element_wise(
        words.take(bigram_starts), words.take(bigram_starts + 1), space
    )

    term_ids = (
        pc.index_in(pa.concat_arrays([words, bigrams]), terms).fill_null(-1).to_numpy()
    )
    flat_indices = (
        np.concatenate([word_rows, word_rows[bigram_starts]]) * len(terms) + term_ids
    )
    unique_indices, counts = np.unique(flat_indices[term_ids >= 0], return_counts=True)
    rows, term_ids = np.divmod(unique_indices, len(terms))
    weights = counts * vocabulary.idf[term_ids]
    return (
        rows,
        term_ids,
        counts,
        weights / np.sqrt(np.bincount(rows, weights * weights))[rows],
    )


def listed_weights(posts: pa.Array, vocabulary: SimpleNamespace) -> pa.Array:
    """List the ``term``, ``occurrences`` and ``weight`` of each post's known terms."""
    rows, term_ids, counts, weights = sparse_weights(posts, vocabulary)
    fields = [vocabulary.terms.take(term_ids), counts.astype(np.int32), weights]
    entries = pa.StructArray.from_arrays(fields, ["term", "occurrences", "weight"])
    return pa.ListArray.from_arrays(
        np.searchsorted(rows, np.arange(len(posts) + 1)), entries
    )


def weight_matrices(
    posts: pa.Array, vocabulary: SimpleNamespace, features: np.ndarray, width: int = 0
) -> Iterator[np.ndarray]:
    """Yield dense weight matrices for the term ids in ``features``, in chunks of consecutive posts.

    An extra, final column receives the weights of all other terms. Chunks are sized to bound the
    memory of these matrices and of any that the caller builds with ``width`` columns.
    """
    columns = np.full(len(vocabulary.terms), len(features))
    columns[features] = np.arange(len(features))
    rows, term_ids, _, weights = sparse_weights(posts, vocabulary)
    chunk_size = max(MAX_MATRIX_CELLS // max(len(features) + 1, width), 1)
    for start in range(0, max(len(posts), 1), chunk_size):
        chunk = slice(*np.searchsorted(rows, [start, start + chunk_size]))
        matrix = np.zeros((min(chunk_size, len(posts) - start), len(features) + 1))
        matrix[rows[chunk] - start, columns[term_ids[chunk]]] = weights[chunk]
        yield matrix


def feature_rows(
    posts: pa.Array, vocabulary: SimpleNamespace, features: np.ndarray
) -> pa.Array:
    """Return each post's weights for the term ids in ``features`` as an MLlib sparse vector."""
    columns = np.full(len(vocabulary.terms), -1, np.int32)
    columns[features] = np.arange(len(features))
    rows, term_ids, _, weights = sparse_weights(posts, vocabulary)
    columns = columns[term_ids]
    order = np.lexsort([columns, rows])
    order = order[columns[order] >= 0]
    offsets = np.searchsorted(rows[order], np.arange(len(posts) + 1))
    fields = {
        "type": np.zeros(len(posts), np.int8),
        "size": np.full(len(posts), len(features), np.int32),
        "indices": pa.ListArray.from_arrays(offsets, columns[order]),
        "values": pa.ListArray.from_arrays(offsets, weights[order]),
    }
    return pa.StructArray.from_arrays(list(fields.values()), list(fields))


def traverse_forest(
    matrix: np.ndarray, forest: SimpleNamespace
) -> Iterator[np.ndarray]:
    """Yield a posts-by-trees matrix of node ids for each level, from the ``roots`` to the leaves.

    Node n compares the weight in ``column[n]`` of the ``features`` with ``threshold[n]``, and
    branches to ``children[2n]`` or, if the weight is higher, ``children[2n + 1]``. A leaf points to
    itself.
    """
    nodes = np.tile(forest.roots, (len(matrix), 1))
    row_starts = np.arange(0, matrix.size, matrix.shape[1])[:, None]
    yield nodes
    while forest.is_split[nodes].any():
        feature_values = matrix.ravel()[row_starts + forest.column[nodes]]
        nodes = forest.children[2 * nodes + (feature_values > forest.threshold[nodes])]
        yield nodes


def leaf_matrices(
    posts: pa.Array, vocabulary: SimpleNamespace, forest: SimpleNamespace
) -> Iterator[np.ndarray]:
    """Yield a posts-by-trees matrix of leaf ids for each chunk of consecutive posts."""
    for matrix in weight_matrices(
        posts, vocabulary, forest.features, len(forest.roots)
    ):
        yield deque(traverse_forest(matrix, forest), maxlen=1).pop()


def margins(
    posts: pa.Array, vocabulary: SimpleNamespace, forest: SimpleNamespace
) -> pa.Array:
    """Return the sum of each post's leaf values, or null for a null post."""
    sums = [
        forest.leaf[nodes].sum(axis=1)
        for nodes in leaf_matrices(posts, vocabulary, forest)
    ]
    return pa.array(
        np.concatenate(sums), mask=posts.is_null().to_numpy(zero_copy_only=False)
    )


def leaves(
    posts: pa.Array, vocabulary: SimpleNamespace, forest: SimpleNamespace
) -> pa.Array:
    """Return the ids of the leaves that each post reaches, one per tree."""
    leaf_ids = np.concatenate(list(leaf_matrices(posts, vocabulary, forest))).astype(
        np.int32
    )
    return pa.ListArray.from_arrays(
        np.arange(len(posts) + 1) * len(forest.roots), leaf_ids.ravel()
    )


def contributions(
    posts: pa.Array,
    vocabulary: SimpleNamespace,
    forest: SimpleNamespace,
    values: np.ndarray,
) -> pa.Array:
    """Return a list of ``term`` and ``contribution`` entries per post that sums to its margin.

    Each split on a decision path attributes the change in the nodes' ``values`` to the split term.
    The root values and the contributions of terms absent from the post are combined in a final
    entry with a null term.
    """
    terms = vocabulary.terms.take(pa.array([*forest.features, None], pa.int64()))
    chunks = []
    for matrix in weight_matrices(
        posts, vocabulary, forest.features, len(forest.roots)
    ):
        contribs = np.zeros(matrix.shape)
        is_tested = np.zeros(matrix.shape, bool)
        for nodes, children in pairwise(traverse_forest(matrix, forest)):
            splits = np.nonzero(forest.is_split[nodes])
            indices = splits[0], forest.column[nodes[splits]]
            np.add.at(
                contribs, indices, values[children[splits]] - values[nodes[splits]]
            )
            is_tested[indices] = True
        output_mask = is_tested & (matrix > 0)
        contribs[:, -1] = values[forest.roots].sum() + (contribs * ~output_mask).sum(
            axis=1
        )
        output_mask[:, -1] = True
        fields = [terms.take(np.nonzero(output_mask)[1]), contribs[output_mask]]
        entries = pa.StructArray.from_arrays(fields, ["term", "contribution"])
        chunks.append(
            pa.ListArray.from_arrays(
                np.append(0, output_mask.sum(axis=1).cumsum()), entries
            )
        )
    return pa.concat_arrays(chunks)
