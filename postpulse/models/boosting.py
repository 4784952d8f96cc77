"""Gradient-boosted trees whose cost scales with non-zero weights, not posts times features.

Loss, gain and leaf values match MLlib's ``GBTClassifier``. Each tree level is a Spark job: tasks
build histograms by node and bin, which are then merged per node to choose its split.

Weights lie between 0 and 1, and each feature has ``steps`` evenly spaced thresholds, the first at
0. A ``cell`` is a histogram bin, indexed across all features. A tree holds each node's ``leaf``
value and ``levels`` of splits. A split is a node, the first bin routed to the high child, and the
id of the low child. The high child has the next id.
"""

from __future__ import annotations

import sys
from collections.abc import Iterator, Sequence
from functools import partial
from itertools import pairwise
from types import SimpleNamespace

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import DataFrame, Row
from pyspark.sql.pandas.types import to_arrow_type

from postpulse import schemas
from postpulse.sources.scratch import pin

cloudpickle.register_pickle_by_value(sys.modules[__name__])

# Limit on nodes times bins. A wider level is processed in several jobs.
MAX_SUMS_PER_TASK = 2_000_000
# Small enough for the intermediate arrays to fit in the CPU cache.
MAX_WEIGHTS_PER_CHUNK = 16_000
# Multiples of this sum exactly, so the trees do not depend on row order or partitioning.
TARGET_UNIT = 2.0**-20

BLOCK_SCHEMA = "signs binary, starts binary, rows binary"
HISTOGRAM_SCHEMA = "node long, counts binary, sums binary"
SPLIT_SCHEMA = (
    "node long, cell long, is_split boolean, mean double, low double, high double"
)


class SparseBooster:
    """Fits trees on rows of ``label`` and sparse ``features``, which are the weights of ``terms``.

    Each partition becomes one block that must fit in a task's memory, so use enough partitions.
    """

    def __init__(self, rows: DataFrame, terms: Sequence[str], max_bins: int) -> None:
        self._terms, self._steps = terms, max_bins - 1
        pack = partial(_pack_block, features=len(terms), steps=self._steps)
        self._blocks = pin(rows.mapInArrow(pack, BLOCK_SCHEMA))

    def fit(self, trees: int, max_depth: int, step_size: float) -> pa.StructArray:
        """Fit the trees and return their nodes in the model storage format."""
        ensemble = []
        for _ in range(trees):
            ensemble.append(
                self._grow(ensemble, max_depth, 2 * step_size if ensemble else 2.0)
            )
        nodes = [
            node
            for tree_id, tree in enumerate(ensemble)
            for node in self._nodes(tree_id, tree)
        ]
        return pa.array(
            nodes, to_arrow_type(schemas.MODEL_SCHEMA["nodes"].dataType.elementType)
        )

    def _grow(self, ensemble: list, max_depth: int, scale: float) -> SimpleNamespace:
        tree = SimpleNamespace(leaf=[0.0], levels=[])
        level = range(1)
        while level:
            splits = []
            for best in self._best_splits([*ensemble, tree], level):
                tree.leaf[best.node] = scale * best.mean
                if best.is_split and max_depth:
                    splits.append((best.node, best.cell, len(tree.leaf)))
                    tree.leaf += [scale * best.low, scale * best.high]
            tree.levels.append(splits)
            level = (
                range(level.stop, len(tree.leaf))
                if len(tree.levels) < max_depth
                else None
            )
        return tree

    def _best_splits(self, trees: list, level: range) -> list[Row]:
        nodes_per_job = max(MAX_SUMS_PER_TASK // (len(self._terms) * self._steps), 1)
        splits = []
        steps = self._steps
        for start in range(0, len(level), nodes_per_job):
            aggregate = partial(
                _build_histograms,
                trees=trees,
                nodes=level[start : start + nodes_per_job],
                steps=steps,
            )
            by_node = self._blocks.mapInArrow(aggregate, HISTOGRAM_SCHEMA).groupBy(
                "node"
            )
            splits += by_node.applyInArrow(
                lambda histograms: _find_best_split(histograms, steps), SPLIT_SCHEMA
            ).collect()
        return sorted(splits)

    def _nodes(self, tree_id: int, tree: SimpleNamespace) -> list[dict]:
        nodes = [{"leaf": leaf} for leaf in tree.leaf]
        for splits in tree.levels:
            for node, bin_id, low_child in splits:
                feature, step = divmod(bin_id, self._steps)
                condition = {
                    "term": self._terms[feature],
                    "threshold": step / self._steps,
                }
                nodes[node] = {**condition, "low": low_child, "high": low_child + 1}
        return [
            {"tree": tree_id, "node": node, **fields}
            for node, fields in enumerate(nodes)
        ]


def _pack_block(
    batches: Iterator[pa.RecordBatch], features: int, steps: int
) -> Iterator[pa.RecordBatch]:
    """Pack a partition into one block: labels as ``signs``, and row ids sorted by bin as ``rows``.

    The rows of bin b begin at offset ``starts[b]``. An extra, final bin lists every row.
    """
    signs, rows, bins, num_rows = [], [], [], 0
    for batch in batches:
        indices, weights = (
            batch["features"].field(name) for name in ("indices", "values")
        )
        step = (
            np.searchsorted(np.arange(steps) / steps, weights.flatten().to_numpy()) - 1
        )
        row_ids = np.arange(num_rows, num_rows + len(batch), dtype=np.int32)
        signs.append(2 * batch["label"].to_numpy() - 1)
        rows += [np.repeat(row_ids, indices.value_lengths().to_numpy()), row_ids]
        bins.append(indices.flatten().to_numpy() * steps + step)
        bins.append(np.full(len(batch), features * steps))
        num_rows += len(batch)
    if num_rows:
        signs, rows, bins = map(np.concatenate, (signs, rows, bins))
        starts = np.append(0, np.bincount(bins).cumsum())
        block = {
            "signs": signs,
            "starts": starts,
            "rows": rows[np.argsort(bins, kind="stable")],
        }
        yield pa.record_batch(
            {name: [block[name].astype(np.int32).tobytes()] for name in block}
        )


def _route_to_nodes(
    block: SimpleNamespace, tree: SimpleNamespace, steps: int
) -> np.ndarray:
    """Return the leaf node of ``tree`` that each example in a block reaches."""
    nodes = np.zeros(len(block.signs), np.intp)
    for splits in tree.levels:
        low_children = np.arange(len(tree.leaf))
        is_high = np.zeros(len(nodes), bool)
        for node, bin_id, low_child in splits:
            high_rows = block.rows[
                block.starts[bin_id] : block.starts[(bin_id // steps + 1) * steps]
            ]
            is_high[high_rows[nodes.take(high_rows) == node]] = True
            low_children[node] = low_child
        nodes = low_children.take(nodes) + is_high
    return nodes


def _pseudo_residuals(block: SimpleNamespace, ensemble: list, steps: int) -> np.ndarray:
    """Return the negative gradient of the logistic loss, or the label signs for the first tree."""
    if not ensemble:
        return block.signs.astype(float)
    margins = sum(
        np.take(tree.leaf, _route_to_nodes(block, tree, steps)) for tree in ensemble
    )
    return (
        np.round(2 * (block.signs - np.tanh(margins / 2)) / TARGET_UNIT) * TARGET_UNIT
    )


def _build_histograms(
    batches: Iterator[pa.RecordBatch], trees: list, nodes: range, steps: int
) -> Iterator[pa.RecordBatch]:
    """Yield per-bin example counts and target sums for ``nodes`` of the last tree."""
    for row in (row for batch in batches for row in batch.to_pylist()):
        block = SimpleNamespace(
            **{name: np.frombuffer(row[name], np.int32) for name in row}
        )
        targets = _pseudo_residuals(block, trees[:-1], steps)
        # An overflow slot at each end collects the examples at nodes outside the range.
        slots = np.clip(
            _route_to_nodes(block, trees[-1], steps) - nodes.start + 1,
            0,
            len(nodes) + 1,
        )
        num_slots, bin_sizes = len(nodes) + 2, np.diff(block.starts)
        counts, sums = np.zeros((2, len(bin_sizes) * num_slots))
        chunk_starts = np.searchsorted(
            block.starts, np.arange(0, len(block.rows), MAX_WEIGHTS_PER_CHUNK)
        )
        for start, end in pairwise(np.unique([*chunk_starts, len(bin_sizes)])):
            rows = block.rows[block.starts[start] : block.starts[end]]
            keys = np.repeat(
                np.arange(end - start) * num_slots, bin_sizes[start:end]
            ) + slots.take(rows)
            chunk = slice(start * num_slots, end * num_slots)
            length = (end - start) * num_slots
            counts[chunk] = np.bincount(keys, None, length)
            sums[chunk] = np.bincount(keys, targets.take(rows), length)
        columns = {"node": list(nodes)}
        for name, totals in (("counts", counts), ("sums", sums)):
            columns[name] = [
                totals[slot::num_slots].tobytes() for slot in range(1, num_slots - 1)
            ]
        yield pa.record_batch(columns)


def _find_best_split(histograms: pa.Table, steps: int) -> pa.Table:
    """Merge a node's partial histograms and return the split that most reduces target variance."""
    counts, sums = (
        sum(np.frombuffer(part.as_py()) for part in histograms[name])
        for name in ("counts", "sums")
    )
    high_counts, high_sums = (
        histogram[:-1].reshape(-1, steps)[:, ::-1].cumsum(axis=1)[:, ::-1].ravel()
        for histogram in (counts, sums)
    )
    low_counts = counts[-1] - high_counts
    low_means = (sums[-1] - high_sums) / np.maximum(low_counts, 1)
    high_means = high_sums / np.maximum(high_counts, 1)
    gains = low_counts * high_counts * (high_means - low_means) ** 2
    best_bin = gains.argmax()
    split = {
        "node": histograms["node"][0].as_py(),
        "cell": best_bin,
        "is_split": gains[best_bin] > 0,
    }
    means = {
        "mean": sums[-1] / counts[-1],
        "low": low_means[best_bin],
        "high": high_means[best_bin],
    }
    return pa.Table.from_pylist([split | means])
