"""Exact nearest-neighbour search over sparse unit vectors using a block-max inverted index.

Examples are grouped into blocks by id, and each posting list stores its maximum weight per block
(Ding and Suel, 2011). A query uses these maxima to compute an upper bound on each block's scores,
then scans blocks in descending bound order until no remaining block can improve the top-k results.
"""

from __future__ import annotations

import numpy as np

from postpulse.llm.batches import concat_ranges, run_start_mask

EXAMPLES_PER_BLOCK = 32
INITIAL_BLOCKS = 8


class BlockMaxIndex:
    """Inverted index of (term, example id, weight) postings. Weights must be positive."""

    def __init__(
        self, term: np.ndarray, example_id: np.ndarray, weight: np.ndarray, terms: int
    ):
        order = np.lexsort([example_id, term])
        term, self._weight = term[order], weight[order]
        block, self._slot = np.divmod(example_id[order], EXAMPLES_PER_BLOCK)
        # A segment is the slice of a posting list that falls within a single block.
        self._segment_start = np.flatnonzero(run_start_mask(term, block))
        self._segment_size = np.diff(self._segment_start, append=len(term))
        self._segment_block = block[self._segment_start]
        self._segment_max = np.maximum.reduceat(self._weight, self._segment_start)
        self._first_segment = np.searchsorted(
            term[self._segment_start], np.arange(terms + 1)
        )
        self._segments = np.diff(self._first_segment)

    def nearest(
        self, terms: np.ndarray, weights: np.ndarray, count: int
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the ids and dot products of up to ``count`` examples that contain a query term.

        Results are sorted by descending dot product, with ties broken by lowest id.
        """
        segments = concat_ranges(self._first_segment[terms], self._segments[terms])
        query_weights = np.repeat(weights, self._segments[terms])
        block_ids = self._segment_block[segments]
        upper_bounds = np.bincount(
            block_ids, query_weights * self._segment_max[segments]
        )
        pending = np.argsort(-upper_bounds)[: np.count_nonzero(upper_bounds)]
        example_ids = np.empty(0, np.int64)
        scores = np.empty(0)
        batch_size = INITIAL_BLOCKS
        while len(pending):
            batch = pending[:batch_size]
            pending = pending[batch_size:]
            block_rank = np.full(len(upper_bounds), -1)
            block_rank[batch] = np.arange(len(batch))
            selected = np.flatnonzero(block_rank[block_ids] >= 0)
            batch_scores = self._sum_postings(
                segments[selected],
                query_weights[selected],
                block_rank[block_ids[selected]],
            )
            hits = np.flatnonzero(batch_scores)
            hit_ids = (
                batch[hits // EXAMPLES_PER_BLOCK] * EXAMPLES_PER_BLOCK
                + hits % EXAMPLES_PER_BLOCK
            )
            example_ids = np.append(example_ids, hit_ids)
            scores = np.append(scores, batch_scores[hits])
            top_k = np.lexsort([example_ids, -scores])[:count]
            example_ids = example_ids[top_k]
            scores = scores[top_k]
            batch_size = 4 * batch_size
            if len(top_k) == count:
                pending = pending[upper_bounds[pending] >= scores[-1]]
        return example_ids, scores

    def _sum_postings(
        self, segments: np.ndarray, query_weights: np.ndarray, block_rank: np.ndarray
    ):
        """Return the query's dot product with each example in the batch, ordered by block rank."""
        sizes = self._segment_size[segments]
        postings = concat_ranges(self._segment_start[segments], sizes)
        score_indices = (
            np.repeat(block_rank * EXAMPLES_PER_BLOCK, sizes) + self._slot[postings]
        )
        return np.bincount(
            score_indices, np.repeat(query_weights, sizes) * self._weight[postings]
        )
