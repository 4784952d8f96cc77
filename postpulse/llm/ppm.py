"""Byte-level prediction by partial matching (PPM; Cleary and Witten, 1984) with static counts.

A *gram* is a byte and its preceding context, packed into an integer with that byte in the least
significant position. Context trees are stored as sorted arrays per level for vectorized lookups.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from typing import NamedTuple

import numpy as np
import pandas as pd

from postpulse.llm.batches import SLICE_BYTES, lookup_sorted

MAX_ORDER = 7
# Pads the context at the start of each text. This byte never occurs in valid UTF-8.
START_BYTE = 0xFF


class ContextLevel(NamedTuple):
    """Next-byte statistics for all contexts of one length."""

    grams: np.ndarray
    counts: np.ndarray
    contexts: np.ndarray
    totals: np.ndarray
    # PPM-C escape count: the number of distinct bytes observed after each context.
    escapes: np.ndarray
    # Total count of those bytes in the next shorter context, which excludes them after an escape.
    excluded: np.ndarray


def count_grams(
    texts: Sequence[bytes], order: int
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield the distinct grams with ``order`` context bytes and their counts for each chunk."""
    for grams, _, _ in _iter_gram_chunks(texts, order):
        yield np.unique(grams[grams & 0xFF != START_BYTE], return_counts=True)


def build_tree(grams: np.ndarray, counts: np.ndarray, order: int) -> list[ContextLevel]:
    """Build context tree levels 0 through ``order`` from the highest-order gram counts."""
    tree: list[ContextLevel] = []
    for length in range(order + 1):
        level_grams, gram_idx = np.unique(
            _last_bytes(grams, length + 1), return_inverse=True
        )
        level_counts = np.bincount(gram_idx, counts)
        contexts, context_idx, escapes = np.unique(
            level_grams >> 8, return_inverse=True, return_counts=True
        )
        excluded = np.zeros(len(contexts))
        if tree:
            suffix_idx, _ = lookup_sorted(
                tree[-1].grams, _last_bytes(level_grams, length)
            )
            excluded = np.bincount(context_idx, tree[-1].counts[suffix_idx])
        totals = np.bincount(context_idx, level_counts)
        tree.append(
            ContextLevel(level_grams, level_counts, contexts, totals, escapes, excluded)
        )
    return tree


def gram_bits(tree: Sequence[ContextLevel], grams: np.ndarray) -> np.ndarray:
    """Return the exact code length of each gram's last byte, using PPM-C with exclusions."""
    bits = np.zeros(len(grams))
    pending = np.arange(len(grams))
    excluded = np.zeros(len(grams))
    for length, level in reversed(list(enumerate(tree))):
        level_grams = _last_bytes(grams[pending], length + 1)
        context_idx, has_context = lookup_sorted(level.contexts, level_grams >> 8)
        gram_idx, has_byte = lookup_sorted(level.grams, level_grams)
        escapes = level.escapes[context_idx]
        symbol_counts = np.where(has_byte, level.counts[gram_idx], escapes)
        cost = np.log2((level.totals[context_idx] - excluded + escapes) / symbol_counts)
        bits[pending] += cost * has_context
        pending = pending[~has_byte]
        excluded = (level.excluded[context_idx] * has_context)[~has_byte]
    bits[pending] += np.log2(256 - len(tree[0].grams))
    return bits


def text_bits(
    trees: Sequence[Sequence[ContextLevel]], texts: Sequence[bytes], order: int
) -> np.ndarray:
    """Return the total code length of each text (rows) under each tree (columns)."""
    bits = np.zeros((len(texts), len(trees)))
    for grams, rows, offsets in _iter_gram_chunks(texts, order):
        # Static counts make the cost independent of position, so score each distinct gram once.
        gram_idx, unique_grams = pd.factorize(grams, sort=True, size_hint=1 << 16)
        is_text = unique_grams & 0xFF != START_BYTE
        for column, tree in enumerate(trees):
            costs = gram_bits(tree, unique_grams) * is_text
            bits[rows, column] += np.add.reduceat(costs[gram_idx], offsets)
    return bits


def _iter_gram_chunks(
    texts: Sequence[bytes], order: int
) -> Iterator[tuple[np.ndarray, slice, np.ndarray]]:
    """Yield (grams, slice of texts, text offsets) in bounded chunks, including padding grams."""
    padding = bytes([START_BYTE]) * MAX_ORDER
    data = padding.join([padding, *texts])
    offsets = np.cumsum([0, *(len(text) + MAX_ORDER for text in texts)])
    byte_windows = (
        np.ndarray(int(offsets[-1]), ">u8", data, strides=(1,)) if texts else []
    )
    for start in range(0, len(byte_windows), SLICE_BYTES):
        chunk = byte_windows[start : start + SLICE_BYTES].astype(np.uint64)
        first_row = np.searchsorted(offsets, start, side="right") - 1
        rows = slice(first_row, np.searchsorted(offsets, start + len(chunk)))
        yield _last_bytes(chunk, order + 1), rows, np.maximum(offsets[rows] - start, 0)


def _last_bytes(grams: np.ndarray, count: int) -> np.ndarray:
    return grams & ((1 << 8 * count) - 1)
