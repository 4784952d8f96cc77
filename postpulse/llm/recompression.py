"""Locally consistent parsing by recompression (Jez, 2015).

Each round replaces every maximal run of one symbol, and then every pair of a "left" and a "right"
symbol, with a new symbol. A symbol's ``name`` is a hash of what it replaces, and one bit of that
hash determines its side. All tasks therefore produce the same symbols without a shared dictionary.

Identical passages can parse differently only at their boundaries. To identify interior symbols,
each symbol tracks its *context span*: the words inspected to form it. A symbol whose context span
lies inside a window appears at the same offset in every occurrence of that window.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np

from postpulse.llm.batches import run_start_mask

# SplitMix64 constants, used here as well-mixed odd multipliers.
HASH_MULTIPLIERS = (0x9E3779B97F4A7C15, 0xBF58476D1CE4E5B9, 0x94D049BB133111EB)
# Number of windows parsed per chunk, to bound memory usage on very long texts.
WINDOWS_PER_PARSE = 1 << 15
MAX_WINDOW = 1000
# Bit layout of an anchor rank, from high to low: score, 24 bits of the symbol hash, symbol index.
MERIT_SHIFT, NAME_SHIFT = 44, 20


class Symbols(NamedTuple):
    """Symbols covering the words ``[start, end)``, with context spans ``[low, high)``."""

    name: np.ndarray
    start: np.ndarray
    end: np.ndarray
    low: np.ndarray
    high: np.ndarray

    def at(self, indices: np.ndarray) -> Symbols:
        """Return the symbols at the given indices."""
        return Symbols(*(field[indices] for field in self))


def window_anchors(words: np.ndarray, window: int) -> tuple[np.ndarray, np.ndarray]:
    """Return each window's anchor hash and whether its anchor differs from the previous window's.

    The anchor is the window's longest interior symbol, or its first word if there is none. Symbols
    spanning at least a quarter of the window are considered rare enough; among those, the one
    interior to the most windows is chosen. Selection depends only on the window's contents, so
    identical windows have identical anchors regardless of position.
    """
    n_windows = max(len(words) - window + 1, 0)
    hashes = np.empty(n_windows, np.uint64)
    is_new_anchor = np.empty(n_windows, bool)
    for start in range(0, n_windows, WINDOWS_PER_PARSE):
        stop = start + WINDOWS_PER_PARSE
        hashes[start:stop], is_new_anchor[start:stop] = _compute_anchors(
            words[start : stop + window - 1], window
        )
    return hashes, is_new_anchor


def hash_passages(
    words: np.ndarray, start: np.ndarray, end: np.ndarray, family: int
) -> np.ndarray:
    """Return a 64-bit polynomial hash of each ``words[start:end]``, using ``family`` 0, 1 or 2."""
    base = HASH_MULTIPLIERS[family]
    powers = np.cumprod(np.full(len(words), base, np.uint64))
    inverse_powers = np.cumprod(np.full(len(words), pow(base, -1, 1 << 64), np.uint64))
    prefix_sums = np.concatenate(
        [np.zeros(1, np.uint64), np.cumsum(_mix_hash(words + base) * powers)]
    )
    return (prefix_sums[end] - prefix_sums[start]) * inverse_powers[start]


def iter_new_symbols(words: np.ndarray, rounds: int) -> Iterator[Symbols]:
    """Yield the new run symbols, then the new pair symbols, for each round."""
    positions = np.arange(len(words), dtype=np.int32)
    symbols = Symbols(words, positions, positions + 1, positions, positions + 1)
    for round_number in range(rounds):
        symbols, runs = _compress_runs(symbols, words)
        yield symbols.at(runs)
        symbols, pairs = _compress_pairs(symbols, round_number)
        yield symbols.at(pairs)


def _compress_runs(symbols: Symbols, words: np.ndarray) -> tuple[Symbols, np.ndarray]:
    hashes, start, end, low, high = symbols
    # One word usually proves that a neighbour differs. Otherwise, include its full context span.
    matches_prev = words.take(start - 1, mode="clip") == words.take(end - 1)
    matches_next = words.take(end, mode="clip") == words.take(start)
    prev_low, next_high = _reach_of_neighbours(symbols)
    low = np.where(matches_prev, prev_low, np.minimum(low, start - 1))
    high = np.where(matches_next, next_high, np.maximum(high, end + 1))

    head = np.flatnonzero(run_start_mask(hashes))
    tail = np.append(head[1:], len(hashes)) - 1
    runs = np.flatnonzero(tail > head)
    hashes = hashes[head]
    hashes[runs] = _mix_hash(
        hashes[runs] * HASH_MULTIPLIERS[1] + (tail[runs] - head[runs]).astype(np.uint64)
    )
    return Symbols(hashes, start[head], end[tail], low[head], high[tail]), runs


def _compress_pairs(symbols: Symbols, round_number: int) -> tuple[Symbols, np.ndarray]:
    hashes, start, end, low, high = symbols
    is_left = (hashes & (1 << round_number)) != 0
    # Pairing depends on the next symbol for a left symbol, and on the previous one for a right.
    prev_low, next_high = _reach_of_neighbours(symbols)
    low = np.where(is_left, low, prev_low)
    high = np.where(is_left, next_high, high)

    head = np.flatnonzero(np.append(True, is_left[1:] | ~is_left[:-1]))
    tail = np.append(head[1:], len(hashes)) - 1
    pairs = np.flatnonzero(tail > head)
    merged = hashes[head]
    merged[pairs] = _mix_hash(merged[pairs] * HASH_MULTIPLIERS[0] + hashes[tail[pairs]])
    return Symbols(merged, start[head], end[tail], low[head], high[tail]), pairs


def _reach_of_neighbours(symbols: Symbols) -> tuple[np.ndarray, np.ndarray]:
    prev_low = np.concatenate([symbols.start[:1] - 1, symbols.low[:-1]])
    return prev_low, np.concatenate([symbols.high[1:], symbols.end[-1:] + 1])


def _compute_anchors(words: np.ndarray, window: int) -> tuple[np.ndarray, np.ndarray]:
    n_windows = len(words) - window + 1
    target_length = max(window // 4, 2)
    # Each round pairs half the symbols, so the mean length reaches the target after this many.
    rounds = math.ceil(math.log(target_length, 4 / 3))
    symbols = Symbols(*map(np.concatenate, zip(*iter_new_symbols(words, rounds))))
    first = np.maximum(symbols.high - window, 0)
    last = np.minimum(symbols.low, n_windows - 1)
    interior = np.flatnonzero(first <= last)
    hashes = symbols.name[interior]
    lengths = np.minimum(symbols.end - symbols.start, target_length)
    scores = ((lengths + 1) * window - (symbols.high - symbols.low))[interior].astype(
        np.uint64
    )
    indices = np.arange(n_windows + len(interior), dtype=np.uint64)
    hash_bits = hashes >> (64 - MERIT_SHIFT + NAME_SHIFT)
    ranks = scores << MERIT_SHIFT | hash_bits << NAME_SHIFT | indices[n_windows:]

    max_ranks = _max_covering_rank(
        first[interior], last[interior], ranks, indices[:n_windows], window
    )
    anchor_idx = (max_ranks & ((1 << NAME_SHIFT) - 1)).astype(np.int64)
    return np.concatenate([words[:n_windows], hashes])[anchor_idx], run_start_mask(
        anchor_idx
    )


def _max_covering_rank(
    first: np.ndarray,
    last: np.ndarray,
    ranks: np.ndarray,
    defaults: np.ndarray,
    max_length: int,
) -> np.ndarray:
    """Return the top rank of the ``[first, last]`` intervals at each position, or its default."""
    # Sparse table: row k holds intervals of length 2**k, and two entries cover any interval.
    table = np.zeros((max_length.bit_length(), len(defaults)), np.uint64)
    table[0] = defaults
    row = np.log2(last - first + 1).astype(np.int64)
    for start in (first, last + 1 - (1 << row)):
        np.maximum.at(table.reshape(-1), row * len(defaults) + start, ranks)
    for level in range(len(table) - 1, 0, -1):
        half = 1 << (level - 1)
        lower_row = table[level - 1]
        np.maximum(lower_row, table[level], out=lower_row)
        np.maximum(lower_row[half:], table[level][:-half], out=lower_row[half:])
    return table[0]


def _mix_hash(values: np.ndarray) -> np.ndarray:
    values = (values ^ values >> 30) * HASH_MULTIPLIERS[1]
    values = (values ^ values >> 27) * HASH_MULTIPLIERS[2]
    return values ^ values >> 31
