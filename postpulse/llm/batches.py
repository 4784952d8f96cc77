"""Helpers for the NumPy and Arrow code that runs inside Spark tasks."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator, Sequence
from typing import TypeVar

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F

# Kernels need tens of bytes of memory per byte of text, so batches are processed in slices.
SLICE_BYTES = 1 << 20

Built = TypeVar("Built")


def cache_per_worker(
    spark: SparkSession, factory: Callable[..., Built], *args: object
) -> Callable[[], Built]:
    """Return a getter that lazily computes and caches ``factory(*args)`` in each Python worker.

    The arguments are broadcast, so they must be bounded in size and consist of built-in types,
    NumPy arrays and Arrow arrays.
    """
    broadcast = spark.sparkContext.broadcast({"arguments": args})

    def get_or_create() -> Built:
        cache = broadcast.value
        if "built" not in cache:
            cache["built"] = factory(*cache["arguments"])
        return cache["built"]

    return get_or_create


def text_slices(texts: pa.Array, max_bytes: int = SLICE_BYTES) -> Iterator[slice]:
    """Yield consecutive row slices of at most ``max_bytes`` of text, or a single oversized row."""
    end_offsets = np.cumsum(
        pc.binary_length(texts).fill_null(0).to_numpy(), dtype=np.int64
    )
    start = 0
    while start < len(end_offsets):
        offset = end_offsets[start - 1] if start else 0
        stop = max(
            start + 1,
            int(np.searchsorted(end_offsets, offset + max_bytes, side="right")),
        )
        yield slice(start, stop)
        start = stop
    # Workers are reused across tasks, and their allocators would otherwise retain peak memory.
    for pool in (pa.default_memory_pool(), pa.system_memory_pool()):
        pool.release_unused()


def slice_batches(
    batches: Iterable[pa.RecordBatch], max_bytes: int = SLICE_BYTES
) -> Iterator[pa.RecordBatch]:
    """Split each batch by applying ``text_slices`` to its ``text`` column."""
    for batch in batches:
        for row_slice in text_slices(batch["text"], max_bytes):
            yield batch[row_slice]


def make_text_udf(
    kernel: Callable[..., pa.Array], return_type: str, max_bytes: int = SLICE_BYTES
) -> Callable[..., Column]:
    """Build an Arrow UDF that applies ``kernel`` to slices of a text column and any others."""

    def apply(batches: Iterator[tuple[pa.Array, ...]]) -> Iterator[pa.Array]:
        for batch in batches:
            columns = batch if isinstance(batch, tuple) else (batch,)
            for row_slice in text_slices(columns[0], max_bytes):
                yield kernel(*(column[row_slice] for column in columns))

    return F.arrow_udf(apply, return_type)


def to_utf8_bytes(texts: pa.Array) -> list[bytes]:
    """Return the UTF-8 bytes of each string, treating nulls as empty."""
    return texts.cast(pa.large_binary()).fill_null(b"").to_pylist()


def make_struct_array(**fields: pa.Array | np.ndarray) -> pa.StructArray:
    """Combine equal-length arrays into a struct array."""
    return pa.record_batch(fields).to_struct_array()


def run_start_mask(*columns: np.ndarray) -> np.ndarray:
    """Flag the first row and every row that differs from the previous row in any column."""
    is_run_start = np.zeros(len(columns[0]), bool)
    is_run_start[:1] = True
    for column in columns:
        is_run_start[1:] |= column[1:] != column[:-1]
    return is_run_start


def concat_ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Concatenate ``range(start, start + length)`` for each start and length pair."""
    offsets = np.cumsum(lengths) - lengths
    return np.repeat(starts - offsets, lengths) + np.arange(lengths.sum())


def lookup_sorted(
    sorted_values: np.ndarray, keys: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Binary-search non-empty ``sorted_values`` for ``keys``; return indices and a match mask."""
    indices = np.minimum(np.searchsorted(sorted_values, keys), len(sorted_values) - 1)
    return indices, sorted_values[indices] == keys


def rebatch_by_group(
    batches: Iterable[pa.RecordBatch], key_cols: Sequence[str]
) -> Iterator[pa.RecordBatch]:
    """Rebatch input sorted by ``key_cols`` so no group spans batches. Groups must be small."""
    buffer = None
    for batch in batches:
        buffer = batch if buffer is None else pa.concat_batches([buffer, batch])
        group_starts = np.flatnonzero(
            run_start_mask(*(buffer[name].to_numpy() for name in key_cols))
        )
        if len(group_starts) > 1:
            yield buffer[: group_starts[-1]]
            buffer = buffer[group_starts[-1] :]
    if buffer is not None and len(buffer):
        yield buffer
