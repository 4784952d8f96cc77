"""Best-fit packing of documents into training sequences, with per-partition optimality checks.

Only documents longer than a sequence are split. The piece lengths are hashed into partitions of
bounded size, and each partition is packed with best-fit decreasing. A lower bound from dual feasible
functions (Fekete and Schepers, 2001) then either certifies the partition's sequence count as optimal
or shows an optimality gap. Partitions with a gap release all their underfilled sequences for
repacking, while certified ones release only their emptiest. These are repartitioned and repacked,
and a new packing is accepted only if it uses fewer sequences.
"""

from __future__ import annotations

import math
from bisect import bisect_left, insort
from collections import defaultdict
from functools import reduce

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from postpulse.llm.documents import pack_columns
from postpulse.llm.tokenizing import ID_TYPE
from postpulse.sources.scratch import pin_as_table

PLACEMENT_SCHEMA = "row long, length long, sequence_id long, offset long, certified boolean, offered boolean"
RESULT_COLUMNS = ("sequence_id", "offset", "certified")
ROUNDING_STEPS = 20


def split_into_pieces(docs: DataFrame, capacity: int) -> DataFrame:
    """Split each document's ``token_ids`` into ``capacity``-token pieces; the last may be shorter.

    Returns ``doc_id``, a zero-based ``piece``, ``start``, ``length`` and the piece's ``token_ids``.
    Documents without tokens produce no rows.
    """
    piece_bytes = capacity * ID_TYPE.itemsize
    byte_starts = f"sequence(1, greatest(octet_length(token_ids), 1), {piece_bytes})"
    slices = F.expr(
        f"transform({byte_starts}, first -> substring(token_ids, first, {piece_bytes}))"
    )
    pieces = docs.select(
        "doc_id", F.posexplode_outer(slices).alias("piece", "token_ids")
    )
    return pieces.select(
        "doc_id",
        "piece",
        (F.col("piece").cast("long") * capacity).alias("start"),
        F.expr(f"octet_length(token_ids) div {ID_TYPE.itemsize}").alias("length"),
        "token_ids",
    ).where("length > 0")


def pack_pieces(
    pieces: DataFrame,
    capacity: int,
    partition_rows: int = 10_000,
    max_exchanges: int = 3,
) -> DataFrame:
    """Bin-pack rows by ``length`` into sequences of ``capacity``, aiming for the fewest sequences.

    Adds ``sequence_id``, ``offset`` within the sequence (contiguous from 0) and ``certified``
    (whether the partition that last packed the sequence met its lower bound). Duplicate rows are
    placed separately, null lengths count as 0, and a length over ``capacity`` fails the job. Empty
    input produces an empty result. Packing uses only the lengths; the other columns are shuffled
    once, in the final join.
    """
    length = F.coalesce(F.col("length").cast("long"), F.lit(0)).alias("length")
    row_id = F.monotonically_increasing_id().alias("row")
    keyed_pieces = pin_as_table(
        pieces.select(row_id, length, pack_columns(pieces).alias("piece"))
    )
    placements = _compute_placements(
        keyed_pieces.select("row", "length"), capacity, partition_rows, max_exchanges
    )
    original_cols = [
        F.col("piece")[name].alias(name)
        for name in pieces.drop(*RESULT_COLUMNS).columns
    ]
    return keyed_pieces.join(placements, "row").select(*original_cols, *RESULT_COLUMNS)


def assemble_sequences(packed_pieces: DataFrame) -> DataFrame:
    """Concatenate each sequence's ``token_ids`` and list its pieces' ``doc_ids`` and ``offsets``."""
    pieces = F.array_sort(F.collect_list(F.struct("offset", "doc_id", "token_ids")))
    return (
        packed_pieces.groupBy("sequence_id")
        .agg(pieces.alias("pieces"))
        .selectExpr(
            "sequence_id",
            "aggregate(pieces.token_ids, X'', (ids, more) -> concat(ids, more)) AS token_ids",
            "pieces.doc_id AS doc_ids",
            "pieces.offset AS offsets",
        )
    )


def best_fit_decreasing(lengths: np.ndarray, capacity: int) -> np.ndarray:
    """Assign ``lengths``, sorted descending, to bins identified by their first item's index."""
    free_sizes: list[int] = []
    bins_by_free_size: dict[int, list[int]] = defaultdict(list)
    bin_ids = []
    for index, length in enumerate(lengths.tolist()):
        best_fit = bisect_left(free_sizes, length)
        if best_fit == len(free_sizes):
            free_size, bin_id = capacity, index
        else:
            free_size = free_sizes[best_fit]
            bin_id = bins_by_free_size[free_size].pop()
            if not bins_by_free_size[free_size]:
                del free_sizes[best_fit]
        if not bins_by_free_size[free_size - length]:
            insort(free_sizes, free_size - length)
        bins_by_free_size[free_size - length].append(bin_id)
        bin_ids.append(bin_id)
    return np.array(bin_ids, np.int64)


def lower_bound(lengths: np.ndarray, capacity: int) -> int:
    """Return a lower bound on the number of sequences needed to pack ``lengths``.

    A dual feasible function transforms sizes so that any feasible packing stays feasible, so the
    transformed total is also a bound. This takes the best bound from two families combined. The
    first ignores sizes below a threshold and counts those above ``capacity - threshold`` as full.
    The second rounds down to multiples of ``1 / (k + 1)`` and counts them as multiples of ``1 / k``.
    """
    counts = np.bincount(lengths, minlength=capacity + 1)
    sizes = np.arange(capacity + 1)
    thresholds = np.arange(capacity // 2 + 1)
    num_large = len(lengths) - np.cumsum(counts)[capacity - thresholds]
    dual_functions = [(sizes, capacity)]
    for k in range(1, ROUNDING_STEPS + 1):
        multiples, remainder = np.divmod((k + 1) * sizes, capacity)
        dual_functions.append(
            (np.where(remainder, multiples * capacity, k * sizes), k * capacity)
        )

    best_bound = min(len(lengths), 1)
    for scaled_sizes, scaled_capacity in dual_functions:
        prefix_sums = np.append(0, np.cumsum(counts * scaled_sizes))
        medium_total = prefix_sums[capacity - thresholds + 1] - prefix_sums[thresholds]
        best_bound = max(
            best_bound,
            int(
                (
                    num_large + (medium_total + scaled_capacity - 1) // scaled_capacity
                ).max()
            ),
        )
    return best_bound


def _compute_placements(
    piece_lengths: DataFrame, capacity: int, partition_rows: int, max_exchanges: int
) -> DataFrame:
    def pack(partition):
        return _pack_partition(partition, capacity)

    pending = piece_lengths.withColumns(
        {"sequence_id": F.col("row"), "offset": F.lit(0)}
    )
    finalised: list[DataFrame] = []
    num_pieces = num_sequences = piece_lengths.count()
    for iteration in range(max_exchanges + 1):
        num_partitions = max(math.ceil(num_pieces / partition_rows), 1)
        partition_id = F.pmod(
            F.xxhash64("sequence_id", F.lit(iteration)), F.lit(num_partitions)
        )
        partitioned = pending.select(
            "row", "length", "sequence_id", partition_id.alias("partition")
        )
        placements = pin_as_table(
            partitioned.groupBy("partition").applyInPandas(pack, PLACEMENT_SCHEMA)
        )
        finalised.append(placements.where("NOT offered"))
        pending = placements.where("offered")
        if num_partitions == 1:
            break
        sequences_before = num_sequences
        sequences_after, num_sequences, num_pieces = placements.selectExpr(
            "count_if(row = sequence_id)",
            "count_if(offered AND row = sequence_id)",
            "count_if(offered)",
        ).first()
        if iteration and sequences_after == sequences_before:
            break
    return reduce(DataFrame.union, finalised, pending).select("row", *RESULT_COLUMNS)


def _pack_partition(pieces: pd.DataFrame, capacity: int) -> pd.DataFrame:
    pieces = pieces.sort_values(
        ["length", "row"], ascending=[False, True], ignore_index=True
    )
    lengths = pieces["length"].to_numpy()
    if lengths[0] > capacity or lengths[-1] < 0:
        raise ValueError(
            f"lengths must be from 0 to {capacity}; cut longer documents first"
        )
    new_sequence_ids = pieces["row"].to_numpy()[best_fit_decreasing(lengths, capacity)]
    if len(np.unique(new_sequence_ids)) < pieces["sequence_id"].nunique():
        pieces["sequence_id"] = new_sequence_ids

    by_sequence = pieces.groupby("sequence_id")["length"]
    sequence_lengths = by_sequence.transform("sum")
    certified = by_sequence.ngroups == lower_bound(lengths, capacity)
    needs_repack = sequence_lengths < capacity
    if certified:
        needs_repack &= (
            pieces["sequence_id"] == pieces["sequence_id"][sequence_lengths.idxmin()]
        )
    return pieces.drop(columns="partition").assign(
        offset=by_sequence.cumsum() - lengths, certified=certified, offered=needs_repack
    )
