"""Test bin-packing bounds against the exact optimum, and packed sequences against source documents."""

import random
from collections import Counter, defaultdict
from itertools import accumulate

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from postpulse.llm.packing import (
    assemble_sequences,
    best_fit_decreasing,
    split_into_pieces,
    lower_bound,
    pack_pieces,
)
from tests.llm.corpora import (
    assert_conflicting_columns_preserved,
    with_conflicting_columns,
)
from tests.support import make_df


def min_sequence_count(lengths, capacity):
    packings = {()}
    for length in lengths:
        packings = {
            tuple(sorted((*loads[:idx], *loads[idx + 1 :], load + length)))
            for loads in packings
            for idx, load in enumerate((*loads, 0))
            if load + length <= capacity
        }
    return min(map(len, packings))


def validate_sequences(packed_rows, capacity):
    sequences = defaultdict(list)
    for row in sorted(packed_rows, key=lambda row: (row.offset, row.length or 0)):
        sequences[row.sequence_id].append(row)
    for pieces in sequences.values():
        *offsets, total = accumulate((row.length or 0 for row in pieces), initial=0)
        assert [row.offset for row in pieces] == offsets and total <= capacity
    return sequences


@settings(max_examples=300, deadline=None)
@given(st.lists(st.integers(1, 30), max_size=8), st.integers(30, 33))
def test_optimum_is_between_lower_bound_and_best_fit(lengths, capacity):
    lengths_desc = np.array(sorted(lengths, reverse=True), np.int64)
    bin_ids = best_fit_decreasing(lengths_desc, capacity)
    assert np.bincount(bin_ids, lengths_desc).max(initial=0) <= capacity
    optimum = min_sequence_count(lengths, capacity)
    assert lower_bound(lengths_desc, capacity) <= optimum <= len(set(bin_ids))


def test_lower_bound_is_tighter_than_total_length_bound():
    assert lower_bound(np.array([34] * 10), 100) == 5
    assert lower_bound(np.array([80] * 6 + [25] * 4), 100) == 7


def test_best_fit_minimizes_remaining_capacity():
    assert best_fit_decreasing(np.array([7, 4, 4, 2]), 10).tolist() == [0, 1, 1, 1]


def test_documents_round_trip_through_packed_sequences(spark):
    sizes = {1: 1, 2: 15, 3: 16, 4: 17, 5: 32, 6: 5_000, 7: 0, None: 3}
    rows = [
        (doc_id, np.arange(size, dtype="<u4").tobytes())
        for doc_id, size in sizes.items()
    ]
    docs = make_df(spark, "doc_id long, token_ids binary", [*rows, (8, None)])
    packed_df = pack_pieces(split_into_pieces(docs, 16), 16, partition_rows=100)
    tokens_by_sequence = {
        row.sequence_id: row.token_ids
        for row in assemble_sequences(packed_df).collect()
    }
    pieces = packed_df.orderBy("piece").collect()
    reconstructed = defaultdict(bytes)
    for row in pieces:
        assert row.start == 16 * row.piece == len(reconstructed[row.doc_id]) // 4
        reconstructed[row.doc_id] += tokens_by_sequence[row.sequence_id][
            4 * row.offset :
        ][: 4 * row.length]
    assert reconstructed == {
        doc_id: token_ids for doc_id, token_ids in rows if token_ids
    }
    assert validate_sequences(pieces, 16).keys() == tokens_by_sequence.keys()


def test_exchanges_reduce_sequence_count_and_preserve_rows(spark):
    rng = random.Random(2)
    lengths = [*(rng.randint(150, 700) for _ in range(1_200)), None, 0, 1_000, 1_000]
    pieces = with_conflicting_columns(make_df(spark, "length int", zip(lengths)))
    pieces = pieces.withColumn("offset", F.lit("replaced"))
    sequence_counts = []
    for exchanges in (0, 3):
        packed_rows = pack_pieces(
            pieces, 1_000, partition_rows=60, max_exchanges=exchanges
        ).collect()
        assert Counter(row.length for row in packed_rows) == Counter(lengths)
        assert_conflicting_columns_preserved(packed_rows)
        sequence_counts.append(len(validate_sequences(packed_rows, 1_000)))
    assert sequence_counts[1] < sequence_counts[0]


def test_packing_is_certified_only_when_it_meets_lower_bound(spark):
    def get_certified_flags(lengths):
        packed_df = pack_pieces(make_df(spark, "length int", zip(lengths)), 10)
        return {row.certified for row in packed_df.collect()}

    assert get_certified_flags([6, 4, 7, 3, 6]) == {True}
    assert get_certified_flags([4, 4, 3, 3, 3, 3]) == {False}
    assert get_certified_flags([]) == set()
    with pytest.raises(Exception, match="cut longer documents first"):
        get_certified_flags([11])
