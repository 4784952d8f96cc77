"""Test SimHash near-duplicate classes against a brute-force pairwise comparison."""

import random
from collections import Counter
from itertools import combinations

import numpy as np
import pytest
from xxhash import xxh64_intdigest

from postpulse.llm.grouping import local_connected_components
from postpulse.llm.simhash_dedup import (
    _finer_masks,
    _key_masks,
    drop_near_duplicates,
    hamming_links,
    near_duplicate_classes,
)
from tests.llm.corpora import (
    assert_conflicting_columns_preserved,
    documents,
    random_text,
    with_conflicting_columns,
    with_edge_case_rows,
)
from tests.support import make_df

BASE = random_text(1, 700)
NEAR_COPIES = [f"{BASE} {random_text(n, n)}" for n in range(40)]
ROWS = with_edge_case_rows(
    [random_text(2, 50), BASE, BASE.upper(), random_text(3, 70_000), *NEAR_COPIES]
)


def fingerprint(text):
    words = (text or "").encode().lower().split()
    starts = range(max(len(words) - 2, 1) if words else 0)
    hashes = [
        xxh64_intdigest(b" ".join(words[start : start + 3]), 42) for start in starts
    ]
    return sum(
        1 << bit
        for bit in range(64)
        if 2 * sum(h >> bit & 1 for h in hashes) > len(hashes)
    )


def classes(nodes, links):
    components = {node: {node} for node in nodes}
    for a, b in links:
        if components[a] is not components[b]:
            merged = components[a] | components[b]
            components.update(dict.fromkeys(merged, merged))
    return components


def close_pairs(nodes, max_distance):
    return [
        (a, b)
        for a, b in combinations(nodes, 2)
        if ((a ^ b) % 2**64).bit_count() <= max_distance
    ]


@pytest.fixture(scope="module")
def expected():
    fingerprints = [(doc_id, fingerprint(text)) for doc_id, text in ROWS]
    nodes = {value for _, value in fingerprints}
    components = classes(nodes, close_pairs(nodes, 3))

    def get_min_doc_id(value):
        return min(
            (i for i, v in fingerprints if v in components[value] and i is not None),
            default=None,
        )

    return [(doc_id, value, get_min_doc_id(value)) for doc_id, value in fingerprints]


def test_fingerprints_and_classes_match_brute_force_with_edge_case_rows(
    spark, expected
):
    result = near_duplicate_classes(
        with_conflicting_columns(documents(spark, ROWS))
    ).collect()
    assert Counter(
        (doc_id, value % 2**64, class_id) for doc_id, value, class_id in result
    ) == Counter(expected)
    assert len({value for _, value, class_id in expected if class_id == 1}) > 3


def test_drop_near_duplicates_keeps_one_row_per_class(spark, expected):
    deduped_rows = drop_near_duplicates(
        with_conflicting_columns(documents(spark, ROWS))
    ).collect()
    representatives = {
        (doc_id, value) for doc_id, value, class_id in expected if doc_id == class_id
    }
    assert Counter(
        (row.doc_id, fingerprint(row.text)) for row in deduped_rows
    ) == Counter(representatives)
    assert_conflicting_columns_preserved(deduped_rows)


@pytest.mark.parametrize("distance", [1, 3, 6])
def test_components_match_brute_force_with_tiled_buckets(spark, distance):
    rng = random.Random(distance)

    def flip_bits(value, n_bits, width=63):
        return value ^ sum(1 << bit for bit in rng.sample(range(width), n_bits))

    centres = [rng.getrandbits(64) - 2**63 for _ in range(300)]
    nodes = {
        *centres,
        *(flip_bits(value, distance + n % 2) for n, value in enumerate(centres)),
    }
    nodes |= {flip_bits(centres[0], rng.randint(1, 9), width=22) for _ in range(150)}
    links = hamming_links(
        make_df(spark, "node long", zip(nodes)), distance, tile_rows=20
    ).collect()
    assert classes(nodes, links) == classes(nodes, close_pairs(nodes, distance))


@pytest.mark.parametrize("distance", [2, 3])
def test_splitting_oversized_bucket_preserves_components(
    spark, as_on_large_data, distance
):
    rng = random.Random(distance)
    centres = [rng.getrandbits(32) - 2**63 for _ in range(400)]
    flips = (rng.sample(range(32), distance + n % 2) for n in range(400))
    nodes = {
        *centres,
        *(value ^ sum(1 << bit for bit in next(flips)) for value in centres),
    }
    nodes |= {centres[0] ^ rng.getrandbits(16) for _ in range(100)}
    links = hamming_links(
        make_df(spark, "node long", zip(nodes)), distance, tile_rows=8
    ).collect()
    assert classes(nodes, links) == classes(nodes, close_pairs(nodes, distance))


def test_finer_masks_ignore_twelve_bits_and_cover_all_three_bit_flips():
    masks = [~mask % 2**64 for key in _key_masks(3) for mask in _finer_masks(*key, 3)]
    assert {mask.bit_count() for mask in masks} == {12}
    ignored_bits = ([bit for bit in range(64) if mask >> bit & 1] for mask in masks)
    covered = {flips for bits in ignored_bits for flips in combinations(bits, 3)}
    assert covered == set(combinations(range(64), 3))


def test_long_chain_forms_one_connected_component():
    order = np.random.default_rng(0).permutation(500)
    assert local_connected_components(501, order[:-1], order[1:]).tolist() == [
        0
    ] * 500 + [500]


def test_empty_input_returns_no_rows(spark):
    assert drop_near_duplicates(documents(spark, [])).collect() == []
