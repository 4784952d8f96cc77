"""Near-duplicate document detection using SimHash and pigeonring filtering (Qin and Xiao, 2018).

A fingerprint is treated as a ring of eight segments. If two differ in at most ``d`` bits, there is
a starting segment from which every chain of ``n`` segments differs in at most ``n * d / 8`` bits.
For each start, short chains form the bucket keys, longer chains prune candidate pairs within a
bucket, and the remaining pairs get a full Hamming distance check. At distance 3 a key covers half
of the fingerprint, so random collisions stay rare among billions of documents.

Only distinct fingerprints are compared, and each task emits a spanning forest instead of all
matching pairs. Skewed buckets are split into tiles, after refining their keys by half segments if
that is cheaper. At distance 3 a refined key leaves 12 bits unconstrained, so the work per
fingerprint is bounded regardless of how many near-duplicates it has.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from functools import partial
from itertools import combinations, count, islice, repeat

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from postpulse.llm.batches import (
    run_start_mask,
    make_text_udf,
    to_utf8_bytes,
    rebatch_by_group,
)
from postpulse.llm.documents import DOC_KEY, to_keyed_docs, restore_doc_columns
from postpulse.llm.grouping import (
    label_components,
    local_connected_components,
    replicate_to_tiles,
)
from postpulse.operators.joins import lookup_join
from postpulse.operators.partitions import repartition_small_input
from postpulse.sources.scratch import pin_as_table

SEGMENTS, SEGMENT_BITS = 8, 8
HALF_BITS = SEGMENT_BITS // 2
HASH_SEED = 42
HASHES_PER_COUNT = 65_535
# Maximum number of edges buffered per row before they are merged into the spanning forest.
MAX_BUFFERED_LINKS_PER_ROW = 32
BUCKET_KEY = ["start", "mask", "bits"]


def simhash(text: Column | str, shingle_words: int = 3) -> Column:
    """Compute the 64-bit SimHash of a text column as a long.

    Text is split on ASCII whitespace, with A-Z lowercased. A bit is set if it is set in the XXH64
    of more than half the shingles, including duplicates. Text shorter than ``shingle_words`` forms
    a single shingle, and null or blank text hashes to zero.
    """

    def compute_fingerprints(texts: pa.Array) -> pa.Array:
        values = [
            _fingerprint(text.lower().split(), shingle_words)
            for text in to_utf8_bytes(texts)
        ]
        return pa.array(values, pa.int64())

    return make_text_udf(compute_fingerprints, "long")(text)


def near_duplicate_classes(
    docs: DataFrame,
    shingle_words: int = 3,
    max_distance: int = 3,
    tile_rows: int = 1024,
) -> DataFrame:
    """Return ``doc_id``, ``fingerprint`` and ``component_id`` for each row of ``docs``.

    Documents are connected if their fingerprints differ in at most ``max_distance`` bits, and
    ``component_id`` is the smallest id in the connected component. Null and blank texts have
    fingerprint zero and are matched as usual. Duplicate rows are preserved. Null ids sort last, so
    ``component_id`` is null only if all ids in the component are. Empty input gives empty output.
    """
    components = _assign_components(docs, shingle_words, max_distance, tile_rows)
    return components.select(
        "doc_id",
        F.col("node").alias("fingerprint"),
        F.col("lowest.doc_id").alias("component_id"),
    )


def drop_near_duplicates(
    docs: DataFrame,
    shingle_words: int = 3,
    max_distance: int = 3,
    tile_rows: int = 1024,
) -> DataFrame:
    """Keep exactly one row per ``near_duplicate_classes`` component, choosing the smallest id."""
    components = _assign_components(docs, shingle_words, max_distance, tile_rows)
    canonical_keys = (
        components.filter("doc = lowest.doc AND variant = lowest.variant")
        .select(*DOC_KEY)
        .distinct()
    )
    return restore_doc_columns(
        to_keyed_docs(docs)
        .dropDuplicates(DOC_KEY)
        .join(canonical_keys, DOC_KEY, "semi"),
        docs,
    )


def hamming_links(nodes: DataFrame, max_distance: int, tile_rows: int) -> DataFrame:
    """Return ``source``/``target`` edges with the same connected components as all matching pairs.

    ``nodes`` holds distinct fingerprints in ``node``. Buckets larger than ``tile_rows`` are tiled.
    """
    if not 0 <= max_distance < SEGMENTS:
        raise ValueError(f"the distance must be from 0 to {SEGMENTS - 1} bits")
    chains_sql = ", ".join(
        f"named_struct('start', {start}, 'mask', {mask}L)"
        for start, mask in _key_masks(max_distance)
    )
    keys = nodes.selectExpr("node", f"inline(array({chains_sql}))")
    buckets = _refine_skewed_buckets(keys, max_distance, tile_rows)
    n_parts = F.col("parts")
    tiles = replicate_to_tiles(
        buckets, F.pmod(F.xxhash64("node"), n_parts), F.sequence(F.lit(0), n_parts - 1)
    )
    # Hash collisions are harmless: the colliding tiles are just processed together.
    tiles = tiles.select(F.xxhash64(*BUCKET_KEY, "tile").alias("tile"), "start", "node")
    sorted_tiles = tiles.repartition("tile").sortWithinPartitions("tile", "start")
    find_edges = partial(_spanning_links, max_distance=max_distance)
    return sorted_tiles.mapInArrow(find_edges, "source long, target long")


def _assign_components(
    docs: DataFrame, shingle_words: int, max_distance: int, tile_rows: int
) -> DataFrame:
    fingerprint = simhash("text", shingle_words).alias("node")
    doc_fingerprints = pin_as_table(
        to_keyed_docs(repartition_small_input(docs)).select(
            *DOC_KEY, "rest.doc_id", fingerprint
        )
    )
    nodes = pin_as_table(
        doc_fingerprints.groupBy("node").agg(
            F.min(F.struct(*DOC_KEY, "doc_id")).alias("first")
        )
    )
    components = label_components(nodes, hamming_links(nodes, max_distance, tile_rows))
    return lookup_join(doc_fingerprints, components, ["node"])


def _refine_skewed_buckets(
    keys: DataFrame, max_distance: int, tile_rows: int
) -> DataFrame:
    """Add ``parts`` to ``keys``, refining skewed buckets if that yields fewer rows than tiling."""
    refinements = [
        (*key, _finer_masks(*key, max_distance)) for key in _key_masks(max_distance)
    ]
    needs_refinement = F.col("parts") > max(len(masks) for _, _, masks in refinements)
    buckets, skewed_buckets = _with_part_counts(keys, tile_rows)
    if skewed_buckets.filter(needs_refinement).isEmpty():
        return buckets
    masks = keys.sparkSession.createDataFrame(
        refinements, "start int, mask long, finer array<long>"
    )
    refined_keys = buckets.filter(needs_refinement).join(
        F.broadcast(masks), ["start", "mask"]
    )
    refined_keys = refined_keys.select(
        "node", "start", F.explode("finer").alias("mask")
    ).distinct()
    return buckets.filter(~needs_refinement).unionByName(
        _with_part_counts(pin_as_table(refined_keys), tile_rows)[0]
    )


def _with_part_counts(keys: DataFrame, tile_rows: int) -> tuple[DataFrame, DataFrame]:
    """Return ``keys`` with each bucket's ``parts`` count, and the buckets with multiple parts."""
    keys = keys.withColumn("bits", F.expr("node & mask"))
    part_counts = keys.groupBy(*BUCKET_KEY).agg(
        F.ceil(F.count("*") / tile_rows).alias("parts")
    )
    skewed_buckets = pin_as_table(part_counts.filter("parts > 1"))
    return (
        lookup_join(keys, skewed_buckets, BUCKET_KEY).fillna({"parts": 1}),
        skewed_buckets,
    )


def _fingerprint(words: list[bytes], shingle_words: int) -> int:
    shifted = (
        islice(words, offset, None) for offset in range(min(shingle_words, len(words)))
    )
    shingles = map(b" ".join, zip(*shifted))
    hashes = np.fromiter(map(xxh64_intdigest, shingles, repeat(HASH_SEED)), np.uint64)
    bit_counts = np.zeros(64, np.int64)
    for start in range(0, len(hashes), HASHES_PER_COUNT):
        bits = np.unpackbits(hashes[start : start + HASHES_PER_COUNT].view(np.uint8))
        bit_counts += bits.reshape(-1, 64).sum(axis=0, dtype=np.uint16)
    return int(np.packbits(2 * bit_counts > len(hashes)).view(np.int64)[0])


def _chain_distance_limits(max_distance: int) -> list[int]:
    """Return the maximum Hamming distance allowed for chains of 1, 2, ... segments."""
    return [length * max_distance // SEGMENTS for length in range(1, SEGMENTS + 1)]


def _key_masks(max_distance: int) -> Iterator[tuple[int, int]]:
    """Yield ``(start, mask)`` pairs. Chains within the distance limits match on at least one mask.

    A chain's leading segments must match exactly. The following segments may differ by one bit in
    total, so each of those is omitted from the key in turn.
    """
    limits = _chain_distance_limits(max_distance)
    key_offsets = [offset for offset, limit in enumerate(limits) if limit <= 1]
    for start in range(SEGMENTS if max_distance else 1):
        for omitted in [offset for offset in key_offsets if limits[offset]] or [None]:
            mask = np.zeros(SEGMENTS, np.uint8)
            mask[
                [
                    (start + offset) % SEGMENTS
                    for offset in key_offsets
                    if offset != omitted
                ]
            ] = 0xFF
            yield start, int(mask.view("<i8")[0])


def _finer_masks(start: int, mask: int, max_distance: int) -> list[int]:
    """Return extensions of ``mask`` that omit only the half segments where a chain may differ."""
    limits = _chain_distance_limits(max_distance)
    half_mask = (1 << HALF_BITS) - 1
    shifts = range(start * SEGMENT_BITS, start * SEGMENT_BITS + 64, HALF_BITS)
    half_segments = [
        (limits[i // 2], half_mask << shift % 64) for i, shift in enumerate(shifts)
    ]
    wildcard_masks = [
        sum(bits for _, bits in omitted)
        for omitted in combinations(
            [half for half in half_segments if not half[1] & mask], max_distance
        )
        if all(distance <= limit for distance, (limit, _) in enumerate(omitted, 1))
    ]
    return (~np.array(wildcard_masks, np.uint64)).view(np.int64).tolist()


def _spanning_links(
    batches: Iterable[pa.RecordBatch], max_distance: int
) -> Iterator[pa.RecordBatch]:
    for batch in rebatch_by_group(batches, ["tile", "start"]):
        tile, start, node = (column.to_numpy() for column in batch.columns)
        bits = node.view(np.uint64)
        shift = start.astype(np.uint64) * SEGMENT_BITS
        rotated = bits >> shift | bits << (64 - shift) % 64
        pairs = _close_pairs(
            np.cumsum(run_start_mask(tile, start)), rotated, max_distance
        )
        nodes, node_idx = np.unique(node, return_inverse=True)
        root_idx = np.arange(len(nodes))
        while buffered_pairs := list(islice(pairs, MAX_BUFFERED_LINKS_PER_ROW)):
            root_idx = local_connected_components(
                len(nodes), *root_idx[node_idx[np.hstack(buffered_pairs)]]
            )[root_idx]
        roots = nodes[root_idx]
        yield pa.record_batch({"source": nodes, "target": roots}).filter(nodes != roots)


def _close_pairs(
    group_ids: np.ndarray, rings: np.ndarray, max_distance: int
) -> Iterator[np.ndarray]:
    """Yield same-group index pairs that meet every chain's distance limit, by row offset."""
    limits = _chain_distance_limits(max_distance)
    # Check only the longest chain for each limit, since it implies the shorter ones.
    max_length_by_limit = {limit: length for length, limit in enumerate(limits, 1)}
    group_ids = np.append(group_ids, -1)
    rows = np.arange(len(rings))
    for offset in count(1):
        rows = rows[group_ids[rows] == group_ids[rows + offset]]
        if not len(rows):
            return
        candidates = rows
        diff_bits = rings[rows] ^ rings[rows + offset]
        for limit, length in max_length_by_limit.items():
            within_limit = (
                np.bitwise_count(diff_bits << (64 - length * SEGMENT_BITS)) <= limit
            )
            candidates = candidates[within_limit]
            diff_bits = diff_bits[within_limit]
        yield np.stack([candidates, candidates + offset])
