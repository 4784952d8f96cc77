"""Substring deduplication: remove passages seen earlier in the corpus, using recompression anchors.

Every sliding window of words has an anchor, a high-level inner symbol (see ``recompression``).
Consecutive windows usually share an anchor and are grouped into a *stretch*, so only about one row
per six words is shuffled.

1. Group stretches by anchor. A stretch with a unique anchor contains no duplicates, and one whose
   full text occurred earlier is entirely a duplicate. The rest are anchor collisions.
2. Explode only the colliding stretches and compare their windows individually.

Passages are compared by 128 bits of hash. Each input slice is deduplicated locally first and sends
one row per hash to the global comparison, so even a very common passage does not create a hot key.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from xxhash import xxh3_64_intdigest

from postpulse.llm.batches import (
    concat_ranges,
    run_start_mask,
    slice_batches,
    make_struct_array,
    make_text_udf,
    to_utf8_bytes,
)
from postpulse.llm.documents import DOC_KEY, to_keyed_docs, restore_doc_columns
from postpulse.llm.recompression import MAX_WINDOW, hash_passages, window_anchors
from postpulse.operators.partitions import repartition_small_input
from postpulse.sources.scratch import pin_as_table

STRETCH_SCHEMA = (
    "symbol long, wording long, doc long, variant long, start int, windows int,"
    " settled boolean, shared boolean, repeated boolean"
)
REMOVAL_SCHEMA = "text string, n_words long, n_removed long, spans array<struct<start: long, end: long>>"
SPANS_TYPE = pa.list_(pa.struct([("start", pa.int64()), ("end", pa.int64())]))


def remove_repeats(docs: DataFrame, window: int = 20) -> DataFrame:
    """Remove every word covered by a sequence of ``window`` words that also occurs earlier.

    Words are split on ASCII whitespace and compared without normalisation. An occurrence is earlier
    if it starts in a document with a smaller id, or at a lower position in the same document.
    Matches are always evaluated against the original input.

    Returns every row with the deduplicated ``text``, the original word count ``n_words``,
    ``n_removed``, and ``removed_spans``, the ``[start, end)`` word ranges that were removed. The
    remaining words keep their whitespace. Null, empty and short texts are unchanged. Null ids sort
    last. Rows with the same id and text count as one document and get the same result; different
    texts with the same id are ordered by digest. Empty input gives empty output.
    """
    return restore_doc_columns(
        _remove_duplicate_spans(docs, window),
        docs,
        n_words=F.col("cut.n_words"),
        n_removed=F.col("cut.n_removed"),
        removed_spans=F.col("cut.spans"),
    )


def deduplicate_substrings(
    docs: DataFrame, window: int = 20, length_column: str | None = None
) -> DataFrame:
    """Deduplicate texts as in ``remove_repeats`` and drop documents that lose all their words.

    If ``length_column`` exists, it is updated to the new character count of each modified text.
    """
    deduped_df = _remove_duplicate_spans(docs, window).filter(
        "cut.n_removed = 0 OR cut.n_removed < cut.n_words"
    )
    if length_column in docs.columns:
        length = F.length("cut.text").cast(docs.schema[length_column].dataType)
        updated_length = F.coalesce(length, F.col("rest")[length_column])
        deduped_df = deduped_df.withColumn(
            "rest", F.col("rest").withField(length_column, updated_length)
        )
    return restore_doc_columns(deduped_df, docs)


def _remove_duplicate_spans(docs: DataFrame, window: int) -> DataFrame:
    """Return the keyed documents with deduplicated ``text`` and removal details in ``cut``."""
    if not 1 <= window <= MAX_WINDOW:
        raise ValueError(f"a window must have from 1 to {MAX_WINDOW} words")
    keyed_df = to_keyed_docs(docs)
    texts = to_keyed_docs(repartition_small_input(docs)).drop("rest")
    anchored_df = texts.mapInArrow(
        partial(_anchored_stretches, window=window), STRETCH_SCHEMA
    )
    flagged_df = pin_as_table(_find_duplicates_and_collisions(anchored_df))

    # Both joins use the same columns of `keyed_df`, so Spark shuffles the texts only once.
    collisions_df = keyed_df.join(
        _group_by_document(flagged_df.filter("NOT repeated")), DOC_KEY
    )
    windows_df = _find_duplicates_and_collisions(
        collisions_df.mapInArrow(
            partial(_explode_windows, window=window), STRETCH_SCHEMA
        )
    )
    annotated_df = keyed_df.join(
        _group_by_document(flagged_df.union(windows_df).filter("repeated")),
        DOC_KEY,
        "left",
    )

    # Marked nondeterministic so that a filter on the counts cannot make Spark run the UDF twice.
    removal_udf = make_text_udf(
        partial(_remove_stretches, window=window), REMOVAL_SCHEMA
    ).asNondeterministic()
    result_df = annotated_df.withColumn("cut", removal_udf("text", "stretches"))
    return result_df.withColumn("text", F.coalesce("cut.text", "text"))


def _find_duplicates_and_collisions(stretches: DataFrame) -> DataFrame:
    """Return stretches that are duplicates (``repeated``) or share a symbol with different text."""
    # Rows already resolved within their slice only pass through, so salt each into its own group.
    salted_df = stretches.withColumn(
        "salt", F.when(F.col("settled"), F.xxhash64(*DOC_KEY, "start"))
    )
    by_symbol = Window.partitionBy("symbol", "salt")
    by_content = Window.partitionBy("symbol", "salt", "wording").orderBy(
        *DOC_KEY, "start"
    )
    has_collision = F.min("wording").over(by_symbol) != F.max("wording").over(by_symbol)
    return (
        salted_df.repartition("symbol", "salt")
        .sortWithinPartitions("symbol", "salt", "wording", *DOC_KEY, "start")
        .withColumn("shared", F.max("shared").over(by_symbol) | has_collision)
        .withColumn(
            "repeated", F.col("repeated") | (F.dense_rank().over(by_content) > 1)
        )
        .filter("shared OR repeated")
        .select(*DOC_KEY, "start", "windows", "repeated")
    )


def _group_by_document(stretches: DataFrame) -> DataFrame:
    stretch_set = F.collect_set(F.struct("start", "windows")).alias("stretches")
    return stretches.groupBy(*DOC_KEY).agg(stretch_set)


def _anchored_stretches(
    batches: Iterable[pa.RecordBatch], window: int
) -> Iterator[pa.RecordBatch]:
    for batch in slice_batches(batches):
        word_hashes, offsets = _hash_words(batch["text"])
        anchors, anchor_changed = window_anchors(word_hashes, window)
        windows_per_text = np.maximum(np.diff(offsets) - window + 1, 0)
        anchor_changed[offsets[:-1][windows_per_text > 0]] = True
        window_starts = concat_ranges(offsets[:-1], windows_per_text)
        run_starts = np.flatnonzero(anchor_changed[window_starts])
        starts = window_starts[run_starts]
        window_counts = np.diff(run_starts, append=len(window_starts))
        content_hashes = hash_passages(
            word_hashes, starts, starts + window_counts + window - 1, family=0
        )
        yield _deduplicate_within_slice(
            batch, offsets, anchors[starts], content_hashes, starts, window_counts
        )


def _explode_windows(
    batches: Iterable[pa.RecordBatch], window: int
) -> Iterator[pa.RecordBatch]:
    for batch in slice_batches(batches):
        word_hashes, offsets = _hash_words(batch["text"])
        row_indices, stretch_starts, window_counts = _flatten_stretches(
            batch["stretches"]
        )
        starts = concat_ranges(offsets[row_indices] + stretch_starts, window_counts)
        window_hashes = [
            hash_passages(word_hashes, starts, starts + window, family)
            for family in (1, 2)
        ]
        yield _deduplicate_within_slice(
            batch, offsets, *window_hashes, starts, np.ones_like(starts)
        )


def _hash_words(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the flattened word hashes and each text's start offset, ending with the total."""
    hashes = [
        np.fromiter(map(xxh3_64_intdigest, text.split()), np.uint64)
        for text in to_utf8_bytes(texts)
    ]
    return np.concatenate(hashes), np.cumsum([0, *map(len, hashes)])


def _flatten_stretches(
    stretches: pa.Array,
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    row_indices = np.repeat(
        np.arange(len(stretches)), stretches.value_lengths().fill_null(0).to_numpy()
    )
    starts, window_counts = (
        field.to_numpy() for field in stretches.flatten().flatten()
    )
    return row_indices, starts, window_counts


def _deduplicate_within_slice(
    batch: pa.RecordBatch,
    offsets: np.ndarray,
    symbols: np.ndarray,
    content_hashes: np.ndarray,
    starts: np.ndarray,
    window_counts: np.ndarray,
) -> pa.RecordBatch:
    """Flag duplicates and collisions within one slice, leaving one row per symbol unresolved."""
    row_indices = np.searchsorted(offsets, starts, side="right") - 1
    columns = {
        "symbol": symbols.view(np.int64),
        "wording": content_hashes.view(np.int64),
        **{name: batch[name].to_numpy()[row_indices] for name in DOC_KEY},
        "start": (starts - offsets[row_indices]).astype(np.int32),
        "windows": window_counts.astype(np.int32),
    }
    order = np.lexsort(list(columns.values())[::-1])
    order = order[run_start_mask(*(values[order] for values in columns.values()))]
    columns = {name: values[order] for name, values in columns.items()}

    is_new_symbol = run_start_mask(columns["symbol"])
    is_new_content = run_start_mask(columns["symbol"], columns["wording"])
    group_ids = np.cumsum(is_new_symbol) - 1
    has_collision = np.bincount(group_ids, is_new_content)[group_ids] > 1
    flags = {
        "settled": ~is_new_symbol,
        "shared": has_collision,
        "repeated": ~is_new_content,
    }
    return pa.record_batch(columns | flags)


def _remove_stretches(texts: pa.Array, stretches: pa.Array, window: int) -> pa.Array:
    """Return the remaining text (null if unchanged), word counts and removed spans for each text."""
    row_indices, starts, window_counts = _flatten_stretches(stretches)
    ends = starts + window_counts + window - 1
    bounds = np.searchsorted(row_indices, np.arange(len(texts) + 1))
    remaining_texts, n_words, spans = [], [], []
    for text, first, stop in zip(to_utf8_bytes(texts), bounds, bounds[1:]):
        word_starts = _word_starts(text)
        removed = _merge_spans(starts[first:stop], ends[first:stop])
        remaining_texts.append(
            _delete_word_spans(text, word_starts, removed) if removed else None
        )
        n_words.append(len(word_starts))
        spans.append(removed)
    return make_struct_array(
        text=pa.array(remaining_texts, pa.binary()).view(pa.string()),
        n_words=pa.array(n_words, pa.int64()),
        n_removed=pa.array(
            [sum(end - start for start, end in removed) for removed in spans],
            pa.int64(),
        ),
        spans=pa.array(spans, SPANS_TYPE),
    )


def _word_starts(text: bytes) -> np.ndarray:
    data = np.frombuffer(b" " + text, np.uint8)
    is_space = (data == ord(" ")) | ((data >= ord("\t")) & (data <= ord("\r")))
    return np.flatnonzero(is_space[:-1] & ~is_space[1:])


def _merge_spans(starts: np.ndarray, ends: np.ndarray) -> list[tuple[int, int]]:
    spans: list[tuple[int, int]] = []
    for start, end in sorted(zip(starts.tolist(), ends.tolist())):
        if spans and start <= spans[-1][1]:
            spans[-1] = (spans[-1][0], max(spans[-1][1], end))
        else:
            spans.append((start, end))
    return spans


def _delete_word_spans(
    text: bytes, word_starts: np.ndarray, spans: list[tuple[int, int]]
) -> bytes:
    bounds = [0, *np.append(word_starts, len(text))[np.ravel(spans)], len(text)]
    remaining = b"".join(
        text[start:end] for start, end in zip(bounds[::2], bounds[1::2])
    )
    return remaining.rstrip() if spans[-1][1] == len(word_starts) else remaining
