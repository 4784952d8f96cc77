"""Benchmark contamination detection with sliding-window SimHash, using built-in Spark expressions.

1. Slide an item-length window over each document, one word at a time, and keep the windows with
   enough shingles in the benchmark vocabulary. This prefilter has no false negatives and avoids
   shuffling the clean majority of the corpus.
2. Compute a weighted SimHash over the benchmark's shingles for each remaining window and each item.
3. Find every item within a Hamming radius by multi-index hashing (Norouzi, Punjani and Fleet,
   2012). At least one of ``m`` blocks differs in at most ``radius // m`` bits, so items are indexed
   under every value within that distance of each of their blocks.
4. Verify the candidates by the exact weighted Jaccard similarity of their shingles.

Shingles are weighted by inverse item frequency, so templates shared between items contribute
little. Out-of-vocabulary shingles get the maximum weight. Fingerprints and similarities are running
sums over the shingles entering and leaving the window, so the cost per window is independent of
item length.

Joins on the index and the passages are forced to sort-merge. Spark estimates their size from their
source files, which can be thousands of times smaller, and would run out of memory broadcasting them.
"""

from __future__ import annotations

from dataclasses import dataclass
from itertools import combinations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from postpulse.functions.expressions import collection_literal
from postpulse.llm.documents import DOC_KEY, to_keyed_docs, restore_doc_columns
from postpulse.operators.joins import lookup_join
from postpulse.operators.partitions import (
    repartition_small_input,
    with_column_no_pushdown,
)
from postpulse.session import SHUFFLE_PARTITIONS
from postpulse.sources.scratch import pin_as_table

# Maximum number of 64-bit words in the benchmark shingle bitmap, which caps its broadcast size.
BITMAP_WORDS = 1 << 20
WEIGHT_UNIT = 1000
# A passage covers `starts` windows of `length` shingles each, for items of a given `size`.
PASSAGE_COLUMNS = ["passage", "size", "length", "starts"]


@dataclass(frozen=True)
class MatchSettings:
    """Similarity and Hamming search parameters for matching benchmark items.

    A window exactly at the default threshold differs from its item in about 7 bits, and exceeds
    14 bits in about 1 in 400 cases. An exact copy has a Hamming distance of 0.
    """

    shingle_words: int = 5
    threshold: float = 0.8
    radius: int = 14
    blocks: int = 5


def find_benchmark_passages(
    docs: DataFrame, items: DataFrame, settings: MatchSettings = MatchSettings()
) -> DataFrame:
    """Return ``doc_id``, ``item_id``, ``similarity`` and ``start`` for each document-item match.

    ``items`` must have ``item_id`` and ``text``. Words are case-insensitive runs of letters and
    digits. ``start`` is the word offset of the most similar window, taking the earliest on ties.
    A text shorter than a shingle is treated as one shingle, so such an item only matches a document
    with exactly those words. Null texts and texts without words never match. Rows are deduplicated
    by id and text, null ids are preserved, and the result is empty if either input is empty.
    """
    return _match_passages(docs, items, settings).select(
        "doc_id", "item_id", "similarity", "start"
    )


def mark_contamination(
    docs: DataFrame, items: DataFrame, settings: MatchSettings = MatchSettings()
) -> DataFrame:
    """Annotate every row of ``docs`` with a summary of its ``find_benchmark_passages`` matches.

    Adds ``contaminated``, ``n_items``, ``best_item_id`` and its ``similarity``. The last two are
    null for clean documents. Ties in similarity are broken by smallest item id.
    """
    sort_key = F.struct(-F.col("similarity"), "item_id")
    matches = _match_passages(docs, items, settings).groupBy(*DOC_KEY)
    matches = matches.agg(
        F.count("*").alias("n_items"),
        F.min_by("item_id", sort_key).alias("best_item_id"),
        F.max("similarity").alias("similarity"),
    )
    return restore_doc_columns(
        to_keyed_docs(docs).join(pin_as_table(matches), DOC_KEY, "left"),
        docs,
        contaminated=F.col("n_items").isNotNull(),
        n_items=F.coalesce("n_items", F.lit(0)),
        best_item_id=F.col("best_item_id"),
        similarity=F.col("similarity"),
    )


def drop_contaminated(
    docs: DataFrame, items: DataFrame, settings: MatchSettings = MatchSettings()
) -> DataFrame:
    """Return the rows of ``docs`` that have no ``find_benchmark_passages`` match."""
    contaminated_keys = pin_as_table(
        _match_passages(docs, items, settings).select(*DOC_KEY).distinct()
    )
    return restore_doc_columns(
        to_keyed_docs(docs).join(contaminated_keys, DOC_KEY, "anti"), docs
    )


def hamming_join(
    windows: DataFrame, items: DataFrame, radius: int, blocks: int
) -> DataFrame:
    """Return (``window``, ``item``) pairs of equal ``size`` within Hamming distance ``radius``."""
    bit_ranges = [
        range(64 * block // blocks, 64 * (block + 1) // blocks)
        for block in range(blocks)
    ]
    masks = F.explode(
        F.array(*(F.lit(_bits_to_long(bits)).cast("long") for bits in bit_ranges))
    )
    flips = [
        {"mask": _bits_to_long(bits), "flip": _bits_to_long(flipped)}
        for bits in bit_ranges
        for num_flips in range(radius // blocks + 1)
        for flipped in combinations(bits, num_flips)
    ]
    exploded_flips = F.inline(
        collection_literal(flips, "array<struct<mask: long, flip: long>>")
    )
    index = items.select("item", "size", "fingerprint", exploded_flips).selectExpr(
        "item",
        "size",
        "fingerprint AS indexed",
        "mask",
        "(fingerprint ^ flip) & mask AS bits",
    )
    probes = windows.withColumn("mask", masks).withColumn(
        "bits", F.expr("fingerprint & mask")
    )
    candidates = probes.join(index.hint("merge"), ["size", "mask", "bits"])
    within_radius = candidates.filter(
        F.expr("bit_count(fingerprint ^ indexed)") <= radius
    )
    return within_radius.select("window", "item").distinct()


def _match_passages(
    docs: DataFrame, items: DataFrame, settings: MatchSettings
) -> DataFrame:
    items = items.select("item_id", "text").distinct()
    items = pin_as_table(items.withColumn("item", F.monotonically_increasing_id()))
    item_count = items.count()

    def idf_weight(item_frequency: Column) -> Column:
        return F.ceil(WEIGHT_UNIT * F.log1p(item_count / item_frequency))

    item_shingles = _hash_shingles(items, settings.shingle_words).withColumnRenamed(
        "total", "size"
    )
    item_shingles = pin_as_table(
        _explode_shingles(item_shingles).groupBy("item", "size", "shingle").count()
    )
    agg_exprs = [
        idf_weight(F.count("*")).alias("weight"),
        F.collect_set("size").alias("sizes"),
    ]
    vocabulary = pin_as_table(item_shingles.groupBy("shingle").agg(*agg_exprs))
    item_shingles = item_shingles.join(vocabulary.drop("sizes"), "shingle")

    texts = to_keyed_docs(repartition_small_input(docs)).select(
        *DOC_KEY, "rest.doc_id", "text"
    )
    hits = _filter_to_vocabulary(
        _explode_shingles(_hash_shingles(texts, settings.shingle_words)), vocabulary
    )
    tiles = pin_as_table(_dense_tiles(hits, settings.threshold))
    passages = tiles.select(*PASSAGE_COLUMNS, "hits").dropDuplicates(["passage"])
    passage_hits = pin_as_table(passages.select(*PASSAGE_COLUMNS, F.inline("hits")))

    windows = _dense_windows(passage_hits, idf_weight(F.lit(1)), settings.threshold)
    item_fingerprints = pin_as_table(
        item_shingles.groupBy("item", "size").agg(*_fingerprint_and_weight())
    )
    within_radius = hamming_join(
        windows, item_fingerprints, settings.radius, settings.blocks
    )
    candidates = pin_as_table(within_radius.select("window.*", "item"))
    scored = _with_intersection_weight(candidates, passage_hits, item_shingles).join(
        item_fingerprints, "item"
    )
    scored = scored.withColumn(
        "similarity", F.expr("common / (window_mass + mass - common)")
    )

    matches = _best_match_per_group(
        scored.filter(F.col("similarity") >= settings.threshold), "passage", "item"
    )
    matches = pin_as_table(matches.join(items.drop("text"), "item"))
    doc_matches = tiles.join(matches.hint("merge"), "passage")
    doc_matches = doc_matches.withColumn("start", F.expr("first + start"))
    return _best_match_per_group(doc_matches, *DOC_KEY, "doc_id", "item", "item_id")


def _best_match_per_group(windows: DataFrame, *group_cols: str) -> DataFrame:
    """Return each group's maximum ``similarity`` and the earliest ``start`` that reaches it."""
    start = F.min_by("start", F.struct(-F.col("similarity"), "start")).alias("start")
    return windows.groupBy(*group_cols).agg(
        F.max("similarity").alias("similarity"), start
    )


def _hash_shingles(df: DataFrame, shingle_words: int) -> DataFrame:
    """Replace ``text`` with its shingle hashes (``shingles``) and their count (``total``)."""
    # Uppercasing also normalises spellings that lowercasing does not, such as "ss" and sharp s.
    words = F.regexp_extract_all(F.upper("text"), F.lit(r"[\p{L}\p{M}\p{N}]+"), 0)
    total = f"greatest(size(words) - {shingle_words - 1}, 1)"
    hash_args = ", ".join(
        f"get(words, first + {offset})" for offset in range(shingle_words)
    )
    shingles = f"transform(sequence(0, {total} - 1), first -> xxhash64({hash_args}))"
    return with_column_no_pushdown(df, "words", words).selectExpr(
        *df.drop("text").columns,
        f"{total} AS total",
        f"if(size(words) > 0, {shingles}, NULL) AS shingles",
    )


def _explode_shingles(df: DataFrame) -> DataFrame:
    # posexplode_outer stops the optimizer from inferring a filter that recomputes the shingles.
    exploded = F.posexplode_outer("shingles").alias("position", "shingle")
    return df.select("*", exploded).drop("shingles").filter("shingle IS NOT NULL")


def _filter_to_vocabulary(shingles: DataFrame, vocabulary: DataFrame) -> DataFrame:
    """Join ``shingles`` to ``vocabulary``, using a bitmap prefilter to drop most non-matches."""
    slot = F.pmod(F.shiftright("shingle", 6), F.lit(BITMAP_WORDS))
    bit = F.expr("shiftleft(1L, int(shingle & 63))")
    bitmap = vocabulary.groupBy(slot.alias("slot")).agg(F.bit_or(bit).alias("present"))
    probed = shingles.withColumn("slot", slot).join(F.broadcast(bitmap), "slot")
    candidates = probed.filter(F.col("present").bitwiseAND(bit) != 0).select(
        *shingles.columns
    )
    return lookup_join(pin_as_table(candidates), vocabulary, ["shingle"], "inner")


def _dense_tiles(hits: DataFrame, threshold: float) -> DataFrame:
    """Return the tiles with enough ``hits`` for a match, with positions relative to ``first``.

    A tile groups the windows that start within one item length, so group size is independent of
    document length. Identical tiles share a ``passage`` key, which is salted to avoid hot keys.
    """
    tile_start = F.expr(
        "explode(array(position - position % size, position - position % size - size))"
    )
    tiles = hits.withColumn("size", F.explode("sizes")).withColumn("first", tile_start)
    tiles = tiles.withColumn("length", F.least("size", "total"))
    tiles = tiles.withColumn(
        "starts", F.expr("least(size, total - length - first + 1)")
    )
    hit = F.struct(F.expr("position - first").alias("position"), "shingle", "weight")
    salt = F.pmod(
        F.xxhash64(*DOC_KEY), F.lit(int(hits.sparkSession.conf.get(SHUFFLE_PARTITIONS)))
    )
    return (
        tiles.filter("first >= 0 AND starts > 0")
        .groupBy(*DOC_KEY, "doc_id", "first", "size", "length", "starts")
        .agg(F.sort_array(F.collect_set(hit)).alias("hits"))
        .filter(F.size("hits") / F.col("length") >= threshold)
        .withColumn("passage", F.xxhash64("size", "length", "starts", "hits", salt))
    )


def _window_deltas(hits: DataFrame, not_before: str = "0") -> DataFrame:
    """Emit ``count`` +1 at the ``start`` where each hit enters the window and -1 where it exits."""
    enter_event = (
        f"struct(greatest(position - length + 1, {not_before}, 0) AS start, 1 AS count)"
    )
    exit_event = "struct(position + 1 AS start, -1 AS count)"
    return hits.selectExpr("*", f"inline(array({enter_event}, {exit_event}))").filter(
        "start < starts"
    )


def _fingerprint_and_weight(over_clause: str = "") -> list[Column]:
    """Build SimHash and total weight aggregates of shingle counts, optionally over a window."""
    bit_exprs = (
        f"if(sum((2 * getbit(shingle, {bit}) - 1) * weight * count) {over_clause} > 0,"
        f" {_bits_to_long([bit])}L, 0L)"
        for bit in range(64)
    )
    return [
        F.expr(f"aggregate(array({', '.join(bit_exprs)}), 0L, (a, b) -> a | b)").alias(
            "fingerprint"
        ),
        F.expr(f"sum(weight * count) {over_clause}").alias("mass"),
    ]


def _dense_windows(
    passage_hits: DataFrame, oov_weight: Column, threshold: float
) -> DataFrame:
    """Return ``window``, ``size`` and ``fingerprint`` where the hit ratio reaches ``threshold``.

    Consecutive windows with the same hits are represented by the first one.
    """
    over_clause = "OVER (PARTITION BY passage ORDER BY start)"
    hit_count = F.expr(f"sum(count) {over_clause}").alias("hits")
    running_totals = _window_deltas(passage_hits).select(
        *PASSAGE_COLUMNS, "start", hit_count, *_fingerprint_and_weight(over_clause)
    )
    total_weight = F.col("mass") + F.expr("length - hits") * oov_weight
    window = F.struct("passage", "start", total_weight.alias("window_mass")).alias(
        "window"
    )
    dense = running_totals.filter(F.expr("hits / length") >= threshold).distinct()
    return dense.select(window, "size", "fingerprint")


def _with_intersection_weight(
    candidates: DataFrame, passage_hits: DataFrame, item_shingles: DataFrame
) -> DataFrame:
    """Add ``common``: the exact weight of the shingles that a window shares with its ``item``."""
    positions = F.sort_array(F.collect_list("position")).alias("positions")
    shared_shingles = (
        passage_hits.groupBy(*PASSAGE_COLUMNS, "shingle")
        .agg(positions)
        .join(candidates.select("passage", "item").distinct().hint("merge"), "passage")
        .join(item_shingles.drop("size"), ["item", "shingle"])
    )
    # Cap at the item's count n: an occurrence counts only once its n-th predecessor exits the window.
    occurrences = (
        "(at, n) -> struct(at AS position, get(positions, n - int(count)) AS earlier)"
    )
    occurrences = shared_shingles.selectExpr(
        *PASSAGE_COLUMNS,
        "item",
        "weight",
        f"inline(transform(positions, {occurrences}))",
    )
    deltas = _window_deltas(occurrences, not_before="earlier + 1")
    deltas = deltas.selectExpr("passage", "item", "start", "weight * count AS change")
    window_spec = Window.partitionBy("passage", "item").orderBy("start")
    events = candidates.unionByName(deltas, allowMissingColumns=True)
    return events.withColumn("common", F.sum("change").over(window_spec)).filter(
        "change IS NULL"
    )


def _bits_to_long(bits: range | tuple[int, ...] | list[int]) -> int:
    """Return the signed 64-bit integer with only the given bits set."""
    return sum(-(1 << bit) if bit == 63 else 1 << bit for bit in bits)
