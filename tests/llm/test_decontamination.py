"""Test benchmark decontamination against a brute-force comparison of all windows and items."""

import math
import random
from collections import Counter

import regex

from postpulse.llm.decontamination import (
    drop_contaminated,
    find_benchmark_passages,
    mark_contamination,
    hamming_join,
)
from postpulse.sources.scratch import pin_as_table
from tests.llm.corpora import (
    assert_conflicting_columns_preserved,
    documents,
    random_text,
    with_conflicting_columns,
    with_edge_case_rows,
)
from tests.support import final_plan, make_df, collect_sorted

BENCHMARK_SCHEMA = "item_id long, text string"
TEMPLATE = random_text(50, 30)
REFRAIN = random_text(70, 7)
TEXTS = [
    random_text(1, 14),
    random_text(2, 60),
    random_text(3, 120),
    "just three words",
    "la la " * 8,
    None,
    "?!",
]
BENCHMARK = [
    *enumerate(TEXTS),
    *((10 + n, f"{TEMPLATE} {random_text(60 + n, 9)}") for n in range(6)),
]


def shingles(text):
    words = regex.findall(r"[\p{L}\p{M}\p{N}]+", (text or "").upper())
    return [
        tuple(words[start : start + 5])
        for start in range(max(len(words) - 4, 1))
        if words
    ]


def brute_force(rows, items):
    doc_freq = Counter(shingle for _, text in items for shingle in set(shingles(text)))

    def total_weight(counts):
        weights = (
            math.ceil(1000 * math.log1p(len(items) / (doc_freq[s] or 1)))
            for s in counts
        )
        return sum(weight * n for weight, n in zip(weights, counts.values()))

    matches = set()
    for doc_id, doc_shingles in (
        (doc_id, shingles(text)) for doc_id, text in set(rows)
    ):
        for item_id, item_counts in (
            (item_id, Counter(shingles(text))) for item_id, text in items
        ):
            size = item_counts.total()
            starts = (
                range(max(len(doc_shingles) - size + 1, 1))
                if not item_counts.keys().isdisjoint(doc_shingles)
                else []
            )
            windows = (
                (start, Counter(doc_shingles[start : start + size])) for start in starts
            )
            scores = (
                (
                    total_weight(counts & item_counts)
                    / total_weight(counts | item_counts),
                    -start,
                )
                for start, counts in windows
            )
            best = max(scores, default=(0, 0))
            if best[0] >= 0.8:
                matches.add((doc_id, item_id, best[0], -best[1]))
    return matches


def replace_words(text, *positions):
    return " ".join(
        "other" if pos in positions else w for pos, w in enumerate(text.split())
    )


def test_benchmark_passages_match_brute_force(spark):
    passages = [
        TEXTS[0],
        TEXTS[0].upper().replace(" ", ",\n"),
        replace_words(TEXTS[0], 7),
        replace_words(TEXTS[1], 30),
        replace_words(TEXTS[1], 20, 40),
        replace_words(TEXTS[2], 0, 50, 90),
        " ".join(TEXTS[1].split()[4:]),
        f"{TEXTS[0]} {TEXTS[1]} {TEXTS[0]}",
        TEXTS[3],
        "la " * 40,
        TEMPLATE,
        BENCHMARK[-1][1],
        replace_words(f"{REFRAIN} " * 12, 3, 40),
        f"{REFRAIN} " * 9 + random_text(71, 4),
    ]
    texts = [
        f"{random_text(100 + n, 17 * n)} {passage} {random_text(200 + n, 9)}"
        for n, passage in enumerate(passages)
    ]
    rows = with_edge_case_rows(
        [*texts, *passages, f"{random_text(7, 30_000)} {TEXTS[0]}"]
    )
    items = [*BENCHMARK, (None, TEXTS[1]), (20, f"{REFRAIN} " * 8 + random_text(71, 6))]
    docs = with_conflicting_columns(documents(spark, rows))
    matches = find_benchmark_passages(
        docs, make_df(spark, BENCHMARK_SCHEMA, [*items, items[0]])
    )
    expected = brute_force(rows, items)
    assert Counter(map(tuple, matches.collect())) == Counter(expected)
    assert sum(similarity < 1 for _, _, similarity, _ in expected) >= 6


def test_matches_very_long_and_very_frequent_items(spark, as_on_large_data):
    long_item = random_text(80, 20_000)
    rows = [(n, f"{random_text(1000 + n, n % 3)} {TEXTS[0]}") for n in range(1, 1500)]
    rows.append(
        (
            0,
            f"{random_text(81, 777)} {replace_words(long_item, 9_000)} {random_text(82, 50)}",
        )
    )
    items = make_df(spark, BENCHMARK_SCHEMA, [(1, long_item), (2, TEXTS[0])])
    matches = collect_sorted(find_benchmark_passages(documents(spark, rows), items))
    # Replacing one word changes 5 of the 19,996 shingles.
    assert matches == [
        (0, 1, 19_991 / 20_001, 777),
        *((n, 2, 1, n % 3) for n in range(1, 1500)),
    ]


def test_hamming_join_returns_exactly_the_pairs_within_radius(spark):
    rng = random.Random(1)
    items = [(n, n % 2, rng.getrandbits(64) - 2**63) for n in range(200)]
    windows = [
        (n, 0, value ^ sum(1 << bit for bit in rng.sample(range(63), 12 + n % 5)))
        for n, _, value in items
    ]
    matches = hamming_join(
        make_df(spark, "window long, size int, fingerprint long", windows),
        make_df(spark, "item long, size int, fingerprint long", items),
        radius=14,
        blocks=5,
    )
    assert collect_sorted(matches) == [(n, n) for n in range(0, 200, 2) if n % 5 <= 2]


def test_hamming_join_does_not_broadcast_index_of_small_table(spark):
    fingerprints = pin_as_table(
        spark.range(300).selectExpr("id", "1 AS size", "xxhash64(id) AS print")
    )
    windows, items = (
        fingerprints.toDF(name, "size", "fingerprint") for name in ("window", "item")
    )
    matches = hamming_join(windows, items, radius=14, blocks=5)
    assert "Broadcast" not in final_plan(matches)
    assert collect_sorted(matches) == [(n, n) for n in range(300)]


def test_drop_contaminated_preserves_clean_rows(spark):
    rows = with_edge_case_rows([random_text(8, 40), f"{random_text(9, 5)} {TEXTS[1]}"])
    docs = with_conflicting_columns(documents(spark, rows))
    clean_rows = drop_contaminated(
        docs, make_df(spark, BENCHMARK_SCHEMA, BENCHMARK)
    ).collect()
    assert Counter((row.doc_id, row.text) for row in clean_rows) == Counter(
        rows[:1] + rows[2:]
    )
    assert_conflicting_columns_preserved(clean_rows)


def test_mark_contamination_handles_empty_documents_or_benchmark(spark):
    docs = documents(spark, [(1, "a b c d e")])
    items = make_df(spark, BENCHMARK_SCHEMA, [(1, "a b c d e")])
    marked = mark_contamination(docs, items.limit(0))
    assert collect_sorted(marked) == [(1, "a b c d e", False, 0, None, None)]
    assert mark_contamination(docs.limit(0), items).collect() == []
