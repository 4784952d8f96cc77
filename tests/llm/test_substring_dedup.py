"""Test substring deduplication and window anchors against a brute-force scan of all windows."""

import random
from collections import Counter

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from xxhash import xxh3_64_intdigest

from postpulse.llm.recompression import WINDOWS_PER_PARSE, window_anchors
from postpulse.llm.substring_dedup import remove_repeats, deduplicate_substrings
from postpulse.sources.scratch import pin_as_table
from tests.llm.corpora import (
    assert_conflicting_columns_preserved,
    documents,
    random_text,
    with_conflicting_columns,
    with_edge_case_rows,
)
from tests.support import final_plan, make_df, collect_sorted


def named(words):
    return np.array(
        [xxh3_64_intdigest(str(word).encode()) for word in words], np.uint64
    )


def split_words(text):
    return tuple((text or "").encode().split())


def brute_force(rows, window):
    seen, results = set(), {}
    for doc_id, text in sorted(
        set(rows), key=lambda row: (row[0] is None, row[0] or 0)
    ):
        words, removed = split_words(text), set()
        for start in range(len(words) - window + 1):
            if words[start : start + window] in seen:
                removed.update(range(start, start + window))
            seen.add(words[start : start + window])
        remaining_words = tuple(
            word for pos, word in enumerate(words) if pos not in removed
        )
        results[doc_id, text] = (
            doc_id,
            len(words),
            tuple(sorted(removed)),
            remaining_words,
        )
    return Counter(results[row] for row in rows)


def outcome(row):
    removed = tuple(
        pos for start, end in row.removed_spans for pos in range(start, end)
    )
    assert row.n_removed == len(removed)
    return row.doc_id, row.n_words, removed, split_words(row.text)


@settings(max_examples=200, deadline=None)
@given(st.tuples(*[st.lists(st.integers(0, 3), max_size=30)] * 4), st.integers(1, 25))
def test_equal_windows_have_equal_anchors_regardless_of_context(parts, window):
    before, passage, between, after = parts
    words = [*before, *passage, *between, *passage, *after, *passage]
    anchors, _ = window_anchors(named(words), window)
    anchor_by_window = {}
    for start, anchor in enumerate(anchors):
        assert (
            anchor_by_window.setdefault(tuple(words[start : start + window]), anchor)
            == anchor
        )


def test_anchor_density_is_low():
    _, anchor_changes = window_anchors(named(range(20_000)), 20)
    assert anchor_changes.mean() < 1 / 6


def test_remove_repeats_matches_brute_force_with_edge_case_rows(spark):
    passage = random_text(1, 60)
    long_text = random_text(2, WINDOWS_PER_PARSE + 500)
    parse_boundary_text = " ".join(long_text.split()[WINDOWS_PER_PARSE - 30 :][:70])
    texts = [
        f"{random_text(10 + n, n % 9)} {passage} {random_text(200 + n, n % 7)}"
        for n in range(90)
    ]
    texts += [" ".join(passage.split()[5 : 5 + size]) for size in (19, 20, 21)]
    texts += [
        long_text,
        parse_boundary_text,
        passage.upper(),
        passage.replace(" ", "\n\t"),
    ]
    texts += [
        "go " * 19,
        "go " * 20,
        "go " * 300,
        "to and fro " * 50,
        f"{random_text(3, 25)} " * 3,
    ]
    rows = with_edge_case_rows(texts)
    result = remove_repeats(with_conflicting_columns(documents(spark, rows))).collect()
    assert Counter(map(outcome, result)) == brute_force(rows, 20)
    assert_conflicting_columns_preserved(result)


@pytest.mark.parametrize(("window", "letters"), [(1, "abcdefgh"), (13, "ab")])
def test_remove_repeats_matches_brute_force_with_small_vocabulary(
    spark, window, letters
):
    rng = random.Random(window)
    rows = [
        (-n, " ".join(rng.choices(letters, k=rng.randint(0, 90)))) for n in range(60)
    ]
    result = remove_repeats(documents(spark, rows), window).collect()
    assert Counter(map(outcome, result)) == brute_force(rows, window)


def test_deduplication_preserves_whitespace_and_reuses_shuffle(spark, as_on_large_data):
    rows = [
        (1, " a  b c\n", 99),
        (2, "x\n\na b c y\tz ", 13),
        (3, "a b c", 5),
        (4, "w a b c", 7),
    ]
    unchanged_rows = [(5, None, None), (6, "a b d", 5)]
    docs = make_df(
        spark, "doc_id long, text string, n_chars long", rows + unchanged_rows
    )
    result = deduplicate_substrings(
        pin_as_table(docs), window=3, length_column="n_chars"
    )
    assert collect_sorted(result) == [
        (1, " a  b c\n", 99),
        (2, "x\n\ny\tz ", 7),
        (4, "w", 1),
        *unchanged_rows,
    ]
    assert "ReusedExchange" in final_plan(result)


def test_empty_input_returns_no_rows(spark):
    assert remove_repeats(documents(spark, [])).collect() == []
