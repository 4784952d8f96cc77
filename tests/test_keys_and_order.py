"""Per-key row selection, row numbering and running aggregates on skewed data."""

import random
from itertools import groupby

import pytest
from pyspark.sql import functions as F

from postpulse.operators.keys import first_per_key, last_per_key, top_per_key
from postpulse.operators.ordering import BLOCK, OrderedRows, next_id, assign_row_numbers
from tests.support import final_plan, make_df, largest_share, collect_sorted

pytestmark = pytest.mark.usefixtures("as_on_large_data")


def test_first_and_last_per_key_return_whole_rows_including_nulls(spark):
    df = make_df(
        spark, "key string, turn int, value int", [(None, 2, 5), (None, 1, None)]
    )
    assert collect_sorted(first_per_key(df, ["key"], ["turn"])) == [(None, 1, None)]
    assert collect_sorted(last_per_key(df, ["key"], ["turn"])) == [(None, 2, 5)]


def test_top_per_key_applies_partial_limit_before_shuffle(spark):
    df = spark.range(1000).selectExpr("id % 2 AS key", "id")
    top_df = top_per_key(df, ["key"], [F.desc("id")], 2, "place")
    assert collect_sorted(top_df) == [
        (0, 996, 2),
        (0, 998, 1),
        (1, 997, 2),
        (1, 999, 1),
    ]
    assert "row_number(), 2, Partial" in final_plan(top_df)


@pytest.mark.parametrize("count", [0, 1, 500])
def test_rows_are_numbered_without_gaps(spark, count):
    numbered = assign_row_numbers(
        spark.range(count).repartition(5), [F.desc("id")], "number", first=10
    )
    assert collect_sorted(numbered) == [
        (value, 9 + count - value) for value in range(count)
    ]


def test_next_id_is_positive(spark):
    ranges = [spark.range(0), spark.range(-5, -2), spark.range(42)]
    assert [next_id(ids, "id") for ids in ranges] == [1, 1, 42]


def test_running_aggregates_match_python_reference_across_blocks(spark):
    rng = random.Random(11)
    keys = ["hot"] * 20 + [f"key{number}" for number in range(10)]
    rows = [
        (rng.choice(keys), position, rng.choice([None, *range(90)]))
        for position in range(900)
    ]
    df = make_df(spark, "key string, turn int, value int", rows)
    ordered = OrderedRows.of(df, ["key"], ["turn"])
    assert largest_share(ordered.blocks, F.col(BLOCK)) < 0.3

    expected = []
    for _, group in groupby(sorted(rows), key=lambda row: row[0]):
        seen = []
        for key, position, value in group:
            prior_max = max(
                (prior for prior in seen if prior is not None), default=None
            )
            previous = seen[-1] if seen else None
            seen.append(value)
            expected.append((key, position, prior_max, previous, seen.count(None)))
    ordered = ordered.max_before("greatest", F.col("value")).previous("before", "value")
    result = ordered.running_count("nulls", F.col("value").isNull()).rows
    assert (
        collect_sorted(result, "key", "turn", "greatest", "before.value", "nulls")
        == expected
    )
