"""Tests that lookup joins match a plain join, whichever strategy table size and skew select."""

import pytest
from pyspark.sql import functions as F

from postpulse.operators.joins import lookup_join, prune_lookup_table
from tests.support import final_plan, largest_share, collect_sorted

pytestmark = pytest.mark.usefixtures("as_on_large_data")


@pytest.fixture
def table(spark):
    return spark.range(400).selectExpr("int(id) AS key", "id * 2 AS value")


@pytest.mark.parametrize("how", ["left", "inner"])
@pytest.mark.parametrize("label", ["id", "0"], ids=["different rows", "exact copies"])
def test_hot_and_null_keys_match_plain_join_without_partition_skew(
    spark, table, how, label
):
    key_expr = "CASE id % 4 WHEN 0 THEN NULL WHEN 1 THEN id % 500 ELSE 7 END AS key"
    df = spark.range(8000, numPartitions=8).selectExpr(f"{label} AS label", key_expr)
    joined_df = lookup_join(df, table, ["key"], how)
    assert collect_sorted(joined_df) == collect_sorted(df.join(table, "key", how))
    assert largest_share(joined_df, F.spark_partition_id()) < 0.3


def test_uses_single_join_without_hot_keys(spark, table):
    df = spark.range(80_000).selectExpr("id % 1000 AS key")
    assert "Union" not in final_plan(lookup_join(df, table, ["key"]))


def test_broadcasts_small_lookup_table(spark, configure):
    configure("spark.sql.autoBroadcastJoinThreshold", "1000")
    df = spark.range(8000).selectExpr("id AS post", "id % 3 AS id")
    plan = final_plan(lookup_join(df, spark.range(3), ["id"]))
    assert "BroadcastHashJoin" in plan and "Union" not in plan


def test_small_input_prunes_large_lookup_table_without_shuffle(spark, table, configure):
    configure("spark.sql.autoBroadcastJoinThreshold", "1000")
    df = spark.range(398, 402).toDF("key")
    pruned_df = prune_lookup_table(table, df, ["key"])
    assert "Exchange hashpartitioning" not in final_plan(pruned_df)
    assert collect_sorted(pruned_df, "key") == [(398,), (399,)]
    assert collect_sorted(lookup_join(df, table, ["key"])) == collect_sorted(
        df.join(table, "key", "left")
    )
