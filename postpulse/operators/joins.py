"""Lookup joins that handle key skew and avoid shuffling a large table for a small input."""

from __future__ import annotations

from collections.abc import Sequence
from typing import Literal

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from postpulse.operators.partitions import fits_broadcast
from postpulse.session import SHUFFLE_PARTITIONS

SAMPLE_FRACTION = 0.01
# Minimum number of sampled rows for a key to count as hot, regardless of input size.
MIN_SAMPLED_ROWS = 5
MAX_HOT_KEYS = 10_000


def lookup_join(
    df: DataFrame,
    table: DataFrame,
    on: Sequence[str],
    how: Literal["left", "inner"] = "left",
) -> DataFrame:
    """Join ``df``, which may be skewed, to a lookup ``table`` with one row per join key.

    If neither side can be broadcast, rows with hot keys are split off and joined without a
    shuffle to a broadcast of the matching lookup rows (at most ``MAX_HOT_KEYS``). Unlike salting,
    this also works for exact duplicate rows. Both inputs are then read more than once, so pin any
    input that is expensive to compute.
    """
    on = list(on)
    if fits_broadcast(table):
        return df.join(table, on, how)
    if fits_broadcast(df):
        return df.join(
            prune_lookup_table(table, df, on) if how == "left" else table, on, how
        )
    is_hot = _build_hot_key_predicate(df, on)
    if is_hot is None:
        return df.join(table, on, how)
    hot_joined = df.filter(is_hot).join(F.broadcast(table.filter(is_hot)), on, how)
    return hot_joined.unionByName(df.filter(~is_hot).join(table, on, how))


def prune_lookup_table(table: DataFrame, df: DataFrame, on: Sequence[str]) -> DataFrame:
    """Filter a large ``table`` to the join keys in a small ``df``; otherwise return it unchanged.

    Spark cannot broadcast the preserved side of an outer or anti join, so it would shuffle the
    entire table to match a few rows. With a semi join first, the table is only scanned.
    """
    if fits_broadcast(df) and not fits_broadcast(table):
        return table.join(df, list(on), "semi")
    return table


def _build_hot_key_predicate(df: DataFrame, on: Sequence[str]) -> Column | None:
    """Build a predicate that matches rows with hot keys, or return None if there are none.

    A key, including null, is hot if its rows would fill at least half a shuffle partition.
    """
    num_partitions = int(df.sparkSession.conf.get(SHUFFLE_PARTITIONS))
    hot_key_limit = min(2 * num_partitions, MAX_HOT_KEYS)
    # Cast keys to string so both sides hash the same even if their integer types differ.
    key_hash = f"xxhash64({', '.join(f'string({name})' for name in on)})"
    key_counts = df.sample(SAMPLE_FRACTION, seed=0).groupBy(F.expr(key_hash)).count()
    threshold = key_counts.agg(F.sum("count") / hot_key_limit).scalar()
    hot_keys = key_counts.filter(
        F.col("count") >= F.greatest(threshold, F.lit(MIN_SAMPLED_ROWS))
    )
    hashes = ", ".join(str(key) for key, _ in hot_keys.collect())
    return F.expr(f"{key_hash} IN ({hashes})") if hashes else None
