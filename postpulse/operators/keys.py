"""Skew-tolerant selection of the first, last or top N rows per key."""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def first_per_key(
    df: DataFrame, key_cols: Sequence[str], order: Sequence[str]
) -> DataFrame:
    """Return the first row per key by ``order``. Each task shuffles at most one row per key."""
    return _select_row_per_key(df, key_cols, order, F.min_by)


def last_per_key(
    df: DataFrame, key_cols: Sequence[str], order: Sequence[str]
) -> DataFrame:
    """Return the last row per key by ``order``. Each task shuffles at most one row per key."""
    return _select_row_per_key(df, key_cols, order, F.max_by)


def _select_row_per_key(
    df: DataFrame,
    key_cols: Sequence[str],
    order: Sequence[str],
    agg_func: Callable[[Column, Column], Column],
) -> DataFrame:
    value_struct = F.struct(*(name for name in df.columns if name not in key_cols))
    selected = df.groupBy(*key_cols).agg(
        agg_func(value_struct, F.struct(*order)).alias("_row")
    )
    return selected.select(*key_cols, "_row.*")


def top_per_key(
    df: DataFrame,
    key_cols: Sequence[str],
    order: Sequence[Column | str],
    limit: int,
    rank_col: str,
) -> DataFrame:
    """Return the first ``limit`` rows per key by ``order``, numbered from 1 in ``rank_col``.

    For limits up to ``spark.sql.optimizer.windowGroupLimitThreshold`` (1,000), Spark also applies
    the limit in each task before the shuffle, so no task receives a whole group.
    """
    ranked = df.withColumn(
        rank_col, F.row_number().over(Window.partitionBy(*key_cols).orderBy(*order))
    )
    return ranked.filter(F.col(rank_col) <= limit)
