"""Deterministic, size-bounded sampling of classifier training data."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from postpulse.functions.expressions import hashed_lookup

LEVELS_PER_DOUBLING = 16
MAX_STRATA = 10_000


def bounded_sample(
    df: DataFrame,
    draw: Column,
    cost: Column,
    budget: int,
    stratum: Column | None = None,
) -> DataFrame:
    """Sample the rows with the lowest ``draw`` hashes, up to a total ``cost`` of ``budget``.

    The budget is split equally across the values of ``stratum``, a non-null string column. Each
    stratum keeps all its rows if they fit, and always keeps its lowest level even if over budget.
    Hashes are binned into about 1,000 log-scale levels, so one aggregation handles any input size.
    """
    stratum = F.lit("") if stratum is None else stratum
    level = F.floor(LEVELS_PER_DOUBLING * F.log2(F.shiftrightunsigned(draw, 1) + 1.0))
    costs = df.groupBy(stratum.alias("stratum"), level.alias("level"))
    costs = costs.agg(F.sum(cost).alias("cost"))
    costs_by_stratum = costs.groupBy("stratum").agg(
        F.collect_list(F.struct("level", "cost"))
    )
    strata = costs_by_stratum.take(MAX_STRATA + 1)
    if len(strata) > MAX_STRATA:
        raise ValueError(f"cannot learn more than {MAX_STRATA} classes")

    lookup_max_level = hashed_lookup(
        {
            name: str(_max_level_within_budget(level_costs, budget / len(strata)))
            for name, level_costs in strata
        }
    )
    return df.filter(level <= lookup_max_level(stratum).cast("long"))


def _max_level_within_budget(
    level_costs: list[tuple[int, int]], stratum_budget: float
) -> int:
    (max_level, total_cost), *higher_levels = sorted(level_costs)
    for level, cost in higher_levels:
        total_cost += cost
        if total_cost > stratum_budget:
            break
        max_level = level
    return max_level
