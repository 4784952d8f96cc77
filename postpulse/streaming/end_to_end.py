"""End-to-end pipeline, from scraper output and historical exports to sentiment totals."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame

from postpulse.functions.measures import positive_share, score_counts
from postpulse.models.sentiment import CURRENT
from postpulse.plans.history import backfill
from postpulse.plans.ingest import IncrementalLoad
from postpulse.sources.warehouse import Warehouse
from postpulse.streaming.scoring import SCORING_QUERY, ScoringJob


def run_end_to_end(
    warehouse: Warehouse, exports: Mapping[str, str], model_name: str = CURRENT
) -> DataFrame:
    """Load new posts, backfill ``exports``, score both, and aggregate by subject and state.

    ``exports`` maps subjects to CSV paths. A rerun without exports processes only the posts added
    since the previous run.
    """
    load = IncrementalLoad(warehouse)
    load.run(warehouse.read("run_listings"))
    backfill(warehouse.spark, exports, load.topics)
    job = ScoringJob.of(warehouse, model_name)
    job.catch_up(load.topics, warehouse.checkpoint(SCORING_QUERY))
    totals = job.published().groupBy("name", "state").agg(*score_counts())
    return totals.select("*", positive_share())
