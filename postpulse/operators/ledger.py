"""The dataset ledger, which tracks each subject's registered datasets and their load status."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from postpulse import schemas
from postpulse.functions.expressions import evaluate_once
from postpulse.functions.payloads import (
    answered,
    parse_tagged,
    tagged_elements,
    tagged_fields,
    untag,
)
from postpulse.operators.joins import lookup_join
from postpulse.operators.keys import first_per_key
from postpulse.operators.ordering import next_id, assign_row_numbers
from postpulse.operators.partitions import (
    MIN_LIGHT_TASK_BYTES,
    repartition_small_input,
    with_column_no_pushdown,
)

PENDING = 0
DONE = 1
LEDGER_KEY = ["subject", "dataset_id"]
DATASET_ID_FIELD = "defaultDatasetId"


def extract_listed_datasets(listings: DataFrame) -> DataFrame:
    """Extract the datasets in each subject's listings, with the position of their first occurrence.

    Malformed listings and runs without a dataset id are skipped.
    """
    data = tagged_fields(parse_tagged(F.col("body")), ["data"])["data"]
    items = tagged_elements(tagged_fields(data, ["items"])["items"])
    exploded_runs = F.posexplode(items).alias("run_pos", "run")
    runs = repartition_small_input(listings, MIN_LIGHT_TASK_BYTES).select(
        "subject", "listing_id", exploded_runs
    )
    dataset_id = evaluate_once(
        tagged_fields(F.col("run"), [DATASET_ID_FIELD])[DATASET_ID_FIELD], untag
    )
    valid_runs = with_column_no_pushdown(runs, "dataset_id", dataset_id).filter(
        "dataset_id IS NOT NULL"
    )
    return first_per_key(valid_runs.drop("run"), LEDGER_KEY, ["listing_id", "run_pos"])


def find_unregistered_datasets(listings: DataFrame, ledger: DataFrame) -> DataFrame:
    """Return the listed datasets that have no ledger entry for their subject, in any status."""
    return extract_listed_datasets(listings).join(
        ledger.select(*LEDGER_KEY).distinct(), LEDGER_KEY, "anti"
    )


def build_pending_entries(listings: DataFrame, ledger: DataFrame) -> DataFrame:
    """Build pending ledger entries for the datasets from ``find_unregistered_datasets``.

    New ids continue from the ledger's. Within a subject they are consecutive, in order of first
    occurrence.
    """
    unregistered = find_unregistered_datasets(listings, ledger)
    order = ["subject", "listing_id", "run_pos"]
    entries = assign_row_numbers(
        unregistered, order, "ledger_id", first=next_id(ledger, "ledger_id")
    )
    return entries.withColumn("status", F.lit(PENDING)).select(
        *schemas.LEDGER_ENTRY_SCHEMA.names
    )


def get_first_registrations(ledger: DataFrame) -> DataFrame:
    """Return the lowest ``ledger_id`` for each subject and dataset."""
    return ledger.groupBy(*LEDGER_KEY).agg(F.min("ledger_id").alias("ledger_id"))


def get_completed_downloads(fetches: DataFrame) -> DataFrame:
    """Return ``dataset_id`` and ``fetched_at`` for completed downloads, including empty ones."""
    return fetches.filter(answered()).select("dataset_id", "fetched_at")


def get_downloaded_datasets(
    ledger: DataFrame, fetches: DataFrame, status: int
) -> DataFrame:
    """Return fully downloaded datasets in ``status``, with their lowest matching ``ledger_id``."""
    entries = get_first_registrations(ledger.filter(F.col("status") == status))
    return entries.join(get_completed_downloads(fetches), "dataset_id", "semi")


def update_status(
    ledger: DataFrame, datasets: DataFrame, old_status: int, new_status: int
) -> DataFrame:
    """Return the ledger with entries for ``datasets`` moved from ``old_status`` to ``new_status``.

    ``datasets`` must be unique by subject and dataset id.
    """
    target_keys = datasets.select(*LEDGER_KEY, F.lit(True).alias("named"))
    flagged = lookup_join(ledger, target_keys, LEDGER_KEY)
    status = F.when(
        F.col("named") & (F.col("status") == old_status), new_status
    ).otherwise(F.col("status"))
    return flagged.withColumn("status", status).select(*ledger.columns)
