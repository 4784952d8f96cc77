"""Tests for the incremental load: output tables, failure recovery and idempotency."""

from itertools import islice

from pathlib import Path

import pytest

from postpulse import schemas
from postpulse.plans import ingest
from postpulse.plans.ingest import IncrementalLoad, LoadSettings, read_published_posts
from postpulse.sources.warehouse import Warehouse
from postpulse.streaming.ingestion import ingest_on_arrival
from tests.odd_tables import GEOCODER_RESPONSES
from tests.support import (
    NOON,
    make_df,
    listing_body,
    scraped_item,
    collect_sorted,
    write_tables,
)

SCRAPED_TABLES = {
    "run_listings": [
        (1, "ada", NOON, listing_body("d1", "d2", "d3", "d3", "d4", "empty")),
        (2, "bob", NOON, listing_body("d5")),
    ],
    "dataset_fetches": [
        *((name, NOON, 200) for name in ("d1", "d2", "d3", "d5", "empty")),
        ("d4", NOON, 503),
    ],
    "scraped_posts": [
        scraped_item("d1", 0, "t9"),
        scraped_item("d3", 0, "t2", like_count=9),
        scraped_item("d3", 1, "t3", author={"location": "abroad"}),
        scraped_item("d2", 0, "t1"),
        scraped_item("d2", 1, "t2", author=None),
        scraped_item("d2", 2, "t2", like_count=1),
        scraped_item("d2", 3, "t2", like_count=5),
        scraped_item("d4", 0, "t4"),
        scraped_item("d5", 0, "t1", subject="bob"),
    ],
    "geocoder_responses": GEOCODER_RESPONSES,
}
EXISTING_TABLES = {
    "dataset_ledger": [(1, "ada", "d1", 1), (7, "ada", "d2", 0)],
    "post_archive": [{"archive_id": 40, "subject": "ada", "tweet_id": "t1"}],
}
EXPECTED_TABLES = {
    "ledger": [
        (1, "ada", "d1", 1),
        (7, "ada", "d2", 1),
        (8, "ada", "d3", 1),
        (9, "ada", "d4", 0),
        (10, "ada", "empty", 1),
        (11, "bob", "d5", 1),
    ],
    "archive": [
        (40, "ada", "t1", None),
        (41, "ada", "t2", 1),
        (42, "ada", "t3", None),
        (43, "bob", "t1", None),
    ],
    "rejects": [("d2", 1, "missing_author")],
}
EXPECTED_MESSAGES = [
    ("ada", "post t2", "Texas", "TX"),
    ("bob", "post t1", "Texas", "TX"),
]


@pytest.fixture
def data_dir(tmp_path):
    return write_tables(tmp_path, **SCRAPED_TABLES, **EXISTING_TABLES)


def create_incremental_load(spark, data_dir, **options):
    return IncrementalLoad(Warehouse(spark, data_dir, data_dir), **options)


def run(load):
    load.run(load.warehouse.read("run_listings"))
    return load


def read_loaded_tables(load):
    return {
        "ledger": collect_sorted(load.ledger.read()),
        "archive": collect_sorted(
            load.archive.read(), "archive_id", "subject", "tweet_id", "likes"
        ),
        "rejects": collect_sorted(
            load.rejects.read(), "dataset_id", "item_pos", "reason"
        ),
    }


def test_load_keeps_first_occurrences_and_is_idempotent(spark, data_dir):
    for _ in range(2):
        load = run(create_incremental_load(spark, data_dir))
        assert read_loaded_tables(load) == EXPECTED_TABLES
        assert collect_sorted(read_published_posts(load.topics)) == EXPECTED_MESSAGES


@pytest.mark.usefixtures("as_on_large_data")
@pytest.mark.parametrize(
    "max_broadcast", [100, 0], ids=["broadcast datasets", "joined datasets"]
)
def test_large_load_join_strategies_produce_same_output(
    spark, data_dir, monkeypatch, max_broadcast
):
    monkeypatch.setattr("postpulse.operators.items.MAX_NAMED_DATASETS", 0)
    monkeypatch.setattr("postpulse.operators.items.MAX_BROADCAST_KEYS", max_broadcast)
    load = run(create_incremental_load(spark, data_dir))
    assert read_loaded_tables(load) == EXPECTED_TABLES
    assert collect_sorted(read_published_posts(load.topics)) == EXPECTED_MESSAGES


@pytest.mark.parametrize("writes", [1, 2, 3, 4])
def test_load_recovers_from_interruption_after_any_write(spark, data_dir, writes):
    interrupted = create_incremental_load(spark, data_dir)
    completed_steps = list(
        islice(interrupted.writes(interrupted.warehouse.read("run_listings")), writes)
    )
    assert "marked done" not in completed_steps

    load = run(create_incremental_load(spark, data_dir))
    republished = EXPECTED_MESSAGES if completed_steps[-1] == "published" else []
    assert read_loaded_tables(load) == EXPECTED_TABLES
    assert collect_sorted(read_published_posts(load.topics)) == sorted(
        EXPECTED_MESSAGES + republished
    )


def test_streaming_ingest_matches_batch_load_and_resumes(spark, data_dir):
    assert ingest_on_arrival(spark, data_dir, data_dir).count() == 3
    assert ingest_on_arrival(spark, data_dir, data_dir).count() == 0
    load = create_incremental_load(spark, data_dir)
    assert read_loaded_tables(load) == EXPECTED_TABLES
    assert collect_sorted(read_published_posts(load.topics)) == EXPECTED_MESSAGES


def test_initial_load_creates_tables_and_applies_settings(spark, tmp_path):
    settings = LoadSettings(zone="UTC", apply_offset=True)
    load = create_incremental_load(
        spark, write_tables(tmp_path, **SCRAPED_TABLES), settings=settings
    )
    load.run()
    assert load.ledger.exists() and load.archive.exists()
    archived = collect_sorted(
        run(load).archive.read(), "archive_id", "tweet_id", "created_at"
    )
    assert archived == [
        (n, post, NOON) for n, post in enumerate(["t9", "t1", "t2", "t3", "t1"], 1)
    ]


def test_loads_pending_datasets_when_listing_is_malformed(spark, data_dir):
    load = create_incremental_load(spark, data_dir)
    load.run(make_df(spark, schemas.RUN_LISTING_SCHEMA, [(1, "ada", NOON, "<html>")]))
    assert collect_sorted(load.archive.read(), "tweet_id") == [("t1",), ("t2",)]


def test_datasets_are_discovered_once(spark, data_dir):
    counts = [
        ingest.discover_datasets(spark, data_dir, data_dir).count() for _ in range(2)
    ]
    assert counts == [4, 0]


def test_ledger_update_is_idempotent(spark, data_dir):
    for _ in range(2):
        ledger = ingest.ingest_update_ledger(spark, data_dir, data_dir)
        assert collect_sorted(ledger.drop("old_ledger_id")) == EXPECTED_TABLES["ledger"]


def test_next_load_skips_no_posts_after_ledger_update(spark, data_dir):
    expected = collect_sorted(ingest.ingest_posts(spark, data_dir))
    ingest.ingest_update_ledger(spark, data_dir, data_dir)
    assert (
        expected
        and collect_sorted(ingest.ingest_posts(spark, data_dir, data_dir)) == expected
    )
    assert list(
        Path(data_dir).glob("post_archive/*/batch=*/subject=ada/post_date=2024-04-01")
    )
