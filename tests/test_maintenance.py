"""Outputs and idempotency of the repair and export jobs."""

import pytest
from pyspark.sql import functions as F
from postpulse.operators.items import get_downloaded_items
from postpulse.plans import authors, history, staging, topic_tables
from postpulse.sources.warehouse import Warehouse
from tests.support import NOON, score_payload, collect_sorted, write_tables


@pytest.fixture
def warehouse(spark, odd_dir, tmp_path):
    return Warehouse(spark, odd_dir, str(tmp_path))


@pytest.fixture
def run(spark, odd_dir, tmp_path):
    return lambda job: job(spark, odd_dir, str(tmp_path))


def read_first_snapshot(warehouse, name):
    return warehouse.spark.read.parquet(warehouse.out.path(f"{name}/snapshot-000001"))


def read_archive_without_columns(warehouse, *columns):
    return collect_sorted(warehouse.read("post_archive").drop(*columns))


def test_scores_are_stored_for_empty_long_and_special_character_names(spark, tmp_path):
    names = ["", "ada", "x" * 300, "é/\x00" * 50]
    messages = [
        (n, None, NOON, score_payload(NOON, name)) for n, name in enumerate(names)
    ]
    data_dir = write_tables(tmp_path, sentiment_messages=messages)
    assert collect_sorted(
        topic_tables.decode_sentiment_messages(spark, data_dir), "name"
    ) == [*zip(names)]


def test_profile_upsert_is_idempotent(warehouse, run):
    initial_profiles = collect_sorted(run(authors.author_profiles))
    profiles = warehouse.output("author_profiles", authors.STORED_PROFILE_SCHEMA)
    items = get_downloaded_items(
        warehouse.read("scraped_posts"), warehouse.read("dataset_fetches")
    )
    authors.upsert_scraped_profiles(profiles, items)
    assert collect_sorted(profiles.read()) == initial_profiles


def test_every_item_is_accepted_or_quarantined(warehouse, run):
    run(staging.quarantine_bad_items)
    quarantined = read_first_snapshot(warehouse, "quarantined_items").drop("reason")
    items = warehouse.read("scraped_posts").distinct()
    combined = read_first_snapshot(warehouse, "accepted_items").unionByName(quarantined)
    assert combined.count() == items.count() and combined.exceptAll(items).isEmpty()


def test_undecodable_posts_are_quarantined_with_raw_payload(warehouse, run):
    invalid_posts = run(topic_tables.decode_post_messages).filter("outcome != 'ok'")
    raw_messages = warehouse.read("post_messages").join(
        invalid_posts, "message_id", "semi"
    )
    assert collect_sorted(
        read_first_snapshot(warehouse, "quarantined_posts").drop("outcome")
    ) == collect_sorted(raw_messages)


def test_every_sentiment_message_is_decoded_or_quarantined(warehouse, run, tmp_path):
    scores = run(topic_tables.decode_sentiment_messages)
    invalid_messages = warehouse.read("sentiment_messages").join(
        scores, "message_id", "anti"
    )
    assert collect_sorted(
        read_first_snapshot(warehouse, "quarantined_scores")
    ) == collect_sorted(invalid_messages)
    assert (
        tmp_path / "scores/snapshot-000001/name_key=ada/score_date=2024-03-10"
    ).is_dir()


def test_invalid_and_textless_history_records_are_quarantined(warehouse, run):
    validation_counts = (
        run(history.validate_history).groupBy("verdict").agg(F.sum("records"))
    )
    invalid_counts = (
        read_first_snapshot(warehouse, "flawed_history").groupBy("verdict").count()
    )
    assert collect_sorted(invalid_counts) == collect_sorted(
        validation_counts.filter("verdict != 'ok'")
    )
    run(history.score_history)
    assert (
        read_first_snapshot(warehouse, "textless_history").count()
        == dict(collect_sorted(invalid_counts))["no_text"]
    )
