"""Tests for reports against hand-computed results, covering ties, nulls and boundary values."""

import math
from datetime import date

import pytest

from postpulse.catalog import discover_jobs
from tests.support import (
    NOON,
    after,
    geocoder_body,
    listing_body,
    score_payload,
    scraped_item,
    collect_sorted,
    write_tables,
)

HOUR, DAY = 3600, 86_400
# This model scores a text as positive if and only if it contains the word "good".
MODEL_ROW = (
    "current",
    [{"term": "good", "idf": 1.0}],
    [
        {"tree": 0, "node": 0, "term": "good", "threshold": 0.0, "low": 1, "high": 2},
        {"tree": 0, "node": 1, "leaf": -1.0},
        {"tree": 0, "node": 2, "leaf": 1.0},
    ],
)


@pytest.fixture
def report(spark, tmp_path):
    def run_report(name, **tables):
        data_dir = write_tables(
            tmp_path, lexicon=[], sentiment_models=[MODEL_ROW], **tables
        )
        rows = collect_sorted(discover_jobs()[name](spark, data_dir))
        return [
            tuple(pytest.approx(v) if isinstance(v, float) else v for v in row)
            for row in rows
        ]

    return run_report


def scores(*groups):
    """Build one score message per digit from (name, state, seconds after Monday noon, sentiment digits)."""
    payloads = [
        score_payload(after(seconds), name, state=state, sentiment=int(digit))
        for name, state, seconds, sentiment_digits in groups
        for digit in sentiment_digits
    ]
    return [
        (message_id, None, NOON, payload) for message_id, payload in enumerate(payloads)
    ]


def archive(columns, rows, **common_fields):
    return [
        {
            "archive_id": archive_id,
            "subject": "ada",
            **common_fields,
            **dict(zip(columns.split(), row)),
        }
        for archive_id, row in enumerate(rows)
    ]


CONTEST_SCORES = scores(
    ("ada", "Ohio", 0, "1111"),
    ("bob", "Ohio", 0, "0000"),
    ("ada", "Texas", 0, "10"),
    ("bob", "Texas", 0, "1100"),
    ("bob", "Utah", 0, "1"),
    ("ada", "Utah", 0, "1"),
    ("bob", "ohio", 0, "0"),
    ("bob", None, 0, "1"),
)


def test_state_leaders(report):
    assert report("state_leaders", sentiment_messages=CONTEST_SCORES) == [
        ("Ohio", "ada", "bob", 1.0, 1.0, math.sqrt(8)),
        ("Texas", "bob", "ada", 0.5, 0.0, 0.0),
        ("Utah", "ada", "bob", 1.0, 0.0, None),
        ("ohio", "bob", None, 0.0, None, None),
    ]


def test_electoral_projection(report):
    assert report("electoral_projection", sentiment_messages=CONTEST_SCORES) == [
        ("ada", 2, 17 + 6, 1, 17, 23 / 535),
        ("bob", 1, 40, 0, 0, 40 / 535),
    ]


def test_state_lead_changes(report):
    messages = scores(
        ("bob", "Ohio", 0, "10"),
        ("ada", "Ohio", 12 * HOUR - 1, "0"),
        ("ada", "Ohio", 12 * HOUR, "1"),
        ("ada", "Ohio", 2 * DAY, "1"),
        ("bob", "Ohio", 5 * DAY, "11"),
        ("cyd", None, 0, "1"),
    )
    assert report("state_lead_changes", sentiment_messages=messages) == [
        ("Ohio", date(2024, 4, 1), "bob", None, 0.5),
        ("Ohio", date(2024, 4, 2), "ada", "bob", 0.5),
        ("Ohio", date(2024, 4, 6), "bob", "ada", 0.75),
    ]


def test_weekly_state_swings(report):
    sunday_night, monday = -12 * HOUR - 1, -12 * HOUR
    messages = scores(
        ("ada", "Utah", sunday_night, "0"),
        ("ada", "Utah", monday, "100"),
        ("ada", "Ohio", sunday_night, "1"),
        ("ada", "Ohio", monday, "110"),
        ("ada", "Iowa", -14 * DAY, "0"),
        ("ada", "Iowa", 0, "1"),
    )
    assert report("weekly_state_swings", sentiment_messages=messages) == [
        ("ada", "Ohio", date(2024, 4, 1), 3, 1, -1 / 3, 1),
        ("ada", "Utah", date(2024, 4, 1), 3, 1, 1 / 3, 2),
    ]


def test_volume_spikes(report):
    messages = scores(
        ("above", "Ohio", 0, "0" * 39),
        ("above", None, DAY, "11110"),
        ("exactly triple", "Ohio", 0, "0" * 40),
        ("exactly triple", "Ohio", DAY, "11111"),
        ("too early", "Ohio", 0, "0"),
        ("too early", "Ohio", DAY - 1, "11111"),
        ("quiet", "Ohio", 0, "0"),
        ("quiet", "Ohio", DAY + HOUR, "00000"),
        ("quiet", "Ohio", 9 * DAY, "1111"),
    )
    assert report("volume_spikes", sentiment_messages=messages) == [
        ("above", after(DAY), 5, 39 / 24, 0.8),
        ("quiet", after(DAY + HOUR), 5, 0.0, 0.0),
    ]


def test_author_location_history(report):
    rows = [("u", after(9), "Ohio"), ("u", NOON, "Ohio"), ("u", after(1), "Ohio")]
    rows += [
        ("u", after(5), None),
        ("u", after(5), ""),
        ("u", None, "Utah"),
        (None, NOON, "Iowa"),
    ]
    posts = archive("user_id created_at user_location", rows)
    assert report("author_location_history", post_archive=posts) == [
        ("u", 1, "Ohio", NOON, after(5), 2),
        ("u", 2, None, after(5), after(5), 1),
        ("u", 3, "", after(5), after(9), 1),
        ("u", 4, "Ohio", after(9), None, 1),
    ]


def test_location_hotspots(report):
    rows = (
        [("-0.01", "0.25")] * 3
        + [("0", "0.24")] * 4
        + [("0.25", "0")] * 2
        + [("0.5", "0")] * 3
    )
    rows += [("90.1", "0"), ("1e0", "0"), (None, "0")] * 3
    assert report(
        "location_hotspots", post_archive=archive("latitude longitude", rows)
    ) == [
        (-1, 1, 3, -1, 1, 2, 7),
        (0, 0, 4, -1, 1, 2, 7),
        (2, 0, 3, 2, 0, 1, 3),
    ]


def test_ingest_funnel(report):
    items = [
        scraped_item("d1", 0, "a"),
        scraped_item("d1", 0, "a"),
        scraped_item("d1", 1, "old"),
    ]
    items += [scraped_item("d1", 2, "b", author=None), scraped_item("d2", 0, "a")]
    items += [scraped_item("d2", 1, "b", author={"location": "Oslo"})]
    items += [scraped_item("d2", 2, "c", author={}), scraped_item("failed", 0, "d")]
    places = {"Austin": "Austin, Texas, United States", "Oslo": "Oslo, Norway"}
    funnel = report(
        "ingest_funnel",
        run_listings=[(1, "ada", NOON, listing_body("d2", "empty", "failed"))],
        dataset_ledger=[(1, "ada", "d1", 0)],
        dataset_fetches=[
            (dataset_id, NOON, 200) for dataset_id in ("d1", "d2", "empty")
        ],
        scraped_posts=items,
        post_archive=archive("tweet_id", [("old",), ("old",)]),
        geocoder_responses=[
            (query, 200, geocoder_body(name)) for query, name in places.items()
        ],
    )
    assert funnel == [
        ("ada", "d1", 3, 1, 1, 0, 1, 1, 1),
        ("ada", "d2", 3, 0, 0, 1, 2, 1, 0),
        ("ada", "empty", 0, 0, 0, 0, 0, 0, 0),
    ]


def test_pending_datasets(report):
    entries = [
        ("ready", 0),
        ("ready", 0),
        ("timeout", 0),
        ("new", 0),
        ("done", 1),
        ("odd", None),
    ]
    pending = report(
        "pending_datasets",
        dataset_ledger=[
            (entry_id, "ada", *entry) for entry_id, entry in enumerate(entries)
        ],
        dataset_fetches=[("ready", NOON, 200), ("timeout", NOON, None)],
        scraped_posts=[scraped_item("ready", pos, "a") for pos in (0, 0, 1)]
        + [scraped_item("done", 0, "b")],
    )
    assert pending == [
        ("ada", "new", 3, "download", None, 0),
        ("ada", "ready", 0, "load", 200, 2),
        ("ada", "timeout", 2, "retry", None, 0),
    ]


def test_account_age_sentiment(report):
    rows = [("u", after(-30 * DAY + 1), "good"), ("u", NOON, "bad")]
    rows += [("v", after(-30 * DAY), "good")]
    rows += [("w", after(1), "bad"), (None, None, "bad"), ("x", NOON, None)]
    posts = archive("user_id user_join_date tweet", rows, created_at=NOON)
    assert report("account_age_sentiment", post_archive=posts) == [
        ("ada", None, 2, 1, 0.0),
        ("ada", 0, 2, 1, 0.5),
        ("ada", 30, 1, 1, 1.0),
    ]


def test_campaign_adjusted_sentiment(report):
    texts = zip(["good day", "GOOD day!!", "goood, day", "bad day", None])
    posts = archive("tweet", texts, country="United States", state_2="Ohio")
    expected = [("ada", "Ohio", 4, 2, 0.75, 0.5, 0.25)]
    assert report("campaign_adjusted_sentiment", post_archive=posts) == expected


def test_edited_posts(report):
    items = [
        ("late", 0, "a", "bad"),
        ("early", 0, "a", "good"),
        ("early", 1, "a", None),
    ]
    items += [("early", 2, "b", "good"), ("failed", 0, "b", "bad")]
    items += [
        ("early", 3, "c", "good"),
        ("early", 4, "c", "bad"),
        ("late", 1, "c", "good"),
    ]
    edited = report(
        "edited_posts",
        scraped_posts=[
            scraped_item(*identifiers, text=text) for *identifiers, text in items
        ],
        dataset_fetches=[
            ("early", NOON, 200),
            ("late", after(1), 200),
            ("failed", after(2), 500),
        ],
    )
    assert edited == [
        ("ada", "a", 2, "good", "bad", 1, 0),
        ("ada", "c", 2, "good", "good", 1, 1),
    ]


def test_explain_archive_scores(report):
    posts = archive("tweet", zip(["good", "bad", "", "bad", None]))
    assert report("explain_archive_scores", post_archive=posts) == [
        (0, None, -0.5),
        (0, "good", 1.5),
        *((archive_id, None, -1.0) for archive_id in (1, 2, 3)),
    ]
