"""Tests for timestamp parsing, time zone conversion and formatting."""

from datetime import datetime, timezone
from zoneinfo import ZoneInfo

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from postpulse.functions import times
from tests.support import evaluate

ARCHIVE_TIME_CASES = {
    "Mon Apr 01 10:15:30 +0000 2024": "2024-04-01 17:15:30",
    "Sun Dec 31 17:00:00 +0000 2023": "2024-01-01 00:00:00",
    "Mon Apr 01 10:15:30 -0500 2024": "2024-04-01 17:15:30",
    " fri APR 01 10:15:30 +0000 2024 ": "2024-04-01 17:15:30",
    "Thu Jan 01 00:00:00 +0000 1970": "1970-01-01 08:00:00",
    "2024-02-28T20:00:00.999Z": "2024-02-29 03:00:00",
    "2024-04-01T10:15:30+07:00": "2024-04-01 17:15:30",
    "2024-03-10 02:30:00": "2024-03-10 09:30:00",
    "2024-03-09 19:30:00": "2024-03-10 02:30:00",
    "2024-04-01": "2024-04-01 07:00:00",
    "Fri Feb 30 10:15:30 +0000 2024": None,
    "2024-04-01 24:00:00": None,
    "2024-04-01 10:15:60": None,
    "2024-04-01 10:15": None,
    "2024": None,
    "not a date": None,
    "": None,
    None: None,
}


@pytest.fixture(scope="module")
def converted(spark):
    results = evaluate(
        spark,
        lambda raw: times.format_time(times.to_archive_time(raw)),
        ARCHIVE_TIME_CASES,
    )
    return dict(zip(ARCHIVE_TIME_CASES, results))


@pytest.mark.parametrize("raw", ARCHIVE_TIME_CASES)
def test_archive_time(converted, raw):
    assert converted[raw] == ARCHIVE_TIME_CASES[raw]


def test_parse_time_can_apply_utc_offsets(spark):
    raw = [
        "Mon Apr 01 10:15:30 -0530 2024",
        "2024-04-01T15:15:30-00:30",
        "2024-04-01 15:45:30",
    ]
    parsed = evaluate(
        spark, lambda text: times.parse_time(text, apply_offset=True), raw
    )
    assert parsed == [datetime(2024, 4, 1, 15, 45, 30)] * 3


@settings(max_examples=5, deadline=None, database=None, derandomize=True)
@given(
    st.lists(st.datetimes(datetime(1971, 1, 1), datetime(2024, 12, 31)), min_size=30)
)
def test_time_zone_conversion_matches_zoneinfo(spark, timestamps):
    zone = "Europe/London"
    timestamps = [ts.replace(microsecond=0, tzinfo=timezone.utc) for ts in timestamps]
    raw = [ts.strftime("%a %b %d %H:%M:%S %z %Y") for ts in timestamps]
    expected = [ts.astimezone(ZoneInfo(zone)).replace(tzinfo=None) for ts in timestamps]
    assert (
        evaluate(spark, lambda text: times.to_archive_time(text, zone), raw) == expected
    )


def test_epoch_seconds_ignores_session_daylight_saving(spark):
    timestamps = [datetime(2024, 3, 10, 1), datetime(2024, 3, 10, 4, 0, 0, 500_000)]
    start_seconds, end_seconds = evaluate(
        spark, times.epoch_seconds, timestamps, "timestamp_ntz"
    )
    assert end_seconds - start_seconds == 3 * 3600 + 0.5
