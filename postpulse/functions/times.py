"""Timestamp parsing, time zone conversion and formatting.

All timestamps are timezone-naive. Results are independent of the session time zone, except for
``processing_time``, which returns the current time in that zone.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from postpulse.functions.expressions import collection_literal

ARCHIVE_ZONE = "Asia/Ho_Chi_Minh"
SECONDS_PER_HOUR = 3600
SECONDS_PER_DAY = 24 * SECONDS_PER_HOUR

WEEKDAYS = ("mon", "tue", "wed", "thu", "fri", "sat", "sun")
MONTHS = (
    "jan",
    "feb",
    "mar",
    "apr",
    "may",
    "jun",
    "jul",
    "aug",
    "sep",
    "oct",
    "nov",
    "dec",
)

_YEAR = r"(?!0000)\d{4}"
_DATE = rf"{_YEAR}-\d\d-\d\d"
_TIME = r"\d\d:\d\d:\d\d"
# Mon Apr 01 10:15:30 +0000 2024; every field has a fixed position.
POST_TIME_PATTERN = (
    rf"(?i)\A(?:{'|'.join(WEEKDAYS)}) [a-z]{{3}} \d\d {_TIME} [+-]\d{{4}} {_YEAR}\z"
)
# 2024-04-01, 2024-04-01 10:15:30 or 2024-04-01T10:15:30.250+07:00.
ISO_TIME_PATTERN = rf"\A{_DATE}(?:[T ]{_TIME}(?:\.\d+)?(?:Z|[+-]\d\d:\d\d)?)?\z"
TIMESTAMP_PATTERN = rf"\A{_DATE} {_TIME}\z"


def parse_time(raw: Column, apply_offset: bool = False) -> Column:
    """Parse a post-format or ISO timestamp to second precision; null for any other format.

    The UTC offset is ignored by default. With ``apply_offset``, the result is converted to UTC.
    """
    text = F.trim(raw)
    parsed = (
        F.when(text.rlike(POST_TIME_PATTERN), _post_time_to_iso(text))
        .when(text.rlike(ISO_TIME_PATTERN), F.substring(text, 1, 19))
        .try_cast("timestamp_ntz")
    )
    return parsed - _parse_utc_offset(text) if apply_offset else parsed


def _post_time_to_iso(text: Column) -> Column:
    month_numbers = {
        month: f"-{number:02d}-" for number, month in enumerate(MONTHS, start=1)
    }
    month = F.lower(F.substring(text, 5, 3))
    year = F.substring(text, 27, 4)
    day_and_time = F.substring(text, 9, 11)
    month_number = F.try_element_at(
        collection_literal(month_numbers, "map<string, string>"), month
    )
    return F.concat(year, month_number, day_and_time)


def _parse_utc_offset(text: Column) -> Column:
    offset_text = F.regexp_extract(text, r"([+-]\d\d:?\d\d)(?: \d{4})?\z", 1)
    hhmm = F.coalesce(F.replace(offset_text, F.lit(":")).try_cast("int"), F.lit(0))
    return F.make_dt_interval(hours=(hhmm / 100).cast("int"), mins=hhmm % 100)


def to_local_time(utc: Column, zone: str = ARCHIVE_ZONE) -> Column:
    """Convert a UTC timestamp to local time in ``zone``, using the offset then in effect."""
    return F.convert_timezone(F.lit("UTC"), F.lit(zone), utc)


def to_archive_time(
    raw: Column, zone: str = ARCHIVE_ZONE, apply_offset: bool = False
) -> Column:
    """Parse a scraped timestamp as UTC and convert it to the archive time zone ``zone``."""
    return to_local_time(parse_time(raw, apply_offset), zone)


def to_utc_time(instant: Column) -> Column:
    """Convert a timezone-aware timestamp to a naive UTC timestamp."""
    return F.timestamp_add("MICROSECOND", F.unix_micros(instant), _epoch())


def format_time(time: Column) -> Column:
    """Format as ``yyyy-MM-dd HH:mm:ss``. Unlike ``date_format``, this is safe in a DST gap."""
    return F.substring(time.cast("string"), 1, 19)


def parse_formatted_time(text: Column) -> Column:
    """Parse the output of ``format_time``; null for other formats and invalid timestamps."""
    return F.when(text.rlike(TIMESTAMP_PATTERN), text).try_cast("timestamp_ntz")


def processing_time() -> Column:
    """Return the formatted timestamp of the current query or micro-batch, constant across rows."""
    return format_time(F.localtimestamp())


def seconds_between(start: Column, end: Column) -> Column:
    """Return the exact difference in seconds as a decimal; negative if ``end < start``."""
    return (end - start).cast("decimal(18, 6)")


def epoch_seconds(time: Column) -> Column:
    """Return seconds since 1970-01-01 00:00:00 as a decimal, without time zone conversion."""
    return seconds_between(_epoch(), time)


def _epoch() -> Column:
    return F.lit("1970-01-01").cast("timestamp_ntz")
