"""Strict ISO 8601 parsing and UTC arithmetic, independent of the session time zone."""

from datetime import timedelta

from pyspark.sql import Column
from pyspark.sql import functions as F

from feedgate.functions.numbers import floor_divide

MICROSECOND = timedelta(microseconds=1)
MILLISECOND = timedelta(milliseconds=1)
SECOND = timedelta(seconds=1)
MINUTE = timedelta(minutes=1)
HOUR = timedelta(hours=1)
DAY = timedelta(days=1)

_DATE = r"(?!0000)\d{4}-\d\d-\d\d"
_ZONE = r"(?:Z|[+-]\d\d:\d\d)"
DATE_PATTERN = rf"\A{_DATE}\z"
TIMESTAMP_PATTERN = (
    rf"\A({_DATE})(?:[T ](\d\d(?::\d\d(?::\d\d(?:\.\d++)?)?)?)({_ZONE})?)?\z"
)
_FULL_TIMESTAMP_PATTERN = rf"\A{_DATE}[T ]\d\d:\d\d:\d\d(?:\.\d++)?{_ZONE}\z"


def parse_date(text: Column) -> Column:
    """Parse `YYYY-MM-DD`, returning null if invalid. A plain cast would also accept `2025-4`."""
    return F.when(text.rlike(DATE_PATTERN), text.try_cast("date"))


def parse_timestamp(text: Column) -> Column:
    """Parse a date with an optional time and offset as a timestamp, returning null if invalid.

    Missing time components default to zero and a missing offset defaults to UTC. Fractional
    seconds are truncated to microseconds.
    """
    day, time, zone = (
        F.regexp_extract(text, TIMESTAMP_PATTERN, group) for group in (1, 2, 3)
    )
    time_padding = F.substring(F.lit("00:00:00"), F.length(time) + 1, 8)
    normalized = F.concat(
        day, F.lit("T"), time, time_padding, F.when(zone == "", "Z").otherwise(zone)
    )
    return (
        F.when(text.rlike(_FULL_TIMESTAMP_PATTERN), text)
        .when(text.rlike(TIMESTAMP_PATTERN), normalized)
        .try_cast("timestamp")
    )


def elapsed(start: Column | str, end: Column | str, unit: timedelta = SECOND) -> Column:
    """Return the time from `start` to `end` in whole units, rounded toward negative infinity."""
    return floor_divide(F.unix_micros(end) - F.unix_micros(start), unit // MICROSECOND)


def add_duration(timestamp: Column | str, duration: timedelta) -> Column:
    """Add a fixed duration to a timestamp, unaffected by daylight saving time."""
    return F.timestamp_micros(F.unix_micros(timestamp) + duration // MICROSECOND)


def window_start(timestamp: Column | str, duration: timedelta) -> Column:
    """Return the start of the UTC-aligned tumbling window containing the timestamp."""
    micros = F.unix_micros(timestamp)
    return F.timestamp_micros(micros - F.pmod(micros, F.lit(duration // MICROSECOND)))


def utc_date(timestamp: Column | str) -> Column:
    """Return the UTC date of the timestamp."""
    days = floor_divide(F.unix_micros(timestamp), DAY // MICROSECOND)
    return F.date_from_unix_date(days.cast("int"))


def format_utc_timestamp(timestamp: Column | str) -> Column:
    """Format a timestamp as `YYYY-MM-DDThh:mm:ssZ`, truncating fractional seconds."""
    seconds = floor_divide(F.unix_micros(timestamp), SECOND // MICROSECOND)
    utc_ntz = F.timestamp_add(
        "SECOND", seconds, F.lit("1970-01-01").cast("timestamp_ntz")
    )
    return F.concat(
        F.replace(utc_ntz.cast("string"), F.lit(" "), F.lit("T")), F.lit("Z")
    )
