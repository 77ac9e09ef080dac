"""Timestamp and UTC date helpers. All results are independent of the session time zone."""

from datetime import UTC, date, datetime, time

from pyspark.sql import Column
from pyspark.sql import functions as F

MINUTE = 60
HOUR = 60 * MINUTE
DAY = 24 * HOUR
MICROS_PER_SECOND = 1_000_000

# Regex components of an ISO 8601 timestamp.
_DATE_PATTERN = r"\d{4}-\d\d-\d\d"
_HOUR_MINUTE_PATTERN = r"[T ]\d\d:\d\d"
_SECONDS_PATTERN = r":\d\d(?:\.\d+)?"
_TIMEZONE_PATTERN = r"(?:Z|[+-]\d\d(?::?\d\d)?)"


def parse_instant(text: Column) -> Column:
    """Parse an ISO 8601 date or datetime, defaulting to UTC; return null for any other input.

    A plain cast would also accept ``2024`` or ``12:30`` and would use the session time zone when
    there is no offset, so the input is validated first and any missing time or zone is filled in.
    """
    time_padding = F.substr(F.lit("T00:00:00"), F.length(text) - 9)
    is_complete = text.rlike(
        rf"\A{_DATE_PATTERN}{_HOUR_MINUTE_PATTERN}{_SECONDS_PATTERN}{_TIMEZONE_PATTERN}\z"
    )
    normalized = (
        F.when(_has_standard_iso_format(text) | is_complete, text)
        .when(
            text.rlike(
                rf"\A{_DATE_PATTERN}(?:{_HOUR_MINUTE_PATTERN}(?:{_SECONDS_PATTERN})?)?\z"
            ),
            F.concat(text, time_padding, F.lit("Z")),
        )
        .when(
            text.rlike(
                rf"\A{_DATE_PATTERN}{_HOUR_MINUTE_PATTERN}{_TIMEZONE_PATTERN}\z"
            ),
            F.overlay(text, F.lit(":00"), 17, 0),
        )
    )
    return F.try_to_timestamp(normalized)


def _has_standard_iso_format(text: Column) -> Column:
    """Whether a text has the marks of ``2024-02-03T04:05:06.789Z``, as nearly all do.

    Between these marks the cast accepts nothing but ISO 8601, which spares the regular expression.
    """
    # Cast to binary: bytes can be indexed directly, while character offsets require a scan.
    text_bytes = text.cast("binary")
    delimiters = F.concat(*(F.substring(text_bytes, pos, 1) for pos in (5, 11, 20, -1)))
    return (delimiters == F.lit(b"-T.Z")) & F.substring(text_bytes, -2, 1).between(
        F.lit(b"0"), F.lit(b"9")
    )


def from_utc_clock(clock: Column) -> Column:
    """Convert a ``timestamp_ntz`` to a timestamp, interpreting it as UTC."""
    return F.concat(clock.cast("string"), F.lit("Z")).cast("timestamp")


def time_bucket(timestamp: Column | str, seconds: int) -> Column:
    """Return the bucket index of ``timestamp``, using buckets of ``seconds`` since the epoch."""
    return F.floor(F.unix_seconds(timestamp) / seconds)


def utc_day(timestamp: Column | str) -> Column:
    """Return the UTC date of a timestamp."""
    return F.date_from_unix_date(time_bucket(timestamp, DAY).cast("int"))


def utc_week(timestamp: Column | str) -> Column:
    """Return the Monday of a timestamp's UTC week."""
    return F.trunc(utc_day(timestamp), "week")


def utc_month(timestamp: Column | str) -> Column:
    """Return the first day of a timestamp's UTC month."""
    return F.trunc(utc_day(timestamp), "month")


def utc_midnight(day: date) -> Column:
    """Return the start of ``day`` in UTC as a timestamp literal."""
    return F.lit(datetime.combine(day, time(), UTC))


def micros_between(start: Column | str, end: Column | str) -> Column:
    """Return the elapsed microseconds from ``start`` to ``end``."""
    return F.unix_micros(end) - F.unix_micros(start)
