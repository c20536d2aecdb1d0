"""Strict date and timestamp parsing, and date arithmetic independent of the session time zone."""

from __future__ import annotations

from datetime import UTC, datetime, timedelta

from pyspark.sql import Column
from pyspark.sql import functions as F

# The ISO 8601 formats used by the feeds. Spark's casts also accept partial and padded forms.
_DATE = r"(?!0000)\d{4}-\d{2}-\d{2}"
_LOCAL_TIME = _DATE + r"T\d{2}:\d{2}:\d{2}(?:\.\d{1,6})?"
_OFFSET = r"(?:Z|[+-]\d{2}:\d{2})"

EPOCH = datetime(1970, 1, 1, tzinfo=UTC)

_SECONDS_PER_DAY = 86_400
_MICROS_PER_SECOND = 1_000_000


def parse_date(text: Column) -> Column:
    """Parse a date in strict ``yyyy-MM-dd`` format, or return null if invalid."""
    return F.when(text.rlike(rf"\A{_DATE}\z"), text.try_cast("date"))


def parse_timestamp(text: Column) -> Column:
    """Parse an ISO 8601 timestamp, or return null if invalid. A missing offset means UTC."""
    with_offset = F.when(text.rlike(rf"\A{_LOCAL_TIME}{_OFFSET}\z"), text).when(
        text.rlike(rf"\A{_LOCAL_TIME}\z"), F.concat(text, F.lit("Z"))
    )
    return with_offset.try_cast("timestamp")


def utc_date(timestamp: Column | str) -> Column:
    """Return the UTC date of a timestamp."""
    return F.date_from_unix_date(
        F.floor(F.unix_seconds(timestamp) / _SECONDS_PER_DAY).cast("int")
    )


def seconds_between(start: Column, end: Column) -> Column:
    """Return the number of whole seconds elapsed from ``start`` to ``end``."""
    micros = F.unix_micros(end) - F.unix_micros(start)
    return F.call_function("div", micros, F.lit(_MICROS_PER_SECOND))


def subtract_duration(timestamp: Column, duration: timedelta) -> Column:
    """Subtract exactly ``duration`` from a timestamp, regardless of daylight saving transitions."""
    return F.timestamp_micros(
        F.unix_micros(timestamp) - duration // timedelta(microseconds=1)
    )


def epoch_micros(clock: datetime | None = None) -> int:
    """Return ``clock`` (by default the current time) as microseconds since the Unix epoch."""
    return ((clock or datetime.now(UTC)) - EPOCH) // timedelta(microseconds=1)


def now(clock: datetime | None = None) -> Column:
    """Return the processing time: the current timestamp, or a fixed ``clock`` for reproducible runs."""
    if clock is None:
        return F.current_timestamp()
    if clock.tzinfo is None:
        raise ValueError("The clock needs a time zone")
    return F.lit(clock)
