from datetime import date, datetime, timedelta

import pytest
from pyspark.sql import functions as F

from sluice.functions.times import (
    subtract_duration,
    now,
    parse_timestamp,
    seconds_between,
    utc_date,
)
from sluice.sources.rows import from_rows
from tests.support import assert_same_rows, collect_sorted_rows, utc

VALID_TIMESTAMPS = {
    "2025-03-10T23:30:00Z": utc(2025, 3, 10, 23, 30),
    "2025-03-10T23:30:00": utc(2025, 3, 10, 23, 30),
    "2025-03-10T23:30:00.5-01:00": utc(2025, 3, 11, 0, 30, 0, 500_000),
    "2025-03-10T02:00:00.000001+05:30": utc(2025, 3, 9, 20, 30, 0, 1),
    "1969-12-31T23:59:59.999999Z": utc(1969, 12, 31, 23, 59, 59, 999_999),
}
INVALID_TIMESTAMPS = [
    *(None, "", "pending", "2025-03-10", "2025-03-10 23:30:00", "2025-03-10T23:30Z"),
    *("2025-02-30T00:00:00Z", "2025-03-10T24:00:00Z", "2025-03-10T23:59:60Z"),
    *(
        "2025-03-10T23:30:00.1234567Z",
        "2025-03-10T23:30:00+0100",
        "2025-03-10T23:30:00Z\n",
    ),
]


def test_parses_timestamps_and_derives_utc_dates(spark):
    df = from_rows(
        spark,
        ((text,) for text in [*VALID_TIMESTAMPS, *INVALID_TIMESTAMPS]),
        "text string",
    )
    timestamp_col = parse_timestamp(F.col("text"))
    expected = [
        (text, timestamp, timestamp.date())
        for text, timestamp in VALID_TIMESTAMPS.items()
    ]
    expected += [(text, None, None) for text in INVALID_TIMESTAMPS]
    assert_same_rows(
        df.select("text", timestamp_col, utc_date(timestamp_col)), expected
    )


def test_durations_are_exact_across_dst_transition(spark):
    end = now(utc(2025, 4, 8))
    start = subtract_duration(end, timedelta(days=7, microseconds=999_999))
    actual = collect_sorted_rows(
        spark.range(1).select(utc_date(start), seconds_between(start, end))
    )
    assert actual == [(date(2025, 3, 31), 7 * 86_400)]


def test_now_rejects_naive_datetime(spark):
    with pytest.raises(ValueError, match="time zone"):
        now(datetime(2025, 3, 17))
