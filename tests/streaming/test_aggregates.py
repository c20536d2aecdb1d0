import random
from dataclasses import replace
from datetime import timedelta

import pytest
from pyspark.sql import functions as F

from sluice.sources.landing import Landing
from sluice.streaming.aggregates import (
    append_closed_windows,
    merge_changed_groups,
    overwrite_all_groups,
    tumbling_windows,
)
from sluice.streaming.lateness import log_late_rows
from sluice.tables.table import Table
from tests.faults import crash_after_renames
from tests.support import assert_same_rows, land


@pytest.fixture
def stream_settings(stream_settings):
    return replace(stream_settings, state_partitions=2)


@pytest.fixture
def table(spark, tmp_path):
    return Table(spark, str(tmp_path / "table"))


def _lines(spark, inbox, max_files=None):
    return Landing(str(inbox), max_files=max_files).stream(spark, "text")


def _minutes_to_timestamp(minutes_col):
    return F.timestamp_seconds(minutes_col.try_cast("int") * 60)


@pytest.mark.parametrize("mode", ["update", "complete"])
def test_aggregates_recover_from_restarts_and_crash_after_write(
    spark, inbox, table, stream_settings, mode
):
    counts_df = _lines(spark, inbox).groupBy("value").count()

    def run_stream():
        if mode == "update":
            return merge_changed_groups(
                counts_df, table, ["value"], stream_settings
            ).finish()
        return overwrite_all_groups(counts_df, table, stream_settings).finish()

    land(inbox, "1", ["a", "b", "a"])
    run_stream()
    land(inbox, "2", ["a", "c"])
    assert crash_after_renames(2, run_stream)
    run_stream()
    land(inbox, "3", ["c"])
    run_stream()
    assert_same_rows(table.read(), [("a", 3), ("b", 1), ("c", 2)])


def test_closed_windows_are_appended_once_and_ignore_late_rows(
    spark, inbox, table, stream_settings
):
    events_df = _lines(spark, inbox).select(
        _minutes_to_timestamp(F.col("value")).alias("at")
    )
    hourly_counts_df = tumbling_windows(
        events_df, "at", "1 hour", "2 hours", [], [F.count("*").alias("n")]
    )
    runs = [
        (["60", "119", "120", "unreadable", "239"], []),
        (["61", "240"], [(1, 3)]),
        (["62", "121", "300"], [(1, 3), (2, 2)]),
    ]
    for index, (minutes, expected_windows) in enumerate(runs):
        land(inbox, str(index), minutes, index)
        run = append_closed_windows(hourly_counts_df, table, stream_settings).finish()
        hour = (F.unix_seconds("window_start") / 3600).cast("int")
        assert_same_rows(table.read().select(hour, "n"), expected_windows)
    (state_operator,) = run.query.lastProgress.stateOperators
    assert (state_operator.numRowsTotal, state_operator.numShufflePartitions) == (3, 2)


def test_tumbling_windows_support_pre_epoch_timestamps(
    spark, inbox, table, stream_settings
):
    land(inbox, "1", ["-1441", "-1", "0", "500"])
    events_df = _lines(spark, inbox).select(
        _minutes_to_timestamp(F.col("value")).alias("at")
    )
    windows_df = tumbling_windows(
        events_df,
        "at",
        "7 minutes",
        "1 hour",
        [],
        [F.count("*").alias("n")],
        before_1970=True,
    )
    append_closed_windows(windows_df, table, stream_settings).finish()
    minute = (F.unix_seconds("window_start") / 60).cast("int")
    assert_same_rows(table.read().select(minute, "n"), [(-1442, 1), (-7, 1), (0, 1)])


@pytest.mark.parametrize("max_files", [1, None])
def test_late_row_detection_is_independent_of_batching_and_restarts(
    spark, inbox, table, stream_settings, max_files
):
    rng = random.Random(5)
    rows = [(n // 25, rng.choice([None, n + rng.randrange(90), n])) for n in range(100)]
    expected = []
    for arrival_time, event_time in rows:
        prior_event_times = [t for a, t in rows if a < arrival_time and t is not None]
        if (
            prior_event_times
            and event_time is not None
            and event_time < max(prior_event_times) - 30
        ):
            expected.append(
                (
                    arrival_time * 60,
                    event_time * 60,
                    (max(prior_event_times) - 30 - event_time) * 60,
                )
            )

    fields = F.split("value", " ")
    stream_df = _lines(spark, inbox, max_files).select(
        _minutes_to_timestamp(fields[0]).alias("arrival"),
        _minutes_to_timestamp(fields[1]).alias("time"),
    )
    # Rows with the same arrival time are split across files.
    for index, start in enumerate(range(0, 100, 17)):
        land(
            inbox, str(index), (f"{a} {t}" for a, t in rows[start : start + 17]), index
        )
        if index in (1, 5):
            log_late_rows(
                stream_df,
                "arrival",
                "time",
                timedelta(minutes=30),
                table,
                stream_settings,
            ).finish()
    actual_df = table.read().select(
        F.unix_seconds("arrival"), F.unix_seconds("time"), "seconds_late"
    )
    assert expected
    assert_same_rows(actual_df, expected)
