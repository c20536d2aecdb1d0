from dataclasses import replace

import pytest

from sluice.sources.formats import read_folder
from sluice.sources.landing import Landing, file_name
from sluice.streaming.files import (
    make_append_writer,
    export_stream,
    stream_files,
    stream_table_appends,
    ingest_files,
)
from sluice.streaming.run import (
    AVAILABLE_NOW,
    DEFAULT_TRIGGER,
    ONCE,
    StreamSettings,
    every,
    await_all_streams,
    stream_status,
)
from sluice.tables.compaction import AutoCompaction
from sluice.tables.table import Table
from tests.faults import SimulatedCrash
from tests.support import assert_same_rows, land


def _read_values(table):
    return sorted(value for (value,) in table.read().select("value").collect())


def _collect_batches(spark, landing, settings):
    batches = []

    def record_batch(batch):
        batches.append(
            "".join(
                sorted({name for (name,) in batch.rows.select(file_name()).collect()})
            )
        )

    stream_files(spark, landing, "text", record_batch, settings).finish()
    return batches


@pytest.fixture
def table(spark, tmp_path):
    return Table(spark, str(tmp_path / "table"))


def test_ingests_each_file_exactly_once_regardless_of_age(
    inbox, table, stream_settings
):
    for name, second in [("new", 0), ("a year older", -365 * 86_400)]:
        land(inbox, f"deep/down/{name}", [name], second)
        for _ in range(2):
            ingest_files(Landing(str(inbox)), "text", table, stream_settings).finish()
    assert _read_values(table) == ["a year older", "new"]


def test_new_checkpoint_reprocesses_files(tmp_path, inbox, table):
    land(inbox, "a", ["line"])
    for name in ("one", "two"):
        ingest_files(
            Landing(str(inbox)), "text", table, StreamSettings(str(tmp_path / name))
        ).finish()
    assert _read_values(table) == ["line", "line"]


@pytest.mark.parametrize(
    ("cap", "schedule", "expected"),
    [
        ({"max_files": 2}, AVAILABLE_NOW, ["de", "bc", "a"]),
        ({"max_files": 2}, DEFAULT_TRIGGER, ["de", "bc", "a"]),
        ({"max_files": 2}, every("200 milliseconds"), ["de", "bc", "a"]),
        ({"max_files": 2}, ONCE, ["abcde"]),
        ({"max_bytes": "1k"}, AVAILABLE_NOW, ["e", "d", "abc"]),
    ],
)
def test_processes_oldest_files_first_within_batch_limit(
    spark, inbox, stream_settings, cap, schedule, expected
):
    for second, name in enumerate("edcba"):
        land(inbox, name, ["x" * (5000 if name == "d" else 300)], second)
    settings = replace(stream_settings, schedule=schedule)
    assert _collect_batches(spark, Landing(str(inbox), **cap), settings) == expected
    assert spark.streams.active == []


def test_preexisting_files_stay_excluded_across_restarts(spark, inbox, stream_settings):
    landing = Landing(str(inbox), include_existing=False)
    land(inbox, "m", ["skipped"], second=5)
    assert _collect_batches(spark, landing, stream_settings) == []
    for name, second in [("a", 1), ("z", 9)]:
        land(inbox, name, ["taken"], second)
        assert _collect_batches(spark, landing, stream_settings) == [name]


def test_new_files_use_default_batch_size_when_no_limit_is_set(
    spark, inbox, stream_settings, monkeypatch
):
    monkeypatch.setattr("sluice.streaming.files.FILES_PER_WAVE", 1)
    landing = Landing(str(inbox), include_existing=False)
    assert _collect_batches(spark, landing, stream_settings) == []
    for second, name in enumerate("abc"):
        land(inbox, name, ["taken"], second)
    assert _collect_batches(spark, landing, stream_settings) == ["a", "b", "c"]


def test_batch_replay_after_compaction_is_idempotent(
    spark, inbox, table, stream_settings
):
    for second in range(5):
        land(inbox, str(second), [str(second)], second)
    landing = Landing(str(inbox), max_files=1)
    append_batch = make_append_writer(table, AutoCompaction(2))
    batch_file_counts = []

    def append_and_crash_once(batch):
        append_batch(batch)
        batch_file_counts.append((batch.number, len(table.file_names())))
        if len(batch_file_counts) == 3:
            raise SimulatedCrash

    with pytest.raises(SimulatedCrash):
        stream_files(
            spark, landing, "text", append_and_crash_once, stream_settings
        ).finish()
    stream_files(
        spark, landing, "text", append_and_crash_once, stream_settings
    ).finish()
    assert batch_file_counts == [(0, 1), (1, 2), (2, 1), (2, 1), (3, 2), (4, 1)]
    assert _read_values(table) == list("01234")


def test_streams_table_appends_incrementally(spark, tmp_path, table, stream_settings):
    source = Table(spark, str(tmp_path / "source"), ["part"]).create(
        "part string, value bigint"
    )
    stream_table_appends(source, make_append_writer(table), stream_settings).finish()
    for start in (0, 2):
        source.append(
            spark.range(start, start + 2).selectExpr("'007' AS part", "id AS value")
        )
        source.stage(source.read())
        stream_table_appends(
            source, make_append_writer(table), stream_settings
        ).finish()
    assert_same_rows(
        table.read().select("part", "value"), [("007", n) for n in range(4)]
    )


@pytest.mark.parametrize("file_format", ["parquet", "orc", "json", "csv"])
def test_export_resumes_without_duplicates(
    spark, tmp_path, inbox, stream_settings, file_format
):
    stream_df = Landing(str(inbox)).stream(spark, "text").select("value", file_name())
    output_dir = str(tmp_path / "out")
    lines = ["", ' 007, "x" ']
    for name in ("a", "b"):
        land(inbox, name, lines)
        export_stream(
            stream_df, output_dir, file_format, stream_settings, ["file_name"]
        ).finish()
    actual_df = read_folder(
        spark, output_dir, file_format, stream_df.schema, line_feeds=True
    )
    assert_same_rows(actual_df, [(line, name) for line in lines for name in "ab"])


def test_active_stream_reports_status(spark, inbox, table, stream_settings):
    settings = replace(stream_settings, schedule=DEFAULT_TRIGGER, name="watched")
    with ingest_files(Landing(str(inbox)), "text", table, settings) as run:
        for name in "ab":
            land(inbox.parent, name, [name]).rename(inbox / name)
            run.catch_up()
        (status,) = stream_status(spark).collect()
    assert (status.stream_name, status.is_active, status.last_batch) == (
        "watched",
        True,
        1,
    )
    assert _read_values(table) == ["a", "b"] and spark.streams.active == []


def test_stream_failure_stops_other_streams(spark, tmp_path, inbox):
    land(inbox, "a", ["line"])

    def fail(_):
        raise SimulatedCrash

    with pytest.raises(SimulatedCrash):
        await_all_streams(
            stream_files(
                spark,
                Landing(str(inbox)),
                "text",
                writer,
                StreamSettings(str(folder), DEFAULT_TRIGGER),
            )
            for writer, folder in [
                (fail, tmp_path / "one"),
                (lambda _: None, tmp_path / "two"),
            ]
        )
    assert spark.streams.active == []
