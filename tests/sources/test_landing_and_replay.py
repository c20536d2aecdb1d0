import random
from datetime import date, timedelta
from pathlib import Path

import pytest
from pyspark.sql import functions as F

from sluice.sources.datasets import SCHEMAS
from sluice.sources.landing import Landing, parse_byte_size, file_name
from sluice.sources.replay import ReplayFile, Replay, replay_lines, replay_rows
from sluice.sources.rows import from_rows
from sluice.storage import Location
from tests.support import land, collect_sorted_rows, utc

ARCHIVE_SCHEMA = SCHEMAS["order_json_lines"]


def _list_landed_files(replay):
    folder = Path(replay.folder.removeprefix("file:"))
    files = sorted(folder.rglob("[!.]*.*"), key=lambda file: file.stat().st_mtime_ns)
    return {str(file.relative_to(folder)): file for file in files}


def test_file_names_preserve_special_characters(spark, tmp_path):
    folder = tmp_path / "in box [1]"
    names = ["a b/c+d.csv", "100%25.csv", "day=1/é𠮷.csv", "{x}*?#.csv", "it's.csv"]
    for name in [*names, "upper.CSV", "draft.csv.tmp", "_hidden.csv"]:
        land(folder, name, [name])
    landing = Landing(str(folder), pattern="*.csv")
    expected = sorted((name, name) for name in names)
    assert (
        sorted(landing.read(spark, "text").select(file_name(), "value").collect())
        == expected
    )
    assert landing.read(spark, "text", names=names).count() == len(names)


def test_reports_hidden_paths_ignored_by_spark(spark, tmp_path):
    folder = tmp_path / "in [box]"
    for (
        name
    ) in "a.json _SUCCESS d/_b.json d/e/.c.json d/.draft.tmp _e/f.json _k=1/g.json".split():
        land(folder, name, ["{}"])
    landing = Landing(str(folder), pattern="*.json")
    assert landing.hidden_names(spark) == ["_e", "d/_b.json", "d/e/.c.json"]
    assert collect_sorted_rows(landing.read(spark, "text").select(file_name())) == [
        ("_k=1/g.json",),
        ("a.json",),
    ]


def test_replay_round_trips_hidden_and_special_file_names(spark, tmp_path):
    names = [
        "d/_b.json",
        "d/.c.json",
        "_e/f.json",
        "d/10:30:00.json",
        ".json",
        "~%3A~%00.json",
        "/x//y.json",
    ]
    replay = replay_lines(
        from_rows(spark, [(n, 1, utc(2025, 3, 1), n) for n in names], ARCHIVE_SCHEMA),
        str(tmp_path),
    )
    replay.land()
    landing = Landing(replay.folder, pattern="*.json")
    for selected_names in (None, names):
        actual_df = landing.read(spark, "text", names=selected_names).select(
            file_name(), "value"
        )
        assert sorted(actual_df.collect()) == sorted(zip(names, names))
    assert landing.hidden_names(spark) == []


def test_replay_preserves_order_and_arrival_time_of_many_files_in_one_second(
    spark, tmp_path
):
    names = [f"{9999 - n}.txt" for n in range(1005)]
    arrival_seconds = [-2, -1, *[1_741_000_000] * 1002, 1_741_000_001]
    root = Location(spark, str(tmp_path))
    staged_files = [root / land(tmp_path, name, [name]).name for name in names]
    replay = Replay(
        root / "landing", [*map(ReplayFile, staged_files, names, arrival_seconds)]
    )
    replay.land()
    assert list(_list_landed_files(replay)) == names
    assert dict(
        replay.manifest(spark)
        .select("file_name", F.unix_seconds("landed_at"))
        .collect()
    ) == dict(zip(names, arrival_seconds))


def test_validates_byte_sizes_and_batch_limits():
    assert [parse_byte_size(size) for size in (7, "2k", "10g", "1 MiB")] == [
        7,
        2048,
        10 * 2**30,
        2**20,
    ]
    with pytest.raises(ValueError, match="size"):
        parse_byte_size("lots")
    with pytest.raises(ValueError, match="not by both"):
        Landing("in", max_files=1, max_bytes="1g")


def test_replay_rebuilds_text_files_byte_for_byte_in_arrival_order(spark, tmp_path):
    noon = utc(2025, 3, 10, 12)
    lines = ["", ' "a",\\ ', "carriage\rreturn", "𠮷", *map(str, range(2000))]
    archive_rows = [("d/long.txt", 2 * n, noon, line) for n, line in enumerate(lines)]
    archive_rows += [
        ("d/a tie.txt", 1, noon, ""),
        ("z.txt", 1, noon - timedelta(microseconds=1), "z"),
    ]
    archive_rows += [
        ("a.txt", 1, noon, "early line"),
        ("a.txt", 2, utc(2025, 3, 11), "late line"),
    ]
    random.Random(1).shuffle(archive_rows)
    replay = replay_lines(from_rows(spark, archive_rows, ARCHIVE_SCHEMA), str(tmp_path))

    assert replay.days == [
        date(2025, 3, 10),
        date(2025, 3, 11),
    ] and not _list_landed_files(replay)
    replay.land(before=date(2025, 3, 11))
    assert list(_list_landed_files(replay)) == ["z.txt", "d/a tie.txt", "d/long.txt"]
    replay.land()
    assert (
        _list_landed_files(replay)["d/long.txt"].read_bytes()
        == "".join(f"{line}\n" for line in lines).encode()
    )
    assert (
        _list_landed_files(replay)["a.txt"].stat().st_mtime
        == utc(2025, 3, 11).timestamp()
    )


def test_replay_rejects_path_traversal(spark, tmp_path):
    archive_df = from_rows(
        spark, [("../../escape.txt", 1, utc(2025, 3, 1), "x")], ARCHIVE_SCHEMA
    )
    with pytest.raises(ValueError, match="does not lie below"):
        replay_lines(archive_df, str(tmp_path / "feed")).land()


def test_replay_rows_lands_files_in_timestamp_order(spark, tmp_path):
    event_time = F.timestamp_seconds(1_741_000_000 + F.pmod(F.hash("id"), 50) * 3600)
    source_df = spark.range(40_000).withColumn(
        "at", F.when(F.col("id") > 5, event_time)
    )
    replay = replay_rows(source_df, "at", str(tmp_path), in_order=True)
    replay.land()
    landed_df = Landing(replay.folder).read(spark, "parquet", source_df.schema)
    file_ranges_df = (
        landed_df.dropna().groupBy("_file.landed_at").agg(F.min("at"), F.max("at"))
    )
    bounds = [
        bound
        for _, *file_bounds in sorted(file_ranges_df.collect())
        for bound in file_bounds
    ]
    assert len(bounds) > 16 and bounds == sorted(bounds)
    assert collect_sorted_rows(landed_df.drop("_file")) == collect_sorted_rows(
        source_df
    )
