"""Replay a feed from its archive table as files in a landing directory.

A replay lets the streaming jobs run a backfill or a test run on exactly the original input.
Spark first writes all files to a sibling staging directory, so landing a file is just a rename.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from datetime import date, timedelta
from itertools import accumulate

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sluice.functions.names import named
from sluice.functions.times import EPOCH, utc_date
from sluice.session import get_shuffle_partitions
from sluice.sources.formats import get_provider
from sluice.sources.landing import escape_file_name
from sluice.sources.rows import from_rows
from sluice.storage import Location, map_concurrently

_SECONDS_PER_DAY = 86_400
_MIN_TASK_ROWS = 5000


@dataclass(frozen=True)
class ReplayFile:
    """A staged file with its target ``name`` and original landing time (``second``, in Unix time)."""

    staged: Location
    name: str
    second: int

    @property
    def day(self) -> date:
        return (EPOCH + timedelta(seconds=self.second)).date()


class Replay:
    """Moves a feed's staged files into ``folder`` in arrival order, all at once or day by day.

    Spark orders files only by modification time, so files get strictly increasing times. These
    match the original landing second where possible; ``manifest`` always reports the original.
    """

    def __init__(self, landing: Location, files: Sequence[ReplayFile]):
        landing.make_folder()
        self.folder = landing.path
        self.n_files = len(files)
        self.days = sorted({file.day for file in files})
        self._landing, self._deliveries = landing, files
        _, *mtimes_ms = accumulate(
            files, lambda prev_ms, file: max(prev_ms + 1, 1000 * file.second), initial=0
        )
        self._waiting = dict(zip(files, mtimes_ms))

    def land(self, before: date = date.max) -> None:
        """Move pending files to the landing directory, optionally only those due before a UTC date."""
        due_files = [file for file in self._waiting if file.day < before]
        map_concurrently(
            lambda file: file.staged.set_modified(self._waiting[file]), due_files
        )
        for file in due_files:
            file.staged.move_to(self._landing / escape_file_name(file.name))
            del self._waiting[file]

    def land_through(self, end_date: date) -> None:
        """Move pending files due on or before ``end_date`` (UTC) to the landing directory."""
        self.land(before=end_date + timedelta(days=1))

    def manifest(self, spark: SparkSession) -> DataFrame:
        """Return each ``file_name`` with its original ``landed_at`` time, at second precision."""
        rows = ((file.name, file.second) for file in self._deliveries)
        manifest_df = from_rows(spark, rows, "file_name string, at bigint")
        return manifest_df.select(
            "file_name", F.timestamp_seconds("at").alias("landed_at")
        )


def replay_lines(lines: DataFrame, root_dir: str) -> Replay:
    """Rebuild text files from rows of ``file_path``, ``line_no``, ``landed_at`` and ``line``.

    A file's landing time is the latest ``landed_at`` of its lines. Ties are broken by file name.
    """
    spark = lines.sparkSession
    landing_times_df = lines.groupBy("file_path").agg(
        F.unix_micros(F.max("landed_at")).alias("micros")
    )
    partition_key = F.md5("file_path").alias("key")
    files = sorted(
        landing_times_df.select("micros", "file_path", partition_key).collect()
    )

    root = Location(spark, root_dir)
    staging = root / "waiting"
    n_partitions = max(1, min(len(files), get_shuffle_partitions(spark)))
    partitioned_df = lines.select(partition_key, "line_no", "line").repartition(
        n_partitions, "key"
    )
    sorted_df = partitioned_df.sortWithinPartitions("key", "line_no").drop("line_no")
    sorted_df.write.partitionBy("key").text(staging.path, lineSep="\n")

    staged_paths = map_concurrently(
        lambda file: _list_data_files(staging / f"key={file.key}")[0], files
    )
    replay_files = [
        ReplayFile(path, file.file_path, file.micros // 1_000_000)
        for path, file in zip(staged_paths, files)
    ]
    return Replay(root / "landing", replay_files)


def replay_rows(
    df: DataFrame,
    time_column: str,
    root_dir: str,
    file_format: str = "parquet",
    in_order: bool = False,
) -> Replay:
    """Stage typed rows as files that land on the UTC date of their ``time_column``.

    With ``in_order``, no file contains an earlier timestamp than the previous file, at the cost of
    a shuffle. Rows with a null timestamp land first.
    """
    root = Location(df.sparkSession, root_dir)
    staging = root / "waiting"
    if in_order:
        n_partitions = min(
            get_shuffle_partitions(df.sparkSession), 1 + df.count() // _MIN_TASK_ROWS
        )
        # Salt with the input partition ID to avoid skew when many rows share a timestamp.
        df = df.repartitionByRange(
            n_partitions, named(time_column), F.spark_partition_id()
        )
    partition_day = F.coalesce(
        F.unix_date(utc_date(named(time_column))), F.lit((date.min - EPOCH.date()).days)
    )
    writer = df.withColumn("_day", partition_day).write.partitionBy("_day")
    writer.format(get_provider(file_format)).save(staging.path)

    partition_dirs = {
        int(d.name.removeprefix("_day=")): d
        for d in staging.children()
        if "=" in d.name
    }
    replay_files = [
        ReplayFile(
            file,
            f"{EPOCH.date() + timedelta(epoch_day)}/{file.name}",
            epoch_day * _SECONDS_PER_DAY,
        )
        for epoch_day in sorted(partition_dirs)
        for file in _list_data_files(partition_dirs[epoch_day])
    ]
    return Replay(root / "landing", replay_files)


def _list_data_files(directory: Location) -> list[Location]:
    """List Spark's part files in a directory, sorted by the partition ID of the writing task."""
    files = [file for file in directory.children() if file.name.startswith("part-")]
    return sorted(files, key=lambda file: int(file.name.split("-")[1]))
