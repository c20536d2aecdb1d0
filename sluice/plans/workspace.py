"""Scratch storage, reference time and feed replay for a single query run."""

from __future__ import annotations

import math
from collections.abc import Sequence
from dataclasses import replace
from datetime import UTC, date, datetime

from pyspark.sql import DataFrame, SparkSession

from sluice.jobs.order_load import BACKLOG_FILES_PER_BATCH
from sluice.session import get_shuffle_partitions, new_work_folder
from sluice.sources.datasets import LINE_END, SCHEMAS, load
from sluice.sources.landing import FILE_COLUMN, Landing
from sluice.sources.replay import Replay, replay_lines, replay_rows
from sluice.streaming.run import AVAILABLE_NOW, Trigger, StreamSettings
from sluice.tables.catalog import create_database
from sluice.tables.table import Table

# A fixed timestamp just after the archived week keeps results deterministic across runs.
REFERENCE_TIME = datetime(2025, 3, 17, tzinfo=UTC)

# Queries that run in two phases stop before this date and then resume.
RESTART_DATE = date(2025, 3, 13)


class Workspace:
    """A per-run directory on shared storage for tables, checkpoints and landing zones."""

    def __init__(self, spark: SparkSession, data_dir: str):
        self._spark, self._data_dir = spark, data_dir
        self._folder = new_work_folder(spark, "run")

    def path(self, name: str) -> str:
        return f"{self._folder}/{name}"

    def table(self, name: str, partition_by: Sequence[str] = ()) -> Table:
        return Table(self._spark, self.path(name), partition_by)

    def qualified(self, table_name: str) -> str:
        """Qualify ``table_name`` with a database created for this run, to avoid name collisions."""
        database = self._folder.rpartition("/")[2].replace("-", "_")
        create_database(self._spark, database, self.path("warehouse"))
        return f"{database}.{table_name}"

    def settings(
        self,
        checkpoint_name: str = "stream",
        schedule: Trigger = AVAILABLE_NOW,
        query_name: str | None = None,
    ) -> StreamSettings:
        return StreamSettings(
            self.path(f"checkpoints/{checkpoint_name}"), schedule, query_name
        )

    def stateful_settings(self) -> StreamSettings:
        """Return streaming aggregation settings, with state partitions capped at the core count."""
        num_partitions = min(
            get_shuffle_partitions(self._spark),
            self._spark.sparkContext.defaultParallelism,
        )
        return replace(self.settings(), state_partitions=num_partitions)

    def replay_files(self, dataset: str, before: date = date.max) -> Replay:
        """Replay a dataset of archived text lines, landing files due earlier than ``before``."""
        replay = replay_lines(
            load(self._spark, self._data_dir, dataset), self.path(dataset)
        )
        replay.land(before)
        return replay

    def replay_rows(
        self,
        dataset: str,
        timestamp_col: str = "landed_at",
        before: date = date.max,
        file_format: str = "parquet",
        in_order: bool = False,
    ) -> Replay:
        """Replay a typed dataset, landing files due earlier than ``before``."""
        df = load(self._spark, self._data_dir, dataset)
        folder = f"{dataset}_{file_format}"
        replay = replay_rows(
            df, timestamp_col, self.path(folder), file_format, in_order
        )
        replay.land(before)
        return replay

    def stream(
        self, replay: Replay, dataset: str, target_batches: int = 1
    ) -> DataFrame:
        """Stream a typed replay in about ``target_batches`` micro-batches of capped size."""
        max_files = min(
            max(math.ceil(replay.n_files / target_batches), 1), BACKLOG_FILES_PER_BATCH
        )
        landing_zone = Landing(replay.folder, max_files=max_files)
        return landing_zone.stream(self._spark, "parquet", SCHEMAS[dataset]).drop(
            FILE_COLUMN
        )


def get_backfill_source(replay: Replay, pattern: str | None = None) -> Landing:
    """Return a replay's landing zone, configured with large batches for backfilling."""
    return Landing(
        replay.folder, pattern, max_files=BACKLOG_FILES_PER_BATCH, line_end=LINE_END
    )
