"""Load JSON orders from files or a topic into order-line, quarantine and audit tables.

A single stream reads and parses each order once and fans out to every table. Writes are idempotent:
each table tracks its committed batches, so retrying a partially failed batch adds no duplicates.
"""

from __future__ import annotations

import time
from contextlib import nullcontext
from dataclasses import dataclass
from datetime import datetime
from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from sluice.functions.nested import count_elements
from sluice.functions.times import now
from sluice.jobs.orders import (
    LINE_KEY,
    LINE_PARTITION_COLUMNS,
    SEQUENCE_COLUMN,
    is_valid,
    prepare_lines_for_merge,
    explode_order_lines,
)
from sluice.jobs.resends import Resends
from sluice.jobs.upkeep import MaintenanceReport, run_maintenance
from sluice.operators.reshape import union_with_labels
from sluice.session import cached, run_in_parallel
from sluice.sources.datasets import LINE_END, ORDER_LINE_SCHEMA, ORDER_SCHEMA
from sluice.sources.json_lines import parse_json_lines
from sluice.sources.landing import (
    ARRIVAL_COLUMN,
    ARRIVAL_TYPE,
    FILE_COLUMN,
    Landing,
    with_arrival,
)
from sluice.sources.records import CORRUPT
from sluice.sources.topics import message_lines
from sluice.streaming.files import stream_files
from sluice.streaming.run import (
    Batch,
    Trigger,
    StreamRun,
    StreamSettings,
    every,
    for_each_batch,
    stream_status,
)
from sluice.tables.compaction import AutoCompaction
from sluice.tables.history import VersionedTable
from sluice.tables.merge import merge
from sluice.tables.table import Table, TableProperties

FILES_PER_BATCH = 10
BACKLOG_FILES_PER_BATCH = 1000
APPEND_TRIGGER = every("30 seconds")
UPSERT_TRIGGER = every("1 minute")
CLUSTER_COLUMNS = ("order_id", "customer_id")

COUNT_COLUMNS = (
    "n_records",
    "n_malformed",
    "n_invalid",
    "n_valid",
    "n_without_items",
    "n_lines",
)
_COUNTS_SCHEMA = ", ".join(f"{name} bigint" for name in COUNT_COLUMNS)
_SCHEMAS = {
    "appended": ORDER_LINE_SCHEMA,
    "merged": f"{ORDER_LINE_SCHEMA}, {SEQUENCE_COLUMN} struct<arrival: {ARRIVAL_TYPE}, place: int>",
    "quarantine": f"{ORDER_SCHEMA}, is_valid boolean, file_name string, {CORRUPT} string",
    "file_ledger": f"file_name string, batch_no bigint, {_COUNTS_SCHEMA}",
    "batch_audit": (
        "stream_id string, run_id string, stream_name string, batch_no bigint, "
        f"{_COUNTS_SCHEMA}, duration_millis bigint, finished_at timestamp"
    ),
}


@dataclass(frozen=True)
class OrderLoad:
    """Loads a stream of orders into a set of target tables, each of which is optional.

    Attributes:
        appended: Append-only log of every item of every valid order, including redeliveries.
        merged: The latest delivered line for each order and item. If ``record_changes`` is
            enabled, each batch creates one version, which ``VersionedTable`` can read.
        quarantine: Invalid and malformed orders, in their original nested form.
        file_ledger: Record counts for each input file.
        batch_audit: Stream identifiers, record counts and duration for each batch.
    """

    appended: Table | None = None
    merged: Table | None = None
    quarantine: Table | None = None
    file_ledger: Table | None = None
    batch_audit: Table | None = None
    compaction: AutoCompaction | None = AutoCompaction()
    clock: datetime | None = None

    @property
    def tables(self) -> dict[str, Table]:
        """The configured target tables, keyed by role."""
        return {
            role: getattr(self, role)
            for role in _SCHEMAS
            if getattr(self, role) is not None
        }

    def from_files(
        self, spark: SparkSession, landing: Landing, settings: StreamSettings
    ) -> StreamRun:
        """Start loading JSON Lines files from a landing zone."""
        self.create_tables()
        resends = self.merged and Resends(
            landing, self.merged, f"{settings.checkpoint}/resends"
        )

        def write_batch(batch: Batch) -> None:
            expected_matches = resends and resends.replaced_from(batch.rows)
            self._write(
                batch.with_rows(with_arrival(batch.rows).drop(FILE_COLUMN)),
                expected_matches,
            )

        return stream_files(
            spark, landing, "text", write_batch, settings, transform=parse_orders
        )

    def from_messages(self, messages: DataFrame, settings: StreamSettings) -> StreamRun:
        """Start loading a stream of topic messages, such as one returned by ``read_topic``."""
        self.create_tables()
        return for_each_batch(
            parse_orders(message_lines(messages)), self._write, settings
        )

    def create_tables(self) -> None:
        """Create and register any missing tables, and complete any interrupted write."""
        for role, table in self.tables.items():
            table.create(_SCHEMAS[role], add_columns=True)

    def _write(self, batch: Batch, expected_matches: DataFrame | None = None) -> None:
        start_time = time.monotonic()
        orders = batch.rows.withColumn("file_name", F.col(ARRIVAL_COLUMN)["file_name"])
        writers = {
            "appended": self._append_lines,
            "merged": partial(self._merge_lines, expected_matches),
            "quarantine": self._quarantine,
            "file_ledger": self._count_files,
            "batch_audit": partial(self._audit, start_time),
        }

        def write_table(role: str) -> None:
            written_partitions = writers[role](batch.with_rows(orders))
            if self.compaction is not None:
                self.compaction.after_write(self.tables[role], written_partitions)

        with cached(orders) if len(self.tables) > 1 else nullcontext():
            write_tasks = [
                partial(write_table, role)
                for role in self.tables
                if role != "batch_audit"
            ]
            run_in_parallel(orders.sparkSession, write_tasks)
            if self.batch_audit is not None:
                write_table("batch_audit")
            batch.count(orders, self._rows_given())

    def _rows_given(self) -> Column:
        """Return the number of rows each order outputs to the order-line or quarantine tables."""
        n_lines = (
            count_elements(F.col("items")) if self.appended or self.merged else F.lit(0)
        )
        return F.when(is_valid(), n_lines).otherwise(int(self.quarantine is not None))

    def _append_lines(self, batch: Batch) -> list[str] | None:
        order_lines = explode_order_lines(batch.rows.filter(is_valid()), self.clock)
        return self.appended.append(order_lines, batch.write_id, add_columns=True)

    def _merge_lines(
        self, expected_matches: DataFrame | None, batch: Batch
    ) -> list[str] | None:
        updates = prepare_lines_for_merge(batch.rows, ARRIVAL_COLUMN, self.clock)
        if self.merged.properties.record_changes:
            return VersionedTable(self.merged, LINE_KEY).merge(
                updates, SEQUENCE_COLUMN, batch.write_id, expected_matches
            )
        return merge(
            self.merged,
            updates,
            LINE_KEY,
            SEQUENCE_COLUMN,
            batch.write_id,
            expected_matches,
        )

    def _quarantine(self, batch: Batch) -> list[str] | None:
        invalid_orders = batch.rows.withColumn("is_valid", is_valid()).filter(
            ~F.col("is_valid")
        )
        return self.quarantine.append(
            invalid_orders.drop(ARRIVAL_COLUMN).hint("rebalance"), batch.write_id
        )

    def _count_files(self, batch: Batch) -> list[str] | None:
        counts = batch.rows.groupBy("file_name").agg(
            F.lit(batch.number).alias("batch_no"), *_count_aggregates()
        )
        return self.file_ledger.append(counts, batch.write_id)

    def _audit(self, start_time: float, batch: Batch) -> list[str] | None:
        audit_entry = batch.rows.agg(
            F.lit(batch.query.id).alias("stream_id"),
            F.lit(batch.query.runId).alias("run_id"),
            F.lit(batch.query.name).alias("stream_name"),
            F.lit(batch.number).alias("batch_no"),
            *_count_aggregates(),
            F.lit(int(1000 * (time.monotonic() - start_time))).alias("duration_millis"),
            now(self.clock).alias("finished_at"),
        )
        return self.batch_audit.append(audit_entry, batch.write_id)


@dataclass(frozen=True)
class LoadReport:
    """The result of ``run_order_load``."""

    load: OrderLoad
    stream_status: DataFrame
    upkeep: MaintenanceReport | None

    def row_counts(self) -> DataFrame:
        """Return each target table's row count, with columns ``table`` and ``n_rows``."""
        n_rows = F.count("*").alias("n_rows")
        return union_with_labels(
            "table",
            {role: t.read().agg(n_rows) for role, t in self.load.tables.items()},
        )


def parse_orders(lines: DataFrame) -> DataFrame:
    """Parse the JSON lines in the ``value`` column into nested orders."""
    return parse_json_lines(lines, ORDER_SCHEMA)


def get_order_line_table(
    spark: SparkSession,
    path: str,
    name: str | None = None,
    properties: TableProperties | None = None,
) -> Table:
    """An order-line table, partitioned by processing date and country."""
    return Table(spark, path, LINE_PARTITION_COLUMNS, name, properties)


def append_orders(
    landing_folder: str,
    table: Table,
    checkpoint: str,
    trigger: Trigger = APPEND_TRIGGER,
    max_files: int = FILES_PER_BATCH,
    clock: datetime | None = None,
) -> StreamRun:
    """Start a stream that appends every delivered item of each valid order to ``table``."""
    landing = _landing(landing_folder, max_files)
    settings = StreamSettings(checkpoint, trigger)
    return OrderLoad(appended=table, clock=clock).from_files(
        table.spark, landing, settings
    )


def upsert_orders(
    landing_folder: str,
    table: Table,
    checkpoint: str,
    trigger: Trigger = UPSERT_TRIGGER,
    max_files: int = FILES_PER_BATCH,
    clock: datetime | None = None,
) -> StreamRun:
    """Start a stream that upserts orders into ``table``, so that a resent order replaces its lines."""
    landing = _landing(landing_folder, max_files)
    settings = StreamSettings(checkpoint, trigger)
    return OrderLoad(merged=table, clock=clock).from_files(
        table.spark, landing, settings
    )


def run_order_load(
    spark: SparkSession,
    landing_folder: str,
    tables_folder: str,
    checkpoint: str,
    table_name: str,
    max_files: int = BACKLOG_FILES_PER_BATCH,
    upkeep: bool = True,
    clock: datetime | None = None,
) -> LoadReport:
    """Incrementally load new files into all tables, then optionally run maintenance on the merged one.

    The merged table is registered as ``table_name`` and the append-only one as ``<table_name>_log``.
    """
    load = OrderLoad(
        appended=get_order_line_table(
            spark, f"{tables_folder}/appended", f"{table_name}_log"
        ),
        merged=get_order_line_table(spark, f"{tables_folder}/merged", table_name),
        quarantine=Table(spark, f"{tables_folder}/quarantine"),
        file_ledger=Table(spark, f"{tables_folder}/file_ledger"),
        clock=clock,
    )
    settings = StreamSettings(checkpoint, name=f"load {table_name}")
    run = load.from_files(spark, _landing(landing_folder, max_files), settings).finish()
    maintenance_report = (
        run_maintenance(load.merged, CLUSTER_COLUMNS) if upkeep else None
    )
    return LoadReport(load, stream_status(spark, [run.query]), maintenance_report)


def _landing(path: str, max_files: int) -> Landing:
    return Landing(path, max_files=max_files, line_end=LINE_END)


def _count_aggregates() -> list[Column]:
    """Return the aggregates in ``COUNT_COLUMNS`` order. Each record is malformed, invalid or valid."""
    malformed = F.isnotnull(CORRUPT)
    valid = is_valid()
    n_items = count_elements(F.col("items"))
    aggregates = (
        F.count("*"),
        F.count_if(malformed),
        F.count_if(~malformed & ~valid),
        F.count_if(valid),
        F.count_if(valid & (n_items == 0)),
        F.coalesce(F.sum(F.when(valid, n_items)), F.lit(0)),
    )
    return [
        aggregate.alias(name)
        for name, aggregate in zip(COUNT_COLUMNS, aggregates, strict=True)
    ]
