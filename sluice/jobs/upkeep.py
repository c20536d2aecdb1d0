"""Periodic table maintenance: compact, cluster, refresh statistics, and list expired files."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from datetime import datetime, timedelta

from pyspark.sql import DataFrame

from sluice.tables import catalog
from sluice.tables.clustering import cluster
from sluice.tables.compaction import TARGET_FILE_BYTES, FileGroup, compact
from sluice.tables.retention import DEFAULT_RETENTION, expired_table_files
from sluice.tables.table import Table


@dataclass(frozen=True)
class MaintenanceReport:
    """Partitions rewritten by a maintenance run, and unreferenced files eligible for deletion."""

    rewritten: Sequence[FileGroup]
    expired_files: DataFrame


def run_maintenance(
    table: Table,
    cluster_by: Sequence[str] = (),
    target_bytes: int = TARGET_FILE_BYTES,
    retention: timedelta = DEFAULT_RETENTION,
    clock: datetime | None = None,
) -> MaintenanceReport:
    """Optimize a table's file layout without changing its rows. Safe to rerun if interrupted.

    Compaction and clustering share a single rewrite. Statistics are stored in the catalog, so
    they are only refreshed for named tables.
    """
    table.create(table.schema)
    if cluster_by:
        rewritten = cluster(table, cluster_by, target_bytes)
    else:
        rewritten = compact(table, target_bytes)
    if table.name is not None:
        catalog.analyze(table.spark, table.name)
    return MaintenanceReport(rewritten, expired_table_files(table, retention, clock))
