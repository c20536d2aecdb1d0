"""Per-file aggregates, computed once for each data file and persisted alongside the table.

Data files are immutable: writes only add or remove files. Aggregates over the active files can
therefore be updated incrementally by reading only new files, without retracting earlier values.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame

from sluice.tables.compaction import AutoCompaction, iter_file_batches
from sluice.tables.table import FILE_URL_COLUMN, Table


def aggregate_by_file(
    table: Table,
    name: str,
    aggregates: Sequence[Column],
    group_by: Sequence[Column] = (),
) -> DataFrame:
    """Return ``aggregates`` over the table's active files, grouped by ``file_path`` and ``group_by``.

    Results are persisted under ``name``, which must always use the same grouping keys and aggregates.
    """

    def aggregate_files(files: Sequence[str]) -> DataFrame:
        agg_df = (
            table.read(files, with_url=True)
            .groupBy(FILE_URL_COLUMN, *group_by)
            .agg(*aggregates)
        )
        return agg_df.select(
            table.root.relative_name(FILE_URL_COLUMN).alias("file_path"), "*"
        ).drop(FILE_URL_COLUMN)

    agg_table = Table(table.spark, (table.control / name).path).create(
        aggregate_files([]).schema
    )
    active_files_df = table.files()
    for batch in iter_file_batches(
        active_files_df.join(agg_table.read(), "file_path", "left_anti")
    ):
        AutoCompaction().after_write(
            agg_table, agg_table.append(aggregate_files(batch.names))
        )
    return agg_table.read().join(active_files_df, "file_path", "left_semi")
