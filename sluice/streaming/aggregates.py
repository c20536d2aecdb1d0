"""Write streaming aggregations to a table in append, update or complete output mode."""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sluice.functions.names import named
from sluice.session import cached
from sluice.streaming.files import Transform, unchanged
from sluice.streaming.run import Batch, StreamRun, StreamSettings, for_each_batch
from sluice.tables.merge import merge
from sluice.tables.table import Table

_MICROS_BEFORE_1970 = 1970 * 366 * 86_400 * 10**6


def tumbling_windows(
    stream_df: DataFrame,
    event_time_col: str,
    window_duration: str,
    watermark_delay: str,
    keys: Sequence[str],
    aggregates: Sequence[Column],
    before_1970: bool = False,
) -> DataFrame:
    """Aggregate by ``window_start``, ``window_end`` and keys, allowing ``watermark_delay`` for late data.

    Once the watermark passes a window, its state is evicted and any further rows for it are dropped.
    Spark's watermark starts at the Unix epoch. Set ``before_1970`` to include earlier rows: event times
    are shifted forward by whole windows and back again, which is visible only in query progress reports.
    """
    shift_micros = 0
    if before_1970:
        epoch_window_df = stream_df.sparkSession.range(1).select(
            F.window(F.timestamp_micros("id"), window_duration)
        )
        (window_micros,) = epoch_window_df.select(F.unix_micros("window.end")).first()
        shift_micros = window_micros * (_MICROS_BEFORE_1970 // window_micros + 1)

    def shift_time(timestamp: Column, micros: int) -> Column:
        return F.timestamp_micros(F.unix_micros(timestamp) + micros)

    watermarked_df = stream_df.withColumn(
        "_event_time", shift_time(named(event_time_col), shift_micros)
    ).withWatermark("_event_time", watermark_delay)
    grouped = watermarked_df.groupBy(
        F.window("_event_time", window_duration), *map(named, keys)
    )
    bounds = [
        shift_time(F.col(f"window.{bound}"), -shift_micros).alias(f"window_{bound}")
        for bound in ("start", "end")
    ]
    return grouped.agg(*aggregates).select(*bounds, "*").drop("window")


def append_closed_windows(
    windowed_df: DataFrame, table: Table, settings: StreamSettings
) -> StreamRun:
    """Append each window to ``table`` exactly once, after the watermark passes its end."""
    table.create(windowed_df.schema)
    return _for_each_result(
        windowed_df, lambda b: table.append(b.rows, b.write_id), settings, "append"
    )


def merge_changed_groups(
    agg_df: DataFrame, table: Table, keys: Sequence[str], settings: StreamSettings
) -> StreamRun:
    """Upsert only the groups updated by each micro-batch into ``table``."""
    table.create(agg_df.schema)

    def upsert_batch(batch: Batch) -> None:
        merge(table, batch.rows, keys, write_id=batch.write_id)

    return _for_each_result(agg_df, upsert_batch, settings, "update")


def overwrite_all_groups(
    agg_df: DataFrame,
    table: Table,
    settings: StreamSettings,
    finish: Transform = unchanged,
) -> StreamRun:
    """Overwrite ``table`` with all groups after each micro-batch. ``finish`` can sort or rank them first."""

    def overwrite_table(batch: Batch) -> None:
        table.overwrite(finish(batch.rows), batch.write_id)

    return _for_each_result(agg_df, overwrite_table, settings, "complete")


def _for_each_result(
    agg_df: DataFrame,
    write_batch: Callable[[Batch], object],
    settings: StreamSettings,
    output_mode: str,
) -> StreamRun:
    def write_if_nonempty(batch: Batch) -> None:
        # Spark commits a batch's state only as its rows are computed, so the batch must be fully
        # materialized even when the write is skipped as a replay.
        with cached(batch.rows) as batch_df:
            if batch_df.count():
                write_batch(batch)

    return for_each_batch(agg_df, write_if_nonempty, settings, output_mode)
