"""Log late rows that arrive behind the watermark, which Spark's windowed aggregations silently drop."""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from sluice.functions.names import named
from sluice.functions.times import subtract_duration, seconds_between
from sluice.operators.joins import broadcast_if_small
from sluice.operators.windows import WindowFrame, SplitWindow
from sluice.session import cached
from sluice.streaming.run import Batch, StreamRun, StreamSettings, for_each_batch
from sluice.tables.table import Table


def log_late_rows(
    stream_df: DataFrame,
    arrival_col: str,
    event_time_col: str,
    watermark_delay: timedelta,
    table: Table,
    settings: StreamSettings,
) -> StreamRun:
    """Append each late row to ``table``, with its ``watermark`` and ``seconds_late``.

    A row's watermark is the maximum ``event_time_col`` among rows with a strictly earlier ``arrival_col``,
    minus ``watermark_delay``. Spark's watermark advances only between micro-batches; this one is
    independent of batch boundaries, provided the stream delivers rows in ``arrival_col`` order.
    """
    table.create(
        StructType(list(stream_df.schema))
        .add("watermark", "timestamp")
        .add("seconds_late", "long")
    )
    state_table = Table(table.spark, f"{settings.checkpoint}/watermark")
    state_table.create(
        StructType([stream_df.schema[arrival_col]]).add("latest", "timestamp")
    )

    def log_and_advance_watermark(batch: Batch, running_max_df: DataFrame) -> None:
        watermark = F.col("watermark")
        watermarks_df = running_max_df.select(
            arrival_col,
            subtract_duration(F.col("before"), watermark_delay).alias("watermark"),
        )
        late_df = batch.rows.join(
            broadcast_if_small(watermarks_df), arrival_col
        ).filter(named(event_time_col) < watermark)
        table.append(
            late_df.withColumn(
                "seconds_late", seconds_between(named(event_time_col), watermark)
            ),
            batch.write_id,
        )

        # Keep state for the last two arrival values, since the latest may have more rows in the next batch.
        state_df = running_max_df.select(
            named(arrival_col), F.greatest("latest", "before").alias("latest")
        )
        state_table.overwrite(
            state_df.orderBy(named(arrival_col).desc()).limit(2), batch.write_id
        )

    def write_batch(batch: Batch) -> None:
        event_times_df = batch.rows.select(
            named(arrival_col), named(event_time_col).alias("latest")
        ).union(state_table.read())
        with cached(
            event_times_df.groupBy(named(arrival_col)).agg(
                F.max("latest").alias("latest")
            )
        ) as arrivals_df:
            window = SplitWindow(arrivals_df, [], [arrival_col])
            with cached(
                window.select(
                    "*", window.max("latest", WindowFrame.BEFORE_ROW).alias("before")
                )
            ) as running_max_df:
                log_and_advance_watermark(batch, running_max_df)

    return for_each_batch(stream_df, write_batch, settings)
