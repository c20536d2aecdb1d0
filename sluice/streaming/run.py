"""Utilities for starting, triggering, monitoring and stopping streaming queries."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator, Mapping
from concurrent.futures import Future
from contextlib import ExitStack, contextmanager
from dataclasses import dataclass, replace
from typing import Any

from pyspark.errors import StreamingQueryException
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from sluice.session import call_with_settings
from sluice.sources.rows import from_rows

_STATUS_SCHEMA = (
    "stream_id string, stream_name string, is_active boolean, message string, "
    "last_batch bigint, recent_batches int, recent_millis bigint"
)


@dataclass(frozen=True)
class Trigger:
    """Trigger options for a streaming query, and whether it terminates automatically."""

    trigger: Mapping[str, Any]
    ends_by_itself: bool = False


AVAILABLE_NOW = Trigger({"availableNow": True}, ends_by_itself=True)
"""Process all available data, respecting batch size limits, then stop."""

ONCE = Trigger({"once": True}, ends_by_itself=True)
"""Process all available data in a single batch, ignoring batch size limits, then stop."""

DEFAULT_TRIGGER = Trigger({"processingTime": "0 seconds"})
"""Start each micro-batch as soon as the previous one completes."""


def every(interval: str) -> Trigger:
    """Return a processing-time trigger with a fixed interval such as ``"30 seconds"``."""
    return Trigger({"processingTime": interval})


def continuous_trigger(checkpoint_interval: str = "1 second") -> Trigger:
    """Return a continuous processing trigger. File sources and sinks do not support this mode."""
    return Trigger({"continuous": checkpoint_interval})


@dataclass(frozen=True)
class StreamSettings:
    """Configuration for a streaming query.

    Attributes:
        checkpoint: Checkpoint directory. Must not be shared with another stream.
        state_partitions: Number of state store partitions, fixed for the life of the checkpoint.
            Each adds one commit per batch. Defaults to the session's shuffle partition count.
        log_folder: Directory where a file ingestion stream logs per-batch counts and durations.
            Can be shared between streams, and is read by ``read_active_stream_batches``.
    """

    checkpoint: str
    schedule: Trigger = AVAILABLE_NOW
    name: str | None = None
    state_partitions: int | None = None
    log_folder: str | None = None


@dataclass(frozen=True)
class Batch:
    """A micro-batch. After a failure, it is replayed with the same rows and ``write_id``.

    Writers report metrics by calling ``count`` with their input records and the number of output
    rows per record. This is a no-op unless batch logging is enabled.
    """

    rows: DataFrame
    number: int
    query: StreamingQuery
    count: Callable[[DataFrame, Column], None] = lambda records, n_written: None

    @property
    def write_id(self) -> str:
        """Idempotency key, scoped to the checkpoint so a new stream is not mistaken for a replay."""
        return f"{self.query.id}.{self.number}"

    def with_rows(self, df: DataFrame) -> Batch:
        return replace(self, rows=df)


class StreamRun:
    """A handle to a started streaming query. As a context manager, it stops the query on exit."""

    def __init__(
        self, query: StreamingQuery, schedule: Trigger, errors: list[Exception]
    ):
        self.query = query
        self._schedule = schedule
        self._errors = errors

    def __enter__(self) -> StreamRun:
        return self

    def __exit__(self, *_: object) -> None:
        self.query.stop()

    def catch_up(self) -> None:
        """Block until all currently available data is processed, leaving the query running."""
        with self._own_errors():
            # The first call may return based on a source poll that started before this method was called.
            self.query.processAllAvailable()
            self.query.processAllAvailable()

    def finish(self) -> StreamRun:
        """Block until the query has no more data to process, then stop it."""
        if self._schedule.ends_by_itself:
            return self.wait()
        with self, self._own_errors():
            self.query.processAllAvailable()
        return self

    def wait(self) -> StreamRun:
        """Block until the query completes, fails or is stopped."""
        with self, self._own_errors():
            self.query.awaitTermination()
        return self

    @contextmanager
    def _own_errors(self) -> Iterator[None]:
        """Re-raise a failed batch's original exception instead of Spark's wrapper exception."""
        try:
            yield
        except StreamingQueryException:
            if self._errors:
                raise self._errors[-1] from None
            raise


def start(writer: DataStreamWriter, settings: StreamSettings) -> StreamRun:
    """Start a streaming query that writes to a built-in Spark sink."""
    return StreamRun(_start(writer, settings), settings.schedule, [])


def for_each_batch(
    stream_df: DataFrame,
    write_batch: Callable[[Batch], object],
    settings: StreamSettings,
    output_mode: str = "append",
) -> StreamRun:
    """Start a query that passes each micro-batch to ``write_batch``, which must be idempotent."""
    query_future: Future[StreamingQuery] = Future()
    errors: list[Exception] = []

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        try:
            write_batch(Batch(batch_df, batch_id, query_future.result()))
        except Exception as error:
            errors.append(error)
            raise

    writer = stream_df.writeStream.outputMode(output_mode).foreachBatch(process_batch)
    # A streaming query snapshots the session configuration at startup.
    n_partitions = settings.state_partitions
    conf = {"spark.sql.shuffle.partitions": str(n_partitions)} if n_partitions else {}
    query_future.set_result(
        call_with_settings(
            stream_df.sparkSession, conf, lambda: _start(writer, settings)
        )
    )
    return StreamRun(query_future.result(), settings.schedule, errors)


def await_all_streams(runs: Iterable[StreamRun]) -> None:
    """Wait for concurrent streams to process all available data. All are stopped, even on error."""
    with ExitStack() as stack:
        for run in [stack.enter_context(run) for run in runs]:
            run.finish()


def stream_status(
    spark: SparkSession, queries: Iterable[StreamingQuery] | None = None
) -> DataFrame:
    """Return one row of health metrics per query, defaulting to the session's active queries."""

    def build_status_row(query: StreamingQuery) -> tuple:
        batches = [p for p in query.recentProgress if "addBatch" in p.durationMs]
        last_batch_id = batches[-1].batchId if batches else None
        metrics = (
            last_batch_id,
            len(batches),
            sum(progress.batchDuration for progress in batches),
        )
        return (query.id, query.name, query.isActive, query.status["message"], *metrics)

    return from_rows(
        spark,
        map(build_status_row, spark.streams.active if queries is None else queries),
        _STATUS_SCHEMA,
    )


def _start(writer: DataStreamWriter, settings: StreamSettings) -> StreamingQuery:
    writer = writer.option("checkpointLocation", settings.checkpoint)
    return writer.trigger(**settings.schedule.trigger).start(queryName=settings.name)
