"""Log input and output metrics per micro-batch, and report them for active streams.

Spark's progress metrics recount rows each time a batch is read, and retain only recent batches.
"""

from __future__ import annotations

import json
import math
import time
from collections.abc import Callable
from dataclasses import replace

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from sluice.session import cached
from sluice.sources.landing import file_name
from sluice.storage import Location, load_paths
from sluice.streaming.run import Batch, stream_status

_LOG_ENTRY_SCHEMA = (
    "stream_id string, batch_no bigint, n_files bigint, n_input_rows bigint, n_output_rows bigint, "
    "duration_ms bigint"
)
_SOURCE_FILE_COLUMN = "_read_from"


def make_logging_writer(
    write_batch: Callable[[Batch], object], log_folder: str
) -> Callable[[Batch], None]:
    """Wrap a writer of landing zone rows to log each batch's metrics once, after the write."""
    return lambda batch: _write_and_log(
        write_batch, batch, _select_file_names(batch.rows), log_folder
    )


def with_file_names(records_df: DataFrame, source_df: DataFrame) -> DataFrame:
    """Union parsed records with file name rows from ``source_df``, so files without records are counted."""
    return records_df.unionByName(
        _select_file_names(source_df), allowMissingColumns=True
    )


def make_record_logging_writer(
    write_batch: Callable[[Batch], object], log_folder: str
) -> Callable[[Batch], None]:
    """Like ``make_logging_writer``, for a stream built by ``with_file_names``. Each batch is parsed only once."""

    def write_and_log_records(batch: Batch) -> None:
        with cached(batch.rows) as batch_df:
            records_df = batch_df.filter(F.isnull(_SOURCE_FILE_COLUMN)).drop(
                _SOURCE_FILE_COLUMN
            )
            _write_and_log(
                write_batch,
                batch.with_rows(records_df),
                batch_df.select(_SOURCE_FILE_COLUMN),
                log_folder,
            )

    return write_and_log_records


def read_active_stream_batches(spark: SparkSession, log_folder: str) -> DataFrame:
    """Return one row per logged batch for the session's active streams, with each stream's status."""
    queries = spark.streams.active
    log_root = Location(spark, log_folder)
    folders = [
        log_root / query.id for query in queries if (log_root / query.id).exists()
    ]
    log_df = load_paths(
        spark, spark.read.format("json").schema(_LOG_ENTRY_SCHEMA), folders
    )
    return log_df.join(stream_status(spark, queries), "stream_id").select(
        "stream_name",
        "batch_no",
        "stream_id",
        "is_active",
        F.col("message").alias("status"),
        "n_files",
        "n_input_rows",
        "n_output_rows",
        "duration_ms",
        (1000 * F.col("n_input_rows") / F.col("duration_ms")).alias("rows_per_second"),
    )


def _select_file_names(source_df: DataFrame) -> DataFrame:
    return source_df.select(file_name().alias(_SOURCE_FILE_COLUMN))


def _write_and_log(
    write_batch: Callable[[Batch], object],
    batch: Batch,
    file_names_df: DataFrame,
    log_folder: str,
) -> None:
    start_time = time.monotonic()
    file_count_expr = F.size(F.collect_set(_SOURCE_FILE_COLUMN))
    entry = {
        "stream_id": batch.query.id,
        "batch_no": batch.number,
        "n_input_rows": 0,
        "n_output_rows": 0,
    }

    def collect_metrics(records_df: DataFrame, n_written: Column) -> None:
        counts_df = records_df.select(
            F.lit(1).alias("n_read"), n_written.alias("n_written")
        )
        combined_df = counts_df.unionByName(file_names_df, allowMissingColumns=True)
        n_files, n_input, n_output = combined_df.agg(
            file_count_expr, F.count("n_read"), F.sum("n_written")
        ).first()
        entry.update(n_files=n_files, n_input_rows=n_input, n_output_rows=n_output or 0)

    write_batch(replace(batch, count=collect_metrics))
    log_file = (
        Location(batch.rows.sparkSession, log_folder)
        / batch.query.id
        / f"{batch.number}.json"
    )
    if not log_file.exists():
        entry["duration_ms"] = math.ceil(1000 * (time.monotonic() - start_time))
        if "n_files" not in entry:
            (entry["n_files"],) = file_names_df.agg(file_count_expr).first()
        log_file.write_text(json.dumps(entry))
