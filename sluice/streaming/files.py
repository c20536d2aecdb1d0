"""Stream files from a landing zone, processing each file exactly once across runs."""

from __future__ import annotations

import logging
from collections.abc import Callable, Sequence
from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from sluice.operators.joins import without_match
from sluice.sources.formats import (
    get_provider,
    normalize_partition_values,
    write_options,
)
from sluice.sources.landing import (
    UNLIMITED_FILE_AGE,
    FILE_COLUMN,
    Landing,
    stable_splits,
)
from sluice.streaming.monitor import (
    make_logging_writer,
    make_record_logging_writer,
    with_file_names,
)
from sluice.streaming.run import Batch, StreamRun, StreamSettings, for_each_batch, start
from sluice.tables.compaction import AutoCompaction
from sluice.tables.table import FILES_PER_WAVE, Table

Transform = Callable[[DataFrame], DataFrame]

log = logging.getLogger(__name__)


def unchanged(rows: DataFrame) -> DataFrame:
    return rows


def stream_files(
    spark: SparkSession,
    landing: Landing,
    file_format: str,
    write_batch: Callable[[Batch], object],
    settings: StreamSettings,
    schema: StructType | str | None = None,
    transform: Transform = unchanged,
) -> StreamRun:
    """Apply a row-level ``transform`` to each micro-batch of new files and pass it to ``write_batch``."""
    if hidden_names := landing.hidden_names(spark):
        log.warning(
            "%d names in %s are hidden and not read: %s",
            len(hidden_names),
            landing.folder,
            hidden_names[:20],
        )
    if settings.log_folder is not None:
        write_batch, transform = _with_batch_logging(
            write_batch, transform, file_format, settings.log_folder
        )
    if landing.include_existing:
        return for_each_batch(
            transform(landing.stream(spark, file_format, schema)), write_batch, settings
        )

    # Stream only the file names so that skipped files, which may be large, are never opened.
    name_col = F.col(FILE_COLUMN)["name"].alias("name")
    skipped_files = Table(spark, f"{settings.checkpoint}/skipped_files")
    if skipped_files.written("first-start") is None:
        skipped_files.append(
            landing.read(spark, "binaryFile").select(name_col), "first-start"
        )

    def write_new_files(batch: Batch) -> None:
        session = batch.rows.sparkSession
        file_names = [
            name
            for (name,) in without_match(
                batch.rows, skipped_files.read(), ["name"]
            ).collect()
        ]
        if file_names:
            with stable_splits(session):
                df = landing.read(session, file_format, schema, sorted(file_names))
                write_batch(batch.with_rows(transform(df)))

    has_batch_limit = landing.max_files is not None or landing.max_bytes is not None
    limited_landing = (
        landing if has_batch_limit else replace(landing, max_files=FILES_PER_WAVE)
    )
    return for_each_batch(
        limited_landing.stream(spark, "binaryFile").select(name_col),
        write_new_files,
        settings,
    )


def _with_batch_logging(
    write_batch: Callable[[Batch], object],
    transform: Transform,
    file_format: str,
    log_folder: str,
) -> tuple[Callable[[Batch], object], Transform]:
    """Return a writer and transform that log batch metrics. Only parsed text is worth caching."""
    if file_format == "text" and transform is not unchanged:
        return make_record_logging_writer(
            write_batch, log_folder
        ), lambda df: with_file_names(transform(df), df)
    return (
        make_logging_writer(_compose_writer(transform, write_batch), log_folder),
        unchanged,
    )


def _compose_writer(
    transform: Transform, write_batch: Callable[[Batch], object]
) -> Callable[[Batch], object]:
    return lambda batch: write_batch(batch.with_rows(transform(batch.rows)))


def make_append_writer(
    table: Table, compaction: AutoCompaction | None = None, add_columns: bool = False
) -> Callable[[Batch], None]:
    """Return a batch writer that appends to ``table`` exactly once and optionally compacts its files."""

    def append_batch(batch: Batch) -> None:
        folders = table.append(batch.rows, batch.write_id, add_columns)
        batch.count(batch.rows, F.lit(1))
        if compaction is not None:
            compaction.after_write(table, folders)

    return append_batch


def ingest_files(
    landing: Landing,
    file_format: str,
    table: Table,
    settings: StreamSettings,
    schema: StructType | str | None = None,
    transform: Transform = unchanged,
    compaction: AutoCompaction | None = None,
) -> StreamRun:
    """Append each landed Parquet, ORC, Avro, ``text`` or ``binaryFile`` file to ``table`` exactly once.

    ``transform`` can use the ``_file`` column, which is dropped before writing.
    """

    def prepare_output(rows: DataFrame) -> DataFrame:
        return transform(rows).drop(FILE_COLUMN)

    spark = table.spark
    table.create(
        prepare_output(landing.read(spark, file_format, schema, names=[])).schema
    )
    return stream_files(
        spark,
        landing,
        file_format,
        make_append_writer(table, compaction),
        settings,
        schema,
        prepare_output,
    )


def stream_table_appends(
    table: Table, write_batch: Callable[[Batch], object], settings: StreamSettings
) -> StreamRun:
    """Stream each row of an append-only table to ``write_batch`` once. Rewritten files would be reprocessed."""
    reader = table.spark.readStream.schema(table.schema).option(
        "maxFileAge", UNLIMITED_FILE_AGE
    )
    return for_each_batch(reader.parquet(table.root.pattern), write_batch, settings)


def export_stream(
    stream_df: DataFrame,
    output_path: str,
    file_format: str,
    settings: StreamSettings,
    partition_by: Sequence[str] = (),
) -> StreamRun:
    """Append a stream to a directory of Parquet, ORC, JSON or CSV files using Spark's file sink."""
    writer = normalize_partition_values(
        stream_df, partition_by
    ).writeStream.partitionBy(*partition_by)
    writer = writer.format(get_provider(file_format)).options(
        **write_options(file_format)
    )
    return start(writer.option("path", output_path), settings)
