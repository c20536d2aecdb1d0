"""Exactly-once ingestion of landing zone files in each supported format."""

from __future__ import annotations

import math
from dataclasses import replace
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sluice.jobs.order_load import parse_orders
from sluice.jobs.orders import item_count, order_time, total_quantity
from sluice.operators.reshape import union_with_labels
from sluice.plans.feed_sql import SHOP_ORDERS_CTES, WEB_ORDERS_CTES
from sluice.plans.workspace import RESTART_DATE, Workspace, get_backfill_source
from sluice.session import run_in_parallel
from sluice.sources.datasets import SCHEMAS
from sluice.sources.landing import FILE_COLUMN, file_name
from sluice.streaming.files import stream_files, ingest_files
from sluice.streaming.run import Batch, StreamRun, await_all_streams


def ingest_text_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest all ``*.csv`` uploads, including those in subdirectories, as raw text lines."""
    work = Workspace(spark, data_dir)
    landing = get_backfill_source(work.replay_files("member_csv_lines"), "*.csv")
    table = work.table("lines")

    def add_line_metadata(lines_df: DataFrame) -> DataFrame:
        return lines_df.select(file_name(), "value", F.length("value").alias("n_chars"))

    ingest_files(
        landing, "text", table, work.settings(), transform=add_line_metadata
    ).finish()
    return table.read()


INGEST_TEXT_LINES_SQL = """
SELECT file_path AS file_name, line AS value, length(line)::INT AS n_chars
FROM member_csv_lines WHERE ends_with(file_path, '.csv')
"""


def ingest_binary_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Archive each order file as binary and return the SHA-256 digest of the stored content."""
    work = Workspace(spark, data_dir)
    feed = work.replay_files("order_json_lines")
    archive_table = work.table("archive")
    manifest_df = feed.manifest(spark).withColumnRenamed("landed_at", "modified_at")

    def join_manifest(files_df: DataFrame) -> DataFrame:
        return manifest_df.join(
            files_df.select(file_name(), F.col("length").alias("n_bytes"), "content"),
            "file_name",
        )

    ingest_files(
        get_backfill_source(feed),
        "binaryFile",
        archive_table,
        work.settings(),
        transform=join_manifest,
    ).finish()
    return (
        archive_table.read()
        .withColumn("sha256", F.sha2("content", 256))
        .drop("content")
    )


INGEST_BINARY_FILES_SQL = """
SELECT file_path AS file_name, date_trunc('second', max(landed_at)) AS modified_at,
    sum(strlen(line) + 1)::BIGINT AS n_bytes,
    sha256(string_agg(line || chr(10), '' ORDER BY line_no)) AS sha256
FROM order_json_lines GROUP BY file_path
"""


def _ingest_typed_orders(work: Workspace, file_format: str) -> DataFrame:
    landing = get_backfill_source(
        work.replay_rows("shop_orders", file_format=file_format)
    )
    table = work.table(f"from_{file_format}")
    settings = work.settings(file_format)
    ingest_files(landing, file_format, table, settings, SCHEMAS["shop_orders"]).finish()
    return table.read().select(
        "record_id",
        "order_id",
        "customer.customer_id",
        F.col("customer.name").alias("customer_name"),
        "customer.address.country",
        item_count(),
        F.array_size("metadata").alias("n_metadata"),
        total_quantity(),
    )


def ingest_avro_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest nested orders from Avro files and return a summary of each stored order."""
    return _ingest_typed_orders(Workspace(spark, data_dir), "avro")


INGEST_AVRO_FILES_SQL = f"""
WITH {SHOP_ORDERS_CTES}
SELECT record_id, order_id, customer.customer_id, customer.name AS customer_name,
    customer.address.country, n_items, len(metadata)::INT AS n_metadata, total_quantity
FROM placed
"""


def ingest_columnar_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest the same nested orders from Parquet and from ORC files, one table per format."""
    work = Workspace(spark, data_dir)
    formats = ("parquet", "orc")
    order_dfs = run_in_parallel(
        spark, [partial(_ingest_typed_orders, work, fmt) for fmt in formats]
    )
    return union_with_labels("source_format", dict(zip(formats, order_dfs)))


INGEST_COLUMNAR_FILES_SQL = f"""
SELECT unnest(['parquet', 'orc']) AS source_format, * FROM ({INGEST_AVRO_FILES_SQL})
"""


def ingest_new_files_only(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest only files that arrive after the first start, permanently skipping existing files."""
    work = Workspace(spark, data_dir)
    feed = work.replay_files("order_json_lines", before=RESTART_DATE)
    table = work.table("orders")
    landing = replace(get_backfill_source(feed), include_existing=False)

    def parse_lines(lines_df: DataFrame) -> DataFrame:
        return parse_orders(lines_df.select(file_name(), "value"))

    ingest_files(
        landing, "text", table, work.settings(), transform=parse_lines
    ).finish()
    feed.land()
    ingest_files(
        landing, "text", table, work.settings(), transform=parse_lines
    ).finish()
    return table.read().select(
        "file_name", "order_id", order_time(), "customer.customer_id"
    )


INGEST_NEW_FILES_ONLY_SQL = f"""
WITH {WEB_ORDERS_CTES}
SELECT file_name, order_id, order_timestamp, customer.customer_id
FROM placed WHERE landed_at::DATE >= DATE '{RESTART_DATE}'
"""


def ingest_capped_batches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Process a backlog in rate-limited micro-batches and log the files read by each batch.

    One stream is limited to ten files per batch, the other to a quarter of the backlog's bytes.
    """
    work = Workspace(spark, data_dir)
    base_landing = replace(
        get_backfill_source(work.replay_files("order_json_lines")), max_files=None
    )
    (total_bytes,) = base_landing.read(spark, "binaryFile").agg(F.sum("length")).first()
    landing_zones = {
        "files": replace(base_landing, max_files=10),
        "bytes": replace(base_landing, max_bytes=math.ceil((total_bytes or 1) / 4)),
    }
    log_schema = "file_name string, n_lines bigint, n_bytes bigint, batch_no bigint"
    log_tables = {
        limit_type: work.table(limit_type).create(log_schema)
        for limit_type in landing_zones
    }

    def start_stream(limit_type: str) -> StreamRun:
        def log_files(batch: Batch) -> None:
            file_stats_df = batch.rows.groupBy(file_name()).agg(
                F.count("*").alias("n_lines"),
                F.max(F.col(FILE_COLUMN)["size"]).alias("n_bytes"),
                F.lit(batch.number).alias("batch_no"),
            )
            log_tables[limit_type].append(file_stats_df, batch.write_id)

        return stream_files(
            spark,
            landing_zones[limit_type],
            "text",
            log_files,
            work.settings(limit_type),
        )

    await_all_streams(map(start_stream, landing_zones))
    return union_with_labels(
        "cap", {limit_type: table.read() for limit_type, table in log_tables.items()}
    )
