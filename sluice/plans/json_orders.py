"""Parsing, schema inference and schema drift handling for raw JSON orders."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sluice.functions.json_text import get_string_field
from sluice.functions.names import named
from sluice.jobs.orders import item_count, order_time, total_quantity
from sluice.operators.reshape import unpivot
from sluice.plans.feed_sql import WEB_ORDERS_CTES
from sluice.plans.workspace import Workspace, get_backfill_source
from sluice.sources.datasets import ORDER_SCHEMA, load
from sluice.sources.inference import field_paths, infer_json_schema
from sluice.sources.json_lines import parse_json_lines
from sluice.sources.landing import ARRIVAL_COLUMN
from sluice.sources.records import CORRUPT, RESCUED_COLUMN
from sluice.sources.rows import as_schema, from_rows
from sluice.streaming.drift import BadRecords, NewColumns, SchemaRules, await_rejection
from sluice.streaming.ingest import Ingest


def order_json_parse(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse and summarize archived JSON with the order schema, keeping the raw text of malformed records."""
    lines_df = load(spark, data_dir, "order_json_lines").select(
        "file_path", "line_no", "line"
    )
    return parse_json_lines(lines_df, ORDER_SCHEMA, "line").select(
        "file_path",
        "line_no",
        "order_id",
        order_time(),
        "customer.customer_id",
        F.col("customer.name").alias("customer_name"),
        "customer.address.country",
        F.col("payment.method").alias("payment_method"),
        item_count(),
        total_quantity(),
        CORRUPT,
    )


ORDER_JSON_PARSE_SQL = f"""
WITH {WEB_ORDERS_CTES}
SELECT file_name AS file_path, line_no, order_id, order_timestamp, customer.customer_id,
    customer.name AS customer_name, customer.address.country, payment.method AS payment_method,
    n_items, total_quantity, CASE WHEN doc IS NULL THEN line END AS _corrupt_record
FROM placed
"""


def json_schema_inference(spark: SparkSession, data_dir: str) -> DataFrame:
    """Infer the nested schema of all archived JSON orders and return one row per field path."""
    schema = infer_json_schema(load(spark, data_dir, "order_json_lines"), "line")
    return from_rows(spark, field_paths(schema), "field_path string, data_type string")


def _build_order_ingest(
    work: Workspace, new_column_policy: NewColumns, bad_record_policy: BadRecords
) -> Ingest:
    landing = get_backfill_source(work.replay_files("order_json_lines"))
    rules = SchemaRules(
        work.path("schemas"), ORDER_SCHEMA, new_column_policy, bad_record_policy
    )
    return Ingest(landing, rules, work.table("orders"), work.table("rejects"))


def _ingest_orders(
    work: Workspace, new_column_policy: NewColumns, bad_record_policy: BadRecords
) -> DataFrame:
    ingest = _build_order_ingest(work, new_column_policy, bad_record_policy)
    ingest.start_json(work.settings()).finish()
    return ingest.table.read()


def json_drift_rescue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest orders, keeping unknown fields and type mismatches as rescued data, and extract the coupon."""
    orders_df = _ingest_orders(
        Workspace(spark, data_dir), NewColumns.RESCUE, BadRecords.DROP
    )
    return orders_df.select(
        "file_name",
        "order_id",
        "customer.customer_id",
        F.array_join(F.sort_array(F.json_object_keys(RESCUED_COLUMN)), ",").alias(
            "rescued_names"
        ),
        get_string_field(RESCUED_COLUMN, "coupon").alias("coupon"),
        RESCUED_COLUMN,
    )


def json_drift_add_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Evolve the order schema with new top-level fields and count the non-null values per column.

    Orders that are malformed or have a type mismatch are quarantined and excluded from the counts.
    """
    stored_df = _ingest_orders(
        Workspace(spark, data_dir), NewColumns.ADD, BadRecords.SET_ASIDE
    )
    orders_df = stored_df.drop("file_name", ARRIVAL_COLUMN)
    counts_df = orders_df.agg(
        *(F.count(named(name)).alias(name) for name in orders_df.columns)
    )
    is_new = ~F.col("column_name").isin(as_schema(ORDER_SCHEMA).names)
    return unpivot(counts_df, [], "column_name", "n_values", "bigint").withColumn(
        "is_new", is_new
    )


def json_drift_stop(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stop ingestion at the first order file with an unknown field and report each file's status.

    Orders that are malformed or have a type mismatch are quarantined and do not count as stored.
    """
    work = Workspace(spark, data_dir)
    ingest = _build_order_ingest(work, NewColumns.FAIL, BadRecords.SET_ASIDE)
    return ingest.file_report(await_rejection(ingest.start_json(work.settings())))
