"""Declared schemas for the shop datasets, each stored as ``<name>.parquet`` in a data directory."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

ORDER_SCHEMA = """
    order_id string,
    timestamp string,
    customer struct<
        customer_id: bigint, name: string, email: string,
        address: struct<city: string, postal_code: string, country: string>>,
    items array<struct<item_id: string, product_name: string, quantity: int, price: double>>,
    payment struct<method: string, transaction_id: string>,
    metadata array<struct<key: string, value: string>>
"""

ORDER_LINE_SCHEMA = """
    order_id string, order_timestamp timestamp, order_date date,
    customer_id bigint, customer_name string, customer_email string,
    city string, postal_code string, country string,
    item_id string, product_name string, quantity int, price double, line_total double,
    payment_method string, transaction_id string, campaign string, channel string,
    processed_at timestamp, processing_date date, file_name string
"""

MEMBER_SCHEMA = "id bigint, name string, age int, created_date date, balance double"

# The only line terminator in the shop's feeds. Carriage returns are treated as data.
LINE_END = "\n"

_ARCHIVED_LINES_SCHEMA = (
    "file_path string, line_no bigint, landed_at timestamp, line string"
)

SCHEMAS = {
    "order_json_lines": _ARCHIVED_LINES_SCHEMA,
    "member_csv_lines": _ARCHIVED_LINES_SCHEMA,
    "shop_orders": f"record_id bigint, file_name string, landed_at timestamp, {ORDER_SCHEMA}",
    "order_facts": ORDER_LINE_SCHEMA,
    "employees": "id bigint, name string, department string, salary int, join_date string",
    "departments": "department string, location string",
    "team_roster": "id bigint, name string, team string",
    "stored_files": "file_path string, size_bytes bigint, modified_at timestamp",
    "live_files": "file_path string, added_at timestamp",
    # The event log stores timezone-naive timestamps, which are interpreted as UTC on read.
    "events": "event_id bigint, ts timestamp, user_id bigint, event_type string, value double",
}


def dataset_path(data_dir: str, name: str) -> str:
    """Return the path of a dataset in ``data_dir``."""
    return f"{str(data_dir).rstrip('/')}/{name}.parquet"


def load(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a dataset with its declared schema, avoiding a schema inference job."""
    return spark.read.schema(SCHEMAS[name]).parquet(dataset_path(data_dir, name))
