"""Transformations for nested orders: validation, timestamp parsing and flattening to order lines.

The same expressions work for both batch and streaming DataFrames.
"""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sluice.functions.names import quoted
from sluice.functions.nested import get_last_value, sum_elements
from sluice.functions.rules import all_not_null
from sluice.functions.times import now, parse_timestamp, utc_date

LINE_KEY = ("order_id", "item_id")
LINE_PARTITION_COLUMNS = ("processing_date", "country")
SEQUENCE_COLUMN = "_sequence"


def is_valid() -> Column:
    """Check that the order ID and customer ID are both non-null."""
    return all_not_null("order_id", "customer.customer_id")


def order_time() -> Column:
    """Parse the order timestamp, returning null if it is malformed."""
    return parse_timestamp(F.col("timestamp")).alias("order_timestamp")


def item_count() -> Column:
    """Return the size of the ``items`` array, or null if the array is null."""
    return F.array_size("items").alias("n_items")


def total_quantity() -> Column:
    """Sum the non-null item quantities, returning null if there are none."""
    return sum_elements(F.col("items.quantity"), "bigint").alias("total_quantity")


def line_totals() -> Column:
    """Compute quantity times price for each item."""
    return F.transform("items", lambda item: item["quantity"] * item["price"])


def explode_order_lines(
    orders: DataFrame, clock: datetime | None = None, arrival_col: str | None = None
) -> DataFrame:
    """Flatten orders to one row per item, including null items. Requires a ``file_name`` column.

    If ``arrival_col`` is given, add a ``_sequence`` column that sorts lines by that column and
    then by their position within the order.
    """
    # Compute order-level columns before the explode multiplies the rows.
    metadata = F.col("metadata")
    enriched_orders = orders.select(
        "*",
        order_time(),
        now(clock).alias("processed_at"),
        *(get_last_value(metadata, key).alias(key) for key in ("campaign", "channel")),
    ).withColumns(
        {
            "order_date": utc_date("order_timestamp"),
            "processing_date": utc_date("processed_at"),
        }
    )
    return enriched_orders.selectExpr(
        "*", "posexplode(items) AS (place, item)"
    ).selectExpr(
        "order_id",
        "order_timestamp",
        "order_date",
        "customer.customer_id",
        "customer.name AS customer_name",
        "customer.email AS customer_email",
        "customer.address.*",
        "item.*",
        "item.quantity * item.price AS line_total",
        "payment.method AS payment_method",
        "payment.transaction_id",
        "campaign",
        "channel",
        "processed_at",
        "processing_date",
        "file_name",
        *(
            [f"struct({quoted(arrival_col)} AS arrival, place) AS {SEQUENCE_COLUMN}"]
            if arrival_col
            else []
        ),
    )


def prepare_lines_for_merge(
    orders: DataFrame, arrival_col: str, clock: datetime | None = None
) -> DataFrame:
    """Return the lines of valid orders with ``_sequence`` added, dropping incomplete merge keys."""
    return explode_order_lines(orders.filter(is_valid()), clock, arrival_col).filter(
        F.isnotnull("item_id")
    )


def aggregate_revenue(lines: DataFrame, *group_cols: str) -> DataFrame:
    """Compute ``n_lines``, ``n_orders`` and ``revenue`` for each group of order lines."""
    return lines.groupBy(*group_cols).agg(
        F.count("*").alias("n_lines"),
        F.count_distinct("order_id").alias("n_orders"),
        F.sum("line_total").alias("revenue"),
    )
