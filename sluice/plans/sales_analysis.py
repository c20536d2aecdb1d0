"""Analytical queries over order facts, which are heavily skewed toward a single reseller."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from sluice.functions.rules import all_not_null
from sluice.functions.times import seconds_between
from sluice.operators.aggregates import quantiles, summarize
from sluice.operators.reshape import pivot, unpivot
from sluice.operators.windows import SplitWindow
from sluice.session import materialize
from sluice.sources.datasets import load


def _sum_gross_revenue() -> Column:
    """Sum the positive line totals, excluding refunds."""
    return F.sum(F.when(F.col("line_total") > 0, F.col("line_total")))


def line_total_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute approximate quartiles of ``line_total`` per country."""
    return quantiles(load(spark, data_dir, "order_facts"), ["country"], "line_total")


def fact_summary_statistics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute summary statistics for order line amounts, countries and product names."""
    columns = ["quantity", "price", "line_total", "country", "product_name"]
    return summarize(load(spark, data_dir, "order_facts"), columns)


def distinct_customer_addresses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the distinct combinations of customer and address."""
    facts_df = load(spark, data_dir, "order_facts")
    return facts_df.select("customer_id", "city", "postal_code", "country").distinct()


DISTINCT_CUSTOMER_ADDRESSES_SQL = """
SELECT DISTINCT customer_id, city, postal_code, country FROM order_facts
"""


def customer_product_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate line count, quantity, gross revenue and last order date by customer and product."""
    return (
        load(spark, data_dir, "order_facts")
        .groupBy("customer_id", "item_id")
        .agg(
            F.count("*").alias("n_lines"),
            F.sum("quantity").alias("total_quantity"),
            _sum_gross_revenue().alias("gross_revenue"),
            F.max("order_date").alias("last_order_date"),
        )
    )


CUSTOMER_PRODUCT_TOTALS_SQL = """
SELECT customer_id, item_id, count(*) AS n_lines, sum(quantity)::BIGINT AS total_quantity,
    sum(line_total) FILTER (line_total > 0) AS gross_revenue, max(order_date) AS last_order_date
FROM order_facts GROUP BY 1, 2
"""


def channel_quantities_wide(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pivot units sold per product into one column for each sales channel in the data."""
    facts_df = load(spark, data_dir, "order_facts").filter(F.isnotnull("channel"))
    return pivot(facts_df, ["item_id"], "channel", F.sum("quantity"), max_columns=None)


def channel_pivot_and_back(spark: SparkSession, data_dir: str) -> DataFrame:
    """Unpivot ``channel_quantities_wide`` to long format, keeping null values."""
    wide_df = channel_quantities_wide(spark, data_dir)
    return unpivot(wide_df, ["item_id"], "channel", "total_quantity", "bigint")


CHANNEL_PIVOT_AND_BACK_SQL = """
WITH sold AS (
    SELECT item_id, channel, sum(quantity)::BIGINT AS units FROM order_facts
    WHERE channel IS NOT NULL GROUP BY 1, 2
),
wide AS (SELECT item_id, map(list(channel), list(units)) AS cell FROM sold GROUP BY item_id)
SELECT item_id, channel, cell[channel] AS total_quantity
FROM (SELECT *, unnest((SELECT list(DISTINCT channel) FROM sold)) AS channel FROM wide)
"""


def customer_running_spend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Number each customer's orders by time, with running spend and time since the previous one."""
    keys = ["customer_id", "order_id"]
    facts_df = load(spark, data_dir, "order_facts").filter(
        all_not_null(*keys, "order_timestamp")
    )
    orders_df = facts_df.groupBy(*keys).agg(
        F.min("order_timestamp").alias("ordered_at"),
        F.coalesce(_sum_gross_revenue(), F.lit(0.0)).alias("order_spend"),
    )
    window = SplitWindow(
        materialize(orders_df), ["customer_id"], ["ordered_at"], ["order_id"]
    )
    gap_seconds = seconds_between(window.lag("ordered_at"), F.col("ordered_at"))
    return window.select(
        *keys,
        "ordered_at",
        window.row_number().alias("order_no"),
        "order_spend",
        window.sum("order_spend").alias("running_spend"),
        gap_seconds.alias("seconds_since_previous"),
    )


CUSTOMER_RUNNING_SPEND_SQL = """
WITH placed AS (
    SELECT customer_id, order_id, min(order_timestamp) AS ordered_at,
        coalesce(sum(line_total) FILTER (line_total > 0), 0) AS order_spend
    FROM order_facts
    WHERE customer_id IS NOT NULL AND order_id IS NOT NULL AND order_timestamp IS NOT NULL
    GROUP BY 1, 2
)
SELECT customer_id, order_id, ordered_at, row_number() OVER in_time AS order_no, order_spend,
    sum(order_spend) OVER in_time AS running_spend,
    (epoch_us(ordered_at) - epoch_us(lag(ordered_at) OVER in_time)) // 1000000
        AS seconds_since_previous
FROM placed WINDOW in_time AS (PARTITION BY customer_id ORDER BY ordered_at, order_id)
"""
