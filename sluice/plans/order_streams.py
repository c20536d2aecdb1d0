"""Streaming queries over the typed feeds: running totals, windows, late data, triggers and sinks."""

from __future__ import annotations

from datetime import date, timedelta

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from sluice.functions.nested import count_elements, sum_elements
from sluice.functions.times import utc_date
from sluice.jobs.order_relay import serialize_orders, relay_orders
from sluice.jobs.orders import is_valid, line_totals, order_time, total_quantity
from sluice.operators.ordering import Descending
from sluice.operators.reshape import union_with_labels
from sluice.operators.windows import SplitWindow
from sluice.plans.feed_sql import SHOP_ORDERS_CTES
from sluice.plans.workspace import RESTART_DATE, Workspace
from sluice.sources.formats import read_folder
from sluice.streaming.aggregates import (
    append_closed_windows,
    merge_changed_groups,
    overwrite_all_groups,
    tumbling_windows,
)
from sluice.streaming.files import make_append_writer, export_stream
from sluice.streaming.lateness import log_late_rows
from sluice.streaming.run import (
    AVAILABLE_NOW,
    DEFAULT_TRIGGER,
    ONCE,
    every,
    await_all_streams,
    for_each_batch,
)
from sluice.tables.compaction import AutoCompaction
from sluice.tables.table import FILE_URL_COLUMN

_ORDERS_TABLE = "shop_orders"

# Replay feeds in several micro-batches so stateful streams carry state and watermarks between batches.
_NUM_BATCHES = 3


def _line_count() -> Column:
    return F.sum(count_elements(F.col("items"))).alias("n_lines")


def _landing_date() -> Column:
    return utc_date("landed_at").alias("landing_date")


def stream_country_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Maintain a ranked dashboard of order totals per country, overwritten after every micro-batch."""
    work = Workspace(spark, data_dir)
    orders_df = work.stream(
        work.replay_rows(_ORDERS_TABLE), _ORDERS_TABLE, _NUM_BATCHES
    ).filter(is_valid())
    totals_df = orders_df.groupBy("customer.address.country").agg(
        F.count("*").alias("n_orders"),
        _line_count(),
        F.sum(sum_elements(line_totals(), "double")).alias("revenue"),
    )

    def rank_countries(df: DataFrame) -> DataFrame:
        window = SplitWindow(df, [], [Descending("n_orders")], tie_break=["country"])
        return window.select("*", window.rank().cast("int").alias("order_rank"))

    dashboard_table = work.table("dashboard").create(
        totals_df.withColumn("order_rank", F.lit(0)).schema
    )
    overwrite_all_groups(
        totals_df, dashboard_table, work.stateful_settings(), finish=rank_countries
    ).finish()
    return dashboard_table.read()


STREAM_COUNTRY_TOTALS_SQL = f"""
WITH {SHOP_ORDERS_CTES}
SELECT customer.address.country AS country, count(*) AS n_orders,
    sum(coalesce(n_items, 0))::BIGINT AS n_lines,
    sum(list_sum([item.quantity * item.price FOR item IN items])) AS revenue,
    (rank() OVER (ORDER BY count(*) DESC))::INT AS order_rank
FROM placed WHERE is_valid GROUP BY 1
"""


def stream_customer_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Maintain running totals per customer across two runs, upserting only the customers that changed."""
    work = Workspace(spark, data_dir)
    feed = work.replay_rows(_ORDERS_TABLE, before=RESTART_DATE)
    table = work.table("customers")
    orders_df = (
        work.stream(feed, _ORDERS_TABLE).filter(is_valid()).select("*", order_time())
    )
    gross_revenue = sum_elements(
        F.filter(line_totals(), lambda amount: amount > 0), "double"
    )
    totals_df = orders_df.groupBy("customer.customer_id").agg(
        F.count("*").alias("n_orders"),
        F.sum(total_quantity()).alias("total_quantity"),
        F.sum(gross_revenue).alias("gross_revenue"),
        F.min("order_timestamp").alias("first_order_at"),
        F.max("order_timestamp").alias("last_order_at"),
    )
    merge_changed_groups(
        totals_df, table, ["customer_id"], work.stateful_settings()
    ).finish()
    feed.land()
    merge_changed_groups(
        totals_df, table, ["customer_id"], work.stateful_settings()
    ).finish()
    return table.read()


STREAM_CUSTOMER_TOTALS_SQL = f"""
WITH {SHOP_ORDERS_CTES}
SELECT customer.customer_id AS customer_id, count(*) AS n_orders,
    sum(total_quantity)::BIGINT AS total_quantity,
    sum(list_sum([i.quantity * i.price FOR i IN items IF i.quantity * i.price > 0]))
        AS gross_revenue,
    min(order_timestamp) AS first_order_at, max(order_timestamp) AS last_order_at
FROM placed WHERE is_valid GROUP BY 1
"""


def stream_closed_windows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Append hourly totals per event type once the watermark passes the end of each window."""
    work = Workspace(spark, data_dir)
    events_df = work.stream(
        work.replay_rows("events", "ts", in_order=True), "events", _NUM_BATCHES
    )
    agg_exprs = [F.count("*").alias("n_events"), F.sum("value").alias("total_value")]
    hourly_df = tumbling_windows(
        events_df,
        "ts",
        "1 hour",
        "2 hours",
        ["event_type"],
        agg_exprs,
        before_1970=True,
    )
    table = work.table("hours")
    append_closed_windows(hourly_df, table, work.stateful_settings()).finish()
    return table.read().select(
        "window_start", "event_type", "window_end", "n_events", "total_value"
    )


STREAM_CLOSED_WINDOWS_SQL = """
SELECT window_start, event_type, window_start + INTERVAL 1 HOUR AS window_end,
    count(*) AS n_events, sum(value) AS total_value
FROM (SELECT *, date_trunc('hour', ts)::TIMESTAMPTZ AS window_start FROM events)
WHERE window_start + INTERVAL 3 HOURS <= (SELECT max(ts) FROM events) GROUP BY 1, 2
"""


def stream_windows_with_late_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count orders in hourly event-time windows, with a two-hour watermark delay for late data."""
    work = Workspace(spark, data_dir)
    order_times_df = work.stream(
        work.replay_rows(_ORDERS_TABLE, in_order=True), _ORDERS_TABLE, _NUM_BATCHES
    ).select(order_time())
    agg_exprs = [F.count("*").alias("n_orders")]
    hourly_df = tumbling_windows(
        order_times_df,
        "order_timestamp",
        "1 hour",
        "2 hours",
        [],
        agg_exprs,
        before_1970=True,
    )
    table = work.table("hours")
    append_closed_windows(hourly_df, table, work.stateful_settings()).finish()
    return table.read()


def stream_late_order_log(spark: SparkSession, data_dir: str) -> DataFrame:
    """Log orders that are more than two hours behind the maximum event time of earlier arrivals."""
    work = Workspace(spark, data_dir)
    orders_df = work.stream(
        work.replay_rows(_ORDERS_TABLE, in_order=True), _ORDERS_TABLE, _NUM_BATCHES
    )
    order_times_df = orders_df.select(
        "record_id", "order_id", "landed_at", order_time()
    )
    log_table = work.table("late")
    watermark_delay = timedelta(hours=2)
    log_late_rows(
        order_times_df,
        "landed_at",
        "order_timestamp",
        watermark_delay,
        log_table,
        work.settings(),
    ).finish()
    return log_table.read()


STREAM_LATE_ORDER_LOG_SQL = f"""
WITH {SHOP_ORDERS_CTES}
SELECT record_id, order_id, landed_at, order_timestamp,
    max(order_timestamp) OVER (ORDER BY landed_at RANGE UNBOUNDED PRECEDING EXCLUDE GROUP)
        - INTERVAL 2 HOURS AS watermark,
    (epoch_us(watermark) - epoch_us(order_timestamp)) // 1000000 AS seconds_late
FROM placed QUALIFY order_timestamp < watermark
"""


def stream_trigger_modes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the same ingestion with four trigger modes and return daily counts of the data each one stored."""
    work = Workspace(spark, data_dir)
    orders_df = work.stream(work.replay_rows(_ORDERS_TABLE), _ORDERS_TABLE)
    triggers = {
        "interval": every("5 seconds"),
        "default": DEFAULT_TRIGGER,
        "available_now": AVAILABLE_NOW,
        "once": ONCE,
    }
    tables = {mode: work.table(mode).create(orders_df.schema) for mode in triggers}
    await_all_streams(
        for_each_batch(
            orders_df, make_append_writer(tables[mode]), work.settings(mode, trigger)
        )
        for mode, trigger in triggers.items()
    )
    stored_df = union_with_labels(
        "trigger_mode", {mode: table.read() for mode, table in tables.items()}
    )
    return stored_df.groupBy("trigger_mode", _landing_date()).agg(
        F.count("*").alias("n_rows"),
        F.count_distinct("order_id").alias("n_orders"),
        _line_count(),
    )


STREAM_TRIGGER_MODES_SQL = """
SELECT unnest(['available_now', 'once', 'interval', 'default']) AS trigger_mode, * FROM (
    SELECT landed_at::DATE AS landing_date, count(*) AS n_rows,
        count(DISTINCT order_id) AS n_orders, sum(coalesce(len(items), 0))::BIGINT AS n_lines
    FROM shop_orders GROUP BY 1
)
"""


def stream_to_file_formats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write flattened orders in four file formats, partitioned by landing date, and read each output back."""
    work = Workspace(spark, data_dir)
    formats = ("parquet", "orc", "json", "csv")
    flat_df = work.stream(work.replay_rows(_ORDERS_TABLE), _ORDERS_TABLE).select(
        "record_id",
        "order_id",
        order_time(),
        "customer.customer_id",
        F.col("customer.name").alias("customer_name"),
        "customer.address.postal_code",
        _landing_date(),
    )
    await_all_streams(
        export_stream(
            flat_df, work.path(fmt), fmt, work.settings(fmt), ["landing_date"]
        )
        for fmt in formats
    )
    dfs_by_format = {
        fmt: read_folder(spark, work.path(fmt), fmt, flat_df.schema, line_feeds=True)
        for fmt in formats
    }
    return union_with_labels("file_format", dfs_by_format)


STREAM_TO_FILE_FORMATS_SQL = f"""
WITH {SHOP_ORDERS_CTES}
SELECT unnest(['parquet', 'orc', 'json', 'csv']) AS file_format, record_id, order_id,
    order_timestamp, customer.customer_id, customer.name AS customer_name,
    customer.address.postal_code, landed_at::DATE AS landing_date
FROM placed
"""


def stream_auto_compaction(spark: SparkSession, data_dir: str) -> DataFrame:
    """Append each day's orders, partitioned by country, compacting partitions with more than three small files."""
    work = Workspace(spark, data_dir)
    compaction = AutoCompaction(max_small_files=3)
    feed = work.replay_rows(_ORDERS_TABLE, before=date.min, in_order=True)
    orders_df = work.stream(feed, _ORDERS_TABLE).select("*", "customer.address.country")
    table = work.table("orders", ["country"]).create(orders_df.schema)
    settings = work.settings(schedule=DEFAULT_TRIGGER)
    with for_each_batch(
        orders_df, make_append_writer(table, compaction), settings
    ) as run:
        for day in feed.days:
            feed.land_through(day)
            run.catch_up()

    small_files_df = table.files().filter(F.col("size_bytes") < compaction.small_bytes)
    # Join distinct files instead of rows to avoid skew: all rows of a compacted file would go to one task.
    files_df = (
        table.read(with_url=True)
        .select(F.col("country").alias("partition"), FILE_URL_COLUMN)
        .distinct()
    )
    joined_df = files_df.join(
        small_files_df,
        table.root.relative_name(FILE_URL_COLUMN) == F.col("file_path"),
        "left",
    )
    file_counts_df = joined_df.groupBy("partition").agg(
        F.count("file_path").alias("n_small_files")
    )
    totals_df = (
        table.read()
        .groupBy("country")
        .agg(
            F.count("*").alias("n_rows"),
            F.count_distinct("record_id").alias("n_record_ids"),
            _line_count(),
        )
    )
    return totals_df.join(
        file_counts_df, F.col("country").eqNullSafe(F.col("partition"))
    ).drop("partition")


def stream_continuous_relay(spark: SparkSession, data_dir: str) -> DataFrame:
    """Simulate the order relay on the archived feed and return each order's destination topic.

    Spark's continuous processing does not support file sources or sinks, so the simulation uses a
    one-second micro-batch trigger. Between topics, the same relay runs in continuous mode.
    """
    work = Workspace(spark, data_dir)
    messages_df = serialize_orders(
        work.stream(work.replay_rows(_ORDERS_TABLE), _ORDERS_TABLE)
    )
    output_path = work.path("sent")
    relay_orders(
        messages_df,
        work.path("checkpoint"),
        "parquet",
        schedule=every("1 second"),
        path=output_path,
    ).finish()
    record_id = F.from_json("value", "record_id bigint")["record_id"].alias("record_id")
    relayed_df = read_folder(
        spark, output_path, schema="topic string, key string, value string"
    )
    return relayed_df.select(record_id, F.col("key").alias("order_id"), "topic")


STREAM_CONTINUOUS_RELAY_SQL = f"""
WITH {SHOP_ORDERS_CTES}
SELECT record_id, order_id, if(is_valid, 'orders_valid', 'orders_invalid') AS topic FROM placed
"""
