"""A low-latency relay that validates each order and routes it to the valid or invalid topic.

The relay is a stateless projection, so it can use continuous processing wherever Spark supports it:
from a topic or the sample stream to a topic. In that mode, delivery is at-least-once.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sluice.functions.json_text import blank_string_values, parse_json_value
from sluice.jobs.orders import is_valid
from sluice.sources.json_lines import json_object_or_null
from sluice.sources.rows import as_schema
from sluice.streaming.run import (
    Trigger,
    StreamRun,
    StreamSettings,
    continuous_trigger,
    start,
)

CONTINUOUS_TRIGGER = continuous_trigger("1 second")

_ID_SCHEMA = "order_id string, customer struct<customer_id: bigint>"


def serialize_orders(orders: DataFrame) -> DataFrame:
    """Serialize typed orders to JSON messages in the ``value`` column."""
    return orders.select(F.to_json(F.struct("*")).alias("value"))


def route_messages(
    messages: DataFrame, valid_topic: str, invalid_topic: str
) -> DataFrame:
    """Route each message to the valid or invalid topic, keyed by order id, with its payload unchanged."""
    payload = F.col("value").cast("string")
    json_df = messages.select(
        payload, json_object_or_null(payload).alias("json")
    ).withColumn("shape", blank_string_values("json"))
    ids = parse_json_value("json", "shape", as_schema(_ID_SCHEMA)).alias("ids")
    parsed_df = json_df.select("value", ids).select("value", "ids.*")
    topic = F.when(is_valid(), valid_topic).otherwise(invalid_topic)
    return parsed_df.select(
        topic.alias("topic"), F.col("order_id").alias("key"), "value"
    )


def relay_orders(
    messages: DataFrame,
    checkpoint: str,
    sink: str = "kafka",
    valid_topic: str = "orders_valid",
    invalid_topic: str = "orders_invalid",
    schedule: Trigger = CONTINUOUS_TRIGGER,
    name: str | None = None,
    **sink_options: str,
) -> StreamRun:
    """Start relaying to a Spark sink. Defaults to a continuous trigger that checkpoints every second."""
    writer = (
        route_messages(messages, valid_topic, invalid_topic)
        .writeStream.format(sink)
        .options(**sink_options)
    )
    return start(writer, StreamSettings(checkpoint, schedule, name))
