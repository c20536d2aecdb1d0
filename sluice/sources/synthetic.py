"""Synthetic nested orders for load tests, generated in parallel and deterministic for a given seed."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from sluice.functions.times import now

# Fictional locations and labels.
_CITIES = ("Ashwick", "Brindle Bay", "Corran", "Dunmere")
_COUNTRIES = ("Eastmark", "Northreach", "Westfold")
_PAYMENT_METHODS = ("card", "transfer", "wallet")
_CAMPAIGNS = ("autumn_fair", "spring_clean", "winter_lights")
_CHANNELS = ("kiosk", "newsletter", "storefront")


def sample_orders(
    spark: SparkSession, count: int, seed: int = 0, clock: datetime | None = None
) -> DataFrame:
    """Generate ``count`` valid orders with one to three items each."""
    return spark.range(count).select(
        *_build_order_columns(F.col("id"), now(clock), seed)
    )


def sample_order_stream(
    spark: SparkSession, per_second: int, seed: int = 0, n_partitions: int = 1
) -> DataFrame:
    """Generate an unbounded order stream. In continuous mode, each partition permanently occupies a core."""
    rate_df = (
        spark.readStream.format("rate")
        .options(rowsPerSecond=per_second, numPartitions=n_partitions)
        .load()
    )
    return rate_df.select(
        *_build_order_columns(F.col("value"), F.col("timestamp"), seed)
    )


def _build_order_columns(
    order_number: Column, placed_at: Column, seed: int
) -> list[Column]:
    def random_int(upper_bound: int, *salts: Column | str) -> Column:
        return F.pmod(
            F.xxhash64(order_number, F.lit(seed), *map(F.lit, salts)), upper_bound
        ).cast("int")

    def random_choice(values: Sequence[str]) -> Column:
        return F.lit(list(values))[random_int(len(values), values[0])]

    def build_item(index: Column) -> Column:
        product_id = random_int(1000, "product") + index
        return F.struct(
            F.format_string("SKU-%05d", product_id).alias("item_id"),
            F.format_string("Sample product %d", product_id).alias("product_name"),
            (random_int(5, "quantity", index) + 1).alias("quantity"),
            ((random_int(9001, "price", index) + 1000) / 100).alias("price"),
        )

    def build_metadata_entry(key: str, values: Sequence[str]) -> Column:
        return F.struct(F.lit(key).alias("key"), random_choice(values).alias("value"))

    address = F.struct(
        random_choice(_CITIES).alias("city"),
        F.format_string("%05d", random_int(100_000, "postal_code")).alias(
            "postal_code"
        ),
        random_choice(_COUNTRIES).alias("country"),
    )
    customer = F.struct(
        (order_number + 1).alias("customer_id"),
        F.format_string("Sample buyer %d", order_number).alias("name"),
        F.format_string("buyer%d@shop.example", order_number).alias("email"),
        address.alias("address"),
    )
    payment = F.struct(
        random_choice(_PAYMENT_METHODS).alias("method"),
        F.format_string("PAY-%010d", order_number).alias("transaction_id"),
    )
    timestamp_options = {
        "timeZone": "UTC",
        "timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX",
    }
    return [
        F.format_string("SO-%010d", order_number).alias("order_id"),
        F.btrim(F.to_json(F.array(placed_at), timestamp_options), F.lit('["]')).alias(
            "timestamp"
        ),
        customer.alias("customer"),
        F.transform(F.sequence(F.lit(0), random_int(3, "items")), build_item).alias(
            "items"
        ),
        payment.alias("payment"),
        F.array(
            build_metadata_entry("campaign", _CAMPAIGNS),
            build_metadata_entry("channel", _CHANNELS),
        ).alias("metadata"),
    ]
