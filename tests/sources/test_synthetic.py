from pyspark.sql import functions as F

from sluice.jobs.orders import is_valid, item_count, order_time
from sluice.sources.datasets import ORDER_SCHEMA
from sluice.sources.rows import as_schema
from sluice.sources.synthetic import sample_orders
from tests.support import assert_same_rows, collect_sorted_rows, utc

REFERENCE_TIME = utc(2025, 3, 17, 1, 2, 3, 4)


def test_sample_orders_are_valid_and_have_one_to_three_items(spark):
    orders_df = sample_orders(spark, 300, clock=REFERENCE_TIME)
    assert orders_df.schema.simpleString() == as_schema(ORDER_SCHEMA).simpleString()
    summary_df = orders_df.select(is_valid(), order_time(), item_count()).distinct()
    assert_same_rows(summary_df, [(True, REFERENCE_TIME, n) for n in (1, 2, 3)])
    item_keys_df = orders_df.select("order_id", F.explode("items.item_id"))
    assert item_keys_df.count() == item_keys_df.distinct().count()


def test_sample_orders_are_deterministic_per_seed(spark):
    first, same_seed, other_seed = (
        collect_sorted_rows(sample_orders(spark, 20, seed, REFERENCE_TIME))
        for seed in (1, 1, 2)
    )
    assert first == same_seed != other_seed
