import pytest
from pyspark.sql import functions as F

from sluice.operators.joins import (
    broadcast_if_small,
    full_join_with_indicators,
    with_match,
    without_match,
)
from sluice.operators.sets import intersect_distinct, except_all
from sluice.operators.shards import count_rows_per_shard
from sluice.session import scoped_settings
from sluice.sources.rows import from_rows
from tests.support import assert_same_rows, get_physical_plan


@pytest.fixture
def sides(spark):
    left_rows = [("a", 1)] * 7 + [
        ("b", None),
        ("b", None),
        (None, None),
        (None, 2),
        ("A", 1),
        ("", 3),
    ]
    right_rows = [
        ("a", 1),
        ("a", 1),
        ("b", None),
        (None, None),
        (None, None),
        ("c", 4),
        ("c", 4),
    ]
    return from_rows(spark, left_rows, "key string, x int"), from_rows(
        spark, right_rows, "key string, y int"
    )


@pytest.mark.parametrize(
    ("bounds", "is_broadcast"),
    [({"max_rows": 7}, True), ({"max_rows": 6}, False), ({"max_bytes": 8}, False)],
)
def test_broadcasts_only_within_size_limits(spark, sides, bounds, is_broadcast):
    left_df, right_df = sides
    with scoped_settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        joined_df = left_df.join(broadcast_if_small(right_df, **bounds), "key")
        assert ("BroadcastHashJoin" in get_physical_plan(joined_df)) == is_broadcast
    assert_same_rows(joined_df, left_df.join(right_df, "key"))


def test_joins_match_native_spark(sides):
    left_df, right_df = sides
    joined_df = full_join_with_indicators(left_df, right_df, ["key"])
    assert_same_rows(
        joined_df.select("key", "x", "y"), left_df.join(right_df, "key", "full")
    )
    assert_same_rows(
        with_match(left_df, right_df, ["key"]), left_df.join(right_df, "key", "semi")
    )
    unmatched_df = joined_df.filter("NOT in_lookup").select("key", "x")
    assert_same_rows(without_match(left_df, right_df, ["key"]), unmatched_df)


@pytest.mark.parametrize("copies_per_task", [1, 2, 5, 100])
def test_set_operations_match_native_spark(sides, copies_per_task):
    left_df, right_df = sides
    assert_same_rows(intersect_distinct(left_df, right_df), left_df.intersect(right_df))
    assert_same_rows(
        except_all(left_df, right_df, copies_per_task), left_df.exceptAll(right_df)
    )


def test_except_all_distributes_duplicate_rows_across_tasks(spark):
    duplicates_df = spark.range(10_001).select(F.lit("same").alias("value"))
    shard_sizes = dict(
        count_rows_per_shard(
            except_all(duplicates_df, duplicates_df.limit(1), copies_per_task=100)
        ).collect()
    )
    assert sum(shard_sizes.values()) == 10_000 and max(shard_sizes.values()) < 3000


@pytest.mark.parametrize("join", [with_match, without_match])
def test_hot_left_key_triggers_skew_join(spark, as_if_large, join):
    joined_df = join(
        spark.range(60_000).selectExpr("if(id < 50, id, 0) AS id"),
        spark.range(20),
        ["id"],
    )
    joined_df.toArrow()
    assert "skew=true" in get_physical_plan(joined_df)
