import random
import re
from datetime import date, datetime, timedelta
from decimal import Decimal

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from sluice.operators.ordering import Descending, sort_columns
from sluice.operators.windows import WindowFrame, SplitWindow
from sluice.session import scoped_settings
from sluice.sources.rows import from_rows
from tests.support import assert_same_rows, get_physical_plan, utc


@pytest.fixture(scope="module")
def skewed(spark):
    """Return skewed data: a hot key with many tied rows, plus small groups, single-row groups and nulls."""
    rng = random.Random(7)
    rows = [
        (
            n,
            rng.choice(["hot"] * 5 + [None, "", "Hot", f"small{rng.randrange(60)}"]),
            rng.choice([5] * 4 + [None, -1, rng.randrange(40), rng.randrange(40)]),
            rng.choice([None, rng.randrange(-50, 1000), rng.randrange(1000)]),
        )
        for n in range(1500)
    ]
    return from_rows(spark, rows, "id bigint, team string, grade int, pay int")


@pytest.mark.parametrize("slices", [1, 7, 90])
@pytest.mark.parametrize("keys", [["team"], []])
def test_ranking_functions_match_native_window(skewed, keys, slices):
    split_window = SplitWindow(skewed, keys, [Descending("grade")], ["id"], slices)
    rank_window = Window.partitionBy(*keys).orderBy(F.desc("grade"))
    row_window = Window.partitionBy(*keys).orderBy(F.desc("grade"), "id")
    column_pairs = [
        (split_window.row_number(), F.row_number().over(row_window)),
        (split_window.rank(), F.rank().over(rank_window)),
        (split_window.dense_rank(), F.dense_rank().over(rank_window)),
        (split_window.percent_rank(), F.percent_rank().over(rank_window)),
        (split_window.ntile(3), F.ntile(3).over(row_window)),
        (split_window.ntile(11), F.ntile(11).over(row_window)),
    ]
    actual, expected = zip(*column_pairs)
    assert_same_rows(split_window.select("id", *actual), skewed.select("id", *expected))


@pytest.mark.parametrize("frame", list(WindowFrame))
@pytest.mark.parametrize(("keys", "slices"), [(["team"], 90), ([], 7)])
def test_aggregates_match_native_window(skewed, keys, slices, frame):
    split_window = SplitWindow(skewed, keys, ["grade"], ["id"], slices)
    row_window = Window.partitionBy(*keys).orderBy("grade", "id")
    native_window = {
        WindowFrame.BEFORE_ROW: row_window.rowsBetween(Window.unboundedPreceding, -1),
        WindowFrame.THROUGH_ROW: row_window.rowsBetween(Window.unboundedPreceding, 0),
        WindowFrame.THROUGH_TIES: Window.partitionBy(*keys).orderBy("grade"),
        WindowFrame.GROUP: Window.partitionBy(*keys),
    }[frame]
    sort_key = F.when(F.isnotnull("pay"), F.struct("grade", "id"))
    column_pairs = [
        (split_window.count("pay", frame), F.count("pay")),
        (split_window.sum("pay", frame), F.sum("pay")),
        (split_window.mean("pay", frame), F.avg("pay")),
        (split_window.min("pay", frame), F.min("pay")),
        (split_window.max("pay", frame), F.max("pay")),
        (split_window.first("pay", frame), F.min_by("pay", sort_key)),
        (split_window.last("pay", frame), F.max_by("pay", sort_key)),
    ]
    assert_same_rows(
        split_window.select("id", *(actual for actual, _ in column_pairs)),
        skewed.select(
            "id", *(expected.over(native_window) for _, expected in column_pairs)
        ),
    )


@pytest.mark.parametrize("reach", [1, 3, 40])
@pytest.mark.parametrize("keys", [["team"], []])
def test_lag_lead_and_moving_mean_span_slices_smaller_than_offset(skewed, keys, reach):
    split_window = SplitWindow(skewed, keys, ["grade"], ["id"], slices=90)
    row_window = Window.partitionBy(*keys).orderBy("grade", "id")
    assert_same_rows(
        split_window.select(
            "*",
            split_window.lag("pay", reach),
            split_window.lead("pay", reach),
            split_window.moving_mean("pay", reach),
        ),
        skewed.select(
            "*",
            F.lag("pay", reach).over(row_window),
            F.lead("pay", reach).over(row_window),
            F.avg("pay").over(row_window.rowsBetween(1 - reach, 0)),
        ),
    )


@pytest.mark.parametrize("direction", [str, Descending])
@pytest.mark.parametrize(
    ("data_type", "values"),
    [
        ("string", ["", "a", "a ", "ab", "B", "é", "￮", "𠮷", 'q"\\']),
        ("bigint", [-(2**63), -1, 0, 2**53, 2**53 + 1, 2**63 - 1]),
        ("double", [float("-inf"), -0.0, 0.0, 1e-300, 0.1, float("inf"), float("nan")]),
        ("decimal(38,20)", [Decimal("-1"), Decimal("1e-20"), Decimal("2e-20")]),
        ("boolean", [True, False]),
        ("date", [date(1, 1, 1), date(1969, 12, 31), date(2025, 3, 1)]),
        ("timestamp", [utc(2025, 3, 1) + timedelta(microseconds=n) for n in range(5)]),
        (
            "timestamp_ntz",
            [datetime(2025, 3, 1, microsecond=n) for n in (0, 5, 50, 499_999)],
        ),
    ],
)
def test_rank_matches_spark_ordering_for_sortable_types(
    spark, data_type, values, direction
):
    df = from_rows(
        spark, enumerate([None, *values] * 40), f"id int, `a.value` {data_type}"
    )
    order_by = [direction("a.value")]
    split_window = SplitWindow(df, [], order_by, ["id"], slices=20)
    expected_df = df.select(
        "id", F.rank().over(Window.orderBy(*sort_columns(order_by)))
    )
    assert_same_rows(split_window.select("id", split_window.rank()), expected_df)


def test_empty_input_returns_no_rows(skewed):
    split_window = SplitWindow(skewed.filter("id < 0"), ["team"], ["grade"], ["id"])
    assert (
        split_window.select(
            split_window.rank(), split_window.lag("pay"), split_window.sum("pay")
        ).count()
        == 0
    )


def test_single_group_of_tied_rows_is_distributed_across_partitions(spark):
    df = spark.range(40_000).select(
        "id", F.lit("all").alias("team"), F.lit(1).alias("grade")
    )
    split_window = SplitWindow(df, ["team"], ["grade"], ["id"])
    with scoped_settings(
        spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}
    ):
        ranked_df = split_window.select(split_window.row_number().alias("n"))
        partition_stats = (
            ranked_df.groupBy(F.spark_partition_id())
            .agg(F.count("n"), F.max("n"))
            .collect()
        )
    assert "SinglePartition" not in get_physical_plan(ranked_df)
    assert (
        len(re.findall(r"Exchange .*_window_slice", get_physical_plan(ranked_df))) == 1
    )
    assert max(max_row_number for _, _, max_row_number in partition_stats) == 40_000
    assert max(n_rows for _, n_rows, _ in partition_stats) < 40_000 / 5
