from hypothesis import given
from hypothesis import strategies as st
from pyspark.sql import functions as F

from sluice.functions.names import named, make_unique_column_names
from sluice.functions.rules import apply_batch_udf, apply_scalar_udf, band
from sluice.session import scoped_settings
from sluice.sources.rows import from_rows


def test_band_lower_bounds_are_inclusive_and_order_independent(spark):
    df = from_rows(spark, [(None,), (4,), (5,), (6,), (7,)], "v int")
    labels = df.select(band(F.col("v"), {"mid": 5, "high": 7}, "low")).collect()
    assert [label for (label,) in labels] == ["low", "low", "mid", "mid", "high"]


def test_udfs_receive_nulls_regardless_of_batch_size(spark):
    df = from_rows(spark, [(None,), (None,), (1,), (None,), (2,)], "v int").coalesce(1)
    doubled_df = df.select(
        apply_scalar_udf(lambda value: -1 if value is None else 2 * value, "v", "int"),
        apply_batch_udf(lambda batch: (2 * batch).fillna(-1), "v", "int"),
    )
    with scoped_settings(spark, {"spark.sql.execution.arrow.maxRecordsPerBatch": "2"}):
        assert list(map(tuple, doubled_df.collect())) == [
            (n, n) for n in (-1, -1, 2, -1, 4)
        ]


def test_named_escapes_dots_and_backticks(spark):
    assert spark.range(1).toDF("a.`b").select(named("a.`b")).columns == ["a.`b"]


@given(st.lists(st.text("aA_2", max_size=3), unique=True))
def test_column_names_are_unique_and_stable_when_labels_are_appended(labels):
    names = make_unique_column_names(labels, reserved=["aa"])
    assert len({"", "aa", *map(str.lower, names)}) == len(labels) + 2
    assert make_unique_column_names(labels[:-1], reserved=["aa"]) == names[:-1]
