import pytest
from pyspark.sql import functions as F

from sluice.operators import reshape
from sluice.operators.aggregates import aggregate, quantiles
from sluice.operators.quality import impute_mean, remove_outliers
from sluice.operators.sql import run_sql
from sluice.sources.rows import from_rows
from tests.by_hand import is_quantile
from tests.support import assert_same_rows


def _make_values_df(spark, values):
    return from_rows(spark, ((value,) for value in values), "v int")


def test_aggregate_uses_explicit_or_default_aliases(spark):
    df = _make_values_df(spark, [1, 3, None])
    stats_df = aggregate(
        df, [], {"v": "mean", "rows": ("*", "count"), "known": ("v", "count")}
    )
    assert stats_df.first().asDict() == {"mean_v": 2.0, "rows": 3, "known": 2}
    with pytest.raises(ValueError, match="Unknown statistic"):
        aggregate(df, [], {"v": "mode"})


def test_quantiles_stay_within_error_bound_across_group_sizes(spark):
    sizes_df = spark.range(1, 120).selectExpr("int(pow(id, 2)) div 3 + 1 AS size")
    df = sizes_df.selectExpr("size", "explode(sequence(1, size)) AS v").repartition(37)
    for size, p, n_values, value in quantiles(
        df, ["size"], "v", [0.01, 0.5, 0.9]
    ).collect():
        assert n_values == size and is_quantile(value, range(1, size + 1), p, 0.05)


def test_imputed_mean_is_not_truncated_and_all_null_column_stays_null(spark):
    imputed_df = impute_mean(_make_values_df(spark, [1, 2, None]), "v")
    assert_same_rows(imputed_df, [(1.0, False), (2.0, False), (1.5, True)])
    assert_same_rows(impute_mean(_make_values_df(spark, [None]), "v"), [(None, False)])


def test_outlier_bounds_are_inclusive(spark):
    inliers = [-5, *[10] * 10, *[20] * 10, 35]
    filtered_df = remove_outliers(_make_values_df(spark, [-6, *inliers, 36, None]), "v")
    assert_same_rows(
        filtered_df, [(value, 10.0, 20.0, -5.0, 35.0) for value in inliers]
    )


def test_pivot_rejects_too_many_labels_instead_of_truncating(spark):
    with pytest.raises(ValueError, match="too many values"):
        reshape.pivot(
            _make_values_df(spark, [1, 2, 3]), [], "v", F.count("*"), max_columns=2
        )


def test_run_sql_binds_parameters_as_literals_and_keeps_view_registered(spark):
    query = "SELECT v, count(*) AS n FROM counted GROUP BY v HAVING count(*) > :floor OR :note = ''"
    parameters = {"floor": 1, "note": "' OR ''='"}
    assert_same_rows(
        run_sql(
            spark, query, {"counted": _make_values_df(spark, [1, 1, 2])}, parameters
        ),
        [(1, 2)],
    )
    assert spark.table("counted").count() == 3
