"""Data quality checks and cleaning for missing values, outliers and duplicate keys."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sluice.functions.names import named
from sluice.functions.rules import all_not_null
from sluice.operators.aggregates import approx_quantiles


def profile_nulls(df: DataFrame) -> DataFrame:
    """Return one row with ``n_rows``, a ``<column>_nulls`` count per column, and ``complete_rows``."""
    return df.agg(
        F.count("*").alias("n_rows"),
        *(
            F.count_if(named(name).isNull()).alias(f"{name}_nulls")
            for name in df.columns
        ),
        F.count_if(all_not_null(*map(named, df.columns))).alias("complete_rows"),
    )


def impute_mean(df: DataFrame, column: str, flag_col: str = "was_imputed") -> DataFrame:
    """Fill nulls in ``column`` with its mean and mark the imputed rows in ``flag_col``.

    The column is cast to double to avoid truncating the mean. An all-null column stays null.
    """
    value = named(column)
    mean = df.agg(F.avg(value)).scalar()
    return df.withColumns(
        {
            column: F.coalesce(value, mean).cast("double"),
            flag_col: value.isNull() & mean.isNotNull(),
        }
    )


def remove_outliers(
    df: DataFrame,
    column: str,
    iqr_multiplier: float = 1.5,
    relative_error: float = 0.05,
) -> DataFrame:
    """Drop rows where ``column`` is null or more than ``iqr_multiplier`` IQRs below Q1 or above Q3.

    Adds ``q1``, ``q3``, ``lower_bound`` and ``upper_bound``. The quartiles are estimated once,
    eagerly, so the reported bounds match those applied and the filter can be pushed down to the scan.
    """
    value = named(column)
    (quartiles,) = df.agg(approx_quantiles(value, (0.25, 0.75), relative_error)).first()
    q1, q3 = (F.lit(quartile).cast("double") for quartile in quartiles or (None, None))
    lower = q1 - iqr_multiplier * (q3 - q1)
    upper = q3 + iqr_multiplier * (q3 - q1)
    bounds = {"q1": q1, "q3": q3, "lower_bound": lower, "upper_bound": upper}
    return df.filter(value.between(lower, upper)).withColumns(bounds)


def find_duplicate_keys(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return duplicate keys with their counts in ``n_rows``. Nulls compare as equal."""
    return (
        df.groupBy(*map(named, keys))
        .agg(F.count("*").alias("n_rows"))
        .filter("n_rows > 1")
    )
