"""Single-pass grouped statistics, quantiles and column summaries using map-side aggregation."""

from __future__ import annotations

import math
from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import NumericType

from sluice.functions.names import named

QUARTILES = (0.25, 0.5, 0.75)

STATISTICS = {
    "count": F.count,
    "sum": F.sum,
    "mean": F.avg,
    "avg": F.avg,
    "min": F.min,
    "max": F.max,
    "stddev": F.stddev_samp,
}


def aggregate(
    df: DataFrame, keys: Sequence[str], statistics: Mapping[str, tuple[str, str] | str]
) -> DataFrame:
    """Compute ``statistics`` per group, or over the whole DataFrame if ``keys`` is empty.

    ``{"payroll": ("salary", "sum")}`` sets the output column name, and ``("*", "count")`` counts
    rows. The shorthand ``{"salary": "sum"}`` produces the column ``sum_salary``.
    """
    agg_exprs = []
    for name, spec in statistics.items():
        if isinstance(spec, str):
            name, spec = f"{spec}_{name}", (name, spec)
        source, statistic = spec
        if statistic not in STATISTICS:
            raise ValueError(
                f"Unknown statistic {statistic!r}; choose from {sorted(STATISTICS)}"
            )
        agg_exprs.append(
            STATISTICS[statistic]("*" if source == "*" else named(source)).alias(name)
        )
    return df.groupBy(*map(named, keys)).agg(*agg_exprs)


def approx_quantiles(
    value: Column, probabilities: Sequence[float], relative_error: float
) -> Column:
    """Build an aggregate returning one input value per probability, within ``relative_error`` in rank."""
    if not 0 < relative_error < 1:
        raise ValueError(
            f"The relative error must lie between 0 and 1: {relative_error}"
        )
    # The sketch uses integer ranks, so request extra accuracy to hold the error bound on small groups.
    return F.percentile_approx(
        value, list(probabilities), math.ceil(4 / relative_error)
    )


def quantiles(
    df: DataFrame,
    keys: Sequence[str],
    column: str,
    probabilities: Sequence[float] = QUARTILES,
    relative_error: float = 0.05,
) -> DataFrame:
    """Return ``n_values`` and the approximate ``quantile`` per group and ``probability``, ignoring nulls."""
    value = named(column)
    group_cols = [named(key) for key in keys]
    estimates = approx_quantiles(value, probabilities, relative_error).alias(
        "quantiles"
    )
    grouped = (
        df.filter(value.isNotNull())
        .groupBy(*group_cols)
        .agg(F.count("*").alias("n"), estimates)
    )
    exploded = grouped.select(
        *group_cols, "n", F.posexplode("quantiles").alias("index", "quantile")
    )
    probability = F.lit([float(p) for p in probabilities])[F.col("index")]
    return exploded.select(
        *group_cols,
        probability.alias("probability"),
        F.col("n").alias("n_values"),
        "quantile",
    )


def summarize(
    df: DataFrame, columns: Sequence[str], relative_error: float = 0.001
) -> DataFrame:
    """Return one row of typed statistics per column: count, mean, stddev, min, max and quartiles.

    Numeric columns populate ``mean`` through ``max_number``; others populate ``min_text`` and ``max_text``.
    """

    def build_summary(name: str) -> Column:
        value = named(name)
        numeric_stats = dict.fromkeys(
            ("mean", "stddev", "min_number", "p25", "p50", "p75", "max_number")
        )
        text_stats = dict.fromkeys(("min_text", "max_text"))
        if isinstance(df.schema[name].dataType, NumericType):
            quartiles = approx_quantiles(value, QUARTILES, relative_error)
            numeric_stats.update(mean=F.avg(value), stddev=F.stddev_samp(value))
            numeric_stats.update(p25=quartiles[0], p50=quartiles[1], p75=quartiles[2])
            numeric_stats.update(min_number=F.min(value), max_number=F.max(value))
        else:
            text_stats.update(min_text=F.min(value), max_text=F.max(value))
        return F.struct(
            F.lit(name).alias("column_name"),
            F.count(value).alias("n_values"),
            *(
                F.lit(expr).cast("double").alias(stat_name)
                for stat_name, expr in numeric_stats.items()
            ),
            *(
                F.lit(expr).cast("string").alias(stat_name)
                for stat_name, expr in text_stats.items()
            ),
        )

    return df.agg(F.array(*map(build_summary, columns)).alias("summaries")).select(
        F.inline("summaries")
    )
