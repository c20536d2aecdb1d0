"""Pivot, unpivot and labelled union operators."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sluice.functions.names import named, make_unique_column_names

_PIVOT_LABEL = "pivot_label"


def pivot(
    df: DataFrame,
    keys: Sequence[str],
    column: str,
    agg_expr: Column,
    labels: Sequence[str] | None = None,
    max_columns: int | None = 10_000,
) -> DataFrame:
    """Pivot to one row per group and one column per label in ``column``, aggregating with ``agg_expr``.

    If ``labels`` is omitted, the distinct non-null values are used, and more than ``max_columns``
    of them raises ``ValueError``. Labels that would collide as Spark column names get a numeric
    suffix, and each column stores its original label in its metadata.
    """
    df = df.withColumn("_label", named(column).cast("string"))
    if labels is None:
        distinct_labels = df.select("_label").dropna().distinct()
        distinct_labels = (
            distinct_labels.limit(max_columns + 1) if max_columns else distinct_labels
        )
        labels = sorted(label for (label,) in distinct_labels.collect())
        if max_columns and len(labels) > max_columns:
            raise ValueError(
                f"{column} has too many values for columns; group by it instead"
            )
    pivoted = df.groupBy(*map(named, keys)).pivot("_label", list(labels)).agg(agg_expr)
    names = make_unique_column_names(labels, reserved=keys)
    value_cols = [
        named(name).alias(name, metadata={_PIVOT_LABEL: label})
        for name, label in zip(names, labels)
    ]
    return pivoted.toDF(*keys, *names).select(*map(named, keys), *value_cols)


def unpivot(
    df: DataFrame, keys: Sequence[str], label_col: str, value_col: str, value_type: str
) -> DataFrame:
    """Unpivot from wide to long format, keeping nulls and restoring any labels stored by ``pivot``."""
    fields = [field for field in df.schema if field.name not in keys]
    labels = F.array(
        *(F.lit(field.metadata.get(_PIVOT_LABEL, field.name)) for field in fields)
    )
    values = F.array(*(named(field.name) for field in fields)).cast(
        f"array<{value_type}>"
    )
    exploded = df.select(
        *map(named, keys), F.posexplode(values).alias("_index", "_value")
    )
    label = labels.cast("array<string>")[F.col("_index")]
    return exploded.select(
        *map(named, keys), label.alias(label_col), F.col("_value").alias(value_col)
    )


def union_with_labels(label_col: str, tables: Mapping[str, DataFrame]) -> DataFrame:
    """Union tables with the same columns, prepending each row's source label as ``label_col``."""
    labelled = (
        df.select(F.lit(label).alias(label_col), "*") for label, df in tables.items()
    )
    return reduce(DataFrame.unionByName, labelled)
