"""Row validation and classification rules, as native Spark expressions or Python UDFs."""

from __future__ import annotations

import operator
from collections.abc import Callable, Iterable, Mapping
from functools import reduce
from typing import Any

import pandas as pd
from pyspark.sql import Column
from pyspark.sql import functions as F


def all_true(conditions: Iterable[Column]) -> Column:
    """Combine any number of conditions with AND."""
    return reduce(operator.and_, conditions, F.lit(True))


def all_not_null(*columns: Column | str) -> Column:
    """Return whether all columns are non-null. The result is never null."""
    return all_true(F.isnotnull(column) for column in columns)


def first_match(rules: Mapping[str, Column], default: str) -> Column:
    """Return the label of the first matching rule, or ``default``. Null conditions do not match."""
    return F.coalesce(
        *(F.when(condition, label) for label, condition in rules.items()),
        F.lit(default),
    )


def band(value: Column, thresholds: Mapping[str, float], default: str) -> Column:
    """Return the label of the highest threshold ``value`` meets, or ``default`` if below all or null."""
    labels_desc = sorted(thresholds, key=thresholds.get, reverse=True)
    return first_match(
        {label: value >= thresholds[label] for label in labels_desc}, default
    )


def apply_scalar_udf(
    func: Callable[[Any], Any], column: Column | str, return_type: str
) -> Column:
    """Apply ``func`` to each value as an Arrow-optimized Python UDF. Nulls are passed as ``None``."""
    return F.udf(func, return_type, useArrow=True)(column)


def apply_batch_udf(
    func: Callable[[pd.Series], pd.Series], column: Column | str, return_type: str
) -> Column:
    """Apply ``func`` to each batch as a pandas UDF. It must return one result per input value."""
    return F.pandas_udf(lambda values: func(values), return_type)(column)
