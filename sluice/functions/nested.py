"""Helpers for array columns: sizes, sums and arrays of key-value pairs."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def count_elements(values: Column) -> Column:
    """Return the size of an array, including null elements, or 0 for a null array."""
    return F.coalesce(F.array_size(values), F.lit(0))


def sum_elements(values: Column, data_type: str) -> Column:
    """Sum an array's non-null elements as ``data_type``, or return null if there are none."""
    return F.aggregate(
        values,
        F.lit(None).cast(data_type),
        lambda acc, x: F.coalesce(acc + x, acc, x),
    )


def get_last_value(pairs: Column, key: Column | str) -> Column:
    """Return the value of the last ``(key, value)`` struct with exactly this key, even if null."""
    position_from_end = F.array_position(F.reverse(pairs["key"]), key)
    return F.get(pairs, (F.array_size(pairs) - position_from_end).cast("int"))["value"]


def pairs_to_map(pairs: Column) -> Column:
    """Convert an array of ``(key, value)`` structs to a map, tolerating null and duplicate keys.

    Spark's map constructors fail on both. Null keys are dropped and duplicates use the last value.
    """
    keys = F.array_distinct(F.array_compact(pairs["key"]))
    return F.map_from_arrays(
        keys, F.transform(keys, lambda key: get_last_value(pairs, key))
    )
