"""Per-file min/max key statistics, used for file skipping during merges."""

from __future__ import annotations

from collections.abc import Iterator
from urllib.parse import quote

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sluice.functions.names import named
from sluice.operators.windows import SplitWindow
from sluice.session import cached
from sluice.tables.file_totals import aggregate_by_file
from sluice.tables.table import Table


def find_files_by_key_range(
    table: Table, lookup_df: DataFrame, key: str
) -> Iterator[str]:
    """Lazily yield the files whose min/max range for ``key`` contains a key value from ``lookup_df``.

    Lookup values and file upper bounds are sorted together. A file matches if and only if the largest
    value at or below its upper bound is at least its lower bound. This avoids a cross join.
    """
    values_df = lookup_df.select(named(key).alias("at"), named(key).alias("value"))
    bounds_df = key_ranges(table, key).withColumnRenamed("high", "at")
    with cached(
        values_df.unionByName(bounds_df, allowMissingColumns=True)
    ) as combined_df:
        window = SplitWindow(combined_df, [], ["at"], tie_break=["file_path"])
        nearest_df = window.select(
            "file_path", "low", window.max("value").alias("nearest")
        )
        matching_files_df = (
            nearest_df.filter("nearest >= low").select("file_path").hint("rebalance")
        )
        yield from (file_path for (file_path,) in matching_files_df.toLocalIterator())


def key_ranges(table: Table, key: str) -> DataFrame:
    """Return ``file_path`` and key bounds ``low`` and ``high`` per active file, scanning each only once."""
    bounds = F.min(named(key)).alias("low"), F.max(named(key)).alias("high")
    return aggregate_by_file(table, f"key_ranges/of-{quote(key, safe='')}", bounds)
