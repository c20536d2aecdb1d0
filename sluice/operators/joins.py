"""Join helpers for small lookup tables and skewed join keys.

Adaptive query execution (AQE) handles skew on either side of an inner join and on the left side of
a left, semi or anti join. Each join here places its skewed input on one of those sides.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sluice.functions.names import named
from sluice.session import get_shuffle_partitions

MAX_BROADCAST_ROWS = 100_000
MAX_BROADCAST_BYTES = 32 * 2**20


def broadcast_if_small(
    rows: DataFrame,
    max_rows: int = MAX_BROADCAST_ROWS,
    max_bytes: int = MAX_BROADCAST_BYTES,
) -> DataFrame:
    """Add a broadcast hint if ``rows`` is within both size limits; otherwise return it unchanged.

    Intended for narrow lookup tables. The size check aggregates at most ``max_rows + 1`` rows in one task.
    """
    row_bytes = F.octet_length(F.struct("*").cast("string")) + 8 * len(rows.columns)
    sizes = rows.select(row_bytes.alias("bytes")).limit(max_rows + 1)
    n_rows, n_bytes = sizes.agg(F.count("*"), F.sum("bytes")).first()
    return (
        F.broadcast(rows)
        if n_rows <= max_rows and (n_bytes or 0) <= max_bytes
        else rows
    )


def prepare_skew_join(rows: DataFrame) -> DataFrame:
    """Prepare an input that is already grouped by the join key for AQE skew handling.

    Spark would reuse the existing partitioning, but it only splits the other side's skewed
    partitions if both sides read directly from a shuffle. Coalescing discards the known output
    partitioning without moving any rows.
    """
    return rows.coalesce(max(2, get_shuffle_partitions(rows.sparkSession)))


def with_match(left: DataFrame, right: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return each left row that has a match in ``right`` once (left semi join). Null keys never match."""
    return left.join(_distinct_keys(right, keys), list(keys), "left_semi")


def without_match(left: DataFrame, right: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return the left rows that have no match in ``right`` (left anti join). Null keys never match."""
    return left.join(_distinct_keys(right, keys), list(keys), "left_anti")


def left_join_with_indicator(
    left: DataFrame, right: DataFrame, keys: Sequence[str], found: str
) -> DataFrame:
    """Left join, adding the indicator column ``found`` to distinguish no match from an all-null match."""
    joined = left.join(right.withColumn(found, F.lit(True)), list(keys), "left")
    return joined.withColumn(found, named(found).isNotNull())


def full_join_with_indicators(
    facts: DataFrame, lookup: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Full outer join ``facts`` to a lookup table, adding ``in_facts`` and ``in_lookup`` indicators.

    Spark supports neither broadcasting nor skew handling for full outer joins, so this unions a
    left join with the unmatched lookup rows.
    """
    joined = left_join_with_indicator(
        facts, broadcast_if_small(lookup), keys, "in_lookup"
    )
    unmatched_lookup = without_match(lookup, facts, keys).withColumn(
        "in_lookup", F.lit(True)
    )
    return joined.withColumn("in_facts", F.lit(True)).unionByName(
        unmatched_lookup.withColumn("in_facts", F.lit(False)), allowMissingColumns=True
    )


def _distinct_keys(rows: DataFrame, keys: Sequence[str]) -> DataFrame:
    return prepare_skew_join(rows.select(*map(named, keys)).distinct())
