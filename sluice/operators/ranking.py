"""Ranking operators: latest record per key, global top-N and top-N per group."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from sluice.functions.names import named, quoted
from sluice.functions.rules import all_true
from sluice.operators.joins import broadcast_if_small
from sluice.operators.ordering import SortKey, build_sort_key, sort_columns


def get_latest_per_key(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[str],
    count_col: str | None = None,
) -> DataFrame:
    """Deduplicate by ``keys``, keeping the row with the greatest ``order_by`` values.

    If given, ``count_col`` holds the number of input rows per key. Map-side aggregation reduces
    a hot key to one row per task before the shuffle.
    """
    value_cols = [quoted(name) for name in df.columns if name not in keys]
    latest = F.max_by(F.struct(*value_cols), F.struct(*map(quoted, order_by))).alias(
        "_latest"
    )
    count_cols = [count_col] if count_col else []
    grouped = df.groupBy(*map(quoted, keys)).agg(
        latest, *(F.count("*").alias(name) for name in count_cols)
    )
    return grouped.select("*", "_latest.*").select(
        *map(quoted, df.columns + count_cols)
    )


def get_top_n(
    df: DataFrame, order_by: Sequence[SortKey], n: int, position_col: str
) -> DataFrame:
    """Return the first ``n`` rows in sort order, numbered from 1 in ``position_col``. Ties never add rows."""
    top_rows = df.orderBy(*sort_columns(order_by)).limit(n)
    keyed_row = F.struct(
        build_sort_key(df.schema, order_by).alias("key"), F.struct("*").alias("row")
    )
    sorted_rows = top_rows.agg(
        F.sort_array(F.collect_list(keyed_row))["row"].alias("rows")
    )
    numbered = sorted_rows.select(F.posexplode("rows").alias("index", "row"))
    return numbered.select("row.*", (F.col("index") + 1).alias(position_col))


def get_top_n_per_group(
    df: DataFrame, keys: Sequence[str], score_col: str, n: int, rank_col: str = "rank"
) -> DataFrame:
    """Return the top ``n`` rows per group by descending score, with their rank in ``rank_col``.

    Ties may produce more than ``n`` rows, null scores sort last, and null keys form their own group.
    The window ranks distinct scores, so any number of tied rows contributes only one row to it.
    """
    columns = [*keys, score_col]
    aliases = [f"_level_{i}" for i in range(len(columns))]
    score_counts = df.groupBy(
        *(named(c).alias(a) for c, a in zip(columns, aliases))
    ).count()
    score_window = Window.partitionBy(*aliases[:-1]).orderBy(F.desc(aliases[-1]))
    preceding_count = F.sum("count").over(score_window) - F.col("count")
    top_scores = (
        score_counts.withColumn("_place", F.row_number().over(score_window))
        .filter(F.col("_place") <= n)
        .select(*aliases, preceding_count.alias("_above"))
        .filter(F.col("_above") < n)
        .select(*aliases, (F.col("_above") + 1).cast("int").alias(rank_col))
    )
    join_condition = all_true(
        named(c).eqNullSafe(F.col(a)) for c, a in zip(columns, aliases)
    )
    return df.join(broadcast_if_small(top_scores), join_condition).drop(*aliases)
