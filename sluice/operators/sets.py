"""Set operations for tables with heavily duplicated rows. Nulls compare as equal."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sluice.functions.names import named
from sluice.session import get_shuffle_partitions

COPIES_PER_TASK = 100_000


def intersect_distinct(left: DataFrame, right: DataFrame) -> DataFrame:
    """Return the distinct rows present in both tables. Columns are matched by position."""
    counts = _count_copies(left, right)
    return counts.filter("_left > 0 AND _right > 0").drop("_left", "_right")


def except_all(
    left: DataFrame, right: DataFrame, copies_per_task: int = COPIES_PER_TASK
) -> DataFrame:
    """Return the multiset difference: each right row removes one matching left row.

    Equivalent to ``exceptAll``, but copies of a heavily duplicated row are generated across many tasks.
    """
    columns = [named(name) for name in left.columns]
    remaining = F.col("_left") - F.col("_right")
    batches = (
        _count_copies(left, right)
        .filter(remaining > 0)
        .withColumn(
            "_lot",
            F.explode(F.sequence(F.lit(0), remaining - 1, F.lit(copies_per_task))),
        )
        .select(*columns, "_lot", (remaining - F.col("_lot")).alias("_copies"))
    )
    batch_size = F.least("_copies", F.lit(copies_per_task)).cast("int")
    repartitioned = batches.repartition(
        get_shuffle_partitions(left.sparkSession), *columns, "_lot"
    )
    return repartitioned.withColumn(
        "_lot", F.explode(F.array_repeat(F.lit(0), batch_size))
    ).select(*columns)


def _count_copies(left: DataFrame, right: DataFrame) -> DataFrame:
    combined = left.withColumn("_is_left", F.lit(True)).union(
        right.withColumn("_is_left", F.lit(False))
    )
    return combined.groupBy(*map(named, left.columns)).agg(
        F.count_if("_is_left").alias("_left"),
        F.count_if(~F.col("_is_left")).alias("_right"),
    )
