"""Metrics for the distribution of rows and keys across Spark partitions (shards)."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sluice.functions.names import named


def count_rows_per_shard(df: DataFrame) -> DataFrame:
    """Return the row count (``n_rows``) of each non-empty partition (``shard``)."""
    return df.groupBy(F.spark_partition_id().alias("shard")).agg(
        F.count("*").alias("n_rows")
    )


def summarize_shard_balance(df: DataFrame, key_col: str, amount_col: str) -> DataFrame:
    """Return a one-row summary of the current partition balance of ``df``.

    ``n_rows``, ``n_keys`` and ``total`` (the sum of ``amount_col``) are control totals for checking
    that repartitioning lost no data. ``n_shards``, ``largest_shard_rows`` and ``split_keys`` (keys
    spanning multiple partitions) measure skew and key co-location.
    """
    shard_key_stats = df.groupBy(
        F.spark_partition_id().alias("shard"), named(key_col).alias("key")
    ).agg(F.count("*").alias("n"), F.sum(named(amount_col)).alias("total"))
    subtotals = shard_key_stats.groupingSets([["shard"], ["key"]], "shard", "key").agg(
        F.sum("n").alias("n"),
        F.sum("total").alias("total"),
        F.count("*").alias("cells"),
    )
    is_shard = F.col("shard").isNotNull()
    return subtotals.agg(
        F.coalesce(F.sum(F.when(is_shard, F.col("n"))), F.lit(0)).alias("n_rows"),
        F.count_if(~is_shard).alias("n_keys"),
        F.sum(F.when(is_shard, F.col("total"))).alias("total"),
        F.count_if(is_shard).cast("int").alias("n_shards"),
        F.coalesce(F.max(F.when(is_shard, F.col("n"))), F.lit(0)).alias(
            "largest_shard_rows"
        ),
        F.count_if(~is_shard & (F.col("cells") > 1)).alias("split_keys"),
    )
