"""Deterministically shuffle rows into shards using a Feistel permutation of global row numbers."""

from __future__ import annotations

from itertools import accumulate
from math import isqrt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sluice.functions.names import quoted
from sluice.llm.corpus import row_to_struct, evaluate_once
from sluice.llm.scratch import stored
from sluice.sources.rows import from_rows

_FEISTEL_ROUNDS = 6


def assign_shards(docs: DataFrame, num_shards: int, seed: int = 0) -> DataFrame:
    """Add ``row_number``, ``shard`` and ``slot``, replacing any existing columns with those names.

    Rows are numbered from 0 in ``doc_id`` order, here with nulls first, and ties are broken by a
    hash of the whole row. The permuted numbers are assigned round-robin, so shard sizes differ by
    at most one row and slots are contiguous from 0. The result depends on the rows and the seed,
    not on input partitioning. Text is not parsed, duplicate rows each get a slot, and empty input
    produces empty output.
    """
    if num_shards < 1:
        raise ValueError("There must be at least one shard")
    docs = docs.drop("row_number", "shard", "slot")
    numbered, num_rows = _add_row_numbers(docs)
    permuted = numbered.withColumn(
        "place", permute_index(F.col("row_number"), num_rows, seed)
    )
    return permuted.select(
        *(f"row.{quoted(name)}" for name in docs.columns),
        "row_number",
        (F.col("place") % num_shards).cast("int").alias("shard"),
        _integer_divide(F.col("place"), num_shards).alias("slot"),
    )


def write_shards(sharded_df: DataFrame, path: str) -> None:
    """Write one new directory per shard. Reading its files in name order yields rows in slot order."""
    sorted_df = sharded_df.repartitionByRange("shard", "slot").sortWithinPartitions(
        "shard", "slot"
    )
    sorted_df.write.partitionBy("shard").parquet(path)


def permute_index(row_number: Column, num_rows: int, seed: int = 0) -> Column:
    """Map a row number through a seeded permutation of ``range(num_rows)``, without a lookup table.

    The Feistel network's domain size is the smallest perfect square that covers all rows.
    Out-of-range results are handled by cycle walking, which takes at most one step per unused value.
    """
    radix = isqrt(max(num_rows, 1) - 1) + 1

    def feistel_round(halves: Column, round_number: Column) -> Column:
        round_hash = F.pmod(
            F.xxhash64(F.lit(seed).cast("long"), round_number, halves["low"]),
            F.lit(radix),
        )
        return F.struct(
            halves["low"].alias("high"),
            ((halves["high"] + round_hash) % radix).alias("low"),
        )

    def encrypt(value: Column) -> Column:
        halves = F.struct(
            _integer_divide(value, radix).alias("high"), (value % radix).alias("low")
        )
        rounds = F.sequence(F.lit(1), F.lit(_FEISTEL_ROUNDS))
        return F.aggregate(
            rounds, halves, feistel_round, lambda acc: acc["high"] * radix + acc["low"]
        )

    def cycle_walk(value: Column) -> Column:
        steps = F.array_repeat(value, radix * radix - num_rows)
        in_range_value = F.aggregate(
            steps,
            value,
            lambda acc, _: F.when(acc < num_rows, acc).otherwise(encrypt(acc)),
        )
        return F.when(value < num_rows, value).otherwise(in_range_value)

    return evaluate_once(encrypt(row_number.cast("long")), cycle_walk)


def _add_row_numbers(docs: DataFrame) -> tuple[DataFrame, int]:
    """Return each ``row`` struct with its global ``row_number``, and the total row count.

    Rows are range-partitioned and numbered within each partition. Materializing them fixes the
    partition boundaries, and a per-partition offset then makes the numbers global.
    """
    df = docs.select(docs["doc_id"].alias("doc_id"), row_to_struct(docs).alias("row"))
    df = df.withColumn("content", F.xxhash64(F.col("row").cast("string")))
    sort_keys = ("doc_id", "content")
    id_columns = F.spark_partition_id().alias(
        "task"
    ), F.monotonically_increasing_id().alias("counter")
    # Duplicate rows are interchangeable, so it is safe to split them by input partition ID.
    partitioned = df.withColumn("reader", F.spark_partition_id()).repartitionByRange(
        *sort_keys, "reader"
    )
    numbered = stored(
        partitioned.sortWithinPartitions(*sort_keys).select("row", *id_columns)
    )
    partition_stats = sorted(
        numbered.groupBy("task").agg(F.min("counter"), F.count("*")).collect()
    )
    row_bounds = [0, *accumulate(num_rows for _, _, num_rows in partition_stats)]
    offsets = [
        (task, start - min_counter)
        for (task, min_counter, _), start in zip(partition_stats, row_bounds)
    ]
    offsets_df = F.broadcast(
        from_rows(docs.sparkSession, offsets, "task int, shift bigint")
    )
    return (
        numbered.join(offsets_df, "task").selectExpr(
            "row", "counter + shift AS row_number"
        ),
        row_bounds[-1],
    )


def _integer_divide(dividend: Column, divisor: int) -> Column:
    return F.call_function("div", dividend, F.lit(divisor))
