"""Plan the number of output files per partition and distribute rows evenly across them."""

from __future__ import annotations

from collections.abc import Mapping
from typing import Any

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import AtomicType, StructType, VariantType

from sluice.functions.names import named
from sluice.session import cached
from sluice.sources.rows import from_rows
from sluice.tables.table import Table

# Leave headroom for the variation in file size caused by hash partitioning.
_FILL_FACTOR = 0.9


def write_balanced_files(table: Table, df: DataFrame, max_rows_per_file: int) -> None:
    """Overwrite the table with a small number of evenly sized files, regardless of partition skew."""
    table.recover()
    df = table.conform(df)
    partition_columns = [named(name) for name in table.partition_by]
    partition_key = F.xxhash64(
        F.lit(0), *partition_columns, *map(F.isnull, partition_columns)
    )
    row_count = F.count("*")
    file_count = F.when(
        row_count > max_rows_per_file,
        F.ceil(row_count / (_FILL_FACTOR * max_rows_per_file)),
    ).otherwise(1)
    plan_df = df.groupBy(partition_key.alias("_partition")).agg(
        row_count.alias("_rows"), file_count.alias("_files")
    )
    with cached(plan_df):
        n_rows, n_files, max_files = (
            plan_df.agg(F.sum("_rows"), F.sum("_files"), F.max("_files"))
            .fillna(0)
            .first()
        )
        file_counts_df = (
            plan_df.filter("_files > 1").drop("_rows") if max_files > 1 else None
        )
        repartitioned_df = _repartition_by_quota(
            df,
            partition_key,
            file_counts_df,
            n_files,
            max(n_rows // max_rows_per_file, max_files),
        )
        staging_dir = table.stage(
            repartitioned_df, max_rows_per_file, replaces=table.each_file_name()
        )
    table.commit(staging_dir)


def repartition_for_files(
    df: DataFrame,
    partition_key: Column,
    file_counts: Mapping[Any, int],
    n_full_files: int,
) -> DataFrame:
    """Repartition each ``partition_key`` value across one task per output file in ``file_counts``.

    ``n_full_files`` is the number of full-size files the data would fill. It sets the minimum task
    count, so that small partitions can share a task while large ones span several.
    """
    schema = df.select(
        partition_key.alias("_partition"), F.lit(1).alias("_files")
    ).schema
    multi_file_counts = [(key, n) for key, n in file_counts.items() if n > 1]
    file_counts_df = (
        from_rows(df.sparkSession, multi_file_counts, schema)
        if multi_file_counts
        else None
    )
    return _repartition_by_quota(
        df,
        partition_key,
        file_counts_df,
        sum(file_counts.values()),
        max([n_full_files, *file_counts.values()]),
    )


def _repartition_by_quota(
    df: DataFrame,
    partition_key: Column,
    file_counts_df: DataFrame | None,
    n_files: int,
    min_tasks: int,
) -> DataFrame:
    """Repartition by ``partition_key``, salting the partitions that need multiple output files.

    ``file_counts_df`` holds the target file count (``_files``) for each such ``_partition``.
    """
    salted_df = df.withColumns(
        {"_partition": partition_key, "_spread": deterministic_salt(df.schema)}
    )
    task_offset = F.lit(0)
    if file_counts_df is not None:
        salted_df = salted_df.join(file_counts_df, "_partition", "left")
        task_offset = F.pmod("_spread", F.coalesce("_files", F.lit(1)))
    n_tasks = max(
        1, min_tasks, min(n_files, df.sparkSession.sparkContext.defaultParallelism)
    )
    task_id = F.pmod(
        F.hash("_partition").cast("bigint") + task_offset, F.lit(n_tasks)
    ).cast("int")
    return salted_df.repartitionById(n_tasks, task_id).select(*map(named, df.columns))


def deterministic_salt(schema: StructType) -> Column:
    """Return a salt that is stable across task retries.

    Including the Spark partition ID also spreads duplicate rows from different input partitions.
    """
    scalar_columns = [
        named(field.name)
        for field in schema
        if isinstance(field.dataType, AtomicType)
        and not isinstance(field.dataType, VariantType)
    ]
    return F.xxhash64(F.spark_partition_id(), *scalar_columns)
