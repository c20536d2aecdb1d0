"""Z-order clustering, which enables file skipping for filters on any of several columns.

Each column value is mapped to its approximate rank within the row's partition, which reduces skew
and supports both strings and numbers. Interleaving the bits of the ranks produces a single sort
key that preserves locality across all clustering columns.
"""

from __future__ import annotations

import json
import math
from collections.abc import Iterable, Sequence
from itertools import chain, groupby, pairwise

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sluice.functions.names import quoted
from sluice.operators.ordering import RangeBoundaries, build_sort_key
from sluice.session import scoped_settings
from sluice.sources.rows import from_rows
from sluice.storage import Location
from sluice.tables.compaction import (
    SORTED_BYTES_PER_TASK,
    TARGET_FILE_BYTES,
    FileGroup,
    parent_folder,
    plan_file_merges,
    iter_file_batches,
)
from sluice.tables.table import FILE_URL_COLUMN, Table, list_files

_Z_VALUE_COLUMN = "_z_value"
_MIN_RANKS = 256
_RANKS_PER_FILE = 8
_SAMPLES_PER_RANK = 8


def write_clustered(
    table: Table, df: DataFrame, columns: Sequence[str], max_files: int
) -> None:
    """Overwrite the table, Z-ordered by ``columns``, with at most ``max_files`` files per partition."""
    table.recover()
    df = table.conform(df)
    df = _with_z_value(df, columns, table.partition_by, max_files)
    repartitioned_df = _repartition_by_range(table, df, max_files, may_split="true")
    table.commit(_stage_sorted(table, repartitioned_df, table.each_file_name()))


def cluster(
    table: Table, columns: Sequence[str], target_bytes: int = TARGET_FILE_BYTES
) -> list[FileGroup]:
    """Z-order partitions into files of about ``target_bytes`` and return the rewritten file groups.

    This also compacts small files. Partitions with no new files since they were last clustered on
    these columns are skipped, so the cost scales with the changed partitions, not the table size.
    Large files are sorted in slices by multiple tasks, and the slices are then merged.
    """
    n_runs, watermark_millis = 0, -1
    while (commit_metadata := table.written(_run_id(columns, n_runs))) is not None:
        n_runs = n_runs + 1
        watermark_millis = commit_metadata["newest_file_millis"]
    files_df = table.files().withColumn("folder", parent_folder(F.col("file_path")))
    changed_df = (
        files_df.filter(F.unix_millis("modified_at") > watermark_millis)
        .select("folder")
        .distinct()
    )

    rewritten_groups = []
    for batch, next_batch in pairwise(
        chain(
            iter_file_batches(files_df.join(changed_df, "folder", "left_semi")), [None]
        )
    ):
        df = _repartition_file_batch(
            table,
            table.read(batch.names, with_url=True),
            batch.groups,
            columns,
            target_bytes,
        )
        staging_dir = _stage_sorted(table, df, batch.names)
        _merge_slices(table, staging_dir, batch.groups, target_bytes)
        max_modified_df = list_files(table.spark, staging_dir, [""]).agg(
            F.unix_millis(F.max("modified_at"))
        )
        watermark_millis = max_modified_df.first()[0] or watermark_millis
        # Record the run ID only with the last batch, since it marks the whole table as clustered.
        run_id = _run_id(columns, n_runs) if next_batch is None else None
        table.commit(staging_dir, run_id, newest_file_millis=watermark_millis)
        rewritten_groups += batch.groups
    return rewritten_groups


def _run_id(columns: Sequence[str], run_number: int) -> str:
    return f"cluster.{'.'.join(columns)}.{run_number}"


def _repartition_file_batch(
    table: Table,
    df: DataFrame,
    groups: list[FileGroup],
    columns: Sequence[str],
    target_bytes: int,
) -> DataFrame:
    """Split large partitions into one task per slice, keeping each small partition in a single task."""
    slice_bytes = min(target_bytes, SORTED_BYTES_PER_TASK)
    n_tasks = math.ceil(sum(group.size_bytes for group in groups) / slice_bytes)
    n_files = sum(group.files_needed(target_bytes) for group in groups)
    df = _with_z_value(df, columns, table.partition_by, n_files)
    if large_folders := [
        (group.folder, True) for group in groups if group.size_bytes > slice_bytes
    ]:
        df = df.withColumn(
            "_folder", parent_folder(table.root.relative_name(FILE_URL_COLUMN))
        )
        large_folders_df = from_rows(
            table.spark, large_folders, "_folder string, _is_large boolean"
        )
        return _repartition_by_range(
            table, df.join(large_folders_df, "_folder", "left"), n_tasks, "_is_large"
        )
    n_tasks = max(
        n_tasks, min(len(groups), table.spark.sparkContext.defaultParallelism)
    )
    return df.repartition(n_tasks, *map(quoted, table.partition_by))


def _merge_slices(
    table: Table, staging_dir: Location, groups: list[FileGroup], target_bytes: int
) -> None:
    """Merge adjacent slices so that no partition exceeds its target file count."""
    file_counts = {
        g.folder: g.files_needed(target_bytes)
        for g in groups
        if g.size_bytes > SORTED_BYTES_PER_TASK
    }
    if file_counts and target_bytes > SORTED_BYTES_PER_TASK:
        for batch in iter_file_batches(
            list_files(table.spark, staging_dir, list(file_counts))
        ):
            merge_plans = (
                plan_file_merges(sizes, file_counts[folder])
                for folder, sizes in batch.sizes.items()
            )
            table.join_staged(staging_dir, list(chain.from_iterable(merge_plans)))


def _repartition_by_range(
    table: Table, df: DataFrame, n_tasks: int, may_split: str
) -> DataFrame:
    """Range-partition by table partition and z-value, splitting a partition only if ``may_split`` holds."""
    # The input Spark partition ID breaks ties, so a heavily skewed z-value can span multiple tasks.
    range_key = F.expr(
        f"if({may_split}, struct({_Z_VALUE_COLUMN}, spark_partition_id() AS task), NULL)"
    )
    return df.repartitionByRange(n_tasks, *map(quoted, table.partition_by), range_key)


def _stage_sorted(
    table: Table, df: DataFrame, replaced_files: Iterable[str]
) -> Location:
    sorted_df = df.sortWithinPartitions(
        *map(quoted, table.partition_by), _Z_VALUE_COLUMN
    )
    # Whole-stage codegen can fuse the rank lookups into a method too large for the JVM to JIT-compile.
    with scoped_settings(
        df.sparkSession, {"spark.sql.codegen.hugeMethodLimit": "8000"}
    ):
        return table.stage(
            sorted_df.select(*map(quoted, table.schema.names)), replaces=replaced_files
        )


def _with_z_value(
    df: DataFrame, columns: Sequence[str], partition_by: Sequence[str], n_files: int
) -> DataFrame:
    n_bits = 62 // len(columns)
    partition_key = build_sort_key(df.schema, partition_by).alias("partition")
    sort_keys = [
        F.struct(partition_key, build_sort_key(df.schema, [c]).alias("value"))
        for c in columns
    ]
    n_ranges = max(_MIN_RANKS, _RANKS_PER_FILE * n_files)
    bounds_per_key = RangeBoundaries.from_sample(
        df, sort_keys, n_ranges, df.count(), _SAMPLES_PER_RANK
    )

    ranked_df = df.withColumn(_Z_VALUE_COLUMN, F.lit(0))
    lower_index = F.col("_slice") - 1
    for index, (key, bounds) in enumerate(zip(sort_keys, bounds_per_key)):
        spread_ranks = [
            _spread_bits(rank, len(columns)) << index
            for rank in _ranks_in_partition(bounds, n_bits)
        ]
        lookup = F.from_json(F.lit(json.dumps(spread_ranks)), "array<bigint>")
        in_partition = bounds.at(lower_index)["partition"] == F.col("_key.partition")
        z_value = F.col(_Z_VALUE_COLUMN).bitwiseOR(
            F.when(in_partition, F.get(lookup, lower_index)).otherwise(0)
        )
        ranked_df = bounds.locate(ranked_df, key, "_key", "_slice").withColumn(
            _Z_VALUE_COLUMN, z_value
        )
    return ranked_df


def _ranks_in_partition(bounds: RangeBoundaries, n_bits: int) -> list[int]:
    """Return the rank of each range boundary within its partition, scaled to ``n_bits`` bits."""
    ranks = []
    for _, group in groupby(json.loads(value)["partition"] for value in bounds.values):
        n = len(list(group))
        ranks += [(position << n_bits) // (n + 1) for position in range(1, n + 1)]
    return ranks


def _spread_bits(rank: int, stride: int) -> int:
    """Spread the bits of ``rank`` to be ``stride`` positions apart for interleaving with other columns."""
    return int(("0" * (stride - 1)).join(f"{rank:b}"), 2)
