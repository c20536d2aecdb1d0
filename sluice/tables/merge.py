"""Upserts on Parquet: only the files that contain a matching key are read in full and rewritten.

Large batches are range-partitioned by key, and large tables are pruned using per-file key ranges.
For small tables, pruning would take longer than scanning all keys. Unless the rewritten files are
small, their unchanged rows are written by the task that reads them, with no shuffle or sort.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator, Sequence
from contextlib import nullcontext
from dataclasses import dataclass
from itertools import islice

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DataType, DateType, IntegralType, StringType

from sluice.functions.names import named, quoted
from sluice.functions.rules import all_true
from sluice.operators.joins import MAX_BROADCAST_BYTES, prepare_skew_join, without_match
from sluice.operators.key_filter import (
    BLOOM_MATCH_COLUMN,
    flag_bloom_matches,
    split_by_keys,
)
from sluice.operators.ranking import get_latest_per_key
from sluice.session import cached, clone_session, new_work_folder
from sluice.tables.compaction import TARGET_FILE_BYTES
from sluice.tables.key_ranges import find_files_by_key_range
from sluice.tables.table import FILE_URL_COLUMN, FILES_PER_WAVE, Table

OLD, NEW = "_old", "_new"

_BYTES_PER_FIELD = 16
_MIN_FILES_FOR_STATS = 8
_SHUFFLED_PER_STORED_BYTE = 4
_UNKNOWN_BYTES = 2**63 - 1

# Concurrent output writers let a task skip sorting its rows by partition before writing.
_UNSORTED_WRITE_SETTINGS = {"spark.sql.maxConcurrentOutputFileWriters": "20"}


def merge(
    table: Table,
    source: DataFrame,
    keys: Sequence[str],
    order_by: str | None = None,
    write_id: str | None = None,
    expected: DataFrame | None = None,
) -> list[str] | None:
    """Upsert ``source``: update every target row with a matching key and insert unmatched source rows.

    Nulls overwrite existing values, but columns missing from the source are left unchanged. A row
    moves to another partition if its partition columns change. Returns the folders written to, or
    None if ``write_id`` is already committed.

    Args:
        keys: The merge key columns. They must be non-null in every source row.
        order_by: The column used to deduplicate the source, keeping the greatest value per key.
            Without it, duplicate source keys raise an error. If the table also has this column,
            an older row never replaces a newer one, so batches can be merged in any order.
        expected: Column values identifying the rows that later merges will update. These rows go
            to separate files to reduce write amplification. This only affects the file layout.
    """
    if table.written(write_id) is not None:
        return None
    target_has_order_column = order_by in table.schema.names
    if order_by is not None:
        source = reduce_per_key(
            source, keys, lambda df: get_latest_per_key(df, keys, [order_by])
        )
    conformed_df = table.conform(
        source if target_has_order_column or order_by is None else source.drop(order_by)
    )
    with cached(
        conformed_df.select(*map(named, keys), F.struct("*").alias(NEW))
    ) as updates:
        if order_by is None:
            _reject_duplicate_keys(updates, keys)
        old, new = F.col(OLD), F.col(NEW)
        for name in missing_columns(conformed_df, source):
            new = new.withField(quoted(name), old[name])
        merged_row = (
            F.when(old[order_by] > new[order_by], old).otherwise(new)
            if target_has_order_column
            else new
        )
        staged = None
        for match in match_target_rows(table, updates, keys):
            staged = table.stage(
                match.rewritten(merged_row, expected), replaces=match.files, into=staged
            )
    return table.commit(staged, write_id)


def reduce_per_key(
    source: DataFrame,
    keys: Sequence[str],
    reduce_fn: Callable[[DataFrame], DataFrame],
    single_row_fn: Callable[[DataFrame], DataFrame] = lambda df: df,
) -> DataFrame:
    """Reduce each key's rows with ``reduce_fn``; ``single_row_fn`` must be equivalent for unique keys.

    For a large source, keys are counted first so that most rows with a unique key skip the sort and shuffle.
    """
    if not _is_worth_rescanning(source):
        return reduce_fn(source)
    counts = source.groupBy(*map(named, keys)).agg(F.count("*").alias("_copies"))
    duplicates_df, unique_df = split_by_keys(
        source, counts.filter("_copies > 1").drop("_copies")
    )
    return single_row_fn(unique_df).unionByName(reduce_fn(duplicates_df))


def missing_columns(target_df: DataFrame, source: DataFrame) -> list[str]:
    """Return the target columns that are missing from the source, ignoring case."""
    source_columns = {name.lower() for name in source.columns}
    return [name for name in target_df.columns if name.lower() not in source_columns]


@dataclass(frozen=True)
class MergeMatch:
    """The result of matching updates against one batch of target files.

    Attributes:
        files: One batch of the files that contain a matching key.
        pairs: ``_old`` and ``_new`` structs for rows in those files. The last batch also includes
            the inserts, which have only ``_new``.
        bystanders: The unchanged rows in those files that are not in ``pairs``.
        stored_bytes: The size of those files.
        update_bytes: The size of the updates for the last batch, otherwise 0.
    """

    table: Table
    keys: list[str]
    files: list[str]
    pairs: DataFrame
    bystanders: DataFrame
    stored_bytes: int
    update_bytes: int

    @property
    def is_small_batch(self) -> bool:
        return self.update_bytes <= TARGET_FILE_BYTES

    def rewritten(
        self, merged_row: Column, expected: DataFrame | None = None
    ) -> DataFrame:
        """Return the rows that replace ``files``. Each pair yields ``merged_row``, or its old row if null.

        Rows that are ``expected`` to change go to separate tasks, and therefore to separate files.
        """
        table = self.table
        sort_columns = [*map(named, self.table.partition_by + self.keys)]
        shuffle_df = self.pairs.select(F.coalesce(merged_row, OLD).alias("row")).select(
            "row.*"
        )
        passthrough_df = self.bystanders
        if _fits_one_task(self.stored_bytes):
            shuffle_df, passthrough_df = passthrough_df.union(
                shuffle_df
            ), passthrough_df.limit(0)
            if self.is_small_batch:
                return self._by_partition(shuffle_df, expected).sortWithinPartitions(
                    *sort_columns
                )
        if expected is not None:
            (hot_df, shuffle_df), (hot_passthrough_df, passthrough_df) = (
                split_by_keys(df, expected) for df in (shuffle_df, passthrough_df)
            )
            passthrough_df = passthrough_df.union(
                table.rebalanced(hot_df.union(hot_passthrough_df)).sortWithinPartitions(
                    *sort_columns
                )
            )
        if self.is_small_batch:
            repartitioned_df = table.rebalanced(shuffle_df)
        else:
            # Use the input partition ID as a salt to split heavily skewed keys.
            num_partitions = math.ceil(
                (self.stored_bytes + self.update_bytes) / TARGET_FILE_BYTES
            )
            repartitioned_df = shuffle_df.repartitionByRange(
                num_partitions, *sort_columns, F.spark_partition_id()
            )
        return repartitioned_df.sortWithinPartitions(*sort_columns).union(
            passthrough_df
        )

    def _by_partition(self, df: DataFrame, expected: DataFrame | None) -> DataFrame:
        """Repartition a small DataFrame: each table partition in one task, its ``expected`` rows in another."""
        if expected is None:
            return self.table.rebalanced(df)
        num_buckets = df.sparkSession.sparkContext.defaultParallelism
        bucket = F.pmod(
            F.hash(F.lit(0), *map(named, self.table.partition_by)), F.lit(num_buckets)
        )
        partition_id = F.when(F.col(BLOOM_MATCH_COLUMN), bucket).otherwise(
            bucket + num_buckets
        )
        return (
            flag_bloom_matches(df, expected)
            .repartitionById(2 * num_buckets, partition_id)
            .drop(BLOOM_MATCH_COLUMN)
        )


def match_target_rows(
    table: Table, updates: DataFrame, keys: Sequence[str]
) -> Iterator[MergeMatch]:
    """Match cached ``updates``, one row per key with its payload in ``_new``, against a table.

    Files without a matching key are pruned or have only their key columns read. The update keys are
    broadcast if they are small enough, as in a micro-batch. Otherwise, a key-only join runs first.
    In both cases, almost all unmatched rows avoid the join shuffle.
    """
    keys, key_columns = list(keys), [named(key) for key in keys]
    key_bytes, range_filter = _get_key_size_and_filter(updates, keys)
    update_bytes = _estimate_size_bytes(updates.select("*"))
    can_broadcast = key_bytes <= MAX_BROADCAST_BYTES
    updates = prepare_skew_join(updates)
    update_keys = (
        F.broadcast(updates.select(key_columns))
        if can_broadcast
        else updates.select(key_columns)
    )

    def find_matched_keys(df: DataFrame) -> DataFrame:
        return (
            df.filter(range_filter)
            .join(update_keys, keys, "left_semi")
            .select(*key_columns, FILE_URL_COLUMN)
        )

    table_df = table.read(with_url=True)
    if is_large(table_df) and _supports_range_filter(updates.schema[keys[0]].dataType):
        matched_keys = _search_in_batches(
            table, find_files_by_key_range(table, updates, keys[0]), find_matched_keys
        )
    else:
        matched_keys = find_matched_keys(table_df)

    with nullcontext() if can_broadcast else cached(matched_keys):
        candidates_df, unmatched_df = (
            (updates, None)
            if can_broadcast
            else split_by_keys(updates, matched_keys.drop(FILE_URL_COLUMN))
        )
        file_names, files, is_first_batch = (
            table.each_file_name(matched_keys),
            None,
            True,
        )
        while files is None or len(files) == FILES_PER_WAVE:
            files = list(islice(file_names, FILES_PER_WAVE))
            target_df = _read_for_rewrite(table, files).select(
                *key_columns, F.struct("*").alias(OLD)
            )
            stored_bytes, added_bytes = _estimate_size_bytes(target_df), 0
            if can_broadcast:
                target_df, unchanged_df = (
                    target_df.join(update_keys, keys, how)
                    for how in ("left_semi", "left_anti")
                )
            else:
                target_df, unchanged_df = split_by_keys(
                    target_df, matched_keys.drop(FILE_URL_COLUMN)
                )
            # Use two joins because a full outer join cannot split a skewed key.
            pairs = target_df.join(candidates_df, keys, "left")
            if len(files) < FILES_PER_WAVE:
                inserts = without_match(
                    candidates_df,
                    target_df if can_broadcast and is_first_batch else matched_keys,
                    keys,
                )
                inserts = (
                    inserts
                    if unmatched_df is None
                    else inserts.unionByName(unmatched_df)
                )
                pairs = pairs.unionByName(inserts, allowMissingColumns=True)
                added_bytes = update_bytes
            yield MergeMatch(
                table,
                keys,
                files,
                pairs,
                unchanged_df.select(f"{OLD}.*"),
                stored_bytes,
                added_bytes,
            )
            is_first_batch = False


def is_large(target_df: DataFrame) -> bool:
    """Return whether a full scan costs more than maintaining per-file statistics. Runs no Spark job."""
    return _estimate_size_bytes(target_df) > _MIN_FILES_FOR_STATS * TARGET_FILE_BYTES


def is_cheap_to_shuffle(target_df: DataFrame) -> bool:
    """Return whether a table is small enough for a merge to shuffle all its rows. Runs no Spark job."""
    return _fits_one_task(_estimate_size_bytes(target_df))


def _read_for_rewrite(table: Table, files: Sequence[str]) -> DataFrame:
    """Read ``files``, using a session configured for unsorted writes if they are costly to shuffle."""
    if is_cheap_to_shuffle(df := table.read(files)):
        return df
    return Table(
        clone_session(table.spark, _UNSORTED_WRITE_SETTINGS), table.root.path
    ).read(files)


def _is_worth_rescanning(source: DataFrame) -> bool:
    """Return whether the source is deterministic and known to be large. Runs no Spark job."""
    is_deterministic = source._jdf.queryExecution().analyzed().deterministic()
    return (
        is_deterministic
        and TARGET_FILE_BYTES < _estimate_size_bytes(source) < _UNKNOWN_BYTES
    )


def _fits_one_task(stored_bytes: int) -> bool:
    return stored_bytes * _SHUFFLED_PER_STORED_BYTE <= TARGET_FILE_BYTES


def _search_in_batches(
    table: Table, file_names: Iterator[str], search_fn: Callable[[DataFrame], DataFrame]
) -> DataFrame:
    """Apply ``search_fn`` to batches of files. Multi-batch results are materialized in the shared work folder."""
    batch = list(islice(file_names, FILES_PER_WAVE))
    if len(batch) < FILES_PER_WAVE:
        return search_fn(table.read(batch, with_url=True))
    folder = new_work_folder(table.spark, "merge-hits")
    while batch:
        matches_df = search_fn(table.read(batch, with_url=True))
        matches_df.hint("rebalance").write.parquet(folder, mode="append")
        batch = list(islice(file_names, FILES_PER_WAVE))
    return table.spark.read.schema(matches_df.schema).parquet(folder)


def _reject_duplicate_keys(updates: DataFrame, keys: Sequence[str]) -> None:
    counts = updates.groupBy(F.struct(*map(named, keys)).alias("key")).count()
    if duplicate := counts.filter("count > 1").first():
        raise ValueError(
            f"The source repeats the key {duplicate.key.asDict()}; give order_by to choose a row"
        )


def _estimate_size_bytes(df: DataFrame) -> int:
    """Estimate the size of the files or cached blocks that ``df`` reads. Runs no Spark job."""
    leaf_plan = df._jdf.queryExecution().withCachedData().collectLeaves().head()
    return int(str(leaf_plan.stats().sizeInBytes()))


def _supports_range_filter(key_type: DataType) -> bool:
    return isinstance(key_type, StringType | IntegralType | DateType)


def _get_key_size_and_filter(
    updates: DataFrame, keys: Sequence[str]
) -> tuple[int, Column]:
    """Return the estimated broadcast size of the keys in bytes, and a min/max filter on them.

    Parquet uses the filter to skip row groups, which is most effective on a table clustered by key.
    """
    key_columns = [named(key) for key in keys]
    schema = updates.schema
    range_columns = [
        named(key) for key in keys if _supports_range_filter(schema[key].dataType)
    ]
    text_bytes = F.octet_length(
        F.concat(*(column.cast("string") for column in key_columns))
    )
    n_rows, n_non_null, key_bytes, *ranges = updates.agg(
        F.count("*"),
        F.count(text_bytes),
        F.sum(text_bytes + _BYTES_PER_FIELD * len(keys)),
        *(F.array(F.min(column), F.max(column)) for column in range_columns),
    ).first()
    if n_non_null < n_rows:
        raise ValueError(
            f"The source has a null in its key {keys}, which could never match"
        )
    range_filter = all_true(
        c.between(F.lit(low), F.lit(high))
        for c, (low, high) in zip(range_columns, ranges)
    )
    return key_bytes or 0, range_filter
