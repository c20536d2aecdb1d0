"""Shuffle hashes as packed arrays to avoid per-row overhead.

A corpus has nearly as many shingles as words, and the overhead of a Spark row exceeds the hash it
holds. Each task instead emits one row per batch and target partition, with records in parallel arrays.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sluice.llm.arrays import find_group_offsets, to_list_array, splitmix64, slices
from sluice.llm.scratch import ScratchDir

RECORDS_PER_TASK = 1_500_000

# A key in at least this many texts of one batch is a hot key, and is spread across tasks to avoid skew.
_HOT_KEY_BATCH_THRESHOLD = 8
_HOT_KEY_MARKER = -1
_HOT_KEY_COUNT = 2**15 - 1

KeyExtractor = Callable[[pa.Array], tuple[np.ndarray, np.ndarray]]


def estimate_num_partitions(spark: SparkSession, n_records: int) -> int:
    """Return a partition count that bounds memory per task, using all cores if the input is large enough."""
    parallelism = min(spark.sparkContext.defaultParallelism, n_records // 10_000)
    return max(1, parallelism, -(-n_records // RECORDS_PER_TASK))


def assign_partitions(hashes: np.ndarray, parts: int) -> np.ndarray:
    """Return each hash's partition id, splitting the unsigned 64-bit space into ``parts`` equal ranges."""
    return ((hashes.view(np.uint64) >> 32) * np.uint64(parts) >> 32).view(np.int64)


def packed_schema(*columns: str) -> str:
    """Return the DDL schema of the rows that ``pack_by_partition`` produces for these columns."""
    return ", ".join(["part int", *(f"{name} array<long>" for name in columns)])


def pack_by_partition(parts: np.ndarray, **columns: np.ndarray) -> pa.RecordBatch:
    """Pack records into one row per partition, preserving their order. Columns must be 64-bit."""
    sort_keys = np.sort(parts << 32 | np.arange(len(parts)))
    parts = sort_keys >> 32
    order = sort_keys & 0xFFFFFFFF
    offsets = find_group_offsets(parts)
    arrays = {
        name: to_list_array(offsets, values.view(np.int64)[order])
        for name, values in columns.items()
    }
    return pa.record_batch({"part": parts[offsets[:-1]].astype(np.int32), **arrays})


def map_packed_partitions(
    packed: DataFrame, parts: int, func: Callable[..., pa.RecordBatch], schema: str
) -> DataFrame:
    """Repartition by ``part`` and call ``func`` on each partition with one flat array per packed column."""

    def process_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        chunks = [
            [column.flatten().to_numpy() for column in batch.columns[1:]]
            for batch in batches
        ]
        columns = [np.concatenate(column) for column in zip(*chunks)]
        chunks.clear()
        if columns:
            yield func(*columns)

    return packed.repartitionById(parts, "part").mapInArrow(process_partition, schema)


def find_shared_keys(
    texts: DataFrame, keys_of: KeyExtractor, n_keys: int, scratch: ScratchDir
) -> DataFrame:
    """Return ``(node, keys)`` rows listing the keys each text shares with another text, rarest first.

    ``texts`` must have a unique, non-negative ``node`` id and a ``text`` column. ``keys_of`` maps an
    array of texts to text indices and each text's distinct 64-bit keys; ``n_keys`` is the estimated
    total. Keys are counted across all texts, so every list follows one global order, hot keys last.
    """
    spark = texts.sparkSession
    parts = estimate_num_partitions(spark, n_keys)
    by_key = texts.select("node", "text").mapInArrow(
        partial(_partition_keys, keys_of, parts), packed_schema("keys", "nodes")
    )
    shared_keys = scratch.store(
        map_packed_partitions(
            by_key,
            parts,
            partial(_filter_shared_keys, parts),
            packed_schema("nodes", "counts", "keys"),
        )
    )
    output_parts = min(
        parts,
        estimate_num_partitions(
            spark, shared_keys.agg(F.sum(F.size("counts"))).first()[0] or 0
        ),
    )
    by_node = shared_keys.withColumn("part", F.col("part") % output_parts)
    return map_packed_partitions(
        by_node, output_parts, _group_keys_by_node, "node long, keys array<long>"
    )


def _partition_keys(
    keys_of: KeyExtractor, parts: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in filter(len, batches):
        extracted = [
            (chunk["node"].to_numpy(), *keys_of(chunk["text"]))
            for chunk in slices([batch])
        ]
        nodes = np.concatenate(
            [node_ids[text_indices] for node_ids, text_indices, _ in extracted]
        )
        keys = np.concatenate([keys for _, _, keys in extracted])
        extracted.clear()
        distinct_keys, counts = np.unique(keys, return_counts=True)
        hot_keys = distinct_keys[counts >= _HOT_KEY_BATCH_THRESHOLD]

        # Salt hot keys by routing their records to a partition chosen per batch. Send a marker to
        # that partition and to the key's regular partition, so both treat the key as hot.
        partition_ids = assign_partitions(keys, parts)
        salted_partition = assign_partitions(
            splitmix64(batch["node"].to_numpy()[:1]), parts
        )
        if len(hot_keys):
            partition_ids[
                hot_keys.take(np.searchsorted(hot_keys, keys), mode="clip") == keys
            ] = salted_partition
        yield pack_by_partition(
            np.concatenate(
                [
                    partition_ids,
                    assign_partitions(hot_keys, parts),
                    np.repeat(salted_partition, len(hot_keys)),
                ]
            ),
            keys=np.concatenate([keys, hot_keys, hot_keys]),
            nodes=np.concatenate([nodes, np.full(2 * len(hot_keys), _HOT_KEY_MARKER)]),
        )


def _filter_shared_keys(
    parts: int, keys: np.ndarray, nodes: np.ndarray
) -> pa.RecordBatch:
    order = np.argsort(keys)
    offsets = find_group_offsets(keys[order])
    group_sizes = np.diff(offsets)
    is_marker = nodes == _HOT_KEY_MARKER
    is_hot = np.logical_or.reduceat(is_marker[order], offsets[:-1])
    counts = np.empty(len(keys), np.int64)
    counts[order] = np.repeat(
        np.where(is_hot, _HOT_KEY_COUNT, np.minimum(group_sizes, _HOT_KEY_COUNT)),
        group_sizes,
    )
    is_shared = (counts > 1) & ~is_marker
    nodes = nodes[is_shared]
    return pack_by_partition(
        assign_partitions(splitmix64(nodes), parts),
        nodes=nodes,
        counts=counts[is_shared],
        keys=keys[is_shared],
    )


def _group_keys_by_node(
    nodes: np.ndarray, counts: np.ndarray, keys: np.ndarray
) -> pa.RecordBatch:
    order = np.lexsort((keys, counts.astype(np.int16), nodes))
    nodes = nodes[order]
    offsets = find_group_offsets(nodes)
    return pa.record_batch(
        {"node": nodes[offsets[:-1]], "keys": to_list_array(offsets, keys[order])}
    )
