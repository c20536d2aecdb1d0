"""Partition a corpus into bounded-size shards so that identical text windows are co-located.

1. A window's *anchor* is its minimizer: the short n-gram with the smallest hash. Identical windows
   have the same anchor, and adjacent windows usually share one, so there are few anchors to shuffle.
2. A window with a unique anchor cannot be a duplicate. Every other anchor has a *home block*: the
   block of text where it first occurs. All copies of a passage therefore share a home block.
3. Consecutive windows with the same home block form a *segment* (or stretch), whose text is routed
   to that block's shard. There, an operator-supplied search finds the duplicate windows.
4. A skewed home block that exceeds one shard, such as boilerplate in a third of all documents, is
   split across shards. These exchange 128-bit fingerprints of windows they cannot resolve locally.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from sluice.llm.arrays import (
    ByteSequences,
    Words,
    changes,
    expand_groups,
    find_group_offsets,
    find_text_indices,
    slices,
)
from sluice.llm.corpus import (
    DOC_KEY_COLUMNS,
    join_aggregate,
    select_keyed_text,
    evaluate_once,
)
from sluice.llm.packing import (
    map_packed_partitions,
    pack_by_partition,
    packed_schema,
    estimate_num_partitions,
    assign_partitions,
)
from sluice.llm.scratch import ScratchDir, stored

SHARD_BYTES = 1_500_000
SPANS_TYPE = "array<struct<start: int, stop: int>>"

_BLOCK_BYTES = 4096
_RESOLVED = -1
_RUN_SCHEMA = "anchor long, doc long, variant long, ordinal int, start int, stop int, occurrences int"
_SPAN_COLUMNS = (*DOC_KEY_COLUMNS, "start", "stop")


@dataclass(frozen=True)
class WindowSearch:
    """Deduplication policy and per-shard search function for windows of ``width`` units.

    With ``spare_first``, a window is removed if it occurs in a lower-ranked document; otherwise it
    is removed if it occurs anywhere else. ``in_shard(units, ranks, width)`` receives a shard's
    segments in rank order. It returns two ascending arrays of window start indices: windows covering
    everything it can remove locally, and windows that must still be compared across shards.
    """

    units: type[ByteSequences] | type[Words]
    width: int
    spare_first: bool
    in_shard: Callable[..., tuple[np.ndarray, np.ndarray]]


def with_repeated_spans(
    docs: DataFrame, search: WindowSearch, shard_bytes: int
) -> DataFrame:
    """Return each row's ``doc_id``, binary ``text`` and duplicate ``spans`` for ``remove_spans``."""
    if search.width < 1 or shard_bytes < 2:
        raise ValueError("The window and the shard size must be positive")
    keyed_docs = select_keyed_text(docs).withColumn(
        "text", F.col("text").cast("binary")
    )
    with ScratchDir(docs.sparkSession) as scratch:
        runs = scratch.store(
            keyed_docs.mapInArrow(partial(_find_anchor_runs, search), _RUN_SCHEMA)
        )
        segments, split_bytes = _route_to_shards(runs, search, shard_bytes, scratch)
        num_partitions = estimate_num_partitions(docs.sparkSession, split_bytes)
        shard_results = scratch.store(
            _join_offsets(keyed_docs, segments, "inner")
            .select(
                *DOC_KEY_COLUMNS,
                F.inline(evaluate_once(F.col("text"), _extract_segment_texts)),
            )
            .groupBy("shard")
            .applyInArrow(
                lambda shard: _search_shard(search, num_partitions, shard),
                packed_schema(*_SPAN_COLUMNS, "high", "low"),
            )
        )
        local_spans = shard_results.filter(F.col("part") == _RESOLVED).select(
            F.inline(F.arrays_zip(*_SPAN_COLUMNS))
        )
        cross_shard_spans = map_packed_partitions(
            shard_results.filter(F.col("part") != _RESOLVED),
            num_partitions,
            partial(_compare_fingerprints, search.spare_first),
            "doc long, variant long, start long, stop long",
        )
        span_list = F.sort_array(F.collect_set(F.struct("start", "stop"))).alias(
            "spans"
        )
        spans = stored(
            local_spans.union(cross_shard_spans)
            .groupBy(*DOC_KEY_COLUMNS)
            .agg(span_list)
        )
    return _join_offsets(keyed_docs, spans, "left").select("doc_id", "text", "spans")


def remove_spans(batch: pa.RecordBatch) -> tuple[pa.Array, pa.Array]:
    """Remove the spans from each text and return the remaining bytes and the merged spans."""
    remaining, removed = [], []
    for text, spans in zip(batch["text"].to_pylist(), batch["spans"].to_pylist()):
        bounds = [0]
        for span in spans or ():
            if len(bounds) > 1 and span["start"] <= bounds[-1]:
                bounds[-1] = max(bounds[-1], span["stop"])
            else:
                bounds += span["start"], span["stop"]
        bounds.append(len(text))
        remaining.append(
            b"".join(text[start:stop] for start, stop in zip(bounds[::2], bounds[1::2]))
        )
        removed.append(list(zip(bounds[1::2], bounds[2::2])))
    span_type = pa.struct([("start", pa.int32()), ("stop", pa.int32())])
    return pa.array(remaining, pa.binary()), pa.array(removed, pa.list_(span_type))


def _join_offsets(docs: DataFrame, offsets: DataFrame, how: str) -> DataFrame:
    """Join offsets to documents with a shuffle hash join, which avoids sorting the texts.

    Offsets grow with the corpus, so they are never broadcast.
    """
    return docs.join(offsets.hint("shuffle_hash"), DOC_KEY_COLUMNS, how)


def _route_to_shards(
    runs: DataFrame, search: WindowSearch, shard_bytes: int, scratch: ScratchDir
) -> tuple[DataFrame, int]:
    """Return each document's routed segments, and an upper bound on the bytes of split home blocks."""
    block_id = F.xxhash64(*DOC_KEY_COLUMNS, F.expr(f"start div {_BLOCK_BYTES}"))
    is_repeated = (
        F.min("doc") < F.max("doc") if search.spare_first else F.sum("occurrences") > 1
    )
    anchor_bytes = F.sum(F.col("stop") - F.col("start"))
    anchors = scratch.store(
        runs.groupBy("anchor")
        .agg(
            F.min_by(block_id, "doc").alias("home"),
            anchor_bytes.alias("load"),
            is_repeated.alias("recurs"),
        )
        .filter("recurs")
    )
    home_blocks = anchors.groupBy("home").agg(F.sum("load").alias("load"))
    home_blocks = home_blocks.withColumn(
        "shares", F.ceil(F.col("load") / (shard_bytes // 2))
    )
    is_split = F.col("shares") > 1
    total_bytes, split_bytes = home_blocks.agg(
        F.sum("load"), F.sum(F.when(is_split, F.col("load")))
    ).first()

    num_shards = F.lit((total_bytes or 0) // shard_bytes + 1)
    salt = F.pmod(block_id, F.coalesce("shares", F.lit(1)))
    routes = join_aggregate(
        anchors.select("anchor", "home"),
        home_blocks.filter(is_split).drop("load"),
        "home",
        "left",
    )
    window_spec = Window.partitionBy(*DOC_KEY_COLUMNS, "shard", "split").orderBy(
        "ordinal"
    )
    segments = (
        runs.join(routes, "anchor")
        .select(
            *_SPAN_COLUMNS,
            "ordinal",
            ((F.pmod("home", num_shards) + salt) % num_shards).alias("shard"),
            F.isnotnull("shares").alias("split"),
        )
        .repartition(*DOC_KEY_COLUMNS)
        .withColumn("stretch", F.col("ordinal") - F.dense_rank().over(window_spec))
        .groupBy(*DOC_KEY_COLUMNS, "shard", "split", "stretch")
        .agg(F.min("start").alias("start"), F.max("stop").alias("stop"))
        .groupBy(*DOC_KEY_COLUMNS)
        .agg(
            F.collect_list(F.struct("shard", "split", "start", "stop")).alias("places")
        )
    )
    return scratch.store(segments), split_bytes or 0


def _extract_segment_texts(text: Column) -> Column:
    def with_text(segment: Column) -> Column:
        return segment.withField(
            "text",
            F.substring(text, segment["start"] + 1, segment["stop"] - segment["start"]),
        )

    return F.transform("places", with_text)


def _find_anchor_runs(
    search: WindowSearch, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Emit one row, with its byte range, per run of consecutive windows that share an anchor."""
    width = search.width
    anchor_width = max(search.width // 4, 1)
    for batch in slices(batches):
        units = search.units(batch["text"])
        has_window = np.diff(units.bounds) >= width
        if not has_window.any():
            continue
        hashes = units.hashes(anchor_width)
        anchor_positions = _sliding_argmin(hashes, width - anchor_width + 1)
        is_boundary = np.append(changes(anchor_positions), True)
        is_boundary[units.bounds[:-1][has_window]] = is_boundary[
            units.bounds[1:][has_window] - width + 1
        ] = True
        bounds = np.flatnonzero(is_boundary)
        text_idx = find_text_indices(units.bounds, bounds[:-1])
        in_text = bounds[:-1] + width <= units.bounds[text_idx + 1]
        text_idx, run_starts, run_ends = (
            text_idx[in_text],
            bounds[:-1][in_text],
            bounds[1:][in_text] + width - 1,
        )
        anchors = hashes[anchor_positions[run_starts]].view(np.int64)
        starts, stops = units.extent(text_idx, run_starts, run_ends)

        # Periodic text repeats the same anchor, so collapse those runs into one row per block.
        group_offsets = find_group_offsets(text_idx, anchors, starts // _BLOCK_BYTES)
        group_starts = group_offsets[:-1]
        _, ordinals = expand_groups(np.diff(find_group_offsets(text_idx[group_starts])))
        int_columns = {
            "ordinal": ordinals,
            "start": starts[group_starts],
            "stop": stops[group_offsets[1:] - 1],
        }
        yield pa.record_batch(
            {
                "anchor": anchors[group_starts],
                **{
                    name: batch[name].take(text_idx[group_starts])
                    for name in DOC_KEY_COLUMNS
                },
                **{
                    name: values.astype(np.int32)
                    for name, values in int_columns.items()
                },
                "occurrences": np.diff(group_offsets).astype(np.int32),
            }
        )


def _sliding_argmin(hashes: np.ndarray, window_size: int) -> np.ndarray:
    """Return the first position of the minimum hash in each window, comparing the upper 32 bits."""
    minima = hashes >> 32 << 32 | np.arange(len(hashes), dtype=np.uint64)
    covered = 1
    while covered < window_size:
        step = min(covered, window_size - covered)
        minima = np.minimum(minima[:-step], minima[step:])
        covered += step
    return minima.astype(np.uint32)


def _search_shard(
    search: WindowSearch, num_partitions: int, shard: pa.Table
) -> pa.Table:
    """Return locally resolved spans, plus fingerprints of unresolved windows from split home blocks."""
    shard = shard.sort_by("doc")
    ranks, variants, offsets, is_split = (
        shard[name].to_numpy() for name in (*DOC_KEY_COLUMNS, "start", "split")
    )
    units = search.units(shard["text"].combine_chunks())
    removed, unresolved = search.in_shard(units, ranks, search.width)

    def to_spans(
        first_windows: np.ndarray, last_windows: np.ndarray
    ) -> dict[str, np.ndarray]:
        text_idx = find_text_indices(units.bounds, first_windows)
        starts, stops = (
            pos + offsets[text_idx]
            for pos in units.extent(
                text_idx, first_windows, last_windows + search.width
            )
        )
        return dict(
            zip(_SPAN_COLUMNS, (ranks[text_idx], variants[text_idx], starts, stops))
        )

    is_span_start = changes(find_text_indices(units.bounds, removed))
    is_span_start[1:] |= np.diff(removed) > search.width
    sentinels = np.full(is_span_start.sum(), _RESOLVED)
    results = [
        pack_by_partition(
            sentinels,
            **to_spans(removed[is_span_start], removed[np.roll(is_span_start, -1)]),
            high=sentinels,
            low=sentinels,
        )
    ]
    if is_split.any():
        unresolved = unresolved[is_split[find_text_indices(units.bounds, unresolved)]]
        high, low = (units.hashes(search.width, seed)[unresolved] for seed in (1, 2))
        results.append(
            pack_by_partition(
                assign_partitions(high, num_partitions),
                **to_spans(unresolved, unresolved),
                high=high,
                low=low,
            )
        )
    return pa.Table.from_batches(results)


def _compare_fingerprints(spare_first: bool, *columns: np.ndarray) -> pa.RecordBatch:
    *span_columns, high, low = columns
    order = np.lexsort((low, high))
    group_offsets = find_group_offsets(high[order], low[order])
    ranks = span_columns[0][order]
    group_sizes = np.diff(group_offsets)
    if spare_first:
        is_duplicate = ranks > np.repeat(
            np.minimum.reduceat(ranks, group_offsets[:-1]), group_sizes
        )
    else:
        is_duplicate = np.repeat(group_sizes > 1, group_sizes)
    return pa.record_batch(
        {
            name: values[order[is_duplicate]]
            for name, values in zip(_SPAN_COLUMNS, span_columns)
        }
    )
