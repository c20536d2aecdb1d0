"""Distributed union-find, and similarity clustering without enumerating all pairs in a cluster."""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sluice.llm.arrays import splitmix64
from sluice.llm.corpus import join_aggregate
from sluice.llm.scratch import ScratchDir

EDGES_PER_TASK = 1_000_000
TILE_SIDE = 2_000

CandidatePredicate = Callable[[Column, Column], Column]


@dataclass(frozen=True)
class SketchFilter:
    """``(node, sketch)`` rows too large to replicate per bucket, and a predicate on sketch pairs."""

    rows: DataFrame
    may_link: CandidatePredicate


def connected_components(
    edges: DataFrame, scratch: ScratchDir, links_per_task: int = EDGES_PER_TASK
) -> DataFrame:
    """Return ``(node, root)`` rows for materialized ``(a, b)`` edges, with one root per component.

    Each task runs union-find on a bounded partition of the edges. A node that appears in several
    partitions adds edges between its local roots, which form the smaller input to the next round.
    Roots are chosen by hash, so long chains shrink by a constant factor per round regardless of IDs.
    """
    round_mappings: list[DataFrame] = []
    min_tasks = edges.sparkSession.sparkContext.defaultParallelism
    while n_edges := edges.count():
        n_tasks = max(-(-n_edges // links_per_task), min(min_tasks, n_edges // 1000))
        partitioned = (
            edges.repartitionByRange(n_tasks, "a", "b")
            if n_tasks > 1
            else edges.coalesce(1)
        )
        forests = scratch.store(
            partitioned.mapInArrow(_union_find, "node long, root long, priority long")
        )
        if n_tasks == 1:
            round_mappings.append(forests.drop("priority"))
            break
        selected_roots = forests.groupBy("node").agg(
            F.min_by("root", "priority").alias("a")
        )
        round_mappings.append(selected_roots.withColumnRenamed("a", "root"))
        root_edges = forests.join(selected_roots, "node").select(
            "a", F.col("root").alias("b")
        )
        edges = scratch.store(root_edges.filter("a <> b").distinct())
        min_tasks = 1

    if not round_mappings:
        return edges.toDF("node", "root")
    roots = round_mappings.pop()
    for mapping in reversed(round_mappings):
        merged = mapping.join(roots.toDF("root", "final"), "root", "left")
        roots = scratch.store(
            merged.select("node", F.coalesce("final", "root").alias("root"))
        )
    return roots


def cluster_similar_nodes(
    members: DataFrame,
    verify_pairs: Callable[[DataFrame], DataFrame],
    scratch: ScratchDir,
    is_candidate: CandidatePredicate = lambda left, right: F.lit(True),
    sketches: SketchFilter | None = None,
) -> DataFrame:
    """Return ``(node, root)`` components equivalent to verifying all pairs in every bucket.

    ``members`` has a ``bucket`` column and a ``member`` struct with a ``node`` field.
    ``verify_pairs`` filters ``(a, b)`` pairs to true matches; ``is_candidate`` is a cheap prefilter.

    Each member is first compared with its bucket's minimum member (the pivot), which connects a
    near-duplicate cluster of any size in linear time. After that, only same-bucket pairs in different
    components can change the result, and all of those not pruned by ``sketches`` are verified.
    """
    left, right = F.col("member"), F.col("other")
    pivots = members.groupBy("bucket").agg(F.min("member").alias("other"))
    candidates = join_aggregate(members, pivots, "bucket").filter(
        (left["node"] != right["node"]) & is_candidate(left, right)
    )
    pivot_pairs = candidates.select(
        right["node"].alias("a"), left["node"].alias("b")
    ).distinct()
    roots = connected_components(scratch.store(verify_pairs(pivot_pairs)), scratch)

    labeled = members.join(roots, left["node"] == roots["node"], "left").select(
        "bucket", "member", F.coalesce("root", left["node"]).alias("root")
    )
    multi_root_buckets = (
        labeled.groupBy("bucket", "root")
        .count()
        .groupBy("bucket")
        .agg(
            F.max_by("root", F.struct("count", "root")).alias("largest"),
            _tile_grid_size(F.sum("count") - F.max("count"), F.sum("count")),
        )
        .filter("grid.down > 0")
    )
    unresolved = join_aggregate(labeled, multi_root_buckets, "bucket").withColumn(
        "member", left.withField("root", F.col("root"))
    )
    needs_verification = (left["root"] != right["root"]) & is_candidate(left, right)
    if sketches is not None:
        with_sketches = unresolved.withColumn("node", left["node"]).join(
            sketches.rows, "node"
        )
        unresolved = with_sketches.withColumn(
            "member", left.withField("sketch", F.col("sketch"))
        )
        needs_verification &= sketches.may_link(left["sketch"], right["sketch"])
    unresolved = scratch.store(unresolved.select("bucket", "member", "grid", "largest"))
    small_component_members = unresolved.filter("member.root <> largest")
    new_edges = scratch.store(
        verify_pairs(
            _generate_tiled_pairs(
                small_component_members, unresolved, needs_verification
            )
        )
    )
    if new_edges.isEmpty():
        return roots
    return connected_components(new_edges.union(roots.select("root", "node")), scratch)


def generate_candidate_pairs(
    members: DataFrame, scratch: ScratchDir, is_candidate: CandidatePredicate
) -> DataFrame:
    """Return same-bucket candidate pairs ``(a, b)``. See ``cluster_similar_nodes`` for the inputs."""
    left = F.col("member")
    right = F.col("other")
    size = F.count("*")
    grids = (
        members.groupBy("bucket")
        .agg(size.alias("size"), _tile_grid_size(size, size))
        .filter("size > 1")
    )
    candidates = scratch.store(join_aggregate(members, grids.drop("size"), "bucket"))
    return _generate_tiled_pairs(
        candidates,
        candidates,
        (left["node"] < right["node"]) & is_candidate(left, right),
    )


def min_per_component(roots: DataFrame, nodes: DataFrame, value: Column) -> DataFrame:
    """Map each node in ``roots`` to its component's minimum ``value``, as ``(node, least)`` rows."""
    node_values = roots.join(nodes.select("node", value.alias("value")), "node")
    min_values = node_values.groupBy("root").agg(F.min("value").alias("least"))
    return join_aggregate(roots, min_values, "root").select("node", "least")


def _tile_grid_size(n_left: Column, n_right: Column) -> Column:
    """Return the tile rows (``down``) and columns (``across``) needed to compare a bucket's members."""
    n_rows = F.ceil(n_left / TILE_SIDE)
    n_cols = F.ceil(n_right / TILE_SIDE)
    return F.struct(n_rows.alias("down"), n_cols.alias("across")).alias("grid")


def _generate_tiled_pairs(
    left: DataFrame, right: DataFrame, condition: Column
) -> DataFrame:
    """Return distinct same-bucket pairs ``(a, b)`` whose ``member`` and ``other`` satisfy ``condition``.

    Each ``left`` member is replicated across one row of its bucket's ``grid``, and each ``right``
    member across one column. Every pair lands in exactly one tile, so even a heavily skewed bucket
    is split into tiles of bounded work.
    """

    def assign_tiles(
        members: DataFrame, hashed_axis: str, replicated_axis: str
    ) -> DataFrame:
        salt = F.pmod(F.xxhash64("member.node"), F.col("grid")[hashed_axis])
        replica_index = F.explode(
            F.sequence(F.lit(0), F.col("grid")[replicated_axis] - 1)
        )
        return members.select(
            "bucket",
            "member",
            salt.alias(hashed_axis),
            replica_index.alias(replicated_axis),
        )

    right = assign_tiles(right, "across", "down").withColumnRenamed("member", "other")
    pairs = (
        assign_tiles(left, "down", "across")
        .join(right, ["bucket", "down", "across"])
        .filter(condition)
    )
    node_cols = "member.node", "other.node"
    return pairs.select(
        F.least(*node_cols).alias("a"), F.greatest(*node_cols).alias("b")
    ).distinct()


def _union_find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    edges = [
        np.stack([batch["a"].to_numpy(), batch["b"].to_numpy()]) for batch in batches
    ]
    if not edges:
        return
    endpoints = np.concatenate(edges, axis=1).ravel()
    priorities, first_indices, inverse_indices = np.unique(
        splitmix64(endpoints).view(np.int64), return_index=True, return_inverse=True
    )
    nodes = endpoints[first_indices]
    parents = np.arange(len(first_indices))
    a, b = inverse_indices.reshape(2, -1)
    while len(a):
        np.minimum.at(parents, np.maximum(a, b), np.minimum(a, b))
        while not np.array_equal(parents, grandparents := parents[parents]):
            parents = grandparents
        roots_differ = parents[a] != parents[b]
        a = parents[a[roots_differ]]
        b = parents[b[roots_differ]]
    yield pa.record_batch(
        {"node": nodes, "root": nodes[parents], "priority": priorities[parents]}
    )
