"""Corpus-wide removal of duplicate and near-duplicate lines.

Identical lines are deduplicated first. Each distinct line gets a MinHash signature of its character
shingles, lines that collide in an LSH band are verified against their full shingle sets, and
union-find merges the matches into connected components. The first line of each component is kept.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sluice.llm.arrays import (
    CodePointSequences,
    deduplicate_hashes_per_text,
    to_list_array,
    splitmix64,
    slices,
    hash_windows,
    enumerate_windows,
)
from sluice.llm.components import SketchFilter, min_per_component, cluster_similar_nodes
from sluice.llm.corpus import (
    DOC_KEY_COLUMNS,
    join_aggregate,
    select_keyed_text,
    evaluate_once,
)
from sluice.llm.packing import find_shared_keys
from sluice.llm.scratch import ScratchDir, stored

_PARITY_WORDS = 16


@dataclass(frozen=True)
class LineSimilarity:
    """Similarity threshold and MinHash LSH parameters for line deduplication.

    Lines match if the Jaccard similarity of their character n-grams of length ``shingle`` is at least
    ``threshold``. The default bands give 99.8% recall at similarity 0.8, and 99.99% at 0.85.
    """

    shingle: int = 8
    threshold: float = 0.8
    bands: int = 16
    rows: int = 5

    def __post_init__(self):
        if min(self.shingle, self.bands, self.rows) < 1 or not 0 < self.threshold <= 1:
            raise ValueError("Sizes must be positive, and the threshold within (0, 1]")

    def recall(self, similarity: float) -> float:
        """Return the probability that two lines with this similarity collide in at least one band."""
        return 1 - (1 - similarity**self.rows) ** self.bands

    def shingles(self, lines: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the line index and 64-bit hash of each distinct shingle in each line."""
        characters = CodePointSequences(lines)
        line_indices, starts = enumerate_windows(characters.bounds, self.shingle)
        return deduplicate_hashes_per_text(
            line_indices,
            hash_windows(splitmix64(characters.codes + 1), self.shingle)[starts],
        )

    def band_keys(self, lines: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return line indices and LSH keys, one per band for each line with at least one shingle."""
        line_indices = np.flatnonzero(pc.utf8_length(lines).to_numpy() >= self.shingle)
        characters = CodePointSequences(lines.take(line_indices))
        hashes = np.ones_like(characters.codes)
        line_starts = characters.bounds[:-1]
        for offset in range(self.shingle):
            hashes[: len(hashes) - offset] ^= characters.codes[offset:]
            hashes *= 0x9E3779B1
            hashes ^= hashes >> 15
        # Replace shingles that overrun a line with its first shingle, so they don't affect the MinHash.
        hashes[characters.bounds[1:, None] - np.arange(1, self.shingle)] = hashes[
            line_starts, None
        ]

        multipliers = (
            splitmix64(np.arange(1, self.bands * self.rows + 1)).astype(np.uint32) | 1
        )
        signatures = np.empty((len(multipliers), len(line_indices)), np.uint32)
        permuted = np.empty_like(hashes)
        for multiplier, min_hashes in zip(multipliers, signatures):
            np.minimum.reduceat(
                np.multiply(hashes, multiplier, out=permuted),
                line_starts,
                out=min_hashes,
            )
        keys = splitmix64(np.arange(1, self.bands + 1))[:, None]
        for row in signatures.reshape(self.rows, self.bands, len(line_indices)):
            keys = splitmix64(keys + row)
        return np.repeat(line_indices, self.bands), keys.T.ravel()


def remove_similar_lines(
    docs: DataFrame, similarity: LineSimilarity = LineSimilarity()
) -> DataFrame:
    """Deduplicate lines, returning ``doc_id``, ``text``, ``n_lines`` and ``n_removed`` per input row.

    Lines are split on line feeds and compared without normalization or truncation. Each component
    keeps the line with the smallest document id, then the smallest line number; ties between equal
    ids are broken by text hash. A line shorter than a shingle matches only exact duplicates. Blank
    lines are always kept and are not counted, so a null or empty text yields an empty text with
    zero lines. Duplicate rows are treated as one document and get identical results. Other columns
    are ignored.
    """
    documents = select_keyed_text(docs)
    lines = F.split("text", "\n")
    with ScratchDir(docs.sparkSession) as scratch:
        distinct_lines = scratch.store(
            documents.select(
                *DOC_KEY_COLUMNS, F.posexplode(lines).alias("number", "line")
            )
            .filter(~_is_blank(F.col("line")))
            .groupBy(F.make_valid_utf8("line").alias("text"))
            .agg(F.min(F.struct(*DOC_KEY_COLUMNS, "number")).alias("first"))
            .withColumn("node", F.monotonically_increasing_id())
        )
        roots = _cluster_lines(distinct_lines, similarity, scratch)
        retained_by_doc = stored(
            distinct_lines.join(
                min_per_component(roots, distinct_lines, F.col("first")), "node", "left"
            )
            .filter("least IS NULL OR least = first")
            .select("first.*")
            .groupBy(*DOC_KEY_COLUMNS)
            .agg(F.collect_list("number").alias("kept"))
        )
    retained_indices = F.coalesce("kept", F.array().cast("array<int>"))
    deduplicated = evaluate_once(
        lines, lambda line_array: _keep_lines(line_array, retained_indices)
    )
    return documents.join(retained_by_doc, DOC_KEY_COLUMNS, "left").select(
        "doc_id", F.inline(F.array(deduplicated))
    )


def _cluster_lines(
    lines: DataFrame, similarity: LineSimilarity, scratch: ScratchDir
) -> DataFrame:
    """Return ``(node, root)`` for each distinct line that matches at least one other line."""
    bands = find_shared_keys(
        lines, similarity.band_keys, lines.count() * similarity.bands, scratch
    )
    bands = bands.select("node", F.explode("keys").alias("bucket"))
    # Similar lines collide in many bands, so deduplicate buckets that contain the same lines.
    buckets = (
        bands.groupBy("bucket")
        .agg(
            F.struct(F.min("node"), F.bit_xor(F.xxhash64("node"))).alias("lines"),
            F.count("*").alias("n"),
        )
        .groupBy("lines")
        .agg(F.min("bucket").alias("bucket"), F.sum("n").alias("weight"))
    )
    # The line with the largest buckets is nearest its cluster's center, so it sorts first.
    ranked = bands.join(buckets, "bucket").groupBy("node")
    ranked = ranked.agg(
        (-F.sum("weight")).alias("rank"), F.collect_list("bucket").alias("buckets")
    )
    candidates = scratch.store(
        ranked.join(lines.select("node", "text"), "node").mapInArrow(
            partial(_add_parity_sketches, similarity),
            "node long, rank long, buckets array<long>, text string, size long, parities array<long>",
        )
    )
    texts = candidates.select("node", "text")

    def verify_pairs(pairs: DataFrame) -> DataFrame:
        text_pairs = pairs.join(texts.toDF("b", "other"), "b").join(
            texts.toDF("a", "text"), "a"
        )
        return text_pairs.mapInArrow(
            partial(_verify_candidate_pairs, similarity), "a long, b long"
        )

    # Each differing parity bit implies at least one shingle in the lines' symmetric difference.
    def passes_sketch_filter(left: Column, right: Column) -> Column:
        xor_words = (
            left["parities"][i].bitwiseXOR(right["parities"][i])
            for i in range(_PARITY_WORDS)
        )
        min_distance = F.greatest(
            sum(map(F.bit_count, xor_words)), F.abs(left["size"] - right["size"])
        )
        total_size = left["size"] + right["size"]
        return (total_size - min_distance) / (
            total_size + min_distance
        ) >= similarity.threshold

    sketch_filter = SketchFilter(
        candidates.select("node", F.struct("size", "parities").alias("sketch")),
        passes_sketch_filter,
    )
    members = candidates.selectExpr(
        "explode(buckets) AS bucket", "struct(rank, node) AS member"
    )
    return cluster_similar_nodes(members, verify_pairs, scratch, sketches=sketch_filter)


def _add_parity_sketches(
    similarity: LineSimilarity, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Append each line's shingle count and a bitmap of the count's parity in each hash bucket."""
    n_bits = 64 * _PARITY_WORDS
    for batch in slices(batches):
        line_indices, hashes = similarity.shingles(batch["text"])
        counts = np.bincount(
            line_indices * n_bits + (hashes % n_bits).view(np.int64),
            minlength=len(batch) * n_bits,
        )
        parities = to_list_array(
            np.arange(len(batch) + 1) * _PARITY_WORDS,
            np.packbits(counts & 1).view(np.int64),
        )
        with_size = batch.append_column("size", pa.array(np.bincount(line_indices)))
        yield with_size.append_column("parities", parities)


def _verify_candidate_pairs(
    similarity: LineSimilarity, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in slices(batches):
        interleaved_indices = np.arange(2 * len(batch)).reshape(2, -1).T.ravel()
        lines = pa.concat_arrays([batch["text"], batch["other"]]).take(
            interleaved_indices
        )
        line_indices, hashes = similarity.shingles(lines)
        total_sizes = np.bincount(line_indices // 2)
        union_sizes = np.bincount(
            deduplicate_hashes_per_text(line_indices // 2, hashes)[0]
        )
        yield batch.select(["a", "b"]).filter(
            (total_sizes - union_sizes) / union_sizes >= similarity.threshold
        )


def _is_blank(line: Column) -> Column:
    return F.ltrim(line, F.lit(" \t\v\f\r")) == ""


def _keep_lines(lines: Column, retained_indices: Column) -> Column:
    blank_indices = F.array_compact(
        F.transform(lines, lambda line, i: F.when(_is_blank(line), i))
    )

    def build_result(blank_indices: Column) -> Column:
        output_lines = F.transform(
            F.sort_array(F.concat(retained_indices, blank_indices)),
            lambda i: F.get(lines, i),
        )
        n_lines = (F.size(lines) - F.size(blank_indices)).cast("long")
        return F.struct(
            F.array_join(output_lines, "\n").alias("text"),
            n_lines.alias("n_lines"),
            (n_lines - F.size(retained_indices)).alias("n_removed"),
        )

    return evaluate_once(blank_indices, build_result)
