"""Exact Jaccard similarity self-join on word n-grams, using vertical partitioning.

1. Deduplicate identical texts, so exact duplicates add no further work.
2. Range-partition the shingles by hash and count them within each partition. Drop shingles that
   occur in only one text, then drop texts with too few shared shingles to reach the threshold.
3. Generate candidate pairs by prefix filtering: two texts can only be similar if their rarest
   shingles overlap.
4. Split each shingle set into segments by hash range. A pair's overlap is computed per segment
   and summed, so no row has to hold two complete sets.

Shingles are compared by 64-bit hash. There is no sampling, and candidate lists are never truncated.
``find_similar_pairs`` returns every similar pair. ``find_near_duplicates`` returns the connected
components of those pairs, and skips comparing texts already known to be in the same component.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from fractions import Fraction
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from sluice.llm.arrays import (
    Words,
    deduplicate_hashes_per_text,
    expand_groups,
    iter_text_slices,
    hash_windows,
)
from sluice.llm.components import (
    generate_candidate_pairs,
    min_per_component,
    cluster_similar_nodes,
)
from sluice.llm.corpus import (
    DOC_KEY_COLUMNS,
    row_to_struct,
    build_doc_key,
    select_keyed_text,
    semi_join_keys,
    anti_join_keys,
)
from sluice.llm.packing import pack_by_partition, assign_partitions, find_shared_keys
from sluice.llm.scratch import ScratchDir, stored


@dataclass(frozen=True)
class SimilarPairs:
    """Result of a similarity join. Rows with identical text form a class, identified by its smallest id.

    Attributes:
        links: One row per pair of similar classes, with ``class_id``, ``other_class_id``,
            ``overlap`` and ``similarity``. The smaller id comes first, with nulls last.
        members: One row per input row, with ``doc_id``, ``class_id``, ``n_shingles`` and
            ``n_links``. ``n_links`` counts the other rows it matches, including exact duplicates.
    """

    links: DataFrame
    members: DataFrame


def find_similar_pairs(
    docs: DataFrame, words: int = 5, threshold: float = 0.8, segments: int = 8
) -> SimilarPairs:
    """Find all similar pairs of distinct texts, using the matching rules of ``find_near_duplicates``.

    Exact duplicates are not expanded into pairs, but the cost grows with the number of similar
    pairs. A class id is null only if all ids in the class are null, and classes share an id only
    if different texts do. Null and blank texts never match, repeated rows count as exact
    duplicates, and other columns are ignored.
    """
    documents = select_keyed_text(docs)
    sorted_pair = F.sort_array(F.array("one", "other"))
    with ScratchDir(docs.sparkSession) as scratch:
        index = _ShingleIndex(documents, words, threshold, segments, scratch)
        classes = index.texts.select(
            "node", F.struct("doc", "class_id", "node", "copies")
        )
        similar_pairs = stored(
            index.links(
                generate_candidate_pairs(index.members(), scratch, index.may_link)
            )
            .join(classes.toDF("a", "one"), "a")
            .join(classes.toDF("b", "other"), "b")
            .select(
                sorted_pair[0].alias("one"),
                sorted_pair[1].alias("other"),
                "overlap",
                "similarity",
            )
        )
        neighbors = similar_pairs.select("one.node", "other.copies").union(
            similar_pairs.select("other.node", "one.copies")
        )
        neighbor_counts = neighbors.groupBy("node").agg(F.sum("copies").alias("linked"))
        n_links_expr = "if(size > 0, copies - 1 + coalesce(linked, 0), 0) AS n_links"
        class_stats = index.texts.join(neighbor_counts, "node", "left")
        class_stats = stored(
            class_stats.selectExpr(
                "digest", "class_id", "size AS n_shingles", n_links_expr
            )
        )
    return SimilarPairs(
        similar_pairs.selectExpr(
            "one.class_id", "other.class_id AS other_class_id", "overlap", "similarity"
        ),
        documents.select("doc_id", _text_digest())
        .join(class_stats, "digest")
        .drop("digest"),
    )


def find_near_duplicates(
    docs: DataFrame, words: int = 5, threshold: float = 0.8, segments: int = 8
) -> DataFrame:
    """Cluster near-duplicates, returning ``doc_id``, ``n_shingles`` and ``component_id`` per input row.

    A text's shingles are its distinct n-grams of ``words`` words, after ASCII lowercasing; a shorter
    text is a single shingle. Two texts match if their Jaccard similarity is at least ``threshold``.
    ``component_id`` is the smallest id in the connected component, and is null only if all of its
    ids are null. Null and blank texts have no shingles and never match. Duplicate rows get
    identical results, and other columns are ignored.
    """
    return _assign_components(docs, words, threshold, segments).select(
        "doc_id", "n_shingles", "component_id"
    )


def drop_near_duplicates(
    docs: DataFrame, words: int = 5, threshold: float = 0.8, segments: int = 8
) -> DataFrame:
    """Keep the full row with the smallest id in each ``find_near_duplicates`` component.

    Ties are broken by text hash, then row hash. Blank texts form their own components and are kept.
    """
    components = _assign_components(docs, words, threshold, segments)
    duplicate_keys = stored(
        components.groupBy(*DOC_KEY_COLUMNS, "leads")
        .count()
        .filter("NOT leads OR count > 1")
    )
    tied_rows = semi_join_keys(docs, duplicate_keys.filter("leads"))
    dedup_window = Window.partitionBy(*build_doc_key(tied_rows)).orderBy(
        F.xxhash64(row_to_struct(tied_rows).cast("string"))
    )
    ranked = tied_rows.select(
        row_to_struct(tied_rows).alias("row"),
        F.row_number().over(dedup_window).alias("place"),
    )
    return anti_join_keys(docs, duplicate_keys).union(
        ranked.filter("place = 1").select("row.*")
    )


def _assign_components(
    docs: DataFrame, words: int, threshold: float, segments: int
) -> DataFrame:
    documents = select_keyed_text(docs)
    with ScratchDir(docs.sparkSession) as scratch:
        index = _ShingleIndex(documents, words, threshold, segments, scratch)
        roots = cluster_similar_nodes(
            index.members(),
            lambda pairs: index.links(pairs).select("a", "b"),
            scratch,
            index.may_link,
        )
        with_min_key = index.texts.join(
            min_per_component(roots, index.texts, F.struct(*DOC_KEY_COLUMNS)),
            "node",
            "left",
        )
        classes = stored(
            with_min_key.select(
                "digest",
                "size",
                F.coalesce("least", F.struct(*DOC_KEY_COLUMNS)).alias("least"),
            )
        )

    canonical_key = F.when(F.col("size") > 0, F.col("least")).otherwise(
        F.struct(*DOC_KEY_COLUMNS)
    )
    component_id = F.when(
        canonical_key["doc"] < F.col("doc"), canonical_key["doc"]
    ).otherwise(F.col("doc_id"))
    return (
        documents.select("doc_id", *DOC_KEY_COLUMNS, _text_digest())
        .join(classes, "digest")
        .select(
            "doc_id",
            *DOC_KEY_COLUMNS,
            F.col("size").alias("n_shingles"),
            component_id.alias("component_id"),
            (canonical_key == F.struct(*DOC_KEY_COLUMNS)).alias("leads"),
        )
    )


class _ShingleIndex:
    """Index of distinct texts and their shared shingles, materialized for the lifetime of ``scratch``.

    Attributes:
        texts: One row per distinct text, with a unique ``node`` id, its ``digest``, its row count
            (``copies``), the minimum ``DOC_KEY_COLUMNS`` and id (``class_id``) over those rows,
            and the ``size`` of its shingle set.
    """

    def __init__(
        self,
        documents: DataFrame,
        words: int,
        threshold: float,
        segments: int,
        scratch: ScratchDir,
    ):
        if words < 1 or segments < 1 or not 0 < threshold <= 1:
            raise ValueError(
                "Words and segments must be positive, and the threshold within (0, 1]"
            )
        self._part, self._whole = (
            Fraction(threshold).limit_denominator(10**6).as_integer_ratio()
        )
        self.texts = scratch.store(_distinct_texts(documents, words))
        n_shingles = self.texts.agg(F.sum("size")).first()[0] or 0
        self._sets = scratch.store(
            find_shared_keys(
                self.texts, partial(_hash_shingles, words), n_shingles, scratch
            )
            .join(self.texts.select("node", "size"), "node")
            .withColumn("shared", F.size("keys").cast("long"))
            .filter(F.col("shared") * self._whole >= F.col("size") * self._part)
        )
        schema = "node long, size long, segment int, keys array<long>"
        self._segments = scratch.store(
            self._sets.mapInArrow(partial(_segments, segments), schema)
        )

    def members(self) -> DataFrame:
        """Return a ``(bucket, member)`` row for each shingle in a text's prefix (its rarest shingles)."""
        min_overlap = F.expr(
            f"(size * {self._part} + {self._whole - 1}) div {self._whole}"
        )
        prefix = F.slice("keys", 1, (F.col("shared") - min_overlap + 1).cast("int"))
        # The text with the lowest fraction of unique shingles is nearest its cluster's center, so it sorts first.
        member = F.struct(
            (1 - F.col("shared") / F.col("size")).alias("own"),
            "node",
            "size",
            (F.col("shared") - F.col("place")).alias("onward"),
        )
        members = self._sets.select(
            "node", "size", "shared", F.posexplode(prefix).alias("place", "bucket")
        )
        return members.select("bucket", member.alias("member"))

    def may_link(self, left: Column, right: Column) -> Column:
        """Apply the positional filter: overlap is at most the shorter suffix from the first shared shingle."""
        return self._suffices(
            F.least(left["onward"], right["onward"]), left["size"] + right["size"]
        )

    def links(self, pairs: DataFrame) -> DataFrame:
        """Return the pairs ``(a, b)`` that meet the threshold, with their ``overlap`` and ``similarity``."""
        return (
            pairs.join(self._segments.toDF("b", "size_b", "segment", "keys_b"), "b")
            .join(
                self._segments.toDF("a", "size_a", "segment", "keys_a"),
                ["a", "segment"],
            )
            .groupBy("a", "b", (F.col("size_a") + F.col("size_b")).alias("sizes"))
            .agg(F.sum(F.size(F.array_intersect("keys_a", "keys_b"))).alias("overlap"))
            .filter(self._suffices(F.col("overlap"), F.col("sizes")))
            .selectExpr(
                "a", "b", "overlap", "overlap / (sizes - overlap) AS similarity"
            )
        )

    def _suffices(self, overlap: Column, total_size: Column) -> Column:
        return overlap * self._whole >= (total_size - overlap) * self._part


def _distinct_texts(documents: DataFrame, words: int) -> DataFrame:
    @F.arrow_udf("long")
    def count_shingles(texts: pa.Array) -> pa.Array:
        counts = [
            np.bincount(_hash_shingles(words, chunk)[0], minlength=len(chunk))
            for chunk in iter_text_slices(texts)
        ]
        return pa.array(np.concatenate(counts))

    distinct = documents.groupBy("variant", "text").agg(
        F.min("doc").alias("doc"),
        F.min("doc_id").alias("class_id"),
        F.count("*").alias("copies"),
    )
    with_size = distinct.select(
        "*", _text_digest(), count_shingles("text").alias("size")
    )
    return with_size.withColumn("node", F.monotonically_increasing_id())


def _text_digest() -> Column:
    return F.unhex(F.sha2("text", 256)).alias("digest")


def _hash_shingles(width: int, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the text index and hash of each distinct shingle in each text."""
    words = Words(pc.ascii_lower(texts))
    # Zero-pad each text so that one with fewer than `width` words still yields a single shingle.
    padded_offsets = words.bounds + (width - 1) * np.arange(len(words.bounds))
    padded = np.zeros(padded_offsets[-1], np.uint64)
    padded[np.arange(len(words.starts)) + (width - 1) * words.owners()] = words.hashes()
    word_counts = np.diff(words.bounds)
    text_indices, positions = expand_groups(
        np.maximum(word_counts - width + 1, word_counts > 0)
    )
    return deduplicate_hashes_per_text(
        text_indices,
        hash_windows(padded, width)[padded_offsets[text_indices] + positions],
    )


def _segments(
    segments: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        keys = batch["keys"].flatten().to_numpy()
        row_indices, _ = expand_groups(batch["keys"].value_lengths().to_numpy())
        packed = pack_by_partition(
            row_indices * segments + assign_partitions(keys, segments), keys=keys
        )
        row_indices, segment_ids = np.divmod(packed["part"].to_numpy(), segments)
        node_columns = {
            name: batch[name].take(row_indices) for name in ("node", "size")
        }
        yield pa.record_batch(
            {**node_columns, "segment": segment_ids, "keys": packed["keys"]}
        )
