"""Exact deduplication with content-defined chunking, using only built-in DataFrame functions.

Each text is split at content-defined boundaries. Every distinct chunk gets an ID that is checked
against its bytes for hash collisions, and a document's *recipe* is its list of chunk IDs. Two texts
are equal if and only if their recipes are, so after one shuffle of the distinct chunks, only the
recipes (about 1% of the text size) need to be shuffled.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sluice.llm.corpus import (
    DOC_KEY_COLUMNS,
    join_aggregate,
    select_keyed_text,
    evaluate_once,
)
from sluice.llm.scratch import ScratchDir, stored

# Matches a line including its newline, or a 1,024-character fragment of a longer line.
_LINE_FRAGMENT_PATTERN = r"[^\n]{1,1024}+\n?|\n"
_MEAN_PIECES, _MAX_PIECES = 4, 64


def find_exact_duplicates(
    docs: DataFrame, hash_func: Callable[[Column], Column] = F.xxhash64
) -> DataFrame:
    """Return ``doc_id, keep_id, group_size, kept, text_sha256`` for each input row.

    Among rows with identical text, exactly one is marked ``kept``: the one with the largest ID, with
    ties broken arbitrarily. Null IDs have the lowest priority. Null and empty texts form one group,
    duplicate rows each count toward ``group_size``, and other columns are ignored. ``hash_func``
    hashes chunks; collisions affect performance but never the result.
    """
    recipes = build_chunk_recipes(docs, hash_func)
    groups = recipes.groupBy("recipe").agg(
        F.max(F.struct("doc_id", "row")).alias("keeper"),
        F.count("*").alias("group_size"),
    )
    return join_aggregate(recipes, groups, "recipe").select(
        "doc_id",
        F.col("keeper.doc_id").alias("keep_id"),
        "group_size",
        (F.col("row") == F.col("keeper.row")).alias("kept"),
        "text_sha256",
    )


def build_chunk_recipes(
    docs: DataFrame, hash_func: Callable[[Column], Column] = F.xxhash64
) -> DataFrame:
    """Return a materialized DataFrame of ``doc_id, text_sha256, recipe`` and a unique ``row`` ID.

    A chunk ID consists of the chunk's digest and its rank among distinct chunks with that digest.
    """
    keyed_docs = select_keyed_text(docs)
    chunks = split_content_defined_chunks(F.col("text"))
    with ScratchDir(docs.sparkSession) as scratch:
        colliding_chunks = scratch.store(
            keyed_docs.select(F.explode(chunks).alias("chunk"))
            .groupBy(hash_func(F.col("chunk")))
            .agg(F.collect_set("chunk").alias("chunks"))
            .filter(F.size("chunks") > 1)
            .select(F.posexplode(F.array_sort("chunks")).alias("rank", "chunk"))
        )
        collision_ranks = (
            keyed_docs.select(
                *DOC_KEY_COLUMNS, F.posexplode(chunks).alias("place", "chunk")
            )
            .join(colliding_chunks, "chunk")
            .groupBy(*DOC_KEY_COLUMNS)
            .agg(
                F.map_from_entries(F.collect_set(F.struct("place", "rank"))).alias(
                    "ranks"
                )
            )
        )
        hashed_docs = keyed_docs.select(
            "doc_id",
            *DOC_KEY_COLUMNS,
            F.sha2("text", 256).alias("text_sha256"),
            F.transform(chunks, lambda chunk: hash_func(chunk)).alias("digests"),
        )

        def build_chunk_id(digest: Column, position: Column) -> Column:
            rank = F.coalesce(F.try_element_at("ranks", position), F.lit(0))
            return F.struct(digest.alias("digest"), rank.alias("rank"))

        return stored(
            hashed_docs.join(collision_ranks, DOC_KEY_COLUMNS, "left").select(
                "doc_id",
                "text_sha256",
                F.transform("digests", build_chunk_id).alias("recipe"),
                F.monotonically_increasing_id().alias("row"),
            )
        )


def split_content_defined_chunks(text: Column) -> Column:
    """Split ``text`` into chunks, with boundaries determined by line hashes or a size limit.

    An edit therefore only affects nearby chunks. Text that is not valid UTF-8 is returned as a
    single chunk, since regex matching would alter its bytes.
    """

    def merge_fragments(fragments: Column) -> Column:
        n_fragments = F.size(fragments)

        def is_boundary(position: Column) -> Column:
            is_hash_boundary = (
                F.xxhash64(F.get(fragments, position - 1)) % _MEAN_PIECES == 0
            )
            return (position == 0) | (position == n_fragments) | is_hash_boundary

        def split_range(start: Column, stop: Column) -> Column:
            def build_chunk(chunk_start: Column) -> Column:
                positions = F.sequence(
                    chunk_start, F.least(chunk_start + _MAX_PIECES, stop) - 1
                )
                return F.array_join(
                    F.transform(positions, lambda position: F.get(fragments, position)),
                    "",
                )

            return F.transform(
                F.sequence(start, stop - 1, F.lit(_MAX_PIECES)), build_chunk
            )

        def split_at_boundaries(boundaries: Column) -> Column:
            n_ranges = F.size(boundaries) - 1
            return F.flatten(
                F.zip_with(
                    F.slice(boundaries, 1, n_ranges),
                    F.slice(boundaries, 2, n_ranges),
                    split_range,
                )
            )

        return evaluate_once(
            F.filter(F.sequence(F.lit(0), n_fragments), is_boundary),
            split_at_boundaries,
        )

    lines = F.regexp_extract_all(text, F.lit(_LINE_FRAGMENT_PATTERN), 0)
    return evaluate_once(
        F.when(F.is_valid_utf8(text), lines).otherwise(F.array(text)), merge_fragments
    )
