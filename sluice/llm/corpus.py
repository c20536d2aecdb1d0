"""Document keys, joins and column expressions shared by the corpus operators."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sluice.functions.names import named

WORD_PATTERN = r"[^\x20\x09-\x0D]+"

# Composite key: the document's rank and a hash of its text. Neither is ever null.
DOC_KEY_COLUMNS = ["doc", "variant"]

_MAX_RANK = 2**63 - 1


def text_or_empty(docs: DataFrame) -> Column:
    """Return the ``text`` column with nulls replaced by empty strings."""
    return F.coalesce(docs["text"].cast("string"), F.lit(""))


def build_doc_key(docs: DataFrame) -> tuple[Column, Column]:
    """Build the ``DOC_KEY_COLUMNS`` expressions. Rows with equal keys are duplicates of one document."""
    return F.coalesce(docs["doc_id"].cast("long"), F.lit(_MAX_RANK)), F.xxhash64(
        text_or_empty(docs)
    )


def select_keyed_text(docs: DataFrame) -> DataFrame:
    """Select only ``doc_id``, the ``DOC_KEY_COLUMNS`` and ``text``."""
    doc_rank, text_hash = build_doc_key(docs)
    return docs.select(
        docs["doc_id"].cast("long").alias("doc_id"),
        doc_rank.alias("doc"),
        text_hash.alias("variant"),
        text_or_empty(docs).alias("text"),
    )


def semi_join_keys(docs: DataFrame, keys: DataFrame) -> DataFrame:
    """Return the rows of ``docs``, unchanged, whose document key is in ``keys``."""
    return docs.join(keys, _key_join_condition(docs, keys), "left_semi")


def anti_join_keys(docs: DataFrame, keys: DataFrame) -> DataFrame:
    """Return the rows of ``docs``, unchanged, whose document key is not in ``keys``."""
    return docs.join(keys, _key_join_condition(docs, keys), "left_anti")


def row_to_struct(df: DataFrame) -> Column:
    """Pack all columns into a struct to avoid name collisions with an operator's own columns."""
    return F.struct(*map(named, df.columns))


def join_aggregate(
    df: DataFrame, agg_df: DataFrame, join_key: str, how: str = "inner"
) -> DataFrame:
    """Join ``df`` to an aggregate on its grouping key while allowing skew join optimization.

    Spark splits a skewed join only if both sides come directly from a shuffle. A null-safe
    comparison cannot reuse the aggregate's partitioning, which forces a new shuffle of ``agg_df``.
    """
    agg_df = agg_df.withColumnRenamed(join_key, "summary_key")
    return df.join(agg_df, F.col(join_key).eqNullSafe(F.col("summary_key")), how).drop(
        "summary_key"
    )


def evaluate_once(value: Column, func: Callable[[Column], Column]) -> Column:
    """Return ``func(value)``, evaluating ``value`` once even if it is used in a higher-order function."""
    return F.transform(F.array(value), lambda x: func(x))[0]


def _key_join_condition(docs: DataFrame, keys: DataFrame) -> Column:
    doc_rank, text_hash = build_doc_key(docs)
    return (doc_rank == keys["doc"]) & (text_hash == keys["variant"])
