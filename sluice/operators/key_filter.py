"""Bloom filtering to find rows that may match a set of keys, without shuffling those rows."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DateType, IntegralType, StringType, StructType

from sluice.functions.names import named

BLOOM_MATCH_COLUMN = "_is_marked"

_BLOOM_WORDS = 2**19


def flag_bloom_matches(df: DataFrame, keys: DataFrame) -> DataFrame:
    """Add ``_is_marked``, which is true for all rows matching ``keys`` and for some false positives.

    Each key sets three bits in one word of a fixed-size Bloom filter, so the broadcast size is bounded
    regardless of the key count. The columns of ``keys`` must have the same names and types in ``df``.
    """
    word_index, mask = _bloom_word_and_mask(keys.schema)
    bloom_filter = keys.groupBy(word_index.alias("_key_word")).agg(
        F.bit_or(mask).alias("_key_bits")
    )
    may_match = (
        F.col("_key_bits").bitwiseAND(mask).eqNullSafe(mask).alias(BLOOM_MATCH_COLUMN)
    )
    joined = df.join(
        F.broadcast(bloom_filter), word_index == F.col("_key_word"), "left"
    )
    return joined.select(*map(named, df.columns), may_match)


def split_by_keys(df: DataFrame, keys: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Split ``df`` into rows that may match ``keys`` and rows that definitely do not."""
    flagged = flag_bloom_matches(df, keys)
    may_match = F.col(BLOOM_MATCH_COLUMN)
    return flagged.filter(may_match).drop(BLOOM_MATCH_COLUMN), flagged.filter(
        ~may_match
    ).drop(BLOOM_MATCH_COLUMN)


def _bloom_word_and_mask(schema: StructType) -> tuple[Column, Column]:
    # Skip other types, such as collated strings, where equal values may hash differently.
    hash_cols = [
        named(field.name)
        for field in schema
        if field.dataType == StringType()
        or isinstance(field.dataType, IntegralType | DateType)
    ]
    key_hash = F.xxhash64(F.lit(0), *hash_cols)
    one = F.lit(1).cast("bigint")
    first_bit, second_bit, third_bit = (
        F.call_function(
            "shiftleft", one, F.shiftright(key_hash, offset).bitwiseAND(63).cast("int")
        )
        for offset in (40, 46, 52)
    )
    return key_hash.bitwiseAND(_BLOOM_WORDS - 1), first_bit.bitwiseOR(
        second_bit
    ).bitwiseOR(third_bit)
