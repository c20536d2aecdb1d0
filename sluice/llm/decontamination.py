"""Detect benchmark contamination in a corpus, including items with altered numbers, names or units.

Each text has two representations: its tokens, ignoring case and punctuation, and a *template* in
which numbers, names and units become typed slots. Sliding windows (n-grams) of both are hashed and
joined with the benchmark's. A template match requires consistent slot values: values that are equal
in the item must be equal in the document, and distinct names must remain distinct.

A size-capped Bloom filter drops nearly all corpus windows before the join. A benchmark that
saturates the filter makes the join larger but does not change the result.
"""

from __future__ import annotations

import unicodedata
from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sluice.llm.arrays import (
    CodePointSequences,
    counts_to_offsets,
    changes,
    expand_groups,
    to_list_array,
    find_text_indices,
    splitmix64,
    slices,
    hash_windows,
)
from sluice.llm.corpus import DOC_KEY_COLUMNS, select_keyed_text, anti_join_keys
from sluice.llm.scratch import ScratchDir, stored

# English words for numbers.
NUMBER_WORDS = """
    zero one two three four five six seven eight nine ten eleven twelve thirteen fourteen fifteen
    sixteen seventeen eighteen nineteen twenty thirty forty fifty sixty seventy eighty ninety
    hundred thousand million billion dozen half
"""
# Units of length, mass, volume, time, speed, money and proportion.
UNIT_WORDS = """
    mm cm m km millimeter millimeters centimeter centimeters meter meters metre metres kilometer
    kilometers kilometre kilometres inch inches ft foot feet yard yards mile miles
    mg g kg gram grams kilogram kilograms oz ounce ounces lb lbs pound pounds ton tons
    ml l liter liters litre litres cup cups pint pints gallon gallons
    seconds minute minutes hour hours day days week weeks month months year years mph kph
    cent cents dollar dollars euro euros yen usd eur gbp percent degree degrees
"""
# English words that are capitalized at the start of a sentence and should not be treated as names.
OPENING_WORDS = """
    a after all an and are as at before but by calculate can did do does each every find for from
    given he her his how if in is it its let of on or she so suppose that the their then there these
    they this to was we what when where which while who why with you
"""

_WORD, _NUMBER, _NAME, _UNIT = range(4)
_GAP, _LETTER, _DIGIT, _SIGN, _IDEOGRAPH = range(5)
_MAX_BLOOM_WORDS = 1 << 22
_BLOOM_SHIFTS = (40, 46, 52)
_WINDOW_SCHEMA = "doc_id long, doc long, variant long, width int, key long, slots array<long>, kinds array<byte>"


def find_contamination(
    docs: DataFrame, benchmark: DataFrame, window_size: int = 13, min_tokens: int = 8
) -> DataFrame:
    """Return ``doc_id``, ``contaminated``, the matched ``item_ids`` and ``match`` for each input row.

    ``benchmark`` has an integer ``item_id`` and a ``text``. A document is contaminated if it shares
    ``window_size`` consecutive tokens with an item (``match`` is "verbatim"), or else a template
    window in which at most half the tokens are slots ("template"). Shorter items must match in full,
    and items with fewer than ``min_tokens`` tokens are skipped as too short to match reliably.
    Null and empty texts never match. Items with a null ID match but are omitted from ``item_ids``.
    Duplicate rows get identical results, and other columns are ignored.
    """
    flagged = (
        select_keyed_text(docs)
        .drop("text")
        .join(
            _match_benchmark(docs, benchmark, window_size, min_tokens),
            DOC_KEY_COLUMNS,
            "left",
        )
    )
    return flagged.select(
        "doc_id",
        F.isnotnull("match").alias("contaminated"),
        F.coalesce("item_ids", F.array().cast("array<long>")).alias("item_ids"),
        "match",
    )


def drop_contaminated(
    docs: DataFrame, benchmark: DataFrame, window_size: int = 13, min_tokens: int = 8
) -> DataFrame:
    """Drop the rows flagged by ``find_contamination``, preserving all columns."""
    return anti_join_keys(
        docs, _match_benchmark(docs, benchmark, window_size, min_tokens)
    )


def _match_benchmark(
    docs: DataFrame, benchmark: DataFrame, window_size: int, min_tokens: int
) -> DataFrame:
    if not 1 <= min_tokens <= window_size:
        raise ValueError("min_tokens must lie between 1 and the window")
    spark = docs.sparkSession

    def is_max_width(keys: np.ndarray, offsets: np.ndarray, width: int) -> np.ndarray:
        lengths = np.diff(offsets)
        return np.repeat(np.minimum(lengths, window_size) == width, lengths)[
            : len(keys)
        ]

    with ScratchDir(spark) as scratch:
        items = benchmark.select(benchmark["item_id"].alias("doc_id"), "text")
        benchmark_windows = scratch.store(
            _extract_windows(items, range(min_tokens, window_size + 1), is_max_width)
            .select(
                F.col("doc_id").alias("item_id"),
                "width",
                "key",
                "kinds",
                _slot_pattern().alias("pattern"),
            )
            .distinct()
        )
        widths, n_keys = benchmark_windows.agg(
            F.collect_set("width"), F.count("*")
        ).first()
        bloom_filter = spark.sparkContext.broadcast(
            _build_bloom_filter(benchmark_windows, n_keys)
        )
        return stored(
            _extract_windows(
                docs,
                widths,
                lambda keys, offsets, width: _might_contain(bloom_filter.value, keys),
            )
            .select(*DOC_KEY_COLUMNS, "key", _slot_pattern().alias("filled"))
            .join(benchmark_windows, "key")
            .filter(_is_consistent(F.col("filled"), F.col("pattern"), F.col("kinds")))
            .groupBy(*DOC_KEY_COLUMNS)
            .agg(
                F.sort_array(F.collect_set("item_id")).alias("item_ids"),
                F.when(F.min(F.size("kinds")) == 0, "verbatim")
                .otherwise("template")
                .alias("match"),
            )
        )


def _slot_pattern() -> Column:
    """Map each slot in a window to the index of the first slot with the same value."""
    return F.transform(
        "slots", lambda value: (F.array_position("slots", value) - 1).cast("int")
    )


def _is_consistent(doc_pattern: Column, item_pattern: Column, kinds: Column) -> Column:
    def slot_matches(first_index: Column, slot_index: Column) -> Column:
        expected = F.when(F.get(kinds, slot_index) == _NAME, first_index).otherwise(
            F.get(doc_pattern, first_index)
        )
        return F.get(doc_pattern, slot_index) == expected

    return F.forall(F.transform(item_pattern, slot_matches), lambda is_match: is_match)


def _build_bloom_filter(benchmark_windows: DataFrame, n_keys: int) -> np.ndarray:
    """Build a blocked Bloom filter: each key sets three bits in the word indexed by its low bits."""
    n_words = min(4 << n_keys.bit_length(), _MAX_BLOOM_WORDS)
    mask_expr = " | ".join(
        f"shiftleft(1L, int(shiftright(key, {shift}) & 63))" for shift in _BLOOM_SHIFTS
    )
    words = (
        benchmark_windows.groupBy(F.col("key").bitwiseAND(n_words - 1))
        .agg(F.bit_or(F.expr(mask_expr)))
        .toArrow()
    )
    bloom_filter = np.zeros(n_words, np.int64)
    bloom_filter[words[0].to_numpy()] = words[1].to_numpy()
    return bloom_filter


def _might_contain(bloom_filter: np.ndarray, keys: np.ndarray) -> np.ndarray:
    words = bloom_filter[keys & (len(bloom_filter) - 1)]
    all_bits_set = 1
    for shift in _BLOOM_SHIFTS:
        all_bits_set = all_bits_set & (words >> (keys >> shift & 63))
    return all_bits_set == 1


def _extract_windows(
    docs: DataFrame, widths: Sequence[int], is_wanted: Callable[..., np.ndarray]
) -> DataFrame:
    keyed_docs = select_keyed_text(docs).withColumn("text", F.make_valid_utf8("text"))
    return keyed_docs.mapInArrow(
        partial(_iter_window_batches, _build_vocabulary(), widths, is_wanted),
        _WINDOW_SCHEMA,
    )


@dataclass(frozen=True)
class _Tokens:
    """A batch of tokenized texts, holding each token's case-insensitive hash and slot kind."""

    values: np.ndarray
    kinds: np.ndarray
    bounds: np.ndarray

    def verbatim(self) -> _Tokens:
        return _Tokens(self.values, np.zeros_like(self.kinds), self.bounds)

    def template(self, vocabulary: _Tokens) -> _Tokens:
        """Classify tokens by vocabulary and merge adjacent slots of one kind, e.g. "twenty five"."""
        vocab_indices = np.searchsorted(vocabulary.values[:-1], self.values)
        kinds = np.where(
            vocabulary.values[vocab_indices] == self.values,
            vocabulary.kinds[vocab_indices],
            self.kinds,
        )
        is_start = np.append(changes(kinds) | (kinds == _WORD), True)
        is_start[self.bounds] = True
        starts = np.flatnonzero(is_start[:-1])
        values = np.add.reduceat(self.values, starts)
        return _Tokens(values, kinds[starts], np.searchsorted(starts, self.bounds))


def _iter_window_batches(
    vocabulary: _Tokens,
    widths: Sequence[int],
    is_wanted: Callable[..., np.ndarray],
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    for batch in slices(batches):
        raw_tokens = _tokenize(batch["text"])
        for tokens, min_slots in (
            (raw_tokens.verbatim(), 0),
            (raw_tokens.template(vocabulary), 1),
        ):
            slots = np.flatnonzero(tokens.kinds)
            canonical = tokens.values.copy()
            canonical[slots] = splitmix64(-tokens.kinds[slots])
            for width in widths:
                keys = hash_windows(canonical, width).view(np.int64)
                starts = np.flatnonzero(is_wanted(keys, tokens.bounds, width))
                text_indices, first_slots = find_text_indices(
                    tokens.bounds, starts
                ), np.searchsorted(slots, starts)
                n_slots = np.searchsorted(slots, starts + width) - first_slots
                is_valid = (starts + width <= tokens.bounds[text_indices + 1]) & (
                    n_slots >= min_slots
                )
                is_valid &= 2 * n_slots <= width
                if not is_valid.any():
                    continue
                window_indices, positions = expand_groups(n_slots[is_valid])
                token_indices = slots[first_slots[is_valid][window_indices] + positions]
                offsets = counts_to_offsets(n_slots[is_valid])
                yield pa.record_batch(
                    {
                        **{
                            name: batch[name].take(text_indices[is_valid])
                            for name in ("doc_id", *DOC_KEY_COLUMNS)
                        },
                        "width": np.full(is_valid.sum(), width, np.int32),
                        "key": keys[starts[is_valid]],
                        "slots": to_list_array(
                            offsets, tokens.values[token_indices].view(np.int64)
                        ),
                        "kinds": to_list_array(offsets, tokens.kinds[token_indices]),
                    }
                )


def _build_vocabulary() -> _Tokens:
    """Build a lookup of token kinds from the word lists, sorted by token hash."""
    words = _tokenize(pa.array([NUMBER_WORDS, UNIT_WORDS, OPENING_WORDS]))
    kinds = np.repeat(np.int8([_NUMBER, _UNIT, _WORD]), np.diff(words.bounds))
    order = np.argsort(words.values)
    return _Tokens(words.values[order], kinds[order], words.bounds[[0, -1]])


def _tokenize(texts: pa.Array) -> _Tokens:
    """Tokenize texts into runs of letters, numbers, and individual ideographs and unit symbols."""
    characters = CodePointSequences(texts)
    codes = np.append(characters.codes, 0)
    unique_codes = np.flatnonzero(np.bincount(codes))
    class_lookup = np.zeros(unique_codes[-1] + 1, np.int8)
    lowercase_lookup = np.zeros(unique_codes[-1] + 1, np.int64)
    class_lookup[unique_codes] = [
        _classify_character(chr(code)) for code in unique_codes.tolist()
    ]
    lowercase_lookup[unique_codes] = [
        ord(chr(code).lower()[0]) for code in unique_codes.tolist()
    ]
    classes = class_lookup[codes]
    lowercase_codes = lowercase_lookup[codes]
    is_text_start = np.zeros(len(codes), bool)
    is_text_start[characters.bounds] = True

    is_digit = classes == _DIGIT
    between_digits = (
        np.flatnonzero(
            is_digit[:-2] & is_digit[2:] & ~is_text_start[1:-1] & ~is_text_start[2:]
        )
        + 1
    )
    classes[between_digits[np.isin(codes[between_digits], [ord("."), ord(",")])]] = (
        _DIGIT
    )

    run_starts = np.flatnonzero(is_text_start | changes(classes) | (classes >= _SIGN))
    lengths = np.diff(run_starts, append=len(codes))
    positions = np.arange(len(codes)) - np.repeat(run_starts, lengths)
    prefix_sums = np.append(
        np.uint64(0), np.cumsum(splitmix64(positions << 32 | lowercase_codes))
    )
    is_token = classes[run_starts] != _GAP
    starts = run_starts[is_token]
    lengths = lengths[is_token]

    is_upper = lowercase_codes != codes
    kinds = np.int8([_WORD, _WORD, _NUMBER, _UNIT, _WORD])[classes[starts]]
    kinds[is_upper[starts] & ~is_upper[starts + 1] & (lengths > 1)] = _NAME
    return _Tokens(
        prefix_sums[starts + lengths] - prefix_sums[starts],
        kinds,
        np.searchsorted(starts, characters.bounds),
    )


def _classify_character(character: str) -> int:
    category = unicodedata.category(character)
    if category[0] in "LM":
        return _IDEOGRAPH if unicodedata.east_asian_width(character) == "W" else _LETTER
    if category[0] == "N":
        return _DIGIT
    return _SIGN if category == "Sc" or character in "%°" else _GAP
