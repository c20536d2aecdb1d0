"""Remove passages that occur in an earlier document, using sharded Aho-Corasick automata.

Each shard identifies the repeated passages in its segments, covers them with window-length
patterns, and compiles those into an automaton. Scanning the text with that automaton finds every
exact occurrence. All documents are processed, but each segment is routed only to the shard that
can contain its patterns, so the total work does not grow with the number of automata.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import chain

import ahocorasick
import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sluice.llm.arrays import (
    Words,
    expand_groups,
    find_group_offsets,
    splitmix64,
    slices,
    hash_windows,
    enumerate_windows,
)
from sluice.llm.stretches import (
    SHARD_BYTES,
    SPANS_TYPE,
    WindowSearch,
    remove_spans,
    with_repeated_spans,
)


def remove_repeated_passages(
    docs: DataFrame, words: int = 50, shard_bytes: int = SHARD_BYTES
) -> DataFrame:
    """Remove every window of ``words`` words that also occurs in a document with a smaller ID.

    Returns one row per input row: ``doc_id``, the remaining ``text``, ``n_words``, ``n_removed`` and
    the removed ``spans`` as byte offsets. Words are compared verbatim, ignoring the whitespace
    between them, and always against the original input. Repeats within a document or between rows
    with the same ID, including duplicate rows, are kept; null IDs sort last. Null text becomes
    empty, text shorter than one window is unchanged, and other columns are ignored.
    """
    search = WindowSearch(Words, words, spare_first=True, in_shard=_locate_passages)
    schema = (
        f"doc_id long, text binary, n_words long, n_removed long, spans {SPANS_TYPE}"
    )
    deduplicated = with_repeated_spans(docs, search, shard_bytes).mapInArrow(
        _remove_passage_spans, schema
    )
    return deduplicated.withColumn("text", F.col("text").cast("string"))


def _locate_passages(
    words: Words, ranks: np.ndarray, width: int
) -> tuple[np.ndarray, np.ndarray]:
    word_ids = words.numbers()
    text_idx, starts = enumerate_windows(words.bounds, width)
    hashes = hash_windows(splitmix64(word_ids + 1), width)[starts]
    _, first_indices, inverse = np.unique(
        hashes, return_index=True, return_inverse=True
    )
    first_occurrences = first_indices[inverse]
    is_repeated = ranks[text_idx] > ranks[text_idx[first_occurrences]]
    if not is_repeated.any():
        return starts[:0], starts

    # A passage is a run of repeated windows. Every ``width``-th window plus the last one covers it.
    lengths = np.diff(
        find_group_offsets(starts[is_repeated] - np.arange(is_repeated.sum()))
    )
    passage_idx, positions = expand_groups(lengths)
    patterns = np.unique(
        first_occurrences[is_repeated][
            (positions % width == 0) | (positions == lengths[passage_idx] - 1)
        ]
    )

    match_starts, pattern_idx = _find_occurrences(word_ids, starts[patterns], width)
    window_idx = np.searchsorted(starts, match_starts).clip(max=len(starts) - 1)
    is_duplicate = (starts[window_idx] == match_starts) & (
        ranks[text_idx[window_idx]] > ranks[text_idx[patterns[pattern_idx]]]
    )
    return match_starts[is_duplicate], starts[~is_repeated]


def _find_occurrences(
    word_ids: np.ndarray, pattern_starts: np.ndarray, width: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the starting word position and pattern index of every match."""
    # Encode each word as two characters from disjoint alphabets to keep the trie shallow and narrow.
    code_points = np.column_stack([1 + word_ids % 128, 256 + word_ids // 128])
    encoded_text = (
        code_points.astype("<u4").tobytes().decode("utf-32-le", "surrogatepass")
    )
    automaton = ahocorasick.Automaton(ahocorasick.STORE_INTS)
    for index, start in enumerate(pattern_starts.tolist()):
        automaton.add_word(encoded_text[2 * start : 2 * (start + width)], index)
    automaton.make_automaton()
    match_ends, pattern_idx = (
        np.fromiter(chain.from_iterable(automaton.iter(encoded_text)), np.int64)
        .reshape(-1, 2)
        .T
    )
    return match_ends // 2 - width + 1, pattern_idx


def _remove_passage_spans(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    for batch in slices(batches, SHARD_BYTES):
        remaining, spans = remove_spans(batch)
        words_before, words_after = (
            np.diff(Words(texts).bounds) for texts in (batch["text"], remaining)
        )
        counts = {"n_words": words_before, "n_removed": words_before - words_after}
        yield pa.record_batch(
            {"doc_id": batch["doc_id"], "text": remaining, **counts, "spans": spans}
        )
