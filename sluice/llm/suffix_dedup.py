"""Remove repeated byte substrings using one suffix array per shard.

Identical windows are adjacent in a shard's suffix array. A window is a duplicate if and only if its
suffix shares a prefix of at least the window length with the previous or next suffix.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from sluice.llm.arrays import ByteSequences, slices, enumerate_windows
from sluice.llm.stretches import (
    SHARD_BYTES,
    SPANS_TYPE,
    WindowSearch,
    remove_spans,
    with_repeated_spans,
)
from sluice.llm.suffix_array import compute_permuted_lcp, suffix_array

_END, _SEPARATOR, _FIRST_BYTE = range(3)


def remove_repeated_bytes(
    docs: DataFrame, length: int = 200, shard_bytes: int = SHARD_BYTES
) -> DataFrame:
    """Remove every substring of ``length`` bytes that occurs more than once in the corpus.

    Returns one row per input row: ``doc_id``, the ``remaining`` bytes, ``n_bytes``, ``n_removed`` and
    the merged ``spans`` that were removed. A span may split a character, so ``remaining`` is binary.
    All occurrences are removed, including the first, even if they overlap or are in the same document
    or in duplicate rows; IDs, null or not, have no effect. Matches never cross document boundaries
    and are computed on the original input. Null text is treated as empty, text shorter than
    ``length`` is unchanged, and other columns are ignored.
    """
    search = WindowSearch(
        ByteSequences, length, spare_first=False, in_shard=_find_repeated_windows
    )
    schema = f"doc_id long, remaining binary, n_bytes long, n_removed long, spans {SPANS_TYPE}"
    return with_repeated_spans(docs, search, shard_bytes).mapInArrow(
        _remove_byte_spans, schema
    )


def _find_repeated_windows(
    stretches: ByteSequences, _ranks: np.ndarray, width: int
) -> tuple[np.ndarray, np.ndarray]:
    # Deduplicate identical segments before building the suffix array.
    encoded = stretches.texts.dictionary_encode()
    distinct = ByteSequences(encoded.dictionary)
    codes = encoded.indices.to_numpy()
    _, first_indices, counts = np.unique(codes, return_index=True, return_counts=True)
    symbols = np.insert(
        distinct.data.astype(np.uint16) + _FIRST_BYTE, distinct.bounds[1:], _SEPARATOR
    )
    symbols[-1] = _END

    predecessors, lcp = compute_permuted_lcp(symbols, suffix_array(symbols))
    matches_predecessor = lcp >= width
    is_repeated = matches_predecessor.copy()
    is_repeated[predecessors[matches_predecessor]] = True

    text_idx, starts = enumerate_windows(stretches.bounds, width)
    suffixes = (
        starts + (distinct.bounds[codes] + codes - stretches.bounds[:-1])[text_idx]
    )
    is_first_occurrence = first_indices[codes] == np.arange(len(codes))
    should_remove = is_repeated[suffixes] | (counts[codes] > 1)[text_idx]
    return (
        starts[should_remove],
        starts[~matches_predecessor[suffixes] & is_first_occurrence[text_idx]],
    )


def _remove_byte_spans(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in slices(batches, SHARD_BYTES):
        remaining, spans = remove_spans(batch)
        bytes_before, bytes_after = (
            np.diff(ByteSequences(texts).bounds) for texts in (batch["text"], remaining)
        )
        counts = {"n_bytes": bytes_before, "n_removed": bytes_before - bytes_after}
        yield pa.record_batch(
            {
                "doc_id": batch["doc_id"],
                "remaining": remaining,
                **counts,
                "spans": spans,
            }
        )
