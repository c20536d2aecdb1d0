"""Per-shard suffix array construction by induced sorting (SA-IS; Nong, Zhang and Chan, 2009).

``symbols`` must be non-negative integers terminated by a unique zero sentinel.
"""

from __future__ import annotations

import numpy as np

from sluice.llm.arrays import counts_to_offsets, changes, expand_groups

_EMPTY = -1
_MIN_WAVE, _SCALAR_SLOTS = 96, 256
_MAX_COMPARED = 1024


def suffix_array(symbols: np.ndarray) -> np.ndarray:
    """Return the start positions of all suffixes in lexicographic order."""
    if len(symbols) == 1:
        return np.zeros(1, np.int32)
    # A suffix is S-type (smaller than the next suffix) if the next differing symbol is larger.
    run_ends = np.flatnonzero(symbols[:-1] != symbols[1:])
    is_ascending = symbols[run_ends] < symbols[run_ends + 1]
    is_s_type = np.append(np.repeat(is_ascending, np.diff(run_ends, prepend=-1)), True)
    is_lms = np.append(False, is_s_type[1:] & ~is_s_type[:-1])
    lms_positions = np.flatnonzero(is_lms)

    suffixes = _induced_sort(
        symbols,
        is_s_type,
        lms_positions[np.argsort(symbols[lms_positions], kind="stable")],
    )
    sorted_lms = suffixes[is_lms[suffixes]]
    lms_ranks = _rank_lms_substrings(symbols, lms_positions, sorted_lms)
    all_unique = lms_ranks.max() + 1 == len(lms_ranks)
    return _induced_sort(
        symbols,
        is_s_type,
        sorted_lms if all_unique else lms_positions[suffix_array(lms_ranks)],
    )


def compute_permuted_lcp(
    symbols: np.ndarray, suffixes: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return each suffix's sorted predecessor and longest common prefix (LCP) length, in text order.

    If both suffixes are preceded by the same symbol, the LCP is one less than at the previous position.
    Only the remaining (irreducible) pairs are compared (Kärkkäinen, Manzini and Puglisi, 2009).
    """
    predecessors = np.zeros(len(symbols), np.int32)
    predecessors[suffixes[1:]] = suffixes[:-1]
    padded = np.append(symbols, np.zeros(_MAX_COMPARED, symbols.dtype))
    positions = np.arange(len(symbols), dtype=np.int32)
    match_ends = positions.copy()
    pending = np.flatnonzero(np.roll(symbols, 1) != symbols[predecessors - 1])
    match_length, width = 0, 8
    while len(pending):
        windows = np.lib.stride_tricks.sliding_window_view(padded, width)[match_length:]
        mismatches = windows[pending] != windows[predecessors[pending]]
        first_mismatch = mismatches.argmax(axis=1)
        match_ends[pending] = pending + match_length + first_mismatch
        pending = pending[(first_mismatch == 0) & ~mismatches[:, 0]]
        match_length = match_length + width
        width = min(2 * width, _MAX_COMPARED)
    return predecessors, np.maximum.accumulate(match_ends) - positions


def _rank_lms_substrings(
    symbols: np.ndarray, lms_positions: np.ndarray, sorted_lms: np.ndarray
) -> np.ndarray:
    """Rank the substrings between consecutive leftmost S-type (LMS) positions; equal ones share a rank."""
    by_position = np.zeros(len(symbols), np.int32)
    by_position[lms_positions[:-1]] = np.diff(lms_positions) + 1
    lengths = by_position[sorted_lms]
    is_new_rank = changes(lengths)
    ties = np.flatnonzero(~is_new_rank)
    pair_idx, offsets = expand_groups(lengths[ties])
    mismatches = (
        symbols[sorted_lms[ties][pair_idx] + offsets]
        != symbols[sorted_lms[ties - 1][pair_idx] + offsets]
    )
    is_new_rank[ties[pair_idx[mismatches]]] = True
    by_position[sorted_lms] = np.cumsum(is_new_rank) - 1
    return by_position[lms_positions]


def _induced_sort(
    symbols: np.ndarray, is_s_type: np.ndarray, sorted_lms: np.ndarray
) -> np.ndarray:
    """Induce the order of the L-type and then the S-type suffixes from the sorted LMS suffixes."""
    counts = np.bincount(
        2 * symbols.astype(np.int64) + is_s_type, minlength=2 * int(symbols.max()) + 2
    )
    bucket_offsets = counts_to_offsets(counts)[::2]
    is_s_slot = np.repeat(np.arange(len(counts)) % 2 == 1, counts)

    def get_preceding_buckets(mask: np.ndarray) -> np.ndarray:
        return np.append(
            np.int32(-1), np.where(mask, symbols.astype(np.int32), -1)[:-1]
        )

    # Slots to skip are filled with suffix 0, which has no preceding suffix to induce.
    suffixes = np.where(is_s_slot, 0, _EMPTY).astype(np.int32)
    lms_ends = np.cumsum(
        np.bincount(symbols[sorted_lms], minlength=len(bucket_offsets) - 1)
    )
    suffixes[
        (bucket_offsets[1:] - lms_ends)[symbols[sorted_lms]]
        + np.arange(len(sorted_lms))
    ] = sorted_lms
    _induce_pass(
        suffixes, get_preceding_buckets(~is_s_type), bucket_offsets[:-1].copy()
    )

    suffixes[1:][is_s_slot[1:]] = _EMPTY
    reversed_suffixes = suffixes[::-1].copy()
    _induce_pass(
        reversed_suffixes,
        get_preceding_buckets(is_s_type),
        len(symbols) - bucket_offsets[1:],
    )
    return reversed_suffixes[::-1]


def _induce_pass(
    suffixes: np.ndarray, preceding_buckets: np.ndarray, bucket_heads: np.ndarray
) -> None:
    """Scan ``suffixes`` and, for each suffix ``i``, insert ``i - 1`` at its bucket's next free slot.

    Slots before the next empty one are independent, so they are processed as one vectorized batch.
    """
    suffix_view, bucket_view, head_view = map(
        memoryview, (suffixes, preceding_buckets, bucket_heads)
    )
    pos = num_ready = 0
    while pos < len(suffixes):
        batch = suffixes[pos : pos + 4 * num_ready + _SCALAR_SLOTS]
        num_ready = int(batch.argmin())
        if batch[num_ready] != _EMPTY:
            num_ready = len(batch)
        if num_ready < _MIN_WAVE:
            for suffix in suffix_view[pos : pos + _SCALAR_SLOTS]:
                if (bucket := bucket_view[suffix]) >= 0:
                    suffix_view[head_view[bucket]] = suffix - 1
                    head_view[bucket] += 1
            pos += _SCALAR_SLOTS
            continue
        buckets = preceding_buckets.take(batch[:num_ready])
        source_idx = np.flatnonzero(buckets >= 0)
        packed_keys = np.sort(buckets[source_idx].astype(np.int64) << 32 | source_idx)
        buckets = packed_keys >> 32
        indices = np.arange(len(packed_keys))
        slots = (
            bucket_heads[buckets]
            + indices
            - np.maximum.accumulate(indices * changes(buckets))
        )
        suffixes[slots] = batch[packed_keys & 0xFFFFFFFF] - 1
        bucket_heads[buckets] = slots + 1
        pos += num_ready
