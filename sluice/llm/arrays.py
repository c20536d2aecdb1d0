"""Flat byte, code point and word arrays for batches of text, with sliding-window hashing.

In each representation, text ``i`` spans the elements from ``bounds[i]`` up to ``bounds[i + 1]``.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

# Small enough for a slice's working arrays to fit in the CPU cache.
SLICE_BYTES = 1 << 17

# Indexed by bytes used (0-8). Pads the rest of a 64-bit word with 0xFF, which never occurs in UTF-8.
_PADDING_MASKS = np.array([2**64 - 256**n_bytes for n_bytes in range(9)], np.uint64)


def slices(
    batches: Iterable[pa.RecordBatch], target_bytes: int = SLICE_BYTES
) -> Iterator[pa.RecordBatch]:
    """Split batches on row boundaries into slices with about ``target_bytes`` of ``text`` each."""
    for batch in batches:
        end_offsets = np.cumsum(
            pc.binary_length(batch["text"]).to_numpy(), dtype=np.int64
        )
        for start, stop in pairwise(
            [*np.flatnonzero(changes(end_offsets // target_bytes)), len(batch)]
        ):
            yield batch.slice(start, stop - start)


def iter_text_slices(texts: pa.Array) -> Iterator[pa.Array]:
    """Split a single text array using ``slices``."""
    return (batch["text"] for batch in slices([pa.record_batch({"text": texts})]))


def changes(*columns: np.ndarray) -> np.ndarray:
    """Return a mask marking the first row and every row that differs from the previous one."""
    changed = np.zeros(len(columns[0]), bool)
    changed[:1] = True
    for column in columns:
        changed[1:] |= column[1:] != column[:-1]
    return changed


def find_group_offsets(*columns: np.ndarray) -> np.ndarray:
    """Return the start offset of each run of equal rows, followed by the row count."""
    return np.append(np.flatnonzero(changes(*columns)), len(columns[0]))


def counts_to_offsets(counts: np.ndarray) -> np.ndarray:
    """Convert group sizes to cumulative offsets, starting at zero."""
    return np.concatenate([[0], np.cumsum(counts, dtype=np.int64)])


def expand_groups(counts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Expand group sizes into each element's group index and position within its group."""
    group_indices = np.repeat(np.arange(len(counts)), counts)
    return (
        group_indices,
        np.arange(len(group_indices)) - counts_to_offsets(counts)[group_indices],
    )


def enumerate_windows(offsets: np.ndarray, width: int) -> tuple[np.ndarray, np.ndarray]:
    """Return the text index and start offset of every window that fits within a single text."""
    text_indices, positions = expand_groups(np.maximum(np.diff(offsets) - width + 1, 0))
    return text_indices, offsets[text_indices] + positions


def find_text_indices(offsets: np.ndarray, positions: np.ndarray) -> np.ndarray:
    """Return the index of the text containing each position."""
    return np.searchsorted(offsets, positions, "right") - 1


def deduplicate_hashes_per_text(
    text_indices: np.ndarray, hashes: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Deduplicate each text's hashes, sorting them in place. ``text_indices`` must be ascending."""
    for start, stop in pairwise(find_group_offsets(text_indices).tolist()):
        hashes[start:stop].sort()
    is_distinct = changes(text_indices, hashes)
    return text_indices[is_distinct], hashes[is_distinct]


def to_list_array(offsets: np.ndarray, values: np.ndarray) -> pa.ListArray:
    """Build an Arrow list array by splitting ``values`` at ``offsets``."""
    return pa.ListArray.from_arrays(offsets.astype(np.int32), values)


def splitmix64(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finalizer, a bijection in which each input bit affects all output bits."""
    mixed = values.astype(np.uint64)
    mixed ^= mixed >> 30
    mixed *= 0xBF58476D1CE4E5B9
    mixed ^= mixed >> 27
    mixed *= 0x94D049BB133111EB
    mixed ^= mixed >> 31
    return mixed


def hash_windows(hashes: np.ndarray, width: int, current_width: int = 1) -> np.ndarray:
    """Hash all sliding windows of ``width`` elements by repeated doubling from ``current_width``."""
    while current_width < width:
        step = min(current_width, width - current_width)
        hashes = splitmix64(hashes[:-step]) + hashes[step:]
        current_width += step
    return hashes


class ByteSequences:
    """A batch of texts represented as UTF-8 bytes."""

    def __init__(self, texts: pa.Array):
        self.texts = texts.cast(pa.large_binary())
        _, offsets_buffer, data_buffer = self.texts.buffers()
        offsets = np.frombuffer(
            offsets_buffer, np.int64, len(texts) + 1, 8 * self.texts.offset
        )
        self.data = np.frombuffer(data_buffer or b"", np.uint8)[
            offsets[0] : offsets[-1]
        ]
        self.bounds = offsets - offsets[0]

    def octets(self) -> np.ndarray:
        """Return the eight bytes starting at each position as a little-endian uint64."""
        padded = np.concatenate([self.data, np.zeros(8, np.uint8)])
        return np.ndarray(len(self.data), "<u8", padded, strides=(1,))

    def hashes(self, width: int, seed: int = 0) -> np.ndarray:
        """Hash every sliding window of ``width`` bytes, ignoring text boundaries."""
        block_width = min(width, 8)
        blocks = (
            self.octets()[: max(len(self.data) - block_width + 1, 0)]
            | _PADDING_MASKS[block_width]
        )
        return hash_windows(splitmix64(blocks ^ _salt(seed)), width, block_width)

    def extent(
        self, text_indices: np.ndarray, starts: np.ndarray, stops: np.ndarray
    ) -> tuple[np.ndarray, ...]:
        """Convert byte spans to start and stop offsets relative to their own texts."""
        return starts - self.bounds[text_indices], stops - self.bounds[text_indices]


class CodePointSequences:
    """A batch of texts represented as Unicode code points. The input must be valid UTF-8."""

    def __init__(self, texts: pa.Array):
        self.codes = np.frombuffer(
            ByteSequences(texts).data.tobytes().decode().encode("utf-32-le"), "<u4"
        )
        self.bounds = counts_to_offsets(pc.utf8_length(texts).to_numpy())


class Words:
    """A batch of texts split into words on ASCII whitespace."""

    def __init__(self, texts: pa.Array):
        self.bytes = ByteSequences(texts)
        data = self.bytes.data
        text_offsets = self.bytes.bounds
        self._in_word = (data != 0x20) & ((data < 0x09) | (data > 0x0D))
        continues_word = np.zeros(len(data) + 1, bool)
        continues_word[1:-1] = self._in_word[:-1] & self._in_word[1:]
        continues_word[text_offsets] = False
        self.starts = np.flatnonzero(self._in_word & ~continues_word[:-1])
        self.stops = np.flatnonzero(self._in_word & ~continues_word[1:]) + 1
        self.bounds = np.searchsorted(self.starts, text_offsets)

    def owners(self) -> np.ndarray:
        """Return the index of the text containing each word."""
        return np.repeat(np.arange(len(self.bounds) - 1), np.diff(self.bounds))

    def numbers(self) -> np.ndarray:
        """Dictionary-encode the words, so two words share an ID if and only if they are equal."""
        buffers = map(
            pa.py_buffer,
            (
                counts_to_offsets(self.stops - self.starts),
                self.bytes.data[self._in_word],
            ),
        )
        words = pa.Array.from_buffers(
            pa.large_binary(), len(self.starts), [None, *buffers]
        )
        return words.dictionary_encode().indices.to_numpy()

    def hashes(self, width: int = 1, seed: int = 0) -> np.ndarray:
        """Hash every sliding window of ``width`` words, ignoring text boundaries."""
        blocks = self.bytes.octets()
        lengths = self.stops - self.starts

        def hash_blocks(starts: np.ndarray, remaining_bytes: np.ndarray) -> np.ndarray:
            return splitmix64(
                (blocks[starts] | _PADDING_MASKS[np.minimum(remaining_bytes, 8)])
                ^ _salt(seed)
            )

        hashes = hash_blocks(self.starts, lengths)
        long_words = np.flatnonzero(lengths > 8)
        group_indices, positions = expand_groups((lengths[long_words] - 1) // 8)
        word_indices = long_words[group_indices]
        block_offsets = 8 * (positions + 1)
        tail_hashes = hash_blocks(
            self.starts[word_indices] + block_offsets,
            lengths[word_indices] - block_offsets,
        )
        np.add.at(
            hashes,
            word_indices,
            splitmix64(tail_hashes + block_offsets.astype(np.uint64)),
        )
        return hash_windows(hashes, width)

    def extent(
        self, text_indices: np.ndarray, starts: np.ndarray, stops: np.ndarray
    ) -> tuple[np.ndarray, ...]:
        """Convert word spans to start and stop byte offsets relative to their own texts."""
        return self.bytes.extent(
            text_indices, self.starts[starts], self.stops[stops - 1]
        )


def _salt(seed: int) -> np.ndarray:
    return splitmix64(np.array([seed + 1]))
