"""Update token counts incrementally after edits, without re-encoding whole documents.

A BPE tokenizer first splits text into pre-tokens, which never extend from a non-whitespace character
into the whitespace after it. Segments split at those boundaries therefore encode independently.
Each document stores segment trees of its character and token counts. An edit locates the affected
segments in the character tree, re-encodes only those, and updates their ancestors' sums.
"""

from __future__ import annotations

import base64
import os
import re
from collections.abc import Callable, Iterable, Iterator
from dataclasses import dataclass
from functools import cache
from pathlib import Path

import pyarrow as pa
import regex
import tiktoken
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType
from pyspark.sql.pandas.types import from_arrow_schema

from sluice.functions.names import named
from sluice.llm.arrays import slices
from sluice.llm.corpus import text_or_empty

# Pre-tokenization pattern for byte-level BPE vocabularies.
PRE_TOKEN_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)
DEFAULT_VOCABULARY = "byte_bpe_50k.tiktoken"
SEGMENT_CHARS = 128

_SAFE_SPLIT_PATTERN = re.compile(r"(?<=\S)[ \n]")
_LONG_SEGMENT = 100_000
_INDEX_SCHEMA = pa.schema(
    {
        "text": pa.string(),
        "n_tokens": pa.int64(),
        "n_encoded": pa.int64(),
        "char_sums": pa.list_(pa.int32()),
        "token_sums": pa.list_(pa.int32()),
    }
)

CountTokens = Callable[[str], int]


class TokenCounter:
    """Count tokens using a byte-level vocabulary in tiktoken's rank format.

    Special tokens are treated as plain text. The vocabulary file is read on the driver and broadcast
    to the executors. It defaults to ``DEFAULT_VOCABULARY`` in the directory set by the
    ``TOKENIZER_DIR`` environment variable.
    """

    def __init__(self, vocab_path: str | Path | None = None):
        self._ranks = Path(
            vocab_path or Path(os.environ["TOKENIZER_DIR"], DEFAULT_VOCABULARY)
        ).read_bytes()

    def index(self, docs: DataFrame) -> DataFrame:
        """Add ``n_tokens``, the ``char_sums`` and ``token_sums`` trees, and the ``n_encoded`` character count.

        Persist the result to edit it later. Rows are independent, so IDs and duplicates have no effect.
        Null text becomes empty and has zero tokens. Existing columns with these names are replaced,
        and all others are preserved.
        """

        def build_tree(count: CountTokens, text: str) -> SegmentTree:
            return SegmentTree.of(text, count)

        return self._with_trees(
            docs, build_tree, F.make_valid_utf8(text_or_empty(docs))
        )

    def edit(self, indexed_df: DataFrame, edits: Column | str) -> DataFrame:
        """Apply each row's ``(start, length, replacement)`` edits to its text, token count and trees.

        Positions are zero-based character offsets into the text after all preceding edits, and are
        clamped to its bounds. A null start appends; a null length or replacement is treated as empty;
        a null list or edit is a no-op. ``n_encoded`` is set to the number of re-encoded characters.
        """

        def apply_edits(
            count: CountTokens,
            text: str,
            char_sums: list,
            token_sums: list,
            row_edits: list | None,
        ) -> SegmentTree:
            tree = SegmentTree(text, char_sums, token_sums)
            for edit in filter(None, row_edits or ()):
                start = len(tree.text) if edit["start"] is None else edit["start"]
                tree.replace(
                    start, edit["length"] or 0, edit["replacement"] or "", count
                )
            return tree

        edits = indexed_df[edits] if isinstance(edits, str) else edits
        edits = edits.cast(
            "array<struct<start: long, length: long, replacement: string>>"
        )
        return self._with_trees(
            indexed_df,
            apply_edits,
            *map(F.col, ("text", "char_sums", "token_sums")),
            edits,
        )

    def _with_trees(
        self,
        df: DataFrame,
        make_tree: Callable[..., SegmentTree],
        text: Column,
        *inputs: Column,
    ) -> DataFrame:
        """Call ``make_tree`` on each row and replace the index columns with the resulting tree's values."""
        ranks = df.sparkSession.sparkContext.broadcast(self._ranks)
        passthrough_df = df.drop(*_INDEX_SCHEMA.names)
        num_inputs = 1 + len(inputs)
        output_names = [*passthrough_df.columns, *_INDEX_SCHEMA.names]

        def process_batches(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            count = _build_token_counter(ranks.value)
            for batch in slices(batches):
                input_rows = zip(
                    *(column.to_pylist() for column in batch.columns[:num_inputs])
                )
                trees = pa.array(
                    [make_tree(count, *row).as_row() for row in input_rows],
                    pa.struct(_INDEX_SCHEMA),
                )
                yield pa.record_batch(
                    [*batch.columns[num_inputs:], *trees.flatten()], output_names
                )

        schema = StructType(
            [*passthrough_df.schema, *from_arrow_schema(_INDEX_SCHEMA)]
        ).toNullable()
        extra_columns = (
            column.alias(f"_{n}")
            for n, column in enumerate([*inputs, *map(named, passthrough_df.columns)])
        )
        return df.select(text.alias("text"), *extra_columns).mapInArrow(
            process_batches, schema
        )


@dataclass
class SegmentTree:
    """A text with array-backed sum trees of its character and token counts.

    Node ``i`` is the sum of nodes ``2i`` and ``2i + 1``, and the leaves correspond to text segments.
    """

    text: str
    chars: list[int]
    tokens: list[int]
    n_encoded: int = 0

    @classmethod
    def of(cls, text: str, count: CountTokens) -> SegmentTree:
        """Build a tree by encoding the entire text."""
        segments = _segments(text, SEGMENT_CHARS)
        return cls(
            text,
            _build_sum_tree(map(len, segments)),
            _build_sum_tree(map(count, segments)),
            len(text),
        )

    def replace(
        self, start: int, length: int, replacement: str, count: CountTokens
    ) -> None:
        """Replace a range of text and re-encode the segments that overlap it or an adjacent character."""
        start = min(max(start, 0), len(self.text))
        stop = min(start + max(length, 0), len(self.text))
        first_leaf, region_start = self._leaf_at(max(start - 1, 0))
        last_leaf, last_leaf_start = self._leaf_at(stop)
        region_end = last_leaf_start + self.chars[last_leaf]
        region = (
            self.text[region_start:start] + replacement + self.text[stop:region_end]
        )
        self.text = self.text[:region_start] + region + self.text[region_end:]
        self.n_encoded += len(region)

        leaves = range(first_leaf, last_leaf + 1)
        chars_per_leaf = len(region) // len(leaves) + 1
        if chars_per_leaf <= 4 * SEGMENT_CHARS:
            for leaf, segment in zip(
                leaves, _segments(region, chars_per_leaf) + [""] * len(leaves)
            ):
                _set_leaf(self.chars, leaf, len(segment))
                _set_leaf(self.tokens, leaf, count(segment))
        else:
            segments = _segments(region, SEGMENT_CHARS)
            self.chars = _replace_leaves(self.chars, leaves, map(len, segments))
            self.tokens = _replace_leaves(self.tokens, leaves, map(count, segments))

    def as_row(self) -> tuple:
        return self.text, self.tokens[1], self.n_encoded, self.chars, self.tokens

    def _leaf_at(self, position: int) -> tuple[int, int]:
        """Return the leaf containing ``position`` (or the last non-empty leaf) and its start offset."""
        node, offset = 1, 0
        while (left := 2 * node) < len(self.chars):
            if position < offset + self.chars[left] or not self.chars[left + 1]:
                node = left
            else:
                node, offset = left + 1, offset + self.chars[left]
        return node, offset


def _segments(text: str, min_chars: int) -> list[str]:
    """Split the text at the first safe boundary after every ``min_chars`` characters."""
    segments, start = [], 0
    while boundary := _SAFE_SPLIT_PATTERN.search(text, start + min_chars):
        segments.append(text[start : boundary.start()])
        start = boundary.start()
    return [*segments, text[start:]]


def _build_sum_tree(leaves: Iterable[int]) -> list[int]:
    leaves = list(leaves)
    capacity = 1 << (len(leaves) - 1).bit_length()
    tree = [0] * capacity + leaves + [0] * (capacity - len(leaves))
    for node in reversed(range(1, capacity)):
        tree[node] = tree[2 * node] + tree[2 * node + 1]
    return tree


def _set_leaf(tree: list[int], node: int, value: int) -> None:
    delta = value - tree[node]
    while node:
        tree[node] += delta
        node //= 2


def _replace_leaves(
    tree: list[int], leaf_range: range, new_leaves: Iterable[int]
) -> list[int]:
    """Rebuild the tree with ``leaf_range`` replaced and empty leaves dropped, without re-encoding."""
    return _build_sum_tree(
        filter(
            None,
            [
                *tree[len(tree) // 2 : leaf_range.start],
                *new_leaves,
                *tree[leaf_range.stop :],
            ],
        )
    )


def _build_token_counter(vocab_bytes: bytes) -> CountTokens:
    ranks = {
        base64.b64decode(token): int(rank)
        for token, rank in map(bytes.split, vocab_bytes.splitlines())
    }

    @cache
    def get_encoder(pattern: str) -> Callable[[str], list[int]]:
        encoding = tiktoken.Encoding(
            "sluice", pat_str=pattern, mergeable_ranks=ranks, special_tokens={}
        )
        return encoding.encode_ordinary

    def count(segment: str) -> int:
        if len(segment) < _LONG_SEGMENT:
            return len(get_encoder(PRE_TOKEN_PATTERN)(segment))
        # tiktoken's regex engine overflows its stack on very long runs of whitespace.
        return sum(
            len(get_encoder("(?s).+")(pre_token))
            for pre_token in regex.findall(PRE_TOKEN_PATTERN, segment)
        )

    return count
