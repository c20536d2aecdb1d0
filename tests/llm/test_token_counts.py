import base64
import os
from functools import cache
from pathlib import Path

import tiktoken
from hypothesis import given
from hypothesis import strategies as st
from pyspark.sql import functions as F

from sluice.llm.token_counts import (
    DEFAULT_VOCABULARY,
    PRE_TOKEN_PATTERN,
    SegmentTree,
    TokenCounter,
)
from tests.llm.corpora import frame, make_edge_case_docs, generate_text
from tests.support import assert_same_rows

TEXT_FRAGMENTS = [
    " ",
    "  ",
    "\n",
    "\n\n",
    " ",
    "\x1c",
    "'s",
    "'",
    "word",
    "12",
    "é",
    "😀",
    ".",
    generate_text(1, 30),
]
texts = st.lists(st.sampled_from(TEXT_FRAGMENTS), max_size=80).map("".join)


@cache
def encoding():
    lines = (
        Path(os.environ["TOKENIZER_DIR"], DEFAULT_VOCABULARY).read_bytes().splitlines()
    )
    ranks = {
        base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)
    }
    return tiktoken.Encoding(
        "whole", pat_str=PRE_TOKEN_PATTERN, mergeable_ranks=ranks, special_tokens={}
    )


def count(text):
    return len(encoding().encode_ordinary(text or ""))


@given(
    texts,
    st.lists(st.tuples(st.integers(0, 1500), st.integers(0, 400), texts), max_size=8),
)
def test_segment_tree_stays_consistent_after_arbitrary_edits(text, edits):
    tree = SegmentTree.of(text, count)
    for start, length, replacement in [(0, 0, ""), *edits]:
        tree.replace(start, length, replacement, count)
        text = text[:start] + replacement + text[start + length :]
        assert (tree.text, tree.chars[1], tree.tokens[1]) == (
            text,
            len(text),
            count(text),
        )


def test_edits_at_every_offset_respect_token_boundaries():
    text = generate_text(2, 50).replace("a ", "a  \n")
    for start in range(len(text) + 1):
        for length, replacement in [(1, ""), (0, " "), (1, "\n"), (0, "x")]:
            tree = SegmentTree.of(text, count)
            tree.replace(start, length, replacement, count)
            assert tree.tokens[1] == count(tree.text)


def test_counts_and_edits_edge_case_docs_from_saved_index(spark, tmp_path):
    docs = [*make_edge_case_docs(), (1, "<|endoftext|>")]
    counter = TokenCounter()
    counter.index(frame(spark, docs)).write.parquet(str(tmp_path / "index"))
    indexed_df = spark.read.parquet(str(tmp_path / "index"))
    assert_same_rows(
        indexed_df.select("doc_id", "n_tokens"),
        [(doc_id, count(text)) for doc_id, text in docs],
    )

    edits = F.expr(
        "array(struct(70, 5, 'new words'), NULL, struct(-3, 2, NULL), struct(NULL, NULL, ' end'))"
    )
    edited_rows = (
        counter.edit(indexed_df, edits)
        .select("doc_id", "text", "n_tokens", "n_encoded")
        .collect()
    )
    expected = [
        (doc_id, f"{(text or '')[:70]}new words{(text or '')[75:]} end"[2:])
        for doc_id, text in docs
    ]
    assert_same_rows(
        [row[:3] for row in edited_rows],
        [(doc_id, text, count(text)) for doc_id, text in expected],
    )
    assert [row.n_encoded < 1000 for row in edited_rows if row.doc_id == 15] == [True]

    unedited_df = counter.edit(indexed_df, F.lit(None))
    assert_same_rows(
        unedited_df.select("text", "n_tokens"), indexed_df.select("text", "n_tokens")
    )


def test_counts_tokens_in_very_long_whitespace_run(spark):
    (row,) = (
        TokenCounter().index(frame(spark, [(1, " " * 2_000_000 + "word")])).collect()
    )
    assert row.n_tokens == count(" " * 1000 + "word") + 1_999_000


def test_empty_table(spark):
    counter = TokenCounter()
    assert counter.edit(counter.index(frame(spark, [])), F.lit(None)).isEmpty()
