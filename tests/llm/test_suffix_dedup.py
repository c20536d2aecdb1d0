import random
from hashlib import sha256
from os.path import commonprefix

import numpy as np
import pytest
from hypothesis import example, given
from hypothesis import strategies as st
from pyspark.sql import functions as F

from sluice.llm import queries
from sluice.llm.suffix_array import compute_permuted_lcp, suffix_array
from sluice.llm.suffix_dedup import remove_repeated_bytes
from tests.llm.brute_force import deduplicate_byte_spans
from tests.llm.corpora import frame, make_edge_case_docs, generate_text
from tests.support import assert_same_rows


def summary(result_df):
    return result_df.select(
        "doc_id", "n_bytes", "n_removed", F.size("spans"), "remaining"
    )


@given(st.text("abc", max_size=60), st.integers(1, 12))
@example(generate_text(1, 1500), 2)
@example("a", 3000)
def test_suffix_array_and_lcp_match_brute_force(text, repeats):
    data = text.encode() * repeats + b"\0"
    symbols = np.frombuffer(data, np.uint8)
    suffix_order = suffix_array(symbols)
    assert suffix_order.tolist() == sorted(
        range(len(data)), key=lambda start: data[start:]
    )
    if text:
        predecessors, lcp = compute_permuted_lcp(symbols, suffix_order)
        assert predecessors[suffix_order[1:]].tolist() == suffix_order[:-1].tolist()
        for start in suffix_order[1 :: len(data) // 300 + 1]:
            assert lcp[start] == len(
                commonprefix([data[start:], data[predecessors[start] :]])
            )


@pytest.mark.parametrize("shard_bytes", [1_500_000, 20_000], ids=["whole", "split"])
def test_edge_case_docs_match_brute_force(spark, shard_bytes):
    result_df = remove_repeated_bytes(
        frame(spark, make_edge_case_docs()), shard_bytes=shard_bytes
    )
    assert_same_rows(summary(result_df), deduplicate_byte_spans(make_edge_case_docs()))


def test_repetitive_random_docs_match_brute_force(spark):
    rng = random.Random(0)
    docs = [(n, "".join(rng.choices("aéè", k=rng.randrange(60)))) for n in range(60)]
    result_df = remove_repeated_bytes(frame(spark, docs), length=16, shard_bytes=1000)
    assert_same_rows(summary(result_df), deduplicate_byte_spans(docs, 16))


def test_empty_table(spark):
    assert remove_repeated_bytes(frame(spark, [])).isEmpty()


def test_query_matches_brute_force(spark, sample_dir, sample_docs):
    expected = [
        (*counts, sha256(remaining).hexdigest())
        for *counts, remaining in deduplicate_byte_spans(sample_docs)
    ]
    assert_same_rows(queries.repeated_bytes(spark, sample_dir), expected)
