import random

import pytest

from sluice.llm import queries
from sluice.llm.substring_dedup import remove_repeated_passages
from tests.llm.brute_force import deduplicate_passages, words_of
from tests.llm.corpora import frame, make_edge_case_docs
from tests.support import assert_matches_sql, assert_same_rows, collect_sorted_rows


def summary(result_df):
    return [
        (row.doc_id, row.n_words, row.n_removed, b" ".join(words_of(row.text)))
        for row in result_df.collect()
    ]


@pytest.mark.parametrize("shard_bytes", [1_500_000, 20_000], ids=["whole", "split"])
def test_edge_case_docs_match_brute_force(spark, shard_bytes):
    result_df = remove_repeated_passages(
        frame(spark, make_edge_case_docs()), shard_bytes=shard_bytes
    )
    assert_same_rows(summary(result_df), deduplicate_passages(make_edge_case_docs()))


def test_repetitive_random_docs_match_brute_force(spark):
    rng = random.Random(0)
    docs = [
        (n % 70, " ".join(rng.choices(["a", "b", "ab"], k=rng.randrange(60))))
        for n in range(80)
    ]
    result_df = remove_repeated_passages(frame(spark, docs), words=8, shard_bytes=1000)
    assert_same_rows(summary(result_df), deduplicate_passages(docs, 8))


def test_preserves_whitespace_in_remaining_text(spark):
    docs_df = frame(spark, [(1, "one two three"), (2, "née\tone  two\nthree\nend")])
    result_df = remove_repeated_passages(docs_df, words=3).select("text", "spans")
    assert collect_sorted_rows(result_df) == [
        ("née\t\nend", [{"start": 5, "stop": 19}]),
        ("one two three", []),
    ]


def test_empty_table(spark):
    assert remove_repeated_passages(frame(spark, [])).isEmpty()


def test_query_matches_equivalent_sql(spark, sample_dir):
    assert_matches_sql(
        queries.repeated_passages(spark, sample_dir),
        queries.REPEATED_PASSAGES_SQL,
        sample_dir,
    )
