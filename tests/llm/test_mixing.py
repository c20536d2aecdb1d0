from collections import Counter

import pytest
from pyspark.sql import functions as F

from sluice.llm import queries
from sluice.llm.mixing import CorpusMixer, assign_round_robin_weights
from tests.llm.brute_force import words_of
from tests.llm.corpora import frame, make_edge_case_docs
from tests.support import assert_same_rows


def assert_near_targets(allocation_df):
    source_stats_df = allocation_df.groupBy("source", "target").agg(
        F.sum("taken"), F.max("size"), F.max("copies")
    )
    for _, target, sampled_words, max_doc_size, max_copies in source_stats_df.collect():
        assert abs(sampled_words - target) <= max_doc_size / 2 and max_copies <= 3


def test_weights_are_assigned_in_code_point_order_with_null_last():
    assert assign_round_robin_weights(["b", None, "a10", "Z", "a2"]) == {
        "Z": 1,
        "a10": 2,
        "a2": 3,
        "b": 1,
        None: 2,
    }


def test_excess_budget_from_capped_sources_is_redistributed(spark):
    sizes = {"big": 1000, "middling": 150, "tiny": 10, "blank": 0, None: 840}
    docs = [(doc_id, "word " * size) for doc_id, size in enumerate(sizes.values())]
    mixer = CorpusMixer(frame(spark, docs, source=list(sizes)))
    weights = {"big": 1, "middling": 2, "tiny": 3, "blank": 1, None: 3}
    assert mixer.targets(weights) == {
        "big": 380,
        "middling": 450,
        "tiny": 30,
        "blank": 0,
        None: 1140,
    }
    assert mixer.targets({"tiny": 1}) == dict.fromkeys(sizes, 0) | {"tiny": 30}


def test_sampling_thresholds_are_exact_and_nested(spark):
    docs_df = spark.range(30_000).selectExpr(
        "id AS doc_id", "'word' AS text", "string(id % 3 = 0) AS source"
    )
    mixer = CorpusMixer(docs_df)
    small_sample, large_sample = (
        Counter(mixer.mix({"true": n_words, "false": 2 * n_words + 1}).collect())
        for n_words in (1234, 15_678)
    )
    assert Counter(row.source for row in small_sample.elements()) == {
        "true": 1234,
        "false": 2469,
    }
    assert Counter(row.source for row in large_sample.elements()) == {
        "true": 15_678,
        "false": 31_357,
    }
    assert small_sample + small_sample <= large_sample


def test_mixed_edge_case_docs_match_allocation(spark):
    docs = make_edge_case_docs()
    docs_df = frame(
        spark,
        docs,
        source=[{0: None, 1: "a", 2: "b"}[len(text or "") % 3] for _, text in docs],
    )
    mixer = CorpusMixer(docs_df)
    targets = mixer.targets(assign_round_robin_weights(mixer.source_sizes))
    allocation_df = mixer.account(targets)
    mixed_df = mixer.mix(targets)
    assert_same_rows(
        allocation_df.select("doc_id", "size"),
        [(doc_id, len(words_of(text))) for doc_id, text in docs],
    )
    assert_near_targets(allocation_df)
    assert mixed_df.columns == docs_df.columns
    assert_same_rows(
        mixed_df.select("doc_id"),
        [row[:1] for row in allocation_df.collect() for _ in range(row.copies)],
    )


def test_rejects_too_many_sources(spark):
    with pytest.raises(ValueError, match="sources"):
        CorpusMixer(
            frame(spark, [(1, "a"), (2, "b")], source=["a", "b"]), max_sources=1
        )


def test_empty_table(spark):
    mixer = CorpusMixer(frame(spark, [], source=[]))
    assert mixer.account(mixer.targets({})).isEmpty()


def test_query_allocates_full_word_budget_and_is_deterministic(
    spark, sample_dir, sample_docs
):
    allocation_df = queries.source_mixture(spark, sample_dir)
    assert_near_targets(allocation_df)
    targets = dict(allocation_df.select("source", "target").collect())
    assert sum(targets.values()) == pytest.approx(
        sum(len(words_of(text)) for _, text in sample_docs)
    )
    assert_same_rows(queries.source_mixture(spark, sample_dir), allocation_df)
