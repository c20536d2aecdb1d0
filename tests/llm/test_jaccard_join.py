import random

import pytest
from pyspark.sql import functions as F

from sluice.llm import queries
from sluice.llm.components import TILE_SIDE, connected_components
from sluice.llm.jaccard_join import (
    drop_near_duplicates,
    find_near_duplicates,
    find_similar_pairs,
)
from sluice.llm.scratch import ScratchDir
from tests.llm.brute_force import near_duplicates, similar_pairs
from tests.llm.corpora import frame, make_edge_case_docs, generate_text, replace_words
from tests.support import assert_same_rows, collect_sorted_rows


def test_edge_cases_transitive_chains_and_threshold_boundary_match_brute_force(spark):
    base_text = generate_text(20, 200, 200)
    chain_docs = [
        (300 - n, replace_words(base_text, range(5, 12 * n, 6))) for n in range(15)
    ]
    cluster_docs = [
        (400 + n, replace_words(generate_text(21, 90, 90), [n % 90], str(n)))
        for n in range(150)
    ]
    # Threshold boundary: a 100-shingle text matches its 80-shingle prefix but not its 79-shingle suffix.
    words = generate_text(22, 104).split()
    boundary_docs = [
        (600, " ".join(words)),
        (601, " ".join(words[:84])),
        (602, " ".join(words[21:])),
    ]
    docs = make_edge_case_docs() + chain_docs + cluster_docs + boundary_docs
    expected = near_duplicates(docs)
    assert expected[-3:] == [(600, 100, 600), (601, 80, 600), (602, 79, 602)]
    assert_same_rows(find_near_duplicates(frame(spark, docs)), expected)


@pytest.mark.parametrize("tile_side", [TILE_SIDE, 7])
def test_dense_random_overlaps_match_brute_force(spark, monkeypatch, tile_side):
    monkeypatch.setattr("sluice.llm.components.TILE_SIDE", tile_side)
    rng = random.Random(0)
    docs = [
        (n, " ".join(rng.choices("abcdefghijklmnopqrst", k=rng.randint(3, 12))))
        for n in range(300)
    ]
    expected = near_duplicates(docs, 1, 60)
    assert 30 < len({component for _, _, component in expected}) < 270
    assert_same_rows(
        find_near_duplicates(frame(spark, docs), words=1, threshold=0.6), expected
    )


def test_similar_pairs_and_link_counts_match_brute_force(spark, monkeypatch):
    monkeypatch.setattr("sluice.llm.components.TILE_SIDE", 7)
    cluster_docs = [
        (400 + n, replace_words(generate_text(21, 90, 90), [n], str(n)))
        for n in range(40)
    ]
    docs = (
        make_edge_case_docs()
        + cluster_docs
        + [(None, replace_words(generate_text(1, 300), [7]))]
    )
    expected_links, expected_members = similar_pairs(docs)
    assert 40 < len(expected_links) < 40 * 39 / 2 and any(
        right_id is None for _, right_id, _, _ in expected_links
    )
    actual = find_similar_pairs(frame(spark, docs))
    assert_same_rows(actual.links, expected_links)
    assert_same_rows(actual.members, expected_members)


def test_drop_near_duplicates_keeps_one_full_row_per_component(spark):
    docs_df = frame(spark, make_edge_case_docs())
    deduped_df = drop_near_duplicates(docs_df)
    expected = {
        doc
        for doc, row in zip(
            make_edge_case_docs(), near_duplicates(make_edge_case_docs())
        )
        if row[0] == row[2]
    }
    assert deduped_df.columns == docs_df.columns
    assert_same_rows(deduped_df.select("doc_id", "text"), expected)


def test_connected_components_merges_long_chains_across_tasks(spark):
    edges_df = spark.range(900).select(
        F.col("id").alias("a"), (F.col("id") + 3).alias("b")
    )
    with ScratchDir(spark) as scratch:
        node_roots = collect_sorted_rows(
            connected_components(edges_df, scratch, links_per_task=20)
        )
    assert len(node_roots) == 903 and len({root for _, root in node_roots}) == 3
    assert all(node % 3 == root % 3 for node, root in node_roots)


def test_empty_table(spark):
    assert find_near_duplicates(frame(spark, [])).isEmpty()
    pairs = find_similar_pairs(frame(spark, []))
    assert pairs.links.isEmpty() and pairs.members.isEmpty()


def test_query_matches_brute_force(spark, sample_dir, sample_docs):
    assert_same_rows(
        queries.near_duplicates(spark, sample_dir), near_duplicates(sample_docs)
    )
