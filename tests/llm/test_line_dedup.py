import pyarrow as pa

from sluice.llm import queries
from sluice.llm.line_dedup import LineSimilarity, remove_similar_lines
from tests.llm.brute_force import deduplicate_similar_lines
from tests.llm.corpora import frame, make_edge_case_docs, generate_text, replace_words
from tests.support import assert_same_rows


def test_edge_cases_and_transitive_chains_match_brute_force(spark):
    base_line = generate_text(20, 40, 40)
    chain_docs = [
        (300 - n, replace_words(base_line, range(0, 2 * n, 2))) for n in range(15)
    ]
    footer_docs = [
        (400 + n, f"{generate_text(400 + n, 5)}\n\n{generate_text(21, 20)}, page {n}")
        for n in range(200)
    ]
    docs = (
        [doc for doc in make_edge_case_docs() if doc[0] != 31]
        + chain_docs
        + footer_docs
    )
    assert_same_rows(
        remove_similar_lines(frame(spark, docs)), deduplicate_similar_lines(docs)
    )


def test_keeps_shared_line_once_for_duplicate_doc_ids(spark):
    actual_df = remove_similar_lines(
        frame(spark, [(1, "shared\nours"), (1, "shared\ntheirs")])
    )
    assert sorted(row.n_removed for row in actual_df.collect()) == [0, 1]


def test_lsh_bands_have_high_recall_at_similarity_threshold():
    similarity = LineSimilarity()
    lines = [generate_text(seed, 60, 60)[:207] for seed in range(2000)]
    prefixes = [line[:168] for line in lines]
    line_keys, prefix_keys = (
        similarity.band_keys(pa.array(texts))[1].reshape(2000, -1)
        for texts in (lines, prefixes)
    )
    assert similarity.recall(0.8) > 0.998
    assert (line_keys == prefix_keys).any(axis=1).mean() > 0.99
    assert not (line_keys[1:] == prefix_keys[:-1]).any()


def test_empty_table(spark):
    assert remove_similar_lines(frame(spark, [])).isEmpty()


def test_query_matches_brute_force(spark, sample_dir, sample_docs):
    assert_same_rows(
        queries.similar_lines(spark, sample_dir), deduplicate_similar_lines(sample_docs)
    )
