import zlib
from statistics import correlation

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from sluice.llm import queries
from sluice.llm.sharding import assign_shards, permute_index, write_shards
from sluice.session import scoped_settings
from tests.llm.corpora import frame, make_edge_case_docs
from tests.support import assert_same_rows


def assign_round_robin(n_rows, n_shards):
    return [(index % n_shards, index // n_shards) for index in range(n_rows)]


@pytest.mark.parametrize("n_rows", [1, 2, 5, 16, 17, 1025])
def test_permute_index_is_bijective(spark, n_rows):
    permuted_df = spark.range(n_rows).select(permute_index(F.col("id"), n_rows))
    assert sorted(index for (index,) in permuted_df.collect()) == list(range(n_rows))


def test_different_seeds_produce_uncorrelated_permutations(spark):
    permuted_cols = [permute_index(F.col("id"), 5000, seed) for seed in (0, 1)]
    ids, first_order, second_order = zip(
        *spark.range(5000).select("id", *permuted_cols).collect()
    )
    assert (
        abs(correlation(ids, first_order)) < 0.05
        and abs(correlation(first_order, second_order)) < 0.05
    )


def test_permute_index_scales_to_trillions_of_rows(spark):
    n_rows = 3 * 10**12 + 7
    indices = (
        spark.range(n_rows - 100, n_rows)
        .select(permute_index(F.col("id"), n_rows))
        .collect()
    )
    assert len(set(indices)) == 100 and all(0 <= index < n_rows for (index,) in indices)


def test_edge_case_docs_get_same_slots_regardless_of_partitioning(spark):
    docs = make_edge_case_docs()
    assignments = (
        assign_shards(frame(spark, docs), 7)
        .select("doc_id", "text", "shard", "slot")
        .toArrow()
    )
    assert_same_rows(assignments.select(["doc_id", "text"]), docs)
    assert_same_rows(
        assignments.select(["shard", "slot"]), assign_round_robin(len(docs), 7)
    )
    reassigned_df = assign_shards(frame(spark, docs[::-1]).repartition(5), 7)
    assert_same_rows(reassigned_df.select(*assignments.column_names), assignments)


def test_duplicate_rows_are_indexed_across_multiple_tasks(spark):
    docs_df = spark.range(0, 4000, 1, 8).select(
        F.lit(1).alias("doc_id"), F.lit("text").alias("text")
    )
    with scoped_settings(
        spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}
    ):
        assigned_df = assign_shards(docs_df, 3)
    assert len(assigned_df.inputFiles()) >= 4
    assert_same_rows(assigned_df.select("shard", "slot"), assign_round_robin(4000, 3))


def test_written_shards_read_back_in_slot_order(spark, tmp_path):
    docs_df = spark.range(500).select(
        F.col("id").alias("doc_id"), F.lit("text").alias("text")
    )
    write_shards(assign_shards(docs_df, 3), str(tmp_path / "shards"))
    files = sorted((tmp_path / "shards" / "shard=1").glob("*.parquet"))
    assert [
        slot for file in files for slot in pq.read_table(file)["slot"].to_pylist()
    ] == list(range(167))


def test_empty_table(spark):
    assert assign_shards(frame(spark, []), 4).isEmpty()


def test_query_lists_every_document(spark, sample_dir, sample_docs):
    actual = queries.shuffled_shards(spark, sample_dir).toArrow()
    encoded_docs = [(doc_id, text.encode()) for doc_id, text in sample_docs]
    expected = [
        (doc_id, len(data) + 16, zlib.crc32(data), "rows", None)
        for doc_id, data in encoded_docs
    ]
    assert_same_rows(actual.drop_columns(["shard", "slot"]), expected)
    assert_same_rows(
        actual.select(["shard", "slot"]), assign_round_robin(len(sample_docs), 40)
    )
