from collections import Counter

import pytest

import corpus_pipeline
from sluice.llm.queries import read_table
from sluice.session import materialize
from tests.llm.brute_force import near_duplicates
from tests.llm.corpora import frame, make_edge_case_docs, generate_text
from tests.support import assert_same_rows, collect_sorted_rows

# The low-quality documents and the benchmark item are synthetic test data.
LOW_QUALITY_DOCS = [
    (n, generate_text(n, 60).replace(" ", "### ")) for n in range(300, 330)
]
BENCHMARK_ITEM = generate_text(77, 30)
CONTAMINATED_DOC = (500, f"{generate_text(500, 50)} {BENCHMARK_ITEM}")


def write_tables(spark, output_dir, docs):
    labels = [
        (doc_id, int((doc_id, text) not in LOW_QUALITY_DOCS)) for doc_id, text in docs
    ]
    sources = [{0: None, 1: "web", 2: "books"}[len(text or "") % 3] for _, text in docs]
    tables = {
        "documents": frame(spark, docs, source=sources),
        "labels": spark.createDataFrame(labels, "doc_id long, quality int"),
        "benchmark": frame(spark, [(0, BENCHMARK_ITEM)]).withColumnRenamed(
            "doc_id", "item_id"
        ),
    }
    for name, df in tables.items():
        df.write.parquet(str(output_dir / f"{name}.parquet"))
    return str(output_dir)


def test_each_stage_processes_previous_stage_output(spark, tmp_path):
    input_dir = write_tables(
        spark, tmp_path, [*make_edge_case_docs(), *LOW_QUALITY_DOCS, CONTAMINATED_DOC]
    )
    docs_df = input_df = read_table(spark, input_dir, "documents")
    stage_outputs = {}
    for name, stage in corpus_pipeline.STAGES:
        assert docs_df.schema == input_df.schema
        docs_df = materialize(stage(spark, docs_df, input_dir))
        stage_outputs[name] = collect_sorted_rows(docs_df.select("doc_id", "text"))

    quality_docs = stage_outputs["quality"]
    assert (
        CONTAMINATED_DOC in quality_docs
        and set(make_edge_case_docs()[-60:]) <= set(quality_docs)
        and not set(LOW_QUALITY_DOCS) & set(quality_docs)
    )
    deduplicated_docs = {
        doc
        for doc, row in zip(quality_docs, near_duplicates(quality_docs))
        if row[0] == row[2]
    }
    assert_same_rows(stage_outputs["near_duplicates"], deduplicated_docs)
    assert_same_rows(
        stage_outputs["decontamination"], deduplicated_docs - {CONTAMINATED_DOC}
    )
    copy_counts = Counter(stage_outputs["mixing"])
    assert set(copy_counts) < deduplicated_docs and 1 < max(copy_counts.values()) <= 3
    assert stage_outputs["sharding"] == stage_outputs["mixing"]
    assert docs_df.select("shard", "slot").distinct().count() == copy_counts.total()


@pytest.mark.parametrize(
    "docs",
    [[], [(1, generate_text(1, 80)), (2, generate_text(1, 80)), CONTAMINATED_DOC]],
    ids=["empty", "few"],
)
def test_pipeline_runs_end_to_end(spark, tmp_path, docs):
    result_df = corpus_pipeline.run(spark, write_tables(spark, tmp_path, docs))
    assert (
        collect_sorted_rows(result_df.select("doc_id", "shard", "slot"))
        == [(1, 0, 0)][: len(docs)]
    )
