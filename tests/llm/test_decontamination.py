import re

import pyarrow.parquet as pq

from sluice.llm import queries
from sluice.llm.decontamination import drop_contaminated, find_contamination
from tests.llm.corpora import frame, make_edge_case_docs, generate_text
from tests.support import assert_same_rows, collect_sorted_rows

# These benchmark questions are synthetic test data.
QUESTION_TEMPLATE = "{} gave {} {} {} of rice, and then {} sold {} {} at the market. How much rice is left?"
BENCHMARK_ITEMS = [
    (1, QUESTION_TEMPLATE.format("Alice", "Bob", "12", "kg", "Bob", "4", "kg")),
    (2, "Which river flows through the oldest town of the northern province?"),
    (3, "Too short to tell."),
    (4, None),
    (None, generate_text(50, 20)),
]
CASES = [
    (BENCHMARK_ITEMS[0][1], [1], "verbatim"),
    (
        BENCHMARK_ITEMS[0][1].upper().replace(" ", " \n").replace(",", ""),
        [1],
        "verbatim",
    ),
    (
        QUESTION_TEMPLATE.format(
            "Zoë", "Émile", "1,250.5", "pounds", "Émile", "seven", "pounds"
        ),
        [1],
        "template",
    ),
    (
        QUESTION_TEMPLATE.format("Mary Ann", "Li", "twenty five", "g", "Li", "3", "g"),
        [1],
        "template",
    ),
    (
        QUESTION_TEMPLATE.format("Zoe", "Zoe", "9", "kg", "Ivan", "2", "oz").partition(
            " How"
        )[0],
        [],
        None,
    ),
    (
        QUESTION_TEMPLATE.format("Zoe", "Ivan", "some", "bags", "Ivan", "a", "few"),
        [],
        None,
    ),
    (BENCHMARK_ITEMS[1][1], [2], "verbatim"),
    (BENCHMARK_ITEMS[1][1].replace("province", "coast"), [], None),
    (BENCHMARK_ITEMS[2][1], [], None),
    (BENCHMARK_ITEMS[4][1], [], "verbatim"),
    (
        f"{generate_text(3, 30_000)} {BENCHMARK_ITEMS[1][1]} {BENCHMARK_ITEMS[0][1]}",
        [1, 2],
        "verbatim",
    ),
]


def benchmark(spark, items=BENCHMARK_ITEMS):
    return frame(spark, items).withColumnRenamed("doc_id", "item_id")


def test_detects_contamination_and_ignores_inconsistent_or_clean_text(spark):
    case_docs = [
        (1000 + n, f"{generate_text(n, 9)}. {text} {generate_text(n, 9)}")
        for n, (text, _, _) in enumerate(CASES)
    ]
    contaminated_docs = [
        (None, BENCHMARK_ITEMS[1][1]),
        (30, BENCHMARK_ITEMS[1][1]),
        (30, BENCHMARK_ITEMS[1][1]),
    ]
    docs_df = frame(spark, [*case_docs, *contaminated_docs, *make_edge_case_docs()])
    expected = [
        (1000 + n, match_type is not None, item_ids, match_type)
        for n, (_, item_ids, match_type) in enumerate(CASES)
    ]
    expected += [(doc_id, True, [2], "verbatim") for doc_id, _ in contaminated_docs]
    expected += [(doc_id, False, [], None) for doc_id, _ in make_edge_case_docs()]
    assert_same_rows(find_contamination(docs_df, benchmark(spark)), expected)

    clean_df = drop_contaminated(docs_df, benchmark(spark))
    assert clean_df.columns == docs_df.columns
    assert_same_rows(
        clean_df.select("doc_id"), [row[:1] for row in expected if not row[1]]
    )


def test_matches_do_not_cross_document_boundaries(spark):
    text = BENCHMARK_ITEMS[1][1]
    docs_df = frame(spark, [(1, text[:30]), (2, text[30:])]).coalesce(1)
    assert drop_contaminated(docs_df, benchmark(spark)).count() == 2


def test_empty_tables(spark):
    assert find_contamination(frame(spark, []), benchmark(spark)).isEmpty()
    assert collect_sorted_rows(
        find_contamination(frame(spark, BENCHMARK_ITEMS[:1]), benchmark(spark, []))
    ) == [(1, False, [], None)]


def test_query_flags_documents_with_13_gram_overlap(spark, data_root):
    def extract_ngrams(text):
        words = re.findall(r"[^\W\d_]+", text.lower())
        return {tuple(words[i : i + 13]) for i in range(len(words) - 12)}

    dataset_dir = data_root / "sf0.01"
    benchmark_ngrams = set().union(
        *map(
            extract_ngrams,
            pq.read_table(dataset_dir / "benchmark.parquet")["text"].to_pylist(),
        )
    )
    docs = collect_sorted_rows(
        pq.read_table(dataset_dir / "documents.parquet", columns=["doc_id", "text"])
    )
    expected = [
        (doc_id, bool(benchmark_ngrams & extract_ngrams(text))) for doc_id, text in docs
    ]
    assert any(is_contaminated for _, is_contaminated in expected)
    assert_same_rows(
        queries.benchmark_leaks(spark, str(dataset_dir)).select(
            "doc_id", "contaminated"
        ),
        expected,
    )
