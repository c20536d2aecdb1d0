"""Small test corpora. All text is synthetic."""

from __future__ import annotations

import random
from collections.abc import Iterable, Sequence

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

Doc = tuple[int | None, str | None]

# Column names that the operators use internally.
CONFLICTING_COLUMNS = (
    "doc variant row node size shard slot place spans score kept draw copies match count content "
    "key label n_tokens summary_key _window_key"
).split() + ["odd.name"]

_SYLLABLES = "ba ce di fo gu ha je ki lo mu na pé qi rö su ta ve wi xo ñu".split()


def generate_text(seed: int, n_words: int, words_per_line: int = 25) -> str:
    """Generate lines of random words. Texts from different seeds share no passages."""
    rng = random.Random(seed)
    words = [
        "".join(rng.choices(_SYLLABLES, k=rng.randint(1, 6))) for _ in range(n_words)
    ]
    return "\n".join(
        " ".join(words[i : i + words_per_line])
        for i in range(0, n_words, words_per_line)
    )


def replace_words(text: str, positions: Iterable[int], suffix: str = "x") -> str:
    words = text.split(" ")
    for position in positions:
        words[position] += suffix
    return " ".join(words)


def make_edge_case_docs() -> list[Doc]:
    """Build a corpus with exact duplicates, near-duplicates, shared boilerplate and edge-case rows."""
    base_text = generate_text(1, 300)
    boilerplate = generate_text(2, 70)
    long_text = generate_text(3, 30_000)
    docs: list[Doc] = [
        (10, base_text),
        (4, base_text),
        (11, replace_words(base_text, [100])),
        (12, base_text.replace(" ", " \t").replace("\n", "\r\n")),
        (13, base_text.upper()),
        (14, f"{generate_text(4, 40)} {base_text[500:1500]} {generate_text(5, 40)}"),
        (15, long_text),
        (16, f"{generate_text(6, 10)} {long_text[100_000:]}"),
        (17, f"{generate_text(7, 80)} {generate_text(7, 80)}"),
        (18, "echo " * 400),
        (19, "echo " * 90),
        (20, "z" * 20_000),
        (21, "日本語のテキスト😀" * 20 + "\0"),
        (22, None),
        (23, None),
        (24, ""),
        (25, " \n\t \n"),
        (26, "two words"),
        (27, "Two  words\n"),
        (28, "two words"),
        (30, generate_text(8, 120)),
        (30, generate_text(8, 120)),
        (31, generate_text(9, 120)),
        (31, f"{generate_text(9, 120)} {generate_text(10, 200)}"),
        (None, base_text),
        (None, generate_text(11, 90)),
        (None, None),
        (-(2**63), generate_text(12, 60)),
        (2**62, generate_text(12, 60)),
    ]
    return docs + [
        (n, f"{generate_text(n, 30)}\n{boilerplate}\n{generate_text(-n - 999, 30)}")
        for n in range(100, 160)
    ]


def frame(
    spark: SparkSession, docs: Sequence[Doc], **columns: Sequence[str | None]
) -> DataFrame:
    """Create a multi-partition DataFrame of documents, with extra columns to expose name collisions."""
    table = pa.table(
        {
            "doc_id": pa.array([doc_id for doc_id, _ in docs], pa.int64()),
            "text": pa.array([text for _, text in docs], pa.string()),
            **{name: pa.array(values, pa.string()) for name, values in columns.items()},
            **{
                name: pa.array([name] * len(docs), pa.string())
                for name in CONFLICTING_COLUMNS
            },
        }
    )
    return spark.createDataFrame(table).coalesce(3)
