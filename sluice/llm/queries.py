"""Queries that run each operator with production parameters on a data directory's corpus tables.

Where a query can be expressed in SQL, the constant ``<QUERY>_SQL`` holds the DuckDB equivalent.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from sluice.llm.corpus import text_or_empty
from sluice.llm.decontamination import find_contamination
from sluice.llm.exact_dedup import find_exact_duplicates
from sluice.llm.jaccard_join import find_near_duplicates
from sluice.llm.line_dedup import remove_similar_lines
from sluice.llm.mixing import CorpusMixer, assign_round_robin_weights
from sluice.llm.quality import QualityModel, train_classifier
from sluice.llm.scratch import stored
from sluice.llm.sharding import assign_shards
from sluice.llm.substring_dedup import remove_repeated_passages
from sluice.llm.suffix_dedup import remove_repeated_bytes
from sluice.sources.datasets import dataset_path

SHARDS = 40
RECORD_OVERHEAD_BYTES = 16
MIN_QUALITY = 0.7


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a corpus table from Parquet without enforcing a schema."""
    return spark.read.parquet(dataset_path(data_dir, name))


def is_held_out(doc_id: Column) -> Column:
    """Return whether a document is in the 25% holdout set reserved for evaluation."""
    return F.coalesce(F.crc32(doc_id.cast("string")) % 4 == 2, F.lit(False))


def fit_quality_model(docs: DataFrame, data_dir: str) -> QualityModel:
    """Train the quality classifier on the ``docs`` labeled in ``data_dir``, excluding the holdout set."""
    labels = read_table(docs.sparkSession, data_dir, "labels")
    return train_classifier(docs, labels.filter(~is_held_out(labels["doc_id"])))


def exact_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map each document to the latest document with identical text."""
    return find_exact_duplicates(read_table(spark, data_dir, "documents"))


EXACT_DUPLICATES_SQL = """
SELECT doc_id, max(doc_id) OVER copies AS keep_id, count(*) OVER copies AS group_size,
       doc_id = keep_id AS kept, sha256(coalesce(text, '')) AS text_sha256
FROM documents WINDOW copies AS (PARTITION BY coalesce(text, ''))
"""


def benchmark_leaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the benchmark items each document contains, verbatim or with different parameters."""
    return find_contamination(
        read_table(spark, data_dir, "documents"),
        read_table(spark, data_dir, "benchmark"),
    )


def shuffled_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a manifest of each document's size, checksum, shard and slot, balanced by row count."""
    docs = read_table(spark, data_dir, "documents")
    manifest = docs.select(
        "doc_id",
        (
            F.octet_length(text_or_empty(docs)).cast("long") + RECORD_OVERHEAD_BYTES
        ).alias("size"),
        F.crc32(text_or_empty(docs)).alias("text_crc32"),
    )
    return assign_shards(stored(manifest), SHARDS).select(
        *manifest.columns,
        F.lit("rows").alias("law"),
        "shard",
        "slot",
        F.lit(None).cast("int").alias("grown_shard"),
    )


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize each document after removing 50-word passages found in an earlier document."""
    normalized_text = F.trim(
        F.regexp_replace("text", r"[\x20\x09-\x0D]{2,}|[\x09-\x0D]", " ")
    )
    return remove_repeated_passages(read_table(spark, data_dir, "documents")).select(
        "doc_id",
        "n_words",
        "n_removed",
        F.sha2(normalized_text, 256).alias("kept_sha256"),
    )


REPEATED_PASSAGES_SQL = r"""
WITH split AS (
    SELECT doc_id, regexp_extract_all(coalesce(text, ''), '[^\x20\x09-\x0D]+') AS words FROM documents
), words AS (
    SELECT doc_id, unnest(words) AS word, generate_subscripts(words, 1) AS place, len(words) AS n FROM split
), windows AS (
    SELECT *, md5(string_agg(word, ' ') OVER (
        PARTITION BY doc_id ORDER BY place ROWS BETWEEN CURRENT ROW AND 49 FOLLOWING)) AS phrase
    FROM words
), judged AS (
    SELECT *, place + 49 <= n AND doc_id > min(doc_id) OVER (PARTITION BY phrase) AS repeats FROM windows
), covered AS (
    SELECT *, bool_or(repeats) OVER (PARTITION BY doc_id ORDER BY place ROWS 49 PRECEDING) AS removed
    FROM judged
)
SELECT doc_id, count(word) AS n_words, count(*) FILTER (removed) AS n_removed,
       sha256(coalesce(string_agg(word, ' ' ORDER BY place) FILTER (NOT removed), '')) AS kept_sha256
FROM documents LEFT JOIN covered USING (doc_id) GROUP BY doc_id
"""


def similar_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove lines that are exact or near duplicates of an earlier line from each document."""
    return remove_similar_lines(read_table(spark, data_dir, "documents"))


def source_mixture(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the words each document contributes to a mix with round-robin source weights 1, 2 and 3."""
    mixer = CorpusMixer(read_table(spark, data_dir, "documents"))
    return mixer.account(mixer.targets(assign_round_robin_weights(mixer.source_sizes)))


def repeated_bytes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize each document after removing 200-byte substrings that repeat in the corpus."""
    return remove_repeated_bytes(read_table(spark, data_dir, "documents")).select(
        "doc_id",
        "n_bytes",
        "n_removed",
        F.size("spans").cast("long").alias("n_spans"),
        F.sha2("remaining", 256).alias("kept_sha256"),
    )


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document's quality with a model trained without the held-out labels."""
    docs = read_table(spark, data_dir, "documents")
    score = fit_quality_model(docs, data_dir).score(docs)
    scored = docs.select(
        "doc_id", is_held_out(docs["doc_id"]).alias("held_out"), score.alias("score")
    )
    return scored.withColumn("predicted", (F.col("score") >= MIN_QUALITY).cast("int"))


def near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map each document to the first of its near duplicates (80% Jaccard similarity on 5-word shingles)."""
    return find_near_duplicates(read_table(spark, data_dir, "documents"))
