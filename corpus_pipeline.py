"""Pipeline that turns raw documents into shuffled training shards.

Each stage takes ``(spark, docs, sf_dir)``, where ``sf_dir`` is the directory with the ``documents``,
``labels`` and ``benchmark`` tables. All but the last return rows of ``docs`` with the same schema.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from sluice.llm.decontamination import drop_contaminated
from sluice.llm.jaccard_join import drop_near_duplicates
from sluice.llm.mixing import CorpusMixer, assign_round_robin_weights
from sluice.llm.queries import MIN_QUALITY, SHARDS, fit_quality_model, read_table
from sluice.llm.sharding import assign_shards
from sluice.session import new_work_folder


def filter_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Filter out low-quality documents using a classifier trained on the labels."""
    return fit_quality_model(docs, sf_dir).keep(docs, MIN_QUALITY)


def deduplicate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop exact and near duplicates, keeping the first document of each group."""
    return drop_near_duplicates(docs)


def decontaminate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that contain a benchmark item."""
    return drop_contaminated(docs, read_table(spark, sf_dir, "benchmark"))


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Resample sources to round-robin weights of 1, 2 and 3. Upsampled documents keep their id."""
    mixer = CorpusMixer(docs)
    return mixer.mix(mixer.targets(assign_round_robin_weights(mixer.source_sizes)))


def shard(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Assign each row a shard and a position within that shard."""
    return assign_shards(docs, SHARDS)


STAGES = [
    ("quality", filter_quality),
    ("near_duplicates", deduplicate),
    ("decontamination", decontaminate),
    ("mixing", mix_sources),
    ("sharding", shard),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run the stages in order, materializing each output as Parquet in the shared work directory."""
    docs = read_table(spark, sf_dir, "documents")
    work_dir = new_work_folder(spark, "corpus-pipeline")
    for name, stage in STAGES:
        stage(spark, docs, sf_dir).write.parquet(f"{work_dir}/{name}")
        docs = spark.read.parquet(f"{work_dir}/{name}")
    return docs
