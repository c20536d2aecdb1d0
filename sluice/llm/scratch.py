"""Materialize intermediate tables to shared storage to truncate lineage and survive executor loss."""

from __future__ import annotations

from itertools import count

from pyspark.sql import DataFrame, SparkSession

from sluice.session import scoped_settings, new_work_folder

_WRITE_CONF = {
    # A step's shuffle files are no longer needed once its result is materialized.
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true",
    "spark.sql.execution.arrow.maxBytesPerBatch": "8m",
}


def stored(df: DataFrame) -> DataFrame:
    """Materialize a table that must outlive the operator call because the result reads from it."""
    return _materialize(df, new_work_folder(df.sparkSession, "corpus"))


class ScratchDir:
    """Temporary directory for intermediate tables, deleted when the ``with`` block exits."""

    def __init__(self, spark: SparkSession):
        self._spark = spark
        self._folder = new_work_folder(spark, "corpus-scratch")
        self._tables = count()

    def store(self, df: DataFrame) -> DataFrame:
        """Write ``df`` to the scratch directory and read it back."""
        return _materialize(df, f"{self._folder}/{next(self._tables)}")

    def __enter__(self) -> ScratchDir:
        return self

    def __exit__(self, *_) -> None:
        path = getattr(self._spark._jvm, "org.apache.hadoop.fs.Path")(self._folder)
        path.getFileSystem(self._spark._jsc.hadoopConfiguration()).delete(path, True)


def _materialize(df: DataFrame, path: str) -> DataFrame:
    spark = df.sparkSession
    with scoped_settings(spark, _WRITE_CONF):
        df.write.option("parquet.compression.codec.zstd.level", "1").parquet(
            path, compression="zstd"
        )
    return spark.read.schema(df.schema).parquet(path)
