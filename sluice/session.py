"""SparkSession helpers for local sessions, temporary config overrides and shared scratch storage."""

from __future__ import annotations

import tempfile
import threading
import uuid
from collections.abc import Callable, Iterator, Mapping, Sequence
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from typing import Any, TypeVar

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession

Result = TypeVar("Result")

_settings_lock = threading.RLock()


def create_local_session(
    cores: int = 8, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Create a local-mode session for tests and experiments. On a cluster, supply your own."""
    defaults = {
        "spark.ui.enabled": "false",
        "spark.ui.showConsoleProgress": "false",
        "spark.sql.session.timeZone": "UTC",
        "spark.sql.shuffle.partitions": str(cores),
        "spark.sql.ui.explainMode": "simple",
        # One streaming merge micro-batch generates more classes than the default cache holds.
        "spark.sql.codegen.cache.maxEntries": "1000",
        # Listing local files on the driver is faster than launching a parallel listing job.
        "spark.sql.sources.parallelPartitionDiscovery.threshold": "1000",
        # Recording the Python call site of every column costs milliseconds per expression.
        "spark.python.sql.dataFrameDebugging.enabled": "false",
    }
    builder = SparkSession.builder.master(f"local[{cores}]").appName("sluice")
    return builder.config(map={**defaults, **(settings or {})}).getOrCreate()


def get_shuffle_partitions(spark: SparkSession) -> int:
    """Return the shuffle partition count. Passing it to ``repartition`` prevents AQE coalescing."""
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


@contextmanager
def scoped_settings(spark: SparkSession, settings: Mapping[str, str]) -> Iterator[None]:
    """Temporarily override session settings, restoring the previous values on exit."""
    previous_settings = {key: spark.conf.get(key, None) for key in settings}
    try:
        for key, value in settings.items():
            spark.conf.set(key, value)
        yield
    finally:
        for key, value in previous_settings.items():
            if value is None:
                spark.conf.unset(key)
            else:
                spark.conf.set(key, value)


def call_with_settings(
    spark: SparkSession, settings: Mapping[str, str], func: Callable[[], Result]
) -> Result:
    """Call ``func`` with temporary settings. A lock serializes these calls, so keep them short."""
    with _settings_lock, scoped_settings(spark, settings):
        return func()


def clone_session(spark: SparkSession, settings: Mapping[str, str]) -> SparkSession:
    """Clone the session and apply ``settings`` to the clone, leaving concurrent jobs unaffected."""
    cloned_session = SparkSession(
        spark.sparkContext, spark._jsparkSession.cloneSession()
    )
    for key, value in settings.items():
        cloned_session.conf.set(key, value)
    return cloned_session


@contextmanager
def cached(rows: DataFrame) -> Iterator[DataFrame]:
    """Persist ``rows`` until the block exits. Partitions lost with an executor are recomputed."""
    # Let AQE coalesce the output; otherwise a small cached result keeps all its shuffle partitions.
    coalesce_settings = {
        "spark.sql.optimizer.canChangeCachedPlanOutputPartitioning": "true"
    }
    call_with_settings(rows.sparkSession, coalesce_settings, rows.persist)
    try:
        yield rows
    finally:
        rows.unpersist()


def run_in_parallel(
    spark: SparkSession,
    steps: Sequence[Callable[[], Any]],
    max_workers: int | None = None,
) -> list[Any]:
    """Run independent steps concurrently so their Spark jobs can use otherwise idle cores.

    Returns the results in input order, or raises the first error after all steps have finished.
    """
    if len(steps) < 2:
        return [step() for step in steps]
    with ThreadPoolExecutor(max_workers or len(steps)) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(step)) for step in steps
        ]
    return [future.result() for future in futures]


def get_shared_folder(spark: SparkSession) -> str:
    """The folder that every executor can reach, as named by ``spark.checkpoint.dir``.

    Only a single-machine session may leave it unset; that gets a temporary folder.
    """
    sc = spark.sparkContext
    if (
        not spark.conf.get("spark.checkpoint.dir", None)
        and sc.getCheckpointDir() is None
    ):
        if not sc.master.startswith("local"):
            raise RuntimeError(
                "Set spark.checkpoint.dir to a folder that all executors share"
            )
        sc.setCheckpointDir(tempfile.mkdtemp(prefix="sluice-"))
    return (
        spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    ).rstrip("/")


def new_work_folder(spark: SparkSession, prefix: str) -> str:
    """Return a unique path under the shared directory."""
    return f"{get_shared_folder(spark)}/{prefix}-{uuid.uuid4().hex}"


def materialize(rows: DataFrame) -> DataFrame:
    """Write ``rows`` to shared storage and read them back, so the result survives executor loss."""
    path = new_work_folder(rows.sparkSession, "materialized")
    rows.write.parquet(path)
    return rows.sparkSession.read.schema(rows.schema).parquet(path)
