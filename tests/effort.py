"""Collect Spark stage metrics for a block of code."""

from __future__ import annotations

import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from dataclasses import dataclass

from pyspark.sql import SparkSession


@dataclass
class ExecutionMetrics:
    shuffled_rows: int = 0
    shuffled_bytes: int = 0
    most_rows_written_from_memory: int = 0
    most_rows_held_by_a_task: int = 0


@contextmanager
def measured(spark: SparkSession) -> Iterator[ExecutionMetrics]:
    """Yield metrics for the jobs started by the block and its threads. Values are populated on exit."""
    sc = spark.sparkContext
    job_group = uuid.uuid4().hex
    metrics = ExecutionMetrics()
    sc.setLocalProperty("spark.jobGroup.id", job_group)
    try:
        yield metrics
    finally:
        sc.setLocalProperty("spark.jobGroup.id", None)
    sc._jsc.sc().listenerBus().waitUntilEmpty()
    tracker = sc.statusTracker()
    store = sc._jsc.sc().statusStore()
    jobs = map(tracker.getJobInfo, tracker.getJobIdsForGroup(job_group))
    # Skipped stages may already have been evicted from the status store.
    stage_ids = filter(
        tracker.getStageInfo, {stage_id for job in jobs for stage_id in job.stageIds}
    )
    quantiles = sc._gateway.new_array(sc._jvm.double, 1)
    quantiles[0] = 1.0
    for stage in map(store.lastStageAttempt, stage_ids):
        metrics.shuffled_rows += stage.shuffleWriteRecords()
        metrics.shuffled_bytes += stage.shuffleWriteBytes()
        if stage.peakExecutionMemory():
            output_rows = stage.outputRecords()
            metrics.most_rows_written_from_memory = max(
                metrics.most_rows_written_from_memory, output_rows
            )
            if (
                task_summary := store.taskSummary(
                    stage.stageId(), stage.attemptId(), quantiles
                )
            ).isDefined():
                rows_read = task_summary.get().shuffleReadMetrics().readRecords().head()
                rows_written = (
                    task_summary.get().shuffleWriteMetrics().writeRecords().head()
                )
                metrics.most_rows_held_by_a_task = int(
                    max(metrics.most_rows_held_by_a_task, rows_read, rows_written)
                )
