"""Helpers for collecting shuffle metrics from the Spark jobs run by a block of code."""

from __future__ import annotations

import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from dataclasses import dataclass

from pyspark.sql import SparkSession


@dataclass
class ShuffleMetrics:
    rows: int = 0
    size: int = 0
    # Mean shuffle records read per task; the maximum across stages.
    rows_per_task: int = 0
    # Peak execution memory (sorts and aggregations) in bytes, summed over tasks; the maximum across stages.
    memory: int = 0


@contextmanager
def shuffles(spark: SparkSession) -> Iterator[ShuffleMetrics]:
    """Yield shuffle metrics for the jobs run in the ``with`` block. They are populated when the block exits."""
    sc = spark.sparkContext
    job_group = uuid.uuid4().hex
    metrics = ShuffleMetrics()
    sc.setLocalProperty("spark.jobGroup.id", job_group)
    try:
        yield metrics
    finally:
        sc.setLocalProperty("spark.jobGroup.id", None)
    jvm_sc, tracker = sc._jsc.sc(), sc.statusTracker()
    jvm_sc.listenerBus().waitUntilEmpty()
    for stage_id in {
        stage_id
        for job_id in tracker.getJobIdsForGroup(job_group)
        for stage_id in tracker.getJobInfo(job_id).stageIds
    }:
        if tracker.getStageInfo(stage_id):
            stage = jvm_sc.statusStore().lastStageAttempt(stage_id)
            metrics.rows += stage.shuffleWriteRecords()
            metrics.size += stage.shuffleWriteBytes()
            metrics.memory = max(metrics.memory, stage.peakExecutionMemory())
            metrics.rows_per_task = max(
                metrics.rows_per_task,
                stage.shuffleReadRecords() // max(stage.numTasks(), 1),
            )
