"""Spark session setup and tuning. These settings affect performance only, not results."""

from __future__ import annotations

import threading
from collections import Counter
from collections.abc import Callable, Iterator, Mapping
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from typing import TypeVar

from pyspark import inheritable_thread_target
from pyspark.sql import SparkSession

# Invoice lines take about 20x their Parquet size in memory, so Spark's default 128 MB input partitions would spill.
SCAN_SETTINGS = {
    "spark.sql.files.maxPartitionBytes": "16m",
    "spark.sql.files.openCostInBytes": "1m",
}

DEFAULT_SETTINGS = {
    **SCAN_SETTINGS,
    "spark.ui.enabled": "false",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    # Split skewed join partitions even if that introduces an extra shuffle.
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    # Prevent checkpoints from accumulating in long-running streams.
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    # These jobs repeat the same stages. Reusing their generated classes avoids recompilation.
    "spark.sql.codegen.cache.maxEntries": "2000",
    "spark.sql.codegen.useIdInClassName": "false",
    # Recording the Python call site of every expression slows down query plan construction.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}

# Spark's default partition and memory page sizes suit large data. Smaller ones improve parallelism in local mode.
SINGLE_MACHINE_SETTINGS = {
    "spark.sql.files.openCostInBytes": "512k",
    "spark.sql.adaptive.coalescePartitions.minPartitionSize": "256k",
    "spark.buffer.pageSize": "2m",
}

# Narrow rows (a few key columns) take about 10x their shuffle size in memory, so limit the partition size.
NARROW_ROWS_PER_PARTITION = 500_000
NARROW_BYTES_PER_TASK = 16 * 2**20

Result = TypeVar("Result")

# Number of active ``preferring`` contexts that use each (session, config key) pair.
_ref_counts: Counter[tuple[SparkSession, str]] = Counter()
_ref_counts_lock = threading.Lock()


def start_session(
    master: str | None = None, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a session. ``master`` defaults to the one passed to ``spark-submit``."""
    builder = SparkSession.builder.appName("tallyhouse").config(map=DEFAULT_SETTINGS)
    if master is not None:
        builder = builder.master(master).config(
            map=SINGLE_MACHINE_SETTINGS if master.startswith("local") else {}
        )
    return builder.config(map=dict(settings or {})).getOrCreate()


def apply_scan_defaults(spark: SparkSession) -> None:
    """Apply ``SCAN_SETTINGS`` to an externally created session, without overriding explicitly set values."""
    for key, value in SCAN_SETTINGS.items():
        if spark.conf.get(key, None) is None:
            spark.conf.set(key, value)


@contextmanager
def preferring(spark: SparkSession, settings: Mapping[str, int]) -> Iterator[None]:
    """Temporarily apply ``settings`` to the session, without overriding explicitly set values.

    Settings are reference counted: concurrent contexts share the first one's value until the last one exits.
    """
    with _ref_counts_lock:
        current_conf = spark.conf.getAll
        acquired_refs = [
            (spark, key)
            for key in settings
            if key not in current_conf or _ref_counts[spark, key]
        ]
        for key in settings.keys() - current_conf.keys():
            spark.conf.set(key, settings[key])
        _ref_counts.update(acquired_refs)
    try:
        yield
    finally:
        with _ref_counts_lock:
            _ref_counts.subtract(acquired_refs)
            for _, key in acquired_refs:
                if not _ref_counts[spark, key]:
                    del _ref_counts[spark, key]
                    spark.conf.unset(key)


@contextmanager
def narrow_shuffles(spark: SparkSession, rows: int) -> Iterator[None]:
    """Temporarily scale the shuffle partition count for about ``rows`` narrow rows, to limit partition size.

    Unlike ``repartition``, this preserves partial aggregation and skew join optimization. Adaptive
    query execution (AQE) settings explicitly set on the session are not overridden.
    """
    num_partitions = max(
        rows // NARROW_ROWS_PER_PARTITION + 1,
        int(spark.conf.get("spark.sql.shuffle.partitions")),
    )
    settings = {
        "spark.sql.adaptive.coalescePartitions.initialPartitionNum": num_partitions,
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": NARROW_BYTES_PER_TASK,
    }
    with preferring(spark, settings):
        yield


def run_concurrently(spark: SparkSession, *jobs: Callable[[], Result]) -> list[Result]:
    """Run independent jobs concurrently, so one job's small final stages overlap with another's scan.

    If a job fails, the others still finish before its exception is raised.
    """
    with ThreadPoolExecutor(len(jobs)) as pool:
        futures = [pool.submit(inheritable_thread_target(spark)(job)) for job in jobs]
    return [future.result() for future in futures]
