"""Shared storage for intermediate results, so that they survive executor loss."""

from __future__ import annotations

import atexit
import shutil
import tempfile
import threading
import uuid
from collections.abc import Callable, Iterator
from contextlib import contextmanager
from urllib.parse import urlparse

from pyspark.sql import DataFrame, SparkSession

from tallyhouse.sources import files

CHECKPOINT_DIR_KEY = "spark.checkpoint.dir"

_SHUFFLE_CLEANUP_KEY = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"

_setup_lock = threading.Lock()


def scratch_root(spark: SparkSession) -> str:
    """This application's own folder below ``spark.checkpoint.dir``.

    A single-machine session without the setting gets a temporary folder. On a cluster that would
    be invisible to the other machines, so there the setting is required.
    """
    sc = spark.sparkContext
    with _setup_lock:
        configured_dir = spark.conf.get(CHECKPOINT_DIR_KEY, None)
        current_dir = sc.getCheckpointDir()
        if configured_dir and (
            current_dir is None
            or urlparse(configured_dir).path.rstrip("/") not in current_dir
        ):
            sc.setCheckpointDir(configured_dir)
        elif current_dir is None:
            if not sc.master.startswith("local"):
                raise RuntimeError(
                    f"set {CHECKPOINT_DIR_KEY} to a folder that all executors can reach"
                )
            temp_dir = tempfile.mkdtemp(prefix="tallyhouse-")
            atexit.register(shutil.rmtree, temp_dir, ignore_errors=True)
            sc.setCheckpointDir(f"file://{temp_dir}")
        return sc.getCheckpointDir()


def scratch_folder(spark: SparkSession, prefix: str) -> str:
    """Return a unique folder path in shared storage without creating the folder."""
    return f"{scratch_root(spark)}/{prefix}-{uuid.uuid4().hex}"


def materialize(df: DataFrame) -> DataFrame:
    """Materialize ``df`` as a reliable checkpoint to avoid recomputing it on every read."""
    scratch_root(df.sparkSession)
    return df.checkpoint()


def materialize_parquet(df: DataFrame) -> DataFrame:
    """Materialize ``df`` as Parquet in shared storage and clean up its upstream shuffle files.

    Prefer this to ``materialize`` for large results: the files are compressed and support column
    pruning. They last as long as the scratch folder; use ``interim_tables`` for shorter-lived results.
    """
    return _materialize_parquet_to(df, scratch_folder(df.sparkSession, "table"))


def materialize_parquet_once(
    spark: SparkSession, folder: str, compute: Callable[[], DataFrame]
) -> DataFrame:
    """Like ``materialize_parquet``, but write under ``folder`` so that later sessions can reuse the result.

    Each attempt writes to a new subfolder, so interrupted attempts are neither read nor deleted.
    """
    if success_markers := files.glob_paths(spark, folder, "attempt-*/_SUCCESS"):
        return spark.read.parquet(
            f"{folder}/{success_markers[0].removesuffix('/_SUCCESS')}"
        )
    return _materialize_parquet_to(compute(), f"{folder}/attempt-{uuid.uuid4().hex}")


@contextmanager
def interim_tables(spark: SparkSession) -> Iterator[Callable[[DataFrame], DataFrame]]:
    """Yield a function like ``materialize_parquet`` whose output is deleted when the ``with`` block exits."""
    folder = scratch_folder(spark, "interim")
    try:
        yield lambda df: _materialize_parquet_to(df, f"{folder}/{uuid.uuid4().hex}")
    finally:
        files.remove_temp_folder(spark, folder)


def _materialize_parquet_to(df: DataFrame, folder: str) -> DataFrame:
    spark = df.sparkSession
    previous_setting = spark.conf.get(_SHUFFLE_CLEANUP_KEY)
    spark.conf.set(_SHUFFLE_CLEANUP_KEY, "true")
    try:
        df.write.options(**files.BLOCK_SIZE_OPTIONS).parquet(folder, compression="zstd")
    finally:
        spark.conf.set(_SHUFFLE_CLEANUP_KEY, previous_setting)
    return spark.read.schema(df.schema).parquet(folder)
