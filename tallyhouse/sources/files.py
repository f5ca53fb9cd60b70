"""Helpers for directories and small text files on any Hadoop file system (local, HDFS or an object store)."""

from __future__ import annotations

import re
import uuid

from pyspark.sql import SparkSession

# A task reads whole row groups or stripes, so they must be no larger than an input split.
BLOCK_SIZE_OPTIONS = {"parquet.block.size": 16 * 2**20, "orc.stripe.size": 16 * 2**20}


def get_writer_options(spark: SparkSession, file_format: str) -> dict:
    """Return writer options for small, splittable files, using the session's compression codec if set.

    Parquet falls back to plain encoding once its dictionary is full, and the default fits only ~30,000 descriptions.
    """
    codec = spark.conf.get(f"spark.sql.{file_format}.compression.codec", "zstd")
    return {
        **BLOCK_SIZE_OPTIONS,
        "compression": codec,
        "parquet.dictionary.page.size": 8 * 2**20,
    }


def _get_hadoop_class(spark: SparkSession, name: str):
    return getattr(spark._jvm, f"org.apache.hadoop.fs.{name}")


def _get_filesystem_and_path(spark: SparkSession, path: str):
    hadoop_path = _get_hadoop_class(spark, "Path")(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def exists(spark: SparkSession, path: str) -> bool:
    fs, hadoop_path = _get_filesystem_and_path(spark, path)
    return fs.exists(hadoop_path)


def make_folder(spark: SparkSession, path: str) -> None:
    fs, hadoop_path = _get_filesystem_and_path(spark, path)
    fs.mkdirs(hadoop_path)


def remove_temp_folder(spark: SparkSession, path: str) -> None:
    """Recursively delete a uniquely named temporary directory that the caller has just created."""
    fs, hadoop_path = _get_filesystem_and_path(spark, path)
    fs.delete(hadoop_path, True)


def move(spark: SparkSession, source: str, target: str) -> None:
    """Move a directory to ``target``, which must not already exist."""
    fs, target_path = _get_filesystem_and_path(spark, target)
    fs.mkdirs(target_path.getParent())
    if fs.exists(target_path) or not fs.rename(
        _get_hadoop_class(spark, "Path")(source), target_path
    ):
        raise OSError(f"cannot move {source} to {target}")


def glob_paths(spark: SparkSession, base_dir: str, pattern: str) -> list[str]:
    """Return the paths matching a glob ``pattern``, relative to ``base_dir`` and most recently modified first."""
    fs, glob_path = _get_filesystem_and_path(
        spark, re.sub(r"[*?\[\]{}\\]", r"\\\g<0>", base_dir) + f"/{pattern}"
    )
    statuses = sorted(
        fs.globStatus(glob_path) or [], key=lambda status: -status.getModificationTime()
    )
    return [
        "/".join(status.getPath().toString().split("/")[-1 - pattern.count("/") :])
        for status in statuses
    ]


def qualify_path(spark: SparkSession, path: str) -> str:
    """Return ``path`` as a fully qualified URI, including its scheme."""
    fs, hadoop_path = _get_filesystem_and_path(spark, path)
    return fs.makeQualified(hadoop_path).toString()


def read_text(spark: SparkSession, path: str) -> str | None:
    """Return the contents of a file, or ``None`` if it does not exist."""
    fs, hadoop_path = _get_filesystem_and_path(spark, path)
    if not fs.exists(hadoop_path):
        return None
    stream = fs.open(hadoop_path)
    try:
        return bytes(stream.readAllBytes()).decode()
    finally:
        stream.close()


def write_text(spark: SparkSession, path: str, text: str) -> None:
    """Write ``text`` to a temporary file and rename it to ``path``, so readers never see a partial write."""
    fs, hadoop_path = _get_filesystem_and_path(spark, path)
    temp_path = hadoop_path.suffix(f".{uuid.uuid4().hex}.draft")
    stream = fs.create(temp_path)
    try:
        stream.write(text.encode())
    finally:
        stream.close()
    rename_enum = _get_hadoop_class(spark, "Options$Rename")
    options = spark.sparkContext._gateway.new_array(rename_enum, 1)
    options[0] = rename_enum.OVERWRITE
    file_context = _get_hadoop_class(spark, "FileContext").getFileContext(
        fs.getUri(), fs.getConf()
    )
    file_context.rename(temp_path, hadoop_path, options)
