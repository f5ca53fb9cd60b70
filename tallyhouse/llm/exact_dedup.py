"""Exact deduplication against a persistent digest index.

The index is a Parquet table, bucketed and sorted by SHA-256. Each incoming batch is aggregated to one
row per digest and anti-joined against the index with a sort-merge join, which shuffles the batch but
never the index. The new digests are then appended.
"""

from __future__ import annotations

import hashlib
import json

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr, sha2, unhex

from tallyhouse.llm.documents import document_key, filter_kept_documents
from tallyhouse.llm.text import text_or_empty
from tallyhouse.sources import files
from tallyhouse.sources.scratch import materialize_parquet


class DigestIndex:
    """Maps the digest of every text seen so far to its canonical document. Does not support concurrent writers.

    Args:
        path: Index directory. Created if missing, and can be reopened by any later session.
        buckets: Number of buckets, fixed at index creation. Defaults to the session's shuffle partition
            count. Each bucket should grow to at most about ten million texts.
    """

    def __init__(self, spark: SparkSession, path: str, buckets: int | None = None):
        self.spark = spark
        self.path = files.qualify_path(spark, path)
        self.buckets = self._settle_buckets(buckets)
        self.table = (
            f"digest_index_{hashlib.sha256(self.path.encode()).hexdigest()[:16]}"
        )
        location = f"{self.path}/digests".replace("'", r"\'")
        files.make_folder(spark, f"{self.path}/digests")
        spark.sql(
            f"""CREATE TABLE IF NOT EXISTS {self.table} (digest binary, keep_id bigint) USING parquet
                CLUSTERED BY (digest) SORTED BY (digest) INTO {self.buckets} BUCKETS LOCATION '{location}'"""
        )

    def entries(self) -> DataFrame:
        """Return the index entries (``digest, keep_id``), partitioned by bucket."""
        self.spark.catalog.refreshTable(self.table)
        return self.spark.table(self.table).hint("merge")

    def unseen(self, entries: DataFrame) -> DataFrame:
        """Return the rows of ``entries`` whose ``digest`` is not in the index."""
        return entries.repartition(self.buckets, "digest").join(
            self.entries(), "digest", "left_anti"
        )

    def add(self, entries: DataFrame) -> None:
        """Append new digests from ``entries``, which must have one row per digest. Idempotent, so safe to retry."""
        self.unseen(entries.select("digest", "keep_id")).write.insertInto(self.table)

    def _settle_buckets(self, requested_buckets: int | None) -> int:
        layout_path = f"{self.path}/layout.json"
        layout_json = files.read_text(self.spark, layout_path)
        if layout_json is None:
            buckets = requested_buckets or int(
                self.spark.conf.get("spark.sql.shuffle.partitions")
            )
            files.write_text(self.spark, layout_path, json.dumps({"buckets": buckets}))
            return buckets
        buckets = json.loads(layout_json)["buckets"]
        if requested_buckets not in (None, buckets):
            raise ValueError(
                f"the index at {self.path} has {buckets} buckets, not {requested_buckets}"
            )
        return buckets


def find_exact_duplicates(docs: DataFrame, index: DigestIndex) -> DataFrame:
    """Add a batch to ``index`` and map each document to the canonical document for its text.

    Texts must match exactly; null is treated as empty. An already indexed text keeps its canonical
    document. For a new text, the largest ``doc_id`` is kept, and a null id only if there is no other.
    Reprocessing the same rows gives the same result. Rows with the same id and text count as one
    document, other columns are ignored, and an empty batch returns no rows.

    Returns:
        A DataFrame with ``document, doc_id, n_rows, keep_id, kept``, the binary ``digest``, and
        ``group_size``, the number of documents in the batch with that text.
    """
    hashed_docs = docs.select(
        document_key(), unhex(sha2(text_or_empty(), 256)).alias("digest")
    )
    doc_digests = materialize_parquet(
        hashed_docs.groupBy("document", "digest").agg(expr("count(*) AS n_rows"))
    )
    groups = doc_digests.groupBy("digest").agg(
        expr("max(document.doc_id) AS keep_id"), expr("count(*) AS group_size")
    )
    # Materialize so Spark cannot push the anti-join below the aggregation, where it would process every duplicate.
    groups = materialize_parquet(groups)
    index.add(groups)
    canonical_ids = (
        groups.drop("keep_id")
        .repartition(index.buckets, "digest")
        .join(index.entries(), "digest")
    )
    # Once materialized, both sides use plain shuffles, so Spark can split partitions skewed by a heavily duplicated text.
    decisions = doc_digests.join(
        materialize_parquet(canonical_ids), "digest"
    ).withColumn("kept", expr("document.doc_id <=> keep_id"))
    return decisions.select(
        "document",
        "document.doc_id",
        "n_rows",
        "keep_id",
        "kept",
        "digest",
        "group_size",
    )


def drop_exact_duplicates(docs: DataFrame, index: DigestIndex) -> DataFrame:
    """Return one row of ``docs``, with all its columns, per document kept by ``find_exact_duplicates``."""
    return filter_kept_documents(docs, find_exact_duplicates(docs, index))
