"""Helpers for building document keys and joining per-document decisions back to the source rows."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, struct, xxhash64

from tallyhouse.llm.text import text_or_empty
from tallyhouse.operators.joins import broadcast_if_small
from tallyhouse.operators.ordering import top_per_group


def document_key() -> Column:
    """Build the composite key ``document`` from the id and a hash of the text.

    The hash distinguishes texts with null or reused ids. Keys are never null and sort by id, nulls first.
    """
    return struct("doc_id", xxhash64(text_or_empty()).alias("text_hash")).alias(
        "document"
    )


def key_by_document(docs: DataFrame) -> DataFrame:
    """Return ``document, row``, nesting the input columns in ``row`` to avoid collisions with operator columns."""
    return docs.select(document_key(), struct("*").alias("row"))


def filter_kept_documents(docs: DataFrame, decisions: DataFrame) -> DataFrame:
    """Return one row of ``docs`` per document marked as kept in ``decisions`` (``document, kept, n_rows``).

    The joins use only the keys of dropped documents and those with duplicate rows, and only duplicate
    rows are regrouped.
    """
    keyed_rows = key_by_document(docs)
    dropped_or_duplicate_keys = broadcast_if_small(
        decisions.where("NOT kept OR n_rows > 1").select("document", "kept")
    )
    kept_rows = keyed_rows.join(dropped_or_duplicate_keys, "document", "left_anti")
    duplicate_keys = dropped_or_duplicate_keys.where("kept")
    if not duplicate_keys.isEmpty():
        duplicate_rows = keyed_rows.join(duplicate_keys, "document", "left_semi")
        kept_rows = kept_rows.union(
            top_per_group(
                duplicate_rows, ["document"], [xxhash64(col("row").cast("string"))], 1
            )
        )
    return kept_rows.select("row.*")


def sample_labelled_documents(
    docs: DataFrame, labels: DataFrame, max_labels: int
) -> DataFrame:
    """Sample up to ``max_labels`` of ``labels`` (``doc_id``, boolean ``label``) and return ``text, text_hash, label``.

    Ids are sampled by hash, skipping null ids and labels. If an id maps to several texts, only the one
    with the smallest hash is used, so the limit holds even when ids are reused. Ids and texts are both
    deduplicated so that duplicates cannot bias the sample; conflicting labels resolve to true.
    """
    label_agg = F.max("label").alias("label")
    valid_labels = (
        labels.select("doc_id", "label").dropna().groupBy("doc_id").agg(label_agg)
    )
    sampled_labels = valid_labels.orderBy(xxhash64("doc_id"), "doc_id").limit(
        max_labels
    )
    labelled_docs = docs.select("doc_id", text_or_empty().alias("text")).join(
        broadcast(sampled_labels), "doc_id"
    )
    deduplicated_docs = top_per_group(labelled_docs, ["doc_id"], [xxhash64("text")], 1)
    return (
        deduplicated_docs.groupBy("text")
        .agg(label_agg)
        .withColumn("text_hash", xxhash64("text"))
    )
