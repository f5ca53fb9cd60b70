"""Predefined queries over a directory of ``documents``, ``labels`` and ``pages`` Parquet tables."""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, expr, length, lit

from tallyhouse.llm import (
    exact_dedup,
    language_model,
    main_text,
    mixing,
    packing,
    quality,
    simhash,
    toxicity,
)
from tallyhouse.llm.batches import configure_arrow_batch_size
from tallyhouse.llm.suffix_dedup import remove_repeated_passages
from tallyhouse.sources.scratch import scratch_folder

TOXICITY_THRESHOLD = 0.7

# DuckDB equivalent of ``exact_duplicates``.
EXACT_DUPLICATES_SQL = """
    SELECT doc_id, max(doc_id) OVER copies AS keep_id, count(*) OVER copies AS group_size,
           doc_id = max(doc_id) OVER copies AS kept, sha256(coalesce(text, '')) AS text_sha256
    FROM documents
    WINDOW copies AS (PARTITION BY coalesce(text, ''))
"""


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a Parquet table from ``data_dir`` and configure the session's Arrow batch size for long texts."""
    configure_arrow_batch_size(spark)
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def tokenizer_file(tokenizer_dir: str | None = None) -> str:
    """Return the path of the byte-level BPE tokenizer in ``tokenizer_dir`` (default: ``$TOKENIZER_DIR``)."""
    return os.path.join(
        tokenizer_dir or os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"
    )


def exact_duplicates(
    spark: SparkSession, data_dir: str, index_dir: str | None = None
) -> DataFrame:
    """Map each document to its retained exact duplicate, populating the digest index at ``index_dir`` or a new one."""
    index = exact_dedup.DigestIndex(
        spark, index_dir or scratch_folder(spark, "digests")
    )
    duplicates = exact_dedup.find_exact_duplicates(
        read_table(spark, data_dir, "documents"), index
    )
    return duplicates.selectExpr(
        "doc_id", "keep_id", "group_size", "kept", "lower(hex(digest)) AS text_sha256"
    )


def near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's SimHash fingerprint and near-duplicate group."""
    groups = simhash.find_near_duplicate_groups(
        read_table(spark, data_dir, "documents")
    )
    return groups.selectExpr(
        "doc_id",
        "lower(lpad(hex(fingerprint), 16, '0')) AS fingerprint",
        "component_id",
        "kept",
    )


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return per-document statistics on the removal of repeated passages of at least 100 bytes."""
    return remove_repeated_passages(
        read_table(spark, data_dir, "documents")
    ).selectExpr(
        "doc_id",
        "n_bytes",
        "n_bytes - length(kept) AS n_removed",
        "bigint(size(spans)) AS n_spans",
        "sha2(kept, 256) AS kept_sha256",
    )


def packed_pieces(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pack all documents into sequences of 1,024 tokens and return the position of each piece."""
    return piece_checksums(
        packing.pack_documents(
            read_table(spark, data_dir, "documents"), tokenizer_file()
        )
    )


def piece_checksums(pieces: DataFrame, *extra_cols: str) -> DataFrame:
    """Return the position of each packed piece and a CRC32 checksum of its token ids."""
    return pieces.selectExpr(
        "doc_id",
        "start",
        "length",
        "crc32(ids) AS ids_crc32",
        "doc_tokens",
        "sequence_id",
        "offset",
        *extra_cols,
    )


def temperature_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sample 1.5 times the corpus token count with temperature-scaled source weights, one row per sample."""
    target = mixing.MixTarget(budget=1.5, entropy=0.97, max_epochs=4)
    return mixing.plan_mix(read_table(spark, data_dir, "documents"), target).drop(
        "document"
    )


def quality_decisions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each document's quality metrics, then apply the fixed checks and rules learned from the labels."""
    docs = read_table(spark, data_dir, "documents")
    rules = quality.learn_quality_rules(docs, read_table(spark, data_dir, "labels"))
    metric_cols = (
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
    )
    return quality.evaluate_quality(docs, rules).select(
        "doc_id", *metric_cols, "base_failed", "kept", "rejected_by"
    )


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score every document for toxicity, holding out a third of the labels for evaluation."""
    docs = read_table(spark, data_dir, "documents")
    model = toxicity.learn_toxicity(
        docs, read_table(spark, data_dir, "labels").where(~_is_held_out(3))
    )
    predicted = (col("score") >= TOXICITY_THRESHOLD).cast("int").alias("predicted")
    scores = toxicity.score_toxicity(docs, model)
    return scores.select(
        "doc_id", _is_held_out(3), "score", predicted, "n_clauses", "worst_clause"
    )


def language_model_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score every document with a trigram model trained on 80% of the documents."""
    docs = read_table(spark, data_dir, "documents")
    model = language_model.train_language_model(docs.where(~_is_held_out(5)))
    train_tokens = lit(model.smoothing.train_tokens).cast("long").alias("train_tokens")
    return language_model.score_documents(docs, model).select(
        "doc_id",
        _is_held_out(5),
        "n_tokens",
        "n_known",
        train_tokens,
        "base_score",
        "score",
        "perplexity",
    )


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the main text from every web page."""
    texts = main_text.extract_main_text(read_table(spark, data_dir, "pages"))
    return texts.withColumn("n_chars", length("text").cast("long"))


def _is_held_out(n_folds: int) -> Column:
    """Flag documents in the one fold of ``n_folds`` that is excluded from training. Null ids are never held out."""
    return expr(f"crc32(string(doc_id)) % {n_folds} <=> 1").alias("held_out")
