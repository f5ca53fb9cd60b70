"""Temperature-based sampling of data sources.

A source's weight is its share of all tokens raised to an exponent, then normalised: 1 keeps the
original proportions, and 0 weights all sources equally. The exponent is found by bisection. Each source's
token budget is filled with full epochs over its documents, and the remainder from its shuffled blocks.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, greatest, lit, xxhash64

from tallyhouse.llm.documents import document_key, key_by_document
from tallyhouse.llm.text import text_or_empty, word_count
from tallyhouse.operators.joins import join_null_safe, broadcast_if_small
from tallyhouse.operators.ordering import with_running_totals
from tallyhouse.sources.scratch import materialize_parquet

_BISECTION_STEPS = 50


@dataclass(frozen=True)
class MixTarget:
    """Token budget and constraints for the source mix.

    Attributes:
        budget: Number of tokens to sample, as a multiple of the corpus token count.
        entropy: Target entropy of the weights, as a fraction of the entropy of uniform weights.
            ``None`` flattens the weights as far as ``max_epochs`` allows.
        max_epochs: Maximum epochs per source, or ``None`` for no limit. Takes precedence over ``entropy``.
    """

    budget: float = 1.0
    entropy: float | None = 0.97
    max_epochs: float | None = 4.0

    def __post_init__(self) -> None:
        if self.budget <= 0 or (
            self.max_epochs is not None and self.budget > self.max_epochs
        ):
            raise ValueError("the budget must be positive and at most max_epochs")
        if self.entropy is not None and not 0 <= self.entropy <= 1:
            raise ValueError("entropy must be between 0 and 1")


def solve_exponent(
    sizes: np.ndarray, source_counts: np.ndarray, target: MixTarget
) -> float:
    """Find the exponent in [0, 1] that meets ``target``, given ``source_counts[i]`` sources of ``sizes[i]`` tokens each."""

    def compute_weights(exponent: float) -> np.ndarray:
        return sizes**exponent / (source_counts @ sizes**exponent)

    def is_entropy_too_low(exponent: float) -> bool:
        return -(
            source_counts
            @ (compute_weights(exponent) * np.log(compute_weights(exponent)))
        ) < target.entropy * np.log(source_counts.sum())

    def is_within_max_epochs(exponent: float) -> bool:
        return (compute_weights(exponent) / sizes).max() * target.budget * (
            source_counts @ sizes
        ) <= target.max_epochs

    return max(
        0.0 if target.entropy is None else _bisect_exponent(is_entropy_too_low),
        0.0 if target.max_epochs is None else _bisect_exponent(is_within_max_epochs),
    )


def compute_source_budgets(token_counts: DataFrame, target: MixTarget) -> DataFrame:
    """Compute ``source, source_tokens, exponent, weight, token_budget`` from ``source, tokens`` rows."""
    totals = broadcast_if_small(
        token_counts.groupBy("source").agg(F.sum("tokens").alias("source_tokens"))
    )
    # Safe to collect: n tokens allow fewer than sqrt(2n) distinct sizes, regardless of the number of sources.
    histogram = sorted(totals.groupBy("source_tokens").count().collect()) or [(1, 1)]
    sizes, source_counts = np.array(histogram, float).T
    exponent = solve_exponent(sizes, source_counts, target)
    weight = F.pow("source_tokens", lit(exponent)) / float(
        source_counts @ sizes**exponent
    )
    budget = F.round(weight * target.budget * float(source_counts @ sizes)).cast("long")
    return totals.withColumns(
        {"exponent": lit(exponent), "weight": weight, "token_budget": budget}
    )


def plan_mix(
    docs: DataFrame,
    target: MixTarget = MixTarget(),
    tokens: Column | None = None,
    block_tokens: int = 100_000,
    seed: int = 0,
) -> DataFrame:
    """Sample documents so that each ``source`` meets its token budget to within half a document.

    Within a source, per-document sample counts differ by at most one. A null source is treated as a
    separate source, and ids may be null. Every document counts as at least one token, so null and empty
    texts can be sampled too. Rows with the same id, text and source are sampled together. Other columns
    are ignored, and empty input returns no rows. The sample depends on ``seed`` but not on row order
    or partitioning.

    Args:
        tokens: Expression for a document's token count. Defaults to its word count.
        block_tokens: Target size, in tokens, of the blocks that a source's documents are hashed into.

    Returns:
        One row per sample with ``document, doc_id, source, n_tokens`` (summed over the document's rows),
        the zero-based ``epoch``, the ``block``, and the source's ``exponent, weight, token_budget``.
        Sorting by ``block_order`` interleaves the blocks of all sources and epochs for training.
    """
    size = greatest(word_count(text_or_empty()) if tokens is None else tokens, lit(1))
    row_sizes = docs.select(document_key(), "source", size.cast("long").alias("tokens"))
    token_counts = materialize_parquet(
        row_sizes.groupBy("document", "source").agg(F.sum("tokens").alias("tokens"))
    )
    docs_with_blocks = join_null_safe(
        token_counts, compute_source_budgets(token_counts, target), ["source"]
    ).withColumn(
        "block",
        expr(f"pmod(xxhash64(document, {seed}), ceil(source_tokens / {block_tokens}))"),
    )

    blocks = docs_with_blocks.groupBy("source", "block").agg(
        F.sum("tokens").alias("tokens")
    )
    running_totals = with_running_totals(
        blocks,
        [xxhash64("source", "block", lit(seed)), "block"],
        ["source"],
        ["tokens"],
    )
    block_starts = running_totals.selectExpr(
        "source", "block", "running_tokens - tokens AS block_start"
    )
    block_window = (
        f"PARTITION BY source, block ORDER BY xxhash64({seed}, document), document"
    )
    midpoint = f"block_start + sum(tokens) OVER ({block_window}) - tokens / 2"
    sample_count = f"token_budget div source_tokens + if({midpoint} < token_budget % source_tokens, 1, 0)"
    return (
        join_null_safe(docs_with_blocks, block_starts, ["source", "block"])
        .withColumn("draws", expr(sample_count))
        .where("draws > 0")
        .withColumn("epoch", expr("explode(sequence(0L, draws - 1))"))
        .selectExpr(
            "document",
            "document.doc_id",
            "source",
            "tokens AS n_tokens",
            "epoch",
            "block",
            f"xxhash64(source, block, epoch, {seed}) AS block_order",
            "exponent",
            "weight",
            "token_budget",
        )
    )


def mix_sources(
    docs: DataFrame, target: MixTarget = MixTarget(), seed: int = 0
) -> DataFrame:
    """Resample the rows of ``docs`` according to ``plan_mix``, preserving all columns.

    The join hash-partitions the rows, so every partition reflects the overall mix regardless of input layout.
    """
    samples = (
        plan_mix(docs, target, seed=seed).select("document", "source").hint("merge")
    )
    keyed_docs = key_by_document(docs).withColumn("source", col("row.source"))
    return join_null_safe(keyed_docs, samples, ["document", "source"]).select("row.*")


def _bisect_exponent(predicate: Callable[[float], bool]) -> float:
    """Return the smallest exponent that satisfies the monotonic ``predicate``, or 1 if none does."""
    low, high = 0.0, 1.0
    for _ in range(_BISECTION_STEPS):
        middle = (low + high) / 2
        low, high = (low, middle) if predicate(middle) else (middle, high)
    return high
