"""Distributed prefix doubling (Manber and Myers, 1993) over a subset of suffixes.

Positions are first ranked by their next few bytes. Each iteration pairs the rank at position ``i``
with the rank at ``i + width``, then sorts and re-ranks the pairs, doubling the prefix width that a
rank represents. A position with a unique rank can never tie again and is discarded (Dementiev et al.,
2008). Iteration stops when all ranks are unique or the width reaches the threshold.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, monotonically_increasing_id, when

from tallyhouse.sources.scratch import interim_tables, materialize_parquet


def find_tied_suffixes(
    suffixes: DataFrame, threshold: int, max_seed_bytes: int = 16
) -> DataFrame:
    """Rank suffixes by their first ``threshold`` bytes, and return ``suffix, rank`` for those that tie.

    Ranks follow suffix array order but are not consecutive.

    Args:
        suffixes: Rows with a unique numeric ``suffix`` id and a binary ``prefix`` of exactly ``threshold`` bytes.
        max_seed_bytes: Maximum number of bytes used for the initial ranking.
    """
    steps = ((threshold - 1) // max_seed_bytes).bit_length()
    width = -(-threshold // 2**steps)
    # Only offsets that are multiples of the width contribute to a suffix's final rank.
    seeds = suffixes.selectExpr(
        "*", f"explode(sequence(0, {width * (2**steps - 1)}, {width})) AS offset"
    )
    keyed_positions = seeds.selectExpr(
        "suffix", "offset", f"substring(prefix, offset + 1, {width}) AS seed"
    )
    with interim_tables(suffixes.sparkSession) as checkpoint:
        ranks = _rank_ties(keyed_positions, ["seed"], checkpoint)
        while width < threshold and not keyed_positions.isEmpty():
            keyed_positions = checkpoint(_rank_pairs(ranks, width))
            ranks = _rank_ties(keyed_positions, ["own_rank", "next_rank"], checkpoint)
            width *= 2
        return materialize_parquet(ranks.select("suffix", "rank"))


def _rank_pairs(ranks: DataFrame, width: int) -> DataFrame:
    """Pair each rank with the rank ``width`` bytes later. Pairs with a discarded rank are unique and are dropped."""
    is_first_half = col("offset") % (2 * width) == 0
    conditions = {"own_rank": is_first_half, "next_rank": ~is_first_half}
    # The two halves of a pair are in different partitions, so map-side aggregation would not help.
    pairs = ranks.repartition("suffix").groupBy(
        "suffix", expr(f"offset - offset % {2 * width} AS offset")
    )
    return pairs.agg(
        *(
            F.max(when(condition, col("rank"))).alias(name)
            for name, condition in conditions.items()
        )
    ).dropna()


def _rank_ties(
    keyed_positions: DataFrame,
    key_cols: list[str],
    checkpoint: Callable[[DataFrame], DataFrame],
) -> DataFrame:
    """Return ``suffix, offset, rank`` for positions with a duplicate key. Only distinct keys are sorted."""
    duplicate_keys = (
        keyed_positions.groupBy(*key_cols).count().where("count > 1").orderBy(*key_cols)
    )
    # Materialize the ranks so that a retried task cannot assign different ids to its keys.
    ranks = checkpoint(
        duplicate_keys.select(*key_cols, monotonically_increasing_id().alias("rank"))
    )
    return keyed_positions.join(ranks.hint("merge"), key_cols).select(
        "suffix", "offset", "rank"
    )
