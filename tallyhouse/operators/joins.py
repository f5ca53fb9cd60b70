"""Joins on business keys, and join strategy selection."""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce
from typing import Literal

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import broadcast, col, expr, xxhash64

from tallyhouse.sources.scratch import materialize

MAX_BROADCAST_BYTES = 64 * 2**20

# Maximum Bloom filter size in 64-bit words. With ten million keys, the false positive rate is about 5%.
SCREEN_WORDS = 2**20


def join_null_safe(
    left: DataFrame, right: DataFrame, keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Perform a null-safe inner, left, semi or anti join, keeping the join keys from ``left``.

    Also suitable for skewed keys. Adaptive execution splits a skewed partition only if no downstream
    operator relies on the join's output partitioning, and none can rely on that of a null-safe join.
    """
    renamed = right.withColumnsRenamed({key: f"_right_{key}" for key in keys})
    condition = expr(" AND ".join(f"{key} <=> _right_{key}" for key in keys))
    return left.join(renamed, condition, how).drop(*(f"_right_{key}" for key in keys))


def choose_join_strategy(df: DataFrame) -> Literal["broadcast", "merge"]:
    """Measure the size of ``df`` and return a join hint for it or any subset of it.

    Spark estimates sizes from compressed files and can pick the wrong side, and adaptive execution
    only corrects this after shuffling both sides. Above the broadcast limit, use a sort-merge join,
    which can spill to disk and lets adaptive execution split skewed partitions.
    """
    row_bytes = " + ".join(
        f"16 + coalesce(octet_length(CAST(`{name}` AS string)), 0)"
        for name in df.columns
    )
    total_bytes = df.selectExpr(f"coalesce(sum({row_bytes}), 0)").collect()[0][0]
    return "broadcast" if total_bytes <= MAX_BROADCAST_BYTES else "merge"


def broadcast_if_small(df: DataFrame) -> DataFrame:
    """Materialize the smaller side of a join, hinting broadcast if it fits the limit and sort-merge otherwise."""
    df = materialize(df)
    return df.hint(choose_join_strategy(df))


def key_digest(keys: Sequence[str]) -> Column:
    # Cast to string so that equal numbers have the same hash regardless of type width.
    return xxhash64(*(col(key).cast("string") for key in keys))


def split_by_bloom_filter(
    rows: DataFrame, digest: Column, lookup: DataFrame
) -> tuple[DataFrame, DataFrame]:
    """Split ``rows`` by their 64-bit ``digest`` into definite non-matches and possible matches, without a shuffle.

    The Bloom filter is built from the single digest column of ``lookup`` and is always small enough to broadcast.
    More digests only raise the false positive rate. Possible matches still need an exact check.
    """
    mask_sql = " | ".join(
        f"shiftleft(1L, int(shiftright(_digest, {shift}) & 63))"
        for shift in (40, 46, 52, 58)
    )
    positions = {
        "_word": expr(f"pmod(_digest, {SCREEN_WORDS})"),
        "_bits": expr(mask_sql),
    }
    bitset = materialize(
        lookup.toDF("_digest")
        .withColumns(positions)
        .groupBy("_word")
        .agg(expr("bit_or(_bits) AS _set"))
    )
    probed = (
        rows.withColumn("_digest", digest)
        .withColumns(positions)
        .join(broadcast(bitset), "_word", "left")
    )
    might_match = expr("coalesce(_set, 0) & _bits = _bits")
    columns = [f"`{name}`" for name in rows.columns]
    return probed.where(~might_match).select(*columns), probed.where(
        might_match
    ).select(*columns)


def join_with_bloom_filter(
    rows: DataFrame,
    lookup: DataFrame,
    keys: Sequence[str],
    how: str,
    filter_keys: Sequence[str] = (),
) -> DataFrame:
    """Run ``join_null_safe`` against a ``lookup`` that few ``rows`` match, without shuffling definite non-matches.

    Both inputs are read more than once, so they should be materialized. ``filter_keys`` is an optional
    lower-cardinality subset of ``keys`` for the Bloom filter, which should still exclude most rows.
    """
    if choose_join_strategy(lookup) == "broadcast":
        return join_null_safe(rows, broadcast(lookup), keys, how)
    digest = key_digest(filter_keys or keys)
    unmatched, candidates = split_by_bloom_filter(rows, digest, lookup.select(digest))
    joined = join_null_safe(candidates, lookup.hint("merge"), keys, how)
    return union_by_name(unmatched, joined) if how in ("left", "anti") else joined


def union_by_name(*dfs: DataFrame) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with null."""
    return reduce(lambda acc, df: acc.unionByName(df, allowMissingColumns=True), dfs)
