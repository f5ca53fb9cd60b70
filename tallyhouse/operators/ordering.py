"""Exact running totals, ntiles and ranks that scale to large tables and skewed groups.

A window function processes each window partition in a single task, which does not scale to a global
ordering or a heavily skewed group. These operators range-partition the data into slices of similar
size, count rows within each slice, and add cross-slice offsets from a small broadcast table.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_last,
    broadcast,
    coalesce,
    col,
    monotonically_increasing_id,
    row_number,
    spark_partition_id,
    when,
)

from tallyhouse.operators.joins import join_null_safe, broadcast_if_small
from tallyhouse.sources.scratch import materialize


def with_positions(
    df: DataFrame, order_by: Sequence[Column | str], group_cols: Sequence[str] = ()
) -> DataFrame:
    """Add each row's 1-based ``position`` within its group and the ``group_size``, in one shuffle.

    ``order_by`` should be unique within a group. ``group_cols`` must have bounded cardinality, such
    as calendar periods; ``with_running_totals`` supports any number of groups.
    """
    sort_keys = [*group_cols, *order_by]
    # IDs are consecutive within a partition. Checkpointing keeps the IDs and the sampled range
    # boundaries stable for both consumers below and across retries.
    id_exprs = {"_slice": spark_partition_id(), "_id": monotonically_increasing_id()}
    partitioned = materialize(
        df.repartitionByRange(*sort_keys)
        .sortWithinPartitions(*sort_keys)
        .withColumns(id_exprs)
    )
    slice_key = ["_slice", *group_cols]
    preceding_slices, all_slices = _slice_windows_sql(group_cols)
    offsets = (
        partitioned.groupBy(*slice_key)
        .agg(F.expr("count(*) AS _rows"), F.expr("min(_id) AS _first_id"))
        .selectExpr(
            *slice_key,
            f"coalesce(sum(_rows) {preceding_slices}, 0) + 1 - _first_id AS _offset",
            f"sum(_rows) {all_slices} AS group_size",
        )
    )
    # Safe to broadcast: at most one row per shuffle partition plus one per group.
    joined = join_null_safe(partitioned, broadcast(offsets), slice_key)
    return joined.select(*df.columns, F.expr("_id + _offset AS position"), "group_size")


def with_running_totals(
    df: DataFrame,
    order_by: Sequence[Column | str],
    group_cols: Sequence[str] = (),
    amounts: Sequence[str] = (),
) -> DataFrame:
    """Add row numbers and running totals per ``group_cols`` group, ordered by ``order_by``.

    Adds ``running_rows`` (the 1-based row number) and ``overall_rows`` (the group size), plus
    ``running_<name>`` and ``overall_<name>`` for each column in ``amounts``. ``order_by`` should be
    unique within a group.
    """
    # Checkpointing keeps the sampled range boundaries stable for both consumers below and across retries.
    partitioned = materialize(
        df.repartitionByRange(*group_cols, *order_by).withColumn(
            "_slice", spark_partition_id()
        )
    )
    aggs = {"rows": F.expr("count(*)"), **{name: F.sum(name) for name in amounts}}
    slice_key = ["_slice", *group_cols]

    preceding_slices, all_slices = _slice_windows_sql(group_cols)
    offsets = (
        partitioned.groupBy(*slice_key)
        .agg(*(agg.alias(f"_{name}") for name, agg in aggs.items()))
        .selectExpr(
            *slice_key,
            f"count(*) {all_slices} AS _slices",
            *(f"sum(_{name}) {preceding_slices} AS _before_{name}" for name in aggs),
            *(f"sum(_{name}) {all_slices} AS _overall_{name}" for name in aggs),
        )
        .where("_slices > 1")
    )

    window = (
        Window.partitionBy(*slice_key)
        .orderBy(*order_by)
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    full_window = window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    total_cols = []
    for name, agg in aggs.items():
        total_cols.append(
            (F.expr(f"coalesce(_before_{name}, 0)") + agg.over(window)).alias(
                f"running_{name}"
            )
        )
        total_cols.append(
            coalesce(f"_overall_{name}", agg.over(full_window)).alias(f"overall_{name}")
        )
    # Safe to broadcast: only a partition's first and last groups can cross a boundary, so at most two rows each.
    return join_null_safe(partitioned, broadcast(offsets), slice_key, "left").select(
        *df.columns, *total_cols
    )


def tile_number(num_tiles: int) -> Column:
    """Compute ``ntile(num_tiles)`` from ``with_positions`` output. Remainder rows go to the first tiles."""
    base_size = f"(group_size div {num_tiles})"
    remainder = f"(group_size % {num_tiles})"
    tile_index = f"""
        CASE WHEN position <= {remainder} * ({base_size} + 1) THEN (position - 1) div ({base_size} + 1)
             ELSE (position - 1 - {remainder}) div {base_size} END"""
    return F.expr(f"CAST({tile_index} + 1 AS int)")


def with_tiles(
    df: DataFrame,
    measures: Mapping[str, str],
    num_tiles: int,
    tiebreakers: Sequence[str],
    group_cols: Sequence[str] = (),
) -> DataFrame:
    """Add an ``ntile(num_tiles)`` column for each entry in ``measures``.

    Each measure is a numeric SQL expression, sorted ascending. ``tiebreakers`` are sorted ascending
    with nulls last and must be unique within a group. All measures share one range shuffle of keys
    and values only, so ``df`` is read twice. As in ``with_positions``, ``group_cols`` must have low
    cardinality.
    """
    key = [*group_cols, *tiebreakers]
    order_by = ["_value", *map(asc_nulls_last, tiebreakers)]
    ranked = with_positions(
        _unpivot_measures(df, key, measures), order_by, [*group_cols, "_measure"]
    )
    tile = tile_number(num_tiles)
    tile_cols = (
        F.max(when(col("_measure") == index, tile)).alias(name)
        for index, name in enumerate(measures)
    )
    return join_null_safe(df, ranked.groupBy(*key).agg(*tile_cols), key)


def with_dense_ranks(df: DataFrame, measures: Mapping[str, str]) -> DataFrame:
    """Add a global ``dense_rank`` column for each entry in ``measures``.

    Each measure is a numeric SQL expression, sorted ascending with nulls last. Only distinct values
    are sorted, so frequent values do not skew the sort.
    """
    df = materialize(df)
    distinct_values = _unpivot_measures(df, [], measures).distinct()
    ranks = with_positions(distinct_values, [asc_nulls_last("_value")], ["_measure"])
    ranks = broadcast_if_small(ranks.select("_measure", "_value", "position"))
    for index, (name, expr) in enumerate(measures.items()):
        measure_ranks = ranks.where(f"_measure = {index}").selectExpr(
            "_value", f"CAST(position AS int) AS {name}"
        )
        df = join_null_safe(
            df.withColumn("_value", F.expr(expr)), measure_ranks, ["_value"]
        ).drop("_value")
    return df


def top_per_group(
    df: DataFrame,
    group_cols: Sequence[str],
    order_by: Sequence[Column | str],
    n: int,
    position_col: str | None = None,
) -> DataFrame:
    """Return the top ``n`` rows per group, with a 1-based row number in ``position_col`` if given.

    No range partitioning is needed: Spark pushes a small limit down to each map task, so even a
    skewed group is reduced before the shuffle.
    """
    ranked = df.withColumn(
        "_position",
        row_number().over(Window.partitionBy(*group_cols).orderBy(*order_by)),
    )
    top_rows = ranked.where(f"_position <= {n}")
    return (
        top_rows.withColumnRenamed("_position", position_col)
        if position_col
        else top_rows.drop("_position")
    )


def _slice_windows_sql(group_cols: Sequence[str]) -> tuple[str, str]:
    """Build OVER clauses for a group's preceding slices and for all its slices, given one row per slice."""
    window_spec = (
        f"PARTITION BY {', '.join(group_cols)} ORDER BY _slice"
        if group_cols
        else "ORDER BY _slice"
    )
    over_prefix = f"OVER ({window_spec} ROWS BETWEEN UNBOUNDED PRECEDING AND"
    return f"{over_prefix} 1 PRECEDING)", f"{over_prefix} UNBOUNDED FOLLOWING)"


def _unpivot_measures(
    df: DataFrame, key: Sequence[str], measures: Mapping[str, str]
) -> DataFrame:
    return df.selectExpr(
        *key, f"posexplode(array({', '.join(measures.values())})) AS (_measure, _value)"
    )
