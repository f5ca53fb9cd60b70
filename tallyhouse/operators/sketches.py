"""Approximate aggregations using mergeable, bounded-size sketches, for when exact results are too expensive."""

from __future__ import annotations

from collections.abc import Sequence
from math import ceil

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, expr, percentile_approx, struct

from tallyhouse.functions.dates import month_start
from tallyhouse.operators.rfm import MEASURES, scores_from_quintiles, valid_customers
from tallyhouse.operators.silver import filter_product_lines

# Limits the rank error of quantiles to 1/10,000 of the row count.
QUANTILE_ACCURACY = 10_000

_DISTINCT_COUNT_COLUMNS = {
    "customers": "customer_id",
    "orders": "invoice_no",
    "products": "stock_code",
}

# Multiplying each measure by its sign puts the best customers first in ascending order.
_MEASURE_SIGNS = {"recency": 1, "frequency": -1, "monetary": -1}


def build_distinct_sketches(silver: DataFrame, size_log2: int = 14) -> DataFrame:
    """Build HyperLogLog sketches of customers, orders and products per country and month.

    At the default size a sketch takes at most 16 KB and has a standard error of 0.8%.
    """
    # Hash the values first: sketches ignore empty strings, which must count as a distinct value here.
    sketches = (
        expr(
            f"hll_sketch_agg(nvl2({column}, xxhash64({column}), NULL), {size_log2}) AS {name}"
        )
        for name, column in _DISTINCT_COUNT_COLUMNS.items()
    )
    grouped = silver.groupBy("country", month_start().alias("month_start"))
    return grouped.agg(expr("count(*) AS line_count"), *sketches)


def rollup_distinct_counts(sketches: DataFrame) -> DataFrame:
    """Merge sketches to estimate distinct counts per country and month, per country, per month and overall."""
    cube = sketches.cube("country", "month_start").agg(
        expr(
            "elt(CAST(grouping_id() AS int) + 1, 'country_month', 'country', 'month', 'total') AS grain"
        ),
        expr("sum(line_count) AS line_count"),
        *(
            expr(f"hll_sketch_estimate(hll_union_agg({name})) AS approx_{name}")
            for name in _DISTINCT_COUNT_COLUMNS
        ),
    )
    return cube.select(
        "grain",
        "country",
        "month_start",
        "line_count",
        *(f"approx_{name}" for name in _DISTINCT_COUNT_COLUMNS),
    )


def compute_score_boundaries(metrics: DataFrame) -> DataFrame:
    """Return one row of approximate boundaries per measure: the worst value in each of the top four quintiles."""
    return valid_customers(metrics).selectExpr(
        *(
            f"transform(percentile_approx(CAST({sign} * {name} AS double), array(0.2, 0.4, 0.6, 0.8), "
            f"{QUANTILE_ACCURACY}), boundary -> {sign} * boundary) AS {name}"
            for name, sign in _MEASURE_SIGNS.items()
        )
    )


def scores_from_boundaries(metrics: DataFrame, boundaries: DataFrame) -> DataFrame:
    """Score valid customers against quintile boundaries without a shuffle. Equal values get equal scores.

    The boundaries may come from an earlier run, so new customers can be scored independently.
    """
    quintile_cols = {
        f"{name}_group": expr(
            f"1 + size(filter(_limits.{name}, boundary -> {_MEASURE_SIGNS[name]} * (CAST({name} AS double) - boundary) > 0))"
        )
        for name in MEASURES
    }
    boundary_struct = boundaries.select(struct(*MEASURES)).scalar()
    with_quintiles = (
        valid_customers(metrics)
        .withColumn("_limits", boundary_struct)
        .withColumns(quintile_cols)
    )
    return scores_from_quintiles(with_quintiles.drop("_limits"))


def basket_quantiles(
    silver: DataFrame, percents: Sequence[int] = (50, 90, 99)
) -> DataFrame:
    """Estimate invoice value quantiles per country and month. Results are actual values, not interpolated."""
    group_cols = ("country", "year", "month")
    quantiles = percentile_approx(
        "value", [percent / 100 for percent in percents], QUANTILE_ACCURACY
    )
    return (
        silver.where("invoice_no IS NOT NULL")
        .groupBy(*group_cols, "invoice_no")
        .agg(expr("CAST(sum(total_price) AS double) AS value"))
        .groupBy(*group_cols)
        .agg(expr("count(*) AS invoice_count"), quantiles.alias("quantiles"))
        .selectExpr(
            *group_cols,
            "invoice_count",
            *(f"quantiles[{i}] AS p{percent}" for i, percent in enumerate(percents)),
        )
    )


def frequent_products(silver: DataFrame, min_share: float = 0.0025) -> DataFrame:
    """Find products on roughly ``min_share`` or more of each month's lines, using frequent-item sketches.

    A sketch that tracks ``n`` items has a maximum error of ``2.7 / n`` of the line count. It is sized
    to keep the error below a fifth of ``min_share``.
    """
    # Upper bound on the number of products that can reach ``min_share``, with headroom for overestimates.
    top_k = ceil(1.25 / min_share)
    max_tracked = ceil(14 / min_share)
    return (
        filter_product_lines(silver)
        .groupBy("year", "month")
        .agg(
            expr(f"approx_top_k(stock_code, {top_k}, {max_tracked}) AS top"),
            expr("count(*) AS month_lines"),
        )
        .selectExpr(
            "year", "month", "inline(top) AS (stock_code, approx_lines)", "month_lines"
        )
        .where(col("approx_lines") >= min_share * col("month_lines"))
    )
