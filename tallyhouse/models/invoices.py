"""Detect invoices that are anomalous for their customer and rank them for review.

Each feature is compared with the leave-one-out mean and standard deviation of the customer's invoices,
so an outlier cannot mask itself. Both statistics are shrunk towards the global values, which gives new
customers a reasonable baseline until they have enough history.
"""

from __future__ import annotations

from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, desc, expr

from tallyhouse.functions.money import total
from tallyhouse.operators.joins import join_null_safe, broadcast_if_small
from tallyhouse.operators.ordering import with_positions
from tallyhouse.sources.scratch import materialize

_INVOICE_KEY = ("invoice_no", "customer_id")
_FEATURE_GROUPS = ("size", "timing", "mix")


class _Feature(NamedTuple):
    """An invoice feature. ``min_spread`` floors the standard deviation so low variance does not inflate z-scores."""

    name: str
    aspect: str
    min_spread: float
    value: str


_FEATURES = (
    _Feature("value", "size", 0.25, "log1p(invoice_value)"),
    _Feature("lines", "size", 0.25, "ln(line_count)"),
    _Feature("units_per_line", "size", 0.25, "ln(total_quantity / line_count)"),
    _Feature(
        "time_of_day", "timing", 0.75, "hour(invoice_date) + minute(invoice_date) / 60"
    ),
    _Feature("weekend", "timing", 0.3, "double(dayofweek(invoice_date) IN (1, 7))"),
    # Add 2 to the denominator so that a single new product does not look like a change in product mix.
    _Feature("unfamiliar_products", "mix", 0.08, "unfamiliar_lines / (line_count + 2)"),
    _Feature(
        "price_level", "mix", 0.2, "log1p(double(invoice_value) / total_quantity)"
    ),
)


def unusual_invoices(
    silver: DataFrame, prior_invoices: int = 5, threshold: float = 6.0
) -> DataFrame:
    """Score every invoice by its distance from the customer's baseline, in standard deviations.

    Args:
        silver: Invoice lines. Scanned twice, so pass a stored or materialized table.
        prior_invoices: Weight of the global prior, as an equivalent number of invoices.
        threshold: Minimum ``anomaly_score`` at which ``is_unusual`` is set.

    Returns:
        Invoice totals, scores for size, timing and mix, the overall ``anomaly_score``, the feature with
        the largest absolute z-score as ``main_reason``, ``is_unusual``, and a 1-based ``review_rank``.
    """
    invoices = materialize(
        _aggregate_invoices(silver).withColumns(
            {feature.name: expr(feature.value) for feature in _FEATURES}
        )
    )

    stat_exprs = [
        expr(f"struct(avg({name}) AS mean, var_pop({name}) AS variance) AS {name}_norm")
        for name, *_ in _FEATURES
    ]
    global_stats = invoices.agg(*stat_exprs).first()
    customer_stats = broadcast_if_small(
        invoices.groupBy("customer_id").agg(expr("count(*) AS n"), *stat_exprs)
    )
    z_scores = {
        f"{feature.name}_z": expr(
            _z_score_sql(
                feature, stats.mean or 0.0, stats.variance or 0.0, prior_invoices
            )
        )
        for feature, stats in zip(_FEATURES, global_stats)
    }
    reasons_sql = ", ".join(
        f"struct(abs({name}_z) AS size, '{name}' AS trait)" for name, *_ in _FEATURES
    )
    scored = (
        join_null_safe(invoices, customer_stats, ["customer_id"])
        .withColumns(z_scores)
        .selectExpr(
            *_INVOICE_KEY,
            "invoice_date",
            "line_count",
            "total_quantity",
            "invoice_value",
            *(f"{_distance_sql(group)} AS {group}_score" for group in _FEATURE_GROUPS),
            f"{_distance_sql(*_FEATURE_GROUPS)} AS anomaly_score",
            f"greatest({reasons_sql}).trait AS main_reason",
        )
        .withColumn("is_unusual", col("anomaly_score") >= threshold)
    )
    ranked = with_positions(scored, [desc("anomaly_score"), *_INVOICE_KEY])
    return ranked.selectExpr(*scored.columns, "position AS review_rank")


def _aggregate_invoices(silver: DataFrame) -> DataFrame:
    """Compute invoice totals and count the lines whose product appears only once in the customer's history."""
    lines = silver.where("invoice_no IS NOT NULL")
    # Taking the min of a hash allows a hash aggregation; the min of a string would force a sort aggregation.
    unfamiliar_counts = (
        lines.groupBy("customer_id", "stock_code")
        .agg(
            expr("count(*) AS invoices"),
            expr("min(xxhash64(invoice_no)) AS invoice_hash"),
        )
        .where("invoices = 1")
        .groupBy("customer_id", "invoice_hash")
        .agg(expr("count(*) AS unfamiliar_lines"))
    )
    totals = lines.groupBy(*_INVOICE_KEY).agg(
        expr("min(invoice_date) AS invoice_date"),
        expr("count(*) AS line_count"),
        expr("sum(quantity) AS total_quantity"),
        total("total_price").alias("invoice_value"),
        expr("xxhash64(invoice_no) AS invoice_hash"),
    )
    joined = totals.join(
        unfamiliar_counts.hint("merge"), ["customer_id", "invoice_hash"], "left"
    )
    return joined.fillna({"unfamiliar_lines": 0})


def _z_score_sql(
    feature: _Feature, global_mean: float, global_variance: float, prior_weight: int
) -> str:
    """Build SQL for a feature's z-score against the other ``n - 1`` invoices, smoothed with the global prior."""
    customer_mean = f"{feature.name}_norm.mean"
    customer_variance = f"{feature.name}_norm.variance"
    mean_sql = f"(n * {customer_mean} - {feature.name} + {prior_weight} * {global_mean}D) / (n - 1 + {prior_weight})"
    sum_squares_sql = f"n * {customer_variance} - pow({feature.name} - {customer_mean}, 2) * n / greatest(n - 1, 1)"
    variance_sql = f"({sum_squares_sql} + {prior_weight} * {global_variance}D) / (greatest(n - 2, 0) + {prior_weight})"
    return f"({feature.name} - {mean_sql}) / sqrt(greatest({variance_sql}, {feature.min_spread**2}D))"


def _distance_sql(*feature_groups: str) -> str:
    squared_terms = (
        f"{feature.name}_z * {feature.name}_z"
        for feature in _FEATURES
        if feature.aspect in feature_groups
    )
    return f"round(sqrt({' + '.join(squared_terms)}), 6)"
