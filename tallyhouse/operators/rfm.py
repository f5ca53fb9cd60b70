"""Recency, frequency and monetary (RFM) measures, scores and segments.

Customers are keyed by ``customer_id`` and ``country``, so an account that buys from two countries is
measured and scored twice.
"""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import datediff, lit

from tallyhouse.functions.labels import SEGMENTS, Segments, customer_segment
from tallyhouse.functions.money import rounded_ratio
from tallyhouse.operators.joins import join_null_safe, broadcast_if_small, union_by_name
from tallyhouse.operators.ordering import with_tiles
from tallyhouse.sources.scratch import materialize

CUSTOMER_KEY = ("customer_id", "country")
MEASURES = ("recency", "frequency", "monetary")
SCORES = ("r_score", "f_score", "m_score")
SCORED_COLUMNS = (*CUSTOMER_KEY, *MEASURES, *SCORES, "rfm_score")

# Sorting ascending by each expression ranks the best customers first.
QUINTILE_SORT_EXPRS = {
    "recency_group": "recency",
    "frequency_group": "-frequency",
    "monetary_group": "-monetary",
}

_VALIDATION_RULES = {
    "monetary": "monetary > 0",
    "frequency": "frequency > 0",
    "recency": "recency >= 0",
}

_TOTALS = {
    "frequency": "count(DISTINCT invoice_no)",
    "monetary": "sum(total_price)",
    "total_items": "count(*)",
    "unique_products": "count(DISTINCT stock_code)",
    "first_purchase": "min(invoice_date)",
    "last_purchase": "max(invoice_date)",
}
_SCORING_TOTALS = ("frequency", "monetary", "last_purchase")


def analysis_date(silver: DataFrame) -> Column:
    """Return the latest sale timestamp as a scalar subquery, used in place of the current time."""
    return silver.agg(F.max("invoice_date")).scalar()


def customer_totals(silver: DataFrame) -> DataFrame:
    """Aggregate the measures that depend only on a customer's own lines, excluding zero-value lines."""
    return _aggregate_totals(
        silver.where("total_price > 0"), CUSTOMER_KEY, tuple(_TOTALS)
    )


def update_customer_totals(
    previous_totals: DataFrame, silver: DataFrame, changed_lines: DataFrame
) -> DataFrame:
    """Recompute ``customer_totals`` for accounts in ``changed_lines`` and reuse ``previous_totals`` for the rest."""
    changed_ids = broadcast_if_small(changed_lines.select("customer_id").distinct())
    return union_by_name(
        previous_totals.select(*CUSTOMER_KEY, *_TOTALS).join(
            changed_ids, "customer_id", "anti"
        ),
        customer_totals(join_null_safe(silver, changed_ids, ["customer_id"], "semi")),
    )


def metrics_from_totals(totals: DataFrame, as_of: Column) -> DataFrame:
    """Add recency relative to ``as_of`` and the average line and invoice values to ``customer_totals`` output."""
    return totals.select(
        *CUSTOMER_KEY,
        datediff(as_of, "last_purchase").alias("recency"),
        *_TOTALS,
        rounded_ratio("monetary", "total_items").alias("avg_order_value"),
        rounded_ratio("monetary", "frequency").alias("avg_basket_value"),
    )


def rfm_metrics(silver: DataFrame, as_of: date | None = None) -> DataFrame:
    """Compute all metrics per customer, with recency relative to ``as_of`` (default: the latest sale).

    Note that ``total_items`` counts lines, ``avg_order_value`` is the mean per line, and
    ``avg_basket_value`` is the mean per invoice.
    """
    totals, latest_sale = _aggregate_totals_and_latest_sale(silver, tuple(_TOTALS))
    return metrics_from_totals(totals, latest_sale if as_of is None else lit(as_of))


def rfm_measures(silver: DataFrame) -> DataFrame:
    """Compute only the three scored measures of ``rfm_metrics``, skipping the distinct product count."""
    return _compute_rfm_measures(
        *_aggregate_totals_and_latest_sale(silver, _SCORING_TOTALS)
    )


def valid_customers(metrics: DataFrame) -> DataFrame:
    """Return the customers whose measures pass all validation rules for scoring."""
    return metrics.where(" AND ".join(_VALIDATION_RULES.values()))


def rfm_validation(metrics: DataFrame) -> DataFrame:
    """Return one row with the customer count, failures per validation rule and valid customer count."""
    return metrics.selectExpr(
        "count(*) AS customer_count",
        *(
            f"count_if(NOT ({rule})) AS invalid_{measure}"
            for measure, rule in _VALIDATION_RULES.items()
        ),
        f"count_if({' AND '.join(_VALIDATION_RULES.values())}) AS valid_customers",
    )


def scoring_readiness(silver: DataFrame) -> DataFrame:
    """Compute the ``analysis_date`` and the ``rfm_validation`` counts in one pass over the lines."""
    totals, latest_sale = _aggregate_totals_and_latest_sale(silver, _SCORING_TOTALS)
    return rfm_validation(_compute_rfm_measures(totals, latest_sale)).select(
        latest_sale.alias("analysis_date"), "*"
    )


def rfm_scores(
    metrics: DataFrame, conventional: bool = False, within: Sequence[str] = ()
) -> DataFrame:
    """Score valid customers from 1 to 5 by exact quintiles, separately for each ``within`` group.

    Warning: by default the most recent buyers score 5, but the most frequent and highest-spending
    score 1, even though the segment names imply that 5 is best. This default is retained so that
    published segments stay comparable. With ``conventional``, 5 is best on all three measures.
    Ties are broken by the customer key, so equal values can fall in different quintiles.
    """
    scored = scores_from_quintiles(
        with_tiles(
            valid_customers(metrics), QUINTILE_SORT_EXPRS, 5, CUSTOMER_KEY, within
        )
    )
    return reverse_score_direction(scored) if conventional else scored


def scores_from_quintiles(quintiles: DataFrame) -> DataFrame:
    """Replace the quintile columns named in ``QUINTILE_SORT_EXPRS`` with scores in the default direction."""
    score_exprs = {
        "r_score": "6 - recency_group",
        "f_score": "frequency_group",
        "m_score": "monetary_group",
    }
    return _with_scores(quintiles, score_exprs).drop(*QUINTILE_SORT_EXPRS)


def reverse_score_direction(scored: DataFrame) -> DataFrame:
    """Invert the F and M scores to switch between the default and conventional directions."""
    return _with_scores(scored, {"f_score": "6 - f_score", "m_score": "6 - m_score"})


def with_segment(scored: DataFrame, segments: Segments = SEGMENTS) -> DataFrame:
    return scored.withColumn("customer_segment", customer_segment(segments))


def compare_directions(scored: DataFrame, segments: Segments = SEGMENTS) -> DataFrame:
    """Return conventional scores and segments alongside the segment from the default direction."""
    segment = customer_segment(segments)
    rescored = reverse_score_direction(scored.withColumn("default_segment", segment))
    return rescored.select(
        *SCORED_COLUMNS, segment.alias("customer_segment"), "default_segment"
    )


def score_distribution(scored: DataFrame) -> DataFrame:
    """Count customers by dimension (R, F or M) and score."""
    scores = scored.selectExpr(
        "stack(3, 'R', r_score, 'F', f_score, 'M', m_score) AS (dimension, score)"
    )
    return scores.groupBy("dimension", "score").agg(
        F.expr("count(*) AS customer_count")
    )


def _compute_rfm_measures(totals: DataFrame, as_of: Column) -> DataFrame:
    return totals.withColumn("recency", datediff(as_of, "last_purchase")).select(
        *CUSTOMER_KEY, *MEASURES
    )


def _with_scores(customers: DataFrame, score_exprs: dict[str, str]) -> DataFrame:
    scored = customers.withColumns(
        {name: F.expr(expr) for name, expr in score_exprs.items()}
    )
    return scored.withColumn(
        "rfm_score", F.expr("CAST(r_score * 100 + f_score * 10 + m_score AS string)")
    )


def _aggregate_totals(
    lines: DataFrame, key: Sequence[str], metric_names: Sequence[str]
) -> DataFrame:
    """Aggregate the requested metrics by ``key``.

    Customer-product pairs are nearly unique per line, so distinct products are counted in a separate
    aggregation over fewer columns.
    """
    aggs = {name: F.expr(f"{_TOTALS[name]} AS {name}") for name in metric_names}
    product_count = aggs.pop("unique_products", None)
    totals = lines.groupBy(*key).agg(*aggs.values())
    if product_count is None:
        return totals
    return join_null_safe(totals, lines.groupBy(*key).agg(product_count), key).select(
        *key, *metric_names
    )


def _aggregate_totals_and_latest_sale(
    silver: DataFrame, metric_names: Sequence[str]
) -> tuple[DataFrame, Column]:
    """Compute customer totals and the latest sale timestamp in one pass.

    Zero-value lines count only toward the latest sale, so they are grouped separately.
    """
    lines = silver.withColumn("_paid", F.expr("total_price > 0"))
    totals = materialize(
        _aggregate_totals(lines, (*CUSTOMER_KEY, "_paid"), metric_names)
    )
    return (
        totals.where("_paid").drop("_paid"),
        totals.agg(F.max("last_purchase")).scalar(),
    )
