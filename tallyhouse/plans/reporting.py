"""Registry of named reports and analyses that run against stored warehouse tables."""

from __future__ import annotations

from collections.abc import Callable
from functools import reduce

from pyspark.sql import DataFrame

from tallyhouse.models import invoices, themes
from tallyhouse.operators import (
    baskets,
    customers,
    pricing,
    products,
    quality,
    reports,
    rfm,
    segments,
    similarity,
    sketches,
    trends,
)
from tallyhouse.sources.tables import (
    BRONZE,
    CUSTOMERS,
    DAYS,
    GEOGRAPHY,
    PRODUCTS,
    SILVER,
    TIMESERIES,
    Table,
)
from tallyhouse.sources.warehouse import Warehouse

Report = Callable[[Warehouse], DataFrame]


def run_sql_query(warehouse: Warehouse, query: str) -> DataFrame:
    """Run a read-only SQL query against the warehouse tables. Statements that modify state fail to parse."""
    warehouse.attach()
    return warehouse.spark.sql(f"(\n{query.strip().rstrip(';')}\n)")


def _make_report(
    tables: list[Table],
    build: Callable[..., DataFrame],
    *transforms: Callable[[DataFrame], DataFrame],
) -> Report:
    return lambda warehouse: reduce(
        lambda df, transform: transform(df),
        transforms,
        build(*map(warehouse.read, tables)),
    )


REPORTS: dict[str, Report] = {
    "executive_summary": _make_report([CUSTOMERS], reports.executive_summary),
    "segment_insights": _make_report([CUSTOMERS], reports.segment_insights),
    "segment_distribution": _make_report([CUSTOMERS], reports.segment_distribution),
    "segment_revenue": _make_report([CUSTOMERS], reports.segment_revenue),
    "customer_sample": _make_report([CUSTOMERS], reports.customer_sample),
    "rfm_grid": _make_report([CUSTOMERS], reports.rfm_grid),
    "top_rfm_combinations": _make_report([CUSTOMERS], reports.top_rfm_combinations),
    "rfm_score_distribution": _make_report([CUSTOMERS], rfm.score_distribution),
    "segment_holdout_sample": _make_report([CUSTOMERS], segments.with_control_group),
    "top_products": _make_report([PRODUCTS], reports.top_products),
    "top_product_labels": _make_report([PRODUCTS], reports.top_product_labels),
    "monthly_summary": _make_report([TIMESERIES], reports.monthly_summary),
    "monthly_trends": _make_report([TIMESERIES], reports.monthly_trends),
    "country_totals": _make_report([GEOGRAPHY], reports.country_totals),
    "country_period_growth": _make_report([GEOGRAPHY], trends.period_growth),
    "recent_days": _make_report([DAYS], reports.recent_days),
    "profile_transactions": _make_report([BRONZE], quality.profile_transactions),
    "duplicate_line_audit": _make_report([BRONZE], quality.duplicate_audit),
    "revenue_reconciliation": _make_report(
        [BRONZE, SILVER, TIMESERIES, GEOGRAPHY, DAYS], quality.reconcile_revenue
    ),
    "invoice_totals": _make_report([SILVER], customers.invoice_totals),
    "cohort_retention": _make_report([SILVER], customers.cohort_retention),
    "customer_growth_accounting": _make_report([SILVER], customers.growth_accounting),
    "repurchase_intervals": _make_report([SILVER], customers.repurchase_intervals),
    "customer_revenue_concentration": _make_report(
        [SILVER], customers.revenue_concentration
    ),
    "rolling_active_customers": _make_report(
        [SILVER], customers.rolling_active_customers
    ),
    "similar_customers": _make_report([SILVER], similarity.similar_customers),
    "segment_history": _make_report([SILVER], segments.segment_history),
    "segment_migration": _make_report([SILVER], segments.segment_migration),
    "segment_top_products": _make_report(
        [SILVER, CUSTOMERS], segments.segment_top_products
    ),
    "product_master": _make_report([SILVER], products.product_master),
    "product_abc_classes": _make_report([SILVER], products.abc_classes),
    "price_outlier_lines": _make_report([SILVER], pricing.price_outliers),
    "product_price_history": _make_report([SILVER], pricing.price_history),
    "price_volume_bridge": _make_report([SILVER], pricing.price_volume_bridge),
    "price_elasticity": _make_report([SILVER], pricing.price_elasticity),
    "basket_pair_rules": _make_report(
        [SILVER], baskets.basket_members, baskets.pair_rules
    ),
    "frequent_itemsets": _make_report(
        [SILVER], baskets.basket_members, baskets.frequent_itemsets
    ),
    "product_families": _make_report(
        [SILVER], baskets.basket_members, baskets.product_families
    ),
    "product_centrality": _make_report(
        [SILVER], baskets.basket_members, baskets.product_centrality
    ),
    "revenue_cube": _make_report([SILVER], trends.revenue_cube),
    "calendar_daily_trend": _make_report(
        [SILVER], trends.country_days, trends.calendar_trend
    ),
    "daily_revenue_anomalies": _make_report(
        [SILVER], trends.country_days, trends.revenue_anomalies
    ),
    "approx_basket_quantiles": _make_report([SILVER], sketches.basket_quantiles),
    "approx_frequent_products": _make_report([SILVER], sketches.frequent_products),
    "unusual_invoices": _make_report([SILVER], invoices.unusual_invoices),
    "description_themes": _make_report(
        [SILVER], products.product_master, themes.description_themes
    ),
}
