"""Summary reports over the gold tables. Every sort uses the table's key as a deterministic tiebreaker."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import asc_nulls_last, desc, expr

from tallyhouse.functions.money import rounded_ratio
from tallyhouse.operators.rfm import CUSTOMER_KEY, SCORED_COLUMNS, SCORES

_SCORE_LABEL = "format_string('R:%d F:%d M:%d', r_score, f_score, m_score)"
_PRODUCT_METRICS = ("total_revenue", "total_quantity_sold", "unique_customers")


def _aggregate_customers(customers: DataFrame, *group_cols: str) -> DataFrame:
    totals = customers.groupBy(*group_cols).agg(
        expr("count(*) AS customer_count"),
        expr("sum(monetary) AS total_revenue"),
        expr("sum(frequency) AS frequency_sum"),
        expr("sum(recency) AS recency_sum"),
    )
    return totals.select(
        *group_cols,
        "customer_count",
        rounded_ratio("total_revenue", "customer_count").alias("avg_spending"),
        rounded_ratio("frequency_sum", "customer_count", 1).alias("avg_frequency"),
        rounded_ratio("recency_sum", "customer_count", 1).alias("avg_recency"),
        "total_revenue",
    )


def customer_sample(customers: DataFrame, size: int = 10) -> DataFrame:
    """Return the first ``size`` customers by key, with their scores and segment."""
    sample = customers.orderBy(*map(asc_nulls_last, CUSTOMER_KEY)).limit(size)
    return sample.select(*SCORED_COLUMNS, "customer_segment")


def executive_summary(customers: DataFrame) -> DataFrame:
    """Return one row with total revenue, customer count and average RFM measures."""
    return _aggregate_customers(customers).selectExpr(
        "total_revenue",
        "customer_count AS total_customers",
        "avg_spending AS avg_customer_value",
        "avg_frequency AS avg_purchase_frequency",
        "avg_recency AS avg_days_since_last_purchase",
    )


def segment_insights(customers: DataFrame) -> DataFrame:
    """Return customer count, RFM averages and revenue percentage per segment, highest revenue first."""
    # The unpartitioned window is safe: there is one row per segment, bounded by the 125 score codes.
    all_revenue = F.sum("total_revenue").over(Window.partitionBy())
    return (
        _aggregate_customers(customers, "customer_segment")
        .withColumn("all_revenue", all_revenue)
        .withColumn(
            "revenue_share", rounded_ratio("100 * total_revenue", "all_revenue")
        )
        .drop("all_revenue")
        .orderBy(desc("total_revenue"), "customer_segment")
    )


def segment_revenue(customers: DataFrame) -> DataFrame:
    """Return customer count and revenue per segment, sorted by descending customer count."""
    segments = _aggregate_customers(customers, "customer_segment")
    metrics = segments.select("customer_segment", "customer_count", "total_revenue")
    return metrics.orderBy(desc("customer_count"), "customer_segment")


def segment_distribution(customers: DataFrame) -> DataFrame:
    """Return the customer count per segment, in descending order."""
    return segment_revenue(customers).drop("total_revenue")


def rfm_grid(customers: DataFrame) -> DataFrame:
    """Return customer count and average spend for each observed score combination."""
    grid = _aggregate_customers(customers, *SCORES)
    return grid.selectExpr(
        *SCORES, "customer_count", "avg_spending", f"{_SCORE_LABEL} AS rfm_label"
    ).orderBy(*SCORES)


def top_rfm_combinations(customers: DataFrame, size: int = 10) -> DataFrame:
    """Return the most common score combinations. ``revenue_potential`` uses the already rounded average spend."""
    most_common = (
        _aggregate_customers(customers, *SCORES)
        .orderBy(desc("customer_count"), *SCORES)
        .limit(size)
    )
    return most_common.selectExpr(
        f"{_SCORE_LABEL} AS rfm_combination",
        *SCORES,
        "customer_count",
        "avg_spending",
        "customer_count * avg_spending AS revenue_potential",
    )


def top_products(products: DataFrame, size: int = 10) -> DataFrame:
    """Return the top products by revenue."""
    order_by = (
        desc("total_revenue"),
        asc_nulls_last("stock_code"),
        asc_nulls_last("description"),
    )
    return (
        products.select("stock_code", "description", *_PRODUCT_METRICS)
        .orderBy(*order_by)
        .limit(size)
    )


def top_product_labels(
    products: DataFrame, size: int = 15, width: int = 30
) -> DataFrame:
    """Return the top products by revenue, with names truncated after ``width`` characters for chart labels."""
    label = f"if(length(description) > {width}, left(description, {width}) || '...', description)"
    return top_products(products, size).selectExpr(
        f"{label} AS product_name", *_PRODUCT_METRICS
    )


def _aggregate_by_month(timeseries: DataFrame) -> DataFrame:
    aggs = (
        expr("sum(total_revenue) AS monthly_revenue"),
        expr("sum(total_orders) AS monthly_orders"),
    )
    return timeseries.groupBy("year", "month").agg(*aggs).orderBy("year", "month")


def monthly_summary(timeseries: DataFrame, size: int = 12) -> DataFrame:
    """Return revenue and orders for the earliest months. An invoice counts once per hour it appears in."""
    return _aggregate_by_month(timeseries).limit(size)


def monthly_trends(timeseries: DataFrame) -> DataFrame:
    """Return revenue and orders for every month. An invoice counts once per hour it appears in."""
    label = "format_string('%d-%02d', year, month) AS year_month"
    return _aggregate_by_month(timeseries).selectExpr(
        label, "monthly_revenue", "monthly_orders"
    )


def country_totals(geography: DataFrame, size: int = 10) -> DataFrame:
    """Return the top countries by revenue. A customer counts once for each month with purchases."""
    aggs = (
        expr("sum(total_revenue) AS total_revenue"),
        expr("sum(unique_customers) AS total_customers"),
    )
    countries = geography.groupBy("country").agg(*aggs)
    return countries.orderBy(desc("total_revenue"), asc_nulls_last("country")).limit(
        size
    )


def recent_days(days: DataFrame, size: int = 10) -> DataFrame:
    """Return metrics for the latest trading days, newest first."""
    metrics = days.select(
        "date", "daily_revenue", "daily_orders", "daily_customers", "moving_avg_7_days"
    )
    return metrics.orderBy(desc("date")).limit(size)
