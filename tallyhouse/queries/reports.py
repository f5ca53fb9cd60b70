"""Business reports computed directly from the input. Spark prunes the gold columns they do not use."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tallyhouse.functions.money import cast_decimals_to_double
from tallyhouse.operators import marts, reports, rfm
from tallyhouse.queries.dataset import Dataset


def customer_sample(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return ten segmented customers for a spot check."""
    return cast_decimals_to_double(
        reports.customer_sample(Dataset(spark, data_dir).segmented_customers())
    )


def executive_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize total revenue, customer count and average customer behaviour."""
    customers = rfm.valid_customers(rfm.rfm_measures(Dataset(spark, data_dir).silver()))
    return cast_decimals_to_double(reports.executive_summary(customers))


def segment_insights(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare customer segments by size, behaviour and share of revenue."""
    return cast_decimals_to_double(
        reports.segment_insights(Dataset(spark, data_dir).segmented_customers())
    )


def segment_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the customers in each segment."""
    return reports.segment_distribution(Dataset(spark, data_dir).segmented_customers())


def segment_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the customer count and revenue per segment."""
    return cast_decimals_to_double(
        reports.segment_revenue(Dataset(spark, data_dir).segmented_customers())
    )


def top_rfm_combinations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ten most common RFM score combinations, with their revenue potential."""
    return cast_decimals_to_double(
        reports.top_rfm_combinations(Dataset(spark, data_dir).scored_customers())
    )


def rfm_grid(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the customer count and mean spend for every RFM score combination."""
    return cast_decimals_to_double(
        reports.rfm_grid(Dataset(spark, data_dir).scored_customers())
    )


def top_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top ten products by revenue."""
    return cast_decimals_to_double(
        reports.top_products(Dataset(spark, data_dir).product_sales())
    )


def top_product_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top fifteen products by revenue, with names truncated for chart labels."""
    return cast_decimals_to_double(
        reports.top_product_labels(Dataset(spark, data_dir).product_sales())
    )


def monthly_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return revenue and order counts for the first twelve months."""
    return cast_decimals_to_double(
        reports.monthly_summary(
            marts.sales_timeseries(Dataset(spark, data_dir).lean_silver())
        )
    )


def monthly_trends(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return revenue and order counts for every month, labelled for a trend chart."""
    return cast_decimals_to_double(
        reports.monthly_trends(
            marts.sales_timeseries(Dataset(spark, data_dir).lean_silver())
        )
    )


def country_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top ten countries by revenue."""
    return cast_decimals_to_double(
        reports.country_totals(
            marts.geographic_performance(Dataset(spark, data_dir).silver())
        )
    )


def recent_days(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the last ten trading days, with their moving average."""
    return cast_decimals_to_double(
        reports.recent_days(marts.daily_metrics(Dataset(spark, data_dir).lean_silver()))
    )
