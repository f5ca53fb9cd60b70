"""Queries about revenue by country, channel and calendar period."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tallyhouse.functions.money import cast_decimals_to_double
from tallyhouse.operators import feed, marts, trends
from tallyhouse.operators.cleaning import clean_transactions
from tallyhouse.operators.joins import union_by_name
from tallyhouse.operators.silver import to_silver
from tallyhouse.queries.dataset import Dataset


def revenue_cube(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute all subtotals by country, month and category, with exact distinct counts."""
    return cast_decimals_to_double(
        trends.revenue_cube(Dataset(spark, data_dir).unsorted_silver())
    )


def calendar_daily_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a gap-filled daily revenue series per country, with moving averages over calendar days."""
    return cast_decimals_to_double(
        trends.calendar_trend(trends.country_days(Dataset(spark, data_dir).silver()))
    )


def country_period_growth(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute month-over-month and year-over-year growth in each country's monthly revenue."""
    return cast_decimals_to_double(
        trends.period_growth(
            marts.geographic_performance(Dataset(spark, data_dir).silver())
        )
    )


def daily_revenue_anomalies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect days on which a country's revenue deviates sharply from its baseline for that weekday."""
    return cast_decimals_to_double(
        trends.revenue_anomalies(trends.country_days(Dataset(spark, data_dir).silver()))
    )


def channel_performance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate weekly revenue, orders and customers by order channel.

    Historical lines have no channel and are grouped under null, so each week's rows sum to its total sales.
    """
    dataset = Dataset(spark, data_dir)
    lines = union_by_name(dataset.raw(), dataset.feed().drop("message_id", "sent_at"))
    return cast_decimals_to_double(
        feed.channel_performance(to_silver(clean_transactions(lines)))
    )
