"""Queries about products, pricing and returns."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tallyhouse.functions.money import cast_decimals_to_double
from tallyhouse.operators import pricing, products, returns
from tallyhouse.operators.rules import categorize_by_rules
from tallyhouse.operators.silver import LINE_KEY
from tallyhouse.queries.dataset import Dataset
from tallyhouse.sources.scratch import materialize_parquet


def categorize_products_by_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    """Categorize invoice lines with a user-defined rule table instead of the built-in prefixes."""
    dataset = Dataset(spark, data_dir)
    lines = dataset.lean_silver().select(*LINE_KEY, "total_price")
    return cast_decimals_to_double(categorize_by_rules(lines, dataset.category_rules()))


def product_master(spark: SparkSession, data_dir: str) -> DataFrame:
    """Select a canonical description per stock code, so spelling variants count as one product."""
    return cast_decimals_to_double(
        products.product_master(Dataset(spark, data_dir).silver())
    )


def product_abc_classes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify products as A, B or C by their cumulative share of revenue."""
    return cast_decimals_to_double(
        products.abc_classes(Dataset(spark, data_dir).lean_silver())
    )


def price_outlier_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find invoice lines whose price is an outlier for the product, suggesting a data entry error."""
    lines = (
        Dataset(spark, data_dir)
        .lean_silver()
        .select(*LINE_KEY, "invoice_date", "unit_price", "product_category")
    )
    return cast_decimals_to_double(pricing.price_outliers(materialize_parquet(lines)))


def product_price_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each product's selling price history as validity intervals."""
    return cast_decimals_to_double(
        pricing.price_history(Dataset(spark, data_dir).lean_silver())
    )


def price_volume_bridge(spark: SparkSession, data_dir: str) -> DataFrame:
    """Decompose the month-over-month change in product revenue into volume, price and assortment effects."""
    return cast_decimals_to_double(
        pricing.price_volume_bridge(Dataset(spark, data_dir).lean_silver())
    )


def price_elasticity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each product's price elasticity from weekly units sold."""
    return cast_decimals_to_double(
        pricing.price_elasticity(Dataset(spark, data_dir).lean_silver())
    )


def return_matching(spark: SparkSession, data_dir: str) -> DataFrame:
    """Match each return to the customer's most recent prior purchase of that product."""
    return cast_decimals_to_double(
        returns.match_returns(
            returns.silver_movements(Dataset(spark, data_dir).lean_raw())
        )
    )


def product_net_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each product's revenue net of returns, and its return rate."""
    return cast_decimals_to_double(
        returns.net_revenue(
            returns.silver_movements(Dataset(spark, data_dir).lean_raw())
        )
    )
