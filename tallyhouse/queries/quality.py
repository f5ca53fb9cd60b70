"""Data quality queries for the inputs and warehouse layers."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tallyhouse.functions.money import cast_decimals_to_double
from tallyhouse.operators import feed, marts, quality, rfm
from tallyhouse.operators.cleaning import get_rejected_lines
from tallyhouse.operators.silver import LINE_KEY
from tallyhouse.plans import layers
from tallyhouse.queries.dataset import Dataset
from tallyhouse.session import run_concurrently
from tallyhouse.sources.scratch import materialize_parquet
from tallyhouse.sources.tables import REJECTED


def profile_transactions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the row count, customer count and date range of the cleaned lines."""
    return quality.profile_transactions(Dataset(spark, data_dir).bronze())


def stage_row_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the rows at each stage of the batch pipeline to show where data is dropped."""
    dataset = Dataset(spark, data_dir)
    columns = (
        *LINE_KEY,
        "description",
        "country",
        "invoice_date",
        "quantity",
        "unit_price",
        "total_price",
    )
    silver = materialize_parquet(
        dataset.unsorted_silver().select(*columns, "product_category")
    )
    customers = rfm.rfm_measures(silver)
    return quality.row_counts(
        {
            "raw": dataset.raw(),
            "bronze": dataset.bronze(),
            "enriched": dataset.enriched(),
            "silver": silver,
            "customers": customers,
            "valid_customers": rfm.valid_customers(customers),
            "products": marts.product_sales(silver),
            "days": marts.daily_totals(silver),
        }
    )


def rejected_lines(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Quarantine every raw line that cleaning drops, with all its rejection reasons."""
    dataset = Dataset(spark, data_dir)
    return dataset.warehouse(target).replace(
        REJECTED, get_rejected_lines(dataset.raw())
    )


def raw_column_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile each raw column for missing values, untrimmed whitespace, cardinality and skew."""
    return quality.column_profile(Dataset(spark, data_dir).raw())


def duplicate_line_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report duplicated lines, whether they are exact duplicates, and their monetary value."""
    return cast_decimals_to_double(
        quality.duplicate_audit(Dataset(spark, data_dir).bronze())
    )


def category_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the stock codes categorized as charges and flag those that look like misclassified goods."""
    return cast_decimals_to_double(
        quality.category_audit(Dataset(spark, data_dir).lean_silver())
    )


def feed_timeliness(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count duplicate, undated, early and late feed messages per day."""
    return feed.feed_timeliness(Dataset(spark, data_dir).feed())


def revenue_reconciliation(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Build the tables that have a time dimension and reconcile monthly revenue across them."""
    dataset = Dataset(spark, data_dir)
    warehouse = dataset.warehouse(target)
    bronze = layers.load_bronze(warehouse, dataset.raw())
    silver = layers.load_silver(warehouse)
    gold_tables = run_concurrently(
        spark,
        lambda: layers.load_timeseries(warehouse),
        lambda: layers.load_geography(warehouse),
        lambda: layers.load_days(warehouse),
    )
    return cast_decimals_to_double(
        quality.reconcile_revenue(bronze, silver, *gold_tables)
    )
