"""Queries that build the warehouse layers and return the persisted results."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import count, expr, lit

from tallyhouse.functions.money import cast_decimals_to_double
from tallyhouse.operators.joins import union_by_name
from tallyhouse.plans import layers
from tallyhouse.plans.ingest import ingest_exports
from tallyhouse.plans.refresh import summarize_warehouse
from tallyhouse.queries.dataset import Dataset
from tallyhouse.sources.csv_exports import land_records
from tallyhouse.sources.inputs import LINE_COLUMNS
from tallyhouse.sources.scratch import materialize, scratch_folder


def warehouse_full_refresh(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Build all seven tables, or resume an interrupted build, and return each table's row count and revenue."""
    return summarize_warehouse(Dataset(spark, data_dir).refreshed_warehouse(target))


def ingest_transactions(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Land the branch exports as text files and ingest them, quarantining malformed records."""
    dataset = Dataset(spark, data_dir)
    landing_dir = scratch_folder(spark, "exports")
    land_records(dataset.export_records(), landing_dir)
    return union_by_name(*ingest_exports(landing_dir, dataset.warehouse(target)))


def bronze_transactions(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Build the bronze table of valid, typed invoice lines."""
    dataset = Dataset(spark, data_dir)
    return layers.load_bronze(dataset.warehouse(target), dataset.raw())


def silver_transactions(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Build silver, deduplicated by invoice, product and customer, with calendar fields and a product category."""
    dataset = Dataset(spark, data_dir)
    warehouse = dataset.warehouse(target)
    layers.load_bronze(warehouse, dataset.raw())
    return cast_decimals_to_double(layers.load_silver(warehouse))


def gold_customer_analytics(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Build the gold table of RFM measures, scores and segments for valid customers."""
    return cast_decimals_to_double(
        layers.load_customers(Dataset(spark, data_dir).warehouse_with_silver(target))
    )


def gold_product_performance(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Build the gold table of sales, reach and three global ranks per product."""
    return cast_decimals_to_double(
        layers.load_products(Dataset(spark, data_dir).warehouse_with_silver(target))
    )


def gold_sales_timeseries(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Build the gold table of sales by month, weekday and hour."""
    return cast_decimals_to_double(
        layers.load_timeseries(Dataset(spark, data_dir).warehouse_with_silver(target))
    )


def gold_geographic_performance(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Build the gold table of monthly sales per country, ranked within each month."""
    return cast_decimals_to_double(
        layers.load_geography(Dataset(spark, data_dir).warehouse_with_silver(target))
    )


def gold_daily_metrics(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Build the gold table of daily business metrics with moving averages of revenue."""
    return cast_decimals_to_double(
        layers.load_days(Dataset(spark, data_dir).warehouse_with_silver(target))
    )


def layer_schema_evolution(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Track schema evolution over three loads: history, history plus feed, then history again.

    Returns metrics for the bronze and silver tables after each load. Both gain ``order_channel`` and retain it.
    """
    dataset = Dataset(spark, data_dir)
    warehouse = dataset.warehouse(target)
    history = dataset.raw()
    history_with_feed = union_by_name(
        history, dataset.feed().select(*LINE_COLUMNS, "order_channel")
    )

    def compute_metrics(run_no: int, layer: str, df: DataFrame) -> DataFrame:
        has_channel = "order_channel" in df.columns
        return df.select(
            lit(run_no).alias("run_no"),
            lit(layer).alias("layer"),
            expr("count(*) AS row_count"),
            lit(has_channel).alias("has_channel"),
            count("order_channel" if has_channel else lit(None)).alias("channel_rows"),
        )

    run_metrics = []
    for run_no, raw in enumerate([history, history_with_feed, history], start=1):
        bronze_metrics = compute_metrics(
            run_no, "bronze", layers.load_bronze(warehouse, raw)
        )
        silver_metrics = compute_metrics(
            run_no, "silver", layers.load_silver(warehouse)
        )
        # Materialize the metrics before the next load replaces their source files.
        run_metrics.append(materialize(union_by_name(bronze_metrics, silver_metrics)))
    return union_by_name(*run_metrics)
