"""Queries about RFM measures, scores and segments."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tallyhouse.functions.money import cast_decimals_to_double
from tallyhouse.operators import rfm, segments
from tallyhouse.operators.rules import segment_by_rules
from tallyhouse.operators.silver import LINE_KEY
from tallyhouse.queries.dataset import Dataset
from tallyhouse.sources.scratch import materialize_parquet
from tallyhouse.sources.tables import SEGMENT_HISTORY


def rfm_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each customer's recency, frequency, spend and basket size as of the latest sale."""
    return cast_decimals_to_double(rfm.rfm_metrics(Dataset(spark, data_dir).silver()))


def rfm_validation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the analysis date and the number of customers whose measures would distort the scores."""
    return rfm.scoring_readiness(Dataset(spark, data_dir).silver())


def rfm_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score customers from 1 to 5 by exact quintiles, using the default scoring direction."""
    return cast_decimals_to_double(Dataset(spark, data_dir).scored_customers())


def rfm_score_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count customers per score value to check that the quintiles are balanced."""
    return rfm.score_distribution(Dataset(spark, data_dir).scored_customers())


def rfm_segments_conventional(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare segments under conventional scoring (5 is best on all measures) and the default direction."""
    return cast_decimals_to_double(
        rfm.compare_directions(Dataset(spark, data_dir).scored_customers())
    )


def account_segments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one conventional RFM segment per account across all its countries, with its home country."""
    return cast_decimals_to_double(
        segments.account_segments(Dataset(spark, data_dir).silver())
    )


def segment_customers_by_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    """Segment customers with a user-defined lookup table of score codes."""
    dataset = Dataset(spark, data_dir)
    customers = segment_by_rules(dataset.scored_customers(), dataset.segment_rules())
    return cast_decimals_to_double(
        customers.select(
            *rfm.CUSTOMER_KEY, "monetary", "rfm_score", "customer_segment", "rule_id"
        )
    )


def segment_history(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Persist each customer's month-end segments as validity intervals (SCD Type 2)."""
    dataset = Dataset(spark, data_dir)
    return dataset.warehouse(target).replace(
        SEGMENT_HISTORY, segments.segment_history(dataset.silver())
    )


def segment_migration(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize customer transitions between segments over the last 90 days."""
    return cast_decimals_to_double(
        segments.segment_migration(Dataset(spark, data_dir).silver())
    )


def segment_top_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each segment's ten best-selling products and its affinity for each."""
    columns = (*LINE_KEY, "country", "invoice_date", "total_price", "product_category")
    silver = materialize_parquet(Dataset(spark, data_dir).silver().select(*columns))
    customers = rfm.with_segment(rfm.rfm_scores(rfm.rfm_measures(silver)))
    return cast_decimals_to_double(segments.segment_top_products(silver, customers))


def segment_holdout_sample(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag a reproducible 10% random sample of each segment as a campaign control group."""
    customers = (
        Dataset(spark, data_dir)
        .segmented_customers()
        .select(*rfm.CUSTOMER_KEY, "customer_segment", "monetary")
    )
    return cast_decimals_to_double(segments.with_control_group(customers))
