"""Approximate queries computed from bounded-size sketches."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tallyhouse.functions.money import cast_decimals_to_double
from tallyhouse.operators import rfm, sketches
from tallyhouse.queries.dataset import Dataset
from tallyhouse.sources.tables import DISTINCT_SKETCHES, SCORE_BOUNDARIES


def approx_distinct_rollup(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Estimate distinct customers, orders and products at every rollup level from persisted sketches."""
    dataset = Dataset(spark, data_dir)
    sketch_df = dataset.warehouse(target).replace(
        DISTINCT_SKETCHES, sketches.build_distinct_sketches(dataset.silver())
    )
    return sketches.rollup_distinct_counts(sketch_df)


def approx_rfm_scores(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Compute RFM scores from persisted approximate quintile boundaries. Tied customers get the same score."""
    dataset = Dataset(spark, data_dir)
    measures = rfm.rfm_measures(dataset.silver())
    boundaries = dataset.warehouse(target).replace(
        SCORE_BOUNDARIES, sketches.compute_score_boundaries(measures)
    )
    return cast_decimals_to_double(
        sketches.scores_from_boundaries(measures, boundaries)
    )


def approx_basket_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the median and upper quantiles of invoice value per country and month."""
    return sketches.basket_quantiles(Dataset(spark, data_dir).silver())


def approx_frequent_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the most frequently ordered products per month."""
    return sketches.frequent_products(Dataset(spark, data_dir).lean_silver())
