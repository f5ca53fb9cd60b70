"""Batch scoring of current customers using the models saved by ``plans.training``. No training happens here."""

from __future__ import annotations

from pyspark.sql import DataFrame

from tallyhouse.functions.dates import day_of
from tallyhouse.models.base import days_before_latest
from tallyhouse.models.clusters import ClusterModel
from tallyhouse.models.outlook import ChurnModel, ValueModel, build_customer_snapshots
from tallyhouse.operators.joins import join_null_safe
from tallyhouse.operators.rfm import CUSTOMER_KEY, SCORES, rfm_measures
from tallyhouse.operators.sketches import scores_from_boundaries
from tallyhouse.plans.training import load_model
from tallyhouse.sources.tables import SCORE_BOUNDARIES, SILVER, Table
from tallyhouse.sources.warehouse import Warehouse

CUSTOMER_SCORES = Table("customer_scores", stamped=True)


def score_customers(warehouse: Warehouse) -> DataFrame:
    """Overwrite the score table with each valid customer's RFM scores, cluster, and churn and revenue predictions.

    Predictions are made as of the latest sale in silver. The result is empty if the training data had
    no valid customers.
    """
    silver = warehouse.read(SILVER)
    boundaries = warehouse.read(SCORE_BOUNDARIES)
    scored = scores_from_boundaries(rfm_measures(silver), boundaries)
    if boundaries.dropna().isEmpty():
        scored = scored.limit(0)
    clusters = load_model(warehouse, ClusterModel).predict(scored)

    as_of_date = days_before_latest(silver.select(day_of().alias("day")), "day", 0)
    predictions = (
        build_customer_snapshots(silver, as_of_date)
        .where("periods_back = 0")
        .select(
            "customer_id",
            load_model(warehouse, ChurnModel).probability().alias("churn_probability"),
            load_model(warehouse, ValueModel).revenue().alias("predicted_revenue"),
        )
    )
    scores_with_clusters = join_null_safe(
        scored.select(*CUSTOMER_KEY, *SCORES), clusters, CUSTOMER_KEY
    )
    return warehouse.replace(
        CUSTOMER_SCORES, scores_with_clusters.join(predictions, "customer_id")
    )
