"""Customer segmentation using k-means on recency, frequency and monetary value (RFM)."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.ml.clustering import KMeans
from pyspark.sql import DataFrame
from pyspark.sql.functions import array, expr

from tallyhouse.operators.rfm import CUSTOMER_KEY, MEASURES

_FEATURE_COLUMNS = [f"{name}_z" for name in MEASURES]


@dataclass(frozen=True)
class ClusterModel:
    """The mean and standard deviation of each log-transformed measure, and the standardised cluster centres.

    Centres are sorted by spend, so cluster 0 contains the lowest spenders in every training run.
    """

    means: list[float]
    deviations: list[float]
    centres: list[list[float]]

    @classmethod
    def fit(
        cls, customers: DataFrame, num_clusters: int = 5, seed: int = 1
    ) -> ClusterModel:
        means_sql = ", ".join(f"coalesce(avg(log1p({name})), 0)" for name in MEASURES)
        stddevs_sql = ", ".join(
            f"if(min({name}) < max({name}), stddev_pop(log1p({name})), 0)"
            for name in MEASURES
        )
        *scaling_params, count = customers.selectExpr(
            f"array({means_sql})", f"array({stddevs_sql})", "count(*)"
        ).first()
        untrained_model = cls(*scaling_params, [[0.0] * len(MEASURES)])
        if count == 0:
            return untrained_model
        features = untrained_model._standardise(customers).select(
            array(*_FEATURE_COLUMNS).alias("features")
        )
        # The block solver fails when there are fewer distinct points than clusters.
        centres = (
            KMeans(k=num_clusters, seed=seed, maxIter=60, tol=3e-3, solver="row")
            .fit(features)
            .clusterCenters()
        )
        return cls(
            *scaling_params,
            sorted(
                (centre.tolist() for centre in centres), key=lambda centre: centre[::-1]
            ),
        )

    def predict(self, customers: DataFrame) -> DataFrame:
        """Return each customer's standardised features and nearest cluster."""
        distances_sql = ", ".join(
            " + ".join(
                f"pow({name} - ({value}D), 2)"
                for name, value in zip(_FEATURE_COLUMNS, centre)
            )
            for centre in self.centres
        )
        nearest_cluster = expr(
            "CAST(array_position(distances, array_min(distances)) - 1 AS int)"
        )
        features = self._standardise(customers).withColumn(
            "distances", expr(f"array({distances_sql})")
        )
        return features.withColumn("cluster", nearest_cluster).drop("distances")

    def _standardise(self, customers: DataFrame) -> DataFrame:
        z_scores = (
            f"coalesce(try_divide(log1p({name}) - {mean}D, {stddev}D), 0) AS {name}_z"
            for name, mean, stddev in zip(MEASURES, self.means, self.deviations)
        )
        return customers.selectExpr(*CUSTOMER_KEY, *z_scores)
