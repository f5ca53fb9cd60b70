"""Merchandise themes: spherical k-means over the weighted words of product descriptions.

Words are hashed into a fixed number of features, so the model's size does not depend on the
vocabulary and no word is left out.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from functools import partial
from typing import NamedTuple

import numpy as np
from pyspark.ml.clustering import KMeans
from pyspark.ml.evaluation import ClusteringEvaluator
from pyspark.ml.feature import ElementwiseProduct, HashingTF
from pyspark.ml.linalg import Vectors
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    array,
    array_max,
    avg,
    broadcast,
    desc,
    expr,
    lit,
    regexp_replace,
    unwrap_udt,
)

from tallyhouse.functions.labels import PRODUCT
from tallyhouse.operators.joins import join_null_safe, broadcast_if_small
from tallyhouse.operators.ordering import top_per_group
from tallyhouse.session import run_concurrently
from tallyhouse.sources.scratch import materialize

UNTHEMED = "Unthemed"
THEME_COUNTS = (8, 16, 32, 64, 128)
NUM_FEATURES = 2**13

# Multipliers applied to the best cluster count to refine the search around it.
_REFINEMENT_FACTORS = (0.75, 1.25, 1.5)

_WORDS_SQL = r"array_distinct(regexp_extract_all(coalesce(description, ''), '\\p{L}[\\p{L}\\p{M}\']+', 0))"


@dataclass(frozen=True)
class ThemeModel:
    """A fitted clustering of products into themes.

    Attributes:
        centres: Centroids as ``theme_id, theme, word, pull``. A product is assigned to the theme with the
            highest sum of ``pull`` over its words. A theme is named after its three highest-weighted words.
        silhouettes: The silhouette score, from -1 to 1, for each cluster count evaluated.
    """

    centres: DataFrame
    silhouettes: dict[int, float]

    @classmethod
    def fit(
        cls, master: DataFrame, counts: Sequence[int] = THEME_COUNTS, seed: int = 1
    ) -> ThemeModel:
        """Fit on ``operators.products.product_master``, selecting the cluster count by silhouette score."""
        products = materialize(_tokenize_products(master))
        weights = broadcast_if_small(_compute_word_weights(products))
        features = _hash_features(weights.withColumn("words", array("word")))
        scale = np.zeros(NUM_FEATURES)
        for index, weight in (
            features.groupBy(unwrap_udt("present")["indices"][0])
            .agg(avg("weight"))
            .collect()
        ):
            scale[index] = weight
        scaler = ElementwiseProduct(
            scalingVec=Vectors.dense(scale), inputCol="present", outputCol="features"
        )
        vectors = scaler.transform(_hash_features(products)).where(
            array_max(unwrap_udt("features")["values"]) > 0
        )
        vectors = materialize(vectors.select("words", "features"))

        if vectors.isEmpty():
            return cls(
                _compute_centres(vectors.withColumn("theme_id", lit(0)), weights), {}
            )
        trials = _run_trials(vectors, counts, seed)
        refined_counts = {
            round(factor * _select_best_count(trials)) for factor in _REFINEMENT_FACTORS
        } - set(counts)
        trials |= _run_trials(
            vectors, [k for k in refined_counts if min(counts) < k < max(counts)], seed
        )
        silhouettes = {k: trials[k].silhouette for k in sorted(trials)}
        return cls(
            materialize(
                _compute_centres(trials[_select_best_count(trials)].themed, weights)
            ),
            silhouettes,
        )


def assign_themes(master: DataFrame, centres: DataFrame) -> DataFrame:
    """Assign each product to its nearest theme, including products not seen in training.

    Returns ``stock_code, description, theme_id, theme, total_revenue``. A product with no words in the
    model's vocabulary is ``Unthemed`` and has a null ``theme_id``.
    """
    products = materialize(_tokenize_products(master))
    word_scores = join_null_safe(
        products.selectExpr("stock_code", "explode(words) AS word"),
        broadcast_if_small(centres),
        ["word"],
    )
    nearest_themes = (
        word_scores.groupBy("stock_code", "theme_id", "theme")
        .agg(expr("round(sum(pull), 9) AS pull"))
        .groupBy("stock_code")
        .agg(expr("max(struct(pull, theme_id, theme)) AS best"))
    )
    return products.join(nearest_themes, "stock_code", "left").selectExpr(
        "stock_code",
        "description",
        "best.theme_id",
        f"coalesce(best.theme, '{UNTHEMED}') AS theme",
        "total_revenue",
    )


def description_themes(
    master: DataFrame, counts: Sequence[int] = THEME_COUNTS
) -> DataFrame:
    """Fit a theme model and assign themes to the same products."""
    master = materialize(master)
    return assign_themes(master, ThemeModel.fit(master, counts).centres)


def _tokenize_products(master: DataFrame) -> DataFrame:
    products = master.where(f"product_category = '{PRODUCT}'")
    return products.selectExpr(
        "stock_code", "description", "total_revenue", f"{_WORDS_SQL} AS words"
    )


def _hash_features(df: DataFrame) -> DataFrame:
    return HashingTF(
        inputCol="words", outputCol="present", numFeatures=NUM_FEATURES, binary=True
    ).transform(df)


class _Trial(NamedTuple):
    silhouette: float
    themed: DataFrame


def _run_trials(
    vectors: DataFrame, counts: Sequence[int], seed: int
) -> dict[int, _Trial]:
    def run_trial(k: int) -> _Trial:
        model = KMeans(
            k=k, seed=seed, distanceMeasure="cosine", predictionCol="theme_id"
        ).fit(vectors)
        predictions = model.transform(vectors)
        if np.count_nonzero(model.summary.clusterSizes) < 2:
            return _Trial(0.0, predictions)
        silhouette = ClusteringEvaluator(
            predictionCol="theme_id", distanceMeasure="cosine"
        ).evaluate(predictions)
        return _Trial(round(silhouette, 4), predictions)

    jobs = [partial(run_trial, k) for k in counts]
    return (
        dict(zip(counts, run_concurrently(vectors.sparkSession, *jobs))) if jobs else {}
    )


def _select_best_count(trials: dict[int, _Trial]) -> int:
    return max(sorted(trials), key=lambda k: trials[k].silhouette)


def _compute_centres(predictions: DataFrame, weights: DataFrame) -> DataFrame:
    """Compute L2-normalised centroids, reweighted so that sums over words are proportional to cosine similarity."""
    word_counts = (
        predictions.selectExpr("theme_id", "explode(words) AS word")
        .groupBy("theme_id", "word")
        .count()
    )
    word_scores = materialize(
        word_counts.join(weights, "word").withColumn("mass", expr("count * weight"))
    )
    norms = word_scores.groupBy("theme_id").agg(
        expr("sqrt(sum(mass * mass)) AS length")
    )
    top_words = top_per_group(
        word_scores, ["theme_id"], [desc("mass"), "word"], 3, "place"
    )
    theme_name = expr(
        "array_join(sort_array(collect_list(struct(place, word))).word, ' / ') AS theme"
    )
    # Safe to broadcast: one row per theme.
    themes = broadcast(
        top_words.groupBy("theme_id").agg(theme_name).join(norms, "theme_id")
    )
    return word_scores.join(themes, "theme_id").selectExpr(
        "theme_id", "theme", "word", "weight * mass / length AS pull"
    )


def _compute_word_weights(products: DataFrame) -> DataFrame:
    """Return ``word, weight`` for words that appear in at least two products.

    The weight is the inverse document frequency, reduced for words that vary among a product's variants
    (stock codes that differ only in their letter suffix). This keeps colours and sizes from becoming
    themes without needing a stop word list.
    """
    variants = products.withColumn(
        "stem", regexp_replace("stock_code", r"(?<=\d)\D+$", "")
    )
    variant_counts = variants.groupBy("stem").agg(expr("count(*) AS variants"))
    words = variants.selectExpr("stem", "explode(words) AS word")
    word_counts = words.groupBy("stem", "word").agg(expr("count(*) AS users"))
    return (
        join_null_safe(word_counts, variant_counts, ["stem"])
        .groupBy("word")
        .agg(
            expr("sum(users) AS products"),
            expr(
                "(1 + sum(users * (users - 1))) / (1 + sum(users * (variants - 1))) AS steadiness"
            ),
        )
        .where("products > 1")
        .selectExpr(
            "word", f"steadiness * log1p({products.count()} / products) AS weight"
        )
    )
