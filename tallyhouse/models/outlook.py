"""Churn and spend predictions for each customer over the next horizon.

An unsupervised visit rate model provides the prior, and regressions correct it where there is enough
history. The training examples are customer snapshots at earlier dates, each labelled with the outcome
of the following period. Snapshots go back a year to avoid seasonal bias, and no training example uses
data after the cutoff.
"""

from __future__ import annotations

from dataclasses import dataclass
from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, exp, expm1, expr, greatest, least, lit, log

from tallyhouse.functions.dates import day_of
from tallyhouse.functions.money import total
from tallyhouse.models.base import LinearModel, days_before_latest, fit_correction
from tallyhouse.models.visits import VisitRates
from tallyhouse.operators.ordering import with_running_totals
from tallyhouse.sources.scratch import materialize

HORIZON_DAYS = 90

_FEATURES = {
    "log_recency": "log1p(recency)",
    "log_tenure": "log1p(tenure)",
    "idle_share": "recency / (tenure + 30)",
    "log_visits": "ln(visits)",
    "log_visits_missed": "log1p(recency * visits / (tenure - recency + 30))",
    "log_recent_visits": "log1p(recent_visits)",
    "log_year_visits": "log1p(year_visits)",
    "log_recent_revenue": "log1p(recent_revenue)",
    "log_year_revenue": "log1p(year_revenue)",
    "log_visit_value": "CAST(log_value_sum AS double) / visits",
}


def build_customer_snapshots(
    silver: DataFrame, cutoff: date | None = None, horizon: int = HORIZON_DAYS
) -> DataFrame:
    """Build customer features at the cutoff (``periods_back`` 0) and at multiples of the horizon before it.

    The default cutoff holds out the latest horizon for testing. Pass the date of the latest sale to
    forecast the future instead.
    """
    revenue = total("total_price").alias("revenue")
    visits = materialize(
        silver.groupBy("customer_id", day_of().alias("day")).agg(revenue)
    )
    cutoff = cutoff or days_before_latest(visits, "day", horizon)
    visits_with_age = (
        visits.selectExpr(
            "*", f"explode(sequence(0, {max(365 // horizon, 1)})) AS periods_back"
        )
        .withColumn(
            "age", expr(f"datediff(DATE '{cutoff}', day) - periods_back * {horizon}")
        )
        .where(f"age >= {-horizon}")
    )
    in_last_horizon = f"age BETWEEN 0 AND {horizon - 1}"
    in_last_year = "age BETWEEN 0 AND 364"
    snapshots = visits_with_age.groupBy("customer_id", "periods_back").agg(
        expr("min(if(age >= 0, age, NULL)) AS recency"),
        expr("max(age) AS tenure"),
        expr("count_if(age >= 0) AS visits"),
        expr(f"count_if({in_last_horizon}) AS recent_visits"),
        expr(f"count_if({in_last_year}) AS year_visits"),
        total("revenue", in_last_horizon).alias("recent_revenue"),
        total("revenue", in_last_year).alias("year_revenue"),
        total("CAST(log1p(revenue) AS decimal(8,6))", "age >= 0").alias(
            "log_value_sum"
        ),
        expr("count_if(age < 0) = 0 AS churned"),
        total("revenue", "age < 0").alias("next_revenue"),
    )
    features = {name: expr(expression) for name, expression in _FEATURES.items()}
    return materialize(snapshots.where("visits > 0").withColumns(features))


@dataclass(frozen=True)
class ChurnModel:
    """Predicts the probability that a customer makes no purchase within the horizon."""

    rates: VisitRates
    correction: LinearModel

    @classmethod
    def fit(cls, snapshots: DataFrame, horizon: int = HORIZON_DAYS) -> ChurnModel:
        rates = VisitRates.fit(snapshots.where("periods_back = 0"), horizon)
        examples = _select_training_examples(snapshots, horizon)
        return cls(
            rates,
            fit_correction(
                examples,
                tuple(_FEATURES),
                "churned",
                rates.lapse_log_odds(),
                "binomial",
            ),
        )

    def probability(self) -> Column:
        return 1 / (1 + exp(-self.rates.lapse_log_odds() - self.correction.score()))

    def predict(self, snapshots: DataFrame) -> DataFrame:
        probability = self.probability().alias("churn_probability")
        return snapshots.where("periods_back = 0").select(
            "customer_id", "recency", "churned", probability
        )


@dataclass(frozen=True)
class ValueModel:
    """Predicts spend within the horizon from the purchase probability times the log spend given a purchase.

    The result is a typical spend, suitable for ranking customers. Summing it underestimates total revenue.
    """

    churn: ChurnModel
    correction: LinearModel

    @classmethod
    def fit(cls, snapshots: DataFrame, horizon: int = HORIZON_DAYS) -> ValueModel:
        churn = ChurnModel.fit(snapshots, horizon)
        buyers = _select_training_examples(snapshots, horizon).where("NOT churned")
        prior = _typical_log_spend(churn.rates)
        return cls(
            churn,
            fit_correction(
                buyers, tuple(_FEATURES), "log1p(next_revenue)", prior, "gaussian"
            ),
        )

    def revenue(self) -> Column:
        log_spend = _typical_log_spend(self.churn.rates) + self.correction.score()
        # Cap log spend at 80, above any realistic amount, to keep extrapolated predictions finite.
        return expm1(
            (1 - self.churn.probability())
            * least(greatest(log_spend, lit(0.0)), lit(80.0))
        )

    def predict(self, snapshots: DataFrame) -> DataFrame:
        return snapshots.where("periods_back = 0").select(
            "customer_id",
            col("recent_revenue").alias("baseline_revenue"),
            col("next_revenue").alias("actual_revenue"),
            self.revenue().alias("predicted_revenue"),
        )


def _select_training_examples(snapshots: DataFrame, horizon: int) -> DataFrame:
    """Select labelled snapshots with a full horizon of sales history. In earlier ones, every customer looks new."""
    history_days = snapshots.agg(F.max("tenure")).first()[0] or 0
    return snapshots.where(
        f"periods_back BETWEEN 1 AND {(history_days + 1) // horizon - 1}"
    )


def _typical_log_spend(rates: VisitRates) -> Column:
    return col("log_visit_value") + log(rates.visits_if_any())


def evaluate_churn_scores(scores: DataFrame) -> dict:
    """Compute the exact ROC AUC with a recency baseline, and the Brier score with a base rate baseline."""
    unpivot_sql = "stack(2, 'auc', churn_probability, 'recency_auc', double(recency)) AS (name, score)"
    class_counts = (
        scores.selectExpr(unpivot_sql, "churned")
        .groupBy("name", "score")
        .agg(expr("count_if(churned) AS gone"), expr("count_if(NOT churned) AS stayed"))
    )
    auc_sql = "try_divide(sum(gone * (running_stayed - stayed / 2)), sum(gone) * double(max(overall_stayed)))"
    aucs = (
        with_running_totals(class_counts, ["score"], ["name"], ["stayed"])
        .groupBy("name")
        .agg(expr(auc_sql))
    )
    errors = scores.selectExpr(
        "avg(pow(churn_probability - int(churned), 2)) AS squared_error",
        "var_pop(int(churned)) AS base_rate_squared_error",
    )
    return {**dict(aucs.collect()), **errors.first().asDict()}


def evaluate_value_forecast(forecast: DataFrame) -> dict:
    """Compute the mean squared log error of the forecast and of a baseline that repeats the previous period."""
    return (
        forecast.selectExpr(
            "avg(pow(log1p(predicted_revenue) - log1p(actual_revenue), 2)) AS log_squared_error",
            "avg(pow(log1p(baseline_revenue) - log1p(actual_revenue), 2)) AS baseline_log_squared_error",
        )
        .first()
        .asDict()
    )
