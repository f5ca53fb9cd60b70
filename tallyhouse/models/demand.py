"""Weekly product demand forecasts using exponential smoothing and a seasonal factor from the previous year.

Most products sell too rarely to estimate their own seasonality, so one factor is computed across all
products. Smoothing is a weighted sum, so it takes a single aggregation instead of a model per product.
"""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql.functions import array, expr

from tallyhouse.functions.dates import day_of
from tallyhouse.functions.money import total
from tallyhouse.models.base import DECIMALS, days_before_latest
from tallyhouse.operators.silver import filter_product_lines
from tallyhouse.sources.scratch import materialize

_WEEKS_PER_YEAR = 52


def forecast_demand(
    silver: DataFrame,
    cutoff: date | None = None,
    horizon_weeks: int = 4,
    decay: float = 0.9,
    bulk_stddevs: float = 4,
    max_seasonal_factor: float = 4,
) -> DataFrame:
    """Forecast weekly units per product for ``horizon_weeks`` after ``cutoff``, using sales through that date.

    The default cutoff holds out the last ``horizon_weeks`` as a test set. ``baseline_quantity`` is the quantity
    sold in the week ending at the cutoff. Each earlier week has ``decay`` times the weight of the next.

    Args:
        bulk_stddevs: For forecasting, line quantities are capped at this many standard deviations
            above the mean, on a log scale. One-off bulk orders are poor predictors of future demand.
        max_seasonal_factor: Maximum factor by which seasonality scales the forecast up or down; 1 disables it.
            Seasonality needs a year plus twice ``horizon_weeks`` of history; otherwise the factor is 1.
    """
    grouped_lines = silver.groupBy(
        "stock_code", "product_category", day_of().alias("day"), "quantity"
    )
    sales = materialize(grouped_lines.agg(expr("count(*) AS lines")))
    cutoff = cutoff or days_before_latest(sales, "day", 7 * horizon_weeks)
    product_sales = filter_product_lines(sales).withColumn(
        "age", expr(f"floor(datediff(DATE '{cutoff}', day) / 7)")
    )
    bulk_threshold = _compute_bulk_threshold(
        product_sales.where("age >= 0"), bulk_stddevs
    )
    product_sales = product_sales.withColumn(
        "regular", expr(f"lines * least(quantity, {bulk_threshold})")
    )
    seasonal_factor = min(
        max(
            _compute_seasonal_factor(
                product_sales.where("age >= 0"), horizon_weeks, decay
            ),
            1 / max_seasonal_factor,
        ),
        max_seasonal_factor,
    )

    # Normalize the weights, which sum to less than 1 for new products. Two extra zero-sales weeks damp early spikes.
    level_sql = f"sum(if(age >= 0, regular * pow({decay}, age), 0)) * {1 - decay} / (1 - pow({decay}, max(age) + 3))"
    products = product_sales.groupBy("stock_code").agg(
        expr("max(age) AS first_week"),
        array(
            *(
                total("lines * quantity", f"age = {-week}")
                for week in range(1, horizon_weeks + 1)
            )
        ).alias("actuals"),
        total("lines * quantity", "age = 0").alias("baseline_quantity"),
        expr(
            f"if(max(age) >= 0, round({seasonal_factor}D * {level_sql}, 6), NULL) AS forecast_quantity"
        ),
    )
    return (
        products.where("first_week >= 0")
        .selectExpr("*", "posexplode(actuals) AS (week, actual_quantity)")
        .selectExpr(
            "stock_code",
            "week + 1 AS week_no",
            "actual_quantity",
            "baseline_quantity",
            "forecast_quantity",
        )
    )


def _compute_bulk_threshold(history: DataFrame, num_stddevs: float) -> int:
    mean_sql = "sum(lines * ln(quantity)) / sum(lines)"
    variance_sql = (
        f"sum(lines * pow(ln(quantity), 2)) / sum(lines) - pow({mean_sql}, 2)"
    )
    threshold_sql = (
        f"round(exp({mean_sql} + {num_stddevs} * sqrt(greatest({variance_sql}, 0))))"
    )
    return history.selectExpr(
        f"CAST(least({threshold_sql}, 2147483647) AS int)"
    ).first()[0]


def _compute_seasonal_factor(
    history: DataFrame, horizon_weeks: int, decay: float
) -> float:
    """Return last year's ratio of mean demand over the horizon to the smoothed level, or 1 if history is insufficient."""
    prior_year = history.selectExpr("regular", f"age - {_WEEKS_PER_YEAR} AS age").where(
        f"age >= {-horizon_weeks}"
    )
    horizon_mean, weighted_sum, max_age = prior_year.selectExpr(
        f"sum(if(age < 0, regular, 0)) / {horizon_weeks}",
        f"sum(if(age >= 0, regular * pow({decay}, age), 0))",
        "max(age)",
    ).first()
    if not horizon_mean or not weighted_sum or max_age < 2 * horizon_weeks:
        return 1.0
    level = weighted_sum * (1 - decay) / (1 - decay ** (max_age + 1))
    return round(horizon_mean / level, DECIMALS)


def evaluate_demand_forecast(forecast: DataFrame) -> dict:
    """Return the sum of squared errors for the forecast, a naive last-week baseline and an all-zero baseline."""
    errors = forecast.selectExpr(
        "sum(pow(actual_quantity - forecast_quantity, 2)) AS squared_error",
        "sum(pow(actual_quantity - baseline_quantity, 2)) AS last_week_squared_error",
        "sum(pow(actual_quantity, 2)) AS zero_squared_error",
    )
    return errors.first().asDict()
