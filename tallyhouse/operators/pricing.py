"""Product pricing: outlier detection, price history, price-volume analysis and elasticity."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql.functions import add_months, asc_nulls_last, expr, lag

from tallyhouse.functions.dates import calendar_window, day_of, month_start, week_start
from tallyhouse.functions.money import exact_price, rounded_ratio, total
from tallyhouse.operators.joins import join_null_safe, broadcast_if_small
from tallyhouse.operators.ordering import with_running_totals
from tallyhouse.operators.series import fill_gaps, build_validity_periods
from tallyhouse.operators.silver import LINE_KEY, filter_product_lines


def price_outliers(silver: DataFrame, factor: int = 5, min_lines: int = 5) -> DataFrame:
    """Return lines priced at least ``factor`` times above or below their product's median.

    The exact lower median is computed from a price histogram, which avoids sorting the lines of
    high-volume products. ``silver`` is read twice, so pass a stored or materialized table.
    """
    lines = filter_product_lines(silver).withColumn("price", exact_price())
    histogram = lines.groupBy("stock_code", "price").agg(expr("count(*) AS lines"))
    medians = (
        with_running_totals(
            histogram, [asc_nulls_last("price")], ["stock_code"], ["lines"]
        )
        .where(
            "2 * running_lines >= overall_lines AND 2 * (running_lines - lines) < overall_lines"
        )
        .where(f"overall_lines >= {min_lines} AND price > 0")
        .selectExpr("stock_code", "price AS median_price")
    )
    direction = f"""
        CASE WHEN price >= {factor} * median_price THEN 'high' WHEN {factor} * price <= median_price THEN 'low' END"""
    return (
        join_null_safe(lines, broadcast_if_small(medians), ["stock_code"])
        .selectExpr(
            *LINE_KEY,
            "invoice_date",
            "unit_price",
            "median_price",
            f"{direction} AS direction",
        )
        .where("direction IS NOT NULL")
    )


def price_history(silver: DataFrame) -> DataFrame:
    """Build validity periods for each product's most frequent daily price. Ties go to the higher price."""
    daily_prices = (
        filter_product_lines(silver)
        .groupBy("stock_code", day_of().alias("day"), exact_price().alias("price"))
        .agg(expr("count(*) AS lines"))
        .groupBy("stock_code", "day")
        .agg(expr("max(struct(lines, price)).price AS unit_price"))
    )
    return build_validity_periods(
        daily_prices, ["stock_code"], "day", "unit_price"
    ).selectExpr(
        "stock_code",
        "valid_from",
        "valid_to",
        "unit_price",
        "previous_value AS previous_price",
        "run_length AS selling_days",
    )


def price_volume_bridge(silver: DataFrame) -> DataFrame:
    """Decompose the monthly change in product revenue into volume, price, and product entry and exit effects."""
    product_window = Window.partitionBy("stock_code").orderBy("month_start")
    product_months = (
        filter_product_lines(silver)
        .groupBy("stock_code", month_start().alias("month_start"))
        .agg(expr("sum(quantity) AS units"), total("total_price").alias("sales"))
        .withColumns(
            {
                "continues": lag("month_start")
                .over(product_window)
                .eqNullSafe(add_months("month_start", -1)),
                "old_units": lag("units").over(product_window),
                "old_sales": lag("sales").over(product_window),
            }
        )
        .withColumn("at_old_price", rounded_ratio("units * old_sales", "old_units"))
    )
    monthly_effects = product_months.groupBy("month_start").agg(
        total("at_old_price - CAST(old_sales AS decimal(30,2))", "continues").alias(
            "volume_effect"
        ),
        total("CAST(sales AS decimal(30,2)) - at_old_price", "continues").alias(
            "price_effect"
        ),
        total("sales", "NOT continues").alias("entering_revenue"),
        total("old_sales", "continues").alias("continued_revenue"),
        total("sales").alias("revenue"),
    )
    return (
        fill_gaps(monthly_effects, "month_start", "1 MONTH")
        .withColumn(
            "previous_revenue", lag("revenue").over(calendar_window("month_start"))
        )
        .where("previous_revenue IS NOT NULL")
        .selectExpr(
            "month_start",
            "previous_revenue",
            "volume_effect",
            "price_effect",
            "entering_revenue",
            "previous_revenue - continued_revenue AS leaving_revenue",
            "revenue",
        )
    )


def price_elasticity(silver: DataFrame, min_weeks: int = 8) -> DataFrame:
    """Estimate each product's elasticity as the least-squares slope of log weekly units on log weekly price."""
    weekly_sales = (
        filter_product_lines(silver)
        .groupBy("stock_code", week_start().alias("week"))
        .agg(expr("sum(quantity) AS units"), expr("sum(total_price) AS sales"))
        .withColumn("price", rounded_ratio("sales", "units"))
        .where("price > 0")
    )
    regressions = weekly_sales.groupBy("stock_code").agg(
        expr("count(*) AS week_count"),
        expr("min(price) AS min_price"),
        expr("max(price) AS max_price"),
        expr(
            "if(min(units) = max(units), 0D, regr_slope(ln(units), ln(price))) AS elasticity"
        ),
    )
    return regressions.where(f"week_count >= {min_weeks} AND min_price < max_price")
