"""Revenue trends by country over calendar periods, and subtotals for dashboards."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import array, expr, lag, row_number, sort_array, year

from tallyhouse.functions.dates import day_of, month_start
from tallyhouse.functions.money import ratio, rounded_ratio, total
from tallyhouse.operators.joins import union_by_name
from tallyhouse.sources.scratch import materialize


def revenue_cube(silver: DataFrame) -> DataFrame:
    """Compute all subtotals by country, month and category, with exact distinct counts.

    A built-in cube with three distinct counts would expand each line into 32 rows. Instead, lines are
    pre-aggregated to the distinct invoices, customers and products at the finest grain. These members
    are repartitioned by ID and rolled up within each partition, so the expanded rows are never shuffled.
    """
    rollup_flags = {
        "country": "all_countries",
        "month_start": "all_months",
        "product_category": "all_categories",
    }
    member_key = ("kind", "member")
    sums = (expr("sum(revenue) AS revenue"), expr("sum(units) AS units"))
    unpivot_expr = """
        stack(3, 'order', invoice_no, NULL, NULL,
                 'customer', CAST(customer_id AS string), total_price, quantity,
                 'product', stock_code, NULL, NULL) AS (kind, member, revenue, units)"""
    pre_aggregated = (
        silver.withColumn("month_start", month_start())
        .selectExpr(*rollup_flags, unpivot_expr)
        .groupBy(*rollup_flags, *member_key)
        .agg(*sums)
    )
    # An explicit partition count stops AQE from coalescing partitions based on their size before the explode.
    expanded = pre_aggregated.repartition(
        int(silver.sparkSession.conf.get("spark.sql.shuffle.partitions")), *member_key
    )
    for dimension, flag in rollup_flags.items():
        expanded = expanded.withColumn(flag, expr("explode(array(false, true))"))
        expanded = expanded.withColumn(
            dimension, expr(f"if({flag}, NULL, {dimension})")
        )
    rolled_up = expanded.groupBy(
        *rollup_flags, *rollup_flags.values(), *member_key
    ).agg(*sums)
    return rolled_up.groupBy(*rollup_flags, *rollup_flags.values()).agg(
        expr("sum(revenue) AS total_revenue"),
        expr("sum(units) AS total_quantity"),
        expr("count(if(kind = 'order', member, NULL)) AS total_orders"),
        expr("count(if(kind = 'customer', member, NULL)) AS unique_customers"),
        expr("count(if(kind = 'product', member, NULL)) AS unique_products"),
    )


def country_days(silver: DataFrame) -> DataFrame:
    """Return daily revenue per country over the dataset's full date range, zero-filling days without sales."""
    revenue = total("total_price").alias("revenue")
    sales = materialize(silver.groupBy("country", day_of().alias("date")).agg(revenue))
    all_dates = sales.agg(expr("sequence(min(date), max(date))")).scalar()
    date_spine = sales.select("country").distinct().withColumn("dates", all_dates)
    dense_sales = union_by_name(
        sales, date_spine.selectExpr("country", "explode(dates) AS date")
    )
    return dense_sales.groupBy("country", "date").agg(
        total("revenue").cast("decimal(30,2)").alias("revenue")
    )


def calendar_trend(days: DataFrame, lengths: Sequence[int] = (7, 30)) -> DataFrame:
    """Add calendar-day moving averages and year-to-date revenue to the output of ``country_days``."""
    country_window = Window.partitionBy("country").orderBy("date")
    sums = {
        f"sum_{length}": F.sum("revenue").over(
            country_window.rowsBetween(1 - length, 0)
        )
        for length in lengths
    }
    ytd_window = Window.partitionBy("country", year("date")).orderBy("date")
    return days.withColumns(
        {**sums, "day_no": row_number().over(country_window)}
    ).select(
        *days.columns,
        *(
            rounded_ratio(f"sum_{n}", f"least(day_no, {n})").alias(f"avg_{n}_days")
            for n in lengths
        ),
        F.sum("revenue").over(ytd_window).alias("year_to_date"),
    )


def revenue_anomalies(days: DataFrame, weeks: int = 8, factor: int = 2) -> DataFrame:
    """Return the ``country_days`` rows whose revenue spikes or drops by a factor of at least ``factor``.

    The baseline is the median revenue for the same weekday over the previous ``weeks`` weeks.
    """
    country_window = Window.partitionBy("country").orderBy("date")
    weekly_lags = array(
        *(lag("revenue", 7 * week).over(country_window) for week in range(1, weeks + 1))
    )
    direction = f"""
        CASE WHEN revenue >= {factor} * usual_revenue THEN 'spike'
             WHEN {factor} * revenue <= usual_revenue THEN 'drop' END"""
    return (
        days.withColumn("earlier", sort_array(weekly_lags))
        # Nulls sort first, so this excludes days with an incomplete lookback window.
        .where("earlier[0] IS NOT NULL")
        .withColumn(
            "usual_revenue",
            expr(f"(earlier[{(weeks - 1) // 2}] + earlier[{weeks // 2}]) / 2"),
        )
        .selectExpr(
            "country", "date", "revenue", "usual_revenue", f"{direction} AS direction"
        )
        .where("usual_revenue > 0 AND direction IS NOT NULL")
    )


def period_growth(geography: DataFrame) -> DataFrame:
    """Compute month-over-month and year-over-year revenue growth per country and calendar month."""
    month_window = Window.partitionBy("country").orderBy(expr("year * 12 + month"))
    month_offsets = {"month": 1, "year": 12}
    prior_cols = {
        f"previous_{period}_revenue": F.max("total_revenue").over(
            month_window.rangeBetween(-offset, -offset)
        )
        for period, offset in month_offsets.items()
    }
    growth_cols = {
        f"{period}_growth": ratio(
            f"total_revenue - previous_{period}_revenue", f"previous_{period}_revenue"
        )
        for period in month_offsets
    }
    return (
        geography.select("country", "year", "month", "total_revenue")
        .withColumns(prior_cols)
        .withColumns(growth_cols)
    )
