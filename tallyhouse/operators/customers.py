"""Customer purchase metrics over time. Customers are identified by ``customer_id``, regardless of country.

Lines are aggregated to customer-day or customer-month grain before any window partitioned by customer,
so the date range bounds the partition size even when the data is heavily skewed toward one customer.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, datediff, desc, expr, lag, lead

from tallyhouse.functions.dates import calendar_window, day_of, month_start
from tallyhouse.functions.labels import PRODUCT
from tallyhouse.functions.money import ratio, total
from tallyhouse.operators.ordering import (
    with_running_totals,
    tile_number,
    with_positions,
)
from tallyhouse.operators.series import fill_gaps
from tallyhouse.sources.scratch import materialize


def invoice_totals(silver: DataFrame) -> DataFrame:
    """Aggregate by invoice and customer, adding each customer's order sequence number and running value."""
    invoices = (
        silver.where("invoice_no IS NOT NULL")
        .groupBy("invoice_no", "customer_id")
        .agg(
            expr("min(invoice_date) AS invoice_date"),
            expr("count(*) AS line_count"),
            expr("sum(quantity) AS total_quantity"),
            total("total_price").alias("invoice_value"),
            total("total_price", f"product_category = '{PRODUCT}'").alias(
                "product_value"
            ),
            total("total_price", "product_category = 'Postage'").alias("postage_value"),
        )
    )
    # The number of invoices per customer is unbounded, so running totals are computed in chunks.
    history = with_running_totals(
        invoices, ["invoice_date", "invoice_no"], ["customer_id"], ["invoice_value"]
    )
    return history.selectExpr(
        *invoices.columns,
        "running_rows AS order_number",
        "running_invoice_value AS running_value",
    )


def _active_months(silver: DataFrame) -> DataFrame:
    return silver.groupBy("customer_id", month_start().alias("month_start")).agg(
        total("total_price").alias("revenue")
    )


def _purchase_days(silver: DataFrame) -> DataFrame:
    """Return each customer's distinct purchase days, with the ``gap`` in days to the next one."""
    days = silver.select("customer_id", day_of().alias("day")).distinct()
    next_day = lead("day").over(Window.partitionBy("customer_id").orderBy("day"))
    return days.withColumn("gap", datediff(next_day, "day"))


def cohort_retention(silver: DataFrame) -> DataFrame:
    """Compute monthly retention and revenue for cohorts defined by month of first purchase."""
    months_since = expr(
        "CAST(months_between(month_start, cohort_month) AS int) AS months_since"
    )
    return (
        _active_months(silver)
        .withColumn(
            "cohort_month", F.min("month_start").over(Window.partitionBy("customer_id"))
        )
        .groupBy("cohort_month", months_since)
        .agg(expr("count(*) AS active_customers"), expr("sum(revenue) AS revenue"))
        # The whole cohort is active in its first month, so the maximum is the cohort size.
        .withColumn(
            "cohort_size",
            F.max("active_customers").over(Window.partitionBy("cohort_month")),
        )
        .select(
            "cohort_month",
            "months_since",
            "cohort_size",
            "active_customers",
            "revenue",
            ratio("active_customers", "cohort_size").alias("retention"),
        )
    )


def growth_accounting(silver: DataFrame) -> DataFrame:
    """Split monthly customers and revenue into new, retained and reactivated, and count lapsed customers."""
    customer_window = Window.partitionBy("customer_id").orderBy("month_start")
    segments = {
        "new": "previous IS NULL",
        "retained": "previous = add_months(month_start, -1)",
        "reactivated": "previous < add_months(month_start, -1)",
    }
    monthly_totals = (
        _active_months(silver)
        .withColumn("previous", lag("month_start").over(customer_window))
        .groupBy("month_start")
        .agg(
            expr("count(*) AS active"),
            *(
                expr(f"count_if({condition}) AS {segment}_customers")
                for segment, condition in segments.items()
            ),
            *(
                total("revenue", condition).alias(f"{segment}_revenue")
                for segment, condition in segments.items()
            ),
        )
    )
    previous_active = lag("active", default=0).over(calendar_window("month_start"))
    return fill_gaps(monthly_totals, "month_start", "1 MONTH").select(
        "month_start",
        *(f"{segment}_customers" for segment in segments),
        (previous_active - col("retained_customers")).alias("lapsed_customers"),
        *(f"{segment}_revenue" for segment in segments),
    )


def repurchase_intervals(silver: DataFrame, overdue_factor: float = 2) -> DataFrame:
    """Summarise the gaps between each repeat customer's purchase days, and flag overdue customers."""
    customers = materialize(
        _purchase_days(silver)
        .groupBy("customer_id")
        .agg(
            expr("count(*) AS purchase_days"),
            expr("avg(gap) AS mean_gap"),
            expr("median(gap) AS median_gap"),
            expr("max(gap) AS max_gap"),
            expr("max(day) AS last_day"),
        )
    )
    latest_day = customers.agg(F.max("last_day")).scalar()
    return (
        customers.where("purchase_days > 1")
        .withColumn("days_since_last", datediff(latest_day, "last_day"))
        .withColumn(
            "is_overdue", col("days_since_last") > overdue_factor * col("median_gap")
        )
        .drop("last_day")
    )


def revenue_concentration(silver: DataFrame) -> DataFrame:
    """Compute revenue and its cumulative share per customer percentile, highest revenue first."""
    customers = silver.groupBy("customer_id").agg(total("total_price").alias("revenue"))
    percentiles = (
        with_positions(customers, [desc("revenue"), "customer_id"])
        .groupBy(tile_number(100).alias("top_percent"))
        .agg(
            expr("count(*) AS customer_count"),
            expr("sum(revenue) AS revenue"),
            expr("min(revenue) AS min_revenue"),
        )
    )
    # Unpartitioned windows are safe here: there are at most 100 rows.
    running_window = Window.orderBy("top_percent")
    full_window = running_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    sums = {
        "so_far": F.sum("revenue").over(running_window),
        "overall": F.sum("revenue").over(full_window),
    }
    share = ratio("so_far", "overall").alias("cumulative_share")
    return percentiles.withColumns(sums).select(*percentiles.columns, share)


def rolling_active_customers(
    silver: DataFrame, periods: Sequence[int] = (1, 7, 30, 90)
) -> DataFrame:
    """Compute the exact distinct customer count in each trailing period, for every calendar date.

    A purchase makes a customer active until the period ends or they buy again. A customer's
    intervals never overlap, so a running sum of starts minus ends gives the distinct count.
    """
    names = {
        days: f"active_{days}_{'day' if days == 1 else 'days'}" for days in periods
    }
    interval_ends = ", ".join(
        f"date_add(day, least(gap, {days})), {days}" for days in periods
    )
    daily_deltas = (
        _purchase_days(silver)
        .selectExpr(
            f"stack({len(periods) + 1}, day, 0, {interval_ends}) AS (date, ending)"
        )
        .groupBy("date")
        .agg(
            expr("count_if(ending = 0) AS buyers"),
            *(
                expr(f"count_if(ending = 0) - count_if(ending = {days}) AS {name}")
                for days, name in names.items()
            ),
        )
    )
    running_window = calendar_window("date")
    full_window = running_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    active_counts = fill_gaps(daily_deltas, "date").select(
        "date",
        *(F.sum(name).over(running_window).alias(name) for name in names.values()),
        expr("max(if(buyers > 0, date, NULL))").over(full_window).alias("last_sale"),
    )
    return active_counts.where("date <= last_sale").drop("last_sale")
