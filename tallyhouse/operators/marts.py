"""Gold tables by product, time and geography, each built only from silver.

``avg_order_value`` and ``avg_quantity_per_order`` are means per line, not per invoice. Distinct
counts are exact; Spark shuffles them by group and value together, so a skewed group is distributed
across all tasks.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_position,
    col,
    count,
    count_distinct,
    dense_rank,
    desc,
    expr,
    isnull,
    lag,
    lit,
    struct,
    xxhash64,
)

from tallyhouse.functions.dates import (
    DAY_NAMES,
    calendar_fields,
    calendar_window,
    day_of,
)
from tallyhouse.functions.labels import PRODUCT
from tallyhouse.functions.money import exact_price, rounded_ratio
from tallyhouse.operators.joins import join_with_bloom_filter, key_digest
from tallyhouse.operators.ordering import with_dense_ranks
from tallyhouse.sources.scratch import materialize

MOVING_AVERAGE_WINDOWS = (7, 30)

_SUMS = {
    "total_revenue": "sum(total_price)",
    "total_quantity": "sum(quantity)",
    "line_count": "count(*)",
}


def _sales_totals(lines: DataFrame, key: Sequence[str]) -> DataFrame:
    """Compute the totals shared by the time-based marts. Spark prunes those that a mart does not select.

    One aggregation with three distinct counts would expand every line into four rows. Here only orders are expanded.
    """
    sums = (expr(f"{expression} AS {name}") for name, expression in _SUMS.items())
    orders = lines.groupBy(*key, "invoice_no", "customer_id").agg(*sums)
    totals = orders.groupBy(*key).agg(
        *(F.sum(name).cast(orders.schema[name].dataType).alias(name) for name in _SUMS),
        expr("count(DISTINCT invoice_no) AS total_orders"),
        expr("count(DISTINCT customer_id) AS unique_customers"),
    )
    products = lines.select(*key, "stock_code").distinct()
    return _with_metric(totals, products, key, "count(stock_code) AS unique_products")


def _with_metric(
    totals: DataFrame, lines: DataFrame, key: Sequence[str], metric_sql: str
) -> DataFrame:
    """Add a metric from a separate aggregation of ``lines``, which Spark prunes if it is not selected."""
    # Joining on a struct is null-safe, because null fields compare as equal.
    join_key = struct(*key)
    metrics = lines.groupBy(join_key.alias("_group")).agg(expr(metric_sql))
    return (
        totals.withColumn("_group", join_key)
        .join(metrics, "_group", "left")
        .drop("_group")
    )


def _label(groups: DataFrame, key: Sequence[str]) -> Column:
    """Return a unique id for the rows of ``groups``: a hash of the key, or the key itself if hashes collide."""
    digest = xxhash64(key_digest(key), *map(isnull, key))
    return (
        digest
        if groups.groupBy(digest).count().where("count > 1").isEmpty()
        else struct(*key)
    )


def _product_totals(lines: DataFrame, key: Sequence[str]) -> DataFrame:
    """Compute product totals, shuffling only a compact group id and the customer id to count distinct customers.

    Nearly every line is a distinct order and customer for its product, so partial aggregation saves little.
    Silver has one line per invoice, product and customer, so the line count equals the order count, except
    for invoices shared by several customers. Their duplicates are counted separately and subtracted.
    """
    metrics = {
        "total_revenue": F.sum("total_price"),
        "total_quantity": F.sum("quantity"),
        "price_sum": F.sum(exact_price()),
        "line_count": count("*"),
        "numbered_lines": count("invoice_no"),
    }
    sums = materialize(
        lines.groupBy(*key).agg(
            *(metric.alias(name) for name, metric in metrics.items())
        )
    )
    group_id = _label(sums, key).alias("_label")
    customer_counts = lines.groupBy(group_id).agg(
        count_distinct("customer_id").alias("unique_customers")
    )
    totals = sums.select("*", group_id).join(customer_counts, "_label", "left")

    invoices = lines.groupBy("invoice_no").agg(
        expr("min(customer_id) < max(customer_id) AS is_shared")
    )
    shared = materialize(
        invoices.where("is_shared AND invoice_no IS NOT NULL").select("invoice_no")
    )
    duplicates_sql = "count(invoice_no) - count(DISTINCT invoice_no) AS repeats"
    totals = _with_metric(
        totals,
        join_with_bloom_filter(lines, shared, ["invoice_no"], "semi"),
        key,
        duplicates_sql,
    )
    return totals.withColumn(
        "total_orders", expr("numbered_lines - coalesce(repeats, 0)")
    )


def product_sales(silver: DataFrame) -> DataFrame:
    """Compute sales metrics per stock code and description, for product lines only. Reads ``silver`` four times."""
    key = ("stock_code", "description", "product_category")
    product_lines = silver.where(f"product_category = '{PRODUCT}'")
    return _product_totals(product_lines, key).select(
        *key,
        expr("total_quantity AS total_quantity_sold"),
        "total_revenue",
        "unique_customers",
        expr("total_orders AS unique_orders"),
        expr("line_count AS total_transactions"),
        rounded_ratio("price_sum", "line_count").alias("avg_unit_price"),
        rounded_ratio("total_quantity", "line_count").alias("avg_quantity_per_order"),
        rounded_ratio("total_revenue", "total_orders").alias("avg_revenue_per_order"),
    )


def product_performance(silver: DataFrame) -> DataFrame:
    """Return ``product_sales`` with rank columns added."""
    return with_product_ranks(product_sales(silver))


def with_product_ranks(sales: DataFrame) -> DataFrame:
    """Add dense ranks by revenue, quantity and unique customers; the highest value has rank 1."""
    ranks = {
        "revenue_rank": "-total_revenue",
        "quantity_rank": "-total_quantity_sold",
        "popularity_rank": "-unique_customers",
    }
    return with_dense_ranks(sales, ranks)


def hourly_totals(silver: DataFrame) -> DataFrame:
    """Aggregate sales by month, weekday and hour. Each row depends only on its own group's lines."""
    key = ("year", "month", "quarter", "day_name", "is_weekend", "hour")
    return _sales_totals(silver, key).select(
        *key,
        "total_revenue",
        "total_quantity",
        "total_orders",
        "unique_customers",
        "unique_products",
        rounded_ratio("total_revenue", "line_count").alias("avg_order_value"),
        rounded_ratio("total_revenue", "total_orders").alias("avg_basket_value"),
    )


def with_revenue_growth(hours: DataFrame) -> DataFrame:
    """Add ``revenue_growth``, which is a difference, not a rate.

    Each row is compared with the previous row ordered by year, month, hour and weekday, which is
    not the chronologically preceding period.
    """
    previous_revenue = lag("total_revenue").over(
        calendar_window("year", "month", "hour", "_weekday")
    )
    with_weekday = hours.withColumn(
        "_weekday", array_position(lit(list(DAY_NAMES)), col("day_name"))
    )
    return with_weekday.withColumn(
        "revenue_growth", col("total_revenue") - previous_revenue
    ).drop("_weekday")


def sales_timeseries(silver: DataFrame) -> DataFrame:
    """Compute sales per month, weekday and hour, with the change in revenue from row to row."""
    return with_revenue_growth(hourly_totals(silver))


def geographic_performance(silver: DataFrame) -> DataFrame:
    """Compute sales per country and month, with each country's dense ranks within the month."""
    key = ("country", "year", "month")
    month_window = Window.partitionBy("year", "month")
    return _sales_totals(silver, key).select(
        *key,
        "total_revenue",
        "total_quantity",
        "unique_customers",
        "total_orders",
        "unique_products",
        rounded_ratio("total_revenue", "line_count").alias("avg_order_value"),
        dense_rank()
        .over(month_window.orderBy(desc("total_revenue")))
        .alias("revenue_rank"),
        dense_rank()
        .over(month_window.orderBy(desc("unique_customers")))
        .alias("customer_rank"),
    )


def daily_totals(silver: DataFrame) -> DataFrame:
    """Aggregate sales by trading day. Each row depends only on that day's lines."""
    totals = _sales_totals(silver.withColumn("date", day_of()), ["date"]).select(
        "date",
        expr("total_revenue AS daily_revenue"),
        expr("total_quantity AS daily_quantity"),
        expr("total_orders AS daily_orders"),
        expr("unique_customers AS daily_customers"),
        expr("unique_products AS daily_products"),
        rounded_ratio("total_revenue", "line_count").alias("avg_order_value"),
        rounded_ratio("total_revenue", "unique_customers").alias(
            "revenue_per_customer"
        ),
    )
    return totals.withColumns(
        calendar_fields("date", "year", "month", "day_of_week", "is_weekend")
    )


def with_moving_averages(
    days: DataFrame, lengths: Sequence[int] = MOVING_AVERAGE_WINDOWS
) -> DataFrame:
    """Add trailing averages of revenue. Windows count trading days, so non-trading days extend the date range."""
    for length in lengths:
        window = calendar_window("date").rowsBetween(1 - length, 0)
        days = (
            days.withColumns(
                {
                    "_sum": F.sum("daily_revenue").over(window),
                    "_days": count("date").over(window),
                }
            )
            .withColumn(f"moving_avg_{length}_days", rounded_ratio("_sum", "_days"))
            .drop("_sum", "_days")
        )
    return days


def daily_metrics(
    silver: DataFrame, lengths: Sequence[int] = MOVING_AVERAGE_WINDOWS
) -> DataFrame:
    """Return one row per trading day, with moving averages of revenue."""
    return with_moving_averages(daily_totals(silver), lengths)
