"""Product returns, which are excluded from the sales layers.

These functions operate on *movements*: a single table of sales and returns, both with positive
amounts and distinguished by the ``is_return`` flag.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import expr, last

from tallyhouse.functions.dates import epoch_minutes
from tallyhouse.functions.money import ratio, total
from tallyhouse.operators.cleaning import clean_movements
from tallyhouse.operators.joins import join_null_safe, broadcast_if_small, union_by_name
from tallyhouse.operators.silver import LINE_KEY, to_silver
from tallyhouse.sources.scratch import materialize

_PURCHASE_KEY = ("customer_id", "stock_code")


def silver_movements(raw: DataFrame) -> DataFrame:
    """Validate, deduplicate and price sales and returns in one scan, using the silver layer's rules."""
    return to_silver(clean_movements(raw), key=(*LINE_KEY, "is_return"))


def _filter_sales_with_returns(movements: DataFrame, returns: DataFrame) -> DataFrame:
    """Keep sales with a return for the same customer and product. Most have none, so this shrinks later shuffles."""
    sales = movements.where("NOT is_return AND stock_code IS NOT NULL")
    return join_null_safe(
        sales,
        broadcast_if_small(returns.select(*_PURCHASE_KEY).distinct()),
        _PURCHASE_KEY,
        "semi",
    )


def match_returns(movements: DataFrame) -> DataFrame:
    """Match each return to the customer's latest purchase of that product at or before it (an as-of join).

    Sales and returns are unioned into a timeline per customer and product with one row per minute,
    and the latest sale is forward-filled. This avoids joining each return to every earlier sale.
    """
    timeline_key = (*_PURCHASE_KEY, "invoice_date")
    returns = materialize(
        movements.where("is_return").select(
            *LINE_KEY, "invoice_date", "quantity", "total_price"
        )
    )
    sales = _filter_sales_with_returns(movements, returns).selectExpr(
        *timeline_key,
        "struct(invoice_no IS NULL AS unnumbered, invoice_no, invoice_date, quantity) AS sale",
    )
    timeline = (
        union_by_name(sales, returns.selectExpr(*timeline_key, "true AS is_return"))
        .groupBy(*timeline_key)
        .agg(expr("min(sale) AS sale"), expr("max(is_return) AS has_return"))
    )
    window = Window.partitionBy(*_PURCHASE_KEY).orderBy("invoice_date")
    latest_sales = timeline.withColumn(
        "sale", last("sale", ignorenulls=True).over(window)
    ).where("has_return")
    status = "CASE WHEN sale IS NULL THEN 'unmatched' WHEN quantity > sale.quantity THEN 'excess' ELSE 'matched' END"
    return join_null_safe(returns, latest_sales, timeline_key, "left").selectExpr(
        *LINE_KEY,
        "invoice_date AS return_date",
        "quantity AS returned_quantity",
        "total_price AS returned_value",
        "sale.invoice_no AS sale_invoice_no",
        "sale.invoice_date AS sale_date",
        "sale.quantity AS sale_quantity",
        "datediff(invoice_date, sale.invoice_date) AS days_to_return",
        f"{status} AS match_status",
    )


def find_returns_within(movements: DataFrame, hours: int) -> DataFrame:
    """Find returns made 0 to ``hours`` hours, inclusive, after the customer bought the same product.

    Adds ``sale_count`` and ``last_sale_date``. Each sale emits +1 at its own minute and -1 when its
    interval expires. A running sum of these deltas is linear, whereas a range join would be quadratic.
    """
    timeline_key = (*_PURCHASE_KEY, "minute")
    events = movements.withColumn("minute", epoch_minutes())
    returns = events.where("is_return")
    sale_deltas = _filter_sales_with_returns(events, returns).selectExpr(
        *_PURCHASE_KEY,
        "invoice_date AS sold_at",
        f"stack(2, minute, 1, minute + {60 * hours + 1}, -1) AS (minute, step)",
    )
    timeline = (
        union_by_name(sale_deltas, returns.select(*timeline_key, "is_return"))
        .groupBy(*timeline_key)
        .agg(
            expr("sum(step) AS step"),
            expr("max(sold_at) AS sold_at"),
            expr("max(is_return) AS has_return"),
        )
    )
    window = Window.partitionBy(*_PURCHASE_KEY).orderBy("minute")
    running_aggs = {
        "sale_count": F.sum("step").over(window),
        "last_sale_date": F.max("sold_at").over(window),
    }
    matches = (
        timeline.withColumns(running_aggs)
        .where("has_return AND sale_count > 0")
        .select(*timeline_key, "sale_count", "last_sale_date")
    )
    return join_null_safe(returns, matches, timeline_key).drop("minute")


def net_revenue(movements: DataFrame) -> DataFrame:
    """Compute revenue net of returns and the unit return rate for each stock code."""
    products = movements.groupBy("stock_code").agg(
        total("quantity", "NOT is_return").alias("sold_quantity"),
        total("total_price", "NOT is_return").alias("gross_revenue"),
        total("quantity", "is_return").alias("returned_quantity"),
        total("total_price", "is_return").alias("returned_value"),
    )
    return products.select(
        "*",
        expr("gross_revenue - returned_value AS net_revenue"),
        ratio("returned_quantity", "sold_quantity").alias("return_rate"),
    )
