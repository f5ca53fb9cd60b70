"""Metrics specific to the message feed: reporting latency and sales by channel."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import expr

from tallyhouse.functions.dates import (
    day_of,
    parse_invoice_time,
    epoch_minutes,
    week_start,
)
from tallyhouse.functions.money import ratio, rounded_ratio, total

# A message is late if it was sent more than 24 hours after the sale it reports.
IS_LATE = "sent_at > invoice_date + INTERVAL 24 HOURS"


def feed_timeliness(feed: DataFrame) -> DataFrame:
    """Count messages, duplicate deliveries, and undated, early and late messages per send date.

    Use these metrics to choose a watermark and to detect a failing producer.
    """
    messages = (
        feed.groupBy("message_id", "sent_at", "invoice_date")
        .agg(expr("count(*) AS deliveries"))
        .withColumn("invoice_date", parse_invoice_time("invoice_date"))
    )
    return messages.groupBy(day_of("sent_at").alias("sent_date")).agg(
        expr("count(*) AS message_count"),
        expr("sum(deliveries - 1) AS repeated_deliveries"),
        expr("count_if(invoice_date IS NULL) AS undated_messages"),
        expr("count_if(sent_at < invoice_date) AS early_messages"),
        expr(f"count_if({IS_LATE}) AS late_messages"),
        F.max(epoch_minutes("sent_at") - epoch_minutes("invoice_date")).alias(
            "max_delay_minutes"
        ),
    )


def channel_performance(silver: DataFrame) -> DataFrame:
    """Compute weekly sales and revenue share per ``order_channel``. Null is treated as a separate channel."""
    sales = silver.groupBy(week_start().alias("week_start"), "order_channel").agg(
        total("total_price").alias("total_revenue"),
        expr("count(DISTINCT invoice_no) AS total_orders"),
        expr("count(DISTINCT customer_id) AS unique_customers"),
    )
    share = ratio("total_revenue", "sum(total_revenue) OVER (PARTITION BY week_start)")
    return sales.withColumns(
        {
            "avg_basket_value": rounded_ratio("total_revenue", "total_orders"),
            "share": share,
        }
    )
