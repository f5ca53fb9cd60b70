"""Streaming revenue by hour and by customer segment. Each message is counted once, including corrections."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr
from pyspark.sql.streaming import DataStreamWriter

from tallyhouse.functions.dates import (
    calendar_fields,
    day_of,
    hour_start,
    is_on_days,
    week_start,
)
from tallyhouse.functions.labels import UNSCORED_SEGMENT
from tallyhouse.functions.money import line_total
from tallyhouse.operators.cleaning import clean_transactions
from tallyhouse.operators.feed import IS_LATE
from tallyhouse.operators.joins import join_null_safe, broadcast_if_small, union_by_name
from tallyhouse.operators.rfm import CUSTOMER_KEY
from tallyhouse.sources.deliveries import append_once
from tallyhouse.sources.tables import BY_MONTH, CUSTOMERS, Table
from tallyhouse.sources.warehouse import Partition, Warehouse
from tallyhouse.streaming.sinks import for_each_batch

HOURLY_REVENUE = Table("hourly_revenue", BY_MONTH)
LATE_MESSAGES = Table("late_messages", ("sent_week",))
TIMELY_SALES = Table("timely_sales", ("date",), internal=True)
SEGMENT_SALES = Table("segment_sales", ("date",), internal=True)
SEGMENT_REVENUE = Table("daily_segment_revenue", BY_MONTH)


def _prepare_sales(feed: DataFrame) -> DataFrame:
    month_columns = calendar_fields("invoice_date", *BY_MONTH)
    return clean_transactions(feed).withColumns(
        {"total_price": line_total(), "date": day_of(), **month_columns}
    )


def hourly_revenue(feed: DataFrame, warehouse: Warehouse) -> DataStreamWriter:
    """Aggregate revenue by sale hour and country, routing messages sent over a day late to a separate table.

    Deduplicates against stored sales instead of using a watermark: a single producer with clock skew
    could advance the watermark past all other producers' messages.
    """

    def aggregate_by_hour(sales: DataFrame) -> DataFrame:
        return sales.groupBy(*BY_MONTH, "hour_start", "country").agg(
            expr("count(*) AS line_count"),
            expr("sum(quantity) AS total_quantity"),
            expr("sum(total_price) AS revenue"),
        )

    def process_batch(batch_df: DataFrame, _: int) -> None:
        append_once(
            warehouse,
            LATE_MESSAGES,
            batch_df.where(IS_LATE).withColumn("sent_week", week_start("sent_at")),
        )
        sales = batch_df.where(f"NOT ({IS_LATE})").select(
            "message_id",
            hour_start().alias("hour_start"),
            "country",
            "quantity",
            "total_price",
            *BY_MONTH,
            "date",
        )
        affected_days = append_once(warehouse, TIMELY_SALES, sales)
        _overwrite_days(
            warehouse,
            HOURLY_REVENUE,
            "hour_start",
            affected_days,
            aggregate_by_hour(warehouse.read(TIMELY_SALES, affected_days)),
        )

    return for_each_batch(
        _prepare_sales(feed), warehouse, "hourly_revenue", process_batch
    )


def segment_revenue(feed: DataFrame, warehouse: Warehouse) -> DataStreamWriter:
    """Aggregate daily revenue by the segments in the warehouse's customer table.

    Each sale keeps the segment assigned at ingestion. Days affected by a micro-batch are reaggregated
    from stored sales, which keeps the distinct buyer count exact.
    """

    def aggregate_by_segment(sales: DataFrame) -> DataFrame:
        return sales.groupBy(*BY_MONTH, "date", "customer_segment").agg(
            expr("count(*) AS line_count"),
            expr("sum(total_price) AS revenue"),
            expr("count(DISTINCT customer_id) AS buyers"),
        )

    def process_batch(batch_df: DataFrame, _: int) -> None:
        affected_days = append_once(
            warehouse,
            SEGMENT_SALES,
            _with_segments(batch_df, warehouse.read(CUSTOMERS)),
        )
        _overwrite_days(
            warehouse,
            SEGMENT_REVENUE,
            "date",
            affected_days,
            aggregate_by_segment(warehouse.read(SEGMENT_SALES, affected_days)),
        )

    sales = _prepare_sales(feed).select(
        "message_id", *CUSTOMER_KEY, "total_price", "date", *BY_MONTH
    )
    return for_each_batch(sales, warehouse, "segment_revenue", process_batch)


def _overwrite_days(
    warehouse: Warehouse,
    table: Table,
    time_column: str,
    days: set[Partition],
    updates_df: DataFrame,
) -> None:
    """In a month-partitioned table, replace rows whose ``time_column`` falls on ``days`` with ``updates_df``."""
    warehouse.prepare(table, like=updates_df)
    if days:
        existing_df = warehouse.read(table, {(day.year, day.month) for (day,) in days})
        warehouse.replace_partitions(
            table,
            union_by_name(
                existing_df.where(~is_on_days(time_column, [day for (day,) in days])),
                updates_df,
            ),
        )


def _with_segments(sales: DataFrame, customers: DataFrame) -> DataFrame:
    """Add customer segments to sales. Semi-joining on buyer IDs first avoids shuffling the whole customer table."""
    buyer_ids = broadcast_if_small(sales.select("customer_id").distinct())
    segments = customers.join(buyer_ids, "customer_id", "semi").select(
        *CUSTOMER_KEY, "customer_segment"
    )
    return join_null_safe(sales, segments, CUSTOMER_KEY, "left").fillna(
        {"customer_segment": UNSCORED_SEGMENT}
    )
