"""Streaming alerts for products returned shortly after purchase."""

from __future__ import annotations

from datetime import date, timedelta

from pyspark.sql import DataFrame
from pyspark.sql.streaming import DataStreamWriter

from tallyhouse.functions.dates import day_of
from tallyhouse.operators.cleaning import clean_movements
from tallyhouse.operators.feed import IS_LATE
from tallyhouse.operators.joins import join_null_safe, broadcast_if_small, union_by_name
from tallyhouse.operators.returns import find_returns_within
from tallyhouse.sources.deliveries import append_once
from tallyhouse.sources.tables import Table
from tallyhouse.sources.warehouse import Partition, Warehouse, partition_filter
from tallyhouse.streaming.sinks import for_each_batch

ALERTS = Table("quick_returns", ("day",))
MOVEMENTS = Table("timely_movements", ("day",), internal=True)

_PURCHASE_KEY = ("customer_id", "stock_code")


def quick_returns(
    feed: DataFrame, warehouse: Warehouse, days: int = 7
) -> DataStreamWriter:
    """Emit an alert for each return within ``days`` of a purchase, regardless of arrival order.

    Messages sent more than a day late are ignored. Each micro-batch recomputes alerts for its customers
    and products, on its dates and the following ``days``, and reads only the lookback window needed.
    """

    def process_batch(batch_df: DataFrame, _: int) -> None:
        affected_days = append_once(warehouse, MOVEMENTS, batch_df)
        affected_keys = broadcast_if_small(batch_df.select(*_PURCHASE_KEY).distinct())
        window_movements = join_null_safe(
            warehouse.read(
                MOVEMENTS, _expand_day_partitions(affected_days, -days, days)
            ),
            affected_keys,
            _PURCHASE_KEY,
            "semi",
        )
        alerts = find_returns_within(window_movements, hours=24 * days).selectExpr(
            "message_id",
            "customer_id",
            "stock_code",
            "invoice_date AS return_date",
            "quantity AS returned_quantity",
            "sale_count",
            "last_sale_date",
            "day",
        )
        warehouse.prepare(ALERTS, like=alerts)
        alert_partitions = _expand_day_partitions(affected_days, 0, days)
        unchanged_alerts = join_null_safe(
            warehouse.read(ALERTS, alert_partitions),
            affected_keys,
            _PURCHASE_KEY,
            "anti",
        )
        warehouse.replace_partitions(
            ALERTS,
            union_by_name(
                unchanged_alerts,
                alerts.where(partition_filter(ALERTS, alert_partitions)),
            ),
        )

    movements = (
        clean_movements(feed)
        .where(f"stock_code IS NOT NULL AND NOT ({IS_LATE})")
        .withColumn("day", day_of())
        .select(
            "message_id",
            "customer_id",
            "stock_code",
            "invoice_date",
            "quantity",
            "is_return",
            "day",
        )
    )
    return for_each_batch(movements, warehouse, "quick_returns", process_batch)


def _expand_day_partitions(
    days: set[Partition], start_offset: int, end_offset: int
) -> set[Partition]:
    """Expand each day partition over the inclusive range of day offsets, clamped to valid dates."""
    return {
        (day + timedelta(offset),)
        for (day,) in days
        for offset in range(
            max(start_offset, (date.min - day).days),
            min(end_offset, (date.max - day).days) + 1,
        )
    }
