"""Streaming updates to the bronze, silver and daily tables. Messages are never dropped for arriving late."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.streaming import DataStreamWriter

from tallyhouse.functions.dates import week_start
from tallyhouse.operators.cleaning import clean_transactions, get_rejected_lines
from tallyhouse.plans.incremental import catch_up, merge_delivery
from tallyhouse.session import run_concurrently
from tallyhouse.sources.deliveries import append_once
from tallyhouse.sources.inputs import LINE_COLUMNS
from tallyhouse.sources.tables import DAYS, Table
from tallyhouse.sources.warehouse import Warehouse
from tallyhouse.streaming.sinks import for_each_batch

BRONZE_MESSAGES = Table("bronze_messages", ("sent_week",))
REJECTED_MESSAGES = Table("rejected_messages", ("sent_week",))


def bronze_ingest(feed: DataFrame, warehouse: Warehouse) -> DataStreamWriter:
    """Append valid messages to bronze and quarantine invalid ones with rejection reasons, skipping duplicates."""

    def process_batch(batch_df: DataFrame, _: int) -> None:
        columns = (
            "message_id",
            "sent_at",
            *LINE_COLUMNS,
            "total_price",
            "order_channel",
            "sent_week",
        )
        run_concurrently(
            warehouse.spark,
            lambda: append_once(
                warehouse,
                BRONZE_MESSAGES,
                clean_transactions(batch_df).select(*columns),
            ),
            lambda: append_once(
                warehouse, REJECTED_MESSAGES, get_rejected_lines(batch_df)
            ),
        )

    return for_each_batch(
        feed.withColumn("sent_week", week_start("sent_at")),
        warehouse,
        "bronze_ingest",
        process_batch,
    )


def silver_upsert(feed: DataFrame, warehouse: Warehouse) -> DataStreamWriter:
    """Upsert incoming invoice lines into silver, with corrections replacing earlier versions."""

    def process_batch(batch_df: DataFrame, _: int) -> None:
        merge_delivery(warehouse, batch_df)

    return for_each_batch(feed, warehouse, "silver_upsert", process_batch)


def daily_metrics(feed: DataFrame, warehouse: Warehouse) -> DataStreamWriter:
    """Upsert incoming invoice lines into silver and refresh the daily table. Use instead of ``silver_upsert``.

    A streaming aggregation cannot do this, because a correction retracts a line from its day's
    distinct counts.
    """

    def process_batch(batch_df: DataFrame, _: int) -> None:
        merge_delivery(warehouse, batch_df)
        catch_up(warehouse, [DAYS])

    return for_each_batch(feed, warehouse, "daily_metrics", process_batch)
