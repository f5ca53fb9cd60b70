"""Test data builders for synthetic invoice lines and feed messages."""

from __future__ import annotations

from datetime import datetime, timedelta
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession

from tallyhouse.operators.cleaning import clean_transactions
from tallyhouse.operators.silver import to_silver
from tallyhouse.sources.inputs import FEED_SCHEMA

LINE_ARROW_SCHEMA = pa.schema(
    {
        "invoice_no": pa.string(),
        "stock_code": pa.string(),
        "description": pa.string(),
        "quantity": pa.int32(),
        "invoice_date": pa.string(),
        "unit_price": pa.float64(),
        "customer_id": pa.float64(),
        "country": pa.string(),
    }
)
FEED_ARROW_SCHEMA = pa.schema(
    [
        ("message_id", pa.int64()),
        ("sent_at", pa.timestamp("us")),
        *LINE_ARROW_SCHEMA,
        ("order_channel", pa.string()),
    ]
)


def make_line(
    invoice_no="1",
    code="100",
    when="1/15/2024 10:00",
    *,
    quantity=1,
    price=2.5,
    customer=1,
    **overrides,
) -> dict:
    """Build a raw invoice line with valid defaults that the arguments can override."""
    return {
        "invoice_no": invoice_no,
        "stock_code": code,
        "description": "BLUE MUG",
        "quantity": quantity,
        "invoice_date": (
            f"{when:%m/%d/%Y %H:%M}" if isinstance(when, datetime) else when
        ),
        "unit_price": price,
        "customer_id": customer,
        "country": "Aland",
        **overrides,
    }


def make_message(
    message_id: int,
    raw_line: dict,
    delay=timedelta(minutes=5),
    sent_at=None,
    channel=None,
) -> dict:
    """Wrap ``raw_line`` in a feed message. ``sent_at`` defaults to the invoice time plus ``delay``."""
    sent_at = (
        sent_at or datetime.strptime(raw_line["invoice_date"], "%m/%d/%Y %H:%M") + delay
    )
    return {
        "message_id": message_id,
        "sent_at": sent_at,
        **raw_line,
        "order_channel": channel,
    }


def make_df(spark: SparkSession, rows: list[tuple], *columns: str) -> DataFrame:
    return spark.createDataFrame(pa.table(dict(zip(columns, map(list, zip(*rows))))))


def make_raw_df(spark: SparkSession, rows: list[dict]) -> DataFrame:
    return spark.createDataFrame(pa.Table.from_pylist(rows, LINE_ARROW_SCHEMA))


def make_feed_df(spark: SparkSession, rows: list[dict]) -> DataFrame:
    return spark.createDataFrame(
        pa.Table.from_pylist(rows, FEED_ARROW_SCHEMA), FEED_SCHEMA
    ).coalesce(1)


def make_silver_df(spark: SparkSession, rows: list[dict]) -> DataFrame:
    return to_silver(clean_transactions(make_raw_df(spark, rows)))


def write_lines(path: Path, rows: list[dict]) -> str:
    pq.write_table(pa.Table.from_pylist(rows, LINE_ARROW_SCHEMA), path)
    return str(path)


def list_data_files(table_path: str) -> set[str]:
    """Return the paths of a table's data files, relative to its folder."""
    folder = Path(table_path.removeprefix("file:"))
    return {str(path.relative_to(folder)) for path in folder.rglob("part-*")}
