"""Definitions and storage layouts of the warehouse's batch tables."""

from __future__ import annotations

from dataclasses import dataclass

BY_YEAR = ("year",)
BY_MONTH = ("year", "month")


@dataclass(frozen=True)
class Table:
    """A warehouse table definition.

    Attributes:
        name: The table's folder name in the warehouse and its SQL name.
        partition_by: Calendar columns to partition by.
        stamped: Whether each row has a ``created_at`` load timestamp.
        keeps_columns: Whether existing columns missing from a load are retained and filled with nulls.
        internal: Whether the table only holds job state and is therefore not registered for SQL queries.
    """

    name: str
    partition_by: tuple[str, ...] = ()
    stamped: bool = False
    keeps_columns: bool = False
    internal: bool = False


RAW = Table("raw_transactions")
MALFORMED = Table("malformed_records")
REJECTED = Table("rejected_lines")

BRONZE = Table("bronze_transactions", keeps_columns=True)
SILVER = Table("silver_transactions", BY_MONTH, stamped=True, keeps_columns=True)
SILVER_CHANGES = Table("silver_changes", ("merge_no",), internal=True)
INVOICE_MONTHS = Table("silver_invoice_months", internal=True)

# These tables account for nearly all warehouse storage, so stronger compression is worthwhile.
LINE_TABLES = (BRONZE, SILVER, SILVER_CHANGES)

CUSTOMERS = Table("gold_customer_analytics", stamped=True)
PRODUCTS = Table("gold_product_performance", stamped=True)
TIMESERIES = Table("gold_sales_timeseries", BY_YEAR, stamped=True)
GEOGRAPHY = Table("gold_geographic_performance", BY_YEAR, stamped=True)
DAYS = Table("gold_daily_metrics", BY_MONTH, stamped=True)

SEGMENT_HISTORY = Table("segment_history", stamped=True)
DISTINCT_SKETCHES = Table("distinct_sketches")
SCORE_BOUNDARIES = Table("score_boundaries")
