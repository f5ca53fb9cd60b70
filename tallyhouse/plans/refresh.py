"""Full refresh pipeline: raw invoice lines to bronze, silver and the five gold tables."""

from __future__ import annotations

import hashlib
import logging
import uuid
from collections.abc import Callable
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr, lit

from tallyhouse.functions.money import total
from tallyhouse.operators.joins import union_by_name
from tallyhouse.plans import layers
from tallyhouse.plans.settings import Settings
from tallyhouse.session import run_concurrently
from tallyhouse.sources.inputs import conform_lines, fingerprint_files, read_source
from tallyhouse.sources.tables import (
    BRONZE,
    CUSTOMERS,
    DAYS,
    GEOGRAPHY,
    PRODUCTS,
    SILVER,
    TIMESERIES,
    Table,
)
from tallyhouse.sources.warehouse import Warehouse

log = logging.getLogger(__name__)

REVENUE_COLUMNS = {
    BRONZE: "total_price",
    SILVER: "total_price",
    CUSTOMERS: "monetary",
    PRODUCTS: "total_revenue",
    TIMESERIES: "total_revenue",
    GEOGRAPHY: "total_revenue",
    DAYS: "daily_revenue",
}

_QUANTITY_COLUMNS = {
    BRONZE: "quantity",
    SILVER: "quantity",
    PRODUCTS: "total_quantity_sold",
    TIMESERIES: "total_quantity",
    GEOGRAPHY: "total_quantity",
    DAYS: "daily_quantity",
}


def refresh_warehouse(
    source: str | DataFrame,
    warehouse: Warehouse,
    settings: Settings | None = None,
    source_format: str = "parquet",
    extra_fields: str = "",
    resume: bool = False,
) -> dict[str, int]:
    """Rebuild all seven tables from the invoice lines in a directory or DataFrame, and return their row counts.

    ``settings`` defaults to the warehouse's stored settings. Each completed table is tagged with a
    fingerprint of the input files and settings. With ``resume``, tables with a matching fingerprint are
    skipped, so an interrupted run continues where it left off, even in a new session. If the input or
    settings have changed, or the input is a DataFrame, all tables are rebuilt.
    """
    spark = warehouse.spark
    settings = settings or Settings.of(warehouse)
    if isinstance(source, DataFrame):
        raw = conform_lines(source, extra_fields)
        source_id = uuid.uuid4().hex
    else:
        raw = read_source(spark, source, source_format, extra_fields)
        source_id = fingerprint_files(spark, source)
    fingerprint = hashlib.sha256(
        repr((source_id, source_format, extra_fields, settings.as_json())).encode()
    ).hexdigest()

    def run_step(
        table: Table, can_skip: bool, loader: Callable[..., DataFrame], *args
    ) -> bool:
        skip = (
            can_skip
            and warehouse.properties(table).get("refreshed_from") == fingerprint
        )
        if skip:
            log.info("%s: kept from the earlier attempt", table.name)
            warehouse.publish(table)
        else:
            stored = loader(warehouse, *args)
            warehouse.set_properties(
                table, row_count=stored.count(), refreshed_from=fingerprint
            )
        return skip

    bronze_skipped = run_step(BRONZE, resume, layers.load_bronze, raw)
    settings.save(warehouse)
    silver_skipped = run_step(SILVER, bronze_skipped, layers.load_silver)
    run_concurrently(
        spark,
        *(
            partial(run_step, table, silver_skipped, loader)
            for table, loader in layers.get_gold_loaders().items()
        ),
    )

    row_counts = {
        table.name: warehouse.properties(table)["row_count"]
        for table in REVENUE_COLUMNS
    }
    log.info("rows per table: %s", row_counts)
    return row_counts


def summarize_warehouse(warehouse: Warehouse, with_quantity: bool = False) -> DataFrame:
    """Compute the row count, revenue and optionally quantity of each of the seven stored tables."""

    def summarize_table(table: Table) -> DataFrame:
        quantity = (
            total(_QUANTITY_COLUMNS[table]) if table in _QUANTITY_COLUMNS else lit(None)
        )
        return warehouse.read(table).select(
            lit(table.name).alias("table_name"),
            expr("count(*) AS row_count"),
            total(REVENUE_COLUMNS[table]).cast("double").alias("revenue"),
            quantity.cast("bigint").alias("total_quantity"),
        )

    summary = union_by_name(*map(summarize_table, REVENUE_COLUMNS))
    return summary if with_quantity else summary.drop("total_quantity")
