"""Batch pipeline steps. Each reads the stored upstream layer and overwrites one table.

Step metrics are logged and saved in the table's ``figures`` property.
"""

from __future__ import annotations

import logging
import uuid
from collections.abc import Callable

from pyspark.sql import DataFrame

from tallyhouse.operators import marts, quality, reports, rfm
from tallyhouse.operators.cleaning import clean_transactions
from tallyhouse.operators.silver import silver_parts, split_duplicate_candidates
from tallyhouse.plans.settings import Settings
from tallyhouse.session import narrow_shuffles
from tallyhouse.sources.tables import (
    BRONZE,
    CUSTOMERS,
    DAYS,
    GEOGRAPHY,
    PRODUCTS,
    SILVER,
    SILVER_CHANGES,
    TIMESERIES,
    Table,
)
from tallyhouse.sources.warehouse import Warehouse, prepare_for_write

log = logging.getLogger(__name__)


def report(warehouse: Warehouse, table: Table, **figures) -> None:
    log.info("%s: %s", table.name, figures)
    warehouse.set_properties(table, figures=figures)


def merges_begun(warehouse: Warehouse) -> int:
    return warehouse.properties(SILVER_CHANGES).get("merges_begun", 0)


def get_silver_state(warehouse: Warehouse) -> dict:
    """Return silver's current load ID and last completed merge, for tracking downstream table lineage."""
    properties = warehouse.properties(SILVER)
    return {
        "silver_load": properties.get("silver_load"),
        "after_merge": properties.get("last_merge", 0),
    }


def write_silver(
    warehouse: Warehouse, silver: DataFrame, *extra_parts: DataFrame
) -> DataFrame:
    """Overwrite silver with already transformed lines, superseding earlier merges. Pass the largest part first."""
    merge_count = merges_begun(warehouse)
    state = {
        "silver_load": uuid.uuid4().hex,
        "after_merge": merge_count,
        "last_merge": merge_count,
    }
    if not extra_parts:
        return warehouse.replace(SILVER, silver, **state)
    return warehouse.replace(
        SILVER,
        prepare_for_write(SILVER, silver, *extra_parts),
        rebalance=False,
        **state,
    )


def load_bronze(warehouse: Warehouse, raw: DataFrame) -> DataFrame:
    bronze = warehouse.replace(BRONZE, clean_transactions(raw))
    report(
        warehouse,
        BRONZE,
        rows_read=raw.count(),
        **quality.profile_transactions(bronze).first().asDict(),
    )
    return bronze


def load_silver(warehouse: Warehouse) -> DataFrame:
    """Rebuild silver from bronze.

    Lines whose total overflows the range of ``functions.money`` are kept with a null total and counted.
    """
    bronze = warehouse.read(BRONZE).drop("message_id")
    silver = write_silver(
        warehouse,
        *silver_parts(
            *split_duplicate_candidates(bronze), Settings.of(warehouse).category_rules
        ),
    )
    n_rows, n_priced = silver.selectExpr("count(*)", "count(total_price)").first()
    report(
        warehouse,
        SILVER,
        rows_with_duplicates=bronze.count(),
        rows_kept=n_rows,
        totals_too_large=n_rows - n_priced,
    )
    return silver


def load_customers(warehouse: Warehouse) -> DataFrame:
    """Rebuild the customer table. Customers with invalid measures are counted and skipped without failing the job."""
    state = get_silver_state(warehouse)
    metrics = rfm.rfm_metrics(warehouse.read(SILVER))
    customers = warehouse.replace(
        CUSTOMERS, Settings.of(warehouse).segmented(metrics), **state
    )
    report(
        warehouse,
        CUSTOMERS,
        **rfm.rfm_validation(metrics).first().asDict(),
        scores={
            f"{name}{score}": count
            for name, score, count in sorted(
                rfm.score_distribution(customers).collect()
            )
        },
        segments=dict(reports.segment_distribution(customers).collect()),
    )
    return customers


def load_products(warehouse: Warehouse) -> DataFrame:
    return warehouse.replace(
        PRODUCTS,
        marts.product_performance(warehouse.read(SILVER)),
        **get_silver_state(warehouse),
    )


def _load_by_period(
    warehouse: Warehouse, table: Table, build_mart: Callable[[DataFrame], DataFrame]
) -> DataFrame:
    """Rebuild a mart aggregated by period.

    Products rarely repeat within a period, so the distinct product count shuffles about one narrow row per line.
    """
    silver = warehouse.read(SILVER)
    with narrow_shuffles(warehouse.spark, silver.count()):
        return warehouse.replace(
            table, build_mart(silver), **get_silver_state(warehouse)
        )


def load_timeseries(warehouse: Warehouse) -> DataFrame:
    return _load_by_period(warehouse, TIMESERIES, marts.sales_timeseries)


def load_geography(warehouse: Warehouse) -> DataFrame:
    return _load_by_period(warehouse, GEOGRAPHY, marts.geographic_performance)


def load_days(warehouse: Warehouse) -> DataFrame:
    window_sizes = Settings.of(warehouse).moving_averages
    return _load_by_period(
        warehouse, DAYS, lambda silver: marts.daily_metrics(silver, window_sizes)
    )


def get_gold_loaders() -> dict[Table, Callable[[Warehouse], DataFrame]]:
    return {
        CUSTOMERS: load_customers,
        PRODUCTS: load_products,
        TIMESERIES: load_timeseries,
        GEOGRAPHY: load_geography,
        DAYS: load_days,
    }
