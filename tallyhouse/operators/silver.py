"""Bronze-to-silver transformations: deduplicate by invoice, product and customer, then price and categorise."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import asc_nulls_last, desc, expr, to_json, xxhash64
from pyspark.sql.types import AtomicType

from tallyhouse.functions.dates import calendar_fields
from tallyhouse.functions.labels import (
    CATEGORY_RULES,
    PRODUCT,
    CategoryRule,
    product_category,
)
from tallyhouse.functions.money import line_total
from tallyhouse.operators.joins import split_by_bloom_filter
from tallyhouse.operators.ordering import top_per_group
from tallyhouse.session import narrow_shuffles

LINE_KEY = ("invoice_no", "stock_code", "customer_id")

# Duplicates are ranked by the descending columns, with the ascending columns as tie-breakers.
DESC_ORDER_COLUMNS = ("invoice_date", "quantity", "unit_price")
_ASC_ORDER_COLUMNS = ("description", "country")


def version_order(lines: DataFrame, key: Sequence[str] = LINE_KEY) -> list[Column]:
    """Return the sort order for ranking versions of a line, preferred version first.

    Every non-key column is included, so the result is deterministic regardless of row order.
    """
    atomic_cols = [
        field.name for field in lines.schema if isinstance(field.dataType, AtomicType)
    ]
    text_cols = [name for name in _ASC_ORDER_COLUMNS if name in atomic_cols]
    other_cols = [
        f"`{name}`"
        for name in atomic_cols
        if name not in (*key, *DESC_ORDER_COLUMNS, *text_cols)
    ]
    nested_cols = [
        to_json(f"`{name}`") for name in lines.columns if name not in atomic_cols
    ]
    return [
        *map(desc, DESC_ORDER_COLUMNS),
        *map(asc_nulls_last, text_cols + other_cols + nested_cols),
    ]


def deduplicate_lines(lines: DataFrame, key: Sequence[str] = LINE_KEY) -> DataFrame:
    """Keep the top-ranked version of each line. Duplicates are dropped, not summed."""
    return top_per_group(lines, key, version_order(lines, key), 1)


def enrich_transactions(
    lines: DataFrame, rules: Sequence[CategoryRule] = CATEGORY_RULES
) -> DataFrame:
    """Set ``total_price`` to exact cents and add the calendar fields and the product category."""
    return lines.withColumns(
        {
            "total_price": line_total(),
            **calendar_fields("invoice_date"),
            "product_category": product_category(rules),
        }
    )


def to_silver(
    bronze: DataFrame,
    rules: Sequence[CategoryRule] = CATEGORY_RULES,
    key: Sequence[str] = LINE_KEY,
) -> DataFrame:
    """Build silver lines from bronze. Deduplication runs first to avoid shuffling derived columns."""
    return enrich_transactions(
        deduplicate_lines(bronze.drop("total_price"), key), rules
    )


def split_duplicate_candidates(lines: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Split raw or bronze lines into those with a guaranteed unique key and possible duplicates.

    Only a hash of each key is shuffled. ``lines`` is counted and then read three times, so pass a
    stored table.
    """
    # Hashes do not compress, so shuffle only five bytes. Collisions just add false-positive candidates.
    key_hash = expr(
        "xxhash64(invoice_no, stock_code, try_cast(customer_id AS int)) >>> 24"
    )
    duplicate_hashes = (
        lines.groupBy(key_hash.alias("digest")).count().where("count > 1")
    )
    with narrow_shuffles(lines.sparkSession, lines.count()):
        return split_by_bloom_filter(
            lines, xxhash64(key_hash), duplicate_hashes.select(xxhash64("digest"))
        )


def silver_parts(
    unique_lines: DataFrame,
    duplicate_candidates: DataFrame,
    rules: Sequence[CategoryRule] = CATEGORY_RULES,
) -> tuple[DataFrame, DataFrame]:
    """Convert both outputs of ``split_duplicate_candidates`` from bronze to silver.

    Unique lines skip deduplication, so they are neither sorted nor shuffled.
    """
    return enrich_transactions(unique_lines.drop("total_price"), rules), to_silver(
        duplicate_candidates, rules
    )


def filter_product_lines(silver: DataFrame) -> DataFrame:
    """Keep product lines with a stock code, excluding postage, fees and other non-product lines."""
    return silver.where(f"product_category = '{PRODUCT}' AND stock_code IS NOT NULL")
