"""Type casting and validation of raw invoice lines for the bronze layer. Invalid values never raise errors."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, explode, expr

from tallyhouse.functions.dates import parse_invoice_time

# Predicates that valid lines satisfy, keyed by rejection reason. Spark sorts NaN above infinity, so
# the upper bounds reject both. Plain comparisons can also be pushed down to the Parquet scan.
_NUMERIC_CHECKS = {
    "bad_quantity": "quantity > 0",
    "bad_price": "unit_price > 0 AND unit_price < double('Infinity')",
    "no_customer": "customer_id > -2147483649D AND customer_id < 2147483648D",
}


def clean_transactions(raw: DataFrame) -> DataFrame:
    """Filter ``raw`` to valid lines, cast types and add an unrounded ``total_price``. Supports streaming.

    A valid line has a positive quantity and price, a customer id that fits in 32 bits after
    truncation, and a parseable date. Duplicates are kept, and extra columns pass through.
    """
    # Spark pushes a filter below a projection by copying the expression, which would parse every
    # date twice. Wrapping the expression in a generator blocks this pushdown.
    parsed_date = explode(array(parse_invoice_time("invoice_date")))
    return (
        raw.where(" AND ".join(_NUMERIC_CHECKS.values()))
        .withColumn("invoice_date", parsed_date)
        .where("invoice_date IS NOT NULL")
        .withColumns(
            {
                "customer_id": expr("try_cast(customer_id AS int)"),
                "total_price": expr("quantity * unit_price"),
            }
        )
    )


def get_rejected_lines(raw: DataFrame) -> DataFrame:
    """Return the lines that ``clean_transactions`` drops, with one flag per rejection reason."""
    error_flags = {
        name: expr(f"({check}) IS NOT TRUE") for name, check in _NUMERIC_CHECKS.items()
    }
    error_flags["bad_date"] = parse_invoice_time("invoice_date").isNull()
    finite_columns = {
        name: _finite_or_null(name) for name in ("unit_price", "customer_id")
    }
    return (
        raw.withColumns(error_flags)
        .where(" OR ".join(error_flags))
        .withColumns(finite_columns)
    )


def clean_movements(raw: DataFrame) -> DataFrame:
    """Clean both sales and returns, making amounts positive and flagging returns with ``is_return``."""
    abs_quantity = expr("if(quantity < 0, try_subtract(0, quantity), quantity)")
    return clean_transactions(
        raw.withColumns({"is_return": expr("quantity < 0"), "quantity": abs_quantity})
    )


def _finite_or_null(column: str) -> Column:
    return expr(f"CASE WHEN abs({column}) < double('Infinity') THEN {column} END")
