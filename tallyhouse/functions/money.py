"""Exact decimal arithmetic for monetary amounts.

Amounts stay decimal from the silver layer on, so results do not depend on the order in which Spark sums
rows. The arguments of these functions are column names or SQL expressions.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import expr
from pyspark.sql.types import DecimalType

_PRICE_SQL = "try_cast(unit_price AS decimal(22,4))"


def exact_price() -> Column:
    """Return ``unit_price`` rounded half-up to four decimal places, or null on overflow (10^18 or more)."""
    return expr(_PRICE_SQL)


def line_total() -> Column:
    """Return ``quantity`` times the exact price, rounded half-up to cents, or null on overflow (10^24 or more)."""
    return expr(f"try_cast(quantity * {_PRICE_SQL} AS decimal(26,2))")


def rounded_ratio(numerator: str, denominator: str, scale: int = 2) -> Column:
    """Return the exact quotient rounded half-up, or null if the denominator is 0.

    Spark's decimal division and ``avg`` round to a fixed scale, and rounding that result again can
    be off by a cent. Subtracting the remainder first truncates the quotient to ``scale + 1`` decimal
    places, which avoids double rounding.
    """
    num = f"CAST({numerator} AS decimal(32,4))"
    denom = f"CAST({denominator} AS decimal(30,2))"
    step = f"0.{'0' * scale}1"
    return expr(
        f"CAST(try_divide({num} - try_mod({num}, {denom} * {step}), {denom}) AS decimal(30,{scale}))"
    )


def ratio(numerator: str, denominator: str) -> Column:
    """Return the unrounded quotient as a double, or null if the denominator is 0."""
    return expr(
        f"try_divide(CAST({numerator} AS double), CAST({denominator} AS double))"
    )


def total(amount: str, where: str = "true") -> Column:
    """Sum ``amount`` over the rows matching ``where``, returning 0 if none match."""
    return expr(f"coalesce(sum(CASE WHEN {where} THEN {amount} END), 0)")


def cast_decimals_to_double(df: DataFrame) -> DataFrame:
    """Cast every decimal column to double. Intended as the last step before charts and exports."""
    decimal_cols = [
        field.name for field in df.schema if isinstance(field.dataType, DecimalType)
    ]
    return df.withColumns(
        {name: expr(f"CAST(`{name}` AS double)") for name in decimal_cols}
    )
