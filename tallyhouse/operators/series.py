"""Transformations for time series already aggregated to one row per calendar period."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql.functions import coalesce, col, count, lag, lead, row_number

from tallyhouse.functions.dates import calendar_window


def fill_gaps(series: DataFrame, date_col: str, step: str = "1 DAY") -> DataFrame:
    """Add a zero-filled row for every missing ``step`` between the first and last ``date_col`` values."""
    gap_end = f"coalesce(CAST(_next - INTERVAL {step} AS date), {date_col})"
    return (
        series.withColumn("_next", lead(date_col).over(calendar_window(date_col)))
        .selectExpr(
            "*", f"explode(sequence({date_col}, {gap_end}, INTERVAL {step})) AS _filled"
        )
        .selectExpr(
            f"_filled AS {date_col}",
            *(
                f"if(_filled = {date_col}, {name}, 0) AS {name}"
                for name in series.columns
                if name != date_col
            ),
        )
    )


def build_validity_periods(
    df: DataFrame, key: Sequence[str], date_col: str, value_col: str
) -> DataFrame:
    """Collapse each key's consecutive rows with the same ``value_col`` into one validity period.

    ``df`` must have one row per key and date, so each window partition is bounded by the date range.
    Returns the key, ``value_col``, ``previous_value``, ``valid_from``, ``valid_to`` (the next period's
    start, null for the last) and ``run_length``.
    """
    key_window = Window.partitionBy(*key).orderBy(date_col)
    unbounded_window = key_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    numbered = df.withColumns(
        {
            "previous_value": lag(value_col).over(key_window),
            "_step": row_number().over(key_window),
            "_end": count(date_col).over(unbounded_window) + 1,
        }
    )
    return numbered.where(f"_step = 1 OR NOT ({value_col} <=> previous_value)").select(
        *key,
        value_col,
        "previous_value",
        col(date_col).alias("valid_from"),
        lead(date_col).over(key_window).alias("valid_to"),
        (coalesce(lead("_step").over(key_window), "_end") - col("_step")).alias(
            "run_length"
        ),
    )
