"""Calendar expressions for timestamps without a time zone (``timestamp_ntz``).

None of them uses the session time zone, so a daylight-saving gap never shifts a sale's timestamp.
The arguments are column names or SQL expressions.
"""

from __future__ import annotations

from collections.abc import Collection
from datetime import date

from pyspark.sql import Column, Window, WindowSpec
from pyspark.sql.functions import expr, lit

# In the order of Spark's dayofweek, which starts with 1 for Sunday.
DAY_NAMES = (
    "Sunday",
    "Monday",
    "Tuesday",
    "Wednesday",
    "Thursday",
    "Friday",
    "Saturday",
)

_INVOICE_TIME_PATTERN = r"\A\d\d?/\d\d?/(?!0000)\d{4} \d\d?:\d\d\z"


def parse_invoice_time(text: str) -> Column:
    """Parse ``month/day/year hour:minute``, returning null for other formats or invalid timestamps.

    The text is rearranged to year-month-day for Spark's cast, which is faster than a pattern
    parser and, unlike ``try_to_timestamp``, involves no time zone.
    """
    month_and_day = f"replace(substring_index({text}, '/', 2), '/', '-')"
    year_and_time = f"substring_index({text}, '/', -1)"
    ymd_text = f"replace({year_and_time}, ' ', concat('-', {month_and_day}, ' '))"
    return expr(
        f"CASE WHEN {text} RLIKE r'{_INVOICE_TIME_PATTERN}' THEN try_cast({ymd_text} AS timestamp_ntz) END"
    )


def calendar_fields(timestamp: str, *names: str) -> dict[str, Column]:
    """Return the named calendar fields of ``timestamp`` (all by default) as a mapping for ``withColumns``."""
    fields = {
        "year": f"year({timestamp})",
        "month": f"month({timestamp})",
        "quarter": f"quarter({timestamp})",
        "day_of_week": f"dayofweek({timestamp})",
        "hour": f"hour({timestamp})",
        "day_name": f"elt(dayofweek({timestamp}), {', '.join(map(repr, DAY_NAMES))})",
        "is_weekend": f"CAST(dayofweek({timestamp}) IN (1, 7) AS int)",
    }
    return {name: expr(fields[name]) for name in names or fields}


def day_of(timestamp: str = "invoice_date") -> Column:
    return expr(f"CAST({timestamp} AS date)")


def is_on_days(timestamp: str, days: Collection[date]) -> Column:
    """Check whether ``timestamp`` falls on one of ``days``."""
    if not days:
        return lit(False)
    literals = ", ".join(f"DATE '{day}'" for day in sorted(days))
    return expr(f"CAST({timestamp} AS date) IN ({literals})")


def week_start(timestamp: str = "invoice_date") -> Column:
    """Truncate ``timestamp`` to the Monday of its week."""
    return expr(f"trunc(CAST({timestamp} AS date), 'week')")


def month_start(timestamp: str = "invoice_date") -> Column:
    return expr(f"trunc(CAST({timestamp} AS date), 'month')")


def hour_start(timestamp: str = "invoice_date") -> Column:
    return expr(
        f"CAST(CAST({timestamp} AS date) AS timestamp_ntz) + hour({timestamp}) * INTERVAL 1 HOUR"
    )


def epoch_minutes(timestamp: str = "invoice_date") -> Column:
    """Return the number of whole minutes since the Unix epoch."""
    return expr(
        f"unix_date(CAST({timestamp} AS date)) * 1440L + hour({timestamp}) * 60 + minute({timestamp})"
    )


def calendar_window(*order_cols: str) -> WindowSpec:
    """Return an unpartitioned window for a table already aggregated to one row per calendar period.

    Such a table has at most a few thousand rows per year regardless of sales volume, so a single
    partition is enough. For tables that grow with sales volume, see ``operators.ordering``.
    """
    return Window.orderBy(*order_cols)
