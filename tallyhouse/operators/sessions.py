"""Sessionization of each customer's invoice lines by inactivity gap.

Sessions are built from *visits*, the totals per invoice and minute, so they can be updated
incrementally without rereading earlier lines.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, floor

from tallyhouse.functions.dates import day_of, epoch_minutes
from tallyhouse.operators.joins import join_null_safe, broadcast_if_small, union_by_name
from tallyhouse.sources.scratch import materialize

SESSION_GAP_MINUTES = 30
SESSION_KEY = ("customer_id", "session_start")


def aggregate_visits(lines: DataFrame) -> DataFrame:
    return lines.groupBy("customer_id", "invoice_no", "invoice_date").agg(
        expr("count(*) AS line_count"),
        expr("CAST(sum(total_price) AS decimal(38,2)) AS revenue"),
    )


def extend_sessions(
    sessions: DataFrame | None,
    prior_visits: DataFrame,
    new_visits: DataFrame,
    gap_minutes: int = SESSION_GAP_MINUTES,
) -> DataFrame:
    """Return the sessions created, extended or merged by ``new_visits``.

    A session ends after more than ``gap_minutes`` of inactivity.

    Args:
        sessions: Existing sessions. Must include every session that the new visits could affect.
        prior_visits: The visits those sessions were built from, used only to look up affected invoices.
        new_visits: Read several times, so pass a stored or materialized table.
    """
    # Visits in the same time slot always share a session. Pre-aggregating to one row per slot limits skew
    # from continuously active accounts; Spark's ``session_window`` would send all their rows to one task.
    slots = new_visits.groupBy(
        "customer_id", floor(epoch_minutes() / gap_minutes).alias("slot")
    ).agg(
        expr("min(invoice_date) AS session_start"),
        expr("max(invoice_date) AS session_end"),
        expr("sum(line_count) AS line_count"),
        expr("bigint(NULL) AS invoice_count"),
        expr("sum(revenue) AS revenue"),
    )
    merged = materialize(
        _merge_session_parts(
            slots if sessions is None else union_by_name(slots, sessions), gap_minutes
        )
    )
    return merged.join(
        _count_additional_invoices(merged, prior_visits, new_visits),
        list(SESSION_KEY),
        "left",
    ).selectExpr(
        *SESSION_KEY,
        "session_end",
        "line_count",
        "coalesce(core.invoice_count, 0) + coalesce(further, 0) AS invoice_count",
        "revenue",
    )


def join_to_sessions(
    df: DataFrame, time_col: str, sessions: DataFrame, how: str = "inner"
) -> DataFrame:
    """Join each row to the customer's session containing ``time_col``, added as the ``session`` struct.

    The range join is binned by day.
    """
    days_expr = "explode(sequence(date(session_start), date(session_end))) AS _day"
    session_days = sessions.selectExpr("struct(*) AS session", days_expr)
    is_in_session = f"customer_id = session.customer_id AND {time_col} BETWEEN session.session_start AND session.session_end"
    return df.join(
        session_days, expr(is_in_session) & (day_of(time_col) == col("_day")), how
    ).drop("_day")


def _merge_session_parts(parts: DataFrame, gap_minutes: int) -> DataFrame:
    """Merge slots and sessions at most ``gap_minutes`` apart, returning only sessions with a new slot.

    ``core`` is the existing session with the most invoices in each merged session.
    """
    window = Window.partitionBy("customer_id").orderBy("session_start", "slot")
    max_prior_end = F.max("session_end").over(
        window.rowsBetween(Window.unboundedPreceding, -1)
    )
    session_index = expr(
        f"count_if(session_start > reached + INTERVAL {gap_minutes} MINUTES)"
    ).over(window)
    return (
        parts.withColumn("reached", max_prior_end)
        .withColumn("chain", session_index)
        .groupBy("customer_id", "chain")
        .agg(
            expr("min(session_start) AS session_start"),
            expr("max(session_end) AS session_end"),
            expr("sum(line_count) AS line_count"),
            expr("sum(revenue) AS revenue"),
            expr(
                "max(if(slot IS NULL, struct(invoice_count, session_start, session_end), NULL)) AS core"
            ),
            expr("count_if(slot IS NULL) AS earlier_sessions"),
            expr("count(slot) AS new_slots"),
        )
        .where("new_slots > 0")
    )


def _count_additional_invoices(
    merged: DataFrame, prior_visits: DataFrame, new_visits: DataFrame
) -> DataFrame:
    """Count each session's invoices that are not already counted in its ``core`` session, as ``further``."""
    visit_key = ("customer_id", "invoice_no", "invoice_date")
    prior, new = (
        visits.select(*visit_key).where("invoice_no IS NOT NULL")
        for visits in (prior_visits, new_visits)
    )
    is_in_core = "invoice_date BETWEEN core.session_start AND core.session_end"

    def assign_sessions(visits: DataFrame, sessions: DataFrame) -> DataFrame:
        joined = join_to_sessions(visits, "invoice_date", sessions)
        return joined.select(*visit_key, "session.session_start", "session.core")

    candidates = assign_sessions(new, merged)
    multi_session_merges = merged.where("earlier_sessions > 1")
    if not multi_session_merges.isEmpty():
        candidates = union_by_name(
            candidates,
            assign_sessions(prior, multi_session_merges).where(f"NOT ({is_in_core})"),
        )
    candidates = broadcast_if_small(candidates.drop("invoice_date").distinct())
    counted = join_null_safe(prior, candidates, ["customer_id", "invoice_no"]).where(
        is_in_core
    )
    uncounted = candidates.select(*SESSION_KEY, "invoice_no").subtract(
        counted.select(*SESSION_KEY, "invoice_no")
    )
    return uncounted.groupBy(*SESSION_KEY).agg(expr("count(*) AS further"))
