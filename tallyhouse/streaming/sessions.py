"""Streaming sessionization of customer purchases."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col
from pyspark.sql.streaming import DataStreamWriter

from tallyhouse.functions.dates import day_of
from tallyhouse.functions.money import line_total
from tallyhouse.operators.cleaning import clean_transactions
from tallyhouse.operators.feed import IS_LATE
from tallyhouse.operators.joins import union_by_name
from tallyhouse.operators.sessions import (
    SESSION_GAP_MINUTES,
    extend_sessions,
    aggregate_visits,
    join_to_sessions,
)
from tallyhouse.sources.deliveries import append_once
from tallyhouse.sources.scratch import materialize
from tallyhouse.sources.tables import Table
from tallyhouse.sources.warehouse import Warehouse, partition_filter, collect_partitions
from tallyhouse.streaming.sinks import for_each_batch, numbered

SESSIONS = Table("buying_sessions", ("end_day",))
SESSION_LINES = Table("session_lines", ("day",), internal=True)
SESSION_VISITS = Table("session_visits", ("day",), internal=True)
REVISED_SESSIONS = Table("revised_sessions", internal=True)


def buying_sessions(
    feed: DataFrame, warehouse: Warehouse, gap_minutes: int = SESSION_GAP_MINUTES
) -> DataStreamWriter:
    """Maintain each customer's buying sessions, including open ones. Messages sent over a day late are ignored.

    Each micro-batch adds its new lines to the totals of matching sessions and may merge sessions.
    Updates are staged before they are applied, so replaying a batch is idempotent.
    """

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        affected_days = append_once(
            warehouse, SESSION_LINES, numbered(batch_df, batch_id)
        )
        recent_sessions = None
        if affected_days and warehouse.holds(SESSIONS):
            warehouse.recover(SESSIONS)
            recent_sessions = warehouse.read(SESSIONS).where(
                f"end_day >= DATE '{min(affected_days)[0]}' - {gap_minutes // 1440 + 1}"
            )
        if warehouse.properties(REVISED_SESSIONS).get("batch_no") != batch_id:
            new_lines = warehouse.read(SESSION_LINES, affected_days).where(
                f"batch_no = {batch_id}"
            )
            _stage_revised_sessions(
                warehouse,
                recent_sessions,
                materialize(aggregate_visits(new_lines)),
                batch_id,
                gap_minutes,
            )
        _upsert_sessions(warehouse, recent_sessions, warehouse.read(REVISED_SESSIONS))

    lines = (
        clean_transactions(feed)
        .where(f"NOT ({IS_LATE})")
        .withColumns({"total_price": line_total(), "day": day_of()})
        .select(
            "message_id",
            "customer_id",
            "invoice_no",
            "invoice_date",
            "total_price",
            "day",
        )
    )
    return for_each_batch(lines, warehouse, "buying_sessions", process_batch)


def _stage_revised_sessions(
    warehouse: Warehouse,
    recent_sessions: DataFrame | None,
    visits: DataFrame,
    batch_id: int,
    gap_minutes: int,
) -> None:
    # Duplicate visits are harmless: they only record that an invoice occurred at a given time.
    visit_keys = visits.select(
        "customer_id", "invoice_no", "invoice_date", day_of().alias("day")
    )
    warehouse.append(SESSION_VISITS, numbered(visit_keys, batch_id))
    first_day = (
        None
        if recent_sessions is None
        else recent_sessions.agg(F.min(day_of("session_start"))).first()[0]
    )
    previous_visits = warehouse.read(SESSION_VISITS).where(
        (col("day") >= first_day) & (col("batch_no") < batch_id)
    )
    revised_sessions = extend_sessions(
        recent_sessions, previous_visits, visits, gap_minutes
    ).withColumn("end_day", day_of("session_end"))
    warehouse.replace(REVISED_SESSIONS, revised_sessions, batch_no=batch_id)


def _upsert_sessions(
    warehouse: Warehouse, recent_sessions: DataFrame | None, revised_sessions: DataFrame
) -> None:
    """Upsert the revised sessions, replacing the existing sessions that they span."""
    if recent_sessions is None:
        warehouse.replace_partitions(SESSIONS, revised_sessions)
        return
    affected_days = collect_partitions(
        SESSIONS,
        union_by_name(
            revised_sessions,
            join_to_sessions(
                recent_sessions, "session_start", revised_sessions, "semi"
            ),
        ),
    )
    unchanged_sessions = join_to_sessions(
        recent_sessions.where(partition_filter(SESSIONS, affected_days)),
        "session_start",
        revised_sessions,
        "anti",
    )
    warehouse.replace_partitions(
        SESSIONS,
        union_by_name(unchanged_sessions, revised_sessions),
        may_empty=affected_days,
    )
