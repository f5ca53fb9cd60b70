"""Customer segment history, top products per segment, and campaign control groups."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    date_sub,
    datediff,
    desc,
    expr,
    lead,
    lit,
    when,
    xxhash64,
)

from tallyhouse.functions.dates import day_of, month_start
from tallyhouse.functions.labels import SEGMENTS, UNSCORED_SEGMENT, Segments
from tallyhouse.functions.money import ratio, total
from tallyhouse.operators.joins import join_null_safe, broadcast_if_small
from tallyhouse.operators.ordering import top_per_group
from tallyhouse.operators.rfm import CUSTOMER_KEY, MEASURES, rfm_scores, with_segment
from tallyhouse.operators.series import build_validity_periods
from tallyhouse.operators.silver import filter_product_lines
from tallyhouse.sources.scratch import materialize


def _aggregate_invoice_days(silver: DataFrame) -> DataFrame:
    """Aggregate revenue by customer, invoice and day, the coarsest grain that supports scoring as of any date."""
    grouped = silver.groupBy(*CUSTOMER_KEY, "invoice_no", day_of().alias("day"))
    return materialize(grouped.agg(total("total_price").alias("revenue")))


def _segments_by_period(invoice_days: DataFrame, segments: Segments) -> DataFrame:
    """Return each customer's segment as of the end of every ``period`` that has invoice lines.

    Uses running totals over a single aggregation to avoid rescanning the history for each snapshot.
    An invoice counts toward frequency in the first period in which it has positive revenue.
    """
    period_ends = invoice_days.groupBy("period").agg(expr("max(day) AS latest_day"))
    # The array has one entry per period, so its size is bounded by the date range.
    snapshots = period_ends.agg(
        expr("collect_list(struct(period, latest_day))")
    ).scalar()

    first_period = F.min("period").over(Window.partitionBy(*CUSTOMER_KEY, "invoice_no"))
    period_totals = (
        invoice_days.where("revenue > 0")
        .withColumn("first_period", first_period)
        .groupBy(*CUSTOMER_KEY, "period")
        .agg(
            expr(
                "count(DISTINCT invoice_no) FILTER (WHERE period = first_period) AS invoices"
            ),
            expr("sum(revenue) AS revenue"),
            expr("max(day) AS last_day"),
        )
    )
    customer_window = Window.partitionBy(*CUSTOMER_KEY).orderBy("period")
    running_totals = period_totals.select(
        *CUSTOMER_KEY,
        "last_day",
        F.sum("invoices").over(customer_window).alias("frequency"),
        F.sum("revenue").over(customer_window).alias("monetary"),
        col("period").alias("since"),
        lead("period").over(customer_window).alias("until"),
    ).withColumn("snapshots", snapshots)
    snapshots_expr = "inline(filter(snapshots, s -> s.period >= since AND (until IS NULL OR s.period < until)))"
    measures = running_totals.selectExpr("*", snapshots_expr).selectExpr(
        *CUSTOMER_KEY,
        "period",
        "datediff(latest_day, last_day) AS recency",
        "frequency",
        "monetary",
    )
    return with_segment(rfm_scores(materialize(measures), within=["period"]), segments)


def segment_history(silver: DataFrame, segments: Segments = SEGMENTS) -> DataFrame:
    """Return each customer's month-end segments as validity periods (SCD Type 2)."""
    snapshots = _segments_by_period(
        _aggregate_invoice_days(silver).withColumn("period", month_start("day")),
        segments,
    )
    return build_validity_periods(
        snapshots, CUSTOMER_KEY, "period", "customer_segment"
    ).selectExpr(
        *CUSTOMER_KEY,
        "customer_segment",
        "valid_from AS from_month",
        "valid_to AS to_month",
        "run_length AS snapshot_count",
    )


def segment_migration(
    silver: DataFrame, days: int = 90, segments: Segments = SEGMENTS
) -> DataFrame:
    """Return the customer count and revenue for each segment transition over the last ``days`` days."""
    invoice_days = _aggregate_invoice_days(silver)
    cutoff = invoice_days.agg(date_sub(F.max("day"), days)).scalar()
    periods = invoice_days.withColumn(
        "period", when(col("day") <= cutoff, "earlier").otherwise("later")
    )
    customers = (
        _segments_by_period(periods, segments)
        .groupBy(*CUSTOMER_KEY)
        .agg(
            expr("max(if(period = 'earlier', customer_segment, NULL)) AS from_segment"),
            expr("max(if(period = 'later', customer_segment, NULL)) AS to_segment"),
            expr("sum(if(period = 'later', monetary, -monetary)) AS spent"),
        )
        .fillna({"from_segment": UNSCORED_SEGMENT})
    )
    transitions = customers.groupBy("from_segment", "to_segment").agg(
        expr("count(*) AS customer_count"), expr("sum(spent) AS revenue_since")
    )
    from_segment_size = F.sum("customer_count").over(Window.partitionBy("from_segment"))
    return transitions.withColumn("share", col("customer_count") / from_segment_size)


def segment_top_products(
    silver: DataFrame, customers: DataFrame, size: int = 10
) -> DataFrame:
    """Return the top ``size`` products by revenue for each segment.

    ``lift`` is the product's revenue share in the segment divided by its share across all segments.
    """
    segments = broadcast_if_small(customers.select(*CUSTOMER_KEY, "customer_segment"))
    sales = materialize(
        join_null_safe(filter_product_lines(silver), segments, CUSTOMER_KEY)
        .groupBy("customer_segment", "stock_code")
        .agg(
            total("total_price").alias("revenue"),
            expr("count(DISTINCT customer_id) AS buyers"),
        )
    )
    sort_order = [desc("revenue"), "stock_code"]
    top_products = top_per_group(
        sales.where("revenue > 0"),
        ["customer_segment"],
        sort_order,
        size,
        "product_rank",
    )
    segment_totals = sales.groupBy("customer_segment").agg(
        expr("sum(revenue) AS segment_revenue")
    )
    lift = ratio("revenue", "segment_revenue") / ratio("code_revenue", "all_revenue")
    return (
        sales.groupBy("stock_code")
        .agg(expr("sum(revenue) AS code_revenue"))
        # Both broadcasts are small: there are at most 125 segments, one per RFM score code.
        .join(broadcast(top_products), "stock_code")
        .join(broadcast(segment_totals), "customer_segment")
        .withColumn("all_revenue", sales.agg(F.sum("revenue")).scalar())
        .select(
            "customer_segment",
            "product_rank",
            "stock_code",
            "revenue",
            "buyers",
            lift.alias("lift"),
        )
    )


def account_segments(silver: DataFrame, segments: Segments = SEGMENTS) -> DataFrame:
    """Assign one segment per account, scored on all its purchases with 5 as the best on every measure.

    Use this table for campaign targeting. In the customer table, a misspelled country gives a high-value
    account a second row with a low-value segment. ``home_country`` is the country with the highest spend.
    """
    invoice_days = _aggregate_invoice_days(silver)
    paid = invoice_days.where("revenue > 0")
    accounts = (
        paid.groupBy(*CUSTOMER_KEY)
        .agg(expr("sum(revenue) AS revenue"), expr("max(day) AS last_day"))
        .groupBy("customer_id")
        .agg(
            expr(
                "min_by(country, struct(-revenue, country IS NULL, country)) AS country"
            ),
            expr("count(*) AS country_count"),
            expr("sum(revenue) AS monetary"),
            expr("max(last_day) AS last_day"),
        )
        .join(
            paid.groupBy("customer_id").agg(
                expr("count(DISTINCT invoice_no) AS frequency")
            ),
            "customer_id",
        )
        .withColumn(
            "recency", datediff(invoice_days.agg(F.max("day")).scalar(), "last_day")
        )
        .select(*CUSTOMER_KEY, "country_count", *MEASURES)
    )
    scored = rfm_scores(materialize(accounts), conventional=True)
    return with_segment(scored, segments).withColumnRenamed("country", "home_country")


def with_control_group(
    customers: DataFrame, share: float = 0.1, seed: str = "campaign"
) -> DataFrame:
    """Flag each account as ``is_control`` with probability ``share``.

    Assignment depends only on a hash of the seed and the customer ID, so it is stable across
    reruns, countries and segment changes.
    """
    uniform_hash = xxhash64(lit(seed), "customer_id") / 2.0**64 + 0.5
    return customers.withColumn("is_control", uniform_hash < share)
