"""Test cleaning, deduplication and gold tables on a small synthetic dataset with hand-computed results."""

from __future__ import annotations

import random
from collections import Counter
from datetime import date, datetime
from itertools import product
from math import nan

import pytest
from pyspark.sql import functions as F

from tallyhouse.functions.labels import CategoryRule
from tallyhouse.functions.money import cast_decimals_to_double
from tallyhouse.operators import marts, reports, rfm
from tallyhouse.operators.cleaning import clean_transactions, get_rejected_lines
from tallyhouse.operators.silver import deduplicate_lines, to_silver
from tallyhouse.sources.inputs import LINE_COLUMNS
from tallyhouse.sources.scratch import materialize
from tests.builders import make_df, make_line, make_raw_df, make_silver_df
from tests.comparison import assert_same_rows, collect_sorted_rows
from tests.odd_rows import EDGE_CASE_LINES

LONG_DESCRIPTION = "EXTRA LARGE HAND PAINTED GARDEN LANTERN"
SAMPLE_LINES = [
    ("1001", "10001", "BLUE MUG", 2, "1/2/2021 9:05", 2.5, 1, "Aland"),
    ("1001", "10001", "BLUE MUG", 3, "1/2/2021 9:06", 2.5, 1, "Aland"),
    ("1001", "POST", "POSTAGE", 1, "1/2/2021 9:06", 4.0, 1, "Aland"),
    ("1002", "10002", LONG_DESCRIPTION, 1, "1/4/2021 10:00", 20.0, 2, "Borduria"),
    ("1002", "10002", LONG_DESCRIPTION, 4, "1/4/2021 10:00", 20.0, 2, "Borduria"),
    ("1003", "10001", "BLUE MUG", 10, "1/31/2021 23:59", 2.25, 1, "Aland"),
    ("1004", "10001", "MUG, BLUE", 1, "2/1/2021 0:01", 2.5, 1, "Borduria"),
    ("1005", "DX1", "DESK FAN", 1, "2/1/2021 12:00", 11.5, 3, "Aland"),
    ("1005", "CX1", "CUSHION", 1, "2/1/2021 12:00", 11.0, 3, "Aland"),
    ("1006", "M", "MANUAL", 1, "2/3/2021 15:30", 0.001, 4, "Aland"),
    ("1007", "BANK FEE", "FEE", 1, "4/1/2021 8:00", 15.0, 5, "Carpania"),
    ("1008", "10003", None, 1, "4/1/2021 8:30", 1.005, 6, "Carpania"),
    ("C1009", "10001", "BLUE MUG", -1, "4/1/2021 9:00", 2.5, 1, "Aland"),
    ("1010", "10001", "BLUE MUG", 0, "4/1/2021 9:00", 2.5, 1, "Aland"),
    ("1011", "10001", "BLUE MUG", 1, "4/1/2021 9:00", 0.0, 1, "Aland"),
    ("1012", "10001", "BLUE MUG", 1, "4/1/2021 9:00", 2.5, None, "Aland"),
    ("1013", "10001", "BLUE MUG", 1, "4/1/2021 9:00", 2.5, nan, "Aland"),
    ("1014", "10001", "BLUE MUG", 1, "2/30/2021 9:05", 2.5, 1, "Aland"),
]


@pytest.fixture(scope="module")
def raw(spark):
    return make_raw_df(spark, [dict(zip(LINE_COLUMNS, row)) for row in SAMPLE_LINES])


@pytest.fixture(scope="module")
def silver(raw):
    return materialize(to_silver(clean_transactions(raw)))


def test_layers_reject_invalid_lines_and_remove_duplicates(raw, silver):
    assert (clean_transactions(raw).count(), silver.count()) == (12, 10)
    assert float(silver.agg(F.sum("total_price")).first()[0]) == 155.01
    assert collect_sorted_rows(
        get_rejected_lines(raw),
        "invoice_no",
        "bad_quantity",
        "bad_price",
        "no_customer",
        "bad_date",
    ) == [
        ("1010", True, False, False, False),
        ("1011", False, True, False, False),
        ("1012", False, False, True, False),
        ("1013", False, False, True, False),
        ("1014", False, False, False, True),
        ("C1009", True, False, False, False),
    ]


def test_computes_rfm_metrics_scores_and_segments(silver):
    customers_df = rfm.with_segment(rfm.rfm_scores(rfm.rfm_metrics(silver)))
    columns = (
        *rfm.CUSTOMER_KEY,
        *rfm.MEASURES,
        "avg_order_value",
        "avg_basket_value",
        "rfm_score",
        "customer_segment",
    )
    assert collect_sorted_rows(cast_decimals_to_double(customers_df), *columns) == [
        (1, "Aland", 60, 2, 34.0, 11.33, 17.0, "211", "Others"),
        (1, "Borduria", 59, 1, 2.5, 2.5, 2.5, "414", "Others"),
        (2, "Borduria", 87, 1, 80.0, 80.0, 80.0, "121", "Cannot_Lose"),
        (3, "Aland", 59, 1, 22.5, 11.25, 22.5, "332", "Others"),
        (5, "Carpania", 0, 1, 15.0, 15.0, 15.0, "543", "Loyal_Customers"),
        (6, "Carpania", 0, 1, 1.01, 1.01, 1.01, "555", "Champions"),
    ]
    assert collect_sorted_rows(
        cast_decimals_to_double(reports.executive_summary(customers_df))
    ) == [(155.01, 6, 25.84, 1.2, 44.2)]


def test_conventional_scores_favour_frequent_and_high_spenders(silver):
    scored_df = rfm.rfm_scores(rfm.rfm_measures(silver), conventional=True)
    score_codes = [
        code
        for *_, code in collect_sorted_rows(scored_df, *rfm.CUSTOMER_KEY, "rfm_score")
    ]
    assert score_codes == ["255", "452", "145", "334", "523", "511"]


def test_purchases_after_the_analysis_date_make_a_customer_invalid(silver):
    counts = rfm.rfm_validation(rfm.rfm_metrics(silver, as_of=date(2021, 2, 1))).first()
    assert (counts.customer_count, counts.invalid_recency, counts.valid_customers) == (
        6,
        2,
        4,
    )


def test_every_score_code_has_one_segment(spark):
    codes_df = make_df(
        spark,
        [("".join(digits),) for digits in product("12345", repeat=3)],
        "rfm_score",
    )
    assert Counter(
        row.customer_segment for row in rfm.with_segment(codes_df).collect()
    ) == {
        "Champions": 9,
        "Loyal_Customers": 10,
        "Potential_Loyalists": 13,
        "New_Customers": 12,
        "At_Risk": 11,
        "Cannot_Lose": 13,
        "Promising": 8,
        "Need_Attention": 10,
        "Others": 39,
    }


def test_product_performance_uses_dense_rank(silver):
    columns = (
        "stock_code",
        "description",
        "total_revenue",
        "avg_unit_price",
        "revenue_rank",
        "quantity_rank",
    )
    assert collect_sorted_rows(
        cast_decimals_to_double(marts.product_performance(silver)), *columns
    ) == [
        ("10001", "BLUE MUG", 30.0, 2.38, 2, 1),
        ("10001", "MUG, BLUE", 2.5, 2.5, 3, 3),
        ("10002", LONG_DESCRIPTION, 80.0, 20.0, 1, 2),
        ("10003", None, 1.01, 1.01, 4, 3),
    ]


def test_moving_averages_span_trading_days(silver):
    daily_rows = (
        cast_decimals_to_double(marts.daily_metrics(silver, lengths=(2, 7)))
        .orderBy("date")
        .collect()
    )
    assert [row.moving_avg_7_days for row in daily_rows] == [
        11.5,
        45.75,
        38.0,
        34.75,
        27.8,
        25.84,
    ]
    assert [row.moving_avg_2_days for row in daily_rows] == [
        11.5,
        45.75,
        51.25,
        23.75,
        12.5,
        8.01,
    ]


def test_growth_is_the_difference_from_the_previous_row(silver):
    series = (
        cast_decimals_to_double(marts.sales_timeseries(silver))
        .orderBy("year", "month", "hour")
        .collect()
    )
    assert [row.revenue_growth for row in series] == [
        None,
        68.5,
        -57.5,
        -20.0,
        20.0,
        -22.5,
        16.01,
    ]


def test_country_totals_count_customer_months(silver):
    countries = cast_decimals_to_double(
        reports.country_totals(marts.geographic_performance(silver))
    ).collect()
    assert list(map(tuple, countries)) == [
        ("Borduria", 82.5, 2),
        ("Aland", 56.5, 3),
        ("Carpania", 16.01, 2),
    ]


def test_category_rules_can_be_overridden(raw):
    lines_df = to_silver(
        clean_transactions(raw), [CategoryRule("contains", "X", "Special")]
    )
    assert collect_sorted_rows(
        lines_df.where("product_category != 'Product'"), "stock_code"
    ) == [("CX1",), ("DX1",)]


def test_timestamp_in_dst_gap_is_preserved(spark):
    row = make_silver_df(spark, [make_line(when="3/10/2024 2:30")]).first()
    assert (row.invoice_date, row.hour, row.day_name) == (
        datetime(2024, 3, 10, 2, 30),
        2,
        "Sunday",
    )


def test_silver_is_independent_of_row_order_duplicates_and_session_config(
    spark, configure
):
    expected = collect_sorted_rows(make_silver_df(spark, EDGE_CASE_LINES))
    configure(
        {
            "spark.sql.ansi.enabled": "false",
            "spark.sql.session.timeZone": "Pacific/Apia",
        }
    )
    shuffled_lines = random.Random(1).sample(
        EDGE_CASE_LINES * 2, 2 * len(EDGE_CASE_LINES)
    )
    assert collect_sorted_rows(make_silver_df(spark, shuffled_lines)) == expected


def test_deduplication_uses_extra_columns_as_tiebreakers(spark):
    bronze_df = clean_transactions(make_raw_df(spark, [make_line()]))
    versions_expr = "stack(3, NULL, map(1, 1), 'web', map(1, 3), 'web', map(1, 2)) AS (channel, tags)"
    deduplicated_df = deduplicate_lines(bronze_df.selectExpr("*", versions_expr))
    assert collect_sorted_rows(deduplicated_df, "channel", "tags") == [("web", {1: 2})]
    assert_same_rows(deduplicate_lines(deduplicated_df), deduplicated_df)
