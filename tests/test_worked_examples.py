"""Query tests on small inputs with hand-calculated expected results, mostly covering boundary conditions."""

from __future__ import annotations

from datetime import date, datetime, timedelta

import pytest

from tallyhouse.queries.catalog import QUERIES
from tests.builders import make_feed_df, make_line, make_message, write_lines

JANUARY, FEBRUARY, MARCH, APRIL = (date(2024, month, 1) for month in range(1, 5))

# Customer 1 buys in January, February and April, customer 2 in January, and customer 3 in February.
THREE_CUSTOMERS = [
    make_line("1", when="1/31/2024 23:59", price=1.0),
    make_line("2", when="2/1/2024 0:00", price=2.0, country=None),
    make_line("3", when="4/1/2024 9:00", price=4.0),
    make_line("4", when="1/2/2024 9:00", price=8.0, customer=2),
    make_line("5", when="2/9/2024 9:00", price=16.0, customer=3),
]


def noon(day_offset: int) -> datetime:
    """Return the noon timestamp `day_offset` days after Monday, 1 January 2024."""
    return datetime(2024, 1, 1, 12) + timedelta(day_offset)


@pytest.fixture
def answer(spark, tmp_path):
    def run_query(
        query_name: str, lines: list[dict], feed: list[dict] | None = None
    ) -> set[tuple]:
        write_lines(tmp_path / "invoice_lines.parquet", lines)
        if feed:
            make_feed_df(spark, feed).write.parquet(
                str(tmp_path / "invoice_feed.parquet")
            )
        rows = QUERIES[query_name](spark, str(tmp_path)).collect()
        distinct_rows = {
            tuple(tuple(value) if isinstance(value, list) else value for value in row)
            for row in rows
        }
        assert len(distinct_rows) == len(rows)
        return distinct_rows

    return run_query


def test_price_at_five_times_or_one_fifth_of_lower_median_is_outlier(answer):
    lines = [
        make_line(str(n), when=noon(0), price=price)
        for n, price in enumerate([0.2, 0.21, 1.0, 2.0, 4.99, 5.0])
    ]
    assert answer("price_outlier_lines", lines) == {
        ("0", "100", 1, noon(0), 0.2, 1, "low"),
        ("5", "100", 1, noon(0), 5, 1, "high"),
    }


def test_price_history_spans_days_without_sales_and_breaks_ties_by_higher_price(answer):
    sales = [(0, 2.0), (5, 2.0), (5, 1.0), (6, 1.0)]
    lines = [
        make_line(str(n), when=noon(day), price=price)
        for n, (day, price) in enumerate(sales)
    ]
    assert answer("product_price_history", lines) == {
        ("100", JANUARY, date(2024, 1, 7), 2, None, 2),
        ("100", date(2024, 1, 7), None, 1, 2, 1),
    }


def test_price_volume_bridge_reconciles_to_revenue_change(answer):
    january_lines = [
        make_line("1", "1", noon(0), quantity=2, price=5.0),
        make_line("1", "2", noon(0), price=7.0),
    ]
    february_lines = [
        make_line("2", "1", noon(31), quantity=3, price=4.0),
        make_line("2", "3", noon(31), price=1.0),
    ]
    assert answer("price_volume_bridge", january_lines + february_lines) == {
        (FEBRUARY, 17, 5, -3, 1, 7, 13)
    }


def test_elasticity_is_minus_two_when_doubling_price_quarters_quantity(answer):
    product_weeks = [("1", week) for week in range(8)] + [
        ("2", week) for week in range(7)
    ]
    lines = [
        make_line(
            str(week),
            code,
            noon(7 * week),
            quantity=4 - 3 * (week % 2),
            price=1.0 + week % 2,
        )
        for code, week in product_weeks
    ]
    assert list(answer("price_elasticity", lines)) == [
        ("1", 8, 1, 2, pytest.approx(-2))
    ]


def test_revenue_cube_distinguishes_null_country_from_grand_total(answer):
    cube_rows = answer("revenue_cube", THREE_CUSTOMERS)
    assert (None, None, None, True, True, True, 31, 5, 5, 3, 1) in cube_rows
    assert (None, None, None, False, True, True, 2, 1, 1, 1, 1) in cube_rows


def test_moving_averages_include_days_without_sales_and_ytd_resets(answer):
    assert answer(
        "calendar_daily_trend",
        [make_line("1", when=noon(-1), price=0.01), make_line("2", when=noon(1))],
    ) == {
        ("Aland", date(2023, 12, 31), 0.01, 0.01, 0.01, 0.01),
        ("Aland", JANUARY, 0, 0.01, 0.01, 0),
        ("Aland", date(2024, 1, 2), 2.5, 0.84, 0.84, 2.5),
    }


def test_revenue_at_exactly_twice_or_half_baseline_is_anomaly(answer):
    lines = [
        make_line(str(week), when=noon(7 * week), price=price)
        for week, price in enumerate([4.0] * 8 + [8.0, 2.0, 7.99])
    ]
    assert answer("daily_revenue_anomalies", lines) == {
        ("Aland", noon(56).date(), 8, 4, "spike"),
        ("Aland", noon(63).date(), 2, 4, "drop"),
    }


def test_period_growth_is_null_when_previous_month_is_missing(answer):
    prices_by_date = {"1/5/2023 9:00": 8.0, "12/5/2023 9:00": 4.0, "1/5/2024 9:00": 6.0}
    assert answer(
        "country_period_growth",
        [
            make_line(sold_at, when=sold_at, price=prices_by_date[sold_at])
            for sold_at in prices_by_date
        ],
    ) == {
        ("Aland", 2023, 1, 8, None, None, None, None),
        ("Aland", 2023, 12, 4, None, None, None, None),
        ("Aland", 2024, 1, 6, 4, 8, 0.5, -0.25),
    }


# As the only customer, customer 1 has RFM score 511. From April, customers 1, 2 and 3 score 313, 521 and 432.
LATE_JOINER_LINES = [
    make_line("1", when=noon(0), price=1.0),
    make_line("2", when=noon(100), price=8.0, customer=2),
    make_line("3", "200", noon(99), price=7.0, customer=3),
]


def test_segment_history_merges_consecutive_snapshots_with_same_segment(answer):
    # In May, customer 3's RFM score rises to 511, which moves customer 2 to 432 and customer 1 to 323.
    may = date(2024, 5, 1)
    assert answer(
        "segment_history",
        [*LATE_JOINER_LINES, make_line("4", when=noon(125), customer=3)],
    ) == {
        (1, "Aland", "New_Customers", JANUARY, may, 2),
        (1, "Aland", "Promising", may, None, 1),
        (2, "Aland", "Others", APRIL, None, 2),
        (3, "Aland", "Others", APRIL, may, 1),
        (3, "Aland", "New_Customers", may, None, 1),
    }


def test_customers_acquired_after_cutoff_migrate_from_unscored(answer):
    assert answer("segment_migration", LATE_JOINER_LINES) == {
        ("New_Customers", "New_Customers", 1, 0, 1),
        ("Unscored", "Others", 2, 15, 1),
    }


def test_lift_is_ratio_of_segment_share_to_overall_share(answer):
    assert sorted(answer("segment_top_products", LATE_JOINER_LINES)) == [
        ("New_Customers", 1, "100", 1, 1, pytest.approx(16 / 9)),
        ("Others", 1, "100", 8, 1, pytest.approx(8 / 15 * 16 / 9)),
        ("Others", 2, "200", 7, 1, pytest.approx(16 / 15)),
    ]


def test_return_matches_only_sales_at_or_before_its_timestamp(answer):
    sales = [
        make_line("9", when=noon(1), quantity=9),
        make_line("10", when=noon(1), quantity=2),
    ]
    returns = [
        make_line(f"C{day}", when=noon(day), quantity=-1 - day) for day in range(3)
    ]
    assert answer("return_matching", sales + returns) == {
        ("C0", "100", 1, noon(0), 1, 2.5, None, None, None, None, "unmatched"),
        ("C1", "100", 1, noon(1), 2, 5, "10", noon(1), 2, 0, "matched"),
        ("C2", "100", 1, noon(2), 3, 7.5, "10", noon(1), 2, 1, "excess"),
    }


def test_category_audit_flags_products_matching_charge_prefix(answer):
    assert answer(
        "category_audit", [make_line(code=code) for code in ("D", "D123", "123D")]
    ) == {
        ("D", "Discount", 1, 2.5, False),
        ("D123", "Discount", 1, 2.5, True),
    }


def test_message_is_late_when_delay_exceeds_one_day(answer):
    invoice_dates = [noon(0), noon(0) - timedelta(minutes=1), noon(2), "soon"]
    feed = [
        make_message(message_id, make_line(when=sold_at), sent_at=noon(1))
        for message_id, sold_at in enumerate(invoice_dates)
    ]
    assert answer("feed_timeliness", [], feed + feed[:1]) == {
        (noon(1).date(), 4, 1, 1, 1, 1, 1441)
    }


def test_channel_share_of_resent_line_uses_full_week_revenue(answer):
    history = [
        make_line("1", when=noon(0), price=1.0),
        make_line("2", when=noon(6), price=3.0),
    ]
    assert answer(
        "channel_performance",
        history,
        [make_message(1, history[0], timedelta(days=99), channel="web")],
    ) == {
        (JANUARY, "web", 1, 1, 1, 1, 0.25),
        (JANUARY, None, 3, 1, 1, 3, 0.75),
    }
