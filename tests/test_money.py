from __future__ import annotations

from decimal import Decimal
from fractions import Fraction
from math import floor

from hypothesis import example, given, settings
from hypothesis import strategies as st

from tallyhouse.functions.money import line_total, rounded_ratio
from tallyhouse.operators.rfm import rfm_metrics
from tests.builders import make_df, make_line, make_silver_df


def round_half_up(value: Fraction, scale: int) -> Decimal:
    magnitude = floor(abs(value) * 10**scale + Fraction(1, 2))
    return Decimal(magnitude if value >= 0 else -magnitude).scaleb(-scale)


@settings(max_examples=15, deadline=None, database=None)
@given(
    st.lists(
        st.tuples(st.integers(-(10**18), 10**18), st.integers(1, 10**13)), min_size=1
    ),
    st.integers(1, 2),
)
# Ratios just below half a cent, where rounding to six decimals first would cause a double-rounding error.
@example([(10_000, 20_001), (10**12, 2 * 10**12 + 1), (1, 2), (-1, 2)], 2)
def test_ratio_is_rounded_once_and_half_up(spark, pairs, scale):
    ratios_df = make_df(spark, pairs, "cents", "count").select(
        rounded_ratio("cents * 0.01", "count", scale)
    )
    assert [row[0] for row in ratios_df.collect()] == [
        round_half_up(Fraction(cents, 100 * n), scale) for cents, n in pairs
    ]


def test_ratio_with_zero_denominator_is_null(spark):
    assert spark.range(1).select(rounded_ratio("1", "id")).first()[0] is None


def test_line_total_is_decimal_and_null_on_overflow(spark):
    lines_df = make_df(
        spark,
        [(1, 1.005), (3, 0.00165), (1, 0.001), (1, 1e300)],
        "quantity",
        "unit_price",
    )
    assert [row[0] for row in lines_df.select(line_total()).collect()] == [
        Decimal("1.01"),
        Decimal("0.01"),
        0,
        None,
    ]


def test_barcode_entered_as_price_is_summed_without_precision_loss(spark):
    lines = [
        make_line("1", quantity=2_000, price=5_012_345_678_900.0),
        make_line("2", price=0.01),
    ]
    customer = rfm_metrics(make_silver_df(spark, lines)).first()
    assert customer.monetary == Decimal("10024691357800000.01")
    assert customer.avg_basket_value == Decimal("5012345678900000.01")
