"""Test models against simple baselines on holdout sales, and on synthetic lines with known results."""

from __future__ import annotations

import random
from collections import defaultdict
from datetime import datetime, timedelta
from string import ascii_uppercase, digits

import numpy as np
import pytest

from tallyhouse.models import demand, outlook
from tallyhouse.models.clusters import ClusterModel
from tallyhouse.models.themes import UNTHEMED, description_themes
from tallyhouse.operators.products import product_master
from tallyhouse.operators.rfm import rfm_measures, valid_customers
from tallyhouse.queries.dataset import Dataset
from tallyhouse.sources.scratch import materialize, materialize_parquet
from tests.builders import make_df, make_line, make_silver_df


@pytest.fixture(scope="module")
def silver(spark, shop_dir):
    return materialize(Dataset(spark, shop_dir).silver())


def area_under_curve(scores: np.ndarray, labels: np.ndarray) -> float:
    return (np.sign(scores[labels][:, None] - scores[~labels][None, :]).mean() + 1) / 2


@pytest.fixture(scope="module")
def large_shop(spark, data_root):
    silver_df = Dataset(spark, str(data_root / "sf0.1")).lean_silver()
    return materialize_parquet(
        silver_df.select("customer_id", "invoice_date", "total_price")
    )


def test_period_boundaries_are_correct_with_insufficient_training_data(spark):
    end_date = datetime(2025, 5, 1, 9)
    purchases = [(1, 0), (1, 89), (1, 90), (1, 179), (1, 180), (2, 95), (3, 89)]
    lines = [
        make_line(
            str(n),
            when=end_date - timedelta(days_ago),
            customer=customer_id,
            price=2.0**n,
        )
        for n, (customer_id, days_ago) in enumerate(purchases)
    ]
    snapshots = outlook.build_customer_snapshots(make_silver_df(spark, lines))

    churn_rows = sorted(outlook.ChurnModel.fit(snapshots).predict(snapshots).collect())
    value_rows = sorted(outlook.ValueModel.fit(snapshots).predict(snapshots).collect())
    assert [row[:3] for row in churn_rows] == [(1, 0, False), (2, 5, True)]
    assert [row[:3] for row in value_rows] == [(1, 4 + 8, 1 + 2), (2, 32, 0)]
    assert all(0 < row.churn_probability < 1 for row in churn_rows) and all(
        row.predicted_revenue >= 0 for row in value_rows
    )


def test_demand_weeks_are_anchored_to_latest_sale_in_any_category(spark):
    end_date = datetime(2025, 5, 1, 9)
    day_offsets = [6, 7, 27, 28, 34, 35]
    lines = [
        make_line(str(n), when=end_date - timedelta(days_ago), quantity=2**n)
        for n, days_ago in enumerate(day_offsets)
    ]
    forecast_df = demand.forecast_demand(
        make_silver_df(
            spark,
            [*lines, make_line("8", "POST", end_date), make_line("9", "999", end_date)],
        )
    )
    assert [row[:4] for row in sorted(forecast_df.collect())] == [
        ("100", 1, 4, 24),
        ("100", 2, 0, 24),
        ("100", 3, 2, 24),
        ("100", 4, 1, 24),
    ]


def test_identical_customers_share_one_cluster_at_the_origin(spark):
    columns = ("customer_id", "country", "recency", "frequency", "monetary")
    customers_df = make_df(
        spark, [(customer_id, "Aland", 3, 7, 0.1) for customer_id in range(7)], *columns
    )
    assert {
        row[2:]
        for row in ClusterModel.fit(customers_df).predict(customers_df).collect()
    } == {(0, 0, 0, 0)}


def test_themes_group_by_product_type_not_colour(spark):
    product_types = ["TEA CUP", "garden lantern", "さくら WIND CHIME"]
    lines = [
        make_line(
            "1",
            f"{type_index}{model_no}{colour_code}",
            description=f"{colour} {product_type}",
        )
        for type_index, product_type in enumerate(product_types)
        for model_no in range(10, 15)
        for colour_code, colour in zip("ABE", ["RED", "DUSK BLUE", "GREEN"])
    ]
    unthemed_lines = [
        make_line("1", "91", description=None),
        make_line("1", "92", description="123 ?"),
        make_line("1", "POST"),
    ]
    themes_by_prefix = defaultdict(set)
    for row in description_themes(
        product_master(make_silver_df(spark, lines + unthemed_lines)), counts=[3]
    ).collect():
        themes_by_prefix[row.stock_code[0]].add(row.theme)

    assert themes_by_prefix.pop("9") == {UNTHEMED} and len(themes_by_prefix) == len(
        product_types
    )
    for type_index, (theme,) in themes_by_prefix.items():
        assert set(product_types[int(type_index)].upper().split()) <= set(
            theme.split(" / ")
        )


def make_product_master(spark, descriptions: list[str]):
    """Build a product master DataFrame, replacing digits in the descriptions with letters."""
    digits_to_letters = str.maketrans(digits, ascii_uppercase[:10])
    rows = [
        (str(code), text.translate(digits_to_letters), "Product", 1.0)
        for code, text in enumerate(descriptions)
    ]
    return make_df(
        spark, rows, "stock_code", "description", "product_category", "total_revenue"
    )


def test_large_vocabulary_is_not_truncated(spark):
    products_df = make_product_master(spark, [f"WORD{n // 2}" for n in range(44_000)])
    assert (
        description_themes(products_df, counts=[4])
        .where("theme_id IS NOT NULL")
        .count()
        == 44_000
    )
