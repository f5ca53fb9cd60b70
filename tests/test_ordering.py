"""Compare the distributed ranking operators with Spark's built-in single-task window functions."""

from __future__ import annotations

import random

import pytest
from pyspark.sql.functions import desc

from tallyhouse.operators.ordering import (
    with_running_totals,
    with_dense_ranks,
    with_positions,
    with_tiles,
)
from tests.builders import make_df
from tests.comparison import assert_same_rows

pytestmark = pytest.mark.usefixtures("as_on_a_cluster")


@pytest.fixture(scope="module")
def rows(spark):
    """Build skewed data: two groups and one value each cover about a third of the rows; other groups have 1 to 12 rows."""
    rng = random.Random(7)
    groups = (
        ["hot"] * 90
        + [None] * 80
        + [f"size {size}" for size in range(1, 13) for _ in range(size)]
    )
    records = [
        (row_id, group, rng.choice([5, *rng.sample(range(40), 2)]))
        for row_id, group in enumerate(groups)
    ]
    return make_df(spark, records, "id", "team", "value")


@pytest.mark.parametrize("within", [[], ["team"]])
def test_running_totals_match_window_aggregates(rows, within):
    partition_clause = "PARTITION BY team" if within else ""
    expected_df = rows.selectExpr(
        "*",
        f"count(*) OVER ({partition_clause} ORDER BY value DESC, id) AS running_rows",
        f"sum(value) OVER ({partition_clause} ORDER BY value DESC, id) AS running_value",
        f"count(*) OVER ({partition_clause}) AS overall_rows",
        f"sum(value) OVER ({partition_clause}) AS overall_value",
    )
    assert_same_rows(
        with_running_totals(rows, [desc("value"), "id"], within, ["value"]), expected_df
    )


@pytest.mark.parametrize("within", [[], ["team"]])
def test_tiles_match_ntile(rows, within):
    partition_clause = "PARTITION BY team" if within else ""
    expected_df = rows.selectExpr(
        "*",
        f"ntile(5) OVER ({partition_clause} ORDER BY value, id) AS up",
        f"ntile(5) OVER ({partition_clause} ORDER BY value DESC, id) AS down",
    )
    assert_same_rows(
        with_tiles(rows, {"up": "value", "down": "-value"}, 5, ["id"], within),
        expected_df,
    )


def test_positions_match_row_number(rows):
    expected_df = rows.selectExpr(
        "*",
        "row_number() OVER (PARTITION BY team ORDER BY value, id) AS position",
        "count(*) OVER (PARTITION BY team) AS group_size",
    )
    assert_same_rows(with_positions(rows, ["value", "id"], ["team"]), expected_df)


def test_dense_ranks_match_dense_rank(rows):
    expected_df = rows.selectExpr(
        "*",
        "dense_rank() OVER (ORDER BY value DESC) AS by_value",
        "dense_rank() OVER (ORDER BY id) AS by_id",
    )
    assert_same_rows(
        with_dense_ranks(rows, {"by_value": "-value", "by_id": "id"}), expected_df
    )
