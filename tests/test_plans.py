"""Test the physical plan properties that determine whether a job scales."""

from __future__ import annotations

import re

import pytest

from tallyhouse.operators import customers, joins, marts, products, rfm
from tallyhouse.plans.layers import write_silver
from tallyhouse.queries.dataset import Dataset
from tallyhouse.sources.tables import SILVER
from tallyhouse.sources.warehouse import partition_filter


@pytest.fixture
def plan_of(capsys):
    def explain(df) -> str:
        df.explain("formatted")
        return capsys.readouterr().out

    return explain


@pytest.fixture
def data(spark, sample_dir):
    return Dataset(spark, sample_dir)


def test_validation_filters_are_pushed_down_and_dates_are_parsed_once(data, plan_of):
    plan = plan_of(data.lean_silver())
    assert re.search(
        r"PushedFilters: .*GreaterThan\(quantity,0\).*GreaterThan\(unit_price,0.0\)",
        plan,
    )
    assert not re.search(r"ReadSchema: .*(description|country)", plan)
    assert plan.count("RLIKE") == 1


def test_duplicates_are_dropped_before_the_shuffle(data, plan_of):
    assert re.search(r"row_number\(\), 1, Partial", plan_of(data.silver()))


def test_silver_month_filter_uses_partition_pruning(data, warehouse, plan_of):
    filtered_df = write_silver(warehouse, data.silver()).where(
        partition_filter(SILVER, [(2024, 3), (2025, 1)])
    )
    assert re.search(r"PartitionFilters: .*year.*month", plan_of(filtered_df))


@pytest.mark.parametrize(
    "limit, join", [(10_000, "BroadcastHashJoin"), (1_000, "SortMergeJoin")]
)
def test_broadcast_join_is_used_only_below_the_size_limit(
    spark, plan_of, monkeypatch, limit, join
):
    monkeypatch.setattr(joins, "MAX_BROADCAST_BYTES", limit)
    lookup_df = joins.broadcast_if_small(
        spark.range(2).selectExpr("id", "repeat('x', 1000) AS text")
    )
    assert join in plan_of(joins.join_null_safe(spark.range(100), lookup_df, ["id"]))


def test_skew_join_is_optimized_even_when_grouping_by_the_join_key(
    spark, plan_of, configure
):
    configure(
        {
            "spark.sql.adaptive.forceOptimizeSkewedJoin": "false",
            "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "1k",
            "spark.sql.adaptive.advisoryPartitionSizeInBytes": "1k",
        }
    )
    lines_df = spark.range(50_000, numPartitions=8).selectExpr(
        "if(id % 10 = 0, id % 100, NULL) AS account", "id"
    )
    accounts_df = (
        spark.range(100).selectExpr("nullif(id, 1) AS account").distinct().hint("merge")
    )
    totals_df = (
        joins.join_null_safe(lines_df, accounts_df, ["account"])
        .groupBy("account")
        .sum("id")
    )
    totals_df.collect()
    assert "skew=true" in plan_of(totals_df)


@pytest.mark.parametrize(
    "operator",
    [
        pytest.param(
            lambda silver_df: rfm.rfm_scores(rfm.rfm_measures(silver_df)),
            id="rfm_scores",
        ),
        marts.product_performance,
        products.abc_classes,
        customers.invoice_totals,
    ],
)
def test_rankings_never_sort_a_whole_table_or_group_in_one_task(
    data, plan_of, operator
):
    plan = plan_of(operator(data.silver()))
    assert all(
        "_slice" in window
        for window in re.findall(
            r"windowspecdefinition\((.*?)specifiedwindowframe", plan
        )
    )
    assert not re.search(r"CartesianProduct|NestedLoopJoin|EvalPython|InPandas", plan)


def test_lines_are_preaggregated_by_order_before_count_distinct_expand(data, plan_of):
    plan_tree = plan_of(marts.daily_totals(data.silver())).split("\n\n")[0]
    assert re.search(r"Expand \(\d+\)\n.*HashAggregate", plan_tree)
