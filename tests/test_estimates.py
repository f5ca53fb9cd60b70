"""Compare approximate query results with exact results computed by DuckDB."""

from __future__ import annotations

from bisect import bisect_left, bisect_right
from collections import defaultdict
from math import sqrt

from tallyhouse.operators import sketches
from tallyhouse.operators.segments import with_control_group
from tallyhouse.queries import estimates, segments
from tallyhouse.queries.catalog import load_query_sql
from tallyhouse.sources.tables import SCORE_BOUNDARIES
from tests.builders import make_df
from tests.comparison import assert_same_rows, connect


def query_exact_results(
    data_dir: str, query_name: str, sql_template: str
) -> list[tuple]:
    return (
        connect(data_dir)
        .sql(sql_template.format(f"({load_query_sql(query_name)})"))
        .fetchall()
    )


def test_approx_distinct_counts_are_within_tolerance_at_every_rollup_level(
    spark, shop_dir
):
    exact_rows = query_exact_results(
        shop_dir,
        "silver",
        """SELECT ['country_month', 'country', 'month', 'total'][grouping(country, month_start) + 1],
               country, month_start, count(*),
               count(DISTINCT customer_id), count(DISTINCT invoice_no), count(DISTINCT stock_code)
           FROM {} GROUP BY CUBE (country, month_start)""",
    )
    approx_by_key = {
        row[:4]: row[4:]
        for row in estimates.approx_distinct_rollup(spark, shop_dir).collect()
    }
    assert set(approx_by_key) == {row[:4] for row in exact_rows}
    for row in exact_rows:
        assert all(
            abs(approx - exact) <= 0.05 * exact
            for approx, exact in zip(approx_by_key[row[:4]], row[4:])
        )


def test_approx_rfm_scores_track_exact_ranks_and_apply_to_new_customers(
    spark, shop_dir, warehouse
):
    scored_rows = estimates.approx_rfm_scores(
        spark, shop_dir, warehouse.location
    ).collect()
    assert {row[:5] for row in scored_rows} == {
        row[:5] for row in query_exact_results(shop_dir, "rfm_scores", "FROM {}")
    }
    for value_quintile_pairs in (
        [(row.recency, 6 - row.r_score) for row in scored_rows],
        [(-row.frequency, row.f_score) for row in scored_rows],
        [(-row.monetary, row.m_score) for row in scored_rows],
    ):
        values = sorted(value for value, _ in value_quintile_pairs)
        assert len(set(value_quintile_pairs)) == len(set(values))
        for value, quintile in value_quintile_pairs:
            relative_rank = bisect_left(values, value) / len(values)
            assert (
                1 + int(5 * max(relative_rank - 0.01, 0))
                <= quintile
                <= 1 + int(5 * (relative_rank + 0.01))
            )

    new_customer_df = make_df(spark, [(0, 1, 1e12)], "recency", "frequency", "monetary")
    row = sketches.scores_from_boundaries(
        new_customer_df, warehouse.read(SCORE_BOUNDARIES)
    ).first()
    assert (row.r_score, row.m_score) == (5, 1)


def test_approx_quantiles_are_observed_values_within_rank_tolerance(spark, shop_dir):
    exact_rows = query_exact_results(
        shop_dir,
        "silver",
        """SELECT country, year, month, list(value ORDER BY value)
           FROM (SELECT country, year, month, invoice_no, sum(cents) / 100 AS value
                 FROM {} WHERE invoice_no IS NOT NULL GROUP BY ALL)
           GROUP BY ALL""",
    )
    approx_by_key = {
        row[:3]: row[3:]
        for row in estimates.approx_basket_quantiles(spark, shop_dir).collect()
    }
    assert set(approx_by_key) == {row[:3] for row in exact_rows}
    for *group_key, values in exact_rows:
        count, *quantiles = approx_by_key[tuple(group_key)]
        tolerance = 1 + 0.005 * count
        assert count == len(values) and quantiles == sorted(quantiles)
        for probability, value in zip((0.5, 0.9, 0.99), quantiles):
            assert value in values
            assert (
                bisect_left(values, value) + 1 - tolerance
                <= probability * count
                <= bisect_right(values, value) + tolerance
            )


def assert_frequent_items_match(approx_rows: list, exact_rows: list[tuple]) -> None:
    approx_by_key = {row[:3]: row[3:] for row in approx_rows}
    assert set(approx_by_key) <= {row[:3] for row in exact_rows}
    for *group_key, line_count, month_total in exact_rows:
        if tuple(group_key) in approx_by_key:
            estimate, total = approx_by_key[tuple(group_key)]
            assert (
                total == month_total
                and line_count >= 0.002 * total
                and abs(estimate - line_count) <= 0.001 * total
            )
        else:
            assert line_count < 0.003 * month_total


def test_frequent_products_are_found_in_every_month(spark, shop_dir):
    counts_sql = """
        SELECT year, month, stock_code, count(*), sum(count(*)) OVER (PARTITION BY year, month)
        FROM {} GROUP BY year, month, stock_code"""
    assert_frequent_items_match(
        estimates.approx_frequent_products(spark, shop_dir).collect(),
        query_exact_results(shop_dir, "goods", counts_sql),
    )


def test_frequent_products_are_found_when_cardinality_exceeds_sketch_capacity(spark):
    stock_code_expr = "string(if(id % 2 = 0, id, -int(sqrt(id / 2)))) AS stock_code"
    lines_df = spark.range(200_000).selectExpr(
        "2025 AS year", "1 AS month", stock_code_expr, "'Product' AS product_category"
    )
    exact_df = (
        lines_df.groupBy("year", "month", "stock_code")
        .count()
        .selectExpr("*", "200000")
    )
    approx_rows = sketches.frequent_products(lines_df).collect()
    assert approx_rows
    assert_frequent_items_match(
        approx_rows, [tuple(row) for row in exact_df.where("count > 1").collect()]
    )


def test_control_group_is_an_unbiased_deterministic_ten_percent_sample(spark):
    customers_df = spark.range(40_000).selectExpr(
        "int(id div 2) AS customer_id", "id div 10000 AS segment"
    )
    assigned_df = with_control_group(customers_df)
    control_df = assigned_df.where("is_control")
    assert all(
        abs(count / 2 - 500) <= 1.2 * sqrt(5000)
        for _, count in control_df.groupBy("segment").count().collect()
    )
    assert assigned_df.distinct().count() == 20_000
    assert_same_rows(
        with_control_group(customers_df.repartition(3)).where("is_control"), control_df
    )
    assert (
        control_df.intersect(with_control_group(customers_df, seed="another")).count()
        < 300
    )


def test_every_scored_customer_has_one_holdout_assignment(spark, shop_dir):
    rows = segments.segment_holdout_sample(spark, shop_dir).collect()
    customers_sql = "SELECT customer_id, country, customer_segment, monetary FROM {}"
    exact_rows = query_exact_results(shop_dir, "gold_customer_analytics", customers_sql)
    assert len(rows) == len(exact_rows) and {row[:4] for row in rows} == set(exact_rows)
    flags_by_customer = defaultdict(set)
    for row in rows:
        flags_by_customer[row.customer_id].add(row.is_control)
    assert all(flags in ({True}, {False}) for flags in flags_by_customer.values())
