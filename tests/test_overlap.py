"""Compare pair counting, graph algorithms and similarity search with brute force on skewed and dense data."""

from __future__ import annotations

import random
from collections import Counter, defaultdict
from itertools import combinations, pairwise

import pytest
from tallyhouse.operators.graphs import connected_components, page_rank
from tallyhouse.queries.catalog import load_query_sql
from tests.builders import make_df
from tests.comparison import connect
from tests.costs import shuffles


def test_connected_components_handles_long_chains_and_stars(spark):
    chain = range(150)
    star = range(200, 260)
    pair = range(300, 302)
    edges = [*pairwise(chain), *((star[0], leaf) for leaf in star[1:]), tuple(pair)]
    components = defaultdict(list)
    for node, component in connected_components(
        make_df(spark, edges, "item", "partner")
    ).collect():
        components[component].append(node)
    assert sorted(map(sorted, components.values())) == [
        list(chain),
        list(star),
        list(pair),
    ]


@pytest.mark.parametrize("shard_size", [1000, 4], ids=["whole", "hub_in_shards"])
def test_page_rank_matches_reference_power_iteration(spark, shard_size):
    edges = [(0, leaf, leaf) for leaf in range(1, 20)] + [(1, 2, 5), (30, 31, 3)]
    directed_edges = edges + [(dst, src, weight) for src, dst, weight in edges]
    out_weights = Counter()
    for node, _, weight in directed_edges:
        out_weights[node] += weight
    scores = dict.fromkeys(out_weights, 1 / len(out_weights))
    for _ in range(7):
        scores = {
            node: 0.15 / len(out_weights)
            + 0.85
            * sum(
                scores[src] * w / out_weights[src]
                for src, dst, w in directed_edges
                if dst == node
            )
            for node in out_weights
        }

    ranks_df = page_rank(
        make_df(spark, edges, "item", "partner", "weight"),
        iterations=7,
        shard_size=shard_size,
    )
    assert {row.node: row.score for row in ranks_df.collect()} == pytest.approx(
        scores, rel=1e-12
    )


def assert_precision_and_recall(
    actual_rows: list, products_by_customer: dict[int, set]
) -> None:
    eligible = {
        customer: codes
        for customer, codes in products_by_customer.items()
        if len(codes) >= 10
    }
    expected_pairs = {
        (a, b): (
            len(codes_a & codes_b),
            len(codes_a & codes_b) / len(codes_a | codes_b),
        )
        for a, codes_a in eligible.items()
        for b, codes_b in eligible.items()
        if a != b and 10 * len(codes_a & codes_b) >= 3 * len(codes_a | codes_b)
    }
    assert all(expected_pairs[row[:2]] == row[2:] for row in actual_rows)
    assert len({row[:2] for row in actual_rows}) == len(actual_rows)
    assert max(Counter(row.customer_id for row in actual_rows).values()) <= 5
    assert len(actual_rows) >= 0.97 * sum(
        min(count, 5) for count in Counter(a for a, _ in expected_pairs).values()
    )


def test_page_rank_does_not_shuffle_contributions_between_hubs(spark, configure):
    configure({"spark.sql.shuffle.partitions": "32"})
    edges_df = make_df(
        spark,
        [(src, dst, 1) for src, dst in combinations(range(40), 2)],
        "item",
        "partner",
        "weight",
    )

    def count_shuffled_rows(iterations: int) -> int:
        with shuffles(spark) as shuffle_metrics:
            page_rank(edges_df, iterations).collect()
        return shuffle_metrics.rows

    assert count_shuffled_rows(2) - count_shuffled_rows(1) <= 2 * 40


@pytest.fixture
def one_partition_and_small_tasks(configure, monkeypatch):
    configure(
        {
            "spark.sql.shuffle.partitions": "1",
            "spark.sql.adaptive.coalescePartitions.minPartitionSize": "1k",
        }
    )
    monkeypatch.setattr("tallyhouse.session.NARROW_ROWS_PER_PARTITION", 2_000)
    monkeypatch.setattr("tallyhouse.session.NARROW_BYTES_PER_TASK", 2**14)
