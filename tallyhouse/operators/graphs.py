"""Iterative algorithms on undirected graphs, given as one ``item, partner`` row per edge."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    expr,
    lit,
    monotonically_increasing_id,
)

from tallyhouse.operators.joins import join_null_safe, broadcast_if_small, union_by_name
from tallyhouse.sources.scratch import materialize

# Above this degree, a node's edges are distributed across multiple tasks.
MAX_EDGES_PER_SHARD = 200_000

# A hub's degree exceeds both MIN_HUB_DEGREE and 1 / MAX_HUBS of the total degree, which limits the hub count.
MIN_HUB_DEGREE = 32
MAX_HUBS = 1_000_000


def _symmetrize_edges(edges: DataFrame, *extra_columns: str) -> DataFrame:
    return edges.selectExpr(
        "stack(2, item, partner, partner, item) AS (node, neighbour)", *extra_columns
    )


def degrees(edges: DataFrame) -> DataFrame:
    """Return ``node, degree`` for every node with an edge."""
    return _symmetrize_edges(edges).groupBy("node").agg(expr("count(*) AS degree"))


def connected_components(edges: DataFrame) -> DataFrame:
    """Return ``node, component`` for every node with an edge; a component is identified by one of its nodes.

    Uses randomised contraction (Bögeholz, Brand and Todor, ICDE 2020): each node merges into the node with
    the lowest hash among itself and its neighbours. The graph shrinks by a constant factor per iteration, so
    even a long chain takes a logarithmic number of steps, and no adjacency list is collected in a single task.
    """
    mappings = []
    while not mappings or not edges.isEmpty():
        hashes = (
            f"struct(xxhash64({col}, {len(mappings)}) AS draw, {col} AS name)"
            for col in ("node", "neighbour")
        )
        representative = expr(f"min(least({', '.join(hashes)})).name AS component")
        mapping = materialize(
            _symmetrize_edges(edges).groupBy("node").agg(representative)
        )
        mappings.append(mapping)
        contracted = _relabel_nodes(
            _relabel_nodes(edges, "item", mapping), "partner", mapping
        ).where("item != partner")
        endpoints = (
            "least(item, partner) AS item",
            "greatest(item, partner) AS partner",
        )
        edges = materialize(contracted.selectExpr(*endpoints).distinct())

    components = mappings.pop()
    while mappings:
        components = _relabel_nodes(mappings.pop(), "component", components)
    return components


def _relabel_nodes(df: DataFrame, column: str, mapping: DataFrame) -> DataFrame:
    """Replace each node in ``column`` with its component in ``mapping``, leaving unmapped nodes unchanged."""
    lookup = mapping.selectExpr(f"node AS {column}", "component AS _merged")
    joined = join_null_safe(df, lookup, [column], "left")
    return joined.withColumn(column, coalesce("_merged", column)).drop("_merged")


def page_rank(
    edges: DataFrame,
    iterations: int = 20,
    damping: float = 0.85,
    shard_size: int = MAX_EDGES_PER_SHARD,
) -> DataFrame:
    """Run weighted PageRank on ``item, partner, weight`` edges, returning ``node, degree, total_weight, score``.

    Edges are encoded with numeric ids, partitioned and cached once, so iterations only transfer scores.
    Arcs from hubs are partitioned by target, and hub scores are broadcast. Other arcs are partitioned by
    source. All contributions from or to hubs are therefore pre-aggregated before the shuffle.
    """
    named_arcs = _symmetrize_edges(materialize(edges), "weight")
    # The checkpoint in broadcast_if_small also keeps the generated ids stable across retries.
    nodes = broadcast_if_small(
        named_arcs.groupBy("node")
        .agg(expr("count(*) AS degree"), expr("sum(weight) AS total_weight"))
        .withColumn("id", monotonically_increasing_id())
    )
    node_count, arc_count = nodes.selectExpr(
        "greatest(count(*), 1)", "coalesce(sum(degree), 0)"
    ).first()
    is_hub = f"degree > {min(shard_size, max(MIN_HUB_DEGREE, arc_count // MAX_HUBS))}"

    arcs = (
        named_arcs.join(nodes, "node")
        .join(
            nodes.selectExpr(
                "node AS neighbour", "id AS target", f"{is_hub} AS is_hub"
            ),
            "neighbour",
        )
        .selectExpr(
            "id",
            "target",
            "is_hub",
            f"{is_hub} AS from_hub",
            "weight / total_weight AS share",
        )
        .withColumn("home", expr("if(from_hub, target, id)"))
        .repartition(
            int(edges.sparkSession.conf.get("spark.sql.shuffle.partitions")), "home"
        )
        .persist()
    )
    new_score = (
        (1 - damping) / node_count + damping * expr("sum(share * score)")
    ).alias("score")

    def aggregate_scores(contributions: DataFrame) -> DataFrame:
        return materialize(contributions.groupBy("target", "is_hub").agg(new_score))

    try:
        scores = aggregate_scores(arcs.withColumn("score", lit(1 / node_count)))
        for _ in range(iterations - 1):
            hubs = broadcast(scores.where("is_hub").selectExpr("target AS id", "score"))
            non_hubs = (
                scores.where("NOT is_hub")
                .selectExpr("target AS home", "score")
                .hint("shuffle_hash")
            )
            scores = aggregate_scores(
                union_by_name(
                    arcs.where("from_hub").join(hubs, "id"),
                    arcs.where("NOT from_hub").join(non_hubs, "home"),
                )
            )
    finally:
        arcs.unpersist()
    return scores.join(nodes, expr("target = id")).select(
        "node", "degree", "total_weight", "score"
    )
