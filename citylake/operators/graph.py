"""Graph algorithms as iterative joins, checkpointed to scratch tables so that executor loss recomputes only one step."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, expr, try_divide, when, zeroifnull

from citylake.frames import create_local_df, union_all
from citylake.joins import salted_left_join
from citylake.scratch import IterationCheckpointer, materialize

_STEPS_PER_CHECKPOINT = 7
_RESTART_SELF_LOOP_PROBABILITY = 0.15


def connected_components(input_edges: DataFrame) -> DataFrame:
    """Label each ``node`` with the minimum node in its ``component``, given undirected edges between ``a`` and ``b``.

    The minimum node of each component has no output row. This alternates the large-star and small-star steps of
    Kiveris et al., 'Connected Components in MapReduce and Beyond' (2014), roughly halving path lengths per iteration.
    """
    edges = input_edges.filter("a <> b").selectExpr(
        "greatest(a, b) AS high", "least(a, b) AS low"
    )
    checkpointer = IterationCheckpointer("components")
    while not _is_star_forest(edges):
        edges = checkpointer.advance(_small_star(_large_star(edges)))
    return edges.toDF("node", "component")


def _find_min_neighbours(edges: DataFrame) -> DataFrame:
    return edges.groupBy("high").agg(F.min("low").alias("lowest"))


def _large_star(edges: DataFrame) -> DataFrame:
    """Replace each edge's lower endpoint with that node's minimum neighbour, if it has a smaller one."""
    min_neighbours = _find_min_neighbours(edges).withColumnRenamed("high", "low")
    return salted_left_join(edges, min_neighbours, "low").selectExpr(
        "high", "coalesce(lowest, low) AS low"
    )


def _small_star(edges: DataFrame) -> DataFrame:
    """Connect each node and all its smaller neighbours to the minimum among them."""
    relinked = edges.join(_find_min_neighbours(edges), "high").selectExpr(
        "explode(array(high, low)) AS node", "lowest"
    )
    return relinked.filter("node <> lowest").distinct().toDF("high", "low")


def _is_star_forest(edges: DataFrame) -> bool:
    """Return whether every node is either a root with only larger neighbours or a leaf with a single edge."""
    endpoints = edges.selectExpr("stack(2, high, true, low, false) AS (node, is_high)")
    nodes = endpoints.groupBy("node").agg(
        expr("bool_or(is_high) AND count(*) > 1 AS unsettled")
    )
    return nodes.filter("unsettled").isEmpty()


def page_rank(
    edges: DataFrame, damping: float = 0.85, tolerance: float = 1e-9
) -> DataFrame:
    """Compute the weighted PageRank ``score`` of each ``node`` from edges with ``source``, ``target`` and ``weight``.

    The random walk follows an edge with probability ``damping`` and otherwise restarts at a random node. Dangling nodes
    always restart. Scores sum to 1. Iteration stops when the L1 change between checkpoints is below ``tolerance``.
    """
    if not 0 <= damping < 1:
        raise ValueError("damping must be at least 0 and below 1")
    nodes = _build_nodes(edges, damping)
    transitions = materialize(_build_transitions(edges, nodes, damping), "moves")
    visit_shares = transitions.filter("source IS NULL").selectExpr(
        "target AS node", "probability AS share"
    )
    checkpointer = IterationCheckpointer("visits")
    total_change = 1.0
    while total_change >= tolerance:
        previous_shares = visit_shares
        for _ in range(_STEPS_PER_CHECKPOINT):
            contributions = transitions.join(visit_shares, expr("source <=> node"))
            visit_shares = contributions.groupBy(col("target").alias("node")).agg(
                expr("sum(share * probability) AS share")
            )
        visit_shares = checkpointer.advance(visit_shares)
        total_change = _compute_total_change(previous_shares, visit_shares)
    raw_scores = visit_shares.join(nodes, "node").selectExpr(
        "node", "share / leaving AS time"
    )
    return raw_scores.select(
        "node", (col("time") / raw_scores.agg(F.sum("time")).scalar()).alias("score")
    )


def _build_nodes(edges: DataFrame, damping: float) -> DataFrame:
    """Return each ``node`` with its outgoing weight (``outflow``) and probability of taking no self-loop (``leaving``)."""
    sources = edges.selectExpr(
        "source AS node", "weight AS out", "IF(source = target, weight, NULL) AS back"
    )
    endpoints = union_all([sources, edges.selectExpr("target AS node")])
    exit_probability = 1 - damping * zeroifnull(try_divide(F.sum("back"), F.sum("out")))
    return endpoints.groupBy("node").agg(
        F.sum("out").alias("outflow"), exit_probability.alias("leaving")
    )


def _build_transitions(edges: DataFrame, nodes: DataFrame, damping: float) -> DataFrame:
    """Build the transition matrix, conditional on leaving a node, as ``source``, ``target`` and ``probability`` rows.

    Restarts go through a virtual node with a null id, which keeps the matrix as sparse as the edges and makes each step
    one join and one sum. Self-loops are excluded because they slow convergence and only lengthen each visit by a known
    factor. The virtual node does have a self-loop, which keeps the walk aperiodic.
    """
    out_edges = edges.filter("source <> target").join(nodes, expr("source = node"))
    restart_probability = when(col("outflow") > 0, 1 - damping).otherwise(1.0) / col(
        "leaving"
    )
    return union_all(
        [
            out_edges.select(
                "source",
                "target",
                (expr("weight / outflow / leaving") * damping).alias("probability"),
            ),
            nodes.select(
                col("node").alias("source"), restart_probability.alias("probability")
            ),
            nodes.select(
                "node",
                (1 - _RESTART_SELF_LOOP_PROBABILITY) / nodes.agg(count("*")).scalar(),
            ).toDF("target", "probability"),
            create_local_df(
                edges.sparkSession,
                [[_RESTART_SELF_LOOP_PROBABILITY]],
                "probability double",
            ),
        ]
    )


def _compute_total_change(previous: DataFrame, current: DataFrame) -> float:
    signed_shares = current.unionByName(previous.withColumn("share", -col("share")))
    changes = signed_shares.groupBy("node").agg(F.abs(F.sum("share")).alias("change"))
    return changes.agg(F.sum("change")).first()[0]
