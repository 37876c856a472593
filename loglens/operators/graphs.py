"""Graph algorithms on edge tables: connected components and PageRank."""

import math
from itertools import count, pairwise

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from loglens.operators.skew import salted_join, with_group_totals
from loglens.sources.scratch import RollingScratchTable, materialize_scratch_table

EDGES_PER_TASK = 1_000_000
# Above this edge count, high-degree nodes are detected and salted. Adaptive query execution handles smaller skew.
MAX_UNSALTED_EDGES = 1_000_000
STEPS_PER_TABLE = 8


def connected_components(edges: DataFrame) -> DataFrame:
    """Label each ``node`` of a two-column edge table with the smallest node connected to it, as ``component``.

    The smallest node of each component is omitted from the result.

    Alternates the large-star and small-star steps of Kiveris et al., "Connected Components in MapReduce
    and Beyond" (2014). The number of iterations is logarithmic in the length of the longest path, the edge
    count never grows, and no single task has to process all edges of a high-degree node.
    """
    src_col, dst_col = edges.columns
    scratch = RollingScratchTable(edges.sparkSession, "links")
    current_edges = edges.select(
        F.greatest(src_col, dst_col).alias("node"),
        F.least(src_col, dst_col).alias("other"),
    )
    current_edges, n_edges = scratch.write(
        current_edges.filter("node != other"), F.count("*")
    )
    use_salting = n_edges > MAX_UNSALTED_EDGES
    changed = n_edges > 0
    n_partitions = max(
        edges.sparkSession.sparkContext.defaultParallelism, n_edges // EDGES_PER_TASK
    )
    while changed:
        next_edges, changed = scratch.write(
            _small_star(_large_star(current_edges, use_salting), use_salting).coalesce(
                n_partitions
            ),
            F.max("moved"),
        )
        current_edges = next_edges.drop("moved")
    return current_edges.withColumnRenamed("other", "component")


def _large_star(edges: DataFrame, use_salting: bool) -> DataFrame:
    """Connect each node's larger neighbours to the minimum of the node and its neighbours."""
    min_neighbours = edges.groupBy("node").agg(F.min("other").alias("least"))
    joined = _join_on_node(edges.toDF("other", "node"), min_neighbours, use_salting)
    return joined.selectExpr(
        "other AS node", "coalesce(least, node) AS other", "least IS NOT NULL AS moved"
    )


def _small_star(edges: DataFrame, use_salting: bool) -> DataFrame:
    """Connect each node and its smaller neighbours to the minimum of those neighbours."""
    updated_edges = _join_on_node(
        edges, edges.groupBy("node").agg(F.min("other").alias("least")), use_salting
    ).selectExpr(
        "if(other = least, node, other) AS node",
        "least AS other",
        "moved OR least != other AS moved",
    )
    return updated_edges.groupBy("node", "other").agg(F.max("moved").alias("moved"))


def _join_on_node(
    edges: DataFrame, node_values: DataFrame, use_salting: bool
) -> DataFrame:
    return (
        salted_join(edges, node_values, "node", "left")
        if use_salting
        else edges.join(node_values, "node", "left")
    )


def page_rank(
    nodes: DataFrame, edges: DataFrame, damping: float = 0.85, tolerance: float = 1e-12
) -> DataFrame:
    """Compute the weighted PageRank ``score`` of each distinct ``node`` from (source, target, weight) edges.

    A dangling node distributes its score evenly over all nodes. This only scales the scores, so each iteration
    is ``score = 1 + damping * inflow``, with normalization at the end. Scores are materialized and extrapolated
    every few iterations. Iteration stops when the relative L1 change of a step is within ``tolerance``.
    """
    totals = with_group_totals(edges, ["source"], "target", outflow=(F.sum, "weight"))
    share = (damping * F.col("weight") / F.col("outflow")).alias("share")
    edge_flows = totals.select(
        F.col("source").alias("node"), "target", share, F.lit(0.0).alias("base")
    )
    self_loops = nodes.select("node", "node", F.lit(0.0), F.lit(1.0))
    flows = materialize_scratch_table(edge_flows.union(self_loops), "flows")

    scratch = RollingScratchTable(nodes.sparkSession, "scores")
    step_cols = [f"step_{i}" for i in range(STEPS_PER_TABLE + 1)]
    deltas = [f"({after} - {before})" for before, after in pairwise(step_cols)]
    dot_products = ", ".join(
        f"sum({left} * {right})" for left in deltas for right in deltas
    )
    summary = F.expr(
        f"struct(sum({step_cols[-1]}), sum(abs{deltas[-1]}), array({dot_products}))"
    )
    scores = nodes.select("node", F.lit(1.0).alias(step_cols[0]))
    for n_steps in count(STEPS_PER_TABLE, STEPS_PER_TABLE):
        for current_col, next_col in pairwise(step_cols):
            previous_scores = (
                F.expr(f"sum(base * {name}) AS {name}")
                for name in step_cols[: step_cols.index(next_col)]
            )
            by_target = flows.join(scores.hint("merge"), "node").groupBy(
                F.col("target").alias("node")
            )
            scores = by_target.agg(
                *previous_scores,
                F.expr(f"sum(base + share * {current_col}) AS {next_col}"),
            )
        scores, (total, residual, gram) = scratch.write(scores, summary)
        if total is None or residual <= tolerance * total:
            break
        # Fall back to plain iteration, which is guaranteed to converge, if extrapolation has not converged faster.
        initial_score = (
            _extrapolate_scores(step_cols[1:], gram)
            if n_steps < math.log(tolerance, damping)
            else F.col(step_cols[-1])
        )
        scores = scores.select("node", initial_score.alias(step_cols[0]))
    return scores.select("node", (F.col(step_cols[-1]) / F.lit(total)).alias("score"))


def _extrapolate_scores(step_cols: list[str], gram: list[float]) -> Column:
    """Return the weighted mean of the iterates that minimizes the combined residual (reduced rank extrapolation)."""
    gram_matrix = np.reshape(gram, (len(step_cols), len(step_cols)))
    weights = np.linalg.solve(
        gram_matrix / gram_matrix.trace() + 1e-14 * np.eye(len(step_cols)),
        np.ones(len(step_cols)),
    )
    return sum(
        F.col(name) * float(weight)
        for name, weight in zip(step_cols, weights / weights.sum(), strict=True)
    )
