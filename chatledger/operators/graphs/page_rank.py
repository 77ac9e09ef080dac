"""PageRank.

The score of dangling nodes is distributed uniformly, like the teleport term, so it only scales the
solution. It is therefore enough to solve ``rank = 1 + damping * (incoming contributions)`` and
normalise at the end, and no iteration needs a global sum.

A node's *residual* is the right-hand side of that equation minus its current rank. Each iteration
adds the residuals to the ranks and propagates them along the edges. Every few iterations, the
solver restarts from the combination of iterates that minimises the residual (reduced rank
extrapolation; Eddy, 1979). On a messaging network this needs fewer than half the iterations, and
therefore shuffles, of plain power iteration.
"""

from itertools import combinations_with_replacement

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from chatledger.operators.skew import SALT_COLUMN, HotKeys
from chatledger.operators.unions import union_with_source_label
from chatledger.runtime.scratch import Scratch, materialize
from chatledger.runtime.session import get_shuffle_partitions

_MIN_EDGES_PER_TASK = 50_000
_STEPS_PER_PASS = 6
_RESIDUAL_COLUMNS = [f"residual_{step}" for step in range(_STEPS_PER_PASS + 1)]

# Regularisation that keeps the Gram matrix invertible when residuals repeat or are zero.
_RIDGE = 1e-13


def page_rank(
    edges: DataFrame, damping: float = 0.85, tolerance: float = 4e-4
) -> DataFrame:
    """Compute PageRank, returning ``node``, ``in_degree``, ``out_degree`` and ``score``.

    Duplicate edges and self-loops are ignored. Iterates until no score has a relative change above
    ``tolerance`` in one iteration. The remaining relative error is then about
    ``tolerance * damping / (1 - damping)``.
    """
    if not 0 <= damping < 1:
        raise ValueError("damping must be at least 0 and less than 1")
    with Scratch(edges.sparkSession) as scratch:
        edges = scratch.save(edges.filter(F.col("src") != F.col("dst")).distinct())
        nodes, edge_cnt = scratch.save_measured(
            _compute_degrees(edges), F.zeroifnull(F.sum("out_degree"))
        )
        num_partitions = min(
            get_shuffle_partitions(edges.sparkSession),
            1 + edge_cnt // _MIN_EDGES_PER_TASK,
        )
        hot_keys = HotKeys.measure(edges, "src")

        ranks = nodes.select(
            "node", F.lit(0.0).alias("rank"), F.lit(1.0).alias("residual")
        )
        updated_rank = F.col("rank") + F.col("residual")
        max_change_expr = F.max(
            F.abs("residual") / F.greatest(updated_rank, F.lit(1.0))
        )
        max_change = total_rank = 1.0
        # Shuffle and sort the edges once for all iterations. Spark recomputes any lost partition.
        transitions = _compute_transition_weights(
            edges, nodes, damping, hot_keys
        ).repartition(num_partitions, "src", SALT_COLUMN)
        transitions = transitions.sortWithinPartitions("src", SALT_COLUMN).persist()
        try:
            while edge_cnt and max_change > tolerance:
                ranks = _extrapolate_ranks(
                    _run_power_iterations(ranks, transitions, hot_keys, scratch),
                    scratch,
                )
                max_change, total_rank = ranks.agg(
                    max_change_expr, F.sum(updated_rank)
                ).first()
        finally:
            transitions.unpersist()
        scores = ranks.select("node", (updated_rank / F.lit(total_rank)).alias("score"))
        return materialize(nodes.join(scores.hint("shuffle_hash"), "node"))


def _compute_degrees(edges: DataFrame) -> DataFrame:
    endpoints = edges.select(
        F.posexplode(F.array("dst", "src")).alias("is_source", "node")
    )
    return endpoints.groupBy("node").agg(
        F.sum(1 - F.col("is_source")).alias("in_degree"),
        F.sum("is_source").alias("out_degree"),
    )


def _compute_transition_weights(
    edges: DataFrame, nodes: DataFrame, damping: float, hot_keys: HotKeys
) -> DataFrame:
    """Add each edge's damped transition weight as ``share`` and a salt for the join on ``src``."""
    weights = nodes.filter("out_degree > 0").select(
        F.col("node").alias("src"), (damping / F.col("out_degree")).alias("share")
    )
    return hot_keys.scatter(
        hot_keys.join(edges, weights.hint("shuffle_hash"), "src"), "src"
    )


def _run_power_iterations(
    ranks: DataFrame, transitions: DataFrame, hot_keys: HotKeys, scratch: Scratch
) -> DataFrame:
    """Return each node's starting ``rank`` and residual, and its residual after each iteration."""
    residuals = ranks.select("node", F.col("residual").alias("value"))
    vectors = {
        "rank": ranks.select("node", F.col("rank").alias("value")),
        _RESIDUAL_COLUMNS[0]: residuals,
    }
    for name in _RESIDUAL_COLUMNS[1:]:
        src_residuals = hot_keys.replicate(
            residuals.withColumnRenamed("node", "src"), "src"
        )
        # Force a sort-merge join, or Spark would collect and broadcast all values every iteration.
        vectors[name] = residuals = scratch.save(
            transitions.join(src_residuals.hint("merge"), ["src", SALT_COLUMN])
            .groupBy(F.col("dst").alias("node"))
            .agg(F.sum(F.col("value") * F.col("share")).alias("value"))
        )
    pivot_exprs = (
        F.sum(F.when(F.col("vector") == name, F.col("value"))) for name in vectors
    )
    pivoted = (
        union_with_source_label("vector", vectors).groupBy("node").agg(*pivot_exprs)
    )
    return pivoted.toDF("node", *vectors).fillna(0.0, list(vectors))


def _extrapolate_ranks(iterates: DataFrame, scratch: Scratch) -> DataFrame:
    """Combine iterates to minimise the residual, returning ``node``, ``rank`` and ``residual``."""
    # Dividing by the rank gives a norm in which every iteration is guaranteed to reduce residuals.
    scale = F.greatest(sum(map(F.col, _RESIDUAL_COLUMNS), F.col("rank")), F.lit(1.0))
    index_pairs = list(combinations_with_replacement(range(len(_RESIDUAL_COLUMNS)), 2))
    iterates, *inner_products = scratch.save_measured(
        iterates.withColumn("scale", scale),
        *(
            F.expr(f"sum({_RESIDUAL_COLUMNS[i]} * {_RESIDUAL_COLUMNS[j]} / scale)")
            for i, j in index_pairs
        ),
    )
    gram = np.zeros((len(_RESIDUAL_COLUMNS), len(_RESIDUAL_COLUMNS)))
    for (i, j), product in zip(index_pairs, inner_products, strict=True):
        gram[i, j] = gram[j, i] = product
    coeffs = np.linalg.solve(
        gram / gram.max() + _RIDGE * np.eye(len(gram)), np.ones(len(gram))
    )
    coeffs /= coeffs.sum()

    def combine_residuals(weights: np.ndarray) -> Column:
        return sum(
            F.col(name) * float(w)
            for name, w in zip(_RESIDUAL_COLUMNS, weights, strict=True)
        )

    # Each residual is part of all later iterates' ranks, so weight it by their total coefficient.
    extrapolated_rank = F.col("rank") + combine_residuals(1 - coeffs.cumsum())
    return iterates.select(
        "node",
        extrapolated_rank.alias("rank"),
        combine_residuals(coeffs).alias("residual"),
    )
