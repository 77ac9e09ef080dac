"""Community detection using a parallel variant of the Louvain method (Blondel et al., 2008).

In each sweep, nodes move to the neighbouring community with the highest modularity gain. Once the
sweeps converge, each community is split into its connected components, as in the Leiden method
(Traag et al., 2019), and these become the nodes of a coarser graph. This repeats while modularity
improves. Modularity penalises large communities, so an account that messages everyone cannot merge
the whole network into one community, as it would under plain label propagation.
"""

from dataclasses import replace
from itertools import count

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from chatledger.operators.graphs.components import (
    find_component_roots,
    replace_with_parent,
)
from chatledger.operators.graphs.edges import symmetrize_edges
from chatledger.operators.lookups import Lookup, IterativeLookup
from chatledger.operators.skew import HotKeys
from chatledger.runtime.scratch import Scratch, materialize

# Each sweep after the first skips one node in this many, to stop neighbours from oscillating.
_NODE_SKIP_MODULUS = 4


def find_communities(edges: DataFrame, tolerance: float = 0.002) -> DataFrame:
    """Return each ``node`` with its ``community`` (minimum node id) and the community's ``size``.

    Duplicate edges add weight. Every community is connected. Sweeps and coarsening levels continue
    until the modularity gain falls below ``tolerance``.
    """
    if tolerance <= 0:
        raise ValueError("the tolerance must be positive")
    with Scratch(edges.sparkSession) as scratch:
        weighted_edges, total_weight = scratch.save_measured(
            symmetrize_edges(edges), F.sum("weight")
        )
        members = (
            weighted_edges.select("src", "src").toDF("node", "community").distinct()
        )
        gain = tolerance
        while total_weight and gain >= tolerance:
            assignments, gain = _move_nodes(
                weighted_edges, total_weight, tolerance, scratch
            )
            if gain > 0:
                components = _find_community_components(
                    weighted_edges, assignments, scratch
                )
                grouped_edges = _relabel_nodes(
                    weighted_edges, ["src", "dst"], components
                ).groupBy("src", "dst")
                weighted_edges = scratch.save(
                    grouped_edges.agg(F.sum("weight").alias("weight"))
                )
                members = scratch.save(
                    _relabel_nodes(members, ["community"], components)
                )

        sizes = members.groupBy("community").agg(F.count("*").alias("size"))
        size_lookup = Lookup.prepare(sizes, members, ["community"], scratch)
        return materialize(size_lookup.join(members, "community", "inner"))


def _move_nodes(
    edges: DataFrame, total_weight: int, tolerance: float, scratch: Scratch
) -> tuple[Lookup, float]:
    """Run the Louvain local moving phase, starting from singleton communities.

    Returns the best assignments found and their modularity gain. The assignments are a lookup
    keyed by node that can be joined to either endpoint of an edge.
    """
    nodes = edges.groupBy(F.col("src").alias("node")).agg(
        F.sum("weight").alias("strength")
    )
    singleton_columns = {
        "community": F.col("node"),
        "volume": F.col("strength"),
        "single": F.lit(True),
    }
    assignments = IterativeLookup.prepare(
        nodes.withColumns(singleton_columns), edges, ["src"], scratch
    )
    # Zero-weight self-loops keep a node's own community a candidate even if no neighbour is in it.
    edges_with_loops = edges.union(assignments.table.select("node", "node", F.lit(0)))
    history = []
    for iteration in count():
        modularity_expr = (
            F.sum(
                F.col("inside") - F.col("strength") * (F.col("volume") / total_weight)
            )
            / total_weight
        )
        nodes, modularity = scratch.save_measured(
            _sweep(edges_with_loops, assignments, total_weight, iteration),
            modularity_expr,
        )
        nodes = nodes.select("node", "strength", "community")
        history.append((modularity, assignments))
        if iteration and modularity - history[-2][0] < tolerance:
            best_modularity, assignments = max(history, key=lambda entry: entry[0])
            return assignments, best_modularity - history[0][0]
        # Reuse the join strategy, since sweeps change neither the node count nor the hot keys.
        assignments = replace(
            assignments, table=scratch.save(_with_volumes(nodes, assignments.is_small))
        )


def _with_volumes(nodes: DataFrame, is_small: bool) -> DataFrame:
    """Add the community's ``volume`` (sum of node strengths) and singleton flag ``single``."""
    communities = nodes.groupBy("community").agg(
        F.sum("strength").alias("volume"), (F.count("*") == 1).alias("single")
    )
    hot_keys = HotKeys() if is_small else HotKeys.measure(nodes, "community")
    return IterativeLookup(communities, is_small, hot_keys).join(
        nodes, "community", "inner"
    )


def _sweep(
    edges: DataFrame, assignments: Lookup, total_weight: int, iteration: int
) -> DataFrame:
    """Choose each node's next ``community``.

    ``volume`` and ``inside`` (the node's intra-community edge weight) refer to its community
    before the move.
    """
    is_self_loop = F.col("src") == F.col("dst")
    candidates = (
        assignments.join(edges, "dst", "inner", prefix="its_")
        .groupBy("src", "its_community", "its_volume", "its_single")
        .agg(
            F.sum("weight").alias("weight"),
            F.sum(F.when(is_self_loop, F.col("weight"))).alias("loop"),
        )
    )
    is_current = F.col("community") == F.col("its_community")
    volume_without_node = F.col("its_volume") - F.when(
        is_current, F.col("strength")
    ).otherwise(0)
    gain = (
        F.col("weight")
        - F.zeroifnull("loop")
        - F.col("strength") * (volume_without_node / total_weight)
    )
    sort_key = F.struct(
        gain, is_current, F.bitwise_not("its_community"), "its_community", "its_single"
    )
    best_moves = (
        assignments.join(candidates, "src", "inner")
        .groupBy(
            F.col("src").alias("node"), "strength", "community", "volume", "single"
        )
        .agg(
            F.max(sort_key).alias("best"),
            F.sum(F.when(is_current, F.col("weight"))).alias("inside"),
        )
    )
    # Two singletons that choose each other would just swap, so the smaller label does not move.
    best_community = F.col("best.its_community")
    is_move_blocked = (
        F.col("single")
        & F.col("best.its_single")
        & (best_community > F.col("community"))
    )
    is_skipped = ~F.col("single") & (
        F.xxhash64("node", F.lit(iteration)) % _NODE_SKIP_MODULUS == 0
    )
    next_community = F.when(is_move_blocked | is_skipped, F.col("community")).otherwise(
        best_community
    )
    return best_moves.select(
        "node", "strength", next_community.alias("community"), "volume", "inside"
    )


def _find_community_components(
    edges: DataFrame, assignments: Lookup, scratch: Scratch
) -> tuple[DataFrame, int]:
    """Run `find_component_roots` on the intra-community edges."""
    labelled_edges = assignments.join(
        assignments.join(edges, "src", "inner"), "dst", "inner", prefix="its_"
    )
    return find_component_roots(
        labelled_edges.filter(F.col("community") == F.col("its_community")), scratch
    )


def _relabel_nodes(
    df: DataFrame, columns: list[str], components: tuple[DataFrame, int]
) -> DataFrame:
    """Replace each node in ``columns`` with the minimum node id of its component."""
    root_lookup = IterativeLookup.of_size(*components, df, columns)
    for column in columns:
        df = replace_with_parent(df, column, root_lookup)
    return df
