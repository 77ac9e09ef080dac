"""Connected components by graph contraction.

Each node with a smaller neighbour takes the smallest as its parent. Each resulting tree is
contracted into its root, and the edges between different trees form the next, much smaller graph.
The number of passes is logarithmic in the graph's size rather than proportional to its diameter.

A *forest* is a table of ``node`` and ``parent`` with no rows for the roots. The root of a giant
component is a hot key, which the skew joins split like any other.
"""

from dataclasses import replace

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from chatledger.operators.lookups import (
    Lookup,
    IterativeLookup,
    estimate_broadcast_bytes,
)
from chatledger.runtime.scratch import Scratch, materialize

_HOPS_PER_PASS = 3


def connected_components(edges: DataFrame) -> DataFrame:
    """Return ``node``, ``component`` (minimum node id) and ``size`` for each non-isolated node."""
    with Scratch(edges.sparkSession) as scratch:
        children = find_component_roots(edges, scratch)[0].toDF("node", "component")
        sizes = children.groupBy("component").agg((F.count("*") + 1).alias("size"))
        size_lookup = Lookup.prepare(sizes, children, ["component"], scratch)
        roots = size_lookup.table.withColumn("node", F.col("component"))
        return materialize(
            size_lookup.join(children, "component", "inner").unionByName(roots)
        )


def find_component_roots(edges: DataFrame, scratch: Scratch) -> tuple[DataFrame, int]:
    """Build a forest that maps each non-root node directly to its component's minimum node id.

    Returns the materialized forest and its size from `estimate_broadcast_bytes`.
    """
    edges, forests = edges.select("src", "dst"), []
    while True:
        canonical_edges, edge_cnt = scratch.save_measured(
            _canonicalize_edges(edges), F.count("*")
        )
        if not edge_cnt:
            break
        forest, size_bytes = _compress_paths(
            canonical_edges.groupBy("node").agg(F.min("parent").alias("parent")),
            scratch,
        )
        forests.append(forest)
        root_lookup = IterativeLookup.of_size(
            forest, size_bytes, canonical_edges, ["node", "parent"]
        )
        edges = replace_with_parent(
            replace_with_parent(canonical_edges, "node", root_lookup),
            "parent",
            root_lookup,
        )

    # Merge in reverse order, since a root in one forest may be a child in a later one.
    children, size_bytes = (
        (forests.pop(), size_bytes) if forests else (canonical_edges, 0)
    )
    for forest in reversed(forests):
        reparented = replace_with_parent(
            forest,
            "parent",
            IterativeLookup.of_size(children, size_bytes, forest, ["parent"]),
        )
        children, size_bytes = scratch.save_measured(
            reparented.union(children), estimate_broadcast_bytes(children)
        )
    return children, size_bytes


def _canonicalize_edges(edges: DataFrame) -> DataFrame:
    """Orient edges from larger ``node`` to smaller ``parent``; drop self-loops and duplicates."""
    oriented = edges.select(F.greatest(*edges.columns), F.least(*edges.columns)).toDF(
        "node", "parent"
    )
    return oriented.filter(F.col("node") != F.col("parent")).distinct()


def replace_with_parent(df: DataFrame, column: str, forest: Lookup) -> DataFrame:
    """Replace the node in ``column`` with its parent, if it has one."""
    joined = forest.join(df, column, "left", prefix="its_")
    return joined.withColumn(column, F.coalesce("its_parent", column)).select(
        df.columns
    )


def _compress_paths(forest: DataFrame, scratch: Scratch) -> tuple[DataFrame, int]:
    """Point every node at its root and return the forest with its estimated size in bytes.

    Each pass reduces the tree depth by a factor of four.
    """
    forest, size_bytes = scratch.save_measured(forest, estimate_broadcast_bytes(forest))
    unresolved = True
    while unresolved:
        flagged = forest.withColumn("deeper", F.lit(True))
        ancestor_lookup = IterativeLookup.of_size(
            flagged, size_bytes, forest, ["parent"]
        )
        # Every hop joins against the same materialized forest, so the hot keys can be reused.
        for _ in range(_HOPS_PER_PASS):
            ancestors = ancestor_lookup.join(
                forest, "parent", "left", prefix="its_"
            ).select(
                "node",
                F.coalesce("its_parent", "parent").alias("parent"),
                F.col("its_deeper").alias("deeper"),
            )
            ancestor_lookup = replace(ancestor_lookup, table=ancestors)
        compressed, unresolved = scratch.save_measured(
            ancestor_lookup.table, F.count("deeper")
        )
        forest = compressed.drop("deeper")
    return forest, size_bytes
