"""Find enough edges between similar sets to get connected components without an all-pairs join.

The most central node with a given signature is that signature's *pivot*, and all nodes that share a
pivot form its candidate *pool*. Two similar sets share a signature, so they share at least one pool.

1. Compare each node with its pivots. This resolves large groups of near-duplicates in linear time.
   Nodes linked to the same pivot form a partial component, identified by the ``family`` column, and
   need no further comparisons with each other.
2. In pools that still span several components, prune nodes that share too few shingles with all
   other components combined, such as nodes that only quote the same passage.
3. Compare the nodes outside each pool's largest component with the rest of the pool, using bitmaps
   in tiles of bounded size. A tile emits only edges that merge two components.
"""

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from chatledger.llm.arrays import (
    counts_to_offsets,
    offsets_to_row_indices,
    run_start_mask,
)
from chatledger.operators.skew import HotKeys
from chatledger.runtime.scratch import Scratch

# Target number of shingles per tile side, and the per-node overhead measured in shingles.
TILE_SHINGLES = 1 << 18
_NODE_SHINGLES = 64


def find_links(nodes: DataFrame, percent: int, scratch: Scratch) -> DataFrame:
    """Return edges that preserve the components of the graph at ``percent`` Jaccard similarity.

    Each ``node`` has ``shingles``, their count as ``size``, ``signatures``, and an ``oddity`` score
    from 0 to 1 that is low for a set central among similar sets. The result is only valid while
    ``scratch`` is open.
    """
    sets = nodes.select("node", "size", "shingles")
    pools = scratch.save(_build_candidate_pools(nodes))
    hot_pivots = HotKeys.measure(pools, "pivot")
    pivot_links = scratch.save(_links_to_pivots(pools, sets, hot_pivots, percent))
    edges = pivot_links.select("node", "pivot").toDF("src", "dst")

    members, count = scratch.save_measured(
        _get_unresolved_members(pools, pivot_links, hot_pivots), F.count("*")
    )
    if not count:
        return edges
    sets = scratch.save(sets.join(members.select("node", "family").distinct(), "node"))
    members = scratch.save(
        members.join(_compute_size_bounds(sets, percent), "node").filter(
            F.col("least_size") <= F.col("reach")
        )
    )
    tiles = (
        _assign_tiles(members, hot_pivots)
        .join(sets, "node")
        .groupBy("pivot", "row", "column")
    )
    return edges.union(
        tiles.applyInArrow(
            lambda tile: _find_links_in_tile(tile, percent), edges.schema
        )
    )


def _build_candidate_pools(nodes: DataFrame) -> DataFrame:
    """Return one row per ``node`` and ``pivot``, with the node's ``size`` and pivot's ``rank``."""
    tie_break = F.shiftrightunsigned(F.xxhash64("node"), 16)
    rank = (
        F.shiftleft(F.floor(F.col("oddity") * 10_000), 48)
        .bitwiseOR(tie_break)
        .alias("rank")
    )
    exploded = nodes.select(
        "node", "size", rank, F.explode("signatures").alias("signature")
    )
    pivots = exploded.groupBy("signature").agg(
        F.min_by("node", "rank").alias("pivot"), F.min("rank").alias("rank")
    )
    pools = HotKeys.measure(exploded, "signature").join(
        exploded.drop("rank"), pivots, "signature"
    )
    return pools.filter(F.col("node") != F.col("pivot")).drop("signature").distinct()


def _links_to_pivots(
    pools: DataFrame, sets: DataFrame, hot: HotKeys, percent: int
) -> DataFrame:
    pivots = sets.toDF("pivot", "its_size", "its_shingles")
    pairs = hot.join(pools.join(sets, ["node", "size"]), pivots, "pivot")
    overlap = F.size(F.array_intersect("shingles", "its_shingles")).cast("bigint")
    is_similar = _are_similar(overlap, F.col("size") + F.col("its_size"), percent)
    return pairs.filter(is_similar).select("node", "pivot", "rank")


def _get_unresolved_members(
    pools: DataFrame, pivot_links: DataFrame, hot: HotKeys
) -> DataFrame:
    """Return members of multi-component pools, with ``family`` and the pool's ``least_size``."""
    components = pivot_links.groupBy("node").agg(
        F.min_by("pivot", "rank").alias("family")
    )
    members = pools.drop("rank").join(components, "node", "left")
    members = members.withColumn("family", F.coalesce("family", "node"))
    unresolved_pools = _find_cross_component_keys(
        members, "pivot", F.min("size").alias("least_size")
    )
    return hot.join(members, unresolved_pools, "pivot")


def _compute_size_bounds(sets: DataFrame, percent: int) -> DataFrame:
    """Return nodes that could match another component, with the maximum match size as ``reach``.

    Only shingles that also occur in another component can contribute to such a match.
    """
    exploded = sets.select(
        "node", "size", "family", F.explode("shingles").alias("shingle")
    )
    shared = HotKeys.measure(exploded, "shingle").join(
        exploded, _find_cross_component_keys(exploded, "shingle"), "shingle"
    )
    count, size = F.count("*"), F.min("size")
    max_size = F.when(
        count * 100 >= size * percent, F.floor(count * (100 + percent) / percent) - size
    )
    return shared.groupBy("node").agg(max_size.alias("reach")).dropna()


def _assign_tiles(members: DataFrame, hot: HotKeys) -> DataFrame:
    """Assign members to tiles, flagging those ``outside`` their pool's largest component.

    Flagged members are hash-partitioned across the rows of a grid, and all members across its
    columns.
    """
    weight = F.col("weight")
    grids = (
        members.groupBy("pivot", "family")
        .agg(F.sum(F.col("size") + _NODE_SHINGLES).alias("weight"))
        .groupBy("pivot")
        .agg(
            F.max(F.struct(weight, "family"))["family"].alias("largest"),
            F.ceil((F.sum(weight) - F.max(weight)) / TILE_SHINGLES).alias("rows"),
            F.ceil(F.sum(weight) / TILE_SHINGLES).alias("columns"),
        )
        .filter(F.col("rows") > 0)
    )

    def make_tile(row: Column, column: Column) -> Column:
        return F.struct(row.alias("row"), column.alias("column"))

    row, column = (
        F.pmod(F.xxhash64(F.lit(dim), "node"), dim) + 1 for dim in ("rows", "columns")
    )
    column_tiles = F.transform(
        F.sequence(F.lit(1), "rows"), lambda i: make_tile(i, column)
    )
    row_tiles = F.transform(
        F.sequence(F.lit(1), "columns"), lambda j: make_tile(row, j)
    )
    is_outside = (F.col("family") != F.col("largest")).alias("outside")
    tiles = F.inline(
        F.when(is_outside, F.array_union(column_tiles, row_tiles)).otherwise(
            column_tiles
        )
    )
    return hot.join(members, grids, "pivot").select("pivot", "node", is_outside, tiles)


def _find_links_in_tile(tile: pa.Table, percent: int) -> pa.Table:
    """Compare each ``outside`` node with all sets in the tile; return edges that merge components."""
    sizes = tile["size"].to_numpy()
    components = tile["family"].to_numpy().copy()
    bitmaps = _bitmaps(
        tile["shingles"].combine_chunks().flatten().to_numpy(), sizes, components
    )
    edges = []
    for i in np.flatnonzero(tile["outside"].to_numpy()):
        words = bitmaps[bitmaps[:, i] != 0]
        overlap = np.bitwise_count(words & words[:, i, None]).sum(
            axis=0, dtype=np.int64
        )
        is_match = _are_similar(overlap, sizes + sizes[i], percent) & (
            components != components[i]
        )
        if is_match.any():
            matched_components = np.unique(components[is_match])
            edges += [(components[i], other) for other in matched_components]
            components[np.isin(components, matched_components)] = components[i]
    return pa.table(list(np.array(edges, np.int64).reshape(-1, 2).T), ["src", "dst"])


def _bitmaps(
    shingles: np.ndarray, sizes: np.ndarray, components: np.ndarray
) -> np.ndarray:
    """Build a column of 64-bit words per set, with one bit per shingle shared across components."""
    order = np.argsort(shingles)
    set_idx = offsets_to_row_indices(counts_to_offsets(sizes))[order]
    is_run_start = run_start_mask(shingles[order])
    shingle_ids = np.cumsum(is_run_start) - 1
    is_shared = np.zeros(is_run_start.sum(), bool)
    is_shared[shingle_ids[run_start_mask(components[set_idx]) & ~is_run_start]] = True
    shared_mask = is_shared[shingle_ids]
    words, bits = np.divmod((np.cumsum(is_shared) - 1)[shingle_ids[shared_mask]], 64)
    bitmaps = np.zeros((is_shared.sum() // 64 + 1, len(sizes)), np.uint64)
    np.bitwise_or.at(
        bitmaps, (words, set_idx[shared_mask]), np.uint64(1) << bits.view(np.uint64)
    )
    return bitmaps


def _find_cross_component_keys(
    df: DataFrame, key: str, *aggregates: Column
) -> DataFrame:
    """Return the ``key`` values that occur in more than one component, with any ``aggregates``."""
    spans_components = (F.min("family") < F.max("family")).alias("is_mixed")
    return (
        df.groupBy(key)
        .agg(spans_components, *aggregates)
        .filter("is_mixed")
        .drop("is_mixed")
    )


def _are_similar(
    overlap: Column | np.ndarray, total_size: Column | np.ndarray, percent: int
) -> Column | np.ndarray:
    return overlap * (100 + percent) >= total_size * percent
