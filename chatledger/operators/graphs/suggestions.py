"""Link prediction based on the most probable two-hop path.

A candidate's score is the probability of the most likely two-hop weighted random walk that reaches
it, or its popularity (its share of all edges) if that is higher.

Enumerating every two-hop path is quadratic in a hub's degree, but the exact top k needs far fewer
paths. Candidates reached through one neighbour rank in the order of that neighbour's adjacency
list, and at most ``degree`` of its entries are the node itself or already linked to it. Only the
first ``degree + k`` entries can therefore reach the top k through that neighbour, so the cost of an
edge depends only on its lower-degree endpoint.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from chatledger.operators.graphs.edges import symmetrize_edges
from chatledger.operators.running import RunningAggregator, apply_with_skew_split
from chatledger.operators.skew import HotKeys
from chatledger.runtime.scratch import Scratch, materialize

# A hash breaks ties on weight. Its leading bits split a hub's adjacency list into 4096 slices.
_SLICE_SHIFT = 52

# Adjacency lists are stored and joined in blocks. Most lookups need only the first block.
_BLOCK_SIZE = 32
_BLOCK_KEY_COLUMNS = ["is_popular", "via", "block_no"]

# Paths far outnumber edges and compress well, so sizing partitions by bytes would overload tasks.
_PATHS_PER_TASK = 1_000_000


def suggest_links(edges: DataFrame, k: int) -> DataFrame:
    """Return each ``node``'s top ``k`` unlinked nodes as ``candidate``, ranked by ``rank_no``."""
    with Scratch(edges.sparkSession) as scratch:
        weighted_edges, edge_cnt = scratch.save_measured(
            symmetrize_edges(edges), F.count("*")
        )
        nodes, node_cnt = scratch.save_measured(
            weighted_edges.groupBy("src").agg(
                F.count("*").alias("degree"), F.sum("weight").alias("volume")
            ),
            F.count("*"),
        )
        # Model popularity as a virtual node with a null id that is adjacent to every node.
        from_virtual = nodes.select("src", F.col("degree") / edge_cnt).toDF(
            "dst", "chance"
        )
        to_virtual = nodes.withColumns(
            {"chance": F.lit(1.0), "length": F.lit(node_cnt)}
        )

        hot_keys = HotKeys.measure(
            weighted_edges.unionByName(from_virtual, allowMissingColumns=True), "src"
        )
        transitions = hot_keys.join(weighted_edges, nodes, "src").withColumn(
            "chance", weighted_edges.weight / nodes.volume
        )
        blocks = _build_adjacency_blocks(
            transitions.unionByName(from_virtual, allowMissingColumns=True), hot_keys
        )

        dst_degrees = nodes.select("src", "degree").toDF("dst", "length")
        first_hops = hot_keys.join(transitions, dst_degrees, "dst").unionByName(
            to_virtual, allowMissingColumns=True
        )
        required_blocks, path_cnt = scratch.save_measured(
            _prune_blocks(first_hops, k), F.zeroifnull(F.sum("entry_cnt"))
        )
        paths = (
            HotKeys.measure(required_blocks, _BLOCK_KEY_COLUMNS)
            .join(required_blocks, blocks, _BLOCK_KEY_COLUMNS)
            .select(
                "src", "chance", F.inline(F.slice("entries", 1, F.col("entry_cnt")))
            )
            .select("src", "candidate", F.col("chance") * F.col("onward"))
            .toDF("node", "candidate", "p")
        )
        parallelism = edges.sparkSession.sparkContext.defaultParallelism
        num_partitions = max(parallelism, 1 + (path_cnt + edge_cnt) // _PATHS_PER_TASK)
        path_hot_keys = HotKeys.measure(
            required_blocks, "src", partitions=num_partitions
        )
        return materialize(
            _top_k_unlinked(paths, weighted_edges, k, path_hot_keys, num_partitions)
        )


def _build_adjacency_blocks(transitions: DataFrame, hot_keys: HotKeys) -> DataFrame:
    """Split each node's adjacency list into blocks of ``entries``, by descending probability."""
    entries = transitions.select(
        "src",
        F.col("dst").alias("candidate"),
        F.col("chance").alias("onward"),
        (-F.col("chance")).alias("odds_against"),
        F.xxhash64("dst").alias("lot"),
    )
    slice_key = F.struct("odds_against", F.shiftright("lot", _SLICE_SHIFT))

    def split_into_blocks(aggregator: RunningAggregator, df: DataFrame) -> DataFrame:
        numbered = aggregator.number(df, ["odds_against", "lot"], slice_key, "position")
        block_no = F.floor((F.col("position") - 1) / _BLOCK_SIZE).alias("block_no")
        sorted_entries = F.sort_array(
            F.collect_list(F.struct("position", "candidate", "onward"))
        )
        return numbered.groupBy("src", block_no).agg(sorted_entries.alias("entries"))

    return _with_adjacency_join_key(
        apply_with_skew_split(["src"], hot_keys, split_into_blocks, entries), "src"
    )


def _prune_blocks(first_hops: DataFrame, k: int) -> DataFrame:
    """Select the adjacency blocks of ``dst`` that can contribute to the top ``k`` of ``src``.

    ``entry_cnt`` is the number of leading entries to read from each block.
    """
    max_entries = F.least("length", F.col("degree") + 1 + k)
    block_no = F.explode(F.sequence(F.lit(0), F.floor((max_entries - 1) / _BLOCK_SIZE)))
    entry_cnt = F.least(
        max_entries - F.col("block_no") * _BLOCK_SIZE, F.lit(_BLOCK_SIZE)
    ).cast("int")
    blocks = first_hops.withColumn("block_no", block_no).withColumn(
        "entry_cnt", entry_cnt
    )
    return _with_adjacency_join_key(
        blocks.select("src", "dst", "chance", "block_no", "entry_cnt"), "dst"
    )


def _with_adjacency_join_key(df: DataFrame, node_col: str) -> DataFrame:
    """Replace the nullable ``node_col`` with the non-null join key (``is_popular``, ``via``)."""
    return df.withColumns(
        {"is_popular": F.isnull(node_col), "via": F.zeroifnull(node_col)}
    ).drop(node_col)


def _top_k_unlinked(
    paths: DataFrame, edges: DataFrame, k: int, hot_keys: HotKeys, num_partitions: int
) -> DataFrame:
    existing_edges = edges.select(
        F.col("src").alias("node"), F.col("dst").alias("candidate")
    )
    rank_window = Window.partitionBy("node").orderBy(
        F.desc("score"), F.xxhash64("candidate")
    )

    def select_top_k(aggregator: RunningAggregator, df: DataFrame) -> DataFrame:
        """Rank candidates. For hot keys, Spark keeps each task's top k before the final shuffle."""
        candidates = df.filter(F.col("node") != F.col("candidate"))
        return (
            aggregator.group_by(candidates, "candidate", tasks=num_partitions)
            .agg(F.max("p").alias("score"), F.max(F.isnull("p")).alias("linked"))
            .filter(~F.col("linked"))
            .select(
                "node",
                F.row_number().over(rank_window).alias("rank_no"),
                "candidate",
                "score",
            )
            .filter(F.col("rank_no") <= k)
        )

    return apply_with_skew_split(
        ["node"],
        hot_keys,
        select_top_k,
        paths.unionByName(existing_edges, allowMissingColumns=True),
    )
