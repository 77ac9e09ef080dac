"""Exact top-k search by integer inner product, using bit-sliced indexes.

Vectors and queries are each partitioned into blocks of bounded size, and every vector block is
indexed once. A task searches one index for one query block and emits only each query's local top
k, so neither side is broadcast and no other scores are shuffled.

Blocks group vectors of similar length, so a few very long ones don't force padding on the rest.
"""

from itertools import accumulate
from math import ceil

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, GroupedData, Window
from pyspark.sql import functions as F

from chatledger.llm.bit_slices import BitSlicedIndex
from chatledger.llm.workers import ship_package
from chatledger.runtime.scratch import materialize_measured
from chatledger.runtime.session import get_shuffle_partitions

# The number of components in a block: 8,192 vectors of 64 dimensions.
BLOCK_CELLS = 1 << 19

# Keeping squared norms below this limit guarantees that inner products fit in 64 bits.
_MAX_SQUARED_NORM = float(1 << 61)
# Class n holds vectors with at most 2 ** n components that aren't in a lower class.
_LENGTH_CLASSES = range(32)
_INDEX_SCHEMA = "block int, ids binary, slices binary, width int, dimensions int, greatest_square bigint"
_HIT_SCHEMA = "query_id bigint, vec_id bigint, score bigint"


def top_k_inner_product(
    queries: DataFrame,
    vectors: DataFrame,
    k: int,
    scale: float = 64,
    id_column: str = "vec_id",
    vector_column: str = "embedding",
    block_cells: int = BLOCK_CELLS,
) -> DataFrame:
    """Return ``query_id``, 1-based ``rank``, ``vec_id`` and ``score`` for each query's top ``k``.

    Each component ``x`` is quantized to ``floor(scale * x)``, and the score is the exact inner
    product. Ties are broken by ascending id. A query never matches its own id, and returns fewer
    than ``k`` rows if there aren't enough candidates.

    A row is dropped if its id, its vector or a component is null, if a component isn't finite, or
    if the norm is large enough (1.5e9 after scaling) to overflow a score. Vectors with fewer
    dimensions, including empty ones, are zero-padded. Rows are deduplicated by id, keeping the
    lexicographically greatest vector. Other columns are ignored. If either input is empty, so is
    the result.
    """
    if k < 1:
        raise ValueError(f"k must be at least 1, not {k}")
    ship_package(vectors.sparkSession)
    (vectors, num_vector_blocks), (queries, num_query_blocks) = (
        _partition_into_blocks(
            _quantize_vectors(df, id_column, vector_column, scale), block_cells
        )
        for df in (vectors, queries)
    )

    def build_index(block: pa.Table) -> pa.Table:
        dimensions = _max_vector_length(block["vector"])
        index = BitSlicedIndex.build(
            block["id"].to_numpy(), _to_matrix(block["vector"], dimensions)
        )
        return pa.table(
            {
                "block": block["block"][:1],
                "ids": [index.ids.tobytes()],
                "slices": [index.slices.tobytes()],
                "width": np.int32([len(index.slices)]),
                "dimensions": np.int32([dimensions]),
                "greatest_square": [index.greatest_square],
            }
        )

    def search_index(index_table: pa.Table, query_block: pa.Table) -> pa.Table:
        block_hits = np.empty((0, 3), np.int64)
        if len(index_table) and len(query_block):
            row = index_table.to_pylist()[0]
            dimensions = min(
                row["dimensions"], _max_vector_length(query_block["vector"])
            )
            index = _deserialize_index(row, dimensions)
            block_hits = index.search(
                query_block["id"].to_numpy(),
                _to_matrix(query_block["vector"], dimensions),
                k,
            )
        return pa.table(list(block_hits.T), ["query_id", "vec_id", "score"])

    indexes = _grouped(vectors, "block").applyInArrow(build_index, _INDEX_SCHEMA)
    indexes = indexes.withColumn("asked", _explode_range(num_query_blocks))
    queries = queries.withColumnRenamed("block", "asked")
    queries = queries.withColumn("block", _explode_range(num_vector_blocks))
    block_pairs = _grouped(indexes, "block", "asked").cogroup(
        _grouped(queries, "block", "asked")
    )
    hits = block_pairs.applyInArrow(search_index, _HIT_SCHEMA)
    rank = F.row_number().over(
        Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    )
    return hits.select("query_id", rank.alias("rank"), "vec_id", "score").filter(
        F.col("rank") <= k
    )


def _quantize_vectors(
    df: DataFrame, id_column: str, vector_column: str, scale: float
) -> DataFrame:
    """Return the ``id`` and quantized ``vector`` of the valid rows, deduplicated by id."""
    scaled = F.transform(vector_column, lambda x: x.cast("double") * scale)
    df = df.select(F.col(id_column).cast("bigint"), scaled).toDF("id", "vector")
    # The squared norm is null, infinite or NaN if any component is.
    squared_norm = F.aggregate("vector", F.lit(0.0), lambda acc, x: acc + x * x)
    valid_df = df.filter(F.isnotnull("id") & (squared_norm < _MAX_SQUARED_NORM))
    quantized = F.transform("vector", lambda x: F.floor(x))
    return valid_df.groupBy("id").agg(F.max(quantized).alias("vector"))


def _partition_into_blocks(df: DataFrame, block_cells: int) -> tuple[DataFrame, int]:
    """Return the materialized rows, each assigned a ``block`` by length class, and the block count."""
    length_class = F.length(F.bin(F.greatest(F.size("vector") - 1, F.lit(0))))
    class_sizes = F.array(*(F.count_if(length_class == n) for n in _LENGTH_CLASSES))
    materialized, counts = materialize_measured(df, class_sizes)
    block_counts = [
        min(ceil((count << n) / block_cells), count) for n, count in enumerate(counts)
    ]
    *block_offsets, num_blocks = accumulate(block_counts, initial=0)
    block = F.lit(block_offsets)[length_class] + F.pmod(
        F.xxhash64("id"), F.lit(block_counts)[length_class]
    )
    return materialized.withColumn("block", block.cast("int")), max(num_blocks, 1)


def _explode_range(count: int) -> Column:
    return F.explode(F.sequence(F.lit(0), F.lit(count - 1)))


def _grouped(df: DataFrame, *keys: str) -> GroupedData:
    # Groups are small but compute-heavy, so Spark must not coalesce the partitions.
    return df.repartition(get_shuffle_partitions(df.sparkSession), *keys).groupBy(*keys)


def _deserialize_index(row: dict, dimensions: int) -> BitSlicedIndex:
    """Deserialize an index, truncated to its first ``dimensions`` dimensions."""
    ids = np.frombuffer(row["ids"], np.int64)
    slices = np.frombuffer(row["slices"], "<u8").reshape(
        row["width"], row["dimensions"], -1
    )
    return BitSlicedIndex(ids, slices[:, :dimensions], row["greatest_square"])


def _max_vector_length(vectors: pa.ChunkedArray) -> int:
    return pc.max(pc.list_value_length(vectors)).as_py() or 1


def _to_matrix(vectors: pa.ChunkedArray, dimensions: int) -> np.ndarray:
    """Stack the vectors as matrix rows, zero-padded or truncated to ``dimensions``.

    Truncation is safe because the dropped components would only be multiplied by zeros.
    """
    resized = pc.list_slice(vectors, 0, dimensions, return_fixed_size_list=True)
    return pc.list_flatten(resized).fill_null(0).to_numpy().reshape(-1, dimensions)
