"""Fixed-size sketches for cases where an exact result isn't worth shuffling every value."""

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, GroupedData
from pyspark.sql import functions as F

# HyperLogLog with 2**14 registers: a standard error of 0.8% in at most 16 kB.
_REGISTER_BITS = 14

# This many counters bound the frequent-items sketch error to about 0.02% of the row count.
_MAX_TRACKED_ITEMS = 10_000
_MIN_SUPPORTED_SHARE = 0.001

_TASKS_PER_MERGE = 1000


def distinct_sketch(column: Column | str) -> Column:
    """Aggregate the distinct non-null values into a mergeable HyperLogLog sketch."""
    # Hash first to support any data type and to count '', which the sketch would otherwise skip.
    return F.hll_sketch_agg(
        F.when(F.isnotnull(column), F.xxhash64(column)), _REGISTER_BITS
    )


def group_by_partition_bucket(df: DataFrame) -> GroupedData:
    """Group input partitions for a two-level aggregation, so no single task merges every sketch."""
    bucket = F.floor(F.spark_partition_id() / _TASKS_PER_MERGE)
    return df.withColumn("_task_group", bucket).groupBy("_task_group")


def find_heavy_hitters(
    df: DataFrame, columns: Sequence[str], min_share: float
) -> DataFrame:
    """Find the values estimated to make up at least ``min_share`` of a column's non-null rows.

    Returns ``column_name``, ``value`` and ``approx_cnt``, with at most ``1 / min_share + 1`` rows
    per column. Runs in a single pass with bounded memory.
    """
    if min_share < _MIN_SUPPORTED_SHARE:
        raise ValueError(
            f"shares below {_MIN_SUPPORTED_SHARE} drown in the sketch's error"
        )
    max_tracked = F.lit(_MAX_TRACKED_ITEMS)
    # The sketch also counts null, which may occupy one of the top-k slots.
    top_k = F.lit(math.floor(1 / min_share) + 1)

    def build_partial_summary(name: str) -> Column:
        sketch = F.call_function("approx_top_k_accumulate", F.col(name), max_tracked)
        return F.struct(F.count(name).alias("value_cnt"), sketch.alias("sketch")).alias(
            name
        )

    def merge_summaries(name: str) -> Column:
        merged = F.call_function(
            "approx_top_k_combine", F.col(name)["sketch"], max_tracked
        )
        return F.struct(
            F.lit(name).alias("column_name"),
            F.sum(F.col(name)["value_cnt"]).alias("value_cnt"),
            F.call_function("approx_top_k_estimate", merged, top_k).alias("top"),
        )

    # Group by a constant so that empty input, which has no sketch to merge, produces no rows.
    return (
        group_by_partition_bucket(df)
        .agg(*map(build_partial_summary, columns))
        .groupBy(F.lit(True))
        .agg(F.array(*map(merge_summaries, columns)).alias("summaries"))
        .select(F.inline("summaries"))
        .select(
            "column_name", "value_cnt", F.inline("top").alias("value", "approx_cnt")
        )
        .filter(
            F.isnotnull("value")
            & (F.col("approx_cnt") >= min_share * F.col("value_cnt"))
        )
        .drop("value_cnt")
    )
