"""Compute exact quantiles per group without collecting a group's values in one task."""

from collections.abc import Mapping

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from chatledger.operators.keys import null_safe_join_condition, semi_join
from chatledger.runtime.scratch import Scratch, materialize

# Adjacent bucket boundaries differ by 1.6%, so about 5,600 buckets cover all 64-bit integers.
_BUCKETS_PER_E_FOLD = 64


def exact_quantiles(
    df: DataFrame, key: str, value_col: str, percentiles: Mapping[str, int]
) -> DataFrame:
    """Return ``row_cnt``, ``value_cnt`` (non-null values) and each of ``percentiles`` per key.

    Percentile p of n values is the value at rank ``ceil(n * p / 100)``, or null if n is 0. A
    histogram with logarithmic buckets locates the bucket containing each rank, and only the
    distinct values in those buckets are shuffled and sorted.
    """
    bucket = F.signum(value_col) * F.floor(
        F.log1p(F.abs(value_col)) * _BUCKETS_PER_E_FOLD
    )
    ranks = {
        name: F.expr(f"(value_cnt * {p} + 99) div 100")
        for name, p in percentiles.items()
    }
    contains_rank = F.exists(
        F.array(*ranks.values()),
        lambda rank: (rank - F.col("below")).between(1, F.col("size")),
    )
    with Scratch(df.sparkSession) as scratch:
        bucketed = scratch.save(
            df.select(key, bucket.cast("int").alias("bucket"), value_col)
        )
        # Keep the null bucket so that keys with only null values stay in the result.
        target_buckets = scratch.save(
            _build_histogram(bucketed, key).filter(contains_rank | F.isnull("bucket"))
        )

        counts = (
            semi_join(bucketed, target_buckets.select(key, "bucket"))
            .groupBy(*bucketed.columns)
            .count()
        )
        joined = counts.join(
            target_buckets.withColumnsRenamed({key: "_key", "bucket": "_bucket"}),
            null_safe_join_condition([key, "bucket"], ["_key", "_bucket"]),
        )
        running_cnt = F.sum("count").over(
            Window.partitionBy(key, "bucket").orderBy(value_col)
        )
        quantiles = [
            F.min(F.when(F.col("reached") >= rank, F.col(value_col))).alias(name)
            for name, rank in ranks.items()
        ]
        return materialize(
            joined.withColumn("reached", F.col("below") + running_cnt)
            .groupBy(key, "row_cnt", "value_cnt")
            .agg(*quantiles)
        )


def _build_histogram(bucketed: DataFrame, key: str) -> DataFrame:
    """Return each bucket's ``size`` and count of values ``below`` it, with per-key totals."""
    key_window = Window.partitionBy(key)
    non_null_cnt = F.when(F.isnotnull("bucket"), F.col("size")).otherwise(0)
    bucket_sizes = bucketed.groupBy(key, "bucket").agg(F.count("*").alias("size"))
    return bucket_sizes.withColumns(
        {
            "row_cnt": F.sum("size").over(key_window),
            "value_cnt": F.sum(non_null_cnt).over(key_window),
            "below": F.sum(non_null_cnt).over(key_window.orderBy("bucket"))
            - non_null_cnt,
        }
    )
