"""Summarize integer keys as a few range predicates so Parquet scans can skip files and pages."""

from functools import reduce
from itertools import pairwise
from operator import or_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

_NUM_BUCKETS = 4096
_MAX_RANGES = 32


def build_range_filter(
    keys_df: DataFrame, column: str, min_key: int | None, max_key: int | None
) -> Column:
    """Build a bounded-size filter matching every ``column`` value in ``keys_df``, including null.

    The range from ``min_key`` to ``max_key`` is split into a fixed number of buckets, and the
    widest gaps between non-empty buckets are excluded.
    """
    key = F.col(column)
    if min_key is None:
        return key.isNull()
    bucket = F.call_function("div", key, F.lit((max_key - min_key) // _NUM_BUCKETS + 1))
    buckets = keys_df.groupBy(bucket).agg(F.min(key), F.max(key)).collect()
    ranges = sorted((low, high) for _, low, high in buckets if low is not None)
    indices_by_gap = sorted(
        range(1, len(ranges)), key=lambda i: ranges[i - 1][1] - ranges[i][0]
    )
    splits = [0, *sorted(indices_by_gap[: _MAX_RANGES - 1]), len(ranges)]
    predicates = [
        key.between(ranges[start][0], ranges[end - 1][1])
        for start, end in pairwise(splits)
    ]
    return reduce(or_, predicates + [key.isNull()] * (len(ranges) < len(buckets)))
