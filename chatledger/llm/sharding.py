"""Split a table into shards of nearly equal byte size by histogram sort, using the DataFrame API.

Instead of sampling rows, each pass counts the exact bytes below a set of candidate keys, called
*probes*. The next pass adds probes only to intervals that contain an unresolved boundary. Once every
boundary is within tolerance, the rows are shuffled a single time.

The histogram also gives the row count below each probe. A shard can therefore be split into several
key *ranges* that are sorted and numbered by different tasks, so a low shard count doesn't limit
parallelism.
"""

from bisect import bisect_left
from collections import Counter
from collections.abc import Sequence
from dataclasses import dataclass
from itertools import accumulate
from math import ceil

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from chatledger.llm.columns import restore_columns, stash_columns
from chatledger.runtime.scratch import Scratch
from chatledger.runtime.session import get_shuffle_partitions

_LEAST_KEY = -(1 << 63)
_GREATEST_KEY = (1 << 63) - 1
_PROBES_PER_BOUNDARY = 16
# With many boundaries, use fewer probes per boundary and more passes to keep the histogram small.
_PROBES_PER_PASS = 1 << 19
# Ranges only balance task load, so their boundaries may deviate by this fraction of a range.
_RANGE_TOLERANCE = 0.2


def assign_shards(
    df: DataFrame, num_shards: int, key: Column, size: Column, tolerance: float = 0.001
) -> DataFrame:
    """Add a zero-based ``shard`` id and ``slot``, the zero-based row number in it by ``key``.

    ``key`` and ``size`` must be integers that depend only on the row; use `shuffle_sort_key` and
    `text_size` for documents. Shards are contiguous key ranges. Each boundary is within
    ``tolerance`` times the target shard size of its ideal position, or as close as the rows allow.

    Rows with equal keys, including duplicates, share a shard and get consecutive slots in arbitrary
    order. Null keys sort first; null or negative sizes count as 0. A row larger than the target
    shard size leaves other shards small or empty. Empty input gives an empty result.
    """
    if num_shards < 1:
        raise ValueError(f"there must be at least one shard, not {num_shards}")
    key = F.coalesce(key.cast("bigint"), F.lit(_LEAST_KEY))
    ranges_per_shard = ceil(get_shuffle_partitions(df.sparkSession) / num_shards)
    tolerances = [
        _RANGE_TOLERANCE if i % ranges_per_shard else tolerance * ranges_per_shard
        for i in range(num_shards * ranges_per_shard)
    ]
    with Scratch(df.sparkSession) as scratch:
        sizes_df = df.select(key, F.greatest(size.cast("bigint"), F.lit(0))).toDF(
            "key", "size"
        )
        start_keys, row_offsets = _find_range_boundaries(
            scratch.save(sizes_df), tolerances
        )

    slot_offsets = [
        offset - row_offsets[i - i % ranges_per_shard]
        for i, offset in enumerate(row_offsets)
    ]
    binned_df = _with_interval(stash_columns(df, key=key), start_keys)
    interval = F.col("interval")
    row_index = F.row_number().over(Window.partitionBy(interval).orderBy("key")) - 1
    return restore_columns(
        binned_df.repartitionById(len(start_keys), interval),
        df,
        shard=F.floor(interval / ranges_per_shard).cast("int"),
        slot=_bigint_array_literal(slot_offsets)[interval] + row_index,
    )


def write_shards(sharded_df: DataFrame, path: str) -> None:
    """Write the result of `assign_shards` as Parquet under ``shard=<n>``, with no further shuffle.

    Reading a shard's files in name order yields its rows in slot order. ``path`` must not exist yet.
    """
    sharded_df.sortWithinPartitions("shard", "slot").write.partitionBy("shard").parquet(
        path
    )


def shuffle_sort_key(
    group: Column | str, row_id: Column | str, seed: int = 0
) -> Column:
    """Return a pseudo-random sort key that keeps the rows of each ``group`` adjacent.

    A group is split only when needed to balance shard sizes, so a very large group spans shards.
    """
    high, low = (F.xxhash64(F.lit(seed), column) for column in (group, row_id))
    return F.shiftleft(high, 32).bitwiseOR(F.shiftrightunsigned(low, 32))


def text_size(text: Column | str) -> Column:
    """Return the UTF-8 byte length of ``text`` (0 for null), plus one byte for a separator."""
    return F.zeroifnull(F.octet_length(text)).cast("bigint") + 1


@dataclass(frozen=True)
class _Histogram:
    """Exact cumulative byte and row counts below each sorted probe, followed by the totals."""

    probes: list[int]
    bytes_below: list[int]
    rows_below: list[int]

    @classmethod
    def count(cls, sizes_df: DataFrame, probes: set[int]) -> "_Histogram":
        sorted_probes = sorted(probes | {_LEAST_KEY, _GREATEST_KEY})
        sizes = [0] * len(sorted_probes)
        counts = [0] * len(sorted_probes)
        intervals = _with_interval(sizes_df, sorted_probes).groupBy("interval")
        for interval, size, count in intervals.agg(
            F.sum("size"), F.count("*")
        ).collect():
            sizes[interval], counts[interval] = size, count
        return cls(sorted_probes, [0, *accumulate(sizes)], [0, *accumulate(counts)])

    def around(self, target: float) -> tuple[int, int]:
        """Return the indices of the two adjacent probes that bracket ``target`` cumulative bytes."""
        upper = bisect_left(self.bytes_below, target, 1, len(self.probes) - 1)
        return upper - 1, upper


def _find_range_boundaries(
    sizes_df: DataFrame, tolerances: Sequence[float]
) -> tuple[list[int], list[int]]:
    """Return the start keys of equally sized ranges and the row count below each start key.

    ``tolerances`` gives the allowed error of each range's start, as a fraction of the range size.
    """
    probes = _evenly_spaced_keys(
        _LEAST_KEY,
        _GREATEST_KEY,
        _get_probes_per_boundary(len(tolerances)) * len(tolerances),
    )
    while True:
        histogram = _Histogram.count(sizes_df, probes)
        bytes_per_range = histogram.bytes_below[-1] / len(tolerances)
        selected, probes, unresolved = [], set(), Counter()
        for range_index, tolerance in enumerate(tolerances):
            target = range_index * bytes_per_range
            lower, upper = histogram.around(target)
            error, closest = min(
                (abs(histogram.bytes_below[i] - target), i) for i in (lower, upper)
            )
            low_key = histogram.probes[lower]
            high_key = histogram.probes[upper]
            selected.append(closest)
            probes |= {low_key, high_key}
            rows_in_interval = histogram.rows_below[upper] - histogram.rows_below[lower]
            if (
                error > tolerance * bytes_per_range
                and min(rows_in_interval, high_key - low_key) > 1
            ):
                unresolved[low_key, high_key] += 1
        if not unresolved:
            return [histogram.probes[i] for i in selected], [
                histogram.rows_below[i] for i in selected
            ]
        probes_per_boundary = _get_probes_per_boundary(unresolved.total())
        for (low_key, high_key), num_boundaries in unresolved.items():
            probes |= _evenly_spaced_keys(
                low_key, high_key, probes_per_boundary * num_boundaries
            )


def _get_probes_per_boundary(num_boundaries: int) -> int:
    return max(min(_PROBES_PER_PASS // num_boundaries, _PROBES_PER_BOUNDARY), 2)


def _evenly_spaced_keys(low: int, high: int, steps: int) -> set[int]:
    return {low + (high - low) * step // steps for step in range(steps)}


def _with_interval(df: DataFrame, start_keys: Sequence[int]) -> DataFrame:
    """Add ``interval``, the index of the last start key at or below ``key``, by binary search.

    Each step embeds only one level of the search tree, so no start key is duplicated in the plan.
    """
    interval = F.col("interval")
    df = df.withColumn("interval", F.lit(0))
    for power in reversed(range((len(start_keys) - 1).bit_length())):
        level_keys = _bigint_array_literal(start_keys[1 << power :: 2 << power])
        in_upper_half = F.get(level_keys, interval) <= F.col("key")
        df = df.withColumn(
            "interval", 2 * interval + F.when(in_upper_half, 1).otherwise(0)
        )
    return df


def _bigint_array_literal(values: Sequence[int]) -> Column:
    # Spark constant-folds this into one array literal; a literal per element would bloat the plan.
    return F.split(F.lit(",".join(map(str, values))), ",").cast("array<bigint>")
