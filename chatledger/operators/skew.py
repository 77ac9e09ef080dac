"""Detect hot keys and salt joins so that no task receives all rows of a hot key."""

import re
from collections import defaultdict
from collections.abc import Callable, Sequence
from dataclasses import dataclass
from math import ceil, log2

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from chatledger.runtime.parallel import is_auto_broadcastable
from chatledger.runtime.session import get_min_hot_key_rows, get_shuffle_partitions

SALT_COLUMN = "_salt"

# A single column name, or several for a composite key.
KeyColumns = str | Sequence[str]

# Expected number of sampled rows for a key right at the hot-key threshold.
_SAMPLES_PER_HOT_KEY = 100
_MAX_HOT_KEYS = 2000

# Salts hash to arbitrary partitions, so using several per partition evens out the load.
_SALTS_PER_PARTITION = 4
_MIN_SALT_BUCKETS = 32

_UNHASHABLE_TYPE_PATTERN = re.compile(r"\b(map<|variant\b)")


@dataclass(frozen=True)
class HotKeys:
    """Hashes of the few keys whose rows would overload a shuffle partition.

    ``salts`` holds each key's salt bucket count, which is proportional to its row count, so lookup
    replication doesn't grow with the number of keys times the number of partitions.

    Hot keys only affect how rows are distributed. Every row is processed, and results never depend
    on which keys are classified as hot.
    """

    hashes: tuple[int, ...] = ()
    salts: tuple[int, ...] = ()

    @classmethod
    def measure(
        cls, df: DataFrame, *keys: KeyColumns, partitions: int | None = None
    ) -> "HotKeys":
        """Sample ``df`` to detect hot values in any of ``keys``.

        A value is hot if it has at least half the rows of an average shuffle partition and at least
        ``spark.chatledger.minHotKeyRows``. Only the key columns are read. ``partitions`` defaults
        to the session's shuffle partition count.
        """
        partitions = partitions or get_shuffle_partitions(df.sparkSession)
        min_rows = get_min_hot_key_rows(df.sparkSession)
        fraction = _SAMPLES_PER_HOT_KEY / max(min_rows, _SAMPLES_PER_HOT_KEY)
        hashes = [F.xxhash64(*_get_key_columns(key)) for key in keys]
        # The rollup adds the total sample count as a row with a null hash.
        sample_counts = dict(
            df.sample(fraction, seed=0)
            .select(F.explode(F.array(*hashes)).alias("hash"))
            .rollup("hash")
            .count()
            .filter(F.col("count") >= min_rows * fraction)
            .orderBy(F.desc("count"))
            .take(_MAX_HOT_KEYS + 1)
        )
        samples_per_partition = sample_counts.pop(None, 0) / len(keys) / partitions
        hot_hashes = sorted(
            key
            for key, count in sample_counts.items()
            if 2 * count >= samples_per_partition
        )
        salt_counts = (
            _get_salt_bucket_count(
                sample_counts[key] / samples_per_partition, partitions
            )
            for key in hot_hashes
        )
        return cls(tuple(hot_hashes), tuple(salt_counts))

    @classmethod
    def for_join(cls, left: DataFrame, right: DataFrame, key: KeyColumns) -> "HotKeys":
        """Detect hot keys in ``left``, unless Spark will broadcast ``right`` and avoid the shuffle.

        Adaptive query execution alone isn't enough: it detects skew by compressed size, so it
        misses large numbers of exact duplicates.
        """
        return cls() if is_auto_broadcastable(right) else cls.measure(left, key)

    def __bool__(self) -> bool:
        return bool(self.hashes)

    def holds(self, key: KeyColumns) -> Column:
        """Return a non-null boolean column indicating whether a row's ``key`` is hot."""
        return F.xxhash64(*_get_key_columns(key)).isin(*self.hashes)

    def scatter(
        self, df: DataFrame, key: KeyColumns, by_content: bool = True
    ) -> DataFrame:
        """Add a salt column that spreads the rows of each hot key across tasks.

        The salt is derived from the input partition ID and, if ``by_content``, all hashable columns,
        which distributes rows more evenly but prevents column pruning. Unlike a random salt, both
        are deterministic across task retries.
        """
        hashable_cols = [
            name
            for name, dtype in df.dtypes
            if not _UNHASHABLE_TYPE_PATTERN.search(dtype)
        ]
        row_hash = F.hash(
            F.spark_partition_id(), *(hashable_cols if by_content else [])
        )
        return df.withColumn(
            SALT_COLUMN,
            self._if_hot(key, lambda num_salts: F.pmod(row_hash, F.lit(num_salts))),
        )

    def replicate(self, lookup_df: DataFrame, key: KeyColumns) -> DataFrame:
        """Add the salt column to a lookup table, replicating hot-key rows once per salt value."""
        max_salt = self._if_hot(key, lambda num_salts: F.lit(num_salts - 1))
        return lookup_df.withColumn(
            SALT_COLUMN, F.explode(F.sequence(F.lit(0), max_salt))
        )

    def join(
        self, df: DataFrame, lookup_df: DataFrame, key: KeyColumns, how: str = "inner"
    ) -> DataFrame:
        """Join ``df`` to a ``lookup_df`` with one row per key, salting any hot keys.

        Supports inner, left, semi and anti joins. No broadcast hint is added, so Spark broadcasts
        the lookup table only if it estimates it to be small.
        """
        if how not in ("inner", "left", "left_semi", "left_anti"):
            raise ValueError(f"a {how} join would repeat the copied lookup rows")
        require_matching_key_types(key, df, lookup_df)
        if self:
            salted_key = [*_get_key_columns(key), SALT_COLUMN]
            joined = self.scatter(df, key).join(
                self.replicate(lookup_df, key), salted_key, how
            )
        else:
            joined = df.join(lookup_df, _get_key_columns(key), how)
        lookup_cols = [
            name for name in joined.columns if name not in (*df.columns, SALT_COLUMN)
        ]
        return joined.select(*df.columns, *lookup_cols)

    def _if_hot(self, key: KeyColumns, build_expr: Callable[[int], Column]) -> Column:
        """Return ``build_expr`` applied to the salt count of a row's key, or 0 if it isn't hot."""
        hashes_by_salt_count = defaultdict(list)
        for hot_hash, num_salts in zip(self.hashes, self.salts, strict=True):
            hashes_by_salt_count[num_salts].append(hot_hash)
        key_hash = F.xxhash64(*_get_key_columns(key))
        cases = (
            F.when(key_hash.isin(*hashes), build_expr(num_salts))
            for num_salts, hashes in hashes_by_salt_count.items()
        )
        return F.coalesce(*cases, F.lit(0))


def require_matching_key_types(key: KeyColumns, *dfs: DataFrame) -> None:
    """Raise ``TypeError`` unless the key columns have the same types in all DataFrames.

    Equal values of different types hash differently, so a key would be hot in only one table.
    """
    key_types = {
        tuple(dict(df.dtypes)[name] for name in _get_key_columns(key)) for df in dfs
    }
    if len(key_types) > 1:
        raise TypeError(
            f"{key} must have the same type in all tables, but has {sorted(key_types)}"
        )


def _get_salt_bucket_count(partitions_filled: float, partitions: int) -> int:
    """Return the salt bucket count for a key that would fill ``partitions_filled`` partitions.

    Rounding up to a power of two limits the number of branches in the salt expression.
    """
    num_salts = 2 ** ceil(log2(_SALTS_PER_PARTITION * partitions_filled))
    return min(max(num_salts, _MIN_SALT_BUCKETS), _SALTS_PER_PARTITION * partitions)


def _get_key_columns(key: KeyColumns) -> list[str]:
    return [key] if isinstance(key, str) else list(key)
