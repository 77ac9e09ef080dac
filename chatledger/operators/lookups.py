"""Join large tables to a lookup table of any size with one row per key."""

from collections.abc import Sequence
from dataclasses import dataclass, replace
from typing import ClassVar

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from chatledger.operators.skew import HotKeys
from chatledger.runtime.scratch import Scratch, materialize_measured
from chatledger.runtime.session import get_max_broadcast_bytes

# Per-row and per-field sizes in a broadcast hash table, excluding variable-length data.
_ROW_OVERHEAD_BYTES = 32
_FIELD_BYTES = 8


@dataclass(frozen=True)
class Lookup:
    """A materialized lookup table whose first column is a unique join key.

    A small lookup is broadcast, so the large side isn't shuffled and its skew doesn't matter.
    Above ``spark.chatledger.maxBroadcastBytes``, a shuffle join with salted hot keys is used.
    """

    table: DataFrame
    is_small: bool
    hot_keys: HotKeys = HotKeys()

    _SHARE_OF_LIMIT: ClassVar[float] = 1

    @classmethod
    def prepare(
        cls,
        lookup_df: DataFrame,
        large_df: DataFrame,
        join_keys: Sequence[str],
        scratch: Scratch | None = None,
    ) -> "Lookup":
        """Materialize and size ``lookup_df`` for joins to ``large_df`` on any of ``join_keys``."""
        save = scratch.save_measured if scratch else materialize_measured
        return cls.of_size(
            *save(lookup_df, estimate_broadcast_bytes(lookup_df)), large_df, join_keys
        )

    @classmethod
    def of_size(
        cls,
        lookup_df: DataFrame,
        size_bytes: int,
        large_df: DataFrame,
        join_keys: Sequence[str],
    ) -> "Lookup":
        """Build a lookup from a materialized table and its `estimate_broadcast_bytes` result."""
        if size_bytes <= cls._SHARE_OF_LIMIT * get_max_broadcast_bytes(
            lookup_df.sparkSession
        ):
            return cls(lookup_df, is_small=True)
        return cls(
            lookup_df, is_small=False, hot_keys=HotKeys.measure(large_df, *join_keys)
        )

    def join(
        self, df: DataFrame, join_key: str, how: str, prefix: str = ""
    ) -> DataFrame:
        """Join ``df`` to the lookup on ``join_key`` with an inner, left, semi or anti join.

        The lookup's non-key columns are added with ``prefix`` prepended to their names.
        """
        lookup_df = self.table.toDF(
            join_key, *(prefix + name for name in self.table.columns[1:])
        )
        return self.hot_keys.join(df, self._hinted(lookup_df), join_key, how)

    def flag(self, df: DataFrame, join_key: str, flag_col: str) -> DataFrame:
        """Add a non-null boolean ``flag_col`` indicating whether ``join_key`` is in the lookup."""
        flagged = self.table.select(self.table.columns[0], F.lit(True).alias(flag_col))
        return (
            replace(self, table=flagged)
            .join(df, join_key, "left")
            .fillna(False, flag_col)
        )

    def _hinted(self, lookup_df: DataFrame) -> DataFrame:
        return F.broadcast(lookup_df) if self.is_small else lookup_df


class IterativeLookup(Lookup):
    """A `Lookup` that is rebuilt on every pass of an iterative algorithm.

    Every broadcast is first collected on the driver, and an iterative job creates hundreds, so the
    broadcast threshold is a small fraction of the usual limit. Above it, a shuffle join is forced,
    even where Spark would auto-broadcast one side based on its file size.
    """

    _SHARE_OF_LIMIT = 1 / 64

    def _hinted(self, lookup_df: DataFrame) -> DataFrame:
        return lookup_df.hint("broadcast" if self.is_small else "shuffle_hash")


def estimate_broadcast_bytes(df: DataFrame) -> Column:
    """Return an aggregate that estimates the in-memory size of ``df`` when broadcast."""
    row_bytes = F.lit(_ROW_OVERHEAD_BYTES + _FIELD_BYTES * len(df.columns)).cast(
        "bigint"
    )
    for name, dtype in df.dtypes:
        if dtype.startswith(("array", "map", "struct")):
            raise ValueError(f"cannot tell the size of the nested column {name!r}")
        if dtype in ("string", "binary"):
            row_bytes += F.zeroifnull(F.octet_length(name))
    return F.zeroifnull(F.sum(row_bytes))
