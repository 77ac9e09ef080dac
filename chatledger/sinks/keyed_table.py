"""A Parquet table that supports upserts and deletes by key."""

from collections.abc import Callable, Sequence
from typing import NamedTuple
from urllib.parse import quote

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import IntegralType

from chatledger.operators.keys import semi_join_where, anti_join_where
from chatledger.operators.ranges import build_range_filter
from chatledger.operators.versions import get_latest_per_key
from chatledger.runtime.folders import Folder
from chatledger.runtime.scratch import Scratch

TOMBSTONE_COLUMN = "_removed"
_COMMIT_COLUMN = "commit_no"

# A commit is a full snapshot, a single delta, or a compaction of all deltas since the snapshot.
_FULL = "full"
_CHANGE = "change"
_FOLDED = "folded"

# The snapshot is rewritten once the deltas reach this fraction of its size.
_COMPACTION_RATIO = 0.25


class _Commit(NamedTuple):
    number: int
    kind: str
    delivery: str


class KeyedTable:
    """A single-writer, merge-on-read table in which a key may have any number of rows.

    Each delta is a new directory with all rows for only the affected keys, so a merge's write cost
    scales with the batch, not the table. A commit becomes visible once its marker file exists: a
    failed merge leaves the previous version readable, and previously read DataFrames are
    unaffected. Deltas are compacted after ``max_changes`` commits to keep reads fast.

    Files are sorted by the first key, so a merge reads only the data near its batch's keys.
    A write with a ``delivery_id`` is applied at most once.
    """

    def __init__(
        self, spark: SparkSession, path: str, keys: Sequence[str], max_changes: int = 16
    ):
        self.spark = spark
        self.path = path
        self.keys = list(keys)
        self.max_changes = max_changes
        self._markers = Folder(spark, f"{path}/_commits")
        self._schema = None

    def exists(self) -> bool:
        """Return whether the table has any commits, even if it has no rows."""
        return bool(self._commits())

    def read(self) -> DataFrame:
        """Return the current rows, taking each key from the latest commit that contains it."""
        versions = self._live_numbers()
        if len(versions) <= 1:
            return _drop_tombstones(self._scan(versions))
        changed_keys_df = (
            self._scan(versions[1:])
            .groupBy(*self.keys)
            .agg(F.max(_COMMIT_COLUMN).alias("_last"))
        )
        is_superseded = F.col(_COMMIT_COLUMN) < F.col("_last")
        retained_df = anti_join_where(
            self._scan(versions[:-1]), changed_keys_df, self.keys, is_superseded
        )
        return _drop_tombstones(retained_df.unionByName(self._scan(versions[-1:])))

    def replace(self, df: DataFrame, delivery_id: str | None = None) -> None:
        """Overwrite the whole table with ``df``, which may be read from this table."""
        if not self.has_applied(delivery_id):
            self._commit(df, _FULL, delivery_id)

    def upsert(self, df: DataFrame, delivery_id: str | None = None) -> None:
        """Insert the rows of ``df``, replacing all stored rows with the same keys.

        A row whose optional `TOMBSTONE_COLUMN` is true deletes its key instead of being inserted.
        """
        if self.has_applied(delivery_id):
            return
        live_versions = self._live_numbers()
        self._commit(df, _CHANGE if live_versions else _FULL, delivery_id)
        if len(live_versions) >= self.max_changes:
            self._fold_changes()

    def merge(
        self,
        changes_df: DataFrame,
        merge_fn: Callable[[DataFrame], DataFrame],
        delivery_id: str | None = None,
        affected_keys_df: DataFrame | None = None,
        condition: Column | None = None,
    ) -> None:
        """Apply ``merge_fn`` to ``changes_df`` plus the stored rows for its keys, then `upsert`.

        If given, ``affected_keys_df`` and ``condition`` select the stored rows instead, as in
        `find`. ``merge_fn`` may then receive a stored key with no changes, and must either return
        its rows unchanged or omit them.
        """
        if self.has_applied(delivery_id):
            return
        with Scratch(self.spark) as scratch:
            if self.exists():
                keys_df = (
                    changes_df.select(*self.keys).distinct()
                    if affected_keys_df is None
                    else affected_keys_df
                )
                stored_df = self.find(keys_df, scratch, condition)
                changes_df = changes_df.unionByName(stored_df, allowMissingColumns=True)
            self.upsert(merge_fn(changes_df), delivery_id)

    def find(
        self, keys_df: DataFrame, scratch: Scratch, condition: Column | None = None
    ) -> DataFrame:
        """Return the current rows that match ``keys_df`` on the leading key columns it contains.

        Uses a single scan, skipping files and pages outside the requested ranges if the first key
        is an integer. The latest commit per key is resolved among the matched rows only, so if an
        extra join ``condition`` holds for a key's row, it must also hold for that key's later rows.
        """
        versions = self._live_numbers()
        first_key = self.keys[0]
        df = self._scan(versions)
        keys_df, *bounds = scratch.save_measured(
            keys_df, F.min(first_key), F.max(first_key)
        )
        if isinstance(df.schema[first_key].dataType, IntegralType):
            df = df.filter(build_range_filter(keys_df, first_key, *bounds))
        join_keys = [key for key in self.keys if key in keys_df.columns]
        condition = F.lit(True) if condition is None else condition
        matched_df = scratch.save(semi_join_where(df, keys_df, join_keys, condition))
        return _drop_tombstones(
            get_latest_per_key(matched_df, self.keys, _COMMIT_COLUMN)
            if len(versions) > 1
            else matched_df
        )

    def has_applied(self, delivery_id: str | None) -> bool:
        """Return whether a write with ``delivery_id`` has been committed."""
        if not delivery_id:
            return False
        return quote(delivery_id, safe="") in {
            commit.delivery for commit in self._commits()
        }

    def compact(self) -> None:
        """Compact the table into one full snapshot, so that reads need no join."""
        self.replace(self.read())

    def superseded_folders(self) -> list[str]:
        """Return the commit directories that no new read needs, for the storage owner to delete."""
        live_versions = self._live_numbers()
        return [
            self._folder(c.number)
            for c in self._commits()
            if c.number not in live_versions
        ]

    def _fold_changes(self) -> None:
        snapshot, *deltas = self._live_numbers()
        sizes = [
            Folder(self.spark, self._folder(version)).size()
            for version in (snapshot, *deltas)
        ]
        if sum(sizes[1:]) >= _COMPACTION_RATIO * sizes[0]:
            self.compact()
        else:
            compacted_df = get_latest_per_key(
                self._scan(deltas), self.keys, _COMMIT_COLUMN
            )
            self._commit(compacted_df.drop(_COMMIT_COLUMN), _FOLDED, None)

    def _scan(self, versions: Sequence[int]) -> DataFrame:
        if not versions:
            raise FileNotFoundError(f"nothing has been stored in {self.path}")
        paths = [self._folder(version) for version in versions]
        df = self.spark.read.load(paths, "parquet", self._schema, basePath=self.path)
        self._schema = df.schema
        return df

    def _commit(self, df: DataFrame, kind: str, delivery_id: str | None) -> None:
        if TOMBSTONE_COLUMN not in df.columns:
            df = df.withColumn(TOMBSTONE_COLUMN, F.lit(False))
        version = max((commit.number for commit in self._commits()), default=0) + 1
        df.sortWithinPartitions(self.keys[0]).write.parquet(
            self._folder(version), "overwrite"
        )
        self._markers.mark(
            f"{version:010}.{kind}.{quote(delivery_id or '', safe='')}.done"
        )
        self._schema = df.schema

    def _commits(self) -> list[_Commit]:
        parts = (
            name.removesuffix(".done").split(".", 2) for name in self._markers.names()
        )
        return [
            _Commit(int(version), kind, delivery_id)
            for version, kind, delivery_id in parts
        ]

    def _live_numbers(self) -> list[int]:
        live_versions = []
        for commit in self._commits():
            retained = {_FULL: [], _FOLDED: live_versions[:1], _CHANGE: live_versions}[
                commit.kind
            ]
            live_versions = [*retained, commit.number]
        return live_versions

    def _folder(self, version: int) -> str:
        return f"{self.path}/{_COMMIT_COLUMN}={version}"


def _drop_tombstones(df: DataFrame) -> DataFrame:
    return df.filter(~F.col(TOMBSTONE_COLUMN)).drop(TOMBSTONE_COLUMN, _COMMIT_COLUMN)
