"""Key-based joins, comparisons and counts. Null keys compare equal, as in SQL set operations."""

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from chatledger.operators.columns import add_pushdown_barrier
from chatledger.operators.skew import SALT_COLUMN, HotKeys, require_matching_key_types


def semi_join(
    df: DataFrame, keys_df: DataFrame, costly: str | None = None
) -> DataFrame:
    """Left semi join ``df`` to ``keys_df`` on all columns of ``keys_df``, with null-safe equality.

    ``costly`` names a join column that ``df`` has yet to compute and should evaluate only once.
    """
    hot_keys = HotKeys.for_join(df, keys_df, keys_df.columns)
    df = add_pushdown_barrier(df, costly) if costly else df
    return _salted_filter_join(
        df, keys_df, keys_df.columns, hot_keys, "left_semi", F.lit(True)
    )


def semi_join_where(
    left: DataFrame, right: DataFrame, keys: Sequence[str], condition: Column
) -> DataFrame:
    """Return the rows of ``left`` with a match in ``right`` on ``keys`` and ``condition``."""
    hot_keys = HotKeys.for_join(left, right, keys)
    return _salted_filter_join(left, right, keys, hot_keys, "left_semi", condition)


def anti_join_where(
    left: DataFrame, right: DataFrame, keys: Sequence[str], condition: Column
) -> DataFrame:
    """Return the rows of ``left`` with no match in ``right`` on ``keys`` and ``condition``."""
    hot_keys = HotKeys.for_join(left, right, keys)
    return _salted_filter_join(left, right, keys, hot_keys, "left_anti", condition)


def _salted_filter_join(
    left: DataFrame,
    right: DataFrame,
    keys: Sequence[str],
    hot_keys: HotKeys,
    how: str,
    condition: Column,
) -> DataFrame:
    require_matching_key_types(keys, left, right)
    if hot_keys:
        left = hot_keys.scatter(left, keys, by_content=False)
        right, keys = hot_keys.replicate(right, keys), [*keys, SALT_COLUMN]
    aliases = {key: f"_other_{key}" for key in keys}
    keys_match = null_safe_join_condition(list(aliases), list(aliases.values()))
    return left.join(
        right.withColumnsRenamed(aliases), keys_match & condition, how
    ).drop(SALT_COLUMN)


def null_safe_join_condition(
    left_keys: Sequence[str], right_keys: Sequence[str]
) -> Column:
    """Build a null-safe equi-join condition from pairs of columns."""
    conditions = (
        F.col(a).eqNullSafe(F.col(b))
        for a, b in zip(left_keys, right_keys, strict=True)
    )
    return reduce(lambda acc, condition: acc & condition, conditions)


def except_keys(left: DataFrame, right: DataFrame) -> DataFrame:
    """Apply ``EXCEPT``, deduplicating ``right`` before the shuffle to avoid hot-key skew."""
    return left.subtract(right.distinct())


def intersect_keys(left: DataFrame, right: DataFrame) -> DataFrame:
    """Apply ``INTERSECT``, deduplicating ``right`` before the shuffle to avoid hot-key skew."""
    return left.intersect(right.distinct())


def find_duplicate_keys(df: DataFrame, *keys: str) -> DataFrame:
    """Return the keys that occur in more than one row, with their row count as ``dup_cnt``."""
    return df.groupBy(*keys).agg(F.count("*").alias("dup_cnt")).filter("dup_cnt > 1")


def compare_rows(old: DataFrame, new: DataFrame) -> DataFrame:
    """Flag the distinct rows of both tables with ``in_old`` and ``in_new``, in one aggregation."""
    combined = old.withColumn("_new", F.lit(False)).unionByName(
        new.withColumn("_new", F.lit(True))
    )
    return combined.groupBy(*old.columns).agg(
        (~F.min("_new")).alias("in_old"), F.max("_new").alias("in_new")
    )
