"""Select the latest version of each key. Rows with a null version are never selected."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from chatledger.operators.keys import semi_join


def get_latest_per_key(
    df: DataFrame, keys: Sequence[str], version_col: str
) -> DataFrame:
    """Return all rows at each key's latest version, including ties and duplicates.

    The latest version is aggregated and joined back. Unlike a ranking window, this never requires
    a key's tied rows to be in one task, however many duplicates there are.
    """
    latest_versions = df.groupBy(*keys).agg(F.max(version_col).alias(version_col))
    return semi_join(
        df, latest_versions.filter(F.isnotnull(version_col)), costly=version_col
    )


def deduplicate_by_key(
    df: DataFrame, keys: Sequence[str], version_col: str, tie_break: Sequence[Column]
) -> DataFrame:
    """Return the latest row per key, taking the first in ``tie_break`` order if versions tie.

    Spark keeps only each task's top row per key before the shuffle, so hot keys cost nothing extra.
    """
    window = Window.partitionBy(*keys).orderBy(
        F.desc_nulls_last(version_col), *tie_break
    )
    ranked = df.withColumn("_place", F.row_number().over(window))
    return ranked.filter((F.col("_place") == 1) & F.isnotnull(version_col)).drop(
        "_place"
    )


def aggregate_latest(
    df: DataFrame, keys: Sequence[str], version_col: str, **aggregates: Column
) -> DataFrame:
    """Compute ``aggregates`` over the rows at each key's latest version, in one scan with no join.

    Also returns that version, its row count as ``tie_cnt``, and the key's total row count as
    ``version_cnt``.
    """
    aggregates = {"tie_cnt": F.count("*"), **aggregates}
    return (
        df.groupBy(*keys, version_col)
        .agg(*(aggregate.alias(name) for name, aggregate in aggregates.items()))
        .groupBy(*keys)
        .agg(
            F.max(version_col).alias(version_col),
            F.sum("tie_cnt").alias("version_cnt"),
            *(F.max_by(name, version_col).alias(name) for name in aggregates),
        )
        .filter(F.isnotnull(version_col))
    )


def min_struct(columns: Sequence[str]) -> Column:
    """Aggregate to the lexicographically smallest struct of ``columns``, with nulls last."""
    return F.min(
        F.struct(
            *(field for name in columns for field in (F.isnull(name), F.col(name)))
        )
    )


def max_at_latest(value: Column, timestamp: Column) -> Column:
    """Aggregate to the maximum non-null ``value`` among the rows at the latest ``timestamp``."""
    sort_key = F.struct(timestamp, value.alias("value"))
    return F.max(F.when(timestamp.isNotNull(), sort_key))["value"]


def min_at_latest(value: Column, timestamp: Column) -> Column:
    """Aggregate to the minimum non-null ``value`` among the rows at the latest ``timestamp``."""
    sort_key = F.struct(-F.unix_micros(timestamp), value.isNull(), value.alias("value"))
    return F.min(F.when(timestamp.isNotNull(), sort_key))["value"]
