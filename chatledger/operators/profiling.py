"""Compute per-column statistics in a single table scan."""

from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from chatledger.functions.times import parse_instant
from chatledger.operators.sketches import group_by_partition_bucket, distinct_sketch


def profile_nulls(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Return ``row_cnt`` and ``null_cnt`` per ``column_name``."""

    def build_metrics(name: str) -> dict[str, Column]:
        return {"row_cnt": F.count("*"), "null_cnt": F.count_if(F.isnull(name))}

    return aggregate_per_column(df, columns, build_metrics)


def profile_timestamps(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Count null, unparseable and valid timestamp strings per column, and report their range."""

    def build_metrics(name: str) -> dict[str, Column]:
        parsed_col = f"_parsed_{name}"
        return {
            "null_cnt": F.count("*") - F.count(name),
            "unreadable_cnt": F.count(name) - F.count(parsed_col),
            "readable_cnt": F.count(parsed_col),
            "min_time": F.min(parsed_col),
            "max_time": F.max(parsed_col),
        }

    parsed_df = df.withColumns(
        {f"_parsed_{name}": parse_instant(F.col(name)) for name in columns}
    )
    return aggregate_per_column(parsed_df, columns, build_metrics)


def profile_values(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Return row, null and approximate distinct counts per column.

    String columns also get an empty-string count and a maximum length.
    """
    string_cols = {name for name, dtype in df.dtypes if dtype == "string"}

    def build_partial_profile(name: str) -> Column:
        value = F.col(name)
        null_int = F.lit(None).cast("int")
        return F.struct(
            F.count("*").alias("row_cnt"),
            F.count_if(value.isNull()).alias("null_cnt"),
            (F.count_if(value == "") if name in string_cols else null_int).alias(
                "empty_cnt"
            ),
            (F.max(F.length(value)) if name in string_cols else null_int).alias(
                "max_length"
            ),
            distinct_sketch(value).alias("sketch"),
        ).alias(name)

    def build_metrics(name: str) -> dict[str, Column]:
        partial = F.col(name)
        empty_cnt = F.sum(partial["empty_cnt"])
        return {
            "row_cnt": F.zeroifnull(F.sum(partial["row_cnt"])),
            "null_cnt": F.zeroifnull(F.sum(partial["null_cnt"])),
            "empty_cnt": F.zeroifnull(empty_cnt) if name in string_cols else empty_cnt,
            "max_length": F.max(partial["max_length"]),
            "approx_distinct": F.hll_sketch_estimate(
                F.hll_union_agg(partial["sketch"], True)
            ),
        }

    return aggregate_per_column(
        group_by_partition_bucket(df).agg(*map(build_partial_profile, columns)),
        columns,
        build_metrics,
    )


def aggregate_per_column(
    df: DataFrame,
    columns: Sequence[str],
    build_metrics: Callable[[str], Mapping[str, Column]],
) -> DataFrame:
    """Return one row per ``column_name`` with the aggregates ``build_metrics`` defines for it."""
    profiles = [
        F.struct(
            F.lit(name).alias("column_name"),
            *(
                metric.alias(metric_name)
                for metric_name, metric in build_metrics(name).items()
            ),
        )
        for name in columns
    ]
    return df.agg(F.array(*profiles).alias("profiles")).select(F.inline("profiles"))
