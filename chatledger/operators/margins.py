"""Aggregate at several named grains in one pass."""

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, GroupedData
from pyspark.sql import functions as F


def group_by_grains(df: DataFrame, grains: Mapping[str, Sequence[str]]) -> GroupedData:
    """Group by each grain's columns, with other dimensions null and the grain name in ``grain``.

    Unlike grouping sets, this produces a grand total even for empty input by adding an all-null
    placeholder row for each grain without columns. Callers must therefore count a column, not ``*``.
    """
    dimensions = list(
        dict.fromkeys(name for columns in grains.values() for name in columns)
    )
    masked_dimensions = {
        name: F.when(
            F.col("grain").isin([g for g in grains if name in grains[g]]), F.col(name)
        )
        for name in dimensions
    }
    total_grains = F.lit([grain for grain in grains if not grains[grain]]).cast(
        "array<string>"
    )
    placeholders = df.sparkSession.range(0, 1, 1, 1).select(
        F.explode(total_grains).alias("grain")
    )
    return (
        df.withColumn("grain", F.explode(F.lit(list(grains))))
        .withColumns(masked_dimensions)
        .unionByName(placeholders, allowMissingColumns=True)
        .groupBy("grain", *dimensions)
    )
