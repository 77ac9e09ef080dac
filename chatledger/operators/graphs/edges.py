"""Helpers for edge tables."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def symmetrize_edges(edges: DataFrame) -> DataFrame:
    """Return each pair of adjacent nodes in both directions, excluding self-loops.

    ``weight`` is the number of input edges between the pair, in either direction.
    """
    pairs = (
        edges.filter(F.col("src") != F.col("dst"))
        .groupBy(
            F.least("src", "dst").alias("src"), F.greatest("src", "dst").alias("dst")
        )
        .agg(F.count("*").alias("weight"))
    )
    reverse_edge = F.struct(F.col("dst").alias("src"), F.col("src").alias("dst"))
    return pairs.select(
        F.inline(F.array(F.struct("src", "dst"), reverse_edge)), "weight"
    )
