"""Data subject requests, such as erasure and export."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from chatledger.sources.tables import read_table


def load_requesters(spark: SparkSession, data_dir: str, kind: str) -> DataFrame:
    """Return the distinct non-null user IDs with a request of this kind, including unknown users."""
    requests = read_table(spark, data_dir, "privacy_requests").filter(
        F.col("kind") == kind
    )
    return requests.select("user_id").dropna().distinct()
