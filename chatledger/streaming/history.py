"""Micro-batch history, organized by event time so each batch scans only the hours it needs."""

from collections.abc import Iterable
from math import ceil

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from chatledger.functions.times import MINUTE, time_bucket
from chatledger.runtime.folders import Folder

_HOUR = 60 * MINUTE
_HOURS_PER_WEEK = 7 * 24


class HistoryTable:
    """An append-only table partitioned by ``week`` and ``batch_id``.

    A retried batch overwrites its own partitions. Each file is sorted by ``hour``, so filters on it
    skip row groups and pages. Hourly partitions would prune no better and would create a small file
    for every late row.
    """

    def __init__(self, spark: SparkSession, path: str, schema: str, time_column: str):
        self.spark = spark
        self.folder = Folder(spark, path)
        self.schema = schema
        self.time_column = time_column

    def append(self, df: DataFrame, batch_id: int) -> None:
        """Write a batch's rows, overwriting its partitions on retry."""
        (
            df.select(
                *StructType.fromDDL(self.schema).names, self._hour().alias("hour")
            )
            .withColumn("week", F.floor(F.col("hour") / _HOURS_PER_WEEK))
            .withColumn("batch_id", F.lit(batch_id))
            .hint("rebalance", "week")
            .sortWithinPartitions("week", "batch_id", "hour")
            .write.mode("overwrite")
            .option("partitionOverwriteMode", "dynamic")
            .partitionBy("week", "batch_id")
            .parquet(self.folder.path)
        )

    def read(self) -> DataFrame:
        """Read all stored rows, with their ``hour``, ``week`` and ``batch_id``."""
        return self._scan(f"week={week}" for week in self._weeks())

    def batch(self, batch_id: int) -> DataFrame:
        """Read the rows written by one batch."""
        partitions = (f"week={week}/batch_id={batch_id}" for week in self._weeks())
        return self._scan(filter(self.folder.has, partitions))

    def near(self, df: DataFrame, reach_seconds: int = 0) -> DataFrame:
        """Read the hour buckets within ``reach_seconds`` (rounded up to hours) of a row in ``df``.

        Files in other weeks' partitions are never listed. The number of hours collected to the
        driver is bounded by the time span, not the row count.
        """
        margin = ceil(reach_seconds / _HOUR)
        input_hours = df.select(self._hour()).distinct().collect()
        hours = sorted(
            {
                hour + offset
                for (hour,) in input_hours
                for offset in range(-margin, margin + 1)
            }
        )
        weeks = self._weeks() & {hour // _HOURS_PER_WEEK for hour in hours}
        history = self._scan(f"week={week}" for week in weeks)
        hour_literals = ", ".join(f"{hour}L" for hour in hours)
        return history.filter(f"hour IN ({hour_literals})") if weeks else history

    def _hour(self) -> Column:
        """Return the event time as hours since the Unix epoch. Null timestamps map to hour 0."""
        return F.coalesce(time_bucket(self.time_column, _HOUR), F.lit(0))

    def _weeks(self) -> set[int]:
        name_parts = (name.partition("=") for name in self.folder.names())
        return {int(value) for column, _, value in name_parts if column == "week"}

    def _scan(self, partitions: Iterable[str]) -> DataFrame:
        schema = f"{self.schema}, hour bigint, week bigint, batch_id bigint"
        paths = sorted(f"{self.folder.path}/{name}" for name in partitions)
        if not paths:
            return self.spark.createDataFrame([], schema).limit(0)
        return self.spark.read.load(paths, "parquet", schema, basePath=self.folder.path)
