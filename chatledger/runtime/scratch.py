"""Intermediate tables materialized to shared storage, where they survive executor loss."""

import tempfile
from typing import Any
from uuid import uuid4

from pyspark.sql import Column, DataFrame, Observation, SparkSession

from chatledger.runtime.folders import Folder
from chatledger.runtime.session import is_local


def get_scratch_root(spark: SparkSession) -> str:
    """The folder named by ``spark.checkpoint.dir``. Only a local session may leave it unset."""
    sc = spark.sparkContext
    root = spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    if root:
        return root.rstrip("/")
    if not is_local(spark):
        raise RuntimeError(
            "set spark.checkpoint.dir to a folder that all executors share"
        )
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="chatledger-"))
    return sc.getCheckpointDir()


def new_scratch_path(spark: SparkSession, prefix: str) -> str:
    """Return a new, unique path under the scratch root."""
    return f"{get_scratch_root(spark)}/{prefix}-{uuid4().hex}"


def materialize(rows: DataFrame, path: str | None = None) -> DataFrame:
    """Write ``rows`` to Parquet and read them back, so they are computed only once.

    This truncates the lineage, enables downstream column pruning, and gives the planner an accurate
    size for choosing between a broadcast and a shuffle.
    """
    spark = rows.sparkSession
    path = path or new_scratch_path(spark, "table")
    rows.write.parquet(path)
    return spark.read.schema(rows.schema).parquet(path)


def materialize_measured(
    rows: DataFrame, *measures: Column, path: str | None = None
) -> tuple[DataFrame, *tuple[Any, ...]]:
    """Return the result of `materialize`, followed by aggregates observed in the same pass."""
    observation = Observation()
    metric_exprs = {f"measure_{i}": expr for i, expr in enumerate(measures)}
    observed_df = rows.observe(
        observation, *(expr.alias(name) for name, expr in metric_exprs.items())
    )
    materialized_df = materialize(observed_df, path)
    metrics = observation.get
    return materialized_df, *(metrics[name] for name in metric_exprs)


def checkpoint(rows: DataFrame) -> DataFrame:
    """Checkpoint ``rows``. Use instead of `materialize` for data that Parquet may not support."""
    sc = rows.sparkSession.sparkContext
    if not sc.getCheckpointDir():
        sc.setCheckpointDir(get_scratch_root(rows.sparkSession))
    return rows.checkpoint()


class Scratch(Folder):
    """A uniquely named temporary directory. This library never deletes any other kind.

    When used as a context manager, it is deleted on exit.
    """

    def __init__(self, spark: SparkSession, parent: str | None = None):
        super().__init__(
            spark, f"{parent or get_scratch_root(spark)}/scratch-{uuid4().hex}"
        )

    def __enter__(self) -> "Scratch":
        return self

    def __exit__(self, *exc_info: object) -> None:
        self.discard()

    def save(self, rows: DataFrame) -> DataFrame:
        """Call `materialize` with a new path in this directory."""
        return materialize(rows, f"{self.path}/{uuid4().hex}")

    def save_measured(
        self, rows: DataFrame, *measures: Column
    ) -> tuple[DataFrame, *tuple[Any, ...]]:
        """Call `materialize_measured` with a new path in this directory."""
        return materialize_measured(rows, *measures, path=f"{self.path}/{uuid4().hex}")

    def discard(self) -> None:
        """Delete the directory recursively."""
        self._system.delete(self._location, True)
