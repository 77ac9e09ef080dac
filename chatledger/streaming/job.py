"""Base class for streaming jobs, and a helper to replay stored tables through a job."""

import math
from abc import ABC, abstractmethod
from collections.abc import Mapping, Sequence
from datetime import date, timedelta
from functools import partial
from itertools import pairwise

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from chatledger.operators.unions import union_by_name
from chatledger.runtime.parallel import run_together
from chatledger.runtime.scratch import Scratch
from chatledger.sinks.outputs import Output
from chatledger.sources.tables import read_table_stream, read_table

# Each date range is written by few tasks, and so to few files. Small row groups let many tasks
# read those files in parallel.
_SMALL_ROW_GROUP_OPTIONS = {"parquet.block.size": str(4 * 1024 * 1024)}


class StreamJob(ABC):
    """A streaming job that stores its checkpoint and tables under one ``folder``.

    ``inputs`` maps each raw source table to the columns the job needs. Each table is one stream.
    """

    inputs: Mapping[str, Sequence[str]] = {"raw_messages": ["*"]}

    def __init__(self, spark: SparkSession, folder: str):
        self.spark = spark
        self.folder = folder

    def start(self, *input_dirs: str, every: str | None = None) -> StreamingQuery:
        """Start or resume the job, reading Parquet files from one directory per input.

        The query stops after processing all available data, unless ``every`` sets a trigger
        interval such as ``5 minutes``.
        """
        sources = zip(input_dirs, self.inputs, strict=True)
        writer = self.writer(
            *(read_table_stream(self.spark, path, name) for path, name in sources)
        )
        trigger = {"processingTime": every} if every else {"availableNow": True}
        return writer.trigger(**trigger).start()

    def writer(self, *streams: DataFrame) -> DataStreamWriter:
        """Build the job's writer over raw streams from any source, ready to start or resume."""
        return (
            self.prepare(*streams)
            .writeStream.outputMode("update")
            .option("checkpointLocation", f"{self.folder}/checkpoint")
            .foreachBatch(self.store)
        )

    @abstractmethod
    def prepare(self, *streams: DataFrame) -> DataFrame:
        """Apply the streaming transformations that run before ``foreachBatch``."""

    @abstractmethod
    def store(self, batch: DataFrame, batch_id: int) -> None:
        """Write a prepared micro-batch. Must be idempotent, as Spark retries it after a failure."""

    @abstractmethod
    def result(self) -> DataFrame:
        """Return the output of the batches processed so far."""


def replay(
    job: StreamJob, data_dir: str, arrival: str = "pull_date", num_chunks: int = 3
) -> DataFrame:
    """Replay the raw tables through a new ``job`` in ``arrival`` order, and return its result.

    The date range is split into ``num_chunks`` equal intervals. The query runs to completion once
    per interval, so every run after the first resumes from the checkpoint.
    """
    tables = [read_table(job.spark, data_dir, name) for name in job.inputs]
    day = F.col(arrival).cast("date")
    min_day, max_day = (
        union_by_name(t.select(arrival) for t in tables)
        .agg(F.min(day), F.max(day))
        .first()
    )
    if min_day is None:
        min_day = max_day = date.today()
    days_per_chunk = ((max_day - min_day).days + 1) / num_chunks
    bounds = [
        min_day + timedelta(math.ceil(i * days_per_chunk))
        for i in range(num_chunks + 1)
    ]

    with Scratch(job.spark) as scratch:
        root = Output(scratch.path, mode="append", options=_SMALL_ROW_GROUP_OPTIONS)
        input_dirs = [root.child(name) for name in job.inputs]
        for start, end in pairwise(bounds):
            in_range = (day >= start) & (day < end)
            write_tasks = [
                partial(input_dir.write, table.filter(in_range).select(*columns))
                for table, columns, input_dir in zip(
                    tables, job.inputs.values(), input_dirs, strict=True
                )
            ]
            run_together(job.spark, write_tasks)
            job.start(*(input_dir.path for input_dir in input_dirs)).awaitTermination()
    return job.result()
