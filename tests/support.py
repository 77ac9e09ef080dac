"""Test helpers for building small tables and comparing results."""

import csv
from collections import Counter
from contextlib import contextmanager
from datetime import UTC, datetime
from pathlib import Path
from uuid import uuid4

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from chatledger.runtime.session import MAX_BROADCAST_BYTES
from chatledger.sources.schemas import TABLE_SCHEMAS
from chatledger.statements import expand_query

# Disable broadcast joins to match full-scale runs, where neither side is small enough.
NO_BROADCAST_CONF = {
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    MAX_BROADCAST_BYTES: "-1",
}


def make_arrow_table(schema, records):
    """Build an Arrow table from tuples or dicts. Missing keys are null; naive datetimes are UTC."""
    arrow_schema = to_arrow_schema(StructType.fromDDL(schema))
    row_dicts = [
        r if isinstance(r, dict) else dict(zip(arrow_schema.names, r, strict=True))
        for r in records
    ]
    return pa.Table.from_pylist(row_dicts, arrow_schema)


def table(spark, schema, records):
    return spark.createDataFrame(make_arrow_table(schema, records), schema)


def write_tables(folder, **records):
    """Write all raw tables to ``folder`` as Parquet. Omitted tables are written empty."""
    for name, schema in TABLE_SCHEMAS.items():
        pq.write_table(
            make_arrow_table(schema, records.get(name, [])),
            Path(folder) / f"{name}.parquet",
        )
    return str(folder)


def rows(frame):
    """Collect a DataFrame's rows as tuples, in order, with timestamps converted to naive UTC."""
    columns = (
        map(_normalize_value, column.to_pylist()) for column in frame.toArrow().columns
    )
    return list(zip(*columns, strict=True))


def collect_multiset(frame):
    return Counter(rows(frame))


def run_duckdb(data_dir, statement):
    """Run SQL against the Parquet tables in ``data_dir`` and return the column names and rows."""
    with duckdb.connect() as connection:
        for path in Path(data_dir).glob("*.parquet"):
            if path.stem in statement:
                connection.execute(f"CREATE VIEW {path.stem} AS FROM '{path}'")
        result = connection.sql(statement)
        return list(result.columns), [
            tuple(map(_normalize_value, row)) for row in result.fetchall()
        ]


def ask(data_dir, query):
    """Run a DuckDB query, which may reference the shared relations, and return its rows."""
    return run_duckdb(data_dir, expand_query(query))[1]


def list_data_files(folder):
    """Map each non-hidden data file under ``folder`` to its modification time."""
    return {
        path: path.stat().st_mtime_ns
        for path in sorted(Path(folder).rglob("part-*"))
        if not any(
            part.startswith(("_", ".")) for part in path.relative_to(folder).parts
        )
    }


def read_csv_lines(folder):
    """Return the parsed rows of each CSV file in ``folder``."""
    return [
        list(csv.reader(path.read_text().splitlines()))
        for path in list_data_files(folder)
    ]


def get_executed_plan(frame):
    """Execute the query and return its final physical plan."""
    frame.collect()
    return (
        frame._jdf.queryExecution()
        .executedPlan()
        .toString()
        .split("== Initial Plan ==")[0]
    )


@contextmanager
def settings(spark, values):
    original_conf = spark.conf.getAll
    try:
        for name, value in values.items():
            spark.conf.set(name, value)
        yield
    finally:
        for name in values:
            if name in original_conf:
                spark.conf.set(name, original_conf[name])
            else:
                spark.conf.unset(name)


@contextmanager
def stages_run(spark):
    """Yield a list that is populated on exit with metrics for the Spark stages run in the block."""
    sc = spark.sparkContext
    tag = uuid4().hex
    stages = []
    sc.addJobTag(tag)
    try:
        yield stages
    finally:
        sc.removeJobTag(tag)
    jvm_sc, tracker = sc._jsc.sc(), sc.statusTracker()
    jvm_sc.listenerBus().waitUntilEmpty()
    jobs = map(tracker.getJobInfo, jvm_sc.statusTracker().getJobIdsForTag(tag))
    # Skipped stages may already have been evicted from the status store.
    stage_ids = filter(
        tracker.getStageInfo, {stage_id for job in jobs for stage_id in job.stageIds}
    )
    stages += map(jvm_sc.statusStore().lastStageAttempt, stage_ids)


def max_task_shuffle_records(spark, stages):
    store = spark.sparkContext._jsc.sc().statusStore()
    task_lists = (
        store.taskList(s.stageId(), s.attemptId(), 10_000)
        for s in stages
        if s.shuffleReadRecords()
    )
    task_metrics = (
        tasks.apply(n).taskMetrics().get()
        for tasks in task_lists
        for n in range(tasks.size())
    )
    return max(metrics.shuffleReadMetrics().recordsRead() for metrics in task_metrics)


def get_task_result_bytes(stages):
    """Return bytes sent to the driver (e.g. for a broadcast), less a per-task status allowance."""
    return sum(
        max(0, stage.resultSize() - 20_000 * stage.numTasks()) for stage in stages
    )


class SimulatedCrash(BaseException):
    """Simulates a process crash by bypassing cleanup in ``except Exception`` handlers."""


def crash(*arguments, **keywords):
    raise SimulatedCrash


def _normalize_value(value):
    if isinstance(value, datetime) and value.tzinfo:
        return value.astimezone(UTC).replace(tzinfo=None)
    if isinstance(value, float):
        return round(value, 12)
    if isinstance(value, list | dict):
        return tuple(
            map(_normalize_value, value.values() if isinstance(value, dict) else value)
        )
    return value
