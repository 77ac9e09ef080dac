"""Check job results under simulated executor loss that repeatedly drops shuffle output."""

from collections import Counter
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from threading import Event

import pytest

from chatledger import catalog
from chatledger.statements import load_duckdb_sql
from tests.support import NO_BROADCAST_CONF, collect_multiset, run_duckdb, settings

# Use more tasks than cores so that a stage has both completed and pending tasks at failure time.
SHUFFLE_HEAVY_CONF = {
    "spark.sql.shuffle.partitions": "40",
    "spark.sql.adaptive.coalescePartitions.enabled": "false",
    **NO_BROADCAST_CONF,
}


@contextmanager
def losing_shuffle_output(spark):
    """Unregister all map output whenever a large stage is partially complete.

    Yields a list that is populated on exit with the stages Spark had to retry.
    """
    status_tracker = spark.sparkContext.statusTracker()
    spark_env = spark.sparkContext._jsc.sc().env()
    stop_event = Event()
    faulted_stage_ids = set()
    retried_stages = []

    def inject_failures():
        while not stop_event.wait(0.01):
            for stage in filter(
                None,
                map(status_tracker.getStageInfo, status_tracker.getActiveStageIds()),
            ):
                is_partially_complete = (
                    8 <= stage.numCompletedTasks <= stage.numTasks - 16
                )
                if (
                    is_partially_complete
                    and stage.currentAttemptId == 0
                    and stage.stageId not in faulted_stage_ids
                ):
                    faulted_stage_ids.add(stage.stageId)
                    spark_env.mapOutputTracker().removeOutputsOnExecutor(
                        spark_env.executorId()
                    )

    with settings(spark, SHUFFLE_HEAVY_CONF), ThreadPoolExecutor(1) as pool:
        injector_future = pool.submit(inject_failures)
        try:
            yield retried_stages
        finally:
            stop_event.set()
        injector_future.result()
    retried_stages += [
        s
        for s in filter(None, map(status_tracker.getStageInfo, faulted_stage_ids))
        if s.currentAttemptId
    ]


def assert_survives_executor_loss(spark, job, expected):
    """Run and check ``job`` until a stage is retried; fast stages can miss the injected failure."""
    for _ in range(10):
        with losing_shuffle_output(spark) as retried_stages:
            assert collect_multiset(job()) == expected
        if retried_stages:
            return
    pytest.fail("no loss hit any stage")


@pytest.mark.parametrize(
    "name",
    [
        "users_latest_version",
        "quality_sheet_csv",
        "messages_validate_quarantine",
        "user_data_export",
        "unpaid_messages",
    ],
)
def test_task_retries_do_not_drop_or_duplicate_rows(spark, awkward_dir, name):
    job = catalog.jobs()[name]
    expected = Counter(run_duckdb(awkward_dir, load_duckdb_sql(job))[1])
    assert_survives_executor_loss(spark, lambda: job(spark, awkward_dir), expected)
