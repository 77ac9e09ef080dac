"""Verify that operators with a shuffle return the same results after repeated shuffle data loss."""

import pytest

from chatledger.llm.jobs import document_shards, repeated_passages
from tests.support import collect_multiset, settings
from tests.test_lost_executors import SHUFFLE_HEAVY_CONF, assert_survives_executor_loss


@pytest.mark.parametrize("job", [document_shards, repeated_passages])
def test_task_retries_do_not_change_results(spark, large_dir, job):
    with settings(spark, SHUFFLE_HEAVY_CONF):
        expected = collect_multiset(job(spark, large_dir))
    assert_survives_executor_loss(spark, lambda: job(spark, large_dir), expected)
