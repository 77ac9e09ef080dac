"""Check that every job with a reference SQL file matches DuckDB's result for that SQL."""

from collections import Counter
from concurrent.futures import ThreadPoolExecutor

import pytest

from chatledger import catalog
from chatledger.sources.responses import NoHealthyResponseError
from chatledger.statements import load_duckdb_sql
from tests.support import NO_BROADCAST_CONF, collect_multiset, run_duckdb, settings

JOBS = {name: job for name, job in catalog.jobs().items() if load_duckdb_sql(job)}
JOBS_REQUIRING_HEALTHY_PULL = [
    "users_ingest_publish",
    "messages_ingest_publish",
    "daily_run_restart",
    "daily_run_audit",
    "extra_fields_publish",
    "published_erasure",
]
CASES = [
    (name, tables)
    for tables in ("sample_dir", "awkward_dir", "empty_dir")
    for name in JOBS
    if tables != "empty_dir" or name not in JOBS_REQUIRING_HEALTHY_PULL
]


@pytest.fixture(scope="module")
def outcomes(request, spark):
    """Run the selected cases concurrently, since one job on small tables leaves most cores idle."""

    def run_job(name, tables, data_dir):
        session = spark.newSession()
        with settings(session, NO_BROADCAST_CONF if tables == "awkward_dir" else {}):
            result_df = JOBS[name](session, data_dir)
            return result_df.columns, collect_multiset(result_df)

    selected_cases = [
        (item.callspec.params["name"], item.callspec.params["tables"])
        for item in request.session.items
        if item.function is test_job_equals_its_sql
    ]
    pool = ThreadPoolExecutor(6)
    yield {
        case: pool.submit(run_job, *case, request.getfixturevalue(case[1]))
        for case in selected_cases
    }
    pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("name, tables", CASES)
def test_job_equals_its_sql(request, outcomes, name, tables):
    columns, expected_rows = run_duckdb(
        request.getfixturevalue(tables), load_duckdb_sql(JOBS[name])
    )
    assert outcomes[name, tables].result() == (columns, Counter(expected_rows))
    assert expected_rows or tables == "empty_dir"


@pytest.mark.parametrize("name", JOBS_REQUIRING_HEALTHY_PULL)
def test_empty_pull_raises_no_healthy_response_error(spark, empty_dir, name):
    with pytest.raises(NoHealthyResponseError):
        JOBS[name](spark, empty_dir)
