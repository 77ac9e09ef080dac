from collections import Counter
from pathlib import Path
from zlib import crc32

import pytest

from chatledger.llm import jobs
from tests.support import collect_multiset, get_executed_plan, rows, run_duckdb

SQL_FILES = sorted(Path(jobs.__file__).parent.glob("*.sql"))


@pytest.mark.parametrize("statement", SQL_FILES, ids=lambda path: path.stem)
def test_job_matches_reference_sql(spark, sample_dir, statement):
    result_df = getattr(jobs, statement.stem)(spark, sample_dir)
    columns, expected = run_duckdb(sample_dir, statement.read_text())
    assert (result_df.columns, collect_multiset(result_df)) == (
        columns,
        Counter(expected),
    )


@pytest.mark.parametrize(
    "job",
    [
        jobs.quality_scores,
        jobs.license_findings,
        jobs.benchmark_overlap,
        jobs.token_digests,
    ],
)
def test_scan_prunes_columns_and_evaluates_one_python_udf(spark, tiny_dir, job):
    plan = get_executed_plan(job(spark, tiny_dir))
    assert plan.count("compute_slices(") == 1 and "Join" not in plan
    assert "ReadSchema: struct<doc_id:bigint,text:string>" in plan


def test_assigns_whole_documents_to_sixteen_balanced_shards(spark, large_dir):
    texts = dict(
        rows(
            spark.read.parquet(f"{large_dir}/documents.parquet").select(
                "doc_id", "text"
            )
        )
    )
    shard_sizes = Counter()
    for doc_id, size, checksum, strategy, shard, _, grown_shard in rows(
        jobs.document_shards(spark, large_dir)
    ):
        text = texts.pop(doc_id).encode()
        assert (size, checksum, strategy, grown_shard) == (
            len(text) + 1,
            crc32(text),
            "bytes",
            None,
        )
        shard_sizes[shard] += size
    assert not texts and sorted(shard_sizes) == list(range(16))
    assert max(shard_sizes.values()) < 1.1 * min(shard_sizes.values())
