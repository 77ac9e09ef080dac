from collections import defaultdict
from itertools import accumulate

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from chatledger.llm import sharding
from chatledger.llm.sharding import (
    assign_shards,
    shuffle_sort_key,
    text_size,
    write_shards,
)
from tests.llm.corpus import (
    DOCS_SCHEMA,
    EDGE_CASE_TEXTS,
    documents,
    preserves_extra_columns,
    make_random_text,
    with_extra_columns,
)
from tests.support import list_data_files, get_executed_plan, rows, table


def shard_documents(docs, num_shards):
    return assign_shards(
        docs, num_shards, shuffle_sort_key("text", "doc_id"), text_size("text")
    )


def group_by_shard(df):
    """Group rows by shard in slot order, asserting that slots are contiguous from 0."""
    shards = defaultdict(list)
    for row in sorted(df.collect(), key=lambda row: (row.shard, row.slot)):
        assert row.slot == len(shards[row.shard])
        shards[row.shard].append(row)
    return shards


@pytest.mark.parametrize("count", [1, 3, 16])
def test_boundaries_are_within_tolerance_for_skewed_text(spark, count):
    texts = [
        make_random_text(n, n % 30) if n % 3 else make_random_text("copy", 15)
        for n in range(3000)
    ]
    shards = group_by_shard(shard_documents(documents(spark, texts), count))
    sizes = [sum(len(row.text) + 1 for row in shards[n]) for n in range(count)]
    target_size = sum(sizes) / count
    half_max_row_size = (max(map(len, texts)) + 1) / 2
    assert sorted(row.doc_id for shard in shards.values() for row in shard) == list(
        range(3000)
    )
    for shard_number, cumulative_size in enumerate(accumulate(sizes), 1):
        assert abs(cumulative_size - shard_number * target_size) <= max(
            target_size / 1000, half_max_row_size
        )


def test_range_partitions_clustered_and_extreme_keys(spark):
    keys = [None, -(2**63) + 1, *range(100, 109), 2**63 - 1]
    result_df = assign_shards(
        table(spark, "k bigint", [(k,) for k in keys]), 4, F.col("k"), F.lit(5)
    )
    assert [
        [row.k for row in shard] for shard in group_by_shard(result_df).values()
    ] == [keys[start : start + 3] for start in range(0, 12, 3)]


def test_assigns_slots_to_edge_case_and_duplicate_rows(spark):
    records = [*enumerate(EDGE_CASE_TEXTS), (None, None), (7, "twice"), (7, "twice")]
    result_df = shard_documents(
        with_extra_columns(
            table(spark, DOCS_SCHEMA, records), "key", "interval", "slot"
        ),
        4,
    )
    assert sum(map(len, group_by_shard(result_df).values())) == len(records)
    assert result_df.filter("doc_id = 7").select("shard").distinct().count() == 1
    assert preserves_extra_columns(result_df, "key", "interval")
    assert rows(shard_documents(documents(spark, []), 4)) == []


def test_shuffles_once_and_writes_in_slot_order(spark, tiny_dir, tmp_path):
    result_df = shard_documents(spark.read.parquet(f"{tiny_dir}/documents.parquet"), 2)
    plan = get_executed_plan(result_df)
    assert plan.count("Exchange") == 1 and "Python" not in plan and "Arrow" not in plan
    write_shards(result_df, str(tmp_path / "out"))
    files = list(list_data_files(tmp_path / "out/shard=1"))
    slots = [slot for file in files for slot in pq.read_table(file)["slot"].to_pylist()]
    assert len(files) > 1 and slots == list(
        range(result_df.filter("shard = 1").count())
    )


def test_finds_exact_boundaries_with_limited_probes(spark, monkeypatch):
    monkeypatch.setattr(sharding, "_PROBES_PER_PASS", 100)
    result_df = assign_shards(spark.range(370), 37, F.xxhash64("id"), F.lit(1))
    assert [len(shard) for shard in group_by_shard(result_df).values()] == [10] * 37
