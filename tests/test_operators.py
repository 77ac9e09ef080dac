"""Tests for the generic operators against brute-force reference results."""

import math
import random
from collections import Counter

import pytest
from pyspark.sql import functions as F

from chatledger.operators import columns, keys, sketches, versions
from chatledger.operators.profiling import profile_nulls, profile_values
from chatledger.operators.quantiles import exact_quantiles
from chatledger.operators.sheets import concat_reports_horizontally
from chatledger.runtime.scratch import Scratch
from tests.support import collect_multiset, rows, settings, table


def test_latest_per_key_keeps_ties_and_drops_unversioned_rows(spark):
    records = [
        (1, 3, "a"),
        (1, 3, "a"),
        (1, 3, "b"),
        (1, 2, "c"),
        (1, None, "d"),
        (2, None, "e"),
    ]
    source_df = table(
        spark, "k int, v int, t string", [*records, (None, 1, "f"), (None, 0, "g")]
    )
    latest_df = versions.get_latest_per_key(source_df, ["k"], "v")
    assert collect_multiset(latest_df) == Counter([*records[:3], (None, 1, "f")])
    assert collect_multiset(
        versions.get_latest_per_key(latest_df, ["k"], "v")
    ) == collect_multiset(latest_df)

    aggregated_df = versions.aggregate_latest(
        source_df, ["k"], "v", last_text=F.max("t")
    )
    assert collect_multiset(aggregated_df) == Counter(
        [(1, 3, 5, 3, "b"), (None, 1, 2, 1, "f")]
    )
    deduplicated_df = versions.deduplicate_by_key(
        source_df, ["k"], "v", tie_break=[F.asc("t")]
    )
    assert collect_multiset(deduplicated_df) == Counter([(1, 3, "a"), (None, 1, "f")])


def test_key_set_operations_are_null_safe(spark):
    def make_ids_df(*values):
        return table(spark, "id int", [(value,) for value in values])

    assert collect_multiset(
        keys.except_keys(make_ids_df(1, 2, 2, None), make_ids_df(1))
    ) == Counter([(2,), (None,)])
    assert rows(keys.except_keys(make_ids_df(0, None), make_ids_df(None))) == [(0,)]
    assert rows(
        keys.intersect_keys(make_ids_df(0, None, None), make_ids_df(None, None))
    ) == [(None,)]


def test_flatten_and_explode_preserve_all_parent_rows(spark):
    parent_df = table(
        spark,
        "id int, one struct<a: int>, many array<struct<b: int>>",
        [(1, {"a": 5}, [{"b": 1}, {"b": 1}, None]), (2, None, []), (3, {}, None)],
    )
    assert rows(columns.flatten_struct(parent_df, "id", "one")) == [
        (1, 5),
        (2, None),
        (3, None),
    ]
    assert rows(columns.explode_child(parent_df, "id", "many")) == [
        (1, 1),
        (1, 1),
        (1, None),
        (2, None),
        (3, None),
    ]


def test_rename_fields_renames_nested_fields(spark):
    source_df = table(
        spark, "zipCode int, allPlans array<struct<startDate: int>>", [(1, [None, {}])]
    )
    renamed_df = columns.rename_fields(source_df, columns.snake_case)
    assert renamed_df.dtypes == [
        ("zip_code", "int"),
        ("all_plans", "array<struct<start_date:int>>"),
    ]
    assert rows(renamed_df) == rows(source_df)
    assert (
        columns.rename_fields(renamed_df, columns.camel_case).dtypes == source_df.dtypes
    )


def test_quantiles_are_exact(spark):
    rng = random.Random(2)
    groups = {
        "wide": [int(rng.gauss(0, 1) * 10 ** rng.randrange(15)) for _ in range(1001)],
        "one bucket": [10**12 + rng.randrange(50) for _ in range(200)] + [None],
        "single": [0],
        "no values": [None, None],
        None: list(range(10)),
    }
    percentiles = {"p1": 1, "p50": 50, "p90": 90, "p100": 100}
    source_df = table(
        spark, "k string, v bigint", [(k, v) for k in groups for v in groups[k]]
    )

    def compute_expected(key):
        values = sorted(v for v in groups[key] if v is not None)
        indices = (math.ceil(len(values) * p / 100) - 1 for p in percentiles.values())
        return (
            key,
            len(groups[key]),
            len(values),
            *(values[i] if values else None for i in indices),
        )

    assert collect_multiset(
        exact_quantiles(source_df, "k", "v", percentiles)
    ) == Counter(map(compute_expected, groups))


def test_profile_nulls_treats_empty_strings_as_non_null(spark):
    source_df = table(spark, "a string, b int", [("", None), (None, None), ("n/a", 0)])
    assert rows(profile_nulls(source_df, ["a", "b"])) == [("a", 3, 1), ("b", 3, 2)]
    assert rows(profile_nulls(source_df.limit(0), ["a"])) == [("a", 0, 0)]


def test_sketches_merge_across_task_groups(spark, monkeypatch):
    monkeypatch.setattr(sketches, "_TASKS_PER_MERGE", 2)
    source_df = spark.range(0, 3000, 1, 8).select(
        F.greatest("id", F.lit(999)).alias("v")
    )
    assert rows(sketches.find_heavy_hitters(source_df, ["v"], 0.1)) == [
        ("v", 999, 1000)
    ]
    expected_distinct_count = pytest.approx(2001, rel=0.02)
    assert rows(profile_values(source_df, ["v"])) == [
        ("v", 3000, 0, None, None, expected_distinct_count)
    ]


def test_concat_reports_preserves_row_order_across_partitions(spark):
    reports = [
        spark.range(500).select(F.col("id").alias("down")).orderBy(F.desc("down")),
        spark.range(0).toDF("nothing"),
        table(spark, "`a.b` int, c string", [(1, None), (None, "x")]).orderBy("c"),
    ]
    no_coalesce_conf = {"spark.sql.adaptive.coalescePartitions.enabled": "false"}
    with settings(spark, no_coalesce_conf), Scratch(spark) as scratch:
        result = sorted(rows(concat_reports_horizontally(reports, scratch)))
    assert result[:2] == [(1, "499", "", "1", ""), (2, "498", "", "", "x")]
    assert result[2:] == [(n, str(500 - n), "", "", "") for n in range(3, 501)]


def test_concat_reports_rejects_duplicate_column_names(spark):
    with pytest.raises(ValueError, match="id"):
        concat_reports_horizontally([spark.range(1), spark.range(1)], Scratch(spark))
