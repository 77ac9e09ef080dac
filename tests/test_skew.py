"""Tests that hot keys are detected and split across partitions without changing results."""

import random
from collections import Counter
from datetime import datetime, timedelta

import pytest
from pyspark.sql import functions as F

from chatledger.operators.as_of import max_as_of
from chatledger.operators.lookups import Lookup
from chatledger.operators.running import RunningAggregator, apply_with_skew_split
from chatledger.operators.skew import SALT_COLUMN, HotKeys
from chatledger.operators.versions import get_latest_per_key
from chatledger.runtime.session import MAX_BROADCAST_BYTES, MIN_HOT_KEY_ROWS
from tests.support import collect_multiset, get_executed_plan, rows, settings, table

START = datetime(1969, 12, 31, 23, 50)
NO_HOT_KEYS = HotKeys()


def collect_hot_keys(df, hot_keys, *columns):
    return set(rows(df.filter(hot_keys.holds(columns)).select(*columns).distinct()))


def test_hot_key_must_meet_both_share_and_row_count_thresholds(spark):
    key = F.when(F.col("id") % 3 == 0, -1).when(F.col("id") % 10 != 1, F.col("id"))
    source_df = spark.range(300_000).select(key.alias("k"))
    for min_rows, expected in {
        5_000: {(-1,), (None,)},
        50_000: {(-1,)},
        200_000: set(),
    }.items():
        with settings(spark, {MIN_HOT_KEY_ROWS: str(min_rows)}):
            assert (
                collect_hot_keys(source_df, HotKeys.measure(source_df, "k"), "k")
                == expected
            )


def test_hot_key_detection_uses_full_composite_key(spark):
    pairs_df = table(
        spark, "a int, b int", [(1, n) for n in range(200)] + [(2, 3)] * 100
    )
    assert collect_hot_keys(
        pairs_df, HotKeys.measure(pairs_df, ["a", "b"]), "a", "b"
    ) == {(2, 3)}


def test_empty_table_has_no_hot_keys(spark):
    assert not HotKeys.measure(spark.range(0), "id")


@pytest.mark.parametrize("payload", ["id", "0"], ids=["different rows", "exact copies"])
def test_hot_key_rows_are_distributed_across_salts(spark, payload):
    source_df = spark.range(0, 6400, 1, 64).selectExpr("7 AS k", f"{payload} AS v")
    rows_per_salt = collect_multiset(
        HotKeys.measure(source_df, "k").scatter(source_df, "k").select(SALT_COLUMN)
    )
    assert len(rows_per_salt) >= 8 and max(rows_per_salt.values()) < 6400 / 4


def test_salt_count_is_proportional_to_key_frequency_with_many_partitions(spark):
    key = F.when(F.col("id") % 3 == 0, -1).otherwise(F.col("id") % 100)
    facts_df = spark.range(30_000).select(key.alias("k"), "id")
    lookup_df = spark.range(-1, 100).toDF("k")
    with settings(spark, {"spark.sql.shuffle.partitions": "300"}):
        hot_keys = HotKeys.measure(facts_df, "k")
    assert len(collect_hot_keys(lookup_df, hot_keys, "k")) == 101
    assert hot_keys.replicate(lookup_df, "k").count() < 4000
    assert (
        max(
            collect_multiset(
                hot_keys.scatter(facts_df, "k").select("k", SALT_COLUMN)
            ).values()
        )
        < 30_000 / 300 / 2
    )
    assert collect_multiset(
        hot_keys.join(facts_df, lookup_df, "k")
    ) == collect_multiset(facts_df)


def test_latest_per_key_distributes_hot_key_duplicates_across_partitions(spark):
    key = F.when(F.col("id") % 2 == 0, -1).otherwise(F.col("id"))
    source_df = spark.range(0, 6400, 1, 64).select(
        key.alias("k"), F.abs(key).alias("version")
    )
    large_scale_conf = {
        "spark.sql.autoBroadcastJoinThreshold": "-1",
        "spark.sql.adaptive.coalescePartitions.enabled": "false",
    }
    with settings(spark, large_scale_conf):
        partition_sizes = collect_multiset(
            get_latest_per_key(source_df, ["k"], "version").select(
                F.spark_partition_id()
            )
        )
    assert partition_sizes.total() == 6400 and max(partition_sizes.values()) < 6400 / 4


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_salted_join_matches_unsalted_join(spark, how):
    facts_df = table(
        spark, "k int, v int", [(k, v % 5) for v in range(40) for k in (1, 2, None, v)]
    )
    lookup_df = table(
        spark, "k int, name string", [(1, "hot"), (7, "cold"), (None, "null")]
    )
    detected_hot_keys = HotKeys.measure(facts_df, "k")
    assert collect_hot_keys(facts_df, detected_hot_keys, "k") == {(1,), (2,), (None,)}
    for hot_keys in (detected_hot_keys, NO_HOT_KEYS):
        assert collect_multiset(
            hot_keys.join(facts_df, lookup_df, "k", how)
        ) == collect_multiset(facts_df.join(lookup_df, "k", how))


def test_salted_join_rejects_full_outer_join(spark):
    with pytest.raises(ValueError, match="full"):
        NO_HOT_KEYS.join(spark.range(1), spark.range(1), "id", "full")


def test_salted_join_rejects_mismatched_key_types_even_without_hot_keys(spark):
    with pytest.raises(TypeError, match="same type"):
        NO_HOT_KEYS.join(spark.range(1), table(spark, "id int", [(0,)]), "id")


@pytest.mark.parametrize("length, is_small", [(5, True), (5000, False)])
def test_lookup_is_broadcast_only_within_size_threshold(spark, length, is_small):
    name = "x" * length
    facts_df = table(spark, "k int", [(1,)] * 50 + [(2,), (None,)])
    broadcast_conf = {
        MAX_BROADCAST_BYTES: "1000",
        "spark.sql.autoBroadcastJoinThreshold": "-1",
    }
    with settings(spark, broadcast_conf):
        lookup = Lookup.prepare(
            table(spark, "id int, name string", [(1, name)]), facts_df, ["k"]
        )
        joined_df = lookup.flag(
            lookup.join(facts_df, "k", "left", "its_"), "k", "listed"
        )
        plan = get_executed_plan(joined_df)
    assert ("Broadcast" in plan, SALT_COLUMN in plan) == (is_small, not is_small)
    assert joined_df.columns == ["k", "its_name", "listed"]
    assert collect_multiset(joined_df) == {
        (1, name, True): 50,
        (2, None, False): 1,
        (None, None, False): 1,
    }


def make_timeline_rows(seed, size):
    """Generate (key, timestamp, serial, value) rows, several per minute, with ties and nulls."""
    rng = random.Random(seed)
    return [
        (
            rng.choice([1, 1, 2, None]),
            START + timedelta(seconds=20 * rng.randrange(90)),
            serial,
            rng.choice([None, None, rng.randrange(1000)]),
        )
        for serial in range(size)
    ]


@pytest.mark.parametrize("sliced", [False, True])
def test_running_aggregates_match_brute_force(spark, sliced):
    records = make_timeline_rows(seed=1, size=300)
    source_df = table(spark, "k int, at timestamp, serial int, v int", records)

    def compute_expected(agg_func, is_in_window):
        def aggregate_window(row):
            window_rows = [
                r for r in records if r[0] == row[0] and is_in_window(r[1:3], row[1:3])
            ]
            return agg_func(
                (r[3] for r in window_rows if r[3] is not None), default=None
            )

        return Counter((*row, aggregate_window(row)) for row in records)

    aggregator = RunningAggregator(["k"], sliced)
    order_cols = ["at", "serial"]
    max_before_df = aggregator.max_before(source_df, order_cols, found=F.col("v"))
    min_after_df = aggregator.min_after(source_df, order_cols, found=F.col("v"))
    assert collect_multiset(max_before_df) == compute_expected(
        max, lambda other, current: other < current
    )
    assert collect_multiset(min_after_df) == compute_expected(
        min, lambda other, current: other > current
    )


@pytest.mark.parametrize("sliced", [False, True])
def test_row_numbers(spark, sliced):
    source_df = spark.range(200).select((F.col("id") % 2).alias("k"), "id")
    numbered_df = RunningAggregator(["k"], sliced).number(
        source_df, ["id"], F.floor(F.col("id") / 17), "n"
    )
    assert collect_multiset(numbered_df) == Counter(
        (i % 2, i, i // 2 + 1) for i in range(200)
    )


def test_skew_split_applies_only_to_hot_keys(spark):
    keys = [*range(100), *[7, None] * 50]
    source_df = table(spark, "k int", [(key,) for key in keys])

    def add_sliced_flag(aggregator, df):
        return df.withColumn("sliced", F.lit(aggregator.sliced))

    result_df = apply_with_skew_split(
        ["k"], HotKeys.measure(source_df, "k"), add_sliced_flag, source_df
    )
    assert collect_multiset(result_df) == Counter(
        (key, key in (7, None)) for key in keys
    )


@pytest.mark.parametrize("hot", [[], [1], [1, 2, None]])
def test_as_of_join_matches_brute_force(spark, hot):
    events = [row[:2] for row in make_timeline_rows(seed=2, size=300)] + [
        (1, None),
        (3, START),
    ]
    facts = [(k, ts, v) for k, ts, _, v in make_timeline_rows(seed=3, size=80)] + [
        (1, None, 5000)
    ]

    def compute_expected(key, ts):
        matching_facts = [
            f for f in facts if None not in (*f, ts) and f[0] == key and f[1] <= ts
        ]
        return key, ts, max((value for *_, value in matching_facts), default=None)

    result_df = max_as_of(
        table(spark, "who int, since timestamp", events),
        table(spark, "k int, at timestamp, v int", facts),
        HotKeys.measure(table(spark, "k int", [(key,) for key in hot]), "k"),
    )
    actual = Counter()
    for *match, event_cnt in rows(result_df.select("k", "at", "v", "event_cnt")):
        actual[tuple(match)] += event_cnt
    assert actual == Counter(compute_expected(*event) for event in events)
