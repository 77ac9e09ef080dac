"""Tests for the physical plans that jobs rely on at scale, with auto-broadcast joins disabled."""

import re

import pytest
from pyspark.sql import functions as F

from chatledger import catalog
from chatledger.runtime.scratch import new_scratch_path
from chatledger.runtime.session import MIN_HOT_KEY_ROWS
from chatledger.samples import LAST_RAW_DATE
from chatledger.sinks.archive import Archive, archive_day
from chatledger.sinks.outputs import Output
from tests.support import settings


@pytest.fixture(autouse=True)
def as_at_scale(spark):
    conf = {
        "spark.sql.autoBroadcastJoinThreshold": "-1",
        "spark.sql.maxMetadataStringLength": "10000",
        MIN_HOT_KEY_ROWS: "20000",
    }
    with settings(spark, conf):
        yield


@pytest.fixture
def plan_of(spark, tiny_dir):
    return lambda job_name: get_physical_plan(catalog.jobs()[job_name](spark, tiny_dir))


def get_physical_plan(df):
    return df._jdf.queryExecution().executedPlan().toString()


def get_scanned_fields(plan):
    """Return the field names read by each file scan, including nested fields."""
    return sorted(
        re.findall(r"(\w+):", schema)
        for schema in re.findall(r"ReadSchema: (.*)", plan)
    )


@pytest.mark.parametrize(
    "name, expected",
    {
        "messages_per_day": [["created_at"]],
        "duplicate_message_ids": [["id"]],
        "duplicate_user_ids": [["id", "updated_at"]],
        "lonely_users": [["id", "updated_at"], ["receiver_id"]],
        "active_subscription_count": [["id", "updated_at", "subscription", "status"]],
        "email_domain_counts": [["id", "updated_at"], ["id", "updated_at", "email"]],
        "conversation_pairs": [["created_at", "sender_id", "receiver_id"]],
        "approx_heavy_parties": [["sender_id", "receiver_id"]],
    }.items(),
)
def test_scans_prune_unused_columns(plan_of, name, expected):
    assert get_scanned_fields(plan_of(name)) == expected


def test_null_counts_uses_single_scan_without_join(plan_of):
    plan = plan_of("null_counts")
    assert len(get_scanned_fields(plan)) == 1 and "Join" not in plan


def test_latest_version_plan_has_no_window(plan_of):
    assert "Window" not in plan_of("users_latest_version")


@pytest.mark.parametrize("name", ["users_one_per_id", "top_senders_by_country"])
def test_rankings_apply_window_group_limit_before_shuffle(plan_of, name):
    assert re.search(r"WindowGroupLimit .* Partial", plan_of(name))


@pytest.mark.parametrize(
    "name", ["subscriptions_latest", "unpaid_messages", "user_tie_conflicts"]
)
def test_sorts_and_joins_do_not_reparse_timestamps(plan_of, name):
    plan_nodes = re.findall(r"- (?:Sort|Exchange|SortMergeJoin) .*", plan_of(name))
    assert plan_nodes and not any("RLIKE" in node for node in plan_nodes)


def test_timestamp_filter_does_not_duplicate_parsing(plan_of):
    assert plan_of("rolling_active_senders").count("T00:00:00") == 1


def test_address_history_uses_single_shuffle_without_hot_keys(plan_of):
    assert plan_of("users_address_history").count("Exchange") == 1


def test_reading_one_archive_day_prunes_other_partitions(spark):
    archive = Archive(spark, Output(new_scratch_path(spark, "archive")))
    archive.write_days(
        spark.range(3), F.date_sub(F.lit(LAST_RAW_DATE), F.col("id").cast("int"))
    )
    plan = get_physical_plan(archive.read().filter(archive_day() == LAST_RAW_DATE))
    assert re.search(r"PartitionFilters: \[.*make_date", plan)
    [input_file] = archive.read_day(LAST_RAW_DATE).inputFiles()
    assert "/year=2024/month=03/day=31/" in input_file
