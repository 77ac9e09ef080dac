"""Check that merges are idempotent and independent of batch order."""

from datetime import date

import pytest
from pyspark.sql import functions as F

from chatledger.model.users import parse_user_versions
from chatledger.plans.upkeep import merges
from chatledger.sinks.keyed_table import KeyedTable
from chatledger.sinks.outputs import Output
from chatledger.sources.schemas import RAW_USERS_SCHEMA
from chatledger.sources.tables import read_table
from tests.support import collect_multiset, rows, table


def merge_users(stored, raw):
    merges.merge_users(stored, parse_user_versions(raw).select(merges.CONTACT_COLUMNS))


def merge_subscriptions(stored, raw):
    merges.merge_subscriptions(stored, parse_user_versions(raw))


def merge_messages(stored, raw):
    merges.merge_messages(stored, raw, Output(f"{stored.path}-set-aside"))


@pytest.mark.parametrize(
    "merge, source, key",
    [
        (merge_users, "raw_users", "user_id"),
        (merge_subscriptions, "raw_users", "user_id"),
        (merge_messages, "raw_messages", "msg_id"),
    ],
)
def test_merge_is_idempotent_and_order_independent(
    spark, awkward_dir, tmp_path, merge, source, key
):
    raw = read_table(spark, awkward_dir, source)
    full_load, incremental_load = (
        KeyedTable(spark, str(tmp_path / name), [key]) for name in "ab"
    )
    merge(full_load, raw)
    for month in (3, 1, 3, 2):
        merge(incremental_load, raw.filter(F.month("pull_date") == month))
    assert collect_multiset(incremental_load.read()) == collect_multiset(
        full_load.read()
    )


def test_messages_with_null_id_are_quarantined_unchanged(spark, awkward_dir, tmp_path):
    raw = read_table(spark, awkward_dir, "raw_messages")
    quarantine = Output(str(tmp_path / "aside"))
    merges.merge_messages(
        KeyedTable(spark, str(tmp_path / "msg"), ["msg_id"]), raw, quarantine
    )
    assert collect_multiset(quarantine.read(spark)) == collect_multiset(
        raw.filter("id IS NULL")
    )


def test_replayed_message_batch_writes_no_rows(spark, awkward_dir, tmp_path):
    stored = KeyedTable(spark, str(tmp_path / "msg"), ["msg_id"])
    for _ in range(2):
        merge_messages(stored, read_table(spark, awkward_dir, "raw_messages"))
    assert spark.read.parquet(stored.path).count() == stored.read().count()


def test_late_arriving_version_does_not_restore_deleted_subscriptions(spark, tmp_path):
    stored = KeyedTable(spark, str(tmp_path), ["user_id"])
    older = {
        "id": 1,
        "updated_at": "2024-01-01",
        "subscription": [{"status": "Active"}],
    }
    newer = {"id": 1, "updated_at": "2024-02-01", "subscription": []}
    row_counts = []
    for version in (older, newer, older):
        merge_subscriptions(stored, table(spark, RAW_USERS_SCHEMA, [version]))
        row_counts.append(merges.read_subscriptions(stored).count())
    assert row_counts == [1, 0, 0]


def test_add_counts_applies_each_batch_once(spark, tmp_path):
    counts_df = table(spark, "day date, n bigint", [(None, 2), (date(2024, 1, 1), 3)])
    for batch_id in ("monday", "tuesday", "monday"):
        stored = KeyedTable(spark, str(tmp_path), ["day"])
        merges.add_counts(stored, counts_df, batch_id)
    assert dict(rows(stored.read())) == {None: 4, date(2024, 1, 1): 6}
