"""Incremental merges of new batches into stored tables, avoiding full rebuilds.

The user, subscription and message merges are idempotent and independent of batch order. Counts are
additive, so each batch of counts has a delivery ID and is applied only once.
"""

from datetime import date
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from chatledger.model.messages import (
    MESSAGE_COLUMNS,
    daily_counts,
    load_messages,
    build_message_table,
)
from chatledger.model.users import (
    current_rows,
    drop_null_ids,
    load_user_versions,
    parse_user_versions,
)
from chatledger.operators.keys import null_safe_join_condition, compare_rows
from chatledger.operators.skew import HotKeys
from chatledger.runtime.parallel import run_together
from chatledger.runtime.scratch import Scratch, new_scratch_path
from chatledger.sinks.keyed_table import KeyedTable
from chatledger.sinks.outputs import Output
from chatledger.sources.responses import USERS, classify_responses, parse_records
from chatledger.sources.tables import read_table

CONTACT_COLUMNS = ["user_id", "updated_at", "last_name", "email", "city", "country"]


def merge_users(table: KeyedTable, versions: DataFrame) -> None:
    """Merge user versions, keeping each user's distinct rows with the latest ``updated_at``."""
    table.merge(drop_null_ids(versions), lambda rows: current_rows(rows).distinct())


def merge_subscriptions(table: KeyedTable, versions: DataFrame) -> None:
    """Replace each user's stored subscriptions with those of a newer version.

    A version without subscriptions is stored as a null element, which prevents a late-arriving
    older version from restoring deleted subscriptions.
    """
    exploded_df = versions.select(
        "user_id", "updated_at", F.explode_outer("subscription")
    )
    merge_users(table, exploded_df.withColumnRenamed("col", "element"))


def read_subscriptions(table: KeyedTable) -> DataFrame:
    """Read the subscriptions stored by `merge_subscriptions`, one row per distinct element."""
    return table.read().filter(F.isnotnull("element")).select("user_id", "element.*")


def merge_messages(table: KeyedTable, raw_df: DataFrame, quarantine: Output) -> None:
    """Upsert the latest delivered row per message ID and write null-ID rows to ``quarantine``."""
    updates_df = build_message_table(raw_df.filter(F.isnotnull("id"))).select(
        *MESSAGE_COLUMNS,
        F.col("pull_date").alias("first_pull_date"),
        F.col("pull_date").alias("last_pull_date"),
        F.lit(True).alias("is_new"),
    )
    run_together(
        raw_df.sparkSession,
        [
            partial(table.merge, updates_df, _select_rows_to_upsert),
            partial(quarantine.write, raw_df.filter(F.isnull("id"))),
        ],
    )


def _select_rows_to_upsert(rows: DataFrame) -> DataFrame:
    """Return the latest row per message ID, skipping IDs whose stored row is unchanged."""
    is_stored = F.isnull("is_new").alias("is_stored")
    precedence = [
        "last_pull_date",
        "created_at",
        "message",
        "sender_id",
        "receiver_id",
        is_stored,
    ]
    latest_df = rows.groupBy("msg_id").agg(
        F.max(F.struct(*precedence)).alias("winner"),
        F.min("first_pull_date").alias("first_pull_date"),
        F.min(F.when(is_stored, F.col("first_pull_date"))).alias(
            "stored_first_pull_date"
        ),
    )
    is_changed = ~F.col("winner.is_stored") | F.expr(
        "first_pull_date < stored_first_pull_date"
    )
    return (
        latest_df.filter(is_changed)
        .select("*", "winner.*")
        .select(*MESSAGE_COLUMNS, "first_pull_date", "last_pull_date")
    )


def add_counts(table: KeyedTable, counts: DataFrame, delivery: str) -> None:
    """Add a batch's counts to the stored totals, unless ``delivery`` was already applied.

    The report is tiny compared with its source data, so it is rewritten in full.
    """
    sum_exprs = [
        F.sum(name).alias(name) for name in counts.columns if name not in table.keys
    ]
    if table.exists():
        counts = counts.unionByName(table.read()).groupBy(*table.keys).agg(*sum_exprs)
    table.replace(counts, delivery)


def users_upsert(
    spark: SparkSession, data_dir: str, folder: str | None = None
) -> DataFrame:
    """Upsert the latest pulled users into the stored table and report the merge action per ID.

    The table is seeded with the accumulated versions. An ID is ``inserted`` if it is new,
    ``updated`` if the pull has a later version, and otherwise ``kept``: stale records are ignored.
    """
    table = KeyedTable(
        spark, folder or new_scratch_path(spark, "users-upsert"), ["user_id"]
    )
    records_df = parse_records(
        classify_responses(read_table(spark, data_dir, "api_responses")), USERS
    )
    with Scratch(spark) as scratch:
        _, updates_df = run_together(
            spark,
            [
                partial(
                    merge_users,
                    table,
                    load_user_versions(spark, data_dir).select(CONTACT_COLUMNS),
                ),
                partial(
                    scratch.save,
                    parse_user_versions(records_df).select(CONTACT_COLUMNS),
                ),
            ],
        )
        before_df = (
            table.read()
            .groupBy("user_id")
            .agg(F.max("updated_at"))
            .toDF("user_id", "old_at")
        )
        merge_users(table, updates_df)

    action = (
        F.when(F.isnull("old_at"), "inserted")
        .when(F.col("updated_at") > F.col("old_at"), "updated")
        .otherwise("kept")
    )
    after_df = table.read()
    joined_df = HotKeys.for_join(after_df, before_df, "user_id").join(
        after_df, before_df, "user_id", "left"
    )
    return joined_df.select(*CONTACT_COLUMNS, action.alias("merge_action"))


def subscriptions_merge(
    spark: SparkSession,
    data_dir: str,
    new_from: date = date(2024, 3, 1),
    folder: str | None = None,
) -> DataFrame:
    """Merge subscription updates and label each subscription as inserted, deleted or kept.

    The table is seeded with the pulls before ``new_from``, then the rest are merged in.
    Subscriptions have no ID of their own, so a status change appears as a delete and an insert.
    """
    table = KeyedTable(
        spark, folder or new_scratch_path(spark, "subscriptions-merge"), ["user_id"]
    )
    versions_df = load_user_versions(spark, data_dir)
    merge_subscriptions(table, versions_df.filter(F.col("pull_date") < new_from))
    before_df = read_subscriptions(table)
    merge_subscriptions(table, versions_df.filter(F.col("pull_date") >= new_from))

    action = F.when(~F.col("in_new"), "deleted").when(~F.col("in_old"), "inserted")
    diff_df = compare_rows(before_df, read_subscriptions(table))
    return diff_df.select(
        *before_df.columns, action.otherwise("kept").alias("merge_action")
    )


def messages_merge(
    spark: SparkSession,
    data_dir: str,
    second_batch_from: date = date(2024, 2, 1),
    third_batch_from: date = date(2024, 3, 1),
    folder: str | None = None,
) -> DataFrame:
    """Merge three message batches into a table deduplicated by ID, then replay the first batch.

    The latest pull takes precedence, so an edit replaces the original. Ties within a pull are
    broken by the latest timestamp, then the greatest text. The replay is a no-op, so retries are
    safe.
    """
    root = Output(folder or new_scratch_path(spark, "messages-merge"))
    table = KeyedTable(spark, root.child("msg").path, ["msg_id"])
    raw_df = read_table(spark, data_dir, "raw_messages")
    pull_date = F.col("pull_date")
    batch_filters = {
        1: pull_date < second_batch_from,
        2: (pull_date >= second_batch_from) & (pull_date < third_batch_from),
        3: pull_date >= third_batch_from,
    }
    for batch_id in (1, 2, 3, 1):
        merge_messages(
            table,
            raw_df.filter(batch_filters[batch_id]),
            root.child(f"without_id/batch={batch_id}"),
        )
    return table.read()


def daily_counts_refresh(
    spark: SparkSession,
    data_dir: str,
    new_from: date = date(2024, 3, 25),
    folder: str | None = None,
) -> DataFrame:
    """Incrementally refresh the stored daily counts from new pulls and flag restated days.

    A day is restated when late-arriving messages increase a previously reported count. The new
    batch is submitted twice to simulate a retry, and is applied only once.
    """
    report = KeyedTable(
        spark, folder or new_scratch_path(spark, "daily-counts"), ["created_at_dt"]
    )
    messages_df = load_messages(spark, data_dir)
    is_new = F.col("pull_date") >= new_from
    add_counts(report, daily_counts(messages_df.filter(~is_new)), f"before-{new_from}")
    before_df = report.read().toDF("old_day", "old_cnt")

    new_counts_df = daily_counts(messages_df.filter(is_new))
    for _attempt in range(2):
        add_counts(report, new_counts_df, f"from-{new_from}")

    old_count = F.coalesce("old_cnt", F.lit(0))
    added_count = F.col("msg_cnt") - old_count
    joined_df = report.read().join(
        before_df, null_safe_join_condition(["created_at_dt"], ["old_day"]), "left"
    )
    return joined_df.select(
        "created_at_dt",
        old_count.alias("old_cnt"),
        added_count.alias("added_cnt"),
        "msg_cnt",
        ((old_count > 0) & (added_count > 0)).alias("restated"),
    )
