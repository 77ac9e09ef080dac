"""Reports on the current state of users, derived from all ingested versions."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from chatledger.model.users import (
    TEXT_COLUMNS,
    TIME_COLUMNS,
    aggregate_current,
    current_rows,
    drop_null_ids,
    load_user_versions,
    build_user_table,
)
from chatledger.operators.columns import parse_timestamp_columns
from chatledger.operators.keys import semi_join
from chatledger.operators.versions import deduplicate_by_key


def users_latest_version(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest version of each user id, regardless of arrival order.

    Ties and duplicates are kept so that the quality checks can detect them; `users_one_per_id`
    deduplicates them. Versions without a parseable ``updated_at`` are ignored.
    """
    current_users = current_rows(load_user_versions(spark, data_dir))
    return current_users.select("user_id", *TIME_COLUMNS, *TEXT_COLUMNS, "pull_date")


def users_one_per_id(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate to exactly one row per user, for consumers that need a unique key.

    Ties are broken by latest pull date, then by the text columns in ascending order, so the result
    is deterministic and never mixes values from different rows. ``version_cnt`` counts all rows for
    the id, and ``tie_cnt`` counts the rows tied for latest.
    """
    versions = drop_null_ids(load_user_versions(spark, data_dir))
    deduplicated = deduplicate_by_key(
        versions.select("user_id", "updated_at", "pull_date", *TEXT_COLUMNS),
        ["user_id"],
        "updated_at",
        tie_break=[F.desc("pull_date"), *map(F.asc_nulls_last, TEXT_COLUMNS)],
    )
    return deduplicated.join(aggregate_current(versions).drop("updated_at"), "user_id")


def subscriptions_latest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the most recently started subscriptions for each user id, including ties.

    Start dates are compared as timestamps because the raw strings vary in time zone and format.
    Ids without a dated subscription are omitted.
    """
    versions = load_user_versions(spark, data_dir)
    subscriptions = versions.select(
        "user_id", "updated_at", F.inline_outer("subscription")
    )
    subscriptions = parse_timestamp_columns(subscriptions, "start_date", "end_date")
    # A single join selects both the latest version and the latest start date within it.
    latest = aggregate_current(subscriptions, start_date=F.max("start_date"))
    latest_keys = latest.select("user_id", "updated_at", "start_date").filter(
        F.isnotnull("start_date")
    )
    return semi_join(subscriptions, latest_keys, costly="start_date").drop("updated_at")


def email_domain_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count current rows and distinct users per email domain label.

    The label is the email host up to any ``.com``, not normalized, or null if there is no ``@``.
    """
    users = build_user_table(current_rows(load_user_versions(spark, data_dir)))
    return users.groupBy("email_domain").agg(
        F.count("*").alias("row_cnt"), F.count_distinct("user_id").alias("user_cnt")
    )
