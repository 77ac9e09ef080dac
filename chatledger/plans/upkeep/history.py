"""User history derived from past versions: validity periods, as-of joins and snapshot diffs."""

from datetime import date
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from chatledger.config import Config
from chatledger.functions.hashing import row_hash
from chatledger.functions.times import utc_month
from chatledger.model.messages import load_messages
from chatledger.model.users import (
    TEXT_COLUMNS,
    current_rows,
    find_hot_users,
    drop_null_ids,
    load_user_versions,
    build_user_table,
)
from chatledger.operators.as_of import max_as_of
from chatledger.operators.columns import add_pushdown_barrier
from chatledger.operators.keys import semi_join
from chatledger.operators.running import RunningAggregator, apply_with_skew_split
from chatledger.operators.versions import min_struct
from chatledger.runtime.parallel import run_together
from chatledger.runtime.scratch import materialize

LOCATION_COLUMNS = ["address", "city", "country", "zip_code"]


def users_address_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build each user's address history with validity periods (SCD Type 2).

    The user table overwrites earlier addresses, so they are recovered from the ingested versions.
    A user's periods are contiguous, the last has a null ``valid_to``, and returning to an earlier
    address starts a new period. For addresses with the same timestamp, the minimum is used.
    """
    versions = drop_null_ids(load_user_versions(spark, data_dir))
    valid_versions = add_pushdown_barrier(versions, "updated_at").filter(
        F.isnotnull("updated_at")
    )
    return apply_with_skew_split(
        ["user_id"], find_hot_users(versions), _build_location_periods, valid_versions
    )


def _build_location_periods(
    running: RunningAggregator, versions: DataFrame
) -> DataFrame:
    locations = running.group_by(versions, F.col("updated_at").alias("valid_from")).agg(
        min_struct(LOCATION_COLUMNS).alias("place")
    )
    location_changes = (
        running.max_before(
            locations, ["valid_from"], previous=F.struct("valid_from", "place")
        )
        .filter(~F.col("place").eqNullSafe(F.col("previous.place")))
        .drop("previous")
    )
    periods = running.min_after(
        location_changes, ["valid_from"], valid_to=F.col("valid_from")
    )
    location_fields = [f"place.{name}" for name in LOCATION_COLUMNS]
    return periods.select("user_id", "valid_from", "valid_to", *location_fields)


def messages_by_country_as_of(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count messages per month by the sender's country as of the time each message was sent.

    Joining to the current user table would attribute all past messages to a user's latest country.
    ``matched`` is false if the sender had no version yet, or the sender or timestamp is missing.
    """
    versions = drop_null_ids(load_user_versions(spark, data_dir))
    messages = load_messages(spark, data_dir)
    country_versions = versions.groupBy("user_id", "updated_at").agg(
        F.struct("updated_at", F.min("country").alias("country"))
    )
    messages_with_country = max_as_of(
        messages.select("sender_id", "created_at"),
        country_versions.toDF("user_id", "at", "version"),
        find_hot_users(versions, messages),
    )
    grouped = messages_with_country.groupBy(
        utc_month("at").alias("month_start"),
        F.isnotnull("version").alias("matched"),
        F.col("version.country").alias("country"),
    )
    return grouped.agg(
        F.sum("event_cnt").alias("msg_cnt"),
        F.count_distinct("user_id").alias("sender_cnt"),
    )


def diff_snapshots(old_df: DataFrame, new_df: DataFrame) -> DataFrame:
    """Return the users added in ``new_df``, and those whose set of values changed in a column.

    Most users don't change from one day to the next. A first pass over row hashes filters them out,
    and only the remaining candidates are compared value by value.
    """
    time_columns = ["old_updated_at", "new_updated_at"]
    combined = old_df.withColumnRenamed("updated_at", time_columns[0]).unionByName(
        new_df.withColumnRenamed("updated_at", time_columns[1]),
        allowMissingColumns=True,
    )
    is_added = F.isnull("old_updated_at")
    candidates = materialize(
        combined.withColumn("hash", row_hash(*TEXT_COLUMNS))
        .groupBy("user_id")
        .agg(
            *(F.max(c).alias(c) for c in time_columns),
            (F.min("hash") != F.max("hash")).alias("varies"),
        )
        .filter(F.isnotnull("new_updated_at") & (is_added | F.col("varies")))
    )
    changes = _find_changed_columns(
        semi_join(combined, candidates.filter(~is_added).select("user_id"))
    )
    change_type = F.when(is_added, "added").otherwise("changed").alias("change_type")
    return (
        candidates.join(changes, "user_id", "left")
        .filter(is_added | F.isnotnull("changed_columns"))
        .select("user_id", change_type, "changed_columns", *time_columns)
    )


def _find_changed_columns(df: DataFrame) -> DataFrame:
    """For each changed user, list the columns with a value that appears in only one snapshot."""
    is_new = F.isnotnull("new_updated_at")
    changed_names = (
        F.when(F.max(F.col("name") == name), name) for name in sorted(TEXT_COLUMNS)
    )
    return (
        df.unpivot(["user_id", "new_updated_at"], TEXT_COLUMNS, "name", "value")
        .groupBy("user_id", "name", "value")
        .agg((F.min(is_new) == F.max(is_new)).alias("in_one_only"))
        .filter("in_one_only")
        .groupBy("user_id")
        .agg(F.concat_ws(",", *changed_names).alias("changed_columns"))
    )


def users_snapshot_diff(
    spark: SparkSession,
    data_dir: str,
    old_date: date = date(2024, 2, 29),
    new_date: date = date(2024, 3, 31),
    config: Config | None = None,
) -> DataFrame:
    """Archive the user table as of two run dates, and list the users added or changed in between.

    Each snapshot holds the current rows among the versions pulled on or before its date. A newer
    version with identical names and addresses does not count as a change.
    """
    if old_date >= new_date:
        raise ValueError("old_date must lie before new_date")
    archive = (config or Config.in_work_folder(spark, "snapshot-diff")).archive(
        spark, "user"
    )
    versions = drop_null_ids(load_user_versions(spark, data_dir))

    def write_snapshot(day: date) -> None:
        archive.write_day(
            build_user_table(current_rows(versions.filter(F.col("pull_date") <= day))),
            day,
        )

    archive.finish_rewrites()
    run_together(
        spark, [partial(write_snapshot, old_date), partial(write_snapshot, new_date)]
    )
    return diff_snapshots(archive.read_day(old_date), archive.read_day(new_date))
