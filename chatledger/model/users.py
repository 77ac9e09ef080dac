"""User model, derived from the versioned records in the source feed.

The feed emits a new version whenever an account changes. Its *current rows* are all versions at its
latest ``updated_at``, including ties and duplicates. A *user* is a non-null id with current rows.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from chatledger.functions.text import email_domain
from chatledger.operators.columns import flatten_struct, parse_timestamp_columns
from chatledger.operators.skew import HotKeys
from chatledger.operators.versions import (
    aggregate_latest,
    max_at_latest,
    get_latest_per_key,
    min_at_latest,
)
from chatledger.sources.tables import read_table

TIME_COLUMNS = ["created_at", "updated_at", "birth_date"]
TEXT_COLUMNS = [
    "first_name",
    "last_name",
    "address",
    "city",
    "country",
    "zip_code",
    "email",
]


def parse_user_versions(raw_users: DataFrame) -> DataFrame:
    """Rename ``id`` to ``user_id`` and parse the timestamp columns."""
    return parse_timestamp_columns(
        raw_users.withColumnRenamed("id", "user_id"), *TIME_COLUMNS
    )


def load_user_versions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the raw user table and apply `parse_user_versions`."""
    return parse_user_versions(read_table(spark, data_dir, "raw_users"))


def drop_null_ids(versions: DataFrame) -> DataFrame:
    """Drop versions with a null ``user_id``."""
    return versions.filter(F.isnotnull("user_id"))


def current_rows(versions: DataFrame) -> DataFrame:
    """Return the current rows for each id, treating null ids as one group."""
    return get_latest_per_key(versions, ["user_id"], "updated_at")


def aggregate_current(versions: DataFrame, **aggregates: Column) -> DataFrame:
    """Compute ``aggregates`` over the current rows of each id, including the null id."""
    return aggregate_latest(versions, ["user_id"], "updated_at", **aggregates)


def find_hot_users(versions: DataFrame, messages: DataFrame | None = None) -> HotKeys:
    """Find ids with a disproportionate share of the versions and, if given, the sent messages."""
    ids = versions.select("user_id")
    if messages is not None:
        ids = ids.union(messages.select("sender_id"))
    return HotKeys.measure(ids, "user_id")


def build_user_table(current_users: DataFrame, *extra_columns: str) -> DataFrame:
    """Build the published user table from the non-nested columns and the email domain label."""
    domain = email_domain(F.col("email")).alias("email_domain")
    return current_users.select(
        "user_id", *TIME_COLUMNS, *TEXT_COLUMNS, domain, *extra_columns
    )


def build_attribute_table(current_users: DataFrame) -> DataFrame:
    """Build the published attribute table by flattening each current row's ``profile``."""
    return flatten_struct(current_users, "user_id", "profile")


def aggregate_per_id(versions: DataFrame, **aggregates: Column) -> DataFrame:
    """Compute ``aggregates`` for each id that has current rows, including the null id.

    Use `min_current` and `max_current` to aggregate the current rows in one scan and one
    pre-aggregated shuffle, without filtering to them first.
    """
    agg_exprs = (expr.alias(name) for name, expr in aggregates.items())
    return (
        versions.groupBy("user_id")
        .agg(F.max("updated_at").alias("_latest"), *agg_exprs)
        .filter(F.isnotnull("_latest"))
        .drop("_latest")
    )


def aggregate_per_user(versions: DataFrame, **aggregates: Column) -> DataFrame:
    """Apply `aggregate_per_id` to non-null ids, returning one row per user."""
    return aggregate_per_id(drop_null_ids(versions), **aggregates)


def min_current(value: Column | str) -> Column:
    """Aggregate: return the minimum non-null value among an id's current rows."""
    return min_at_latest(
        F.col(value) if isinstance(value, str) else value, F.col("updated_at")
    )


def max_current(value: Column) -> Column:
    """Aggregate: return the maximum non-null value among an id's current rows."""
    return max_at_latest(value, F.col("updated_at"))
