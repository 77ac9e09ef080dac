"""Message model. Loading keeps every row, so duplicates are reported rather than removed."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from chatledger.functions.times import utc_day
from chatledger.operators.columns import add_pushdown_barrier, parse_timestamp_columns
from chatledger.sources.tables import read_table

MESSAGE_COLUMNS = ["msg_id", "created_at", "sender_id", "receiver_id", "message"]
PAIR_COLUMNS = ["user_a", "user_b"]


def build_message_table(raw_messages: DataFrame) -> DataFrame:
    """Rename ``id`` to ``msg_id`` and parse ``created_at`` as a timestamp."""
    return parse_timestamp_columns(
        raw_messages.withColumnRenamed("id", "msg_id"), "created_at"
    )


def load_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the raw message table and apply `build_message_table`."""
    return build_message_table(read_table(spark, data_dir, "raw_messages"))


def dated(messages: DataFrame) -> DataFrame:
    """Return the messages with a non-null ``created_at``."""
    return add_pushdown_barrier(messages, "created_at").filter(
        F.isnotnull("created_at")
    )


def daily_counts(messages: DataFrame) -> DataFrame:
    """Return ``msg_cnt`` per UTC date ``created_at_dt``; null timestamps count under null."""
    day = utc_day("created_at").alias("created_at_dt")
    return messages.groupBy(day).agg(F.count("*").alias("msg_cnt"))


def lag_days() -> Column:
    """Return the days from a message's UTC date to ``pull_date``.

    The lag can be negative if the source clock runs ahead.
    """
    return F.datediff("pull_date", utc_day("created_at"))


def filter_between_distinct_users(messages: DataFrame) -> DataFrame:
    """Return the messages whose sender and receiver ids are non-null and different."""
    return messages.filter(F.col("sender_id") != F.col("receiver_id"))


def to_user_pairs(messages: DataFrame) -> DataFrame:
    """Key the messages between distinct users by their unordered user pair.

    Returns ``user_a`` (the smaller id), ``user_b``, ``created_at`` and ``from_a``.
    """
    return filter_between_distinct_users(messages).select(
        F.least("sender_id", "receiver_id").alias("user_a"),
        F.greatest("sender_id", "receiver_id").alias("user_b"),
        "created_at",
        (F.col("sender_id") < F.col("receiver_id")).alias("from_a"),
    )


def explode_participants(
    messages: DataFrame, *extra_columns: Column | str
) -> DataFrame:
    """Explode each message into one row per non-null participant.

    Returns ``user_id``, ``other_id``, ``sent`` and any ``extra_columns``.
    """

    def build_participant(user_col: str, other_col: str, sent: bool) -> Column:
        return F.struct(
            F.col(user_col).alias("user_id"),
            F.col(other_col).alias("other_id"),
            F.lit(sent).alias("sent"),
        )

    participants = F.array(
        build_participant("sender_id", "receiver_id", True),
        build_participant("receiver_id", "sender_id", False),
    )
    return messages.select(F.inline(participants), *extra_columns).filter(
        F.isnotnull("user_id")
    )


def aggregate_user_activity(messages: DataFrame) -> DataFrame:
    """Compute activity counts and ``last_sent_at`` for each ``user_id`` with a message.

    ``receiver_cnt`` counts the distinct ids the user sent to, and ``partner_cnt`` the distinct
    other ids they sent to or received from. Pre-aggregating by pair spreads a hot user over many
    tasks and turns both distinct counts into plain counts.
    """
    sender = F.col("sender_id")
    receiver = F.col("receiver_id")
    from_a = F.coalesce(sender <= receiver, F.lit(True))
    pair_stats = messages.groupBy(
        F.when(from_a, sender).otherwise(receiver).alias("user_a"),
        F.when(from_a, receiver).otherwise(sender).alias("user_b"),
    ).agg(
        F.count_if(from_a).alias("sent_by_a"),
        F.count_if(~from_a).alias("sent_by_b"),
        F.max(F.when(from_a, F.col("created_at"))).alias("last_from_a"),
        F.max(F.when(~from_a, F.col("created_at"))).alias("last_from_b"),
    )

    def select_side(prefix: str, is_a: Column) -> Column:
        return F.when(is_a, F.col(f"{prefix}_a")).otherwise(F.col(f"{prefix}_b"))

    user_is_a = F.col("is_a")
    partner_is_a = ~F.col("is_a")
    sent_cnt = select_side("sent_by", user_is_a)
    participants = pair_stats.withColumn("is_a", F.explode(F.lit([True, False])))
    user_stats = participants.groupBy(
        select_side("user", user_is_a).alias("user_id")
    ).agg(
        F.sum(sent_cnt).alias("sent_cnt"),
        F.sum(select_side("sent_by", partner_is_a)).alias("received_cnt"),
        F.count(F.when(sent_cnt > 0, select_side("user", partner_is_a))).alias(
            "receiver_cnt"
        ),
        F.count_if(F.col("user_a") != F.col("user_b")).alias("partner_cnt"),
        F.max(select_side("last_from", user_is_a)).alias("last_sent_at"),
    )
    return user_stats.filter(F.isnotnull("user_id"))


def with_activity(users: DataFrame, messages: DataFrame) -> DataFrame:
    """Left join `aggregate_user_activity` to a per-user table, filling missing counts with 0."""
    count_columns = ["sent_cnt", "received_cnt", "receiver_cnt", "partner_cnt"]
    return users.join(aggregate_user_activity(messages), "user_id", "left").fillna(
        0, count_columns
    )
