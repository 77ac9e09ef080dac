"""Conversation analytics: message flows between users and reply times."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from chatledger.functions.times import MICROS_PER_SECOND, micros_between, utc_day
from chatledger.model.messages import PAIR_COLUMNS, to_user_pairs, dated, load_messages
from chatledger.model.replies import find_first_replies
from chatledger.model.users import min_current, load_user_versions, aggregate_per_user
from chatledger.operators.lookups import Lookup
from chatledger.operators.margins import group_by_grains
from chatledger.operators.quantiles import exact_quantiles
from chatledger.operators.skew import HotKeys


def conversation_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize each user pair's messages: counts per direction, time range and first sender.

    Returns one row per pair of distinct IDs, with the smaller as ``user_a``. If both sent a message
    at the earliest timestamp, ``user_a`` is the opener. Pairs with no valid timestamp have no opener.
    """
    from_a = F.col("from_a")
    created_at = F.col("created_at")
    a_opened = F.min(F.when(from_a, created_at)) == F.min(created_at)
    opener = F.when(a_opened, F.col("user_a")).when(
        F.min(created_at).isNotNull(), F.col("user_b")
    )
    pairs = to_user_pairs(load_messages(spark, data_dir)).groupBy(*PAIR_COLUMNS)
    return pairs.agg(
        F.count_if(from_a).alias("a_to_b_cnt"),
        F.count_if(~from_a).alias("b_to_a_cnt"),
        (F.min(from_a) != F.max(from_a)).alias("mutual"),
        F.min(created_at).alias("first_at"),
        F.max(created_at).alias("last_at"),
        opener.alias("opener_id"),
    )


def reply_times(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the daily count of answered messages and the exact median and p90 reply time.

    Rows with the same sender, receiver and timestamp count as one message. Its reply is the next
    message in the opposite direction, with no time limit, and one reply may answer several messages.
    """
    messages = load_messages(spark, data_dir)
    hot_pairs = HotKeys.measure(to_user_pairs(messages), PAIR_COLUMNS)
    wait_times = find_first_replies(to_user_pairs(dated(messages)), hot_pairs).select(
        utc_day("created_at").alias("created_at_dt"),
        micros_between("created_at", "replied_at").alias("wait"),
    )
    percentiles = {"median_wait_s": 50, "p90_wait_s": 90}
    return exact_quantiles(wait_times, "created_at_dt", "wait", percentiles).select(
        "created_at_dt",
        F.col("row_cnt").alias("msg_cnt"),
        F.col("value_cnt").alias("answered_cnt"),
        *((F.col(name) / MICROS_PER_SECOND).alias(name) for name in percentiles),
    )


def message_flows_by_gender(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cross-tabulate messages by sender and receiver gender, with subtotals and a grand total.

    ``grain`` identifies which gender columns a row is grouped by. Unknown users and users with no
    stated gender get a null gender, so each grain accounts for every message.
    """
    users = aggregate_per_user(
        load_user_versions(spark, data_dir), gender=min_current("profile.gender")
    )
    messages = load_messages(spark, data_dir).select("sender_id", "receiver_id")
    gender_lookup = Lookup.prepare(users, messages, ["receiver_id"])
    # Pre-aggregate by receiver gender so even a hot sender has only a few rows in the next join.
    sender_counts = (
        gender_lookup.join(messages, "receiver_id", "left", prefix="receiver_")
        .groupBy("sender_id", "receiver_gender")
        .count()
    )
    flows = gender_lookup.join(sender_counts, "sender_id", "left", prefix="sender_")
    grains = {
        "both": ["sender_gender", "receiver_gender"],
        "sender": ["sender_gender"],
        "receiver": ["receiver_gender"],
        "total": [],
    }
    return group_by_grains(flows, grains).agg(
        F.coalesce(F.sum("count"), F.lit(0)).alias("msg_cnt"),
        F.count_distinct("sender_id").alias("sender_cnt"),
    )
