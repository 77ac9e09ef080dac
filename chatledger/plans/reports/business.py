"""The four daily business reports, each as a standalone job."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from chatledger.model.messages import daily_counts, load_messages
from chatledger.model.subscriptions import ACTIVE, count_elements, get_freemium_ids
from chatledger.model.users import (
    aggregate_current,
    load_user_versions,
    aggregate_per_id,
)
from chatledger.operators.keys import intersect_keys, except_keys


def messages_per_day(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count messages per UTC day, sorted by count in descending order.

    All ingested rows are counted, including duplicates, and rows without a parseable timestamp are
    grouped under a null date, so the counts sum to the table's row count.
    """
    counts = daily_counts(load_messages(spark, data_dir))
    return counts.orderBy(F.desc("msg_cnt"), F.asc_nulls_last("created_at_dt"))


def lonely_users(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the users who have never received a message.

    Messages sent to oneself count as received. As in SQL's ``EXCEPT``, a null id matches a null
    receiver.
    """
    receivers = load_messages(spark, data_dir).select("receiver_id")
    return except_keys(aggregate_per_id(load_user_versions(spark, data_dir)), receivers)


def active_subscription_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the number of active subscriptions in the current user rows, as a string.

    This counts array elements, not users, so past periods and duplicates in tied rows are included.
    For the number of paying users, see `active_subscribers_per_day`.
    """
    active_count = count_elements("status", lambda status: status == ACTIVE)
    counts_per_user = aggregate_current(
        load_user_versions(spark, data_dir), active_cnt=F.sum(active_count)
    )
    return counts_per_user.agg(
        F.zeroifnull(F.sum("active_cnt")).cast("string").alias("actv_sub_cnt")
    )


def freemium_users(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the users who have sent messages and whose latest subscription is not active.

    If several subscriptions tie for latest, one that is not active is enough. Users who never had
    a dated subscription are excluded; `unpaid_messages` covers those too.
    """
    senders = load_messages(spark, data_dir).select("sender_id")
    return intersect_keys(
        get_freemium_ids(load_user_versions(spark, data_dir)), senders
    )
