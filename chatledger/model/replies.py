"""Reply matching. A reply is the earliest strictly later message in the opposite direction."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from chatledger.model.messages import PAIR_COLUMNS
from chatledger.operators.running import RunningAggregator, apply_with_skew_split
from chatledger.operators.skew import HotKeys


def find_first_replies(
    pairs: DataFrame, hot_pairs: HotKeys, is_new: Column | bool = True
) -> DataFrame:
    """Find ``replied_at`` for each distinct ``sender_id``, ``receiver_id`` and ``created_at``.

    ``pairs`` is the output of `to_user_pairs` with non-null timestamps. One forward-looking pass
    over each pair's timestamps finds all replies without a self-join. ``affected`` indicates that
    the pair has a row matching ``is_new`` between the message and its reply, inclusive; otherwise
    the result is unchanged by the new rows.
    """
    created_at = F.col("created_at")

    def add_next_timestamps(
        aggregator: RunningAggregator, messages: DataFrame
    ) -> DataFrame:
        timeline = aggregator.group_by(messages, "created_at").agg(
            F.max("from_a").alias("a_wrote"),
            F.max(~F.col("from_a")).alias("b_wrote"),
            F.max(F.lit(is_new)).alias("is_new"),
        )
        return aggregator.min_after(
            timeline,
            ["created_at"],
            next_from_a=F.when(F.col("a_wrote"), created_at),
            next_from_b=F.when(F.col("b_wrote"), created_at),
            next_new=F.when(F.col("is_new"), created_at),
        )

    def build_direction(sender: str, receiver: str) -> Column:
        return F.struct(
            F.col(f"user_{sender}").alias("sender_id"),
            F.col(f"user_{receiver}").alias("receiver_id"),
            F.col(f"next_from_{receiver}").alias("replied_at"),
            F.col(f"{sender}_wrote").alias("happened"),
        )

    is_affected = F.col("is_new") | (F.col("next_new") <= F.col("replied_at"))
    return (
        apply_with_skew_split(PAIR_COLUMNS, hot_pairs, add_next_timestamps, pairs)
        .select(
            "*", F.inline(F.array(build_direction("a", "b"), build_direction("b", "a")))
        )
        .filter("happened")
        .select(
            "sender_id",
            "receiver_id",
            "created_at",
            "replied_at",
            is_affected.alias("affected"),
        )
    )
