"""Streaming versions of the daily business reports."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from chatledger.functions.times import utc_day
from chatledger.model.messages import lag_days, build_message_table
from chatledger.model.subscriptions import get_freemium_ids
from chatledger.model.users import (
    drop_null_ids,
    load_user_versions,
    parse_user_versions,
)
from chatledger.plans.upkeep.merges import add_counts
from chatledger.runtime.parallel import run_together
from chatledger.runtime.scratch import Scratch, materialize, new_scratch_path
from chatledger.sinks.keyed_table import TOMBSTONE_COLUMN, KeyedTable
from chatledger.sinks.outputs import Output
from chatledger.streaming.job import StreamJob, replay


class MessagesPerDay(StreamJob):
    """Counts messages per day, routing those pulled over ``open_days`` days late to a side output.

    Lateness is based on each row's own pull date. With a watermark, a single clock running weeks
    ahead would cause everyone else's rows to be treated as late.
    """

    def __init__(self, spark: SparkSession, folder: str, open_days: int = 3):
        super().__init__(spark, folder)
        self.open_days = open_days
        self.report = KeyedTable(spark, f"{folder}/report", ["created_at_dt"])
        self.late_rows = Output(f"{folder}/late")

    def prepare(self, raw_messages: DataFrame) -> DataFrame:
        is_late = F.coalesce(lag_days() > self.open_days, F.lit(False))
        return build_message_table(raw_messages).withColumn("is_late", is_late)

    def store(self, batch: DataFrame, batch_id: int) -> None:
        counts = batch.groupBy(utc_day("created_at").alias("created_at_dt")).agg(
            F.count_if(~F.col("is_late")).alias("msg_cnt"),
            F.count_if("is_late").alias("late_cnt"),
        )
        late_messages = batch.filter("is_late").drop("is_late")
        run_together(
            self.spark,
            [
                partial(add_counts, self.report, counts, f"batch-{batch_id}"),
                partial(
                    self.late_rows.partition("batch_id", batch_id).write, late_messages
                ),
            ],
        )

    def result(self) -> DataFrame:
        return self.report.read()


class FreemiumMessages(StreamJob):
    """Aggregates messages per sender for the freemium users in a static ``versions`` table.

    The streaming state holds one small aggregate per sender. Only updated aggregates are joined
    with the user list, so a high-volume sender contributes a single row to the join.
    """

    inputs = {"raw_messages": ["sender_id", "created_at"]}

    def __init__(self, spark: SparkSession, folder: str, versions: DataFrame):
        super().__init__(spark, folder)
        self.freemium = materialize(get_freemium_ids(drop_null_ids(versions)))
        self.tallies = KeyedTable(spark, f"{folder}/tallies", ["user_id"])

    def prepare(self, raw_messages: DataFrame) -> DataFrame:
        by_sender = build_message_table(raw_messages).groupBy(
            F.col("sender_id").alias("user_id")
        )
        return by_sender.agg(
            F.count("*").alias("msg_cnt"),
            F.min("created_at").alias("first_sent_at"),
            F.max("created_at").alias("last_sent_at"),
        )

    def store(self, batch: DataFrame, batch_id: int) -> None:
        # Materialize the batch first: it must be fully evaluated for its state to be committed, and
        # a join with an empty user list would skip that evaluation.
        with Scratch(self.spark) as scratch:
            self.tallies.upsert(
                scratch.save(batch).join(self.freemium, "user_id", "left_semi")
            )

    def result(self) -> DataFrame:
        return self.tallies.read()


class UsersWithoutReceivedMessages(StreamJob):
    """Lists the users who never received a message, from a user stream and a message stream.

    Both streams update one small state row per user id, so their arrival order doesn't matter.
    """

    inputs = {
        "raw_users": ["id", "updated_at", "pull_date"],
        "raw_messages": ["receiver_id"],
    }

    def __init__(self, spark: SparkSession, folder: str):
        super().__init__(spark, folder)
        self.listed = KeyedTable(spark, f"{folder}/lonely", ["user_id"])

    def prepare(self, raw_users: DataFrame, raw_messages: DataFrame) -> DataFrame:
        valid_versions = parse_user_versions(raw_users).filter(
            F.isnotnull("updated_at")
        )
        receivers = raw_messages.select(F.col("receiver_id").alias("user_id"))
        return (
            valid_versions.select(
                "user_id", "pull_date", F.lit(False).alias("received")
            )
            .unionByName(
                receivers.withColumn("received", F.lit(True)), allowMissingColumns=True
            )
            .filter(F.isnotnull("user_id"))
            .groupBy("user_id")
            .agg(
                F.min("pull_date").alias("known_since"),
                F.max("received").alias(TOMBSTONE_COLUMN),
            )
        )

    def store(self, batch: DataFrame, batch_id: int) -> None:
        self.listed.upsert(batch.filter(F.isnotnull("known_since")))

    def result(self) -> DataFrame:
        return self.listed.read()


def stream_messages_per_day(spark: SparkSession, data_dir: str) -> DataFrame:
    """Maintain daily message counts, with an allowed lateness of three days.

    After that, a day's ``msg_cnt`` is final. Later rows are written to a side output and counted in
    ``late_cnt``, so no row is lost.
    """
    return replay(
        MessagesPerDay(spark, new_scratch_path(spark, "stream-daily-counts")), data_dir
    )


def stream_freemium_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Maintain running message counts for users whose latest subscription is not active.

    The user table is static; only the messages are streamed.
    """
    versions = load_user_versions(spark, data_dir)
    job = FreemiumMessages(spark, new_scratch_path(spark, "stream-freemium"), versions)
    return replay(job, data_dir)


def stream_lonely_users(spark: SparkSession, data_dir: str) -> DataFrame:
    """Maintain the list of users with no received messages, from the user and message streams.

    A user is removed on receiving their first message, and is never added if that message arrives
    before the user record. ``known_since`` is the earliest pull date of a valid version.
    """
    return replay(
        UsersWithoutReceivedMessages(spark, new_scratch_path(spark, "stream-lonely")),
        data_dir,
    )
