"""Streaming detection of temporal patterns: bursts, chat sessions and quick replies.

Each batch recomputes and upserts only the windows, user pairs or hours that it affects.
"""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from chatledger.functions.times import (
    MICROS_PER_SECOND,
    MINUTE,
    micros_between,
    time_bucket,
)
from chatledger.model.messages import (
    PAIR_COLUMNS,
    to_user_pairs,
    dated,
    build_message_table,
)
from chatledger.model.replies import find_first_replies
from chatledger.operators.keys import semi_join
from chatledger.operators.skew import HotKeys
from chatledger.runtime.scratch import Scratch, new_scratch_path
from chatledger.sinks.keyed_table import TOMBSTONE_COLUMN, KeyedTable
from chatledger.streaming.history import HistoryTable
from chatledger.streaming.job import StreamJob, replay

_TRAFFIC_COLUMNS = ["sender_id", "receiver_id", "created_at"]


class SenderBursts(StreamJob):
    """Maintains an alert for each sender and sliding window with at least ``threshold`` messages.

    Distinct receivers are counted from the stored traffic, and only for the few windows that reach
    the threshold. Using streaming state would require a set per window and grow without bound.
    """

    inputs = {"raw_messages": _TRAFFIC_COLUMNS}
    _SCHEMA = "sender_id bigint, receiver_id bigint, created_at timestamp"

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        threshold: int = 20,
        window_seconds: int = 10 * MINUTE,
        slide_seconds: int = 5 * MINUTE,
    ):
        super().__init__(spark, folder)
        self.threshold = threshold
        self.window_seconds = window_seconds
        self.durations = f"{window_seconds} seconds", f"{slide_seconds} seconds"
        self.traffic = HistoryTable(
            spark, f"{folder}/traffic", self._SCHEMA, "created_at"
        )
        self.alerts = KeyedTable(
            spark, f"{folder}/alerts", ["sender_id", "window_start"]
        )

    def prepare(self, raw_messages: DataFrame) -> DataFrame:
        messages = build_message_table(raw_messages).filter(F.isnotnull("sender_id"))
        return dated(messages.select(_TRAFFIC_COLUMNS))

    def store(self, batch: DataFrame, batch_id: int) -> None:
        self.traffic.append(batch, batch_id)
        new_messages = self.traffic.batch(batch_id)
        traffic = (
            self.traffic.near(new_messages, self.window_seconds)
            .withColumn("window", F.window("created_at", *self.durations))
            .withColumns(
                {
                    "window_start": F.col("window.start"),
                    "window_end": F.col("window.end"),
                }
            )
        )
        # For a small batch, Spark pushes the join below the aggregation and broadcasts the senders.
        senders = new_messages.select("sender_id").distinct()
        changed_bursts = (
            traffic.groupBy(*self.alerts.keys)
            .agg(F.count("*").alias("msg_cnt"), F.max("batch_id").alias("last_batch"))
            .filter(
                (F.col("msg_cnt") >= self.threshold) & (F.col("last_batch") == batch_id)
            )
            .join(senders, "sender_id", "left_semi")
            .select(*self.alerts.keys)
        )
        with Scratch(self.spark) as scratch:
            burst_messages = semi_join(traffic, scratch.save(changed_bursts))
            alerts = burst_messages.groupBy(*self.alerts.keys, "window_end").agg(
                F.count("*").alias("msg_cnt"),
                F.count_distinct("receiver_id").alias("receiver_cnt"),
            )
            self.alerts.upsert(alerts)

    def result(self) -> DataFrame:
        return self.alerts.read()


class ConversationSessions(StreamJob):
    """Maintains chat sessions per user pair, split on inactivity longer than ``gap_seconds``.

    Messages in the same ``gap_seconds`` time bucket always share a session, so each batch is
    pre-aggregated to one partial session per pair and bucket. Even the most active pair then has
    only a few dozen rows per day to merge.
    """

    inputs = {"raw_messages": _TRAFFIC_COLUMNS}

    def __init__(
        self, spark: SparkSession, folder: str, gap_seconds: int = 30 * MINUTE
    ):
        super().__init__(spark, folder)
        self.gap_seconds = gap_seconds
        self.sessions = KeyedTable(
            spark, f"{folder}/sessions", [*PAIR_COLUMNS, "first_at"]
        )

    def prepare(self, raw_messages: DataFrame) -> DataFrame:
        return to_user_pairs(dated(build_message_table(raw_messages)))

    def store(self, batch: DataFrame, batch_id: int) -> None:
        partial_sessions = batch.groupBy(
            *PAIR_COLUMNS, time_bucket("created_at", self.gap_seconds).alias("slot")
        ).agg(
            F.min("created_at").alias("first_at"),
            F.max("created_at").alias("last_at"),
            F.count("*").alias("msg_cnt"),
            F.count_if("from_a").alias("from_a_cnt"),
        )
        gap = F.make_dt_interval(secs=F.lit(self.gap_seconds))
        affected_ranges = batch.groupBy(*PAIR_COLUMNS).agg(
            (F.min("created_at") - gap).alias("reach_from"),
            (F.max("created_at") + gap).alias("reach_to"),
        )
        overlaps_range = F.expr("last_at >= reach_from AND first_at <= reach_to")
        self.sessions.merge(
            partial_sessions,
            self._fuse,
            f"batch-{batch_id}",
            affected_ranges,
            overlaps_range,
        )

    def result(self) -> DataFrame:
        is_mutual = F.col("from_a_cnt").between(1, F.col("msg_cnt") - 1)
        return self.sessions.read().withColumn("mutual", is_mutual).drop("from_a_cnt")

    def _fuse(self, sessions: DataFrame) -> DataFrame:
        """Merge new partial sessions with stored sessions.

        Returns the new or changed sessions, plus a tombstone for each superseded session key.
        """
        # Only new partial sessions have a non-null slot.
        sessions = sessions.withColumn(
            "stored_at", F.when(F.isnull("slot"), F.col("first_at"))
        )
        pair_window = Window.partitionBy(*PAIR_COLUMNS).orderBy("first_at", "stored_at")
        previous_end = F.max("last_at").over(
            pair_window.rowsBetween(Window.unboundedPreceding, -1)
        )
        exceeds_gap = (
            micros_between(previous_end, "first_at")
            > self.gap_seconds * MICROS_PER_SECOND
        )
        merged = (
            sessions.withColumn("after_gap", exceeds_gap)
            .withColumn("session_no", F.count_if("after_gap").over(pair_window))
            .groupBy(*PAIR_COLUMNS, "session_no")
            .agg(
                F.min("first_at").alias("start"),
                F.max("last_at").alias("last_at"),
                F.sum("msg_cnt").alias("msg_cnt"),
                F.sum("from_a_cnt").alias("from_a_cnt"),
                F.collect_list("stored_at").alias("absorbed"),
                F.max(F.isnull("stored_at")).alias("changed"),
            )
        )
        start_times = F.explode(F.array_union(F.array("start"), "absorbed"))
        is_superseded = (F.col("first_at") != F.col("start")).alias(TOMBSTONE_COLUMN)
        return (
            merged.filter("changed")
            .withColumn("first_at", start_times)
            .select(
                *PAIR_COLUMNS,
                "first_at",
                "last_at",
                "msg_cnt",
                "from_a_cnt",
                is_superseded,
            )
        )


class QuickReplies(StreamJob):
    """Tracks each message's first reply, if it was sent within ``limit_seconds``.

    A stream-stream self-join would match every message with every reply in range and keep both
    sides in state indefinitely. Instead, a single lookahead pass over the user pairs in each batch
    finds the replies, and only the rows that the batch may have changed are upserted.
    """

    inputs = {"raw_messages": _TRAFFIC_COLUMNS}
    _SCHEMA = "user_a bigint, user_b bigint, created_at timestamp, from_a boolean"

    def __init__(
        self, spark: SparkSession, folder: str, limit_seconds: int = 60 * MINUTE
    ):
        super().__init__(spark, folder)
        self.limit_seconds = limit_seconds
        self.traffic = HistoryTable(
            spark, f"{folder}/traffic", self._SCHEMA, "created_at"
        )
        self.replies = KeyedTable(spark, f"{folder}/replies", _TRAFFIC_COLUMNS)

    def prepare(self, raw_messages: DataFrame) -> DataFrame:
        return to_user_pairs(dated(build_message_table(raw_messages)))

    def store(self, batch: DataFrame, batch_id: int) -> None:
        self.traffic.append(batch, batch_id)
        new_messages = self.traffic.batch(batch_id)
        history = self.traffic.near(new_messages, self.limit_seconds)
        affected_pairs = new_messages.select(PAIR_COLUMNS).distinct()
        hot_pairs = HotKeys.measure(history, PAIR_COLUMNS)
        pair_history = hot_pairs.join(
            history, affected_pairs, PAIR_COLUMNS, "left_semi"
        )
        replies = find_first_replies(
            pair_history, hot_pairs, is_new=F.col("batch_id") == batch_id
        )
        latency = micros_between("created_at", "replied_at")
        quick_replies = replies.filter(
            F.col("affected") & (latency <= self.limit_seconds * MICROS_PER_SECOND)
        )
        self.replies.upsert(quick_replies.drop("affected"))

    def result(self) -> DataFrame:
        return self.replies.read()


def stream_sender_bursts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Raise an alert whenever an account sends 20 messages or more within ten minutes.

    Windows slide every five minutes. Late rows update an existing alert or raise one retroactively.
    ``receiver_cnt`` distinguishes bulk messaging from an active conversation.
    """
    return replay(
        SenderBursts(spark, new_scratch_path(spark, "stream-bursts")), data_dir
    )


def stream_conversation_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sessionize the message stream per user pair, using a 30-minute inactivity gap.

    A gap of exactly 30 minutes doesn't end a session, and a late message can merge two stored
    sessions. A session is ``mutual`` if both users sent a message in it.
    """
    return replay(
        ConversationSessions(spark, new_scratch_path(spark, "stream-sessions")),
        data_dir,
    )


def stream_quick_replies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Match each message in the stream with its first reply, if sent within an hour.

    The reply may arrive in any batch, even before the original message.
    """
    return replay(
        QuickReplies(spark, new_scratch_path(spark, "stream-replies")), data_dir
    )
