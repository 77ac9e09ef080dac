"""Streaming ingestion jobs that keep the published tables up to date."""

from datetime import date
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from chatledger.config import Config
from chatledger.functions.fernet import FernetKey
from chatledger.keys import get_key_from_env
from chatledger.model.messages import MESSAGE_COLUMNS, build_message_table
from chatledger.model.users import TEXT_COLUMNS, current_rows, parse_user_versions
from chatledger.operators.encryption import encrypt_columns
from chatledger.operators.unions import union_by_name
from chatledger.runtime.folders import Folder
from chatledger.runtime.parallel import run_together
from chatledger.runtime.scratch import Scratch, new_scratch_path
from chatledger.sinks.archive import (
    PARTITION_COLUMNS,
    Archive,
    archive_day,
    with_run_date,
)
from chatledger.sinks.keyed_table import KeyedTable
from chatledger.sinks.outputs import Output
from chatledger.sources.responses import (
    MESSAGES,
    USABLE,
    classify_responses,
    parse_records,
)
from chatledger.streaming.history import HistoryTable
from chatledger.streaming.job import StreamJob, replay

# For a trillion messages, the probability of any fingerprint collision is about 1 in 10**15.
_FINGERPRINT_BYTES = 16


class MessageIngest(StreamJob):
    """Appends records from message responses to a plaintext archive and an encrypted copy.

    These archives are separate from those of the daily run, which overwrites whole date partitions.
    They are plain Parquet folders so that compaction and erasure can rewrite them, which a file
    sink's metadata log would prevent. To stay idempotent without that log, a retried batch skips
    the responses already present in its date partitions.
    """

    inputs = {"api_responses": ["*"]}

    def __init__(self, spark: SparkSession, config: Config, key: FernetKey):
        super().__init__(spark, f"{config.root}/message_stream")
        self.key = key
        self.feed = config.feed(MESSAGES)
        self.secret_columns = config.encrypted["msg"]
        self.readable = config.archive(spark, "msg_stream")
        self.encrypted = config.archive(spark, "msg_stream_en")
        self.rejected = Archive(spark, Output(f"{self.folder}/rejected"))

    def prepare(self, responses: DataFrame) -> DataFrame:
        return classify_responses(MESSAGES.select(responses))

    def store(self, batch: DataFrame, batch_id: int) -> None:
        is_retry = not Folder(self.spark, f"{self.folder}/offered").mark(str(batch_id))
        with Scratch(self.spark) as scratch:
            responses = scratch.save(
                with_run_date(batch, F.col("pulled_at").cast("date"))
            )
            records = build_message_table(
                parse_records(responses, self.feed, "response_id", *PARTITION_COLUMNS)
            ).select(
                "response_id",
                *MESSAGE_COLUMNS,
                *self.feed.extra_columns(),
                *PARTITION_COLUMNS,
            )
            rejected = responses.filter(F.col("outcome") != USABLE).drop("record_cnt")
            appends = [
                (self.readable, records),
                (
                    self.encrypted,
                    encrypt_columns(records, self.secret_columns, self.key),
                ),
                (self.rejected, rejected.withColumnRenamed("outcome", "reason")),
            ]
            day_rows = (
                responses.select(archive_day()).distinct().collect() if is_retry else []
            )
            retry_days = [day for (day,) in day_rows]
            run_together(
                self.spark,
                [partial(self._append, *args, retry_days) for args in appends],
            )

    def result(self) -> DataFrame:
        return self.readable.read().drop(*PARTITION_COLUMNS)

    def _append(self, archive: Archive, df: DataFrame, retry_days: list[date]) -> None:
        """Append ``df``, skipping responses already stored in the ``retry_days`` partitions.

        One task writes all of a response's rows to one file, so it is never partially stored.
        """
        existing = Archive(self.spark, archive.output, df.schema)
        if partitions := [
            existing.read_day(day) for day in retry_days if existing.has_day(day)
        ]:
            existing_ids = union_by_name(partitions).select("response_id").distinct()
            df = df.join(existing_ids, "response_id", "left_anti")
        archive.write_days(df, archive_day(), append=True)


class LatestUsers(StreamJob):
    """Maintains the latest rows for each user id, even when versions arrive out of order."""

    inputs = {"raw_users": ["id", "updated_at", *TEXT_COLUMNS]}

    def __init__(self, spark: SparkSession, folder: str):
        super().__init__(spark, folder)
        self.table = KeyedTable(spark, f"{folder}/users", ["user_id"])

    def prepare(self, raw_users: DataFrame) -> DataFrame:
        return parse_user_versions(raw_users).select(
            "user_id", "updated_at", *TEXT_COLUMNS
        )

    def store(self, batch: DataFrame, batch_id: int) -> None:
        self.table.merge(batch, current_rows, f"batch-{batch_id}")

    def result(self) -> DataFrame:
        return self.table.read()


class MessageDeduplicator(StreamJob):
    """Deduplicates messages across batches, however far apart the duplicates arrive.

    The output table doubles as the deduplication state. Duplicates share a timestamp, so a batch is
    checked only against the stored fingerprints in its own hour buckets. Unlike a streaming
    ``dropDuplicates``, this avoids an unbounded state store and collapses large numbers of
    duplicates before the shuffle.
    """

    _SCHEMA = """
        msg_id bigint, created_at timestamp, sender_id bigint, receiver_id bigint, message string,
        fingerprint binary
    """

    def __init__(self, spark: SparkSession, folder: str):
        super().__init__(spark, folder)
        self.output = HistoryTable(
            spark, f"{folder}/messages", self._SCHEMA, "created_at"
        )

    def prepare(self, raw_messages: DataFrame) -> DataFrame:
        return build_message_table(raw_messages).select(MESSAGE_COLUMNS)

    def store(self, batch: DataFrame, batch_id: int) -> None:
        existing = self.output.near(batch).filter(F.col("batch_id") < batch_id)
        content = F.struct(*MESSAGE_COLUMNS).withField(
            "created_at", F.unix_micros("created_at")
        )
        fingerprint = F.substring(
            F.unhex(F.sha2(F.to_json(content), 256)), 1, _FINGERPRINT_BYTES
        )
        # Deduplication and the anti join are both keyed on the fingerprint, so they share a shuffle.
        messages = batch.withColumn("fingerprint", fingerprint).dropDuplicates(
            ["fingerprint"]
        )
        self.output.append(
            messages.join(existing, "fingerprint", "left_anti"), batch_id
        )

    def result(self) -> DataFrame:
        return self.output.read().select(MESSAGE_COLUMNS)


def stream_messages_ingest(
    spark: SparkSession, data_dir: str, key: FernetKey | None = None
) -> DataFrame:
    """Stream the message responses into the plaintext and encrypted archives, exactly once.

    Records are partitioned by pull date and keep their source ``response_id``. Unusable responses
    are quarantined with a reason. Returns the plaintext archive.
    """
    config = Config.in_work_folder(spark, "stream-ingest")
    job = MessageIngest(spark, config, key or get_key_from_env())
    return replay(job, data_dir, arrival="pulled_at")


def stream_users_latest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Keep the current user table up to date from a stream of versions.

    A newer version replaces all rows for its id, a version with the same timestamp is kept
    alongside them, and a late-arriving older version is ignored.
    """
    return replay(LatestUsers(spark, new_scratch_path(spark, "stream-users")), data_dir)


def stream_message_dedupe(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the messages into a deduplicated table, however late the duplicates arrive.

    Duplicates match on id, timestamp, sender, receiver and text. A message with the same id but
    edited text is not a duplicate.
    """
    return replay(
        MessageDeduplicator(spark, new_scratch_path(spark, "stream-dedupe")), data_dir
    )
