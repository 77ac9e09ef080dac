"""Jobs that publish or export the accumulated raw tables."""

from datetime import date
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from chatledger.config import Config
from chatledger.model.messages import load_messages
from chatledger.model.subscriptions import build_subscription_table
from chatledger.model.users import (
    build_attribute_table,
    current_rows,
    load_user_versions,
)
from chatledger.operators.unions import union_with_source_label
from chatledger.runtime.parallel import ensure_min_partitions, run_together
from chatledger.runtime.scratch import new_scratch_path
from chatledger.samples import LAST_RAW_DATE
from chatledger.sinks.archive import DATE_COLUMNS, PARTITION_COLUMNS
from chatledger.sinks.outputs import Output, UnsupportedFormatError
from chatledger.sources.tables import read_table

# Parquet and CSV in both write modes, plus an unsupported format that must be rejected.
DELIVERY_OUTPUTS = {
    "parquet_default": {"path": "{root}/parquet_default", "format": "parquet"},
    "csv_default": {"path": "{root}/csv_default", "format": "csv"},
    "parquet_append": {
        "path": "{root}/parquet_append",
        "format": "parquet",
        "mode": "append",
    },
    "csv_append": {"path": "{root}/csv_append", "format": "csv", "mode": "append"},
    "unknown_format": {"path": "{root}/unknown_format", "format": "scroll"},
}


def user_attributes_publish(
    spark: SparkSession,
    data_dir: str,
    run_date: date = LAST_RAW_DATE,
    config: Config | None = None,
) -> DataFrame:
    """Publish the current users' profiles as a flat table, and return its archive copy.

    Each current user row produces one output row, with nulls if it has no profile.
    """
    table = build_attribute_table(current_rows(load_user_versions(spark, data_dir)))
    config = config or Config.in_work_folder(spark, "user-attributes")
    return config.publication("user_attributes", table, run_date).write().read_archive()


def user_subscriptions_publish(
    spark: SparkSession,
    data_dir: str,
    run_date: date = LAST_RAW_DATE,
    config: Config | None = None,
) -> DataFrame:
    """Publish the current users' full subscription histories, and return the recent copy.

    The subscription array is exploded into one row per element, keeping the raw string values.
    Users with no subscriptions get one row of nulls, so that no user is dropped.
    """
    table = build_subscription_table(current_rows(load_user_versions(spark, data_dir)))
    config = config or Config.in_work_folder(spark, "user-subscriptions")
    publication = config.publication("user_subscription", table, run_date).write()
    return publication.read_recent().drop(*PARTITION_COLUMNS)


def messages_archive_backfill(
    spark: SparkSession, data_dir: str, config: Config | None = None
) -> DataFrame:
    """Backfill the message archive in one job, republish the last day, and return daily statistics.

    Messages are partitioned by pull date, so late-arriving ones land where daily runs would put
    them. Republishing a day overwrites only that day's partition.
    """
    messages = load_messages(spark, data_dir)
    archive = (config or Config.in_work_folder(spark, "archive-backfill")).archive(
        spark, "msg"
    )
    archive.backfill(messages, F.col("pull_date"))

    last_day = messages.agg(F.max("pull_date")).first()[0]
    if last_day is not None:
        archive.write_day(messages.filter(F.col("pull_date") == last_day), last_day)

    by_day = archive.read().groupBy(*DATE_COLUMNS)
    return by_day.agg(
        F.count("*").alias("row_cnt"),
        F.count_distinct("msg_id").alias("msg_id_cnt"),
        F.min("created_at").alias("first_created_at"),
        F.max("created_at").alias("last_created_at"),
    )


def messages_csv_export(
    spark: SparkSession, data_dir: str, folder: str | None = None
) -> DataFrame:
    """Export the messages to CSV and read them back losslessly.

    The round trip preserves quotes, line breaks, leading and trailing spaces, and microseconds.
    Null, the empty string and the literal string "null" remain distinct.
    """
    messages = ensure_min_partitions(load_messages(spark, data_dir))
    output = Output(folder or new_scratch_path(spark, "messages-csv"), "csv")
    output.write(messages)
    return output.read(spark, messages.schema)


def configured_writes(
    spark: SparkSession, data_dir: str, second_batch_start: date = date(2024, 3, 1)
) -> DataFrame:
    """Write two batches in each format and write mode, and return the row counts per output.

    Outputs overwrite by default unless configured to append. An unsupported format is reported as
    ``refused`` before anything is written, rather than silently skipped.
    """
    config = Config.in_work_folder(
        spark, "configured-writes", {"outputs": DELIVERY_OUTPUTS}
    )
    raw = read_table(spark, data_dir, "raw_messages")
    is_first_batch = F.col("pull_date") < second_batch_start

    def write_batches(output: Output) -> DataFrame:
        try:
            output.write(raw.filter(is_first_batch))
            output.write(raw.filter(~is_first_batch))
            outcome, output_df = "written", output.read(spark, raw.schema)
        except UnsupportedFormatError:
            outcome, output_df = "refused", raw.limit(0)
        return output_df.agg(
            F.lit(outcome).alias("outcome"),
            F.count("*").alias("row_cnt"),
            F.count_distinct("id").alias("msg_id_cnt"),
        )

    writes = [partial(write_batches, config.outputs[name]) for name in DELIVERY_OUTPUTS]
    counts = dict(zip(DELIVERY_OUTPUTS, run_together(spark, writes), strict=True))
    return union_with_source_label("output_name", counts)
