"""Data quality checks on messages: key uniqueness, referential integrity and arrival lag."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from chatledger.functions.hashing import row_hash
from chatledger.functions.times import parse_instant
from chatledger.model.messages import (
    explode_participants,
    lag_days,
    load_messages,
    build_message_table,
)
from chatledger.model.users import drop_null_ids, load_user_versions
from chatledger.operators.keys import find_duplicate_keys
from chatledger.operators.lookups import Lookup
from chatledger.operators.running import cumulative_share
from chatledger.runtime.parallel import run_together
from chatledger.runtime.scratch import Scratch, new_scratch_path
from chatledger.sinks.outputs import Output
from chatledger.sources.tables import read_table

ACCEPTED = "accepted"


def duplicate_message_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the message ids, including null, that appear in more than one row.

    Ids should be unique, but this is not enforced. See `duplicate_message_causes` for the causes.
    """
    return find_duplicate_keys(load_messages(spark, data_dir), "msg_id")


def duplicate_message_causes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify each duplicate message id by cause, to show whether deduplicating by id is safe.

    The first matching cause is reported: ``collision`` (different timestamps or participants, so
    deduplication would lose a message), ``edit`` (different text), ``redelivery`` (different pull
    date), or otherwise ``copy``. Message text is compared by hash to avoid shuffling it.
    """
    comparison_columns = {
        "collision": row_hash("created_at", "sender_id", "receiver_id"),
        "edit": row_hash("message"),
        "redelivery": F.col("pull_date"),
    }
    causes = [F.when(F.min(name) != F.max(name), name) for name in comparison_columns]
    return (
        load_messages(spark, data_dir)
        .filter(F.isnotnull("msg_id"))
        .withColumns(comparison_columns)
        .groupBy("msg_id")
        .agg(
            F.count("*").alias("dup_cnt"),
            F.coalesce(*causes, F.lit("copy")).alias("cause"),
        )
        .filter("dup_cnt > 1")
    )


def message_arrival_lag(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count messages by arrival lag in days, to show how soon a daily report is complete.

    The lag is the pull date minus the message's UTC date, and can be negative due to clock skew.
    ``cumulative_share`` is the fraction of all dated messages that arrived within that many days.
    """
    by_lag = load_messages(spark, data_dir).groupBy(lag_days().alias("lag_days"))
    has_lag = F.isnotnull("lag_days")
    share = cumulative_share(F.when(has_lag, F.col("row_cnt")), "lag_days")
    return by_lag.agg(F.count("*").alias("row_cnt")).withColumn(
        "cumulative_share", share
    )


def find_unknown_parties(messages: DataFrame, versions: DataFrame) -> DataFrame:
    """Return non-null participant ids with no matching user, with a reason and message counts."""
    participants = (
        explode_participants(messages, "pull_date")
        .groupBy("user_id")
        .agg(
            F.count_if("sent").alias("sent_cnt"),
            F.count_if(~F.col("sent")).alias("received_cnt"),
            F.min("pull_date").alias("first_pull_date"),
            F.max("pull_date").alias("last_pull_date"),
        )
    )
    version_counts = (
        drop_null_ids(versions)
        .groupBy("user_id")
        .agg(F.count("updated_at").alias("valid_cnt"))
    )
    reason = F.when(F.isnull("valid_cnt"), "never_seen").otherwise("no_valid_version")
    return (
        participants.join(version_counts, "user_id", "left")
        .filter(F.coalesce("valid_cnt", F.lit(0)) == 0)
        .select("user_id", reason.alias("reason"), *participants.columns[1:])
    )


def orphan_message_parties(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the senders and receivers missing from the user table, with the reason for each.

    The reason is ``never_seen`` if the id is absent from the user feed, or ``no_valid_version`` if
    none of its versions has a parseable ``updated_at``.
    """
    return find_unknown_parties(
        load_messages(spark, data_dir), load_user_versions(spark, data_dir)
    )


def validate_messages(
    raw_messages: DataFrame, versions: DataFrame, accepted: Output, quarantine: Output
) -> None:
    """Write valid rows as a message table, and quarantine the rest unchanged with a ``verdict``.

    The lookups hold the invalid ids rather than the valid ones. As long as they are small, the
    messages are not shuffled.
    """
    spark = raw_messages.sparkSession
    duplicate_ids = find_duplicate_keys(raw_messages, "id").select("id")
    unknown_ids = find_unknown_parties(raw_messages, versions).select("user_id")
    with Scratch(spark) as scratch:
        duplicate_lookup, unknown_lookup = run_together(
            spark,
            [
                partial(Lookup.prepare, duplicate_ids, raw_messages, ["id"], scratch),
                partial(
                    Lookup.prepare,
                    unknown_ids,
                    raw_messages,
                    ["sender_id", "receiver_id"],
                    scratch,
                ),
            ],
        )
        validated = _with_validation_result(
            raw_messages, duplicate_lookup, unknown_lookup
        )
        if not (duplicate_lookup.is_small and unknown_lookup.is_small):
            validated = scratch.save(validated)

        is_valid = F.col("verdict") == ACCEPTED
        run_together(
            spark,
            [
                partial(
                    accepted.write,
                    build_message_table(validated.filter(is_valid).drop("verdict")),
                ),
                partial(quarantine.write, validated.filter(~is_valid)),
            ],
        )


def _with_validation_result(
    raw_messages: DataFrame, duplicate_lookup: Lookup, unknown_lookup: Lookup
) -> DataFrame:
    """Add a ``verdict`` column with the first rule that each row fails, or `ACCEPTED`."""
    flagged = duplicate_lookup.flag(raw_messages, "id", "is_repeated")
    flagged = unknown_lookup.flag(flagged, "sender_id", "from_unknown")
    flagged = unknown_lookup.flag(flagged, "receiver_id", "to_unknown")
    verdict = (
        F.when(F.isnull("id"), "null_id")
        .when(F.col("is_repeated"), "duplicate_id")
        .when(parse_instant(F.col("created_at")).isNull(), "bad_time")
        .when(F.isnull("sender_id") | F.col("from_unknown"), "unknown_sender")
        .when(F.isnull("receiver_id") | F.col("to_unknown"), "unknown_receiver")
        .otherwise(ACCEPTED)
    )
    return flagged.select(*raw_messages.columns, verdict.alias("verdict"))


def messages_validate_quarantine(
    spark: SparkSession, data_dir: str, folder: str | None = None
) -> DataFrame:
    """Quarantine messages that fail a key, timestamp or user check, and count rows per verdict.

    Each row gets the first matching verdict of ``null_id``, ``duplicate_id``, ``bad_time``,
    ``unknown_sender`` and ``unknown_receiver``, or otherwise ``accepted``. Every row is written to
    exactly one of the two tables, and the counts are read back from them.
    """
    root = Output(folder or new_scratch_path(spark, "message-validation"))
    accepted = root.child("msg")
    quarantine = root.child("quarantine")
    raw_messages = read_table(spark, data_dir, "raw_messages")
    validate_messages(
        raw_messages, load_user_versions(spark, data_dir), accepted, quarantine
    )

    verdicts = quarantine.read(spark, "pull_date date, verdict string").unionByName(
        accepted.read(spark, "pull_date date").withColumn("verdict", F.lit(ACCEPTED))
    )
    return verdicts.groupBy("pull_date", "verdict").agg(F.count("*").alias("row_cnt"))
