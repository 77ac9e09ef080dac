"""Data quality checks for the raw feeds."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from chatledger.model.users import TIME_COLUMNS
from chatledger.operators.json_fields import count_json_fields
from chatledger.operators.profiling import profile_timestamps, profile_values
from chatledger.operators.unions import union_with_source_label
from chatledger.sources.responses import USABLE, classify_responses
from chatledger.sources.tables import read_table


def api_pull_health(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count responses and their records per endpoint, day and outcome.

    A response is ``unhealthy`` if its status is not 200, ``malformed`` if its body is not a valid
    JSON array of objects, and ``usable`` otherwise. Only usable responses have records.
    """
    responses = classify_responses(read_table(spark, data_dir, "api_responses"))
    pull_day = F.col("pulled_at").cast("date").alias("pull_day")
    return responses.groupBy("endpoint", pull_day, "outcome").agg(
        F.count("*").alias("response_cnt"),
        F.coalesce(F.sum("record_cnt"), F.lit(0)).alias("record_cnt"),
    )


def repeated_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """List non-empty pages that the API returned more than once with an identical body.

    The loaders don't deduplicate, so ``surplus_record_cnt`` published rows are duplicates that
    better pagination would avoid. Bodies are compared by SHA-256 hash to avoid shuffling them.
    """
    responses = classify_responses(read_table(spark, data_dir, "api_responses")).filter(
        "record_cnt > 0"
    )
    pages = responses.groupBy("endpoint", "record_cnt", F.sha2("body", 256)).agg(
        F.min("response_id").alias("first_response_id"),
        F.count("*").alias("response_cnt"),
    )
    duplicate_cnt = ((F.col("response_cnt") - 1) * F.col("record_cnt")).alias(
        "surplus_record_cnt"
    )
    duplicate_pages = pages.filter("response_cnt > 1")
    return duplicate_pages.select(
        "endpoint", "first_response_id", "response_cnt", duplicate_cnt
    )


def payload_schema_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """List every field path and JSON type in the records, with its first and last seen dates.

    The loaders ignore fields outside the schema, so this report surfaces new fields and type changes.
    """
    usable = classify_responses(read_table(spark, data_dir, "api_responses")).filter(
        F.col("outcome") == USABLE
    )
    bodies = usable.select(
        "endpoint", F.col("pulled_at").cast("date").alias("day"), "body"
    )
    fields = count_json_fields(bodies, "body").groupBy(
        "endpoint", "field_path", "json_type"
    )
    return fields.agg(
        F.sum("value_cnt").alias("value_cnt"),
        F.min("day").alias("first_day"),
        F.max("day").alias("last_day"),
    )


def time_parse_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report parse failures and the range of parsed values for each timestamp column.

    Missing and unparseable timestamps are both null in the published tables. This audit counts
    them separately across all raw rows, including historical versions.
    """
    users = read_table(spark, data_dir, "raw_users")
    subscriptions = users.select(F.inline(F.array_compact("subscription")))
    return union_with_source_label(
        "dataset",
        {
            "user": profile_timestamps(users, TIME_COLUMNS),
            "user_subscription": profile_timestamps(
                subscriptions, ["start_date", "end_date"]
            ),
            "msg": profile_timestamps(
                read_table(spark, data_dir, "raw_messages"), ["created_at"]
            ),
        },
    )


def approx_column_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile the string and bigint columns of both raw feeds.

    Reports nulls, empty values, lengths and distinct counts on the raw values. Only
    ``approx_distinct`` is an estimate, accurate to about 2%.
    """
    profiles = {}
    for name in ("raw_users", "raw_messages"):
        df = read_table(spark, data_dir, name)
        scalar_columns = [
            column for column, dtype in df.dtypes if dtype in ("string", "bigint")
        ]
        profiles[name] = profile_values(df, scalar_columns)
    return union_with_source_label("dataset", profiles)
