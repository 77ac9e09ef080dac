"""Jobs that ingest the pulled API responses."""

from contextlib import suppress
from dataclasses import replace
from datetime import date, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from chatledger.config import Config
from chatledger.functions.fernet import FernetKey
from chatledger.keys import get_key_from_env
from chatledger.operators.unions import union_by_name, union_with_source_label
from chatledger.plans.ingest.run import Run
from chatledger.runtime.journal import RunStopped
from chatledger.samples import LAST_PULL_DATE
from chatledger.sources.extra_fields import ExtraFields
from chatledger.sources.responses import MESSAGES, USERS, filter_pulled_through
from chatledger.sources.tables import read_table

# Fields added to both feeds since their schemas were defined.
EXTRA_FIELDS = {
    "appVersion": "text",
    "verified": "boolean",
    "device": {"kind": "text", "build": "integer"},
}


def users_ingest_publish(
    spark: SparkSession,
    data_dir: str,
    run_date: date = LAST_PULL_DATE,
    config: Config | None = None,
) -> DataFrame:
    """Publish the pulled users as user, attribute and subscription tables; return the user table.

    Only the latest version of each id is kept, including ties. Invalid responses are quarantined
    with a reason. A pull with no valid response fails before it can overwrite existing tables.
    """
    run = Run(spark, config or Config.in_work_folder(spark, "users-ingest"), run_date)
    run.tables_only(read_table(spark, data_dir, "api_responses"), [USERS])
    return run.tables["user"].read_recent()


def messages_ingest_publish(
    spark: SparkSession,
    data_dir: str,
    run_date: date = LAST_PULL_DATE,
    config: Config | None = None,
) -> DataFrame:
    """Publish every pulled message record, and return the recent message table.

    Duplicates, null ids and unknown senders or receivers are kept so the quality checks can report
    them. A truncated response yields no records, even if part of it is parseable.
    """
    run = Run(
        spark, config or Config.in_work_folder(spark, "messages-ingest"), run_date
    )
    run.tables_only(read_table(spark, data_dir, "api_responses"), [MESSAGES])
    return run.tables["msg"].read_recent()


def daily_run(
    spark: SparkSession,
    data_dir: str,
    run_date: date = LAST_PULL_DATE,
    key: FernetKey | None = None,
    config: Config | None = None,
) -> DataFrame:
    """Run the full daily pipeline, and return the row count of each output.

    Publishes four plaintext tables and two encrypted copies, each to a recent folder and a dated
    archive, and writes the analytics and quality reports. Rerunning a date overwrites its outputs.
    """
    key = key or get_key_from_env()
    run = Run(spark, config or Config.in_work_folder(spark, "daily-run"), run_date)
    return run.everything(
        read_table(spark, data_dir, "api_responses"), key
    ).output_counts()


def daily_run_restart(
    spark: SparkSession,
    data_dir: str,
    run_date: date = LAST_PULL_DATE,
    stop_after: str = "user_subscription_recent",
) -> DataFrame:
    """Simulate failure recovery: run the previous day, then interrupt and restart ``run_date``.

    Returns row counts per dataset, location and ``insert_date``, which must match those of two
    uninterrupted runs. The simulation always uses a new work folder.
    """
    config = Config.in_work_folder(spark, "restart-rehearsal")
    responses = read_table(spark, data_dir, "api_responses")

    def ingest_day(day: date, stop_step: str | None = None) -> Run:
        return Run(spark, config, day, stop_step).tables_only(
            filter_pulled_through(responses, day)
        )

    ingest_day(run_date - timedelta(days=1))
    with suppress(RunStopped):
        ingest_day(run_date, stop_after)
    tables = ingest_day(run_date).tables

    published = union_by_name(
        df.select(
            F.lit(name).alias("dataset"),
            F.lit(location).alias("location"),
            "insert_date",
        )
        for name, table in tables.items()
        for location, df in [
            ("recent", table.read_recent()),
            ("archive", table.archive.read()),
        ]
    )
    return published.groupBy(*published.columns).agg(F.count("*").alias("row_cnt"))


def extra_fields_publish(
    spark: SparkSession,
    data_dir: str,
    base_schema_date: date = LAST_PULL_DATE - timedelta(days=2),
    run_date: date = LAST_PULL_DATE,
) -> DataFrame:
    """Publish one day with the base schema and a later day with extra fields, then read both.

    Schema evolution needs only a config change. The first day's files are not rewritten, and its
    rows are null in the new columns. Returns those columns from the user and message archives.
    """
    config = Config.in_work_folder(spark, "extra-fields")
    responses = read_table(spark, data_dir, "api_responses")
    Run(spark, config, base_schema_date).tables_only(
        filter_pulled_through(responses, base_schema_date)
    )
    extra_fields = dict.fromkeys(config.extra_fields, ExtraFields(EXTRA_FIELDS))
    config = replace(config, extra_fields=extra_fields)
    run = Run(spark, config, run_date).tables_only(
        filter_pulled_through(responses, run_date)
    )

    extra_columns = config.feed(USERS).extra_columns()
    archives = {name: run.tables[name].archive.read() for name in ("user", "msg")}
    return union_with_source_label(
        "dataset",
        {
            name: df.select(
                "insert_date", F.col(f"{name}_id").alias("record_id"), *extra_columns
            )
            for name, df in archives.items()
        },
    )


def run_consecutive_days(
    spark: SparkSession,
    data_dir: str,
    config: Config,
    run_date: date,
    key: FernetKey | None,
) -> None:
    """Run the pipeline for the previous day and ``run_date``, using responses as of each day."""
    key = key or get_key_from_env()
    responses = read_table(spark, data_dir, "api_responses")
    for day in (run_date - timedelta(days=1), run_date):
        Run(spark, config, day).everything(filter_pulled_through(responses, day), key)
