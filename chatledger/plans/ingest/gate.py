"""Data quality gate: a failing pull is not published, so readers keep the last valid data."""

from collections.abc import Mapping
from dataclasses import dataclass
from datetime import date
from functools import partial

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from chatledger.config import Config
from chatledger.model.messages import build_message_table
from chatledger.model.users import current_rows, parse_user_versions
from chatledger.operators.profiling import profile_nulls
from chatledger.operators.unions import union_with_source_label
from chatledger.plans.reports.configured import split_users
from chatledger.runtime.journal import Journal
from chatledger.runtime.parallel import run_together
from chatledger.runtime.scratch import Scratch
from chatledger.sources.responses import (
    MESSAGES,
    USERS,
    classify_responses,
    parse_records,
)
from chatledger.sources.tables import read_table

# Check names from the data quality report, keyed by table and column.
NULL_CHECKS = {
    "user": {
        "zip_code": "null_zip_cnt",
        "city": "null_city_cnt",
        "address": "null_addr_cnt",
        "country": "null_cntry_cnt",
    },
    "user_attributes": {"gender": "null_gendr_cnt", "income": "null_income_cnt"},
    "user_subscription": {
        "amount": "null_subs_amt_cnt",
        "status": "null_subs_status_cnt",
    },
}
DUPLICATE_CHECKS = {
    "user": ("user_id", "dup_usr_id_cnt"),
    "msg": ("msg_id", "dup_msg_id_cnt"),
}

_REPORT_SCHEMA = pa.schema(
    {
        "run_date": pa.date32(),
        "user_cnt": pa.int64(),
        "msg_cnt": pa.int64(),
        "failed_checks": pa.list_(pa.string()),
        "published": pa.bool_(),
        "recent_insert_date": pa.string(),
        "archived_msg_cnt": pa.int64(),
    }
)


@dataclass(frozen=True)
class QualityThresholds:
    """Maximum allowed percentages of rows with a null in a checked column or a duplicate id."""

    max_null_percent: float = 30
    max_duplicate_percent: float = 12

    def check(
        self, tables: Mapping[str, DataFrame]
    ) -> tuple[list[str], dict[str, int]]:
        """Return the sorted names of the failed checks and the row count of each table.

        An empty table fails all its checks.
        """
        nulls = {
            name: profile_nulls(tables[name], list(cols))
            for name, cols in NULL_CHECKS.items()
        }
        duplicates = {
            name: _count_duplicates(tables[name], key)
            for name, (key, _) in DUPLICATE_CHECKS.items()
        }
        counts = union_with_source_label("dataset", nulls).union(
            union_with_source_label("dataset", duplicates)
        )
        failed_checks, row_counts = [], {}
        for dataset, column, row_cnt, invalid_cnt in counts.collect():
            null_check = NULL_CHECKS.get(dataset, {}).get(column)
            threshold = (
                self.max_null_percent if null_check else self.max_duplicate_percent
            )
            if not row_cnt or 100 * invalid_cnt > threshold * row_cnt:
                failed_checks.append(null_check or DUPLICATE_CHECKS[dataset][1])
            row_counts[dataset] = row_cnt
        return sorted(failed_checks), row_counts


def quality_gated_publish(
    spark: SparkSession,
    data_dir: str,
    max_null_percent: float = QualityThresholds.max_null_percent,
    max_duplicate_percent: float = QualityThresholds.max_duplicate_percent,
    config: Config | None = None,
) -> DataFrame:
    """Build the tables for each pull date, and publish them only if all ten quality checks pass.

    Each run includes all responses up to and including its date. Tables are validated in staging,
    so a failed run leaves published data unchanged. Returns one row per run with its failed checks
    and the resulting published state.
    """
    config = config or Config.in_work_folder(spark, "gated-publish")
    thresholds = QualityThresholds(max_null_percent, max_duplicate_percent)
    responses = read_table(spark, data_dir, "api_responses")
    responses = responses.withColumn("_pull_day", F.col("pulled_at").cast("date"))
    users, messages = (
        parse_records(classify_responses(responses), config.feed(feed), "_pull_day")
        for feed in (USERS, MESSAGES)
    )
    with Scratch(spark) as scratch:
        versions, messages, days = run_together(
            spark,
            [
                partial(scratch.save, parse_user_versions(users)),
                partial(scratch.save, build_message_table(messages)),
                responses.select("_pull_day").distinct().orderBy("_pull_day").collect,
            ],
        )

        def stage_and_validate(
            day: date,
        ) -> tuple[date, dict[str, DataFrame], list[str], dict[str, int]]:
            is_pulled = F.col("_pull_day") <= day
            tables = split_users(
                config, scratch.save(current_rows(versions.filter(is_pulled)))
            )
            tables["msg"] = messages.filter(is_pulled).drop("_pull_day")
            return day, tables, *thresholds.check(tables)

        report = []
        for day, tables, failures, row_counts in run_together(
            spark, [partial(stage_and_validate, *d) for d in days]
        ):
            if not failures:
                _publish(spark, config, day, tables)
            published_state = _get_published_state(spark, config, day)
            row = (
                day,
                row_counts["user"],
                row_counts["msg"],
                failures,
                not failures,
                *published_state,
            )
            report.append(dict(zip(_REPORT_SCHEMA.names, row, strict=True)))
    return spark.createDataFrame(pa.Table.from_pylist(report, _REPORT_SCHEMA))


def _count_duplicates(df: DataFrame, key: str) -> DataFrame:
    """Return the key column name, the total row count and the count of rows with duplicate keys."""
    duplicate_cnt = F.when(F.col("count") > 1, F.col("count"))
    totals = (F.zeroifnull(F.sum(count)) for count in (F.col("count"), duplicate_cnt))
    return (
        df.groupBy(key)
        .count()
        .agg(F.lit(key), *totals)
        .toDF("key", "row_cnt", "bad_cnt")
    )


def _publish(
    spark: SparkSession, config: Config, day: date, tables: Mapping[str, DataFrame]
) -> None:
    journal = Journal(spark, config.folders["runs"], f"{day}_gated", resume=False)
    writes = [config.publication(name, df, day).write for name, df in tables.items()]
    journal.note("checks")
    journal.step("tables", partial(run_together, spark, writes))
    journal.finish()


def _get_published_state(
    spark: SparkSession, config: Config, day: date
) -> tuple[str | None, int]:
    """Return the recent message table's run date and the archived message count for ``day``."""
    recent = config.outputs["msg_recent"]
    archive = config.archive(spark, "msg")
    latest = (
        recent.read(spark).select("insert_date").first()
        if recent.exists(spark)
        else None
    )
    return latest and latest[0], (
        archive.read_day(day).count() if archive.has_day(day) else 0
    )
