"""Reports defined as SQL in the configuration, written as CSV sheets or a long-format table."""

from collections.abc import Iterable, Iterator, Mapping
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from chatledger.config import Config, Report
from chatledger.functions.times import utc_day
from chatledger.model.messages import load_messages
from chatledger.model.subscriptions import (
    latest_subscriptions,
    build_subscription_table,
)
from chatledger.model.users import (
    build_attribute_table,
    current_rows,
    load_user_versions,
    build_user_table,
)
from chatledger.operators.columns import camel_case, quote_identifier, rename_fields
from chatledger.operators.sheets import (
    ROW_NUMBER_COLUMN,
    to_single_sorted_partition,
    concat_reports_horizontally,
)
from chatledger.operators.unions import union_with_source_label
from chatledger.runtime.scratch import Scratch
from chatledger.sources.responses import USERS

LONG_FORMAT_COLUMNS = {"report_day": "date", "user_id": "bigint", "n": "bigint"}


def split_users(config: Config, current_users: DataFrame) -> dict[str, DataFrame]:
    """Split the current user rows into the three published tables, keyed by dataset name."""
    extra_columns = [
        name
        for name in config.feed(USERS).extra_columns()
        if name in current_users.columns
    ]
    return {
        "user": build_user_table(current_users, *extra_columns),
        "user_attributes": build_attribute_table(current_users),
        "user_subscription": build_subscription_table(current_users),
    }


def register_user_views(
    config: Config,
    tables: Mapping[str, DataFrame],
    reports: Iterable[Report] | None = None,
) -> None:
    """Register the tables from `split_users` as temporary views.

    Planning the latest subscriptions view requires a scan of the data, so it is registered only if
    one of ``reports`` (by default, all configured reports) references it.
    """
    _register_view(config, "users", tables["user"])
    _register_view(config, "user_attributes", tables["user_attributes"])
    _register_view(config, "subscriptions", tables["user_subscription"])
    reports = reports or [*config.analytics.values(), *config.quality.values()]
    if any(
        config.views["latest_subscriptions"].lower() in report.sql.lower()
        for report in reports
    ):
        _register_view(
            config,
            "latest_subscriptions",
            latest_subscriptions(tables["user_subscription"]),
        )


def register_message_view(config: Config, messages: DataFrame) -> None:
    """Register the message table as a temporary view, adding the UTC date as ``created_day``."""
    _register_view(
        config, "messages", messages.withColumn("created_day", utc_day("created_at"))
    )


def write_sheet(spark: SparkSession, config: Config, dataset: str) -> DataFrame:
    """Write a sheet's reports side by side to a single sorted file, and read it back."""
    output = config.outputs[f"{dataset}_recent"]
    reports = config.sheets[dataset].values()
    with Scratch(spark) as scratch:
        sheet = to_single_sorted_partition(
            concat_reports_horizontally(
                [spark.sql(report.sql) for report in reports], scratch
            )
        )
        sheet = sheet if config.row_numbers else sheet.drop(ROW_NUMBER_COLUMN)
        output.write(sheet, options={"maxRecordsPerFile": "0"})
    return output.read(spark, sheet.schema)


def build_long_table(spark: SparkSession, reports: Mapping[str, Report]) -> DataFrame:
    """Union all reports as ``report`` plus `LONG_FORMAT_COLUMNS`; unused columns are null."""

    def to_long_format(name: str, report: Report) -> DataFrame:
        df = spark.sql(report.sql)
        source_columns = {
            column: report.long.get(column, column) for column in LONG_FORMAT_COLUMNS
        }
        if unmapped_columns := [
            column for column in df.columns if column not in source_columns.values()
        ]:
            raise ValueError(
                f"report {name!r} has no place in the long table for {unmapped_columns}"
            )
        exprs = {
            column: (
                F.col(quote_identifier(source)) if source in df.columns else F.lit(None)
            )
            for column, source in source_columns.items()
        }
        return df.select(
            *(exprs[c].cast(dtype).alias(c) for c, dtype in LONG_FORMAT_COLUMNS.items())
        )

    return union_with_source_label(
        "report", {name: to_long_format(name, r) for name, r in reports.items()}
    )


def analytics_sheet_csv(
    spark: SparkSession, data_dir: str, config: Config | None = None
) -> DataFrame:
    """Write the business reports side by side as one human-readable CSV sheet.

    The reports and their order come from the configuration's ``analytics`` section. Row n holds the
    n-th row of each report, so values from different reports in the same row are unrelated.
    """
    config = config or Config.in_work_folder(spark, "analytics-sheet")
    with _temporary_raw_views(spark, data_dir, config, config.analytics):
        return write_sheet(spark, config, "analytics_op")


def quality_sheet_csv(
    spark: SparkSession, data_dir: str, config: Config | None = None
) -> DataFrame:
    """Write the data quality checks side by side as one human-readable CSV sheet.

    The checks come from the configuration's ``quality`` section: by default eight null counts and
    the full lists of duplicate message ids and user ids.
    """
    config = config or Config.in_work_folder(spark, "quality-sheet")
    with _temporary_raw_views(spark, data_dir, config, config.quality):
        return write_sheet(spark, config, "dq_op")


def configured_sql_reports(
    spark: SparkSession, data_dir: str, config: Config | None = None
) -> DataFrame:
    """Write the business reports to one typed, long-format table for downstream jobs.

    Unlike a sheet, the table preserves column types and is written in parallel. Adding a report
    requires only a name and its SQL in the configuration.
    """
    config = config or Config.in_work_folder(spark, "long-reports")
    output = config.outputs["reports"]
    with _temporary_raw_views(spark, data_dir, config, config.analytics):
        table = build_long_table(spark, config.analytics)
        output.write(table)
    return output.read(spark, table.schema)


def _register_view(config: Config, view_key: str, df: DataFrame) -> None:
    view_df = rename_fields(df, camel_case) if config.camel_case_columns else df
    view_df.createOrReplaceTempView(config.views[view_key])


@contextmanager
def _temporary_raw_views(
    spark: SparkSession, data_dir: str, config: Config, reports: Mapping[str, Report]
) -> Iterator[None]:
    """Register views for one block. Current users are materialized once and cleaned up on exit."""
    with Scratch(spark) as scratch:
        current_users = scratch.save(current_rows(load_user_versions(spark, data_dir)))
        register_user_views(
            config, split_users(config, current_users), reports.values()
        )
        register_message_view(config, load_messages(spark, data_dir))
        yield
