"""Data quality checks on current users."""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from chatledger.model.subscriptions import count_elements
from chatledger.model.users import (
    TEXT_COLUMNS,
    aggregate_current,
    drop_null_ids,
    load_user_versions,
)
from chatledger.operators.keys import semi_join
from chatledger.operators.profiling import aggregate_per_column
from chatledger.runtime.scratch import materialize

# Location columns that should not be null, mapped to their null count column names.
LOCATION_CHECKS = {
    "zip_code": "null_zip_cnt",
    "city": "null_city_cnt",
    "address": "null_addr_cnt",
    "country": "null_cntry_cnt",
}
PROFILE_CHECKS = ["gender", "income"]
SUBSCRIPTION_CHECKS = ["amount", "status"]


def null_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the nulls in the eight checked columns of the three user tables, in one scan.

    Empty strings do not count as null. A user without subscriptions has one row of nulls in the
    subscription table, and that row is counted here too.
    """
    subscription_row_count = F.greatest(F.array_size("subscription"), F.lit(1))
    counts_per_user = aggregate_current(
        load_user_versions(spark, data_dir).select("*", "profile.*"),
        element_cnt=F.sum(subscription_row_count),
        **{
            name: F.count_if(F.isnull(name))
            for name in [*LOCATION_CHECKS, *PROFILE_CHECKS]
        },
        **{
            c: F.sum(subscription_row_count - count_elements(c, F.isnotnull))
            for c in SUBSCRIPTION_CHECKS
        },
    )
    dataset_by_column = {
        **dict.fromkeys(LOCATION_CHECKS, "user"),
        **dict.fromkeys(PROFILE_CHECKS, "user_attributes"),
        **dict.fromkeys(SUBSCRIPTION_CHECKS, "user_subscription"),
    }

    def build_agg_exprs(name: str) -> dict[str, Column]:
        row_count_column = "element_cnt" if name in SUBSCRIPTION_CHECKS else "tie_cnt"
        return {
            "dataset": F.lit(dataset_by_column[name]),
            "row_cnt": F.zeroifnull(F.sum(row_count_column)),
            "null_cnt": F.zeroifnull(F.sum(name)),
        }

    counts = aggregate_per_column(
        counts_per_user, list(dataset_by_column), build_agg_exprs
    )
    return counts.select("dataset", "column_name", "row_cnt", "null_cnt")


def duplicate_user_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the ids with more than one current row, which are duplicated in the user table.

    Duplicate ids cause fan-out in joins. Null counts as an id.
    """
    ties = _find_tied_versions(load_user_versions(spark, data_dir))
    return ties.select("user_id", F.col("tie_cnt").alias("dup_cnt"))


def dropped_user_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the ingested ids that are silently dropped from the user table.

    None of their versions has a parseable ``updated_at``, so none is selected as the latest, and
    checks on the published tables cannot detect them.
    """
    by_user = drop_null_ids(load_user_versions(spark, data_dir)).groupBy("user_id")
    return (
        by_user.agg(
            F.count("*").alias("version_cnt"),
            F.min("pull_date").alias("first_pull_date"),
            F.max("pull_date").alias("last_pull_date"),
            F.count("updated_at").alias("readable_cnt"),
        )
        .filter("readable_cnt = 0")
        .drop("readable_cnt")
    )


def user_tie_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the columns with conflicting values across a user's current rows.

    This separates harmless duplicates, which produce no output, from ties that need resolving.
    Strings are compared exactly, and null is treated as a distinct value.
    """
    versions = drop_null_ids(load_user_versions(spark, data_dir))
    # Materialize the small set of ties so its size is known, which avoids shuffling the versions.
    ties = materialize(_find_tied_versions(versions).select("user_id", "updated_at"))
    tied_rows = semi_join(versions, ties, costly="updated_at")
    distinct_values = (
        tied_rows.select("*", "profile.*")
        .unpivot("user_id", [*TEXT_COLUMNS, *PROFILE_CHECKS], "column_name", "value")
        .distinct()
    )
    column_stats = distinct_values.groupBy("user_id", "column_name").agg(
        F.count("*").alias("value_cnt"),
        F.max(F.isnull("value")).alias("has_null"),
        F.min("value").alias("min_value"),
        F.max("value").alias("max_value"),
    )
    return column_stats.filter("value_cnt > 1")


def quality_trend_by_run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Recompute the user quality metrics as of each past pull date.

    Instead of building snapshots, this computes each pull's deltas for the ids it contains. The
    running sum of those deltas gives the trend.
    """
    metrics = ["row_cnt", "dup_id_cnt", *LOCATION_CHECKS.values()]
    user_window = Window.partitionBy("user_id").orderBy("pull_date")
    deltas = _compute_counts_per_pull(load_user_versions(spark, data_dir)).withColumns(
        {
            name: F.col(name) - F.lag(name, default=0).over(user_window)
            for name in metrics
        }
    )
    cumulative_window = Window.orderBy("pull_date")
    return (
        deltas.groupBy("pull_date")
        .agg(
            *(
                F.sum(F.sum(name)).over(cumulative_window).alias(name)
                for name in metrics
            )
        )
        .withColumnRenamed("pull_date", "run_date")
    )


def _compute_counts_per_pull(versions: DataFrame) -> DataFrame:
    """Compute the counts over each id's current rows as of every pull that contains the id.

    Rows are pre-aggregated, so the window functions process only one row per id and pull date.
    """
    count_exprs = {"row_cnt": F.count("*")} | {
        name: F.count_if(F.isnull(column)) for column, name in LOCATION_CHECKS.items()
    }
    latest_per_pull = (
        versions.groupBy("user_id", "pull_date", "updated_at")
        .agg(*(expr.alias(name) for name, expr in count_exprs.items()))
        .groupBy("user_id", "pull_date")
        .agg(
            *(
                F.max_by(name, "updated_at").alias(name)
                for name in ["updated_at", *count_exprs]
            )
        )
    )
    user_window = Window.partitionBy("user_id").orderBy("pull_date")
    version_window = Window.partitionBy("user_id", "current_version").orderBy(
        "pull_date"
    )
    is_current = F.col("updated_at") == F.col("current_version")
    return (
        latest_per_pull.withColumn(
            "current_version", F.max("updated_at").over(user_window)
        )
        .withColumns(
            {
                name: F.sum(F.when(is_current, F.col(name)).otherwise(0)).over(
                    version_window
                )
                for name in count_exprs
            }
        )
        .withColumn("dup_id_cnt", (F.col("row_cnt") > 1).cast("bigint"))
    )


def _find_tied_versions(versions: DataFrame) -> DataFrame:
    return aggregate_current(versions).filter("tie_cnt > 1")
