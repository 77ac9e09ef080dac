"""Data quality checks on the subscriptions of current users."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from chatledger.functions.text import parse_amount
from chatledger.functions.times import parse_instant
from chatledger.model.subscriptions import STATUSES
from chatledger.model.users import current_rows, drop_null_ids, load_user_versions


def subscription_defects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the subscriptions and users affected by each defect that null checks cannot detect.

    These defects silently distort reports: a status in the wrong case counts as inactive, an
    unparseable end date as open-ended, and an amount like ``24,50`` as no revenue. A subscription
    may have several defects. Defects with no occurrences are omitted.
    """
    current_users = current_rows(drop_null_ids(load_user_versions(spark, data_dir)))
    subscriptions = current_users.select(
        "user_id", F.inline("subscription")
    ).withColumns(
        {
            "start": parse_instant(F.col("start_date")),
            "end": parse_instant(F.col("end_date")),
            "price": parse_amount(F.col("amount")),
        }
    )
    defects = F.array(
        *(F.when(rule, name) for name, rule in _build_defect_rules().items())
    )
    return (
        subscriptions.select("user_id", F.explode(defects).alias("defect"))
        .filter(F.isnotnull("defect"))
        .groupBy("defect")
        .agg(
            F.count("*").alias("subscription_cnt"),
            F.count_distinct("user_id").alias("user_cnt"),
        )
    )


def _build_defect_rules() -> dict[str, Column]:
    return {
        "unreadable_start": F.isnotnull("start_date") & F.isnull("start"),
        "unreadable_end": F.isnotnull("end_date") & F.isnull("end"),
        "ends_before_start": F.col("end") < F.col("start"),
        "unknown_status": ~F.col("status").isin(STATUSES),
        "unreadable_amount": F.isnotnull("amount") & F.isnull("price"),
        "negative_amount": F.col("price") < 0,
    }
