"""Privacy risk from the columns left in plaintext in the encrypted user table."""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from chatledger.functions.text import normalize_text
from chatledger.functions.times import utc_day
from chatledger.model.users import (
    aggregate_current,
    current_rows,
    drop_null_ids,
    load_user_versions,
)
from chatledger.operators.running import cumulative_share


def reidentification_risk(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the distribution of k-anonymity group sizes over country, zip code and birth year.

    A user in a group of one is uniquely identified by these three values. Returns one row per group
    size; ``cumulative_share`` is the fraction of all members in groups of at most that size.
    """
    quasi_identifiers = ["country", "zip_code", F.year(utc_day("birth_date"))]
    histogram = (
        current_rows(drop_null_ids(load_user_versions(spark, data_dir)))
        .groupBy(*quasi_identifiers)
        .agg(F.count_distinct("user_id").alias("group_size"))
        .groupBy("group_size")
        .agg(F.count("*").alias("group_cnt"), F.sum("group_size").alias("member_cnt"))
    )
    # With n members there are at most sqrt(2n) distinct group sizes, so the histogram stays small.
    return histogram.withColumn(
        "cumulative_share", cumulative_share(F.col("member_cnt"), "group_size")
    )


def email_name_exposure(
    spark: SparkSession, data_dir: str, min_length: int = 3
) -> DataFrame:
    """Count users whose plaintext email address contains a name that is stored encrypted.

    ``exposed`` is ``both_names``, ``first_name``, ``last_name`` or ``none``. Matching ignores case
    and surrounding spaces, and treats names shorter than ``min_length`` as coincidental. If the
    exposed share is large, consider adding ``email`` to the configured encrypted columns.
    """
    local_part = F.lower(F.substring_index("email", "@", 1))

    def is_exposed(column: str) -> Column:
        name = normalize_text(F.col(column))
        return (
            F.count_if((F.length(name) >= min_length) & local_part.contains(name)) > 0
        )

    versions = drop_null_ids(load_user_versions(spark, data_dir))
    users = aggregate_current(
        versions, first=is_exposed("first_name"), last=is_exposed("last_name")
    )
    exposure_type = (
        F.when(F.col("first") & F.col("last"), "both_names")
        .when(F.col("first"), "first_name")
        .when(F.col("last"), "last_name")
        .otherwise("none")
    )
    counts = users.groupBy(exposure_type.alias("exposed")).agg(
        F.count("*").alias("user_cnt")
    )
    global_window = Window.partitionBy()  # At most four rows, one per exposure type.
    return counts.withColumn(
        "share", F.col("user_cnt") / F.sum("user_cnt").over(global_window)
    )
