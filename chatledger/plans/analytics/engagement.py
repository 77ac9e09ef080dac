"""User engagement metrics. Messages are aggregated per user before being joined to users."""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from chatledger.functions.times import parse_instant, utc_day, utc_month, utc_week
from chatledger.model.messages import dated, load_messages, with_activity
from chatledger.model.subscriptions import ACTIVE, is_paying
from chatledger.model.users import (
    max_current,
    min_current,
    load_user_versions,
    aggregate_per_user,
)
from chatledger.operators.lookups import Lookup

WINDOW_DAYS = (1, 7, 28)


def user_activity_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one row per user with their country, subscription tier and message activity.

    The tier is ``active`` if any latest subscription is active, ``lapsed`` if none is, and ``none``
    if the user has no dated subscription. If tied rows differ in country, the minimum is used.
    """
    users = aggregate_per_user(
        load_user_versions(spark, data_dir),
        country=min_current("country"),
        pays=is_paying(),
    )
    tier = (
        F.when(F.col("pays"), "active").when(~F.col("pays"), "lapsed").otherwise("none")
    )
    return with_activity(users, load_messages(spark, data_dir)).select(
        "user_id",
        "country",
        tier.alias("tier"),
        "sent_cnt",
        "received_cnt",
        "partner_cnt",
        "last_sent_at",
    )


def top_senders_by_country(
    spark: SparkSession, data_dir: str, top_n: int = 10
) -> DataFrame:
    """Return the top N senders per country by message count, breaking ties by ascending user id.

    Spark applies the rank limit within each task before the window shuffle, so large countries
    do not cause skew.
    """
    senders = (
        load_messages(spark, data_dir)
        .groupBy(F.col("sender_id").alias("user_id"))
        .agg(
            F.count("*").alias("sent_cnt"),
            F.count_distinct("receiver_id").alias("receiver_cnt"),
        )
    )
    users = aggregate_per_user(
        load_user_versions(spark, data_dir), country=min_current("country")
    )
    rank_window = Window.partitionBy("country").orderBy(F.desc("sent_cnt"), "user_id")
    return (
        senders.join(users, "user_id")
        .select(
            "country",
            F.row_number().over(rank_window).alias("rank_no"),
            *senders.columns,
        )
        .filter(F.col("rank_no") <= top_n)
    )


def signup_funnel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the funnel from sign-up to first message to paid subscription, by sign-up month.

    Stages must occur in order: a message counts only if sent at or after sign-up, and an active
    subscription counts only if it starts at or after the first such message.
    """
    paid_starts = F.transform(
        "subscription",
        lambda element: F.when(
            element["status"] == ACTIVE, parse_instant(element["start_date"])
        ),
    )
    users = aggregate_per_user(
        load_user_versions(spark, data_dir),
        signed_up_at=min_current("created_at"),
        last_paid_start=max_current(F.array_max(paid_starts)),
    )
    sent = load_messages(spark, data_dir).select(
        F.col("sender_id").alias("user_id"), "created_at"
    )
    signups = Lookup.prepare(
        users.filter(F.isnotnull("signed_up_at")), sent, ["user_id"]
    )
    first_messages = (
        signups.join(dated(sent), "user_id", "inner")
        .filter(F.col("created_at") >= F.col("signed_up_at"))
        .groupBy("user_id")
        .agg(F.min("created_at").alias("first_message_at"))
    )
    user_funnel = signups.table.join(first_messages, "user_id", "left")
    return user_funnel.groupBy(utc_month("signed_up_at").alias("signup_month")).agg(
        F.count("*").alias("signup_cnt"),
        F.count("first_message_at").alias("messaged_cnt"),
        F.count_if(F.col("last_paid_start") >= F.col("first_message_at")).alias(
            "converted_cnt"
        ),
    )


def signup_cohort_retention(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute retention as the share of each weekly sign-up cohort that sends messages each week.

    Weeks start on Monday (UTC), and ``week_no`` 0 is the sign-up week. The cohort size includes
    users who never send a message. Weeks in which a cohort has no active users are omitted.
    """
    user_cohorts = aggregate_per_user(
        load_user_versions(spark, data_dir),
        cohort_week=utc_week(min_current("created_at")),
    ).filter(F.isnotnull("cohort_week"))
    active_weeks = (
        dated(load_messages(spark, data_dir))
        .select(
            F.col("sender_id").alias("user_id"), utc_week("created_at").alias("week")
        )
        .distinct()
    )
    week_no = (F.datediff("week", "cohort_week") / 7).cast("int")
    active_counts = (
        active_weeks.join(user_cohorts, "user_id")
        .filter(F.col("week") >= F.col("cohort_week"))
        .groupBy("cohort_week", week_no.alias("week_no"))
        .agg(F.count("*").alias("active_cnt"))
    )
    cohort_sizes = user_cohorts.groupBy("cohort_week").agg(
        F.count("*").alias("cohort_size")
    )
    retention = F.col("active_cnt") / F.col("cohort_size")
    return active_counts.join(cohort_sizes, "cohort_week").select(
        "cohort_week",
        "week_no",
        "cohort_size",
        "active_cnt",
        retention.alias("retention"),
    )


def rolling_active_senders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count daily new senders and exact distinct senders over rolling 1, 7 and 28-day windows.

    Each active day is forward-filled until the sender's next one. A sender then appears at most
    once per report day, so sums can replace distinct counts over sliding windows.
    """
    max_days = max(WINDOW_DAYS)
    window = Window.partitionBy("sender_id").orderBy("day")
    filled_activity = (
        dated(load_messages(spark, data_dir))
        .filter(F.isnotnull("sender_id"))
        .select("sender_id", utc_day("created_at").alias("day"))
        .distinct()
        .select(
            "day",
            F.least(
                F.datediff(F.lead("day").over(window), "day"), F.lit(max_days)
            ).alias("lasts"),
            F.lag("day").over(window).isNull().alias("is_first"),
        )
        .groupBy("day", "lasts", "is_first")
        .count()
        .withColumn("age", F.explode(F.sequence(F.lit(0), F.col("lasts") - 1)))
    )

    def count_senders(condition: Column) -> Column:
        return F.sum(F.when(condition, F.col("count")).otherwise(0))

    age = F.col("age")
    daily_counts = filled_activity.groupBy(
        F.date_add("day", age).alias("report_day")
    ).agg(
        count_senders(F.col("is_first") & (age == 0)).alias("new_senders"),
        *(count_senders(age < days).alias(f"senders_{days}d") for days in WINDOW_DAYS),
    )
    return daily_counts.filter("senders_1d > 0")
