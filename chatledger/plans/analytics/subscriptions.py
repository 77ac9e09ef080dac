"""Subscription analytics: paid coverage, subscriber counts, revenue and status transitions."""

from datetime import date, timedelta

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from chatledger.functions.text import parse_amount
from chatledger.functions.times import utc_midnight, parse_instant, utc_day, utc_month
from chatledger.model.messages import dated, load_messages
from chatledger.model.subscriptions import (
    ACTIVE,
    far_future_timestamp,
    get_paid_periods,
    build_subscription_table,
)
from chatledger.model.users import (
    current_rows,
    find_hot_users,
    drop_null_ids,
    min_current,
    load_user_versions,
    aggregate_per_user,
)
from chatledger.operators.as_of import max_as_of
from chatledger.operators.columns import add_pushdown_barrier, parse_timestamp_columns
from chatledger.operators.lookups import Lookup
from chatledger.operators.margins import group_by_grains
from chatledger.operators.running import RunningAggregator, apply_with_skew_split


def unpaid_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find users who sent messages outside their paid periods.

    A paid period is the interval [start, end) of an active subscription. A message is paid if the
    maximum end of the periods started as of its timestamp is after it. This as-of lookup avoids
    a range join between messages and periods, and double counting when periods overlap.
    """
    versions = load_user_versions(spark, data_dir)
    messages = load_messages(spark, data_dir)
    sent = (
        dated(messages)
        .filter(F.isnotnull("sender_id"))
        .select("sender_id", "created_at")
    )
    periods = get_paid_periods(versions).toDF("user_id", "at", "paid_until")
    is_unpaid = F.isnull("paid_until") | (F.col("paid_until") <= F.col("at"))
    senders = (
        max_as_of(sent, periods, find_hot_users(versions, messages))
        .groupBy("user_id")
        .agg(
            F.sum("event_cnt").alias("sent_cnt"),
            F.sum(F.when(is_unpaid, F.col("event_cnt"))).alias("unpaid_cnt"),
            F.min(F.when(is_unpaid, F.col("at"))).alias("first_unpaid_at"),
            F.max(F.when(is_unpaid, F.col("at"))).alias("last_unpaid_at"),
        )
    )
    return senders.filter("unpaid_cnt > 0").join(
        aggregate_per_user(versions), "user_id"
    )


def paid_coverage_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge each user's overlapping and adjacent paid periods into contiguous spans.

    Any gap, however short, starts a new span. ``span_end`` is null if a period is open-ended, and
    ``period_cnt`` is the number of distinct periods in the span.
    """
    versions = load_user_versions(spark, data_dir)
    return apply_with_skew_split(
        ["user_id"],
        find_hot_users(versions),
        _merge_periods,
        get_paid_periods(versions),
    )


def _merge_periods(running: RunningAggregator, periods: DataFrame) -> DataFrame:
    periods_by_start = running.group_by(periods, "start").agg(
        F.max("end").alias("end"), F.count_distinct("end").alias("period_cnt")
    )
    with_paid_until = running.max_before(
        periods_by_start, ["start"], paid_until=F.col("end")
    )
    is_new_span = F.isnull("paid_until") | (F.col("paid_until") < F.col("start"))
    span_start = F.when(is_new_span, F.col("start"))
    filled = running.max_before(with_paid_until, ["start"], last_opened_at=span_start)
    spans = filled.groupBy(
        "user_id", F.coalesce(span_start, "last_opened_at").alias("span_start")
    )
    return spans.agg(
        F.nullif(F.max("end"), far_future_timestamp()).alias("span_end"),
        F.sum("period_cnt").alias("period_cnt"),
    )


def active_subscribers_per_day(
    spark: SparkSession,
    data_dir: str,
    first_day: date = date(2024, 1, 1),
    last_day: date = date(2024, 3, 31),
) -> DataFrame:
    """Count active subscribers at the start of each day, along with daily gains and losses.

    Each period becomes a +1 and a -1 delta instead of being exploded into daily rows. Deltas are
    pre-aggregated per user and day, so window partition size is bounded by the report's date range.
    """
    min_day = first_day - timedelta(days=1)
    max_day = last_day + timedelta(days=1)

    def build_delta(timestamp_col: str, delta: int) -> Column:
        clamped = F.least(
            F.greatest(timestamp_col, utc_midnight(min_day)), utc_midnight(max_day)
        )
        next_midnight = F.date_add(
            utc_day(F.timestamp_micros(F.unix_micros(clamped) - 1)), 1
        )
        return F.struct(next_midnight.alias("report_day"), F.lit(delta).alias("step"))

    deltas = (
        get_paid_periods(load_user_versions(spark, data_dir))
        .select(
            "user_id",
            F.inline(F.array(build_delta("start", 1), build_delta("end", -1))),
        )
        .groupBy("user_id", "report_day")
        .agg(F.sum("step").alias("step"))
    )
    active_periods = F.sum("step").over(
        Window.partitionBy("user_id").orderBy("report_day")
    )
    daily_changes = (
        deltas.withColumns(
            {"pays": active_periods > 0, "paid": active_periods - F.col("step") > 0}
        )
        .groupBy("report_day")
        .agg(
            F.count_if(F.col("pays") & ~F.col("paid")).alias("gained_cnt"),
            F.count_if(F.col("paid") & ~F.col("pays")).alias("lost_cnt"),
        )
    )
    date_spine = spark.range(0, (max_day - min_day).days, 1, 1).select(
        F.date_add(F.lit(min_day), F.col("id").cast("int")).alias("report_day")
    )
    subscribers = F.sum(F.col("gained_cnt") - F.col("lost_cnt")).over(
        Window.orderBy("report_day")
    )
    return (
        date_spine.join(daily_changes, "report_day", "left")
        .fillna(0)
        .select(
            "report_day", subscribers.alias("subscriber_cnt"), "gained_cnt", "lost_cnt"
        )
        .filter(F.col("report_day") >= first_day)
    )


def subscription_revenue_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sum active subscription revenue by start month and country, with monthly and grand totals.

    A sale is a distinct active subscription in a user's current rows, so duplicate records are not
    double counted. A sale with an unparseable amount is still counted, but adds no revenue.
    """
    versions = drop_null_ids(load_user_versions(spark, data_dir))
    users = aggregate_per_user(
        versions, latest=F.max("updated_at"), country=min_current("country")
    )
    histories = versions.select("user_id", "updated_at", "subscription")
    sales = (
        Lookup.prepare(users, versions, ["user_id"])
        .join(add_pushdown_barrier(histories, "updated_at"), "user_id", "inner")
        .filter(F.col("updated_at") == F.col("latest"))
        .select("user_id", "country", F.inline("subscription"))
        .filter(F.col("status") == ACTIVE)
        .distinct()
        .select(
            "user_id",
            "country",
            utc_month(parse_instant(F.col("start_date"))).alias("month_start"),
            parse_amount(F.col("amount")).alias("amount"),
        )
    )
    grains = {
        "month_country": ["month_start", "country"],
        "month": ["month_start"],
        "total": [],
    }
    return group_by_grains(sales, grains).agg(
        F.count("user_id").alias("sale_cnt"),
        F.count_distinct("user_id").alias("payer_cnt"),
        F.sum("amount").alias("revenue"),
    )


def subscription_status_transitions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count transitions from each subscription status to the next, or to null if there is none.

    Each user's subscriptions are ordered by start date, then by raw status. ``share`` is a
    transition's fraction of all transitions with the same ``from_status``.
    """
    versions = drop_null_ids(load_user_versions(spark, data_dir))
    history = parse_timestamp_columns(
        build_subscription_table(current_rows(versions)), "start_date"
    )
    order = ["start_date", "status"]

    def add_next_status(running: RunningAggregator, df: DataFrame) -> DataFrame:
        grouped = running.group_by(
            add_pushdown_barrier(df, "start_date").dropna(subset=order), *order
        )
        return running.min_after(grouped.count(), order, next=F.struct(*order))

    transitions = (
        apply_with_skew_split(
            ["user_id"], find_hot_users(versions), add_next_status, history
        )
        .groupBy(
            F.col("status").alias("from_status"),
            F.col("next.status").alias("to_status"),
        )
        .agg(
            F.count("*").alias("transition_cnt"),
            F.count_distinct("user_id").alias("user_cnt"),
        )
    )
    from_status_total = F.sum("transition_cnt").over(Window.partitionBy("from_status"))
    return transitions.withColumn("share", F.col("transition_cnt") / from_status_total)
