"""Message traffic models: sender churn prediction and message volume forecasting."""

from datetime import date, timedelta

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from chatledger.functions.times import utc_day
from chatledger.model.messages import explode_participants, dated, load_messages
from chatledger.operators.linear_models import predict_probability
from chatledger.runtime.scratch import materialize_measured

CUTOFF = date(2024, 3, 18)
HORIZON_DAYS = 14

_LOOKBACK_DAYS = (3, 7, 14, 28)
# Days older than this are mostly complete and are used to estimate the arrival lag distribution.
_MAX_ARRIVAL_LAG_DAYS = 21
# Ridge penalty, in days squared, chosen so that the slope is halved with three weeks of history.
_TREND_SHRINKAGE = 770.0


def sender_churn_model(
    spark: SparkSession,
    data_dir: str,
    cutoff: date = CUTOFF,
    horizon_days: int = HORIZON_DAYS,
) -> DataFrame:
    """Predict each sender's probability of sending no messages in the horizon after the cutoff.

    The model is trained on a snapshot from one horizon earlier, so all training labels are known
    by the cutoff. ``churned`` is the actual outcome, included for evaluation.
    """
    train_cutoff = cutoff - timedelta(days=horizon_days)
    senders = _build_sender_features(
        load_messages(spark, data_dir), [train_cutoff, cutoff], horizon_days
    )
    features = [
        name for name in senders.columns if name not in ("user_id", "as_of", "churned")
    ]
    train_label = F.when(F.col("as_of") == train_cutoff, F.col("churned"))
    scored = predict_probability(senders, features, train_label)
    return scored.filter(F.col("as_of") == cutoff).select(
        "user_id", "churned", F.col("prediction").alias("score")
    )


def _build_sender_features(
    messages: DataFrame, as_of_dates: list[date], horizon_days: int
) -> DataFrame:
    """Build historical features and the ``churned`` label per prior sender and ``as_of`` date."""
    history = (
        explode_participants(messages.withColumn("day", utc_day("created_at")), "day")
        .groupBy("user_id", "day", "sent")
        .count()
        .withColumn("as_of", F.explode(F.lit(as_of_dates)))
        .withColumn("days_ago", F.datediff("as_of", "day"))
    )
    sent, days_ago = F.col("sent"), F.col("days_ago")
    sent_days_ago = F.when(sent & (days_ago > 0), days_ago)

    def log_message_count(condition: Column, lookback_days: int) -> Column:
        is_recent = condition & days_ago.between(1, lookback_days)
        return F.log1p(F.sum(F.when(is_recent, F.col("count")).otherwise(0)))

    senders = history.groupBy("user_id", "as_of").agg(
        (F.count_if(sent & days_ago.between(1 - horizon_days, 0)) == 0).alias(
            "churned"
        ),
        F.log(F.min(sent_days_ago)).alias("log_silence"),
        F.log(F.max(sent_days_ago)).alias("log_tenure"),
        F.log1p(F.count(sent_days_ago)).alias("log_active_days"),
        *(
            log_message_count(sent, days).alias(f"log_sent_{days}d")
            for days in _LOOKBACK_DAYS
        ),
        *(
            log_message_count(~sent, days).alias(f"log_received_{days}d")
            for days in _LOOKBACK_DAYS
        ),
    )
    return senders.filter(F.isnotnull("log_silence"))


def message_volume_forecast(
    spark: SparkSession,
    data_dir: str,
    cutoff: date = CUTOFF,
    horizon_days: int = HORIZON_DAYS,
    half_weight_days: float = 56.0,
) -> DataFrame:
    """Forecast daily message counts from pulls before the cutoff, alongside the actual counts.

    A count well below its forecast suggests an incomplete pull. All days since the first pull are
    used, weighted by recency: a day ``half_weight_days`` old has half the weight of the latest.
    """
    messages = dated(load_messages(spark, data_dir)).withColumn(
        "report_day", utc_day("created_at")
    )
    pull_counts, first_pull = materialize_measured(
        messages.groupBy("report_day", "pull_date").count(), F.min("pull_date")
    )
    history_days = max((cutoff - (first_pull or cutoff)).days, 0)
    # One row per day, keyed by its age at the cutoff. Forecast days have age <= 0.
    calendar = spark.range(1 - horizon_days, history_days + 1, 1, 1).toDF("age")
    days = _add_seasonal_forecast(
        _adjust_for_late_arrivals(calendar, pull_counts, cutoff), half_weight_days
    )
    return days.filter(F.col("age") <= 0).select(
        F.date_sub(F.lit(cutoff), F.col("age").cast("int")).alias("report_day"),
        "actual_cnt",
        "forecast_cnt",
    )


def _adjust_for_late_arrivals(
    calendar: DataFrame, pull_counts: DataFrame, cutoff: date
) -> DataFrame:
    """Add ``actual_cnt`` and, for past days, ``completed`` (known plus expected late arrivals).

    Messages dated after their pull date are caused by clock skew and don't count as known.
    """
    age = F.datediff(F.lit(cutoff), "report_day")
    lag = F.datediff("pull_date", "report_day")
    known_cnt = F.when((F.col("pull_date") < cutoff) & (lag >= 0), F.col("count"))
    counts_in_range = pull_counts.withColumn("age", age).join(
        calendar, "age", "left_semi"
    )
    by_day = counts_in_range.groupBy("age").agg(
        F.sum("count").alias("actual_cnt"), F.sum(known_cnt).alias("known")
    )
    # At the cutoff, a day of age n has only received messages with a lag of less than n days.
    by_lag = (
        counts_in_range.filter(F.col("age") > _MAX_ARRIVAL_LAG_DAYS)
        .groupBy((lag + 1).alias("age"))
        .agg(F.sum(known_cnt).alias("arriving"))
    )
    cumulative_cnt = F.sum("arriving").over(Window.orderBy("age"))
    scale_factor = F.coalesce(
        F.try_divide(_ordered_sum(F.col("arriving")), cumulative_cnt), F.lit(1.0)
    )
    days = calendar.join(by_day, "age", "left").join(by_lag, "age", "left").fillna(0)
    return days.withColumn(
        "completed", F.when(F.col("age") > 0, F.col("known") * scale_factor)
    )


def _add_seasonal_forecast(days: DataFrame, half_weight_days: float) -> DataFrame:
    """Add ``forecast_cnt``: a weighted linear trend multiplied by a day-of-week seasonal factor."""
    age, completed = F.col("age"), F.col("completed")
    weight = F.when(age > 0, 1 / (1 + (age / half_weight_days) ** 2))

    def weighted_mean(value: Column) -> Column:
        return F.try_divide(_ordered_sum(weight * value), _ordered_sum(weight))

    # Smooth with one average pseudo-observation per weekday to stabilize factors on short histories.
    days = days.withColumn(
        "relative", F.try_divide(completed, weighted_mean(completed))
    )
    weekday_sums = (
        _ordered_sum(term, F.pmod(age, F.lit(7)))
        for term in (weight * F.col("relative"), weight)
    )
    observed, expected = (F.zeroifnull(total) + 1 for total in weekday_sums)
    days = days.withColumn("factor", observed / expected)

    level = completed / F.col("factor")
    days = days.withColumns(
        {"offset": age - weighted_mean(age), "level": weighted_mean(level)}
    )
    offset = F.col("offset")
    slope = _ordered_sum(weight * offset * level) / (
        _ordered_sum(weight * offset**2) + _TREND_SHRINKAGE
    )
    forecast = (F.col("level") + slope * offset) * F.col("factor")
    return days.withColumn("forecast_cnt", F.greatest(forecast, F.lit(0.0)))


def _ordered_sum(value: Column, *partition_columns: Column) -> Column:
    """Sum ``value`` over the whole window partition, in ``age`` order for a deterministic result."""
    window = Window.partitionBy(*partition_columns).orderBy("age")
    return F.sum(value).over(
        window.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    )
