"""User models: subscription propensity, income imputation and activity segmentation."""

from datetime import date

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from chatledger.functions.text import normalize_text, parse_amount
from chatledger.functions.times import utc_day
from chatledger.model.messages import load_messages, with_activity
from chatledger.model.subscriptions import is_paying
from chatledger.model.users import (
    max_current,
    min_current,
    load_user_versions,
    aggregate_per_user,
)
from chatledger.operators.linear_models import predict_probability, predict_value
from chatledger.runtime.scratch import materialize_measured

AGES_AS_OF = date(2024, 3, 31)
SEGMENT_FEATURES = ["sent_cnt", "received_cnt", "receiver_cnt"]

# Approximate averages, used to center features and impute missing values.
_TYPICAL_AGE = 40
_TYPICAL_INCOME = 35_000


def paying_user_model(
    spark: SparkSession, data_dir: str, as_of: date = AGES_AS_OF
) -> DataFrame:
    """Predict each user's probability of having an active subscription from profile and activity.

    Every fifth user ID is held out of training so the model can be evaluated on unseen users.
    """
    profile_features = _build_user_features(as_of)
    users = aggregate_per_user(
        load_user_versions(spark, data_dir),
        label=is_paying(),
        income=_reported_income(),
        **profile_features,
    )
    derived_features = {
        "log_income": F.log(F.col("income") / _TYPICAL_INCOME),
        "no_income": F.isnull("income"),
        "log_sent": F.log1p("sent_cnt"),
        "log_received": F.log1p("received_cnt"),
    }
    model_input = with_activity(users, load_messages(spark, data_dir)).withColumns(
        derived_features
    )
    scored = predict_probability(
        model_input,
        [*profile_features, *derived_features],
        F.when(~_is_holdout(), F.col("label")),
    )
    return scored.select(
        "user_id", "label", _is_holdout(), F.col("prediction").alias("score")
    )


def income_imputation(
    spark: SparkSession, data_dir: str, as_of: date = AGES_AS_OF
) -> DataFrame:
    """Estimate every user's income from profession, country, gender and age.

    The effects are multiplicative, so the model is log-linear. It therefore predicts the median,
    which minimizes absolute error.
    """
    profile_features = _build_user_features(as_of)
    users = aggregate_per_user(
        load_user_versions(spark, data_dir),
        stated_income=_reported_income(),
        **profile_features,
    )
    scored = predict_value(
        users, list(profile_features), F.when(~_is_holdout(), F.log("stated_income"))
    )
    predicted = F.exp("prediction").alias("predicted_income")
    return scored.select("user_id", "stated_income", _is_holdout(), predicted)


def user_activity_segments(
    spark: SparkSession, data_dir: str, num_segments: int = 5
) -> DataFrame:
    """Cluster users by messaging activity; segment 1 is the least active.

    K-means runs on three log-transformed counts so that a few very active accounts don't dominate
    the clustering.
    """
    users = with_activity(
        aggregate_per_user(load_user_versions(spark, data_dir)),
        load_messages(spark, data_dir),
    )
    users, user_cnt = materialize_measured(
        users.select("user_id", *SEGMENT_FEATURES), F.count("*")
    )
    if not user_cnt:
        return users.withColumn("segment", F.lit(1))

    # Many users have identical counts, so train on distinct points weighted by frequency.
    feature_vector = array_to_vector(F.array(*map(F.log1p, SEGMENT_FEATURES)))
    weighted_points = (
        users.groupBy(*SEGMENT_FEATURES).count().withColumn("features", feature_vector)
    )
    model = KMeans(k=num_segments, weightCol="count", seed=1, tol=0.01).fit(
        weighted_points
    )

    activity_levels = [centroid.sum() for centroid in model.clusterCenters()]
    clusters_by_activity = sorted(
        range(len(activity_levels)), key=activity_levels.__getitem__
    )
    segment = F.array_position(F.lit(clusters_by_activity), F.col("prediction")).cast(
        "int"
    )
    clustered = model.transform(users.withColumn("features", feature_vector))
    return clustered.select(*users.columns, segment.alias("segment"))


def _is_holdout() -> Column:
    return (F.col("user_id") % 5 == 0).alias("held_out")


def _reported_income() -> Column:
    income = parse_amount(F.col("profile.income"))
    return max_current(F.when(income > 0, income))


def _build_user_features(as_of: date) -> dict[str, Column]:
    """Return aggregate expressions for profile features, excluding income and subscriptions."""
    age_years = F.datediff(F.lit(as_of), utc_day(min_current("birth_date"))) / 365.25
    scaled_age = F.when(age_years.between(0, 120), (age_years - _TYPICAL_AGE) / 10)
    return {
        "profession": min_current(normalize_text(F.col("profile.profession"))),
        "country": min_current(normalize_text(F.col("country"))),
        "gender": min_current(normalize_text(F.col("profile.gender"))),
        "age": scaled_age,
        "age_squared": scaled_age**2,
    }
