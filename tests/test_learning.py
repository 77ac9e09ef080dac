"""Evaluate the models on holdout data and check for data leakage."""

import shutil
from collections import Counter
from datetime import date, timedelta

import numpy as np
import pandas as pd
import pyarrow.parquet as pq
from pyspark.sql import functions as F
from pytest import approx

from chatledger.operators.linear_models import predict_value
from chatledger.plans.learning.traffic import (
    message_volume_forecast,
    sender_churn_model,
)
from chatledger.plans.learning.users import (
    income_imputation,
    paying_user_model,
    user_activity_segments,
)
from tests.support import ask, rows, write_tables


def area_under_curve(labelled_scores):
    labels, scores = map(np.array, zip(*labelled_scores, strict=True))
    ranks = pd.Series(scores).rank().to_numpy()
    return (ranks[labels].mean() - (labels.sum() + 1) / 2) / (~labels).sum()


def records(data_dir, table_name):
    return pq.read_table(f"{data_dir}/{table_name}.parquet").to_pylist()


def collect_predictions(df):
    return {row[0]: row[-1] for row in rows(df)}


def test_paying_user_model_labels_and_scores_every_user(spark, data_dir):
    result = rows(paying_user_model(spark, data_dir))
    expected_sql = """
        SELECT user_id,
            bool_or(status IS NOT DISTINCT FROM 'Active') FILTER (start_date IS NOT NULL),
            user_id % 5 = 0
        FROM users LEFT JOIN latest_periods USING (user_id) GROUP BY user_id"""
    assert Counter(row[:3] for row in result) == Counter(ask(data_dir, expected_sql))
    assert all(0 <= row[3] <= 1 for row in result)


def test_paying_user_model_meets_holdout_auc_threshold(spark, sample_dir, large_dir):
    for data_dir, min_auc in [(sample_dir, 0.6), (large_dir, 0.68)]:
        holdout_df = paying_user_model(spark, data_dir).where(
            "held_out AND label IS NOT NULL"
        )
        assert area_under_curve(rows(holdout_df.select("label", "score"))) >= min_auc


def test_imputation_returns_stated_and_predicted_income_per_user(spark, data_dir):
    result = rows(income_imputation(spark, data_dir))
    expected_sql = """
        SELECT user_id, max(income) FILTER (income > 0), user_id % 5 = 0
        FROM (SELECT user_id, amount(profile.income) AS income FROM current_rows)
        WHERE user_id IS NOT NULL GROUP BY user_id"""
    assert Counter(row[:3] for row in result) == Counter(ask(data_dir, expected_sql))
    assert all(0 < row[3] < np.inf for row in result)


def test_income_imputation_beats_median_baseline(spark, sample_dir):
    incomes_pdf = income_imputation(spark, sample_dir).dropna().toPandas().astype(float)
    train_pdf = incomes_pdf[incomes_pdf.held_out == 0]
    holdout_pdf = incomes_pdf[incomes_pdf.held_out == 1]
    mae = (holdout_pdf.stated_income - holdout_pdf.predicted_income).abs().mean()
    assert (
        mae
        <= 0.8
        * (holdout_pdf.stated_income - train_pdf.stated_income.median()).abs().mean()
    )


def test_holdout_labels_do_not_leak_into_training(spark, sample_dir, tmp_path):
    def write_modified_holdout(get_overrides):
        users = records(sample_dir, "raw_users")
        modified_users = [
            user | get_overrides(user) if (user["id"] or 1) % 5 == 0 else user
            for user in users
        ]
        write_tables(tmp_path, raw_users=modified_users)
        shutil.copyfile(
            f"{sample_dir}/raw_messages.parquet", tmp_path / "raw_messages.parquet"
        )
        return str(tmp_path)

    overrides_by_model = {
        paying_user_model: lambda user: {"subscription": None},
        income_imputation: lambda user: {
            "profile": (user["profile"] or {}) | {"income": "1"}
        },
    }
    for model, get_overrides in overrides_by_model.items():
        predictions = collect_predictions(
            model(spark, write_modified_holdout(get_overrides))
        )
        assert predictions == approx(collect_predictions(model(spark, sample_dir)))


def test_churn_model_labels_and_scores_every_pre_cutoff_sender(spark, data_dir):
    result = rows(sender_churn_model(spark, data_dir))
    expected_sql = """
        SELECT sender_id, NOT bool_or(created_at >= '2024-03-18' AND created_at < '2024-04-01')
        FROM messages WHERE sender_id IS NOT NULL
        GROUP BY sender_id HAVING min(created_at) < '2024-03-18'"""
    assert Counter(row[:2] for row in result) == Counter(ask(data_dir, expected_sql))
    assert all(0 <= row[2] <= 1 for row in result)


def test_churn_model_meets_auc_threshold_without_leakage(spark, sample_dir, tmp_path):
    result_df = sender_churn_model(spark, sample_dir)
    assert area_under_curve(rows(result_df.select("churned", "score"))) >= 0.72

    pre_cutoff_messages = ask(
        sample_dir, "FROM raw_messages WHERE instant(created_at) < '2024-03-18'"
    )
    pre_cutoff_df = sender_churn_model(
        spark, write_tables(tmp_path, raw_messages=pre_cutoff_messages)
    )
    assert collect_predictions(pre_cutoff_df) == approx(collect_predictions(result_df))


def test_users_with_equal_counts_share_a_segment(spark, data_dir):
    result = rows(user_activity_segments(spark, data_dir))
    expected_sql = """
        SELECT user_id,
            (SELECT count(*) FROM messages WHERE sender_id = user_id),
            (SELECT count(*) FROM messages WHERE receiver_id = user_id),
            (SELECT count(DISTINCT receiver_id) FROM messages WHERE sender_id = user_id)
        FROM users"""
    assert Counter(row[:4] for row in result) == Counter(ask(data_dir, expected_sql))
    assert len({row[1:] for row in result}) == len({row[1:4] for row in result})
    assert {row[4] for row in result} <= {1, 2, 3, 4, 5}


def test_segments_have_low_within_cluster_variance(spark, tiny_dir, sample_dir):
    for data_dir in (tiny_dir, sample_dir):
        users_pdf = user_activity_segments(spark, data_dir).toPandas()
        features = np.log1p(users_pdf[["sent_cnt", "received_cnt", "receiver_cnt"]])
        inertia = (
            ((features - features.groupby(users_pdf.segment).transform("mean")) ** 2)
            .to_numpy()
            .sum()
        )
        assert set(users_pdf.segment) == {1, 2, 3, 4, 5}
        assert inertia <= 0.3 * ((features - features.mean()) ** 2).to_numpy().sum()


def test_forecast_covers_two_weeks(spark, data_dir):
    actual_counts = dict(ask(data_dir, "FROM daily_counts"))
    days = [date(2024, 3, 18) + timedelta(days=n) for n in range(14)]
    result = sorted(rows(message_volume_forecast(spark, data_dir)))
    assert [row[:2] for row in result] == [
        (day, actual_counts.get(day, 0)) for day in days
    ]
    assert all(0 <= row[2] < np.inf for row in result)


def test_forecast_error_is_within_tolerance(spark, sample_dir, large_dir):
    for data_dir, max_wape in [(sample_dir, 0.35), (large_dir, 0.15)]:
        forecast_pdf = message_volume_forecast(spark, data_dir).toPandas()
        assert (
            forecast_pdf.actual_cnt - forecast_pdf.forecast_cnt
        ).abs().sum() <= max_wape * forecast_pdf.actual_cnt.sum()


def test_forecast_ignores_post_cutoff_pulls(spark, sample_dir, tmp_path):
    pre_cutoff_messages = ask(
        sample_dir, "FROM raw_messages WHERE pull_date < '2024-03-18'"
    )
    pre_cutoff_df = message_volume_forecast(
        spark, write_tables(tmp_path, raw_messages=pre_cutoff_messages)
    )
    assert collect_predictions(pre_cutoff_df) == collect_predictions(
        message_volume_forecast(spark, sample_dir)
    )


def test_forecast_uses_six_month_old_history(spark, tmp_path):
    def run_forecast(old_daily_count):
        daily_counts = {
            date(2024, 3, 18)
            - timedelta(days_ago): old_daily_count if days_ago > 150 else 10
            for days_ago in range(1, 200)
        }
        messages = [
            {"created_at": str(day), "pull_date": day}
            for day, n in daily_counts.items()
            for _ in range(n)
        ]
        result_df = message_volume_forecast(
            spark, write_tables(tmp_path, raw_messages=messages)
        )
        return list(collect_predictions(result_df).values())

    assert run_forecast(10) == approx([10] * 14)
    assert min(run_forecast(1)) > 10.3


def test_model_learns_rare_category_with_enough_rows(spark):
    users_df = spark.range(100_000).selectExpr(
        "id", "if(id < 60, 'rare', string(id % 3)) AS country"
    )
    label = F.when(F.col("id") > 0, F.expr("if(country = 'rare', 10, id % 3)"))
    assert (
        predict_value(users_df, ["country"], label).where("id = 0").first().prediction
        > 8
    )
