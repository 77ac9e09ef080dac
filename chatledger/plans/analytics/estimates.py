"""Approximate aggregations that use fixed-size sketches to avoid expensive shuffles."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from chatledger.functions.text import parse_amount
from chatledger.functions.times import utc_day
from chatledger.model.messages import dated, load_messages
from chatledger.model.users import current_rows, load_user_versions
from chatledger.operators.margins import group_by_grains
from chatledger.operators.sketches import distinct_sketch, find_heavy_hitters
from chatledger.runtime.scratch import new_scratch_path
from chatledger.sinks.outputs import Output

ROLES = ("sender", "receiver")


def build_daily_party_sketches(messages: DataFrame) -> DataFrame:
    """Compute ``msg_cnt`` and mergeable sender and receiver HyperLogLog sketches per UTC day."""
    by_day = dated(messages).groupBy(utc_day("created_at").alias("day"))
    return by_day.agg(
        F.count("*").alias("msg_cnt"),
        *(distinct_sketch(f"{role}_id").alias(f"{role}s") for role in ROLES),
    )


def roll_up_sketches(sketches: DataFrame) -> DataFrame:
    """Merge the output of `build_daily_party_sketches` into daily, monthly and total estimates."""
    grains = {"day": ["day"], "month": ["month"], "total": []}
    estimates = {
        f"approx_{role}s": F.hll_sketch_estimate(F.hll_union_agg(f"{role}s", True))
        for role in ROLES
    }
    rollup = group_by_grains(
        sketches.withColumn("month", F.trunc("day", "month")), grains
    ).agg(
        F.coalesce(F.sum("msg_cnt"), F.lit(0)).alias("msg_cnt"),
        *(estimate.alias(name) for name, estimate in estimates.items()),
    )
    period_start = F.coalesce("day", "month").alias("period_start")
    return rollup.select("grain", period_start, "msg_cnt", *estimates)


def approx_distinct_parties(
    spark: SparkSession, data_dir: str, folder: str | None = None
) -> DataFrame:
    """Write daily HyperLogLog sketches and use them to estimate distinct senders and receivers.

    Daily distinct counts are not additive, but sketches can be merged for a month or any other
    period without rescanning the messages. The relative error is about 2%.
    """
    sketches = build_daily_party_sketches(load_messages(spark, data_dir))
    output = Output.new_folder(folder or new_scratch_path(spark, "party-sketches"))
    output.write(sketches)
    return roll_up_sketches(output.read(spark, sketches.schema))


def approx_income_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate p25, p50 and p90 income per country, with a rank error of at most 0.01%.

    Includes every current row whose income parses as a plain number, even if it is negative.
    """
    incomes = (
        current_rows(load_user_versions(spark, data_dir))
        .select(
            "country",
            parse_amount(F.col("profile.income")).cast("double").alias("income"),
        )
        .filter(F.isnotnull("income"))
    )
    probabilities = {"p25": 0.25, "p50": 0.5, "p90": 0.9}
    quantiles = F.percentile_approx("income", list(probabilities.values()), 10_000)
    return incomes.groupBy("country").agg(
        F.count("*").alias("income_cnt"),
        *(quantiles[index].alias(name) for index, name in enumerate(probabilities)),
    )


def approx_heavy_parties(
    spark: SparkSession, data_dir: str, min_share: float = 0.004
) -> DataFrame:
    """Find the heavy hitters among senders and receivers in a single pass.

    An id is reported if it accounts for roughly ``min_share`` or more of the messages with a
    non-null id in that role. Its count may be underestimated by up to 0.02% of those messages.
    """
    parties = load_messages(spark, data_dir).select(
        *(F.col(f"{r}_id").alias(r) for r in ROLES)
    )
    return find_heavy_hitters(parties, ROLES, min_share).toDF(
        "party_role", "user_id", "approx_cnt"
    )
