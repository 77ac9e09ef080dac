"""Subscription model, derived from the subscription array on each user version.

A user's *latest subscriptions* are those with the maximum start date across their current rows.
"""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from chatledger.functions.times import parse_instant
from chatledger.model.users import (
    current_rows,
    max_current,
    drop_null_ids,
    aggregate_per_id,
)
from chatledger.operators.columns import (
    add_pushdown_barrier,
    explode_child,
    parse_timestamp_columns,
)
from chatledger.operators.versions import get_latest_per_key

# Statuses used by the service. Only ACTIVE counts as paying; case and whitespace are significant.
ACTIVE = "Active"
STATUSES = [ACTIVE, "Inactive", "Rejected"]

# Epoch seconds in the year 10213, later than any parseable timestamp string.
_FAR_FUTURE_SECONDS = 260_000_000_000


def far_future_timestamp() -> Column:
    """Return the sentinel end for open-ended periods, later than any real timestamp."""
    return F.timestamp_seconds(F.lit(_FAR_FUTURE_SECONDS))


def build_subscription_table(current_users: DataFrame) -> DataFrame:
    """Build the published history with one row per subscription, keeping its fields as strings.

    A null or empty array yields one row with null subscription fields.
    """
    return explode_child(current_users, "user_id", "subscription")


def latest_subscriptions(subscriptions: DataFrame) -> DataFrame:
    """Return each id's latest rows from `build_subscription_table`, with both dates parsed."""
    parsed = parse_timestamp_columns(subscriptions, "start_date", "end_date")
    return get_latest_per_key(parsed, ["user_id"], "start_date")


def get_paid_periods(versions: DataFrame) -> DataFrame:
    """Return each user's active periods as half-open intervals from ``start`` to ``end``.

    Open-ended periods end at `far_future_timestamp`. Empty periods are dropped; duplicates are
    kept.
    """
    active = build_subscription_table(current_rows(drop_null_ids(versions))).filter(
        F.col("status") == ACTIVE
    )
    period = F.struct(
        parse_instant(F.col("start_date")).alias("start"),
        F.coalesce(parse_instant(F.col("end_date")), far_future_timestamp()).alias(
            "end"
        ),
    )
    periods = add_pushdown_barrier(active.withColumn("period", period), "period")
    return periods.select("user_id", "period.*").filter(F.col("start") < F.col("end"))


def count_elements(field: str, predicate: Callable[[Column], Column]) -> Column:
    """Count a version's subscriptions whose ``field`` matches ``predicate``; never null."""
    return F.zeroifnull(F.array_size(F.filter(f"subscription.{field}", predicate)))


def is_paying() -> Column:
    """Aggregate: return whether any latest subscription is active; null if none has a start."""
    return _any_latest_matches(lambda status: status == ACTIVE)


def get_freemium_ids(versions: DataFrame) -> DataFrame:
    """Return ids (including null) with a latest subscription in a non-null, non-active status."""
    is_lapsed = _any_latest_matches(lambda status: status != ACTIVE)
    return (
        aggregate_per_id(versions, lapsed=is_lapsed).filter("lapsed").select("user_id")
    )


def _any_latest_matches(predicate: Callable[[Column], Column]) -> Column:
    """Aggregate: return whether the status of any latest subscription matches ``predicate``.

    True sorts after false, so the maximum (start, passes) struct covers all ties on start.
    """
    evaluated = F.transform(
        "subscription",
        lambda element: F.struct(
            parse_instant(element["start_date"]).alias("start"),
            F.coalesce(predicate(element["status"]), F.lit(False)).alias("passes"),
        ),
    )
    with_valid_start = F.filter(evaluated, lambda element: element["start"].isNotNull())
    return max_current(F.array_max(with_valid_start))["passes"]
