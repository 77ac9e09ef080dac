"""Check analytics jobs against hand-computed results for three sample users and seven messages."""

from collections import Counter
from datetime import date, datetime, timedelta
from decimal import Decimal

import pytest

from chatledger import catalog
from tests.support import collect_multiset, write_tables


def day(day_of_month):
    """Return a date in January 2024. January 1 is a Monday."""
    return date(2024, 1, day_of_month)


def at(day_of_month, *time_parts):
    return datetime(2024, 1, day_of_month, *time_parts)


def user(user_id, signup_day, country, gender, *subscriptions):
    return {
        "id": user_id,
        "created_at": str(day(signup_day)),
        "updated_at": "2024-02-01",
        "country": country,
        "profile": {"gender": gender},
        "subscription": [
            (str(day(start)), end and str(day(end)), *rest)
            for start, end, *rest in subscriptions
        ],
    }


LAPSED_USER = user(
    1,
    1,
    "A",
    "f",
    (2, 4, "Active", "10"),
    (4, 5, "Active", "5.50"),
    (8, None, "Rejected", "9"),
)
USERS = [
    LAPSED_USER,
    LAPSED_USER,
    LAPSED_USER | {"updated_at": "2024-01-01", "country": "0", "subscription": None},
    user(2, 3, "A", "m", (1, None, "Active", "n/a")),
    user(3, 8, None, None),
]
MESSAGES = [
    {"sender_id": sender_id, "receiver_id": receiver_id, "created_at": str(created_at)}
    for sender_id, receiver_id, created_at in [
        (1, 2, at(1, 12)),
        (2, 1, at(1, 12, 1)),
        (1, 2, at(4)),
        (1, 2, at(5)),
        (1, 2, at(5)),
        (2, 1, at(9)),
        (9, 3, "unreadable"),
    ]
]
THIRD = round(1 / 3, 12)

EXPECTED = {
    "unpaid_messages": [(1, 4, 3, at(1, 12), at(5))],
    "paid_coverage_spans": [(1, at(2), at(5), 2), (2, at(1), None, 1)],
    "active_subscribers_per_day": [
        (day(1), 1, 1, 0),
        (day(2), 2, 1, 0),
        (day(3), 2, 0, 0),
        (day(4), 2, 0, 0),
        (day(5), 1, 0, 1),
        *((day(6) + timedelta(offset), 1, 0, 0) for offset in range(86)),
    ],
    "subscription_revenue_rollup": [
        ("month_country", day(1), "A", 3, 2, Decimal("15.50")),
        ("month", day(1), None, 3, 2, Decimal("15.50")),
        ("total", None, None, 3, 2, Decimal("15.50")),
    ],
    "subscription_status_transitions": [
        ("Active", "Active", 1, 1, THIRD),
        ("Active", "Rejected", 1, 1, THIRD),
        ("Active", None, 1, 1, THIRD),
        ("Rejected", None, 1, 1, 1.0),
    ],
    "signup_funnel": [(day(1), 3, 2, 1)],
    "signup_cohort_retention": [(day(1), 0, 2, 2, 1.0), (day(1), 1, 2, 1, 0.5)],
    "conversation_pairs": [
        (1, 2, 4, 2, True, at(1, 12), at(9), 1),
        (3, 9, 0, 1, False, None, None, None),
    ],
    "reply_times": [
        (day(1), 2, 2, 60.0, 215_940.0),
        (day(4), 1, 1, 432_000.0, 432_000.0),
        (day(5), 1, 1, 345_600.0, 345_600.0),
        (day(9), 1, 0, None, None),
    ],
    "top_senders_by_country": [("A", 1, 1, 4, 1), ("A", 2, 2, 2, 1)],
    "rolling_active_senders": [
        (day(1), 2, 2, 2, 2),
        *((day(n), 0, 1, 2, 2) for n in (4, 5, 9)),
    ],
    "message_flows_by_gender": [
        ("both", "f", "m", 4, 1),
        ("both", "m", "f", 2, 1),
        ("sender", "f", None, 4, 1),
        ("sender", "m", None, 2, 1),
        ("receiver", None, "m", 4, 1),
        ("receiver", None, "f", 2, 1),
        *((grain, None, None, 1, 1) for grain in ("both", "sender", "receiver")),
        ("total", None, None, 7, 3),
    ],
    "user_activity_summary": [
        (1, "A", "lapsed", 4, 2, 1, at(5)),
        (2, "A", "active", 2, 4, 1, at(9)),
        (3, None, "none", 0, 1, 1, None),
    ],
}


@pytest.fixture(scope="module")
def example_dir(spark, tmp_path_factory):
    return write_tables(
        tmp_path_factory.mktemp("example"), raw_users=USERS, raw_messages=MESSAGES
    )


@pytest.mark.parametrize("name", EXPECTED)
def test_job_matches_hand_computed_result(spark, example_dir, name):
    assert collect_multiset(catalog.jobs()[name](spark, example_dir)) == Counter(
        EXPECTED[name]
    )
