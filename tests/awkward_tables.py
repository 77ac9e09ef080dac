"""Edge-case data for the raw tables. All people, messages and malformed payloads are synthetic.

Values are sampled from small pools so that ties, duplicates, adjacent intervals and boundary
values are common. The data is skewed: one account has about a third of the rows.
"""

import json
import random
from datetime import date, datetime, timedelta

from chatledger.operators.columns import camel_case

HOT_ID = 7
IDS = [None, 0, -1, -5, 2**63 - 1, -(2**63), *range(1, 40)]
UNPARSEABLE_TIMESTAMPS = [
    None,
    "",
    "soon",
    "2024",
    "2024-02",
    "12:30",
    "03/02/2024 04:05",
    "1706932800000",
    "2024-02-30T00:00:00Z",
    "2024-02-03T25:00:00Z",
    "0000-00-00 00:00:00",
    "2024-2-3",
]
BASE_TIMESTAMPS = [
    datetime(1969, 12, 31, 23, 30),
    datetime(2023, 12, 31),
    datetime(2024, 1, 31, 23, 30),
    datetime(2024, 2, 7),
    datetime(2024, 2, 28),
    datetime(2024, 3, 10, 2),
    datetime(2024, 3, 18),
    datetime(2024, 3, 31),
]
OFFSETS = [
    timedelta(minutes=m, microseconds=u) for m in (0, 5, 30, 60, 150) for u in (0, 0, 1)
]
PULL_DATES = [
    date(2024, 1, 1),
    date(2024, 1, 31),
    date(2024, 2, 1),
    date(2024, 2, 10),
    date(2024, 2, 29),
    date(2024, 3, 1),
    date(2024, 3, 14),
    date(2024, 3, 25),
    date(2024, 3, 31),
]
# The last two values sort differently by code point than by UTF-16 code unit.
WORDS = [None, None, "", " ", "a", "A", "a ", "é", "null", "～", "\U0001f600"]
TEXTS = [
    *WORDS,
    'say "hi", ok',
    "back\\slash\\",
    "two\nlines",
    "crlf\r\nend\r",
    "\ttab",
    '"',
    "#x",
]
EMAILS = [
    None,
    "",
    "none",
    "a@",
    "a@b@c.com",
    "a@telecom.example.com",
    "a@x.com.test",
    " A@X.COM.test ",
]
AMOUNTS = [
    None,
    "",
    "n/a",
    "24,50",
    "-3",
    "0",
    "7.5",
    "19.99",
    "1.234",
    "999999999999.99",
    "5\n",
]
STATUSES = [
    None,
    "",
    "Active",
    "Active",
    "Active",
    "active",
    "Active ",
    "Inactive",
    "Rejected",
]
BAD_BODIES = [
    None,
    "",
    "<html>",
    "[",
    "null",
    '{"error": 1}',
    "[1]",
    "[null]",
    '["{}"]',
    "[[{}]]",
    '[{"id": 1}',
    '[{"id": 1}] trailing',
    '[{"id": 1}, 2]',
    "[{'id': 1}]",
]
BAD_LINES = [
    None,
    "",
    " \t",
    "42",
    "null",
    "[{}]",
    '{"id": 1',
    '{"id": 1} {}',
    '{"id": "1"}',
    '{"id": 1.0}',
    '{"id": 9223372036854775808}',
    '{"profile": ""}',
    '{"profile": []}',
    '{"subscription": {}}',
    '{"subscription": [{}, 7]}',
    '{"subscription": [[]]}',
]


def generate_edge_case_tables(seed):
    """Return records for every raw table except the encrypted ones, keyed by table name."""
    generator = _RecordGenerator(seed)
    return {
        "raw_users": generator.delivered([generator.user() for _ in range(260)])
        + _make_email_exposure_users(),
        "raw_messages": generator.delivered(
            [generator.message() for _ in range(900)] + generator.burst()
        ),
        "api_responses": generator.responses(),
        "user_lines": list(
            enumerate([*BAD_LINES, "{}", '{"ID": "x"}', *generator.lines(40)])
        ),
        "privacy_requests": [
            (request_id, user_id, request_type, datetime(2024, 2, 1))
            for request_id, (user_id, request_type) in enumerate(
                [
                    (HOT_ID, "erase"),
                    (HOT_ID, "export"),
                    (999, "export"),
                    (None, "erase"),
                ]
                + [
                    (generator.id(), generator.pick(["erase", "Erase", "export"]))
                    for _ in range(20)
                ]
            )
        ],
    }


def _make_email_exposure_users():
    """Build users whose email addresses contain both, one or neither of their names."""
    emails = ["Zoë.Lind@x.test", "zoë1@x.test", "blinder", "z@lind.test"]
    version_fields = {"updated_at": "2024-02-01", "pull_date": date(2024, 2, 1)}
    return [
        {
            "id": user_id,
            "first_name": " ZOË",
            "last_name": "Lind ",
            "email": email,
            **version_fields,
        }
        for user_id, email in enumerate(emails, 50)
    ]


class _RecordGenerator:
    def __init__(self, seed):
        self.random = random.Random(seed)
        self.pick = self.random.choice

    def chance(self, probability):
        return self.random.random() < probability

    def id(self):
        return HOT_ID if self.chance(1 / 3) else self.pick(IDS)

    def time(self, base_timestamps=BASE_TIMESTAMPS, offsets=OFFSETS):
        if self.chance(0.12):
            return self.pick(UNPARSEABLE_TIMESTAMPS)
        timestamp = self.pick(base_timestamps) + self.pick(offsets)
        return self.pick(
            [
                f"{timestamp.isoformat()}Z",
                timestamp.isoformat(" ").removesuffix(" 00:00:00"),
                f"{(timestamp + timedelta(hours=5, minutes=30)).isoformat()}+05:30",
                f"{(timestamp - timedelta(hours=8)).isoformat(timespec='microseconds')}-08:00",
            ]
        )

    def subscription(self):
        if self.chance(0.1):
            return self.pick([None, {}])
        timestamps = {
            name: self.time(offsets=OFFSETS[:4]) for name in ("start_date", "end_date")
        }
        return {
            **timestamps,
            "status": self.pick(STATUSES),
            "amount": self.pick(AMOUNTS),
        }

    def user(self):
        text_fields = ["first_name", "last_name", "city", "country", "zip_code"]
        profile = {
            "gender": self.pick(WORDS),
            "income": self.pick(AMOUNTS),
            "profession": "cook",
        }
        subscriptions = [
            self.subscription() for _ in range(self.pick([0, 1, 2, 4, 12]))
        ]
        user_id = self.id()
        return {
            "id": user_id,
            "created_at": self.time(),
            "updated_at": (
                None if user_id == 3 else self.time(BASE_TIMESTAMPS[2:6], OFFSETS[:3])
            ),
            "birth_date": self.time(),
            "address": self.pick(TEXTS),
            "email": (
                self.pick(EMAILS) if self.chance(0.2) else f"{user_id}@example.com"
            ),
            "profile": None if self.chance(0.1) else profile,
            "subscription": None if self.chance(0.1) else subscriptions,
            **{name: self.pick(WORDS) for name in text_fields},
            **(
                dict.fromkeys(["address", *text_fields[2:]]) if self.chance(0.4) else {}
            ),
        }

    def message(self):
        return {
            "id": None if self.chance(0.05) else self.random.randrange(-5, 900),
            "created_at": self.time(),
            "sender_id": self.pick([self.id(), self.id(), 1, 100]),
            "receiver_id": self.pick([HOT_ID, 1, 101, *IDS[:20]]),
            "message": self.pick(TEXTS),
        }

    def burst(self):
        timestamps = (self.time(BASE_TIMESTAMPS[:1], OFFSETS[:6]) for _ in range(45))
        return [
            self.message() | {"sender_id": 2, "created_at": ts} for ts in timestamps
        ]

    def delivered(self, records):
        """Assign each record a pull date and add duplicates within and across pulls."""
        with_duplicates = records + self.random.sample(records, len(records) // 8)
        dated_records = [
            {**record, "pull_date": self.pick(PULL_DATES)} for record in with_duplicates
        ]
        return dated_records + self.random.sample(dated_records, len(records) // 8)

    def lines(self, count):
        return [self.json(self.user()) for _ in range(count)]

    def json(self, value):
        return json.dumps(self.as_sent(value), ensure_ascii=self.chance(0.5))

    def as_sent(self, value):
        """Convert a record to an API payload, randomly omitting nulls and adding schema drift."""
        if isinstance(value, list):
            return [self.as_sent(item) for item in value]
        if not isinstance(value, dict):
            return value
        fields = {
            camel_case(name): self.as_sent(field_value)
            for name, field_value in value.items()
            if field_value is not None or self.chance(0.5)
        }
        drift_cases = [
            {"zipCode": 501},
            {"id": "u-1"},
            {"id": 1.5},
            {"new": [[1.5, {"deep": True}]]},
        ]
        return fields | (
            self.pick(drift_cases) if "id" in value and self.chance(0.2) else {}
        )

    def responses(self):
        pages = []
        for endpoint, make_record in {
            "users": self.user,
            "messages": self.message,
        }.items():
            for _ in range(25):
                page = self.as_sent(
                    [make_record() for _ in range(self.random.randrange(8))]
                )
                body = json.dumps(
                    page, indent=self.pick([None, 2]), ensure_ascii=self.chance(0.5)
                )
                status = self.pick([200] * 8 + [None, 500])
                pages.append(
                    (endpoint, status, body.replace("\n", self.pick(["\n", "\r\n"])))
                )
            pages += [(endpoint, 200, body) for body in BAD_BODIES]
        pages += [*pages[:3], ("Users", 200, '[{"id": 1}]')]
        return [
            (
                response_id,
                endpoint,
                datetime(2024, 4, 1 + response_id % 7, self.pick([0, 23])),
                status,
                body,
            )
            for response_id, (endpoint, status, body) in enumerate(pages)
        ]
