"""An API pull small enough to verify by hand. All accounts, messages and keys are synthetic."""

import json
from datetime import date, datetime

from chatledger.config import Config
from chatledger.functions.fernet import FernetKey
from chatledger.sources.schemas import API_RESPONSES_SCHEMA
from tests.support import table

KEY = FernetKey(bytes(range(32)))
DAY = date(2024, 4, 7)
USERS = [
    {"id": 1, "updatedAt": "2024-01-01", "firstName": "Old"},
    {
        "id": 1,
        "updatedAt": "2024-02-01",
        "firstName": "Zoë",
        "zipCode": 501,
        "profile": {"gender": "female"},
        "subscription": [
            {"startDate": "2024-01-01", "status": "Active", "amount": "5"},
            {"startDate": "2024-02-01", "status": "Rejected"},
        ],
    },
    {"id": 2, "updatedAt": "2024-02-01", "address": "1 Test Row\nFlat 2"},
    {"id": 10, "updatedAt": "2024-02-01"},
]
MESSAGE_RECORDS = [
    {
        "id": 5,
        "createdAt": "2024-04-02T01:00:00Z",
        "senderId": 1,
        "receiverId": 2,
        "message": "hi",
    },
    {"id": 5, "createdAt": "later", "senderId": 2, "receiverId": 2, "message": ""},
]


def make_config(folder, **overrides):
    return Config.create(str(folder / "open"), str(folder / "closed"), overrides)


def pull(spark, message_status=200):
    """Return a users page, a messages page, a truncated page and a request with no response."""
    fetched_at = datetime(2024, 4, 7, 1, 2, 3, 456789)
    responses = [
        (0, "users", fetched_at, 200, json.dumps(USERS, indent=2)),
        (1, "messages", fetched_at, message_status, json.dumps(MESSAGE_RECORDS)),
        (2, "messages", fetched_at, 200, json.dumps(MESSAGE_RECORDS)[:-3]),
        (3, "messages", fetched_at, None, None),
    ]
    return table(spark, API_RESPONSES_SCHEMA, responses)
