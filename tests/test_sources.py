"""Tests for malformed JSON and schema mismatches. All test data is synthetic."""

import json
from collections import Counter
from datetime import datetime

import pytest

from chatledger.operators.json_fields import count_json_fields
from chatledger.sources.json_lines import parse_lines
from chatledger.sources.responses import (
    USERS,
    LandingZone,
    classify_responses,
    parse_records,
)
from chatledger.sources.schemas import API_RESPONSES_SCHEMA, USER_RECORD_SCHEMA
from tests.support import collect_multiset, rows, table

WRONG_TYPE_VALUES = [
    7,
    1.5,
    True,
    "",
    "text",
    [],
    [7, {"status": "x"}],
    [[{}], {}],
    {},
    {"a": [{"b": 1}]},
]
RECORD = (
    '{"id": 10, "profile": {"income": 1.5}, "other": [true, "\\u00e9\\n"],'
    ' "subscription": [null, {"status": "a"}]}'
)


def generate_corruptions(text):
    """Return all prefixes of the text, plus single-character deletions, substitutions and insertions."""
    chars = ["", *"{}[]\",:\\/' \t\n0-.e"]
    positions = range(len(text) + 1)
    edits = {
        text[:pos] + char + text[pos + n :]
        for pos in positions
        for char in chars
        for n in (0, 1)
    }
    return sorted(edits | {text[:pos] for pos in positions})


def try_parse_json(text):
    try:
        return json.loads(text)
    except ValueError:
        return None


def landed(spark, responses, folder):
    landing_zone = LandingZone(spark, str(folder), USERS)
    landing_zone.write(responses)
    return landing_zone.records()


def parsed_in_place(spark, responses, folder):
    return parse_records(classify_responses(responses), USERS)


@pytest.mark.parametrize("read", [landed, parsed_in_place])
def test_type_mismatch_preserves_record_and_other_fields(spark, tmp_path, read):
    records = [
        {"city": "before", field: value, "email": f"{field} {index}"}
        for field in ("id", "zipCode", "profile", "subscription")
        for index, value in enumerate(WRONG_TYPE_VALUES)
    ]
    responses_df = table(
        spark,
        API_RESPONSES_SCHEMA,
        [(1, "users", datetime(2024, 4, 1), 200, json.dumps(records))],
    )
    result_df = read(spark, responses_df, tmp_path).select("id", "city", "email")
    assert collect_multiset(result_df) == Counter(
        (7 if record["email"] == "id 0" else None, "before", record["email"])
        for record in records
    )


def from_lines(spark, responses, folder):
    lines_df = responses.selectExpr("substring(body, 2, length(body) - 2) AS text")
    return parse_lines(lines_df, "text", USER_RECORD_SCHEMA).select("record.*")


@pytest.mark.parametrize("read", [landed, parsed_in_place, from_lines])
def test_all_loaders_preserve_numeric_literals(spark, tmp_path, read):
    numbers = ["12345678.90", "52000.50", "-0.10", "1E5", "1.5e-7", "7", "9" * 30]
    city = '": 1.50 \\' * 20_000
    records = (
        f'{{"city": {json.dumps(city)}, "profile": {{"income": {n}}}}}' for n in numbers
    )
    pages = [
        (0, "users", datetime(2024, 4, 1), 200, f"[{record}]") for record in records
    ]
    result_df = read(spark, table(spark, API_RESPONSES_SCHEMA, pages), tmp_path)
    assert collect_multiset(result_df.select("profile.income", "city")) == Counter(
        (n, city) for n in numbers
    )


def test_body_with_injected_end_sentinel_is_malformed(spark):
    page = (
        0,
        "users",
        datetime(2024, 4, 1),
        200,
        '[{"id":1}],[{"_end_of_text":"x"}]] garbage',
    )
    assert (
        classify_responses(table(spark, API_RESPONSES_SCHEMA, [page])).first().outcome
        == "malformed"
    )


def test_corrupted_body_is_valid_iff_it_parses_as_array_of_objects(spark, tmp_path):
    def count_records(body):
        value = try_parse_json(body)
        is_valid = isinstance(value, list) and all(
            isinstance(item, dict) for item in value
        )
        return len(value) if is_valid else None

    expected = {
        body: count_records(body) for body in generate_corruptions(f"[{RECORD}, {{}}]")
    }
    pages = [
        (n, "users", datetime(2024, 4, 1), 200, body) for n, body in enumerate(expected)
    ]
    responses_df = table(spark, API_RESPONSES_SCHEMA, pages)
    assert (
        dict(rows(classify_responses(responses_df).select("body", "record_cnt")))
        == expected
    )
    assert len(rows(landed(spark, responses_df, tmp_path))) == sum(
        filter(None, expected.values())
    )


def test_corrupted_line_outcome_matches_strict_parser(spark):
    def classify_line(line):
        value = try_parse_json(line)
        if not isinstance(value, dict):
            return "malformed" if line.strip() else "blank"
        matches_schema = (
            type(value.get("id", 0)) is int
            and isinstance(value.get("profile"), dict | None)
            and all(
                isinstance(item, dict | None) for item in value.get("subscription", [])
            )
        )
        return "ok" if matches_schema else "wrong_type"

    lines = generate_corruptions(RECORD)
    parsed_df = parse_lines(
        table(spark, "text string", zip(lines)), "text", USER_RECORD_SCHEMA
    )
    assert dict(rows(parsed_df.select("text", "outcome"))) == {
        line: classify_line(line) for line in lines
    }


def test_fields_are_counted_at_any_depth(spark):
    body = '[{"a": [[1, "1"], {"b": null}], "": true}, {"a": %s}]' % ("9" * 5000)
    counts_df = count_json_fields(
        table(spark, "body string, label string", [(body, None)]), "body"
    )
    assert sorted(row[1:] for row in rows(counts_df)) == [
        ("", "boolean", 1),
        ("a", "array", 1),
        ("a", "number", 1),
        ("a[]", "array", 1),
        ("a[]", "object", 1),
        ("a[].b", "null", 1),
        ("a[][]", "number", 1),
        ("a[][]", "string", 1),
    ]
