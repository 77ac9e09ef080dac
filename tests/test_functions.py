import itertools
import re
from datetime import date, datetime, timedelta
from decimal import Decimal

from pyspark.sql import functions as F

from chatledger.functions.json_shape import is_json_object, json_object_count
from chatledger.functions.text import email_domain, parse_amount
from chatledger.functions.times import (
    from_utc_clock,
    parse_instant,
    utc_day,
    utc_month,
    utc_week,
)
from tests.awkward_tables import BAD_BODIES, UNPARSEABLE_TIMESTAMPS
from tests.support import rows, table


def assert_maps(spark, function, expected, data_type="string"):
    input_df = table(spark, f"value {data_type}", [(value,) for value in expected])
    assert dict(rows(input_df.select("value", function(F.col("value"))))) == expected


def test_supported_timestamp_formats_parse_to_utc(spark):
    timestamp = datetime(2024, 2, 3, 4, 5, 6)
    expected = {
        "2024-02-03T04:05:06Z": timestamp,
        "2024-02-03 04:05:06": timestamp,
        "2024-02-03T09:35:06+05:30": timestamp,
        "2024-02-03T09:35:06+0530": timestamp,
        "2024-02-02T20:05:06-08": timestamp,
        "2024-02-03T04:05:06.789Z": timestamp.replace(microsecond=789000),
        "2024-02-03T04:05:06.123456789": timestamp.replace(microsecond=123456),
        "2024-02-03T04:05": timestamp.replace(second=0),
        "2024-02-03T05:05+01:00": timestamp.replace(second=0),
        "2024-02-03": datetime(2024, 2, 3),
        "1944-01-01T00:00:00.000825Z": datetime(1944, 1, 1, 0, 0, 0, 825),
        "2024-03-10 02:30:00": datetime(2024, 3, 10, 2, 30),
    }
    assert_maps(spark, parse_instant, expected)


def test_unsupported_timestamps_parse_to_null(spark):
    texts = [
        *UNPARSEABLE_TIMESTAMPS,
        "now",
        "2024-02-03\n",
        "2024-02-03T04:05:06 Europe/Paris",
    ]
    assert_maps(spark, parse_instant, dict.fromkeys(texts))


def test_mutated_iso_timestamps_match_reference_parser(spark):
    iso_timestamp = "2024-11-13T14:15:16.789Z"
    substitutions = list(itertools.product(range(len(iso_timestamp)), " +-:.1TZN"))
    texts = {
        "".join(dict(pair).get(i, char) for i, char in enumerate(iso_timestamp))
        for pair in itertools.combinations_with_replacement(substitutions, 2)
    }

    def parse_strict(text):
        offset_pattern = r"Z|[+-](0\d|1[0-8])([0-5]\d)?"
        if not re.fullmatch(
            rf"\d{{4}}-\d\d-\d\d[T ]\d\d:\d\d:\d\d(\.\d+)?({offset_pattern})?", text
        ):
            return None
        timestamp = datetime.fromisoformat(text)
        return timestamp.replace(tzinfo=None) - (timestamp.utcoffset() or timedelta())

    assert_maps(spark, parse_instant, {text: parse_strict(text) for text in texts})


def test_date_truncation_uses_utc_before_and_after_epoch(spark):
    def truncate_to_periods(timestamp):
        return F.array(utc_day(timestamp), utc_week(timestamp), utc_month(timestamp))

    expected = {
        datetime(2024, 4, 1): (date(2024, 4, 1), date(2024, 4, 1), date(2024, 4, 1)),
        datetime(1969, 12, 31, 23, 59, 59, 999999): (
            date(1969, 12, 31),
            date(1969, 12, 29),
            date(1969, 12, 1),
        ),
    }
    assert_maps(spark, truncate_to_periods, expected, "timestamp")


def test_from_utc_clock_handles_session_timezone_dst_gap(spark):
    dst_gap_time = datetime(2024, 3, 10, 2, 30, 0, 1)
    assert_maps(
        spark, from_utc_clock, {dst_gap_time: dst_gap_time, None: None}, "timestamp_ntz"
    )


def test_email_domain(spark):
    expected = {
        "a@company.com": "company",
        "a@telecom.com": "telecom",
        "a@x.org": "x.org",
        "a@foo.com.au": "foo",
        "a@X.COM ": "X.COM ",
        "a@b@c.com": "b",
        "a@": "",
        "noat": None,
        "": None,
        None: None,
    }
    assert_maps(spark, email_domain, expected)


def test_parse_amount_accepts_only_plain_decimals(spark):
    valid = {text: Decimal(text) for text in ["0", "-3", "7.5", "999999999999.99"]}
    invalid = [
        "",
        "n/a",
        "24,50",
        "$5",
        "1.234",
        "1e3",
        " 5",
        "5\n",
        "+5",
        "5.",
        "1" * 13,
        None,
    ]
    assert_maps(spark, parse_amount, valid | dict.fromkeys(invalid))


def test_json_object_count_requires_valid_array_of_objects(spark):
    valid = {"[]": 0, " [ {} ,\n{} ] ": 2, '[{"a": 1, "a": [{}]}]': 1}
    invalid = [*BAD_BODIES, "[{}]]", "[{}],[{}]", "[{}],[]]", "[{},]"]
    invalid += ['[{"a": NaN}]', '[{"a": "x\ny"}]']
    assert_maps(spark, json_object_count, valid | dict.fromkeys(invalid))


def test_is_json_object_requires_single_valid_object(spark):
    invalid = [
        None,
        "",
        "null",
        "1",
        '"{}"',
        "[{}]",
        "{",
        "{}]",
        "{},{}",
        "{} {}",
        "{a: 1}",
    ]
    expected = {"{}": True, ' {"a": [1]} ': True} | dict.fromkeys(invalid, False)
    assert_maps(spark, is_json_object, expected)
