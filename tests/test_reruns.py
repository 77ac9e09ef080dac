"""Tests that reruns, restarts, quality gates and rollbacks cause no unintended data loss."""

import json
from collections import Counter
from dataclasses import replace
from datetime import date, datetime

import pytest

from chatledger.functions.fernet import FernetKey
from chatledger.plans.ingest.gate import QualityThresholds, quality_gated_publish
from chatledger.plans.ingest.run import Run, get_last_run_date
from chatledger.plans.privacy.erasure import erase_published
from chatledger.plans.quality.published import audit_copies
from chatledger.plans.upkeep.rollback import (
    MissingArchivePartitionError,
    recent_rollback,
    roll_back,
)
from chatledger.runtime.journal import RunStopped
from chatledger.sources.responses import MESSAGES, NoHealthyResponseError
from chatledger.sources.schemas import API_RESPONSES_SCHEMA
from chatledger.streaming.ingest import MessageIngest
from tests.small_pull import DAY, KEY, MESSAGE_RECORDS, USERS, make_config, pull
from tests.support import (
    collect_multiset,
    read_csv_lines,
    list_data_files,
    rows,
    table,
    write_tables,
)

DAY_BEFORE = date(2024, 4, 6)


def page(response_id, endpoint, day, records):
    return response_id, endpoint, datetime(2024, 4, day), 200, json.dumps(records)


def test_restart_with_different_responses_publishes_new_data(spark, tmp_path):
    config = make_config(tmp_path)
    with pytest.raises(RunStopped):
        Run(spark, config, DAY, "msg_recent").tables_only(pull(spark), [MESSAGES])
    run = Run(spark, config, DAY).tables_only(
        pull(spark).union(pull(spark)), [MESSAGES]
    )
    assert [count for *_, count in rows(run.output_counts())] == [4, 4]


def test_restart_with_new_key_reencrypts_all_copies(spark, tmp_path):
    config = make_config(tmp_path)
    new_test_key = FernetKey(b"k" * 32)
    with pytest.raises(RunStopped):
        Run(spark, config, DAY, "msg_en_recent").everything(pull(spark), KEY)
    Run(spark, config, DAY).everything(pull(spark), new_test_key)
    assert all(
        matches for *_, matches in rows(audit_copies(spark, config, [new_test_key]))
    )


def test_retry_without_healthy_responses_preserves_landed_data(spark, tmp_path):
    successful_run = Run(spark, make_config(tmp_path), DAY).tables_only(
        pull(spark), [MESSAGES]
    )
    with pytest.raises(NoHealthyResponseError):
        Run(spark, make_config(tmp_path), DAY).tables_only(pull(spark, 503), [MESSAGES])
    assert successful_run.landing(MESSAGES).records().count() == 2


def test_streamed_messages_survive_batch_run_but_not_erasure(spark, tmp_path):
    config = make_config(tmp_path)
    stream = MessageIngest(spark, config, KEY)
    stream.store(stream.prepare(pull(spark).union(pull(spark))), 0)
    Run(spark, config, DAY).tables_only(pull(spark), [MESSAGES])
    assert stream.result().count() == 4
    erase_published(config, spark.range(1, 2))
    assert stream.result().count() == stream.encrypted.read().count() == 2


def test_erasure_preserves_other_recent_rows_after_archive_partition_expires(
    spark, tmp_path
):
    config = make_config(tmp_path)
    messages = (
        Run(spark, config, DAY).tables_only(pull(spark), [MESSAGES]).tables["msg"]
    )
    messages.archive.expire_before(date(2025, 1, 1))
    report_df = erase_published(config, spark.range(1, 2))
    assert rows(report_df) == [("msg", "recent", "20240407", 2, 1, 1)]
    assert rows(messages.read_recent().select("sender_id")) == [(2,)]


def test_rollback_restores_recent_tables_without_modifying_archives(spark, tmp_path):
    config = make_config(tmp_path)
    first_run_tables = (
        Run(spark, config, DAY_BEFORE).everything(pull(spark), KEY).tables
    )
    expected = {
        name: collect_multiset(table.read_recent())
        for name, table in first_run_tables.items()
    }
    Run(spark, config, DAY).everything(pull(spark).union(pull(spark)), KEY)
    files_before = list_data_files(tmp_path)

    with pytest.raises(MissingArchivePartitionError):
        roll_back(spark, config, date(2024, 4, 5))
    assert (
        list_data_files(tmp_path) == files_before
        and get_last_run_date(spark, config) == DAY
    )

    roll_back(spark, replace(config, row_numbers=False), DAY_BEFORE)
    assert {
        name: collect_multiset(table.read_recent())
        for name, table in first_run_tables.items()
    } == expected
    archive_files = {
        item for item in files_before.items() if "archive" in item[0].parts
    }
    assert archive_files < list_data_files(tmp_path).items()
    assert get_last_run_date(spark, config) == DAY_BEFORE
    [[header, *lines]] = read_csv_lines(tmp_path / "open/analytics_op/recent")
    assert header[0] == "msg_cnt"
    assert lines == [["1", "2024-04-02", "1", "1", "1"], ["1", "", "10", "", ""]]


def test_recent_rollback_reports_counts_for_every_recent_output(spark, tmp_path):
    new_users = [{"id": 11, "updatedAt": "2024-04-07"}]
    pages = [
        (0, "users", 6, USERS),
        (1, "messages", 6, MESSAGE_RECORDS),
        (2, "users", 7, new_users),
    ]
    data_dir = write_tables(tmp_path, api_responses=[page(*args) for args in pages])
    actual = {row[0]: row[1:] for row in rows(recent_rollback(spark, data_dir))}
    assert actual.pop("dq_op")[3].startswith("null_zip_cnt,msg_id,dup_msg_id_cnt,")
    assert actual == {
        **dict.fromkeys(
            ["user", "user_attributes", "user_en"], (4, 3, "20240406", None)
        ),
        **dict.fromkeys(["msg", "msg_en"], (2, 2, "20240406", None)),
        "user_subscription": (5, 4, "20240406", None),
        "analytics_op": (
            3,
            2,
            None,
            "msg_cnt,created_at_dt,lonely_usr_id,actv_sub_cnt,freemium_user_id",
        ),
    }


def test_quality_check_fails_only_above_threshold_or_on_empty_table(spark):
    user_schema = (
        "user_id bigint, zip_code string, city string, address string, country string"
    )
    users = [
        (n or 1, None if n < 3 else "", None if n < 4 else "", "", "")
        for n in range(10)
    ]
    tables = {
        "user": table(spark, user_schema, users),
        "user_attributes": table(spark, "gender string, income string", [("", "")]),
        "user_subscription": table(spark, "amount string, status string", []),
        "msg": table(spark, "msg_id bigint", [(None,), (None,), (1,)]),
    }
    failed_checks, row_counts = QualityThresholds(30, 20).check(tables)
    assert failed_checks == [
        "dup_msg_id_cnt",
        "null_city_cnt",
        "null_subs_amt_cnt",
        "null_subs_status_cnt",
    ]
    assert row_counts == {
        "user": 10,
        "user_attributes": 1,
        "user_subscription": 0,
        "msg": 3,
    }


def test_quality_gate_serves_last_good_run_until_later_run_passes(spark, tmp_path):
    user = dict.fromkeys(["zipCode", "city", "address", "country"], "made up") | {
        "id": 1,
        "updatedAt": "2024-01-01",
        "profile": {"gender": "", "income": 1},
        "subscription": [{"amount": 1, "status": "Active"}],
    }
    pages = [page(0, "users", 1, [user]), page(1, "messages", 2, [{"id": 0}])]
    pages += [page(2, "messages", 3, [{"id": 0}])]
    pages += [page(3, "messages", 4, [{"id": n} for n in range(1, 30)])]
    assert rows(
        quality_gated_publish(spark, write_tables(tmp_path, api_responses=pages))
    ) == [
        (date(2024, 4, 1), 1, 0, ("dup_msg_id_cnt",), False, None, 0),
        (date(2024, 4, 2), 1, 1, (), True, "20240402", 1),
        (date(2024, 4, 3), 1, 2, ("dup_msg_id_cnt",), False, "20240402", 0),
        (date(2024, 4, 4), 1, 31, (), True, "20240404", 31),
    ]


def test_configured_extra_fields_are_published_to_their_tables(spark, tmp_path):
    extra_fields = {
        "appVersion": "text",
        "device": {"build": "integer"},
        "profile": {"smoker": "boolean"},
        "subscription": {"coupon": "text"},
    }
    # Every extra field in the second record has the wrong data type or name casing.
    body = """[
        {"id": 1, "updatedAt": "2024-01-01", "appVersion": 1.50, "device": {"build": 7}, "x": 1,
         "profile": {"smoker": false}, "subscription": [{"coupon": 20}, null]},
        {"id": 2, "updatedAt": "2024-01-01", "appVersion": true,
         "device": {"Build": 7, "build": "7"},
         "profile": {"smoker": "true", "gender": "f"}, "subscription": [{"coupon": {}}]}
    ]"""
    pages = [
        (0, "users", datetime(2024, 4, 7), 200, body),
        page(1, "messages", 7, MESSAGE_RECORDS),
    ]
    config = make_config(tmp_path, extra_fields={"users": extra_fields})
    tables = (
        Run(spark, config, DAY)
        .tables_only(table(spark, API_RESPONSES_SCHEMA, pages))
        .tables
    )

    def collect_published(name, *columns):
        return collect_multiset(tables[name].read_archive().select("user_id", *columns))

    assert "x" not in tables["user"].read_recent().columns
    assert collect_published("user", "app_version", "device_build") == Counter(
        [(1, "1.50", 7), (2, None, None)]
    )
    assert collect_published("user_attributes", "gender", "smoker") == Counter(
        [(1, None, False), (2, "f", None)]
    )
    assert collect_published("user_subscription", "coupon") == Counter(
        [(1, "20"), (1, None), (2, None)]
    )
    with pytest.raises(ValueError, match="device.build"):
        make_config(tmp_path, extra_fields={"users": {"device": {"build": "float"}}})
