"""End-to-end tests for every CLI command, from arguments to output files. Uses dummy keys."""

import base64
import json
from collections import Counter
from datetime import datetime

import pytest
from pyspark.errors import PySparkException
from pyspark.sql import functions as F

from chatledger import catalog, cli
from chatledger.functions.fernet import FernetKey
from chatledger.keys import CURRENT_KEY_ENV_VAR
from chatledger.runtime import session
from chatledger.sources.tables import read_table
from chatledger.statements import load_duckdb_sql
from tests.small_pull import KEY, MESSAGE_RECORDS, USERS
from tests.support import (
    ask,
    collect_multiset,
    read_csv_lines,
    rows,
    run_duckdb,
    write_tables,
)

ROOT_ARGS = "--root {0}/open --protected-root {0}/closed"
DAILY_RUN_COMMAND = f"daily-run --json {{0}}/users.json {{0}}/messages.json --key-file {{0}}/key {ROOT_ARGS}"


@pytest.fixture
def command(spark, tmp_path, monkeypatch):
    """Return a CLI runner using the test session; ``{0}`` expands to a directory of sample data."""
    monkeypatch.setattr(session, "build_session", lambda name: spark)
    (tmp_path / "users.json").write_text(json.dumps(USERS, indent=2))
    (tmp_path / "messages.json").write_text(json.dumps(MESSAGE_RECORDS))
    for name, key in {"key": KEY, "other-key": FernetKey(b"k" * 32)}.items():
        (tmp_path / name).write_bytes(base64.urlsafe_b64encode(key.secret) + b"\n")
    return lambda command_line: cli.main(command_line.format(tmp_path).split())


def test_lists_and_describes_jobs(command, capsys):
    command("list")
    assert len(capsys.readouterr().out.splitlines()) == len(catalog.jobs())
    command("describe users_encrypt_publish")
    description = capsys.readouterr().out
    assert (
        "--set run_date=2024-03-31" in description and "--set key=FILE" in description
    )


def test_job_writes_sorted_output(command, tiny_dir, tmp_path):
    command(f"job messages_per_day --data {tiny_dir} --out {{0}}/out --format csv")
    actual = [
        tuple(line) for lines in read_csv_lines(tmp_path / "out") for line in lines[1:]
    ]
    expected_sql = "FROM daily_counts ORDER BY msg_cnt DESC, created_at_dt NULLS LAST"
    assert actual == [
        (str(day or ""), str(count)) for day, count in ask(tiny_dir, expected_sql)
    ]


def test_job_accepts_run_date_key_and_output_roots(spark, command, tiny_dir, tmp_path):
    job_args = "--set run_date=2025-01-02 --set key={0}/key"
    command(f"job messages_encrypt_publish --data {tiny_dir} {job_args} {ROOT_ARGS}")
    partition_path = "{0}/closed/msg_en/archive/year=2025/month=01/day=02"
    command(
        f"decrypt {partition_path} --columns message --key-files {{0}}/key --out {{0}}/plain"
    )
    decrypted_df = spark.read.parquet(str(tmp_path / "plain")).select("message")
    assert collect_multiset(decrypted_df) == Counter(
        ask(tiny_dir, "SELECT message FROM messages")
    )


def test_job_exits_when_key_is_missing(command, tiny_dir, monkeypatch):
    monkeypatch.delenv(CURRENT_KEY_ENV_VAR)
    with pytest.raises(SystemExit, match=CURRENT_KEY_ENV_VAR):
        command(f"job messages_decrypt --data {tiny_dir}")


@pytest.mark.parametrize(
    "line, complaint",
    [
        ("job top_senders_by_country --data x --set colour=red", "colour"),
        ("job top_senders_by_country --data x --set places=many", "places"),
        (f"job lonely_users --data x {ROOT_ARGS}", "no configuration"),
        ("job messages_decrypt --data x --set keys={0}/users.json", "Fernet key"),
        (f"audit --key-file {{0}}/key {ROOT_ARGS}", "finish a daily run"),
        (f"rollback --to 2024-04-06 {ROOT_ARGS}", "not in the archives"),
        ("stream lonely-users --inbox a --folder {0}/job", "raw_users, raw_messages"),
        ("stream quick-replies --inbox a", "--folder"),
    ],
)
def test_invalid_arguments_exit_with_error_message(command, line, complaint):
    with pytest.raises(SystemExit, match=complaint):
        command(line)


def test_daily_run_accepts_json_files_and_custom_reports(command, tmp_path):
    custom_config = '[quality.size]\nsql = "SELECT count(*) AS user_cnt FROM users"'
    (tmp_path / "own.toml").write_text(custom_config)
    command(f"{DAILY_RUN_COMMAND} --date 2024-04-07 --config {{0}}/own.toml")
    assert read_csv_lines(tmp_path / "open/dq_op/recent") == [
        [["row_no", "user_cnt"], ["1", "3"]]
    ]


def test_erasure_applies_consistently_to_all_published_copies(spark, command, tmp_path):
    for run_date in ("2024-04-07", "2024-04-06"):
        command(f"{DAILY_RUN_COMMAND} --date {run_date}")
    write_tables(tmp_path, privacy_requests=[(1, 1, "erase", datetime(2024, 4, 8))])
    command(f"erase --data {{0}} {ROOT_ARGS}")

    def count_stored_ids(pattern, column):
        files = map(str, tmp_path.glob(f"*/{pattern}/**/part-*.parquet"))
        return collect_multiset(spark.read.schema(f"{column} bigint").parquet(*files))

    # Each table has a recent copy and two daily archive partitions.
    assert count_stored_ids("user*", "user_id") == {(2,): 4 * 3, (10,): 4 * 3}
    assert count_stored_ids("msg*", "sender_id") == {(2,): 2 * 3}
    recent_df = spark.read.parquet(str(tmp_path / "open/msg/recent"))
    assert rows(recent_df.select("insert_date", "day")) == [("20240406", "06")]

    command(f"audit --key-file {{0}}/key {ROOT_ARGS}")
    with pytest.raises(SystemExit, match="differ"):
        command(f"audit --key-file {{0}}/other-key {ROOT_ARGS}")


def test_rotated_table_decrypts_only_with_new_key(spark, command, tiny_dir, tmp_path):
    command(
        f"job users_encrypt_publish --data {tiny_dir} --set key={{0}}/key {ROOT_ARGS}"
    )
    column_args = "--columns first_name last_name address"
    key_args = "--key-files {0}/key --new-key-file {0}/other-key"
    command(
        f"rotate-key {{0}}/closed/user_en/recent {column_args} {key_args} --out {{0}}/new"
    )

    decrypt_command = f"decrypt {{0}}/new/table=rotated {column_args} --key-files"
    with pytest.raises(PySparkException, match="no key opens"):
        command(f"{decrypt_command} {{0}}/key --out {{0}}/refused")
    command(f"{decrypt_command} {{0}}/other-key --out {{0}}/plain")
    decrypted_df = spark.read.parquet(str(tmp_path / "plain")).select(
        "last_name", "address"
    )
    assert collect_multiset(decrypted_df) == Counter(
        ask(tiny_dir, "SELECT last_name, address FROM current_rows")
    )


@pytest.mark.parametrize(
    "kind, source, expected",
    [
        ("users", "raw_users", "SELECT user_id, updated_at, email FROM current_rows"),
        ("subscriptions", "raw_users", "SELECT user_id, updated_at FROM current_rows"),
        ("messages", "raw_messages", "SELECT msg_id FROM messages"),
        (
            "daily-counts",
            "raw_messages",
            "SELECT msg_cnt, created_at_dt FROM daily_counts",
        ),
    ],
)
def test_batch_merge_is_idempotent(
    spark, command, tiny_dir, tmp_path, kind, source, expected
):
    raw_df = read_table(spark, tiny_dir, source)
    is_early = F.month("pull_date") == 1
    raw_df.filter(is_early).write.parquet(str(tmp_path / "early"))
    raw_df.filter(~is_early).write.parquet(str(tmp_path / "late"))
    for name, output_args in [("late", ""), ("early", ""), ("late", "--out {0}/out")]:
        command(
            f"merge {kind} --delivery {{0}}/{name} --name {name} --folder {{0}}/stored {output_args}"
        )

    merged_df = spark.read.parquet(str(tmp_path / "out"))
    columns = expected.removeprefix("SELECT ").partition(" FROM")[0].split(", ")
    assert set(rows(merged_df.select(columns))) == {
        r for r in ask(tiny_dir, expected) if r[0]
    }


def test_stream_resumes_with_new_input_files(spark, command, tiny_dir, tmp_path):
    stream_command = (
        "stream lonely-users --inbox {0}/raw_users {0}/raw_messages --folder {0}/job"
    )
    for months, output_args in [([3], ""), ([1, 2], "--out {0}/out")]:
        for name in ("raw_users", "raw_messages"):
            batch_df = read_table(spark, tiny_dir, name).filter(
                F.month("pull_date").isin(months)
            )
            batch_df.write.parquet(str(tmp_path / name), "append")
        command(f"{stream_command} {output_args}")
    _, expected = run_duckdb(
        tiny_dir, load_duckdb_sql(catalog.jobs()["stream_lonely_users"])
    )
    assert collect_multiset(spark.read.parquet(str(tmp_path / "out"))) == Counter(
        expected
    )
