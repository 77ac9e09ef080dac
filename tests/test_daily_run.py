"""End-to-end tests for the daily run."""

import json
from datetime import date

import pytest
from pyspark.sql import functions as F

from chatledger.config import Config, Report
from chatledger.operators.encryption import decrypt_columns
from chatledger.plans.ingest.bulk import load_user_lines
from chatledger.plans.ingest.pulls import daily_run
from chatledger.plans.ingest.run import NoCompletedRunError, Run, get_last_run_date
from chatledger.plans.quality.published import audit_copies
from chatledger.plans.reports.configured import (
    build_long_table,
    quality_sheet_csv,
    write_sheet,
)
from chatledger.runtime.journal import Journal, RunStopped
from chatledger.sinks.outputs import UnsupportedFormatError
from chatledger.sources.responses import MESSAGES, NoHealthyResponseError
from chatledger.sources.schemas import USER_LINES_SCHEMA
from tests.small_pull import DAY, KEY, USERS, make_config, pull
from tests.support import (
    ask,
    collect_multiset,
    read_csv_lines,
    list_data_files,
    rows,
    settings,
    table,
)

EXPECTED_COUNTS = {
    "user": 3,
    "user_attributes": 3,
    "user_en": 3,
    "user_subscription": 4,
    "msg": 2,
    "msg_en": 2,
}
EXPECTED_OUTPUTS = sorted(
    [
        (name, location, DAY, count)
        for name, count in EXPECTED_COUNTS.items()
        for location in ("recent", "archive")
    ]
    + [("analytics_op", "recent", DAY, 2), ("dq_op", "recent", DAY, 1)]
)


@pytest.fixture(scope="module")
def folder(tmp_path_factory):
    return tmp_path_factory.mktemp("run")


@pytest.fixture(scope="module")
def run(spark, folder):
    """Run the pipeline twice for the same date and return the second run."""
    Run(spark, make_config(folder), DAY).everything(pull(spark), KEY)
    return Run(spark, make_config(folder), DAY).everything(pull(spark), KEY)


def test_rerun_is_idempotent(run):
    assert sorted(rows(run.output_counts())) == EXPECTED_OUTPUTS


def test_each_report_sheet_is_single_sorted_file(run, folder):
    assert read_csv_lines(folder / "open/analytics_op/recent") == [
        [
            "row_no msg_cnt created_at_dt lonely_usr_id actv_sub_cnt freemium_user_id".split(),
            ["1", "1", "2024-04-02", "1", "1", "1"],
            ["2", "1", "", "10", "", ""],
        ]
    ]
    [[_, quality_row]] = read_csv_lines(folder / "open/dq_op/recent")
    assert quality_row == [
        "1",
        "2",
        "5",
        "2",
        "",
        "",
        "2",
        "3",
        "3",
        "2",
        "3",
        "2",
        "3",
    ]


@pytest.mark.parametrize("dataset", ["user", "msg"])
def test_encrypted_copies_have_identical_ciphertext_and_no_plaintext(
    spark, run, folder, dataset
):
    sensitive_columns = run.config.encrypted[dataset]
    encrypted_table = run.tables[f"{dataset}_en"]
    stored_df = spark.read.parquet(str(folder / f"closed/{dataset}_en/recent"))
    assert not set(sensitive_columns) & set(stored_df.columns)
    assert collect_multiset(encrypted_table.read_recent()) == collect_multiset(
        encrypted_table.read_archive()
    )
    assert collect_multiset(
        decrypt_columns(stored_df, sensitive_columns, [KEY])
    ) == collect_multiset(run.tables[dataset].read_recent())


def test_bad_responses_are_quarantined_intact_with_reason(spark, run):
    malformed, unhealthy = rows(pull(spark))[2:]
    assert sorted(rows(run.landing(MESSAGES).rejected())) == [
        (*malformed, "malformed"),
        (*unhealthy, "unhealthy"),
    ]


def test_nothing_is_published_if_one_feed_is_unhealthy(spark, tmp_path):
    with pytest.raises(NoHealthyResponseError, match="messages"):
        Run(spark, make_config(tmp_path), DAY).everything(
            pull(spark, message_status=503), KEY
        )
    assert sorted(path.name for path in tmp_path.glob("*/*")) == ["landing", "runs"]


def test_unhealthy_pull_preserves_previous_run(spark, tmp_path):
    config = make_config(tmp_path)
    Run(spark, config, DAY).tables_only(pull(spark), [MESSAGES])
    published_files = list_data_files(tmp_path / "open/msg")
    with pytest.raises(NoHealthyResponseError):
        Run(spark, config, date(2024, 4, 8)).tables_only(pull(spark, 503), [MESSAGES])
    assert list_data_files(tmp_path / "open/msg") == published_files
    assert get_last_run_date(spark, config) == DAY


def test_invalid_config_fails_fast(spark, tmp_path):
    config = make_config(
        tmp_path, outputs={"dq_op_recent": {"path": "{root}/x", "format": "scroll"}}
    )
    with pytest.raises(UnsupportedFormatError):
        Run(spark, config, DAY)
    with pytest.raises(ValueError, match="apart"):
        Config.create("/data", "/data/encrypted")
    with pytest.raises(ValueError, match="section"):
        make_config(tmp_path, output={})


def test_restart_skips_completed_steps(spark, tmp_path):
    config = make_config(tmp_path)
    subscriptions_dir = tmp_path / "open/user_subscription"
    Run(spark, config, date(2024, 4, 6)).tables_only(pull(spark))
    first_day_files = list_data_files(subscriptions_dir / "archive")

    with pytest.raises(RunStopped):
        Run(spark, config, DAY, "user_subscription_recent").everything(pull(spark), KEY)
    assert list_data_files(subscriptions_dir / "archive") == first_day_files
    with pytest.raises(NoCompletedRunError):
        get_last_run_date(spark, config)
    files_before_restart = list_data_files(subscriptions_dir)

    restarted_run = Run(spark, config, DAY).everything(pull(spark), KEY)
    assert sorted(rows(restarted_run.output_counts())) == EXPECTED_OUTPUTS
    assert files_before_restart.items() < list_data_files(subscriptions_dir).items()
    assert get_last_run_date(spark, config) == DAY


def test_audit_identifies_modified_copy(spark, tmp_path):
    config = make_config(tmp_path, outputs={"msg_recent": {"format": "csv"}})
    attributes_table = (
        Run(spark, config, DAY).everything(pull(spark), KEY).tables["user_attributes"]
    )
    swapped_columns = {"gender": F.col("income"), "income": F.col("gender")}
    attributes_table.archive.write_day(
        attributes_table.read_recent().withColumns(swapped_columns), DAY
    )

    audit_results = rows(audit_copies(spark, config, [KEY]))
    assert len(audit_results) == 12
    assert [row for row in audit_results if not row[3]] == [
        ("user_attributes", "archive", 3, False)
    ]


def test_interrupted_run_restarts_from_scratch_after_another_run(spark, tmp_path):
    executed = []
    for name in ("monday", "monday", "tuesday", "monday"):
        Journal(spark, str(tmp_path), name).step(
            "write", lambda name=name: executed.append(name)
        )
    assert executed == ["monday", "tuesday", "monday"]


def test_reports_support_custom_view_names_and_camel_case_columns(spark, tmp_path):
    config = make_config(
        tmp_path,
        views={"users": "accounts"},
        reporting={"camel_case_columns": True},
        analytics={
            "with_zip": {
                "sql": "SELECT userId FROM accounts WHERE zipCode IS NOT NULL",
                "long": {"user_id": "userId"},
            },
            "dated": {"sql": "SELECT count(startDate) AS n FROM subscriptions"},
        },
    )
    Run(spark, config, DAY).tables_only(pull(spark))
    assert rows(build_long_table(spark, config.analytics)) == [
        ("with_zip", None, 1, None),
        ("dated", None, None, 2),
    ]


def test_long_table_rejects_unmapped_columns(spark):
    with pytest.raises(ValueError, match="colour"):
        build_long_table(spark, {"odd": Report("SELECT 1 AS n, 'red' AS colour")})


def test_multi_partition_report_sheet_is_single_sorted_file(spark, tmp_path):
    reports = {"ids": {"sql": "SELECT id FROM range(50000) ORDER BY id DESC"}}
    config = make_config(
        tmp_path, quality=reports, writer_options={"maxRecordsPerFile": "100"}
    )
    with settings(spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}):
        write_sheet(spark, config, "dq_op")
    [[_, *lines]] = read_csv_lines(tmp_path / "open/dq_op/recent")
    assert lines == [[str(n), str(50_000 - n)] for n in range(1, 50_001)]


def test_report_job_leaves_no_checkpointed_user_data(spark, tiny_dir, tmp_path):
    with settings(spark, {"spark.sql.legacy.setCommandRejectsSparkCoreConfs": "false"}):
        with settings(spark, {"spark.checkpoint.dir": str(tmp_path / "shared")}):
            quality_sheet_csv(spark, tiny_dir, make_config(tmp_path))
    assert [path.suffix for path in list_data_files(tmp_path)] == [".csv"]


def test_bulk_load_parses_valid_lines_and_preserves_rejected_lines(spark, tmp_path):
    lines = [json.dumps(USERS[1]), '{"id": "1"}', ' {"id": 1', " "]
    load_user_lines(
        table(spark, USER_LINES_SCHEMA, list(enumerate(lines))), str(tmp_path)
    )
    [accepted] = spark.read.parquet(str(tmp_path / "accepted")).collect()
    assert (accepted.user_id, accepted.first_name, accepted.zip_code) == (
        1,
        "Zoë",
        "501",
    )
    assert accepted.subscription[1].status == "Rejected"
    assert sorted(rows(spark.read.parquet(str(tmp_path / "rejected")))) == [
        (1, lines[1], "wrong_type"),
        (2, lines[2], "malformed"),
    ]


def test_sample_pull_populates_all_outputs(spark, sample_dir):
    [
        (
            user_count,
            subscription_count,
            message_count,
            duplicate_count,
            lonely_user_count,
        )
    ] = ask(
        sample_dir,
        """WITH kept AS (
               FROM pulled_users QUALIFY updated_at = max(updated_at) OVER (PARTITION BY user_id)
           )
           SELECT count(*), sum(subscription_rows), (SELECT count(*) FROM pulled_messages),
               greatest(
                   len(array(SELECT 1 FROM pulled_messages GROUP BY msg_id HAVING count(*) > 1)),
                   len(array(SELECT 1 FROM kept GROUP BY user_id HAVING count(*) > 1))
               ),
               len(array(SELECT user_id FROM kept EXCEPT SELECT receiver_id FROM pulled_messages))
           FROM kept""",
    )
    counts = {
        (name, location): count
        for name, location, _, count in rows(daily_run(spark, sample_dir))
    }
    assert counts.pop(("analytics_op", "recent")) == lonely_user_count
    assert counts.pop(("dq_op", "recent")) == duplicate_count
    expected = dict(
        zip(
            EXPECTED_COUNTS,
            [user_count] * 3 + [subscription_count] + [message_count] * 2,
            strict=True,
        )
    )
    assert counts == {
        (n, location): expected[n]
        for n in EXPECTED_COUNTS
        for location in ("recent", "archive")
    }
