"""Check that streaming jobs return correct results with out-of-order rows and retried batches."""

from collections import Counter
from pathlib import Path

import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql import functions as F

from chatledger.config import Config
from chatledger.model.messages import lag_days, load_messages
from chatledger.model.users import load_user_versions
from chatledger.operators.encryption import decrypt_columns
from chatledger.sources.tables import read_table
from chatledger.statements import load_duckdb_sql
from chatledger.streaming import ingest, patterns, reports
from chatledger.streaming.history import HistoryTable
from chatledger.streaming.job import replay
from tests.sample_keys import CURRENT_KEY
from tests.small_pull import pull
from tests.support import ask, collect_multiset, list_data_files, run_duckdb, stages_run


def make_message_ingest(spark, folder):
    return ingest.MessageIngest(
        spark, Config.create(f"{folder}/a", f"{folder}/b"), CURRENT_KEY
    )


def run_with_failures(make_job, source_dfs, input_dir):
    """Feed the input in three random splits, recreating the job on each run to simulate a restart.

    The first two micro-batches fail after being written, so Spark retries them.
    """

    def run(crashing):
        job = make_job()
        original_store = job.store

        def store_then_fail(batch_df, batch_id):
            original_store(batch_df, batch_id)
            raise RuntimeError("power cut")

        job.store = store_then_fail if crashing else original_store
        reader = job.spark.readStream
        streams = [
            reader.schema(df.schema).parquet(f"{input_dir}/{i}")
            for i, df in enumerate(source_dfs)
        ]
        job.writer(*streams).trigger(availableNow=True).start().awaitTermination()

    for split_index in range(3):
        for source_index, source_df in enumerate(source_dfs):
            split_df = source_df.filter(F.floor(F.rand(seed=1) * 3) == split_index)
            split_df.write.parquet(f"{input_dir}/{source_index}", "append")
        if split_index < 2:
            with pytest.raises(StreamingQueryException, match="power cut"):
                run(crashing=True)
        run(crashing=False)
    return make_job()


def get_expected_rows(data_dir, job):
    return Counter(run_duckdb(data_dir, load_duckdb_sql(job))[1])


@pytest.mark.parametrize(
    "job_class, sources, replayed",
    [
        (ingest.LatestUsers, ["raw_users"], ingest.stream_users_latest),
        (ingest.MessageDeduplicator, ["raw_messages"], ingest.stream_message_dedupe),
        (
            reports.UsersWithoutReceivedMessages,
            ["raw_users", "raw_messages"],
            reports.stream_lonely_users,
        ),
        (patterns.SenderBursts, ["raw_messages"], patterns.stream_sender_bursts),
        (
            patterns.ConversationSessions,
            ["raw_messages"],
            patterns.stream_conversation_sessions,
        ),
        (patterns.QuickReplies, ["raw_messages"], patterns.stream_quick_replies),
    ],
)
def test_handles_out_of_order_rows_and_failures(
    spark, awkward_dir, tmp_path, job_class, sources, replayed
):
    source_dfs = [read_table(spark, awkward_dir, name) for name in sources]
    job = run_with_failures(
        lambda: job_class(spark, f"{tmp_path}/job"), source_dfs, tmp_path
    )
    assert collect_multiset(job.result()) == get_expected_rows(awkward_dir, replayed)


def test_freemium_counts_handle_out_of_order_rows_and_failures(
    spark, awkward_dir, tmp_path
):
    user_versions_df = load_user_versions(spark, awkward_dir)
    job = run_with_failures(
        lambda: reports.FreemiumMessages(spark, f"{tmp_path}/job", user_versions_df),
        [read_table(spark, awkward_dir, "raw_messages")],
        tmp_path,
    )
    assert collect_multiset(job.result()) == get_expected_rows(
        awkward_dir, reports.stream_freemium_messages
    )


def test_late_rows_are_counted_and_routed_to_side_output_once(
    spark, awkward_dir, tmp_path
):
    raw_df = read_table(spark, awkward_dir, "raw_messages")
    job = run_with_failures(
        lambda: reports.MessagesPerDay(spark, f"{tmp_path}/job"), [raw_df], tmp_path
    )
    late_df = load_messages(spark, awkward_dir).filter(lag_days() > 3)
    assert collect_multiset(job.result()) == get_expected_rows(
        awkward_dir, reports.stream_messages_per_day
    )
    assert collect_multiset(
        job.late_rows.read(spark).drop("batch_id")
    ) == collect_multiset(late_df)


def test_ingest_writes_to_all_three_tables_exactly_once(spark, awkward_dir, tmp_path):
    responses_df = read_table(spark, awkward_dir, "api_responses")
    job = run_with_failures(
        lambda: make_message_ingest(spark, tmp_path), [responses_df], tmp_path
    )
    rejected_sql = "FROM responses WHERE endpoint = 'messages' AND outcome <> 'usable'"

    assert collect_multiset(job.result()) == get_expected_rows(
        awkward_dir, ingest.stream_messages_ingest
    )
    decrypted_df = decrypt_columns(job.encrypted.read(), ["message"], [CURRENT_KEY])
    assert collect_multiset(decrypted_df) == collect_multiset(job.readable.read())
    assert collect_multiset(
        job.rejected.read().select("response_id", "body", "reason")
    ) == Counter(ask(awkward_dir, f"SELECT response_id, body, outcome {rejected_sql}"))


def test_retry_completes_partially_committed_batch(spark, awkward_dir, tmp_path):
    job = make_message_ingest(spark, tmp_path)
    batch_df = job.prepare(read_table(spark, awkward_dir, "api_responses"))
    job.store(batch_df, 0)
    for path in list(list_data_files(job.readable.output.path))[::2]:
        path.unlink()
    job.store(batch_df, 0)
    assert collect_multiset(job.result()) == get_expected_rows(
        awkward_dir, ingest.stream_messages_ingest
    )


def test_retried_batch_reads_only_affected_date_partitions(spark, tmp_path):
    job = make_message_ingest(spark, tmp_path)
    job.store(job.prepare(pull(spark)), 0)
    # Write a deliberately corrupt file: reading this partition would fail the batch.
    unrelated_partition = Path(job.readable.output.path, "year=2024/month=01/day=01")
    unrelated_partition.mkdir(parents=True)
    (unrelated_partition / "part-0.parquet").write_text("not a Parquet file")
    job.store(job.prepare(pull(spark)), 0)
    assert job.readable.read().filter("month = '04'").count() == 2


def test_history_lookup_for_late_row_scans_only_nearby_hours(spark, tmp_path):
    history = HistoryTable(spark, str(tmp_path), "at timestamp", "at")
    events_df = spark.range(-700_000, 700_000).select(
        F.timestamp_seconds("id").alias("at")
    )
    history.append(events_df, 0)
    nearby_df = history.near(
        spark.sql("SELECT timestamp_seconds(5) AS at"), reach_seconds=600
    )
    with stages_run(spark) as stages:
        assert collect_multiset(nearby_df.select("hour")) == {
            (hour,): 3600 for hour in (-1, 0, 1)
        }
    assert len(nearby_df.inputFiles()) == 2
    assert sum(stage.inputRecords() for stage in stages) < 60_000


def test_freemium_counts_retain_state_with_no_freemium_users(
    spark, awkward_dir, tmp_path
):
    empty_versions_df = load_user_versions(spark, awkward_dir).limit(0)
    job = reports.FreemiumMessages(spark, str(tmp_path), empty_versions_df)
    assert replay(job, awkward_dir).isEmpty()


def test_running_stream_picks_up_new_files(spark, awkward_dir, tmp_path):
    raw_df = read_table(spark, awkward_dir, "raw_messages")
    input_dir = tmp_path / "inbox"
    input_dir.mkdir()
    job = patterns.ConversationSessions(spark, f"{tmp_path}/job")
    job.sessions.max_changes = 2
    query = job.start(str(input_dir), every="1 second")
    try:
        for month in (2, 3, 1):
            raw_df.filter(F.month("pull_date") == month).write.parquet(
                str(input_dir), "append"
            )
            query.processAllAvailable()
    finally:
        query.stop()
    assert collect_multiset(job.result()) == get_expected_rows(
        awkward_dir, patterns.stream_conversation_sessions
    )
