import hmac
import json
from collections import Counter
from datetime import date

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from chatledger.plans.privacy.erasure import erase
from chatledger.plans.privacy.export import export_user_data
from chatledger.plans.privacy.pseudonyms import pseudonymous_publish
from chatledger.runtime.folders import Folder
from chatledger.sinks.archive import Archive
from chatledger.sinks.outputs import Output
from chatledger.sources.tables import read_table
from tests.awkward_tables import HOT_ID
from tests.sample_keys import PSEUDONYM_KEY
from tests.support import (
    SimulatedCrash,
    ask,
    collect_multiset,
    crash,
    list_data_files,
    rows,
    table,
)


def test_erasure_purges_files_of_emptied_and_partially_expired_partitions(
    spark, tmp_path, monkeypatch
):
    day1, day2, day3 = (date(2024, 1, day) for day in (1, 2, 3))
    erased_rows = [(1, 2, day1), (None, 1, day1), (2, 3, day2)]
    retained_rows = [(3, None, day2), (3, None, day2), (None, None, day3)]
    archive = Archive(spark, Output(str(tmp_path)))
    messages_df = table(
        spark, "a bigint, b bigint, pulled date", erased_rows + retained_rows
    )
    archive.write_days(messages_df, F.col("pulled"))
    with monkeypatch.context() as patch, pytest.raises(SimulatedCrash):
        patch.setattr(Archive, "_empty", crash)
        archive.expire_before(day2)
    unaffected_files = list_data_files(tmp_path / "year=2024/month=01/day=03")
    ids_df = table(spark, "id bigint", [(1,), (2,), (99,)])

    report = sorted(rows(erase(archive, ids_df, ["a", "b"])))
    assert report == [(day1, 2, 2, 0), (day2, 3, 1, 2), (day3, 1, 0, 1)]
    parquet_paths = map(str, tmp_path.rglob("part-*.parquet"))
    assert collect_multiset(
        spark.read.parquet(*parquet_paths).drop("insert_date")
    ) == Counter(retained_rows)
    assert unaffected_files.items() <= list_data_files(tmp_path).items()

    files_before = list_data_files(tmp_path)
    assert sorted(rows(erase(archive, ids_df, ["a", "b"]))) == [
        (day2, 2, 0, 2),
        (day3, 1, 0, 1),
    ]
    assert list_data_files(tmp_path) == files_before


def test_erasure_completes_on_retry_after_crash_following_staging(
    spark, tmp_path, monkeypatch
):
    archive = Archive(spark, Output(str(tmp_path)))
    archive.write_day(spark.range(3), date(2024, 1, 1))
    with monkeypatch.context() as patch, pytest.raises(SimulatedCrash):
        patch.setattr(Archive, "_copy_in", crash)
        erase(archive, spark.range(2), ["id"])
    assert archive.output.read(spark).count() == 3

    erase(archive, spark.range(2), ["id"])
    assert rows(archive.output.read(spark).select("id")) == [(2,)]


@pytest.mark.parametrize(
    "step", [(Archive, "_copy_in"), (Folder, "write_text")], ids=str
)
def test_erasure_purges_rows_staged_by_interrupted_rewrite(
    spark, tmp_path, monkeypatch, step
):
    archive = Archive(spark, Output(str(tmp_path)))
    archive.write_day(spark.range(3), date(2024, 1, 1))
    with monkeypatch.context() as patch, pytest.raises(SimulatedCrash):
        patch.setattr(*step, crash)
        archive.rewrite([date(2024, 1, 1)], archive.read())

    erase(archive, spark.range(2), ["id"])
    arrow_tables = (
        pq.ParquetFile(path).read(["id"]) for path in tmp_path.rglob("part-*.parquet")
    )
    assert [
        value for arrow_table in arrow_tables for value in arrow_table["id"].to_pylist()
    ] == [2]


def export(spark, data_dir, folder):
    user_ids_df = table(spark, "user_id bigint", [(HOT_ID,), (5,), (999,)])
    users_df, messages_df = (
        read_table(spark, data_dir, name) for name in ("raw_users", "raw_messages")
    )
    documents_df = export_user_data(user_ids_df, users_df, messages_df, str(folder))

    section_sources = {
        "versions": (users_df, "id"),
        "sent": (messages_df, "sender_id"),
        "received": (messages_df, "receiver_id"),
    }
    for section, (source_df, user_id_col) in section_sources.items():
        user_records_df = source_df.filter(F.col(user_id_col).isin(HOT_ID, 5))
        expected_df = user_records_df.select(F.col(user_id_col).alias("owner"), "*")
        assert collect_multiset(
            documents_df.select("user_id", F.inline(section))
        ) == collect_multiset(expected_df)
    lines = [
        line
        for path in list_data_files(folder)
        for line in path.read_bytes().splitlines()
    ]
    return Counter(json.loads(line)["user_id"] for line in lines)


def test_export_writes_one_complete_document_per_user(spark, awkward_dir, tmp_path):
    assert export(spark, awkward_dir, tmp_path / "export") == {HOT_ID: 1, 5: 1, 999: 1}


def test_pseudonyms_are_hmacs_and_work_as_join_keys(spark, data_dir, tmp_path):
    def pseudonymize(user_id):
        return hmac.digest(PSEUDONYM_KEY.secret, str(user_id).encode(), "sha256").hex()

    reference_sql = """
        SELECT id, user_id IS NOT NULL, country,
            (SELECT year(min(birth_date)) FROM current_rows WHERE current_rows.user_id = id),
            (SELECT count(*) FROM messages WHERE sender_id = id),
            (SELECT count(*) FROM messages WHERE receiver_id = id),
            (SELECT max(created_at)::DATE FROM messages WHERE sender_id = id)
        FROM (
            SELECT user_id AS id FROM users
            UNION SELECT unnest([sender_id, receiver_id]) FROM messages
        ) LEFT JOIN users ON user_id = id
        WHERE id IS NOT NULL"""
    result_df = pseudonymous_publish(spark, data_dir, folder=str(tmp_path))
    assert collect_multiset(result_df) == Counter(
        (pseudonymize(user_id), *rest)
        for user_id, *rest in ask(data_dir, reference_sql)
    )
    assert [
        spark.read.parquet(str(tmp_path / name)).columns for name in ("user", "msg")
    ] == [
        ["pseudonym", "country", "birth_year"],
        ["sender", "receiver", "created_day"],
    ]
