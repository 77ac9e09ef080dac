import itertools
from collections import Counter
from datetime import date, datetime
from pathlib import Path

import pytest
from pyspark.errors import PySparkException
from pyspark.sql import functions as F

from chatledger.plans.upkeep.archives import maintain_archive
from chatledger.runtime.folders import Folder
from chatledger.runtime.scratch import Scratch, get_scratch_root, new_scratch_path
from chatledger.sinks.archive import Archive, archive_day
from chatledger.sinks.keyed_table import TOMBSTONE_COLUMN, KeyedTable
from chatledger.sinks.outputs import Output, UnsupportedFormatError
from chatledger.sinks.publication import Publication
from tests.support import (
    NO_BROADCAST_CONF,
    SimulatedCrash,
    collect_multiset,
    crash,
    list_data_files,
    rows,
    settings,
    stages_run,
    table,
)

DAYS = [date(2024, 1, 31), date(2024, 2, 1), date(2024, 2, 2)]


def test_csv_round_trip_preserves_special_characters(spark, tmp_path):
    tokens = ["", " ", ",", '"', "\\", "\n", "\r", "\t", "#", "null", "é", "﻿", "\0"]
    values = [
        None,
        *{"".join(combo) for combo in itertools.product(tokens, repeat=3)},
        "x" * 200_000,
    ]
    timestamp = datetime(1944, 1, 1, 0, 0, 0, 825)
    source_df = table(
        spark, "a string, at timestamp, b string", [(v, timestamp, v) for v in values]
    )
    output = Output(str(tmp_path), "csv")
    output.write(source_df)
    assert collect_multiset(output.read(spark, source_df.schema)) == collect_multiset(
        source_df
    )


def test_explicit_write_mode_and_options_override_config(spark, tmp_path):
    output = Output(str(tmp_path), options={"compression": "gzip"})
    output.write(spark.range(0, 2, 1, 1))
    output.write(spark.range(2, 3, 1, 1), "append", {"compression": "zstd"})
    assert sorted(rows(output.read(spark))) == [(0,), (1,), (2,)]
    assert {path.suffixes[0] for path in list_data_files(tmp_path)} == {".gz", ".zstd"}


def test_unsupported_format_raises_without_writing(spark, tmp_path):
    with pytest.raises(UnsupportedFormatError):
        Output(str(tmp_path / "out"), "scroll").write(spark.range(1))
    assert not list(tmp_path.iterdir())


@pytest.mark.parametrize("file_format", ["parquet", "csv"])
def test_publish_overwrites_recent_table_and_one_archive_partition(
    spark, tmp_path, file_format
):
    root = Output(str(tmp_path), file_format)

    def publish(row_count, day):
        outputs = root.child("recent"), root.child("archive")
        return Publication(spark.range(row_count), *outputs, day).write()

    publish(1, DAYS[0])
    first_day_files = list_data_files(tmp_path / "archive")
    publish(5, DAYS[1])
    publication = publish(2, DAYS[1])

    expected = [(i, "20240201", "2024", "02", "01") for i in range(2)]
    assert (
        sorted(rows(publication.read_recent()))
        == sorted(rows(publication.read_archive()))
        == expected
    )
    assert (
        list_data_files(tmp_path / "archive/year=2024/month=01/day=31")
        == first_day_files
    )
    second_day_output = root.child("archive/year=2024/month=02/day=01")
    assert second_day_output.read(spark).columns == ["id", "insert_date"]
    assert publish(0, DAYS[1]).archive.read().count() == 1


@pytest.mark.parametrize(
    "tasks, day_number",
    [(8, "id div 200"), (8, "id % 4"), (1, "id % 4")],
    ids=["in order", "scattered", "small"],
)
def test_backfill_writes_few_files_per_partition(spark, tmp_path, tasks, day_number):
    archive = Archive(spark, Output(str(tmp_path)))
    partition_date = F.date_add(F.lit(DAYS[0]), F.expr(day_number).cast("int"))
    archive.backfill(spark.range(0, 800, 1, tasks), partition_date)
    assert (
        list(collect_multiset(archive.read().select("insert_date")).values())
        == [200] * 4
    )
    assert len(list_data_files(tmp_path)) <= 8


@pytest.fixture
def fragmented(spark, tmp_path):
    """Return an archive with three daily partitions, each with twelve rows across four files."""
    archive = Archive(spark, Output(str(tmp_path)))
    for _ in range(4):
        archive.write_days(
            spark.range(9), F.lit(DAYS)[(F.col("id") % 3).cast("int")], append=True
        )
    return archive


def reopen_archive(archive):
    return Archive(archive.spark, archive.output)


def test_maintenance_expires_and_compacts_partitions(fragmented):
    retained_rows = collect_multiset(fragmented.read().filter(archive_day() >= DAYS[1]))
    assert rows(maintain_archive(reopen_archive(fragmented), DAYS[1])) == [
        (DAYS[0], "expired", 12, 0, 4, 0),
        (DAYS[1], "kept", 12, 12, 4, 1),
        (DAYS[2], "kept", 12, 12, 4, 1),
    ]
    assert collect_multiset(reopen_archive(fragmented).read()) == retained_rows
    spark_reader = fragmented.spark.read.schema(fragmented.schema)
    assert (
        collect_multiset(spark_reader.parquet(fragmented.output.path)) == retained_rows
    )

    files_before = list_data_files(fragmented.output.path)
    maintain_archive(reopen_archive(fragmented), DAYS[1])
    assert list_data_files(fragmented.output.path) == files_before


def test_expired_or_missing_partition_reads_as_empty(fragmented):
    fragmented.expire_before(DAYS[1])
    days = [DAYS[0], DAYS[1], date(2030, 1, 1)]
    assert [reopen_archive(fragmented).read_day(day).count() for day in days] == [
        0,
        12,
        0,
    ]


def test_compaction_preserves_columns_added_by_schema_evolution(spark, fragmented):
    evolved_df = spark.range(1).withColumn("note", F.lit("added later"))
    fragmented.write_days(evolved_df, F.lit(DAYS[1]), append=True)
    maintain_archive(reopen_archive(fragmented), DAYS[0])
    assert collect_multiset(reopen_archive(fragmented).read().select("note")) == {
        (None,): 36,
        ("added later",): 1,
    }


def test_crash_during_staging_leaves_archive_unchanged(fragmented, monkeypatch):
    files_before = list_data_files(fragmented.output.path)
    rows_before = collect_multiset(fragmented.read())
    with monkeypatch.context() as patch, pytest.raises(SimulatedCrash):
        patch.setattr(Folder, "write_text", crash)
        maintain_archive(fragmented, DAYS[0])
    assert list_data_files(fragmented.output.path) == files_before
    assert collect_multiset(reopen_archive(fragmented).read()) == rows_before


def test_crash_during_partition_overwrite_loses_no_data(spark, fragmented, monkeypatch):
    rows_before = collect_multiset(fragmented.read())

    def truncate_partition_and_crash(archive, stage, days):
        archive._write_folder(spark.createDataFrame([], archive.schema), days[0])
        raise SimulatedCrash

    with monkeypatch.context() as patch, pytest.raises(SimulatedCrash):
        patch.setattr(Archive, "_copy_in", truncate_partition_and_crash)
        maintain_archive(fragmented, DAYS[0])
    assert fragmented.output.read(spark).count() == 24
    assert reopen_archive(fragmented).read_day(DAYS[0]).count() == 12
    assert collect_multiset(reopen_archive(fragmented).read()) == rows_before

    maintain_archive(reopen_archive(fragmented), DAYS[0])
    assert (
        collect_multiset(fragmented.output.read(spark, fragmented.schema))
        == rows_before
    )


def test_failed_rewrite_leaves_archive_unchanged(fragmented):
    files_before = list_data_files(fragmented.output.path)
    with pytest.raises(PySparkException):
        fragmented.rewrite(
            DAYS, fragmented.read().filter(F.assert_true(F.col("id") < 8).isNull())
        )
    assert list_data_files(fragmented.output.path) == files_before
    assert not list(Path(fragmented.output.path).glob("_rewrites/*"))


@pytest.mark.parametrize("max_changes", [16, 1])
def test_upsert_replaces_or_deletes_all_rows_for_key(spark, tmp_path, max_changes):
    def upsert(records):
        keyed_table = KeyedTable(spark, str(tmp_path), ["k"], max_changes)
        keyed_table.upsert(
            table(spark, f"k int, v string, {TOMBSTONE_COLUMN} boolean", records)
        )
        return keyed_table

    initial_rows = [(1, "a"), (1, "b"), (2, "c"), (None, "d"), (0, "e")]
    snapshot_df = upsert([(*row, False) for row in initial_rows]).read()
    upsert([(1, "new", False), (2, None, True), (None, None, True)])
    keyed_table = upsert([(2, "back", False), (2, "back", False)])

    assert collect_multiset(keyed_table.read()) == Counter(
        [(0, "e"), (1, "new"), (2, "back"), (2, "back")]
    )
    assert collect_multiset(snapshot_df) == Counter(initial_rows)
    assert len(keyed_table.superseded_folders()) == (4 if max_changes == 1 else 0)


def test_small_commits_are_compacted_without_rewriting_large_table(spark, tmp_path):
    keyed_table = KeyedTable(spark, str(tmp_path), ["id"], max_changes=2)
    keyed_table.upsert(spark.range(50_000).withColumn("v", F.lit("old")))
    for change in [
        (1, "first", False),
        (2, None, True),
        (1, "second", False),
        (3, None, True),
    ]:
        keyed_table.upsert(
            table(spark, f"id bigint, v string, {TOMBSTONE_COLUMN} boolean", [change])
        )

    assert sorted(rows(keyed_table.read().filter("id < 5"))) == [
        (0, "old"),
        (1, "second"),
        (4, "old"),
    ]
    active_commits = {str(path) for path in tmp_path.glob("commit_no=*")} - set(
        keyed_table.superseded_folders()
    )
    assert len(active_commits) == 2 and f"{tmp_path}/commit_no=1" in active_commits


def test_point_lookup_skips_unrelated_parquet_pages(spark, tmp_path):
    keyed_table = KeyedTable(spark, str(tmp_path), ["id"])
    keyed_table.upsert(
        spark.range(1_000_000).repartition(2).withColumn("v", F.lit("old"))
    )
    keyed_table.upsert(table(spark, "id bigint, v string", [(7, "new"), (None, "new")]))
    lookup_keys_df = table(spark, "id bigint", [(7,), (8,), (999_999,), (None,)])
    with settings(spark, NO_BROADCAST_CONF), Scratch(spark) as scratch, stages_run(
        spark
    ) as stages:
        actual = collect_multiset(keyed_table.find(lookup_keys_df, scratch))
    assert actual == Counter([(7, "new"), (8, "old"), (999_999, "old"), (None, "new")])
    assert sum(stage.inputRecords() for stage in stages) < 150_000


def test_upsert_is_atomic_and_idempotent(spark, tmp_path, monkeypatch):
    keyed_table = KeyedTable(spark, str(tmp_path), ["id"])
    keyed_table.upsert(spark.range(2))
    with monkeypatch.context() as patch, pytest.raises(SimulatedCrash):
        patch.setattr(Folder, "mark", crash)
        keyed_table.upsert(spark.range(5, 9), "pull 2024/03/25.")
    assert sorted(rows(keyed_table.read())) == [(0,), (1,)]

    keyed_table.upsert(spark.range(2, 3), "pull 2024/03/25.")
    keyed_table.upsert(spark.range(3, 4), "pull 2024/03/25.")
    assert sorted(rows(keyed_table.read())) == [(0,), (1,), (2,)]


def test_scratch_uses_checkpoint_dir_and_cleans_up_only_its_own_path(spark):
    assert get_scratch_root(spark) == spark.conf.get("spark.checkpoint.dir")
    sibling_dir = Path(new_scratch_path(spark, "neighbour"))
    sibling_dir.mkdir()
    with Scratch(spark) as scratch:
        saved_df, total = scratch.save_measured(spark.range(4), F.sum("id"))
        assert (saved_df.count(), total) == (4, 6)
        assert Path(scratch.path).parent == sibling_dir.parent
    assert sibling_dir.exists() and not Path(scratch.path).exists()
