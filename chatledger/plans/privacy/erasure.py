"""Erasure of user data from all daily archive partitions."""

from collections.abc import Sequence
from datetime import date
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from chatledger.config import Config
from chatledger.functions.fernet import FernetKey
from chatledger.operators.lookups import Lookup
from chatledger.operators.unions import union_with_source_label
from chatledger.plans.ingest.pulls import run_consecutive_days
from chatledger.plans.ingest.run import get_last_run_date
from chatledger.plans.privacy.requests import load_requesters
from chatledger.runtime.parallel import run_together
from chatledger.runtime.scratch import Scratch, materialize, new_scratch_path
from chatledger.samples import LAST_PULL_DATE
from chatledger.sinks.archive import (
    DATE_COLUMNS,
    PARTITION_COLUMNS,
    Archive,
    archive_day,
)
from chatledger.sinks.outputs import Output
from chatledger.sources.tables import read_table

# Maps each archive to its raw table and user ID columns.
PERSONAL_DATASETS = {
    "user": ("raw_users", ["id"]),
    "msg": ("raw_messages", ["sender_id", "receiver_id"]),
}

# Columns that may hold a user ID in a published table.
PUBLISHED_USER_ID_COLUMNS = ["user_id", "sender_id", "receiver_id"]


def erase(archive: Archive, ids: DataFrame, id_columns: Sequence[str]) -> DataFrame:
    """Delete rows where any of ``id_columns`` matches one of ``ids``, which must be distinct.

    Partially expired partitions are included. Only partitions with matching rows are rewritten.
    Returns ``rows_before``, ``rows_erased`` and ``rows_after`` (read back) per ``archive_day``.
    """
    archive.finish_rewrites()
    stored = archive.read(include_expired=True)
    day = archive_day().alias("archive_day")
    with Scratch(archive.spark) as scratch:
        id_lookup = _prepare_id_lookup(ids, stored, id_columns, scratch)

        flagged = stored.select(day, *id_columns)
        for column in id_columns:
            flagged = id_lookup.flag(flagged, column, f"erase_{column}")
        is_erased = F.greatest(
            F.lit(False), *(f"erase_{column}" for column in id_columns)
        )
        audit = materialize(
            flagged.groupBy("archive_day").agg(
                F.count("*").alias("rows_before"),
                F.count_if(is_erased).alias("rows_erased"),
            )
        )

        # Safe to collect: the audit has only one row per day.
        affected_days = [
            row.archive_day for row in audit.filter("rows_erased > 0").collect()
        ]
        remaining = _exclude_ids(
            id_lookup, stored.filter(archive_day().isin(affected_days)), id_columns
        )
        if not id_lookup.is_small:
            # The joins shuffle each day across all tasks; rebalance to avoid many small files.
            remaining = remaining.hint("rebalance", *PARTITION_COLUMNS)
        archive.rewrite(affected_days, remaining)

    counts_after = (
        archive.read(include_expired=True)
        .groupBy(day)
        .agg(F.count("*").alias("rows_after"))
    )
    return audit.join(counts_after, "archive_day", "left").fillna(0, "rows_after")


def erase_published(config: Config, ids: DataFrame) -> DataFrame:
    """Erase ``ids`` from the archives and recent tables of the daily run and the message stream.

    Returns audit counts by ``dataset``, ``location`` and ``insert_date``. No key is needed for the
    encrypted copies. Landed JSON and sheets are not modified: expire the JSON with a storage
    lifecycle rule; the next run replaces the sheets.
    """
    spark = ids.sparkSession
    archives = {
        name: config.archive(spark, name) for name in config.archived_datasets()
    }
    datasets = [name for name, archive in archives.items() if not archive.is_empty()]
    is_stream_only = datasets and not set(datasets) & set(config.published_datasets())
    run_date = None if is_stream_only else get_last_run_date(spark, config)

    def erase_from_dataset(dataset: str) -> DataFrame:
        archive = archives[dataset]
        recent = config.outputs.get(f"{dataset}_recent")
        id_columns = [
            name for name in archive.read().columns if name in PUBLISHED_USER_ID_COLUMNS
        ]
        audits = {"archive": erase(archive, ids, id_columns)}
        if recent:
            audits["recent"] = _erase_recent(recent, archive, run_date, ids, id_columns)
        return union_with_source_label("location", audits)

    audits = run_together(
        spark, [partial(erase_from_dataset, name) for name in datasets]
    )
    day = F.date_format("archive_day", DATE_COLUMNS["insert_date"])
    return (
        union_with_source_label("dataset", dict(zip(datasets, audits, strict=True)))
        .withColumn("archive_day", day)
        .withColumnRenamed("archive_day", "insert_date")
    )


def _erase_recent(
    recent: Output,
    archive: Archive,
    run_date: date,
    ids: DataFrame,
    id_columns: Sequence[str],
) -> DataFrame:
    """Erase ``ids`` from a recent table after they have been erased from its archive.

    The table is rebuilt from its archive partition if one exists, which also repairs it if an
    earlier erasure was interrupted at this step.
    """
    spark = archive.spark
    read_recent = partial(recent.read, spark, archive.schema)
    stored = read_recent() if recent.exists(spark) else archive.read().limit(0)
    row_cnt, day = stored.agg(
        F.count("*"), F.coalesce(F.max(archive_day()), F.lit(run_date))
    ).first()
    if archive.has_day(day):
        recent.write(archive.read_day(day), "overwrite")
    else:
        with Scratch(spark) as scratch:
            remaining = _exclude_ids(
                _prepare_id_lookup(ids, stored, id_columns, scratch), stored, id_columns
            )
            recent.write(scratch.save(remaining), "overwrite")
    before = F.lit(row_cnt).cast("bigint")
    after = F.count("*")
    audit = (
        read_recent().agg(F.lit(day), before, before - after, after).filter(before > 0)
    )
    return audit.toDF("archive_day", "rows_before", "rows_erased", "rows_after")


def _prepare_id_lookup(
    ids: DataFrame, df: DataFrame, id_columns: Sequence[str], scratch: Scratch
) -> Lookup:
    # Cast the IDs to the join key's type, since CSV tables are read as strings.
    ids = ids.select(ids[0].cast(df.schema[id_columns[0]].dataType))
    return Lookup.prepare(ids, df, id_columns, scratch)


def _exclude_ids(
    id_lookup: Lookup, df: DataFrame, id_columns: Sequence[str]
) -> DataFrame:
    for column in id_columns:
        df = id_lookup.join(df, column, "left_anti")
    return df


def published_erasure(
    spark: SparkSession,
    data_dir: str,
    run_date: date = LAST_PULL_DATE,
    key: FernetKey | None = None,
) -> DataFrame:
    """Run two daily loads, apply erasure requests to all published tables, and return audit counts.

    Each requester's rows and messages are deleted from the recent, archived and encrypted tables.
    All other rows, including their tokens, are unchanged. The key is used only by the daily runs,
    which write to a new work folder.
    """
    config = Config.in_work_folder(spark, "published-erasure")
    run_consecutive_days(spark, data_dir, config, run_date, key)
    return erase_published(config, load_requesters(spark, data_dir, "erase"))


def user_erasure(
    spark: SparkSession, data_dir: str, folder: str | None = None
) -> DataFrame:
    """Archive both raw tables, apply erasure requests, and return audit counts.

    Deletes all of a requester's versions and every message they sent or received. A message between
    two erased users counts once, so ``rows_before`` equals ``rows_erased`` plus ``rows_after``.
    """
    root = Output(folder or new_scratch_path(spark, "erasure"))
    ids = load_requesters(spark, data_dir, "erase")

    def archive_and_erase(dataset: str) -> DataFrame:
        table, id_columns = PERSONAL_DATASETS[dataset]
        archive = Archive(spark, root.child(dataset))
        archive.backfill(read_table(spark, data_dir, table), F.col("pull_date"))
        return erase(archive, ids, id_columns).withColumnRenamed(
            "archive_day", "pull_date"
        )

    audits = run_together(
        spark, [partial(archive_and_erase, name) for name in PERSONAL_DATASETS]
    )
    return union_with_source_label(
        "dataset", dict(zip(PERSONAL_DATASETS, audits, strict=True))
    )
