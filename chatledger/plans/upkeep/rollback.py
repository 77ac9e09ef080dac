"""Roll back a bad run by restoring the recent outputs from an earlier archive partition."""

from dataclasses import replace
from datetime import date, timedelta
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from chatledger.config import Config
from chatledger.functions.fernet import FernetKey
from chatledger.operators.unions import union_with_source_label
from chatledger.plans.ingest.pulls import run_consecutive_days
from chatledger.plans.reports.configured import (
    register_message_view,
    register_user_views,
    write_sheet,
)
from chatledger.runtime.journal import Journal
from chatledger.runtime.parallel import run_together
from chatledger.runtime.scratch import materialize
from chatledger.samples import LAST_PULL_DATE


class MissingArchivePartitionError(LookupError):
    """An archive has no partition for the day, because no run completed it or it has expired."""


def roll_back(spark: SparkSession, config: Config, day: date) -> None:
    """Restore every recent table from its archive partition for ``day`` and rebuild both sheets.

    Encrypted tokens are copied unchanged, so no key is needed. The archives are not modified, so a
    later day can be restored in the same way. Rerun an interrupted rollback to complete it.
    """
    archives = {
        name: config.archive(spark, name) for name in config.published_datasets()
    }
    if missing := [
        name for name, archive in archives.items() if not archive.has_day(day)
    ]:
        raise MissingArchivePartitionError(
            f"{day} is not in the archives of {', '.join(missing)}"
        )
    journal = Journal(spark, config.folders["runs"], f"{day}_rollback", resume=False)
    journal.note("checks")

    def restore_dataset(dataset: str) -> DataFrame:
        df = archives[dataset].read_day(day)
        recent_output = config.outputs[f"{dataset}_recent"]
        recent_output.write(df, "overwrite")
        return recent_output.read(spark, df.schema)

    tables = dict(
        zip(
            archives,
            run_together(spark, [partial(restore_dataset, n) for n in archives]),
        )
    )
    register_user_views(config, tables)
    register_message_view(config, tables["msg"])
    run_together(
        spark, [partial(write_sheet, spark, config, name) for name in config.sheets]
    )
    journal.finish()


def recent_rollback(
    spark: SparkSession,
    data_dir: str,
    run_date: date = LAST_PULL_DATE,
    key: FernetKey | None = None,
) -> DataFrame:
    """Simulate a rollback: execute two daily runs, then roll back to the first.

    Returns the row count of each recent output before and after, with a table's ``insert_date`` or
    a sheet's ``header``. The rebuilt sheets contain only the report columns, without row numbers.
    """
    config = Config.in_work_folder(spark, "rollback-rehearsal")
    run_consecutive_days(spark, data_dir, config, run_date, key)
    before_df = materialize(
        _summarize_recent_outputs(spark, config).select("dataset", "row_cnt")
    )
    roll_back(spark, replace(config, row_numbers=False), run_date - timedelta(days=1))
    after_df = _summarize_recent_outputs(spark, config).withColumnRenamed(
        "row_cnt", "rows_after"
    )
    return before_df.withColumnRenamed("row_cnt", "rows_before").join(
        after_df, "dataset"
    )


def _summarize_recent_outputs(spark: SparkSession, config: Config) -> DataFrame:
    def summarize_dataset(dataset: str) -> DataFrame:
        df = config.outputs[f"{dataset}_recent"].read(spark)
        null_string = F.lit(None).cast("string")
        is_sheet = dataset in config.sheets
        return df.agg(
            F.count("*").alias("row_cnt"),
            (null_string if is_sheet else F.max("insert_date")).alias("insert_date"),
            (F.lit(",".join(df.columns)) if is_sheet else null_string).alias("header"),
        )

    datasets = [*config.published_datasets(), *config.sheets]
    summaries = run_together(
        spark, [partial(summarize_dataset, name) for name in datasets]
    )
    return union_with_source_label(
        "dataset", dict(zip(datasets, summaries, strict=True))
    )
