"""Reconciliation checks that all stored copies of a published table contain the same rows."""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from chatledger.config import Config
from chatledger.functions.fernet import FernetKey
from chatledger.functions.hashing import row_hash
from chatledger.keys import get_key_from_env
from chatledger.operators.encryption import ENCRYPTED_SUFFIX, decrypt_columns
from chatledger.operators.unions import union_with_source_label
from chatledger.plans.ingest.run import Run, get_last_run_date
from chatledger.samples import LAST_PULL_DATE
from chatledger.sources.tables import read_table


def audit_copies(
    spark: SparkSession, config: Config, keys: Sequence[FernetKey]
) -> DataFrame:
    """Return ``row_cnt`` and ``matches_recent`` for each ``dataset`` and ``copy`` of the last run.

    Each copy is aggregated to a row count and a sum of row hashes, so its rows are not shuffled.
    Encrypted copies are decrypted first, which also verifies that ``keys`` can still decrypt them.
    """
    run_date = get_last_run_date(spark, config)

    def read_copies(dataset: str) -> dict[str, DataFrame]:
        return {
            "recent": config.outputs[f"{dataset}_recent"].read(spark),
            "archive": config.archive(spark, dataset).read_day(run_date),
        }

    def compute_checksums(dataset: str) -> DataFrame:
        copies = read_copies(dataset)
        if encrypted_columns := config.encrypted.get(dataset):
            for copy_name, df in read_copies(dataset + ENCRYPTED_SUFFIX).items():
                copies[f"encrypted_{copy_name}"] = decrypt_columns(
                    df, encrypted_columns, keys, strict=False
                )
        # CSV copies are read as strings, so take the column types from the other copies.
        dtypes = {
            c: dtype
            for df in copies.values()
            for c, dtype in df.dtypes
            if dtype != "string"
        }
        typed_columns = [
            F.col(c).try_cast(dtypes.get(c, "string")) for c in copies["recent"].columns
        ]
        checksum = F.sum(row_hash(*typed_columns).cast("decimal(38,0)"))
        agg_exprs = [F.count("*").alias("row_cnt"), checksum.alias("checksum")]
        return union_with_source_label(
            "copy", {name: df.agg(*agg_exprs) for name, df in copies.items()}
        )

    plaintext_datasets = [
        name
        for name in config.published_datasets()
        if not name.endswith(ENCRYPTED_SUFFIX)
    ]
    fingerprint = F.struct("row_cnt", "checksum")
    recent_fingerprint = F.max(F.when(F.col("copy") == "recent", fingerprint)).over(
        Window.partitionBy("dataset")
    )
    return union_with_source_label(
        "dataset", {name: compute_checksums(name) for name in plaintext_datasets}
    ).select(
        "dataset",
        "copy",
        "row_cnt",
        (fingerprint == recent_fingerprint).alias("matches_recent"),
    )


def daily_run_audit(
    spark: SparkSession,
    data_dir: str,
    run_date: date = LAST_PULL_DATE,
    key: FernetKey | None = None,
    config: Config | None = None,
) -> DataFrame:
    """Run the daily pipeline, then reconcile archived and encrypted copies with the recent tables.

    This detects changed values and undecryptable tokens, which row counts alone would miss.
    """
    key = key or get_key_from_env()
    config = config or Config.in_work_folder(spark, "audited-run")
    Run(spark, config, run_date).everything(
        read_table(spark, data_dir, "api_responses"), key
    )
    return audit_copies(spark, config, [key])
