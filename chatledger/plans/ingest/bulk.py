"""Bulk ingestion of user records from JSON Lines."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from chatledger.functions.times import parse_instant
from chatledger.model.users import parse_user_versions
from chatledger.operators.columns import rename_fields, snake_case
from chatledger.runtime.parallel import ensure_min_partitions, run_together
from chatledger.runtime.scratch import new_scratch_path
from chatledger.sinks.outputs import Output
from chatledger.sources.json_lines import parse_lines
from chatledger.sources.schemas import USER_RECORD_SCHEMA
from chatledger.sources.tables import read_table


def load_user_lines(lines: DataFrame, folder: str) -> DataFrame:
    """Split (``line_id``, ``json_text``) rows into the ``accepted`` and ``rejected`` tables.

    Lines are parsed once and materialized in the ``parsed`` table, which is returned. Rejected
    lines keep their raw text. Blank lines are neither accepted nor rejected.
    """
    spark = lines.sparkSession
    root = Output(folder)
    is_rejected = F.col("outcome").isin("malformed", "wrong_type")
    parsed = rename_fields(
        parse_lines(lines, "json_text", USER_RECORD_SCHEMA), snake_case
    )
    parsed = parsed.withColumn("json_text", F.when(is_rejected, F.col("json_text")))
    root.child("parsed").write(parsed)

    staged = root.child("parsed").read(spark, parsed.schema)
    tables = {
        "accepted": parse_user_versions(
            staged.filter(F.col("outcome") == "ok").select("record.*")
        ),
        "rejected": staged.filter(is_rejected).select(
            "line_id", "json_text", F.col("outcome").alias("reason")
        ),
    }
    run_together(
        spark, [partial(root.child(name).write, df) for name, df in tables.items()]
    )
    return staged


def user_lines_load(
    spark: SparkSession, data_dir: str, folder: str | None = None
) -> DataFrame:
    """Bulk load user records, quarantine invalid lines, and return the outcome of each line.

    The outcome is ``blank``, ``malformed`` (not a single JSON object), ``wrong_type`` (in the id,
    profile or subscription list) or ``ok``. Record fields are populated only for ``ok`` lines.
    """
    lines = ensure_min_partitions(read_table(spark, data_dir, "user_lines"))
    return load_user_lines(
        lines, folder or new_scratch_path(spark, "user-lines")
    ).select(
        "line_id",
        "outcome",
        F.col("record.id").alias("user_id"),
        parse_instant(F.col("record.updated_at")).alias("updated_at"),
        "record.zip_code",
        "record.email",
        "record.profile.income",
        F.array_size("record.subscription").alias("subscription_cnt"),
    )
