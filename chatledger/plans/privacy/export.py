"""JSON export of all stored data about a user, for data subject access requests."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from chatledger.operators.lookups import Lookup
from chatledger.operators.unions import union_by_name
from chatledger.plans.privacy.requests import load_requesters
from chatledger.runtime.scratch import Scratch, new_scratch_path
from chatledger.sources.tables import read_table


def export_user_data(
    requesters: DataFrame, raw_users: DataFrame, raw_messages: DataFrame, path: str
) -> DataFrame:
    """Write one JSON line per distinct ``user_id`` in ``requesters`` and read the documents back.

    Each document nests the user's raw ``versions``, ``sent`` and ``received`` rows. Documents are
    never split or truncated: if one is too large for a task (2 GiB at most), the job fails and
    nothing is written. ``path`` must not already exist.
    """
    spark = requesters.sparkSession
    sources = {
        "versions": (raw_users, "id"),
        "sent": (raw_messages, "sender_id"),
        "received": (raw_messages, "receiver_id"),
    }
    source_ids = union_by_name(
        df.select(F.col(id_column).alias("user_id"))
        for df, id_column in sources.values()
    )
    with Scratch(spark) as scratch:
        requester_lookup = Lookup.prepare(requesters, source_ids, ["user_id"], scratch)
        # Start with one row per requester so that users with no data still get a document.
        records = requester_lookup.table
        for section, (df, id_column) in sources.items():
            matched = requester_lookup.join(df, id_column, "left_semi")
            nested = matched.select(
                F.col(id_column).alias("user_id"), F.struct("*").alias(section)
            )
            records = records.unionByName(nested, allowMissingColumns=True)

        sections = (F.sort_array(F.collect_list(name)).alias(name) for name in sources)
        documents = records.groupBy("user_id").agg(*sections)
        documents.write.json(path, ignoreNullFields=False)
    return spark.read.schema(documents.schema).json(path, mode="FAILFAST")


def user_data_export(
    spark: SparkSession, data_dir: str, folder: str | None = None
) -> DataFrame:
    """Write a document for each user who requested an export and summarize its contents.

    A document contains all of the user's versions and messages, including historical and duplicate
    rows. A user with no stored data gets an empty document, so every request is answered.
    """
    documents = export_user_data(
        load_requesters(spark, data_dir, "export"),
        read_table(spark, data_dir, "raw_users"),
        read_table(spark, data_dir, "raw_messages"),
        folder or new_scratch_path(spark, "data-export"),
    )

    def count_records(section: str) -> Column:
        return F.array_size(section).cast("bigint")

    def distinct_values(field: str) -> Column:
        return F.sort_array(F.array_distinct(F.array_compact(field)))

    return documents.select(
        "user_id",
        count_records("versions").alias("version_cnt"),
        count_records("sent").alias("sent_cnt"),
        count_records("received").alias("received_cnt"),
        distinct_values("versions.email").alias("emails"),
        distinct_values("sent.id").alias("sent_ids"),
    )
