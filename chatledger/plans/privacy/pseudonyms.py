"""Pseudonymized tables for external analysts, with user IDs replaced by keyed hashes."""

from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from chatledger.functions.fernet import FernetKey
from chatledger.functions.keyed_hash import (
    hmac_sha256,
    derive_padded_keys,
    secret_as_subquery,
)
from chatledger.functions.times import utc_day
from chatledger.keys import PSEUDONYM_KEY_ENV_VAR, get_key_from_env
from chatledger.model.messages import explode_participants, load_messages
from chatledger.model.users import min_current, load_user_versions, aggregate_per_user
from chatledger.runtime.parallel import run_together
from chatledger.runtime.scratch import new_scratch_path
from chatledger.sinks.outputs import Output


def publish_pseudonymous(
    versions: DataFrame, messages: DataFrame, key: FernetKey, root: Output
) -> list[DataFrame]:
    """Write pseudonymized ``user`` and ``msg`` tables under ``root`` and read them back.

    A pseudonym is the HMAC-SHA-256 of an ID's decimal string, so the tables can still be joined but
    IDs cannot be brute-forced without the key. The only other fields kept are country, birth year
    and message date.
    """
    spark = versions.sparkSession
    secret = secret_as_subquery(spark, derive_padded_keys(key.secret))

    def pseudonymize(column: str) -> Column:
        return hmac_sha256(F.col(column).cast("string").cast("binary"), secret)

    def publish(name: str, df: DataFrame) -> DataFrame:
        root.child(name).write(df)
        return root.child(name).read(spark, df.schema)

    birth_year = F.year(utc_day(min_current("birth_date")))
    users = aggregate_per_user(
        versions, country=min_current("country"), birth_year=birth_year
    )
    tables = {
        "user": users.select(
            pseudonymize("user_id").alias("pseudonym"), "country", "birth_year"
        ),
        "msg": messages.select(
            pseudonymize("sender_id").alias("sender"),
            pseudonymize("receiver_id").alias("receiver"),
            utc_day("created_at").alias("created_day"),
        ),
    }
    return run_together(spark, [partial(publish, *table) for table in tables.items()])


def pseudonymous_publish(
    spark: SparkSession,
    data_dir: str,
    key: FernetKey | None = None,
    folder: str | None = None,
) -> DataFrame:
    """Publish pseudonymized users and messages, without names, contact details or message text.

    ``folder`` should be separate from the plaintext tables. Returns activity per pseudonym,
    computed from the published tables alone to show that analysts can still join them.
    """
    users, messages = publish_pseudonymous(
        load_user_versions(spark, data_dir),
        load_messages(spark, data_dir),
        key or get_key_from_env(PSEUDONYM_KEY_ENV_VAR),
        Output(folder or new_scratch_path(spark, "pseudonymous")),
    )
    participants = explode_participants(
        messages.toDF("sender_id", "receiver_id", "day"), "day"
    )
    activity = participants.groupBy(F.col("user_id").alias("pseudonym")).agg(
        F.count_if("sent").alias("sent_cnt"),
        F.count_if(~F.col("sent")).alias("received_cnt"),
        F.max(F.when(F.col("sent"), F.col("day"))).alias("last_sent_day"),
    )
    known_users = users.select(
        "pseudonym", F.lit(True).alias("is_user"), "country", "birth_year"
    )
    user_activity = known_users.join(activity, "pseudonym", "full")
    return user_activity.fillna({"is_user": False, "sent_cnt": 0, "received_cnt": 0})
