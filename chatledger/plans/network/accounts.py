"""Entity resolution for accounts that belong to the same person."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from chatledger.functions.text import normalize_text
from chatledger.functions.times import utc_day
from chatledger.model.users import drop_null_ids, load_user_versions
from chatledger.operators.graphs.components import connected_components
from chatledger.operators.lookups import Lookup
from chatledger.runtime.scratch import Scratch


def extract_match_keys(versions: DataFrame) -> DataFrame:
    """Return each version's match keys (email, name plus birth date) as ``user_id``, ``mark``."""
    email = normalize_text(F.col("email"))
    first = normalize_text(F.col("first_name"))
    last = normalize_text(F.col("last_name"))
    # Any null part makes the key null. The length prefix distinguishes "an" + "na" from "ann" + "a".
    name_dob_key = F.concat(
        utc_day("birth_date"), F.lit(":"), F.length(first), F.lit(":"), first, last
    )
    match_keys = F.array(
        F.when(email.contains("@"), F.concat(F.lit("email:"), email)), name_dob_key
    )
    return (
        drop_null_ids(versions)
        .select("user_id", F.explode(match_keys).alias("mark"))
        .dropna()
    )


def duplicate_account_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster IDs that ever shared an email or a name and birth date, directly or transitively.

    Each ID is linked only to the minimum ID with the same match key, which yields the same
    connected components as linking every pair.
    """
    match_keys = extract_match_keys(load_user_versions(spark, data_dir))
    shared_keys = (
        match_keys.groupBy("mark")
        .agg(F.min("user_id").alias("dst"), F.max("user_id").alias("greatest"))
        .filter(F.col("dst") < F.col("greatest"))
        .drop("greatest")
    )
    with Scratch(spark) as scratch:
        edges = Lookup.prepare(shared_keys, match_keys, ["mark"], scratch).join(
            match_keys, "mark", "inner"
        )
        clusters = connected_components(edges.withColumnRenamed("user_id", "src"))
    return clusters.toDF("user_id", "cluster_id", "cluster_size")
