"""Analysis of the sender-receiver message graph. Nodes may include unknown user IDs."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from chatledger.functions.times import utc_midnight
from chatledger.model.messages import filter_between_distinct_users, load_messages
from chatledger.operators.graphs.communities import find_communities
from chatledger.operators.graphs.components import connected_components
from chatledger.operators.graphs.page_rank import page_rank
from chatledger.operators.graphs.suggestions import suggest_links


def build_message_edges(messages: DataFrame) -> DataFrame:
    """Return one sender-to-receiver edge per message between two distinct IDs."""
    return (
        filter_between_distinct_users(messages)
        .select("sender_id", "receiver_id")
        .toDF("src", "dst")
    )


def message_graph_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the connected components of the message graph to identify isolated groups.

    Edges are treated as undirected. Each component is labeled with its minimum user ID.
    """
    components = connected_components(
        build_message_edges(load_messages(spark, data_dir))
    )
    return components.toDF("user_id", "component_id", "component_size")


def message_graph_rank(
    spark: SparkSession, data_dir: str, damping: float = 0.85
) -> DataFrame:
    """Compute each account's PageRank in the message graph.

    Duplicate edges count once, so repeated messages cannot inflate a score. The scores sum to 1,
    and each is well within 1% of its exact value.
    """
    ranks = page_rank(build_message_edges(load_messages(spark, data_dir)), damping)
    return ranks.withColumnRenamed("node", "user_id")


def message_communities(
    spark: SparkSession, data_dir: str, tolerance: float = 0.002
) -> DataFrame:
    """Detect communities of users who mostly message each other.

    Edges are weighted by message count. Every ID with an edge belongs to exactly one community,
    which is connected and labeled with its minimum user ID. Iteration stops when a step improves
    modularity by less than ``tolerance``.
    """
    communities = find_communities(
        build_message_edges(load_messages(spark, data_dir)), tolerance
    )
    return communities.toDF("user_id", "community_id", "community_size")


def contact_suggestions(
    spark: SparkSession,
    data_dir: str,
    cutoff: date = date(2024, 3, 18),
    top_k: int = 10,
) -> DataFrame:
    """Suggest new contacts for each user based on messages before the cutoff.

    Close contacts of a user's close contacts rank first. Well-connected accounts are the fallback
    for users with too few such candidates. Existing contacts are excluded.
    """
    prior_messages = load_messages(spark, data_dir).filter(
        F.col("created_at") < utc_midnight(cutoff)
    )
    suggestions = suggest_links(build_message_edges(prior_messages), top_k)
    return suggestions.drop("score").toDF("user_id", "rank_no", "suggested_id")
