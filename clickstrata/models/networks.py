"""Graph models: product view transitions, and accounts linked by shared session tokens."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, zeroifnull

from clickstrata.analytics.products import view_transitions, filter_product_views
from clickstrata.operators import graph
from clickstrata.operators.joins import lookup_join
from clickstrata.sources.scratch import keeps_only_result, materialize


def viewed_nodes(events: DataFrame) -> DataFrame:
    """Return every viewed product as a ``node``."""
    return (
        filter_product_views(events).select(col("product_id").alias("node")).distinct()
    )


def browse_edges(events: DataFrame) -> DataFrame:
    """Return product view transitions as a materialized table of directed, weighted edges."""
    return materialize(view_transitions(events).toDF("src", "dst", "weight"))


@keeps_only_result
def product_pagerank(events: DataFrame, damping: float = 0.85) -> DataFrame:
    """Compute the PageRank of every viewed product in the view transition graph."""
    scores = graph.pagerank(viewed_nodes(events), browse_edges(events), damping)
    return scores.withColumnRenamed("node", "product_id")


@keeps_only_result
def product_communities(events: DataFrame) -> DataFrame:
    """Detect communities of co-viewed products, each identified by its minimum product ID."""
    edges = materialize(graph.to_undirected(browse_edges(events)))
    degrees = edges.groupBy(col("src").alias("node")).agg(
        F.sum("weight").alias("degree")
    )
    members = materialize(
        viewed_nodes(events)
        .join(degrees, "node", "left")
        .join(graph.communities(edges), "node", "left")
        .select(
            col("node").alias("product_id"),
            zeroifnull("degree").alias("degree"),
            coalesce("community", "node").alias("community"),
        )
    )
    community_stats = members.groupBy("community").agg(
        F.min("product_id").alias("community_id"), count("*").alias("community_size")
    )
    return lookup_join(members, community_stats, ["community"]).drop("community")


@keeps_only_result
def stitch_identities(events: DataFrame) -> DataFrame:
    """Resolve accounts that share a source session token, directly or transitively, to one visitor.

    Each account is linked to the minimum user ID for its token, so a token with n accounts yields
    n edges rather than n squared. The visitor ID is the minimum user ID in the connected component.
    """
    shared_tokens = (
        events.groupBy("user_session")
        .agg(F.min("user_id").alias("dst"), F.max("user_id").alias("greatest"))
        .filter(col("dst") < col("greatest"))
    )
    token_users = events.select("user_session", col("user_id").alias("src")).distinct()
    components = graph.connected_components(
        lookup_join(token_users, shared_tokens, ["user_session"])
    )
    linked_accounts = components.toDF("user_id", "visitor_id")
    linked_counts = linked_accounts.groupBy("visitor_id").agg(
        count("*").alias("followers")
    )
    accounts = (
        events.select("user_id")
        .distinct()
        .join(linked_accounts, "user_id", "left")
        .withColumn("visitor_id", coalesce("visitor_id", "user_id"))
    )
    return lookup_join(accounts, linked_counts, ["visitor_id"], "left").select(
        "user_id", "visitor_id", (zeroifnull("followers") + 1).alias("accounts")
    )
