"""Model browsing as an absorbing Markov chain over categories, ending in a purchase or an exit.

Spark aggregates the events into transition counts. The resulting linear system has one unknown
per category and is solved with joins.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    inline,
    isnotnull,
    isnull,
    least,
    lit,
    struct,
    try_divide,
    when,
)

from clickstrata.functions.measures import is_event_type
from clickstrata.operators.graph import expected_visits
from clickstrata.operators.joins import lookup_join
from clickstrata.operators.ordered import with_neighbours
from clickstrata.schema import PURCHASE, SESSION_KEY, VIEW
from clickstrata.sources.scratch import Snapshots, keeps_only_result, materialize

# A computed share below this may be a true zero with floating-point error.
_ROUNDING_TOLERANCE = 1e-6


def transitions(events: DataFrame) -> DataFrame:
    """Count the ``start``, ``move``, ``buy`` and ``leave`` transitions across all session paths.

    A session's path is the sequence of categories viewed up to its first purchase.
    """
    order_by = ["event_time", "category_code"]
    first_purchases = (
        events.filter(is_event_type(PURCHASE))
        .groupBy(*SESSION_KEY)
        .agg(F.min("event_time").alias("end"))
    )
    visits = (
        lookup_join(
            events.filter(is_event_type(VIEW)), first_purchases, SESSION_KEY, "left"
        )
        .filter(isnull("end") | (col("event_time") <= col("end")))
        .select(*SESSION_KEY, *order_by, isnotnull("end").alias("buys"))
    )

    def build_transition(kind: Column, target: Column) -> Column:
        return struct(kind.alias("kind"), target.alias("target"))

    category = col("category_code")
    next_category = col("next.category_code")
    entry_kind = when(isnull("previous"), "start")
    terminal_kind = when(col("buys"), "buy").otherwise("leave")
    exit_kind = when(next_category.isNull(), terminal_kind).when(
        next_category != category, "move"
    )
    return (
        with_neighbours(visits, SESSION_KEY, order_by)
        .select(
            category,
            inline(
                array(
                    build_transition(entry_kind, category),
                    build_transition(exit_kind, next_category),
                )
            ),
        )
        .filter(isnotnull("kind"))
        .groupBy("category_code", "kind", "target")
        .agg(F.count("*").alias("steps"))
    )


def _find_avoidable_nodes(
    candidates: DataFrame, nodes: DataFrame, edges: DataFrame
) -> DataFrame:
    """Return the candidates, as ``closed``, that some path from a start to a purchase bypasses.

    Reachability is checked because rounding can leave an unavoidable node's share slightly nonzero.
    """
    removed_nodes = candidates.select(col("category_code").alias("closed"))
    start_edges = nodes.filter("starts > 0").select(lit(None).cast("string"), "node")
    all_edges = edges.select("src", "dst").union(start_edges).toDF("node", "next")
    snapshots = Snapshots()
    reachable = snapshots.advance(
        removed_nodes.withColumn("node", lit(None).cast("string"))
    )
    count, previous_count = reachable.count(), 0
    while count > previous_count:
        successors = (
            lookup_join(reachable, all_edges, ["node"])
            .filter("next != closed")
            .select("closed", "next")
        )
        reachable = snapshots.advance(reachable.union(successors).distinct())
        count, previous_count = reachable.count(), count
    return reachable.join(nodes.filter("buys > 0"), "node").select("closed").distinct()


@keeps_only_result
def conversion_chain(events: DataFrame) -> DataFrame:
    """Return each category's ``visits``, ``buy_probability`` and ``kept_share``.

    ``kept_share`` is the fraction of conversions that bypass the category; its complement is the
    category's removal effect. Both follow from the expected visits: the probability of reaching a
    category is its expected visits from the start divided by its expected visits from itself.
    """
    transition_counts = materialize(transitions(events))
    kind, weight = col("kind"), col("weight")

    def count_transitions(condition: Column, name: str) -> Column:
        return F.sum(when(condition, col("steps")).otherwise(0)).alias(name)

    nodes = materialize(
        transition_counts.groupBy(col("category_code").alias("node")).agg(
            count_transitions(kind != "start", "visits"),
            count_transitions(kind == "start", "starts"),
            count_transitions(kind == "buy", "buys"),
        )
    )

    def join_node_counts(df: DataFrame, join_key: str) -> DataFrame:
        return df.join(nodes.withColumnRenamed("node", join_key), join_key)

    edges = join_node_counts(
        transition_counts.filter(kind == "move"), "category_code"
    ).select("category_code", "target", col("steps") / col("visits"))
    edges = edges.toDF("src", "dst", "weight")
    visit_matrix = expected_visits(nodes, edges)
    buy_probability = F.sum(weight * col("buys") / col("visits"))
    by_src = join_node_counts(visit_matrix, "dst").groupBy(
        col("src").alias("category_code")
    )
    self_visits = F.max(when(col("src") == col("dst"), weight))
    by_dst = join_node_counts(visit_matrix, "src").groupBy(
        col("dst").alias("category_code")
    )
    metrics = join_node_counts(
        by_src.agg(least(buy_probability, lit(1.0)).alias("buy_probability")),
        "category_code",
    )
    expected_entries = by_dst.agg(
        (F.sum(weight * col("starts")) / self_visits).alias("entered")
    )
    total_conversions = nodes.agg(F.sum("buys")).scalar()
    bypass_share = 1 - try_divide(
        col("entered") * col("buy_probability"), total_conversions
    )
    metrics = materialize(
        metrics.join(expected_entries, "category_code").withColumn("kept", bypass_share)
    )

    bypass_share = col("kept")
    is_near_zero = col("kept") < _ROUNDING_TOLERANCE
    avoidable_nodes = _find_avoidable_nodes(metrics.filter(is_near_zero), nodes, edges)
    corrected_share = (
        when(is_near_zero & isnull("closed"), 0.0)
        .when(bypass_share < 0, 0.0)
        .otherwise(bypass_share)
    )
    return metrics.join(
        avoidable_nodes, col("category_code") == col("closed"), "left"
    ).select(
        "category_code",
        "visits",
        "buy_probability",
        corrected_share.alias("kept_share"),
    )
