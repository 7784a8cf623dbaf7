"""Recommendations of unseen products based on each user's category affinity.

The score is P(category | user) * P(product | category): the user's historical category share,
smoothed towards the global distribution, times the product's popularity share in that category.
It is monotonic in popularity within a category, so the exact top k can be found without scoring
the full catalogue.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    desc,
    explode,
    isnotnull,
    least,
    lit,
    sequence,
    zeroifnull,
)

from clickstrata.functions.measures import is_event_type, sum_columns
from clickstrata.models.holdout import Holdout
from clickstrata.operators.joins import lookup_join
from clickstrata.operators.ordered import with_range_chunks, with_running_aggregate
from clickstrata.operators.ranking import top_k_per_group
from clickstrata.schema import FUNNEL_TYPES
from clickstrata.sources.scratch import keeps_only_result, materialize

# Weight of the global prior, as a pseudo-count of user interactions.
PRIOR_INTERACTIONS = 5

_RANKS_PER_ROW = 4096


def _rank_products(interactions: DataFrame) -> DataFrame:
    """Rank products by user count (``users``), overall and within their category (``shelf``)."""
    order = [desc("users"), "product_id"]
    products = interactions.groupBy("product_id").agg(
        zeroifnull(F.min("category_id")).alias("shelf"), count("*").alias("users")
    )
    chunk, one = col("chunk"), lit(1)
    ranked = with_running_aggregate(
        with_range_chunks(products, order), [], chunk, order, {"rank": one}
    )
    return materialize(
        with_running_aggregate(ranked, ["shelf"], chunk, order, {"shelf_rank": one})
    )


def _popular_candidates(
    seen_counts: DataFrame, ranked: DataFrame, keys: Sequence[str], k: int
) -> DataFrame:
    """Pair each user with the top ``seen`` + k products, of which at least k are unseen."""
    max_rank = col("seen") + k
    batch_start = col("first")
    batches = seen_counts.withColumn(
        "first", explode(sequence(lit(1), max_rank, lit(_RANKS_PER_ROW)))
    )
    ranks = sequence(batch_start, least(max_rank, batch_start + _RANKS_PER_ROW - 1))
    # Every user joins to the top ranks, which makes them hot keys.
    candidates = lookup_join(
        batches.withColumn("rank", explode(ranks)), ranked, [*keys, "rank"]
    )
    return candidates.select("user_id", "product_id", "shelf", "users")


@keeps_only_result
def recommend(events: DataFrame, k: int = 10, test_days: int = 14) -> DataFrame:
    """Recommend the top k products that each existing user hasn't viewed, carted or purchased.

    The last ``test_days`` are held out for hit-rate evaluation; use 0 in production.
    """
    interactions = materialize(
        Holdout.last_days(events, test_days)
        .history(events)
        .filter(is_event_type(*FUNNEL_TYPES) & isnotnull("product_id"))
        .groupBy("user_id", "product_id")
        .agg(F.min("category_id").alias("category_id"))
    )
    catalogue = _rank_products(interactions)
    category_totals = catalogue.groupBy("shelf").agg(
        F.sum("users").alias("shelf_contacts")
    )
    by_user_and_category = interactions.join(catalogue, "product_id").groupBy(
        "user_id", "shelf"
    )
    seen_counts = by_user_and_category.agg(count("*").alias("seen"))
    user_categories = materialize(lookup_join(seen_counts, category_totals, ["shelf"]))
    user_totals = user_categories.groupBy("user_id").agg(*sum_columns("seen"))

    category_ranks = catalogue.withColumn("rank", col("shelf_rank"))
    candidates = _popular_candidates(
        user_categories, category_ranks, ["shelf"], k
    ).union(_popular_candidates(user_totals, catalogue, [], k))
    affinity = (col("seen") / col("shelf_contacts")).alias("own_taste")
    prior = PRIOR_INTERACTIONS / catalogue.agg(F.sum("users")).scalar()
    smoothed_affinity = (zeroifnull("own_taste") + prior) / (
        col("seen") + PRIOR_INTERACTIONS
    )
    scored = (
        candidates.join(interactions, ["user_id", "product_id"], "left_anti")
        .distinct()
        .join(
            user_categories.select("user_id", "shelf", affinity),
            ["user_id", "shelf"],
            "left",
        )
        .join(user_totals, "user_id")
        .select(
            "user_id", "product_id", (col("users") * smoothed_affinity).alias("score")
        )
    )
    return top_k_per_group(scored, ["user_id"], [desc("score"), "product_id"], k)
