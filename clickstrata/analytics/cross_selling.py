"""Exact co-occurrence counts for product pairs within a session.

Generating all pairs is quadratic in session size. Both reports therefore exclude each product's
largest session from pair generation, then look up the candidate pairs in it (prefix filtering, as
in set-similarity joins). A skewed session with a third of all events is the largest for all its
products, so its cost is linear. The remaining sessions use a tiled join.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    desc,
    floor,
    inline,
    isnotnull,
    least,
    lit,
    struct,
    unix_seconds,
    when,
    zeroifnull,
)

from clickstrata.analytics.products import filter_product_views
from clickstrata.functions.measures import is_event_type, sum_columns
from clickstrata.functions.utc import DAY, HOUR, MINUTE
from clickstrata.operators.joins import lookup_join, tiled_join
from clickstrata.operators.ranking import latest_per_key, top_k_per_group
from clickstrata.schema import PURCHASE, SESSION_KEY
from clickstrata.sources.scratch import keeps_only_result, materialize

_SESSION_COLUMNS = list(SESSION_KEY)


def basket_items(events: DataFrame) -> DataFrame:
    """Return the distinct products purchased in each session.

    ``bought_at`` is the latest purchase time in epoch seconds.
    """
    purchases = events.filter(is_event_type(PURCHASE) & isnotnull("product_id"))
    last_purchase = F.max(unix_seconds("event_time"))
    return purchases.groupBy(*_SESSION_COLUMNS, "product_id").agg(
        last_purchase.alias("bought_at")
    )


def _count_basket_items(items: DataFrame) -> DataFrame:
    return items.groupBy(*_SESSION_COLUMNS).agg(count("*").alias("basket_size"))


@keeps_only_result
def bought_together(events: DataFrame) -> DataFrame:
    """Return product pairs that co-occur in at least two baskets, with confidence and lift."""
    items = materialize(basket_items(events).drop("bought_at"))
    sizes = _count_basket_items(items)
    sized_items = lookup_join(items, sizes, _SESSION_COLUMNS).withColumn(
        "basket", struct("basket_size", *_SESSION_COLUMNS)
    )
    products = materialize(
        sized_items.groupBy("product_id").agg(
            count("*").alias("baskets"), F.max("basket").alias("largest")
        )
    )

    def add_suffix(df: DataFrame, suffix: str) -> DataFrame:
        base_names = {
            "product_id": "product",
            "baskets": "baskets",
            "largest": "largest",
        }
        return df.withColumnsRenamed(
            {old: f"{new}_{suffix}" for old, new in base_names.items()}
        )

    excluded_items = products.select(
        "product_id", "largest.user_id", "largest.session_id"
    )
    prefix_items = materialize(
        items.join(excluded_items, excluded_items.columns, "left_anti")
    )
    candidates = (
        tiled_join(
            add_suffix(prefix_items, "a"),
            add_suffix(prefix_items, "b"),
            _SESSION_COLUMNS,
        )
        .filter(col("product_a") < col("product_b"))
        .groupBy("product_a", "product_b")
        .agg(count("*").alias("counted"))
        .join(add_suffix(products, "a"), "product_a")
        .join(add_suffix(products, "b"), "product_b")
    )
    # Of the two excluded baskets, only the smaller can contain both products.
    excluded_basket = least("largest_a", "largest_b")
    other_product = when(
        excluded_basket == col("largest_a"), col("product_b")
    ).otherwise(col("product_a"))
    pair_count = col("baskets")
    return (
        candidates.withColumns(
            {
                "product_id": other_product,
                **{key: excluded_basket[key] for key in _SESSION_COLUMNS},
            }
        )
        .join(items.withColumn("found", lit(1)), items.columns, "left")
        .withColumn("baskets", col("counted") + zeroifnull("found"))
        .filter(pair_count >= 2)
        .select("product_a", "product_b", "baskets", "baskets_a", "baskets_b")
        .withColumn("confidence_ab", pair_count / col("baskets_a"))
        .withColumn("confidence_ba", pair_count / col("baskets_b"))
        .withColumn(
            "lift",
            col("confidence_ab") * sizes.agg(count("*")).scalar() / col("baskets_b"),
        )
    )


def _build_view_purchase_pairs(
    views: DataFrame, purchases: DataFrame, k: int
) -> DataFrame:
    """Pair each view with the k lowest product IDs purchased at or after it in the same session.

    Expects one view per product. The time after a view is split into buckets: the remaining
    seconds of its minute, minutes of its hour, hours of its day, and all later days. Only the k
    lowest IDs in each bucket are needed.
    """
    unit_to_frame = {1: MINUTE, MINUTE: HOUR, HOUR: DAY, DAY: float("inf")}
    granularities = inline(
        array(
            *(
                struct(lit(unit).alias("unit"), lit(float(frame)).alias("frame"))
                for unit, frame in unit_to_frame.items()
            )
        )
    )

    def explode_time_frames(df: DataFrame, time_col: str) -> DataFrame:
        return df.select("*", granularities).withColumn(
            "frame", floor(col(time_col) / col("frame"))
        )

    period = floor(col("bought_at") / col("unit"))
    bucketed = explode_time_frames(purchases, "bought_at").withColumn("period", period)
    lowest_ids = top_k_per_group(
        bucketed, [*_SESSION_COLUMNS, "unit", "period"], ["bought_product_id"], k
    )
    is_later = col("period") * col("unit") > col("viewed_at")
    is_same_second = (col("unit") == 1) & (col("bought_at") == col("viewed_at"))
    pairs = explode_time_frames(views, "viewed_at").join(
        lowest_ids.drop("place"), [*_SESSION_COLUMNS, "unit", "frame"]
    )
    return top_k_per_group(
        pairs.filter(is_later | is_same_second),
        ["viewed_product_id"],
        ["bought_product_id"],
        k,
    )


@keeps_only_result
def viewed_then_bought(events: DataFrame, k: int = 5) -> DataFrame:
    """For each product, return the top k products that its viewers purchased instead.

    A session counts toward a pair if it viewed the first product, never purchased it, and
    purchased the second at or after the view. Ties are broken by ascending ID, so among pairs
    found only in a product's largest session, only the k lowest IDs can rank in the top k.
    """
    pair_key = ["viewed_product_id", "bought_product_id"]
    is_ordered = col("viewed_at") <= col("bought_at")
    items = materialize(basket_items(events))
    purchases = items.withColumnRenamed("product_id", "bought_product_id")
    views = materialize(
        lookup_join(
            filter_product_views(events), _count_basket_items(items), _SESSION_COLUMNS
        )
        .groupBy(*_SESSION_COLUMNS, "product_id")
        .agg(
            F.max("basket_size").alias("basket_size"),
            F.min(unix_seconds("event_time")).alias("viewed_at"),
        )
        .join(items, [*_SESSION_COLUMNS, "product_id"], "left_anti")
        .withColumnRenamed("product_id", "viewed_product_id")
    )
    largest_sessions = materialize(
        latest_per_key(views, ["viewed_product_id"], ["basket_size"])
    )
    other_sessions = views.join(
        largest_sessions, [*_SESSION_COLUMNS, "viewed_product_id"], "left_anti"
    )

    def weight_ordered_pairs(pairs: DataFrame, weight: int) -> DataFrame:
        return pairs.filter(is_ordered).select(*pair_key, lit(weight).alias("counted"))

    pair_counts = (
        weight_ordered_pairs(tiled_join(other_sessions, purchases, _SESSION_COLUMNS), 1)
        .unionByName(
            weight_ordered_pairs(
                _build_view_purchase_pairs(largest_sessions, purchases, k), 0
            )
        )
        .groupBy(*pair_key)
        .agg(*sum_columns("counted"))
        .join(largest_sessions, "viewed_product_id")
        .join(purchases, [*_SESSION_COLUMNS, "bought_product_id"], "left")
        .select(
            *pair_key,
            (col("counted") + when(is_ordered, 1).otherwise(0)).alias("sessions"),
        )
    )
    return top_k_per_group(
        pair_counts, ["viewed_product_id"], [desc("sessions"), "bought_product_id"], k
    )
