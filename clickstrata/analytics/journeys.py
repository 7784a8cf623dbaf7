"""Cross-session customer journeys: cart abandonment, time to purchase and attribution."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_distinct,
    desc,
    explode,
    floor,
    isnotnull,
    isnull,
    lit,
    struct,
    unix_seconds,
    when,
    zeroifnull,
)

from clickstrata.functions.measures import count_event_type, is_event_type, sum_columns
from clickstrata.functions.utc import DAY, WEEK, period_number
from clickstrata.operators.joins import lookup_join
from clickstrata.operators.ordered import with_running_aggregate
from clickstrata.schema import CART, PURCHASE, SESSION_KEY, VIEW

_USER_PRODUCT_KEY = ["user_id", "product_id"]


def cart_abandonment(events: DataFrame, recovery_seconds: int = WEEK) -> DataFrame:
    """Return products added to a cart and not subsequently purchased in the same session.

    ``recovered_at`` is the user's next purchase of the product, if within ``recovery_seconds``.
    It is computed as a running minimum in reverse time order to avoid joining carts to purchases.
    """
    product_events = events.filter(
        is_event_type(CART, PURCHASE) & isnotnull("product_id")
    )
    abandoned_items = (
        product_events.groupBy(*SESSION_KEY, "product_id")
        .agg(
            F.max(when(is_event_type(CART), struct("event_time", "price"))).alias(
                "cart"
            ),
            F.max(when(is_event_type(PURCHASE), col("event_time"))).alias(
                "last_purchase"
            ),
        )
        .filter(
            isnull("last_purchase") | (col("last_purchase") < col("cart.event_time"))
        )
        .select(*SESSION_KEY, "product_id", "cart.*", lit(False).alias("is_purchase"))
    )
    purchases = (
        product_events.filter(is_event_type(PURCHASE))
        .select(*_USER_PRODUCT_KEY, "event_time", lit(True).alias("is_purchase"))
        .distinct()
    )
    timeline = with_running_aggregate(
        abandoned_items.unionByName(purchases, allowMissingColumns=True),
        keys=_USER_PRODUCT_KEY,
        chunk=-period_number("event_time", DAY),
        order=[desc("event_time"), "is_purchase"],
        values={"next_purchase": when(col("is_purchase"), col("event_time"))},
        aggregate=F.min,
    )
    elapsed_seconds = unix_seconds("next_purchase") - unix_seconds("event_time")
    return timeline.filter(~col("is_purchase")).select(
        *SESSION_KEY,
        "product_id",
        col("event_time").alias("cart_time"),
        "price",
        when(elapsed_seconds <= recovery_seconds, col("next_purchase")).alias(
            "recovered_at"
        ),
    )


def time_to_purchase(events: DataFrame) -> DataFrame:
    """Return views, sessions and elapsed time up to each user's first purchase of a product."""
    first_purchases = (
        events.filter(is_event_type(PURCHASE) & isnotnull("product_id"))
        .groupBy(*_USER_PRODUCT_KEY)
        .agg(F.min("event_time").alias("purchase_time"))
    )
    prior_views = (
        lookup_join(
            events.filter(is_event_type(VIEW)), first_purchases, _USER_PRODUCT_KEY
        )
        .filter(col("event_time") <= col("purchase_time"))
        .groupBy(*_USER_PRODUCT_KEY)
        .agg(
            count("*").alias("views_before"),
            count_distinct("session_id").alias("sessions_before"),
            F.min("event_time").alias("first_view_time"),
        )
    )
    elapsed_seconds = unix_seconds("purchase_time") - unix_seconds("first_view_time")
    return (
        first_purchases.join(prior_views, _USER_PRODUCT_KEY, "left")
        .fillna(0, ["views_before", "sessions_before"])
        .withColumn("seconds_to_purchase", elapsed_seconds)
    )


def _entries(events: DataFrame) -> DataFrame:
    """Count sessions and purchases by user, session start (epoch seconds) and entry category."""
    entry = F.min(struct(unix_seconds("event_time").alias("start"), "category_code"))
    return (
        events.groupBy(*SESSION_KEY)
        .agg(entry.alias("entry"), count_event_type(PURCHASE).alias("purchases"))
        .groupBy("user_id", "entry.start", "entry.category_code")
        .agg(
            count("*").alias("sessions"),
            *sum_columns("purchases"),
            F.min("session_id").alias("least_id"),
            F.max("session_id").alias("greatest_id"),
        )
    )


def purchase_attribution(events: DataFrame, lookback_seconds: int = WEEK) -> DataFrame:
    """Attribute purchases to the entry categories of the buyer's sessions.

    A purchase's touchpoints are its own session and the user's sessions started in the lookback
    window before it. Credit is reported for first-touch, last-touch and linear attribution.

    To avoid joining purchases to touchpoints, each metric is a difference of running totals over
    the user's timeline. The timeline is partitioned into blocks of one lookback window, and each
    session is replicated into the next block as a touchpoint with zero purchases.
    """
    block_offset = col("echo")
    blocks = (
        _entries(events)
        .withColumn("echo", explode(lit([0, 1])))
        .withColumn("block", floor(col("start") / lookback_seconds) + block_offset)
        .withColumn("purchases", col("purchases") * (1 - block_offset))
    )
    block_window = Window.partitionBy("user_id", "block").orderBy("start")
    same_start_window = block_window.rangeBetween(0, 0)

    def accumulate(agg_expr: Column, offset_seconds: int) -> Column:
        frame = block_window.rangeBetween(Window.unboundedPreceding, offset_seconds)
        return zeroifnull(agg_expr.over(frame))

    sessions = F.sum("sessions")
    purchases = F.sum("purchases")
    shares = F.sum("share")
    touchpoint_count = accumulate(sessions, 0) - accumulate(
        sessions, -lookback_seconds - 1
    )
    totals = blocks.withColumns(
        {
            "share": col("purchases") / touchpoint_count,
            "bought_before": accumulate(purchases, -1),
            "bought_by_now": accumulate(purchases, 0),
            "in_reach": accumulate(purchases, lookback_seconds),
            "leads": col("least_id") == F.min("least_id").over(same_start_window),
            "trails": col("greatest_id")
            == F.max("greatest_id").over(same_start_window),
        }
    )
    first_touch_purchases = col("in_reach") - accumulate(F.max("in_reach"), -1)
    last_touch_purchases = col("bought_by_now") - col("bought_before")
    credits = {
        "first_touch": when(col("leads"), first_touch_purchases).otherwise(0),
        "last_touch": when(col("trails"), last_touch_purchases).otherwise(0),
        "even_credit": col("sessions")
        * (accumulate(shares, lookback_seconds) - accumulate(shares, -1)),
    }
    return (
        totals.withColumns(credits)
        .filter(col("in_reach") > col("bought_before"))
        .groupBy("category_code")
        .agg(*sum_columns(*credits))
    )
