"""Conversion funnels from view to cart to purchase."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_distinct, count_if, isnotnull, when

from clickstrata.functions.measures import (
    funnel_counts,
    is_event_type,
    percent,
    sum_columns,
    view_rates,
)
from clickstrata.schema import CART, FUNNEL_TYPES, PURCHASE, SESSION_KEY, VIEW


def _user_session_counts() -> list[Column]:
    return [
        count_distinct("user_id").alias("users"),
        count_distinct("session_id").alias("sessions"),
    ]


def activity(events: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return the event count and exact distinct user and session counts for each group."""
    # Pre-aggregate by session, because Spark expands every row once per distinct count.
    return activity_from_visits(count_visits(events, keys), keys)


def count_visits(events: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Count ``events`` per session within each group."""
    return events.groupBy(*keys, *SESSION_KEY).agg(count("*").alias("events"))


def activity_from_visits(visits: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Compute ``activity`` from visits pre-aggregated by ``keys`` or at a finer grain."""
    return visits.groupBy(*keys).agg(*sum_columns("events"), *_user_session_counts())


def funnel(
    events: DataFrame, top: str = VIEW, steps: Sequence[str] = (CART, PURCHASE)
) -> DataFrame:
    """Return activity per event type, with its event count as a percentage of the top step's.

    The rate is based on events, not users, and may exceed 100. It is null for types outside the
    funnel, and for all types if the top step never occurs.
    """
    return with_conversion_rate(activity(events, ["event_type"]), top, steps)


def with_conversion_rate(
    type_counts: DataFrame, top: str = VIEW, steps: Sequence[str] = (CART, PURCHASE)
) -> DataFrame:
    """Add the ``funnel`` conversion rate to a DataFrame with one row per event type."""
    top_step_count = F.max(when(is_event_type(top), col("events"))).over(
        Window.partitionBy()
    )
    rate = when(is_event_type(top, *steps), percent(col("events"), top_step_count))
    return type_counts.withColumn("conversion_rate_pct", rate)


def step_rates(events: DataFrame) -> DataFrame:
    """Return one row with the three funnel counts and their pairwise conversion rates."""
    return _with_step_rates(events.agg(*funnel_counts()))


def step_rates_from_funnel(type_counts: DataFrame) -> DataFrame:
    """Compute ``step_rates`` from a stored funnel table without scanning the events."""
    counts = [F.sum(when(is_event_type(step), col("events"))) for step in FUNNEL_TYPES]
    return _with_step_rates(
        type_counts.agg(*counts).toDF("views", "carts", "purchases").fillna(0)
    )


def _with_step_rates(counts: DataFrame) -> DataFrame:
    views = col("views")
    carts = col("carts")
    purchases = col("purchases")
    return counts.withColumns(
        {
            "view_to_cart_pct": percent(carts, views),
            "view_to_purchase_pct": percent(purchases, views),
            "cart_to_purchase_pct": percent(purchases, carts),
        }
    )


def by_day_and_category(events: DataFrame) -> DataFrame:
    """Return funnel metrics cubed by day and category. A null key marks that dimension's total."""
    keys = ("event_date", "category_code")
    visits = events.groupBy(*keys, *SESSION_KEY).agg(*funnel_counts())
    totals = visits.cube(*keys).agg(
        *sum_columns("views", "carts", "purchases"), *_user_session_counts()
    )
    return totals.select("*", *view_rates())


def in_order_by_product(events: DataFrame) -> DataFrame:
    """Count sessions per product at each step of the ordered view, cart, purchase funnel.

    Equal timestamps count as in order. The first view and last purchase span the widest interval,
    so cart events only need to be compared with those two bounds.
    """
    keys = [*SESSION_KEY, "product_id"]
    funnel_events = events.filter(
        is_event_type(*FUNNEL_TYPES) & isnotnull("product_id")
    )
    bounds = (
        funnel_events.groupBy(*keys)
        .agg(
            F.min(when(is_event_type(VIEW), col("event_time"))).alias("first_view"),
            F.max(when(is_event_type(PURCHASE), col("event_time"))).alias(
                "last_purchase"
            ),
        )
        .filter(isnotnull("first_view"))
    )
    carts = (
        funnel_events.filter(is_event_type(CART)).select(*keys, "event_time").distinct()
    )
    cart_time_after_view = when(
        col("event_time") >= col("first_view"), col("event_time")
    )
    return (
        bounds.join(carts, keys, "left")
        .groupBy(*keys, "last_purchase")
        .agg(F.min(cart_time_after_view).alias("first_cart"))
        .groupBy("product_id")
        .agg(
            count("*").alias("viewed"),
            count("first_cart").alias("carted"),
            count_if(col("first_cart") <= col("last_purchase")).alias("bought"),
        )
        .withColumn("conversion_rate", col("bought") / col("viewed"))
    )
