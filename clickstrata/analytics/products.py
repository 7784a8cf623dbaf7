"""Product analytics: latest state, price history, trends and view transitions."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_distinct,
    desc,
    isnan,
    isnotnull,
    isnull,
    lag,
    lead,
    lit,
    max_by,
    min_by,
    struct,
    unix_micros,
    when,
    zeroifnull,
)

from clickstrata.functions.measures import is_finite, is_event_type, sum_columns
from clickstrata.functions.utc import WEEK, period_number, week_start
from clickstrata.operators.calendar import week_before
from clickstrata.operators.ordered import with_neighbours
from clickstrata.operators.ranking import top_k_per_group
from clickstrata.schema import SESSION_KEY, VIEW
from clickstrata.sources.scratch import keeps_only_result, materialize


def filter_product_views(events: DataFrame) -> DataFrame:
    """Return view events with a non-null ``product_id``."""
    return events.filter(is_event_type(VIEW) & isnotnull("product_id"))


def filter_valid_prices(events: DataFrame) -> DataFrame:
    """Return events with a non-null ``product_id`` and a finite, positive price."""
    return events.filter(
        isnotnull("product_id") & (col("price") > 0) & is_finite("price")
    )


def latest_state(events: DataFrame) -> DataFrame:
    """Return each product's attributes from its latest event, along with its event count.

    Timestamp ties are broken by price descending (NaN sorts highest), then by brand and category
    ascending.
    """
    sort_key = struct(
        -unix_micros("event_time"),
        ~isnan("price"),
        -col("price"),
        "brand",
        "category_code",
    )
    record = struct(
        col("event_time").alias("last_seen"), "price", "brand", "category_code"
    )
    return (
        events.filter(isnotnull("product_id"))
        .groupBy("product_id")
        .agg(min_by(record, sort_key).alias("newest"), count("*").alias("events"))
        .select("product_id", "newest.*", "events")
    )


def _merge_price_periods(periods: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Link consecutive periods within each group and merge those with the same price."""
    window = Window.partitionBy(*keys).orderBy("valid_from")
    link_columns = {
        "valid_to": coalesce("valid_to", lead("valid_from").over(window)),
        "previous_price": coalesce("previous_price", lag("price").over(window)),
    }
    changed_at = when(
        ~col("price").eqNullSafe(col("previous_price")), col("valid_from")
    )
    return (
        periods.withColumns(link_columns)
        .withColumn("since", F.max(changed_at).over(window))
        .groupBy(*keys, "since")
        .agg(
            max_by("valid_to", "valid_from").alias("valid_to"),
            F.max("price").alias("price"),
            min_by("previous_price", "valid_from").alias("previous_price"),
            *sum_columns("observations"),
        )
        .withColumnRenamed("since", "valid_from")
    )


@keeps_only_result
def price_history(events: DataFrame) -> DataFrame:
    """Return each product's price history as SCD Type 2 periods with no gaps or overlaps.

    The highest price at each timestamp is used. ``observations`` counts a period's distinct
    timestamps, and ``valid_to`` is null for the current period.

    Periods are computed per week to spread hot product keys across tasks. Only the first and last
    period of each week are then merged across week boundaries.
    """
    observations = (
        filter_valid_prices(events)
        .groupBy("product_id", col("event_time").alias("valid_from"))
        .agg(F.max("price").alias("price"), lit(1).alias("observations"))
        .withColumn("week", period_number("valid_from", WEEK))
        .withColumns({"valid_to": lit(None), "previous_price": lit(None)})
    )
    weekly = materialize(
        _merge_price_periods(observations, ["product_id", "week"]).drop("week")
    )
    is_boundary = isnull("previous_price") | isnull("valid_to")
    return weekly.filter(~is_boundary).unionByName(
        _merge_price_periods(weekly.filter(is_boundary), ["product_id"])
    )


def trending(events: DataFrame, k: int = 20) -> DataFrame:
    """Return the top k products by week-over-week viewer gain for each week after the first."""
    views = filter_product_views(events).withColumn(
        "week_start", week_start("event_date")
    )
    first_week = views.agg(F.min("week_start")).scalar()
    gains = (
        views.groupBy("week_start", "product_id")
        .agg(count_distinct("user_id").alias("viewers"))
        .withColumn(
            "previous_viewers", zeroifnull(week_before("viewers", ["product_id"]))
        )
        .withColumn("gain", col("viewers") - col("previous_viewers"))
        .filter((col("gain") > 0) & (col("week_start") > first_week))
    )
    return top_k_per_group(gains, ["week_start"], [desc("gain"), "product_id"], k)


def view_transitions(events: DataFrame) -> DataFrame:
    """Count transitions (``moves``) from ``product_id`` to ``next_product_id`` in adjacent views.

    Each session's views are ordered by time, then product ID. Self-transitions are excluded.
    """
    sort_columns = ["event_time", "product_id"]
    views = filter_product_views(events).select(*SESSION_KEY, *sort_columns)
    return (
        with_neighbours(views, SESSION_KEY, sort_columns)
        .filter(col("next.product_id") != col("product_id"))
        .groupBy("product_id", col("next.product_id").alias("next_product_id"))
        .agg(count("*").alias("moves"))
    )


def viewed_next(events: DataFrame, k: int = 10) -> DataFrame:
    """Return each product's top k next-viewed products, with their share of its transitions."""
    transitions = view_transitions(events)
    outgoing_totals = transitions.groupBy("product_id").agg(
        F.sum("moves").alias("leaving")
    )
    return (
        top_k_per_group(
            transitions, ["product_id"], [desc("moves"), "next_product_id"], k
        )
        .join(outgoing_totals, "product_id")
        .withColumn("move_share", col("moves") / col("leaving"))
        .drop("leaving")
    )
