"""Revenue by product, brand, category and time."""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    coalesce,
    col,
    count,
    count_distinct,
    desc,
    explode,
    grouping,
    isnotnull,
    lag,
    lit,
    rint,
    sequence,
    size,
    split,
    try_divide,
    when,
    zeroifnull,
)

from clickstrata.functions.measures import (
    count_event_type,
    department,
    is_event_type,
    round_to_cents,
    revenue,
    sale_amount,
    sum_columns,
)
from clickstrata.functions.utc import MINUTE, week_start
from clickstrata.operators.calendar import all_days, week_before
from clickstrata.operators.joins import lookup_join
from clickstrata.operators.ordered import with_range_chunks, with_running_aggregate
from clickstrata.operators.ranking import top_k, top_k_per_group
from clickstrata.schema import PURCHASE, VIEW

# Maps each dimension name in the ranking table to its grouping column.
DIMENSIONS = {"product": "product_id", "brand": "brand", "category": "category_code"}

WINDOW_SECONDS = 10 * MINUTE
SLIDE_SECONDS = 5 * MINUTE


def _purchase_count() -> Column:
    return count("*").alias("purchases")


def entity_ranking(
    events: DataFrame, dimensions: Mapping[str, str] = DIMENSIONS
) -> DataFrame:
    """Return revenue, purchases and views for every product, brand and category with sales.

    All dimensions share one scan and one shuffle. Prices are summed unfiltered, so a NaN
    propagates to revenue. ``views`` is null when there are no views or the dimension value is
    null, since purchases and views can't be matched on a null key.
    """
    return ranking_of_tallies(
        with_sales_metrics(events.filter(is_event_type(VIEW, PURCHASE))), dimensions
    )


def with_sales_metrics(events: DataFrame) -> DataFrame:
    """Add the additive per-event metrics ``amount``, ``purchases`` and ``views``."""
    is_purchase = is_event_type(PURCHASE)
    is_view = is_event_type(VIEW)
    counts = {"purchases": is_purchase.cast("bigint"), "views": is_view.cast("bigint")}
    return events.withColumns({"amount": when(is_purchase, col("price")), **counts})


def ranking_of_tallies(
    tallies: DataFrame, dimensions: Mapping[str, str] = DIMENSIONS
) -> DataFrame:
    """Compute ``entity_ranking`` from per-event or partially aggregated sales metrics."""
    columns = list(dimensions.values())
    labels = (when(grouping(column) == 0, name) for name, column in dimensions.items())
    totals = tallies.groupingSets([[name] for name in columns], *columns).agg(
        coalesce(*labels).alias("dimension"),
        round_to_cents(F.sum("amount")).alias("revenue"),
        *sum_columns("purchases", "views"),
    )
    value = coalesce(*(col(name).cast("string") for name in columns))
    views = when(value.isNotNull() & (col("views") > 0), col("views"))
    return totals.filter(col("purchases") > 0).select(
        "dimension", value.alias("value"), "revenue", "purchases", views.alias("views")
    )


def top_by_revenue(
    events: DataFrame, dimension: str = "brand", k: int = 5
) -> DataFrame:
    """Return the k products, brands or categories with the highest revenue."""
    ranking = entity_ranking(events, {dimension: DIMENSIONS[dimension]})
    renamed = ranking.drop("dimension").withColumnRenamed("value", dimension)
    return top_k(renamed, [desc("revenue"), dimension], k)


def top_products_per_category(events: DataFrame, k: int = 10) -> DataFrame:
    """Return the k products with the highest revenue in each category."""
    purchases = events.filter(is_event_type(PURCHASE) & isnotnull("product_id"))
    totals = purchases.groupBy("category_code", "product_id").agg(
        _purchase_count(), revenue()
    )
    return top_k_per_group(
        totals, ["category_code"], [desc("revenue"), "product_id"], k
    )


def sliding_sales(
    events: DataFrame,
    window_seconds: int = WINDOW_SECONDS,
    slide_seconds: int = SLIDE_SECONDS,
) -> DataFrame:
    """Aggregate sales and revenue over sliding event-time windows, for batch or streaming input."""
    window = F.window(
        "event_time", f"{window_seconds} seconds", f"{slide_seconds} seconds"
    )
    return (
        events.filter(is_event_type(PURCHASE))
        .groupBy(window)
        .agg(count("*").alias("sales"), revenue())
        .select(
            col("window.start").alias("window_start"),
            col("window.end").alias("window_end"),
            "sales",
            "revenue",
        )
    )


def daily_trend(events: DataFrame) -> DataFrame:
    """Return daily sales with seven-day and cumulative revenue and the week-over-week ratio."""
    daily = (
        events.filter(is_event_type(PURCHASE))
        .groupBy("event_date")
        .agg(_purchase_count(), count_distinct("user_id").alias("buyers"), revenue())
    )
    # This window is unpartitioned, but holds only one row per calendar day.
    date_window = Window.orderBy("event_date")
    trend_columns = {
        "revenue_7d": round_to_cents(
            F.sum("revenue").over(date_window.rowsBetween(-6, 0))
        ),
        "revenue_to_date": round_to_cents(F.sum("revenue").over(date_window)),
        "weekly_ratio": try_divide("revenue", lag("revenue", 7).over(date_window)),
    }
    calendar = all_days(events).join(daily, "event_date", "left")
    zero_filled = {
        name: zeroifnull(name) for name in ("purchases", "buyers", "revenue")
    }
    return calendar.withColumns(zero_filled).withColumns(trend_columns)


def category_rollup(events: DataFrame) -> DataFrame:
    """Return views, purchases, users and revenue at each level of the dotted category hierarchy."""
    by_user = events.groupBy("category_code", "user_id").agg(
        count_event_type(VIEW).alias("views"),
        count_event_type(PURCHASE).alias("purchases"),
        F.sum(sale_amount()).alias("amount"),
    )
    levels = split("category_code", r"\.")
    path = array_join(F.slice(levels, 1, col("depth")), ".")
    return (
        by_user.withColumn("depth", explode(sequence(lit(1), size(levels))))
        .groupBy(path.alias("category_path"), "depth")
        .agg(
            *sum_columns("views", "purchases"),
            count_distinct("user_id").alias("users"),
            round_to_cents(F.sum("amount")).alias("revenue"),
        )
    )


def weekly_brand_share(events: DataFrame) -> DataFrame:
    """Return each brand's weekly share of a department's purchases, and its previous week's share.

    The previous share is 0 if only other brands sold that week, and null if no brand did.
    """
    brand_totals = (
        events.filter(is_event_type(PURCHASE))
        .groupBy(week_start("event_date").alias("week_start"), department(), "brand")
        .agg(_purchase_count(), revenue())
    )
    department_totals = (
        brand_totals.groupBy("week_start", "department")
        .agg(F.sum("purchases").alias("total"))
        .withColumn("total_before", week_before("total", ["department"]))
    )
    previous_purchases = zeroifnull(week_before("purchases", ["department", "brand"]))
    return lookup_join(
        brand_totals, department_totals, ["week_start", "department"]
    ).select(
        *brand_totals.columns,
        (col("purchases") / col("total")).alias("purchase_share"),
        (previous_purchases / col("total_before")).alias("previous_share"),
    )


def abc_classes(
    events: DataFrame, a_percent: int = 80, b_percent: int = 95
) -> DataFrame:
    """Rank products with positive revenue and assign ABC classes by cumulative revenue share.

    A product is in class A if higher-ranked products account for less than ``a_percent`` of
    revenue, in B if they account for less than ``b_percent``, and in C otherwise.
    """
    sort_order = [desc("revenue"), "product_id"]
    products = with_range_chunks(
        events.filter(is_event_type(PURCHASE) & isnotnull("product_id"))
        .groupBy("product_id")
        .agg(revenue())
        .filter(col("revenue") > 0),
        sort_order,
    )
    # Whole cents sum exactly, so products on a class boundary are classified deterministically.
    cents = rint(col("revenue") * 100)
    total_cents = products.agg(F.sum(cents)).scalar()
    running_sums = {"place": lit(1), "cents_so_far": cents}
    scaled_preceding_cents = (col("cents_so_far") - cents) * 100
    return with_running_aggregate(
        products, [], col("chunk"), sort_order, running_sums
    ).select(
        "product_id",
        "revenue",
        "place",
        (col("cents_so_far") / total_cents).alias("cumulative_share"),
        when(scaled_preceding_cents < a_percent * total_cents, "A")
        .when(scaled_preceding_cents < b_percent * total_cents, "B")
        .otherwise("C")
        .alias("abc_class"),
    )
