"""Exact, level-wise mining of frequent itemsets and sequential patterns using joins.

Sessions are never collected into a single value, and only frequent patterns are extended.
"""

import math
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_append,
    array_join,
    col,
    element_at,
    get,
    lit,
    size,
    struct,
    try_divide,
    when,
)

from clickstrata.analytics.cross_selling import basket_items
from clickstrata.functions.measures import is_event_type
from clickstrata.operators.joins import lookup_join, tiled_join
from clickstrata.operators.ordered import with_neighbours
from clickstrata.schema import SESSION_KEY, UNKNOWN, VIEW
from clickstrata.sources.scratch import Snapshots, keeps_only_result, materialize


def _filter_frequent_patterns(occurrences: DataFrame, min_support: int) -> DataFrame:
    """Count each ``pattern`` and keep the frequent ones, given one row per session and pattern."""
    return materialize(
        occurrences.groupBy("pattern").count().filter(col("count") >= min_support)
    )


def _support_threshold(df: DataFrame, at_least: int, one_in: int) -> tuple[int, int]:
    session_count = df.select(*SESSION_KEY).distinct().count()
    return session_count, max(at_least, math.ceil(session_count / one_in))


@keeps_only_result
def frequent_baskets(
    events: DataFrame, at_least: int = 3, one_in: int = 2000
) -> DataFrame:
    """Find all itemsets with a basket count >= ``at_least`` and support >= 1 / ``one_in``.

    Candidates are generated as in Apriori (Agrawal and Srikant, 1994), by joining a basket's
    frequent itemsets that differ only in their last product. Each itemset's largest basket is
    excluded from this self-join and only checked against candidates that it could make frequent,
    so the cost of a single very large basket is linear in its size.
    """
    if at_least < 2:
        raise ValueError("a frequent set needs at least two baskets")
    pattern = col("pattern")
    product = col("product_id")
    basket = col("basket")
    purchases = materialize(basket_items(events).select(*SESSION_KEY, product))
    basket_count, min_support = _support_threshold(purchases, at_least, one_in)
    with_size = lookup_join(
        purchases, purchases.groupBy(*SESSION_KEY).count(), SESSION_KEY
    )
    items = materialize(
        with_size.select(struct("count", *SESSION_KEY).alias("basket"), product)
    )
    occurrences = items.select(basket, array(product).alias("pattern"))
    levels = [_filter_frequent_patterns(occurrences, min_support)]
    snapshots = Snapshots()

    prefix = F.slice(pattern, 1, size(pattern) - 1)
    last_item = element_at(pattern, -1)
    extended = array_append(pattern, product).alias("pattern")
    while not levels[-1].isEmpty():
        frequent = snapshots.advance(
            lookup_join(occurrences, levels[-1], ["pattern"], "left_semi")
        )
        largest = frequent.groupBy(pattern).agg(F.max(basket).alias("basket"))
        remaining = frequent.join(
            largest, ["pattern", "basket"], "left_anti"
        ).withColumn("stem", prefix)
        suffixes = frequent.select(
            basket, prefix.alias("stem"), last_item.alias("product_id")
        )
        pairs = tiled_join(remaining, suffixes, ["basket", "stem"]).filter(
            last_item < product
        )
        candidates = _filter_frequent_patterns(pairs.select(extended), min_support - 1)
        extensions = candidates.select(
            prefix.alias("pattern"), last_item.alias("product_id")
        )
        prefix_matches = lookup_join(frequent, extensions, ["pattern"])
        occurrences = prefix_matches.join(items, ["basket", "product_id"]).select(
            basket, extended
        )
        levels.append(_filter_frequent_patterns(occurrences, min_support))
    return reduce(DataFrame.union, levels).select(
        array_join(pattern.cast("array<string>"), ",").alias("products"),
        size(pattern).alias("set_size"),
        col("count").alias("baskets"),
        try_divide("count", lit(basket_count)).alias("support"),
    )


def browse_steps(events: DataFrame) -> DataFrame:
    """Return the category (``code``) and sort key (``place``) of views that change category."""
    order = ["event_time", "category_code"]
    views = events.filter(is_event_type(VIEW) & (col("category_code") != UNKNOWN))
    return (
        with_neighbours(views.select(*SESSION_KEY, *order), SESSION_KEY, order)
        .filter(~col("previous.category_code").eqNullSafe(col("category_code")))
        .select(
            *SESSION_KEY,
            col("category_code").alias("code"),
            struct(*order).alias("place"),
        )
    )


@keeps_only_result
def frequent_sequences(
    events: DataFrame, at_least: int = 5, one_in: int = 500
) -> DataFrame:
    """Find frequent sequences of two to four categories viewed within a session.

    A pattern needs a session count >= ``at_least`` and support >= 1 / ``one_in``. Gaps are allowed.
    A session contains a, b, c, d if and only if the earliest end of a, b precedes the latest start
    of c, d. Its steps are therefore scanned once to find those positions for all pairs, and the
    remaining work scales with its number of categories rather than views.
    """
    position = col("place")
    code = col("code")
    pattern = col("pattern")
    end = col("end")
    steps = materialize(browse_steps(events))
    session_count, min_support = _support_threshold(steps, at_least, one_in)
    levels = []

    def record_and_prune(occurrences: DataFrame) -> DataFrame:
        levels.append(_filter_frequent_patterns(occurrences, min_support))
        return lookup_join(occurrences, levels[-1], ["pattern"], "left_semi")

    bounds = steps.groupBy(*SESSION_KEY, code).agg(
        F.min(position).alias("first"),
        F.max(position).alias("last"),
        array(code).alias("pattern"),
    )
    bounds = materialize(record_and_prune(bounds).drop("pattern"))
    pair_bounds = materialize(
        lookup_join(steps, bounds.withColumnRenamed("code", "other"), SESSION_KEY)
        .groupBy(*SESSION_KEY, code, "other")
        .agg(
            F.min(when(position > col("first"), position)).alias("end"),
            F.max(when(position < col("last"), position)).alias("start"),
        )
    )
    pairs = pair_bounds.filter(end.isNotNull()).withColumn(
        "pattern", array("other", code)
    )
    pairs = record_and_prune(pairs.select(*SESSION_KEY, pattern, end))
    triples = lookup_join(pairs, bounds, SESSION_KEY).filter(end < col("last"))
    triples = record_and_prune(
        triples.withColumn("pattern", array_append(pattern, code))
    )
    quadruples = lookup_join(triples, pair_bounds.drop("end"), [*SESSION_KEY, "code"])
    quadruples = quadruples.filter(end < col("start"))
    record_and_prune(
        quadruples.withColumn("pattern", array_append(pattern, col("other")))
    )
    return reduce(DataFrame.union, levels[1:]).select(
        *(get(pattern, n).alias(f"category_{n + 1}") for n in range(4)),
        col("count").alias("sessions"),
        try_divide("count", lit(session_count)).alias("support"),
    )
