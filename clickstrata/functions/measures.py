"""Column expressions for e-commerce metrics: funnel counts, revenue, rates and departments."""

from collections.abc import Mapping

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    concat_ws,
    count_if,
    substring_index,
    try_divide,
    when,
)

from clickstrata.schema import CART, PURCHASE, VIEW


def is_event_type(*event_types: str) -> Column:
    """Check whether ``event_type`` exactly matches one of the given types."""
    return col("event_type").isin(*event_types)


def count_event_type(event_type: str) -> Column:
    """Return an aggregate expression that counts events of the given type."""
    return count_if(is_event_type(event_type))


def funnel_counts() -> list[Column]:
    """Return aggregate expressions for ``views``, ``carts`` and ``purchases``."""
    return [
        count_event_type(VIEW).alias("views"),
        count_event_type(CART).alias("carts"),
        count_event_type(PURCHASE).alias("purchases"),
    ]


def sum_columns(*columns: str) -> list[Column]:
    """Return a sum aggregate for each column, aliased to the column's name."""
    return [F.sum(column).alias(column) for column in columns]


def is_finite(value: Column | str) -> Column:
    """Check that a double is neither infinite nor NaN. Spark orders NaN above infinity."""
    return F.abs(value) < float("inf")


def sale_amount() -> Column:
    """Return an event's revenue: the price for a purchase with a finite price, otherwise 0."""
    return when(is_event_type(PURCHASE) & is_finite("price"), col("price")).otherwise(
        0.0
    )


def round_to_cents(amount: Column | str) -> Column:
    """Round an amount half up to cents."""
    return F.round(amount, 2)


def revenue() -> Column:
    """Return the ``revenue`` aggregate: the sum of finite purchase prices, rounded after summing."""
    return round_to_cents(F.sum(sale_amount())).alias("revenue")


def percent(numerator: Column, denominator: Column, decimals: int = 2) -> Column:
    """Return the ratio as a rounded percentage, or null if the denominator is 0."""
    return F.round(try_divide(100.0 * numerator, denominator), decimals)


def view_rates() -> list[Column]:
    """Return ``cart_rate_pct`` and ``purchase_rate_pct`` for a row of funnel counts."""
    return [
        percent(col("carts"), col("views")).alias("cart_rate_pct"),
        percent(col("purchases"), col("views")).alias("purchase_rate_pct"),
    ]


def department() -> Column:
    """Return ``department``, the top level of the dot-separated ``category_code``."""
    return substring_index("category_code", ".", 1).alias("department")


def concat_matching_names(conditions: Mapping[str, Column]) -> Column:
    """Return the comma-separated names of the true conditions, or an empty string if none match."""
    return concat_ws(
        ",", *(when(condition, name) for name, condition in conditions.items())
    )
