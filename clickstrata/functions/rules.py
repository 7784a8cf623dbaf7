"""Event validation rules shared by the data quality report and the delivery quality gate."""

import operator
from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column
from pyspark.sql.functions import coalesce, col, isnull, lit

from clickstrata.functions.measures import count_event_type, is_event_type
from clickstrata.schema import CART, FUNNEL_TYPES, PURCHASE, VIEW


def any_null(columns: Sequence[str]) -> Column:
    """Check whether any of the given columns is null."""
    return reduce(operator.or_, (isnull(column) for column in columns))


def is_invalid_price() -> Column:
    """Check whether the price is zero or negative. Null and NaN prices don't violate this rule."""
    return coalesce(col("price") <= 0, lit(False))


def is_invalid_event_type(allowed_types: Sequence[str] = FUNNEL_TYPES) -> Column:
    """Check whether the event type is null or not in ``allowed_types``."""
    return coalesce(~is_event_type(*allowed_types), lit(True))


def is_funnel_monotonic() -> Column:
    """Return an aggregate expression that checks purchases <= carts <= views."""
    cart_count = count_event_type(CART)
    return (count_event_type(PURCHASE) <= cart_count) & (
        cart_count <= count_event_type(VIEW)
    )
