"""Strict parsers that return null instead of failing when a string has an unexpected format.

Spark's casts are too permissive (``12f``, ``0x1p3``, tabs, a date without a time), so a regex
defines each format. Regex matching costs several times as much as casting, so a fast path skips
it when a few character checks rule out the malformed values that the cast would accept.
"""

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql.functions import col, expr, lit, timestamp_seconds, when

_TIME_PATTERN = r"^(?!0000)\d{4}-\d\d-\d\d \d\d:\d\d:\d\d(?: UTC)?\z"
_INTEGER_PATTERN = r"^ *+[+-]?\d++ *+\z"
_NUMBER_PATTERN = (
    r"^ *+(?:[+-]?(?:(?:\d++\.?\d*+|\.\d++)(?:[eE][+-]?\d++)?|Infinity)|NaN) *+\z"
)


def _has_digit_boundaries(text: Column, last: int = -1) -> Column:
    """Check that ``text`` starts with a nonzero digit and has a digit at position ``last``."""
    return (
        (text >= "1") & (text < ":") & lit("0123456789").contains(text.substr(last, 1))
    )


def parse_text(text: Column) -> Column:
    """Convert empty strings to null and leave other values unchanged."""
    return when(text != "", text)


def parse_time(text: Column) -> Column:
    """Parse ``yyyy-MM-dd HH:mm:ss``, with an optional `` UTC`` suffix, as a UTC timestamp."""
    # With these three separators in place, every timestamp field must have its full width.
    has_separators = (
        (text.substr(5, 1) == "-")
        & (text.substr(11, 1) == " ")
        & (text.substr(17, 1) == ":")
    )
    can_skip_regex = (
        (text.substr(20, 5) == " UTC")
        & has_separators
        & _has_digit_boundaries(text, last=19)
    )
    timestamp_ntz = text.substr(1, 19).try_cast("timestamp_ntz")
    epoch_seconds = (timestamp_ntz - expr("TIMESTAMP_NTZ '1970-01-01'")).cast("bigint")
    return when(
        can_skip_regex | text.rlike(_TIME_PATTERN), timestamp_seconds(epoch_seconds)
    )


def parse_id(text: Column) -> Column:
    """Parse a 64-bit integer. A sign, leading zeros and surrounding spaces are allowed."""
    return when(
        _has_digit_boundaries(text) | text.rlike(_INTEGER_PATTERN),
        text.try_cast("bigint"),
    )


def parse_number(text: Column) -> Column:
    """Parse a double. An exponent, surrounding spaces, ``NaN`` and ``Infinity`` are allowed."""
    return when(
        _has_digit_boundaries(text) | text.rlike(_NUMBER_PATTERN),
        text.try_cast("double"),
    )


# Parsers for the non-string event fields.
PARSERS: dict[str, Callable[[Column], Column]] = {
    "event_time": parse_time,
    "product_id": parse_id,
    "category_id": parse_id,
    "price": parse_number,
    "user_id": parse_id,
}


def parse_field(name: str) -> Column:
    """Parse the named raw event column into its target type."""
    return PARSERS.get(name, parse_text)(col(name))
