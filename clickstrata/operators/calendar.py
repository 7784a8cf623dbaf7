"""Date and hour spines, so that reports include periods with no events."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    date_from_unix_date,
    explode,
    sequence,
    timestamp_seconds,
    unix_date,
)

from clickstrata.functions.utc import HOUR, period_number


def _dense_range(events: DataFrame, period_index: Column) -> DataFrame:
    periods = events.agg(
        sequence(F.min(period_index), F.max(period_index)).alias("numbers")
    )
    return periods.select(explode("numbers").alias("number"))


def all_days(events: DataFrame) -> DataFrame:
    """Return every ``event_date`` from the first to the last day of the events."""
    days = _dense_range(events, unix_date("event_date"))
    return days.select(date_from_unix_date("number").alias("event_date"))


def all_hours(events: DataFrame) -> DataFrame:
    """Return every ``hour_start`` from the first to the last hour of the events."""
    hours = _dense_range(events, period_number("event_time", HOUR))
    return hours.select(timestamp_seconds(col("number") * HOUR).alias("hour_start"))


def last_day(events: DataFrame) -> Column:
    """Return the latest ``event_date`` as a scalar subquery."""
    return events.agg(F.max("event_date")).scalar()


def week_before(column: str, keys: Sequence[str]) -> Column:
    """Return a column's value one calendar week earlier, at the ``week_start`` and keys grain."""
    window = Window.partitionBy(*keys).orderBy(unix_date("week_start"))
    return F.max(column).over(window.rangeBetween(-7, -7))
