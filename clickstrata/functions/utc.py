"""UTC date and time helpers, computed from epoch seconds to ignore the cluster's time zone."""

from pyspark.sql import Column
from pyspark.sql.functions import (
    date_from_unix_date,
    date_sub,
    floor,
    get,
    lit,
    pmod,
    timestamp_seconds,
    unix_seconds,
    weekday,
)

MINUTE = 60
HOUR = 60 * MINUTE
DAY = 24 * HOUR
WEEK = 7 * DAY

WEEKDAYS = ("Mon", "Tue", "Wed", "Thu", "Fri", "Sat", "Sun")


def period_number(timestamp: Column | str, period_seconds: int) -> Column:
    """Return the number of whole periods between the Unix epoch and the timestamp."""
    return floor(unix_seconds(timestamp) / period_seconds)


def period_start(timestamp: Column | str, period_seconds: int) -> Column:
    """Truncate a timestamp to the start of its minute, hour or other fixed-length period."""
    return timestamp_seconds(period_number(timestamp, period_seconds) * period_seconds)


def day_of(timestamp: Column | str) -> Column:
    """Return the UTC date of a timestamp."""
    return date_from_unix_date(period_number(timestamp, DAY).cast("int"))


def hour_of(timestamp: Column | str) -> Column:
    """Return the UTC hour of the day, 0 to 23."""
    return pmod(period_number(timestamp, HOUR), lit(24)).cast("int")


def weekday_name(day: Column | str) -> Column:
    """Return the three-letter English weekday of a date."""
    return get(lit(list(WEEKDAYS)), weekday(day))


def week_start(day: Column | str) -> Column:
    """Return the Monday on or before a date."""
    return date_sub(day, weekday(day))
