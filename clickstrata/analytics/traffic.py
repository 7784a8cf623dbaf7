"""Traffic reports: weekly seasonality, peak hours, anomalies and session concurrency."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_distinct,
    count_if,
    desc,
    explode,
    floor,
    greatest,
    lead,
    least,
    lit,
    median,
    sequence,
    timestamp_seconds,
    weekday,
    when,
)

from clickstrata.functions.measures import sum_columns
from clickstrata.functions.utc import (
    DAY,
    HOUR,
    MINUTE,
    day_of,
    hour_of,
    period_number,
    period_start,
    weekday_name,
)
from clickstrata.operators.calendar import all_hours
from clickstrata.operators.ranking import top_k
from clickstrata.schema import SESSION_KEY

# Scales a median absolute deviation to the standard deviation of a normal distribution.
MAD_TO_SIGMA = 1.4826

_MINUTES_PER_DAY = DAY // MINUTE


def weekly_rhythm(events: DataFrame) -> DataFrame:
    """Count events by UTC weekday (``dow``), hour and type."""
    return rhythm_of_hours(count_hours(events))


def count_hours(events: DataFrame, keys: Sequence[str] = ()) -> DataFrame:
    """Count ``events`` by ``hour_start``, event type and any additional grouping keys."""
    hour = period_start("event_time", HOUR).alias("hour_start")
    return events.groupBy(*keys, hour, "event_type").agg(count("*").alias("events"))


def rhythm_of_hours(hourly: DataFrame) -> DataFrame:
    """Compute ``weekly_rhythm`` from pre-aggregated hourly counts."""
    return hourly.groupBy(
        weekday_name(day_of("hour_start")).alias("dow"),
        hour_of("hour_start").alias("hour"),
        "event_type",
    ).agg(*sum_columns("events"))


def peak_hours(events: DataFrame, k: int = 5) -> DataFrame:
    """Return the k busiest UTC hours of the day."""
    hourly = events.groupBy(hour_of("event_time").alias("hour")).agg(
        count("*").alias("events")
    )
    return top_k(hourly, [desc("events"), "hour"], k)


def hourly_anomalies(events: DataFrame, threshold: float = 3.0) -> DataFrame:
    """Score hourly user counts against the same hour and day type (weekday or weekend).

    The score uses the median and median absolute deviation, so outages and spikes don't distort
    the baseline. Each window partition holds at most one row per calendar day.
    """
    hourly_users = events.groupBy(
        period_start("event_time", HOUR).alias("hour_start")
    ).agg(count_distinct("user_id").alias("users"))
    baseline_window = Window.partitionBy("hour", "weekend")
    deviation = col("users") - col("usual")
    return (
        all_hours(events)
        .join(hourly_users, "hour_start", "left")
        .fillna(0, ["users"])
        .withColumn("hour", hour_of("hour_start"))
        .withColumn("weekend", weekday(day_of("hour_start")) >= 5)
        .withColumn("usual", median("users").over(baseline_window))
        .withColumn("spread", median(F.abs(deviation)).over(baseline_window))
        .withColumn(
            "score", deviation / greatest(MAD_TO_SIGMA * col("spread"), lit(1.0))
        )
        .withColumn("anomalous", F.abs("score") > threshold)
        .drop("hour", "weekend")
    )


def _count_session_boundaries(events: DataFrame) -> DataFrame:
    """Split sessions into daily segments and count segment and session boundaries per minute."""
    minute = period_number("event_time", MINUTE)
    first = col("first")
    last = col("last")
    day = col("day")
    days = sequence(floor(first / _MINUTES_PER_DAY), floor(last / _MINUTES_PER_DAY))
    segment_start = greatest(first, day * _MINUTES_PER_DAY)
    segment_end = least(last, (day + 1) * _MINUTES_PER_DAY - 1)
    is_start = col("enters")
    return (
        events.groupBy(*SESSION_KEY)
        .agg(F.min(minute).alias("first"), F.max(minute).alias("last"))
        .withColumn("day", explode(days))
        .withColumn("enters", explode(lit([True, False])))
        .withColumn("minute", when(is_start, segment_start).otherwise(segment_end))
        .groupBy("day", "minute")
        .agg(
            count_if(is_start).alias("entering"),
            count_if(~is_start).alias("leaving"),
            count_if(is_start & (col("minute") == first)).alias("started"),
            count_if(~is_start & (col("minute") == last)).alias("ended"),
        )
    )


def concurrent_sessions(events: DataFrame) -> DataFrame:
    """Count open, started and ended sessions for every minute with at least one open session.

    Concurrency is a running sum of starts minus ends, so a long session needs two rows per day
    instead of one per minute, and each day can be processed independently.
    """
    day_window = Window.partitionBy("day").orderBy("minute")
    open_count = F.sum(col("entering") - col("leaving")).over(day_window)
    interval_end = when(open_count > 0, lead("minute").over(day_window) - 1)
    minutes = (
        _count_session_boundaries(events)
        .withColumns({"staying": open_count, "until": coalesce(interval_end, "minute")})
        .withColumn("covered", explode(sequence("minute", "until")))
    )
    is_boundary = (col("covered") == col("minute")).cast("int")
    return minutes.select(
        timestamp_seconds(col("covered") * MINUTE).alias("minute_start"),
        (col("staying") + col("leaving") * is_boundary).alias("open_sessions"),
        (col("started") * is_boundary).alias("started"),
        (col("ended") * is_boundary).alias("ended"),
    )
