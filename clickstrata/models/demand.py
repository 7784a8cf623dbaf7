"""Demand models for weekly seasonality and price sensitivity."""

from datetime import UTC, datetime, time

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_if,
    floor,
    lit,
    log,
    pmod,
    posexplode,
    timestamp_seconds,
    try_divide,
    zeroifnull,
)

from clickstrata.analytics.products import filter_valid_prices
from clickstrata.functions.measures import (
    count_event_type,
    department,
    is_event_type,
    sum_columns,
)
from clickstrata.functions.utc import HOUR, WEEK, period_number
from clickstrata.models.holdout import Holdout
from clickstrata.operators.joins import lookup_join
from clickstrata.schema import CART, PURCHASE, VIEW
from clickstrata.sources.scratch import keeps_only_result, materialize

# Exponential decay factor for forecasts: each week's weight relative to the following week.
WEEKLY_DECAY = 0.85

_HOURS_PER_WEEK = WEEK // HOUR


def _weekly_seasonality(
    weighted_by_hour: dict[int, float], history_days: int
) -> list[float]:
    """Return the expected purchases for each hour of the week, per weighted historical purchase.

    Day-of-week and hour-of-day factors are far more stable than 168 separate hourly means.
    """
    total = sum(weighted_by_hour.values()) or 1.0
    day_shares = [0.0] * 7
    hour_shares = [0.0] * 24
    exposures = [0.0] * 7
    for hour, weighted_count in weighted_by_hour.items():
        day_shares[hour // 24] += weighted_count / total
        hour_shares[hour % 24] += weighted_count / total
    for day in range(-history_days, 0):
        exposures[day % 7] += WEEKLY_DECAY ** -(day // 7)
    mean_level = 1 / (sum(exposures) or 1.0)
    levels = [
        share / exposure if exposure else mean_level
        for share, exposure in zip(day_shares, exposures, strict=True)
    ]
    return [level * share for level in levels for share in hour_shares]


@keeps_only_result
def sales_forecast(events: DataFrame) -> DataFrame:
    """Forecast each department's hourly purchases for the last seven days from earlier data.

    Departments share one weekly seasonality and differ in level. ``actual`` is the observed count,
    and ``week_before`` is the seasonal naive baseline.
    """
    holdout = Holdout.last_days(events, 7)
    start_hour = (
        int(datetime.combine(holdout.test_start, time(), UTC).timestamp()) // HOUR
    )
    hour = col("hour")
    hourly_purchases = materialize(
        events.filter(is_event_type(PURCHASE))
        .groupBy(
            department(), (period_number("event_time", HOUR) - start_hour).alias("hour")
        )
        .count()
    )
    history = hourly_purchases.filter(hour < 0)
    weighted_count = F.sum(
        col("count") * F.pow(WEEKLY_DECAY, -floor(hour / _HOURS_PER_WEEK))
    )
    by_week_hour = history.groupBy(pmod(hour, lit(_HOURS_PER_WEEK))).agg(weighted_count)
    seasonality = _weekly_seasonality(
        dict(by_week_hour.collect()), holdout.history_days
    )

    def lag_counts(name: str, lag_hours: int) -> DataFrame:
        shifted_hour = (hour + lag_hours).alias("hour")
        return hourly_purchases.select(
            "department", shifted_hour, col("count").alias(name)
        )

    return (
        history.groupBy("department")
        .agg(weighted_count.alias("level"))
        .select("*", posexplode(lit(seasonality)).alias("hour", "factor"))
        .join(lag_counts("actual", 0), ["department", "hour"], "left")
        .join(
            lag_counts("week_before", _HOURS_PER_WEEK), ["department", "hour"], "left"
        )
        .select(
            "department",
            timestamp_seconds((hour.cast("bigint") + start_hour) * HOUR).alias(
                "hour_start"
            ),
            zeroifnull("actual").alias("actual"),
            zeroifnull("week_before").alias("week_before"),
            (col("level") * col("factor")).alias("forecast"),
        )
    )


def price_sensitivity(events: DataFrame) -> DataFrame:
    """Regress products' add-to-cart rate (carts per view) on log price for each category.

    View-weighted least squares with product fixed effects reduces to centring each product's log
    prices on their mean. Only products observed at two or more prices contribute to the slope.
    """
    product_key = ["category_code", "product_id"]
    views = col("views")
    observations = (
        filter_valid_prices(events)
        .filter(is_event_type(VIEW, CART))
        .groupBy(*product_key, "price")
        .agg(
            count_event_type(VIEW).alias("views"), count_event_type(CART).alias("carts")
        )
        .filter(views > 0)
    )
    price_stats = (
        observations.groupBy(*product_key)
        .agg(
            (F.sum(views * log("price")) / F.sum(views)).alias("centre"),
            F.min("price").alias("lowest"),
            F.max("price").alias("highest"),
        )
        .filter(col("lowest") < col("highest"))
    )
    deviation: Column = log("price") - col("centre")
    slope = try_divide(
        F.sum(deviation * col("carts")), F.sum(views * deviation * deviation)
    )
    return (
        lookup_join(observations, price_stats, product_key)
        .groupBy("category_code")
        .agg(
            count_if(col("price") == col("lowest")).alias("products"),
            count("*").alias("observations"),
            *sum_columns("views"),
            F.round(slope, 9).alias("slope"),
        )
    )
