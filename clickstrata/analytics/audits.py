"""Audits for data quality issues that pass cleaning and distort the gold tables."""

import unicodedata

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_distinct,
    count_if,
    isnotnull,
    pandas_udf,
    struct,
    when,
)
from pyspark.sql.types import StringType

from clickstrata.analytics.products import filter_valid_prices
from clickstrata.functions.measures import count_event_type, round_to_cents, revenue
from clickstrata.operators.joins import lookup_join
from clickstrata.operators.quantiles import order_statistics, percentile_rank
from clickstrata.operators.sessions import sessionize
from clickstrata.schema import PURCHASE
from clickstrata.sources.scratch import keeps_only_result, materialize

# Unlike an interpolated median, this rank always selects an observed price.
_MEDIAN_RANK = percentile_rank(50)


def session_audit(events: DataFrame) -> DataFrame:
    """Count events per day whose stored ``session_id`` differs from the recomputed one.

    Appends and merges re-sessionize only the affected rows; this validates the full table.
    """
    stored = events.select(
        "event_date", "user_id", "event_time", col("session_id").alias("was")
    )
    is_mismatch = ~col("was").eqNullSafe(col("session_id"))
    return (
        sessionize(stored)
        .groupBy("event_date")
        .agg(
            count("*").alias("events"),
            count_if(is_mismatch).alias("misfiled_events"),
            count_distinct(when(is_mismatch, col("user_id"))).alias("affected_users"),
        )
    )


def price_outliers(events: DataFrame, factor: float = 10.0) -> DataFrame:
    """Find prices at least ``factor`` times above or below the product's median.

    This catches errors such as a misplaced decimal point. ``excess_revenue`` is the revenue from
    purchases at the outlier price minus their revenue at the median price.
    """
    priced = filter_valid_prices(events)
    price = col("price")
    median_price = col("usual_price")
    medians = order_statistics(
        priced, ["product_id"], "price", {"usual_price": _MEDIAN_RANK}
    )
    price_counts = priced.groupBy("product_id", "price").agg(
        count("*").alias("events"), count_event_type(PURCHASE).alias("purchases")
    )
    return (
        lookup_join(price_counts, medians, ["product_id"])
        .where((price >= median_price * factor) | (price * factor <= median_price))
        .withColumn(
            "excess_revenue", round_to_cents(col("purchases") * (price - median_price))
        )
    )


@pandas_udf(StringType())
def _normalize_names(names: pd.Series) -> pd.Series:
    """NFKC-normalize, case-fold and trim names. Spark has no built-in equivalent."""
    return names.map(
        lambda name: unicodedata.normalize("NFKC", name).casefold().strip()
    )


@keeps_only_result
def brand_spellings(events: DataFrame) -> DataFrame:
    """Map each brand spelling variant to its canonical spelling, with the variant's revenue.

    Spellings match if they differ only in case, surrounding whitespace or Unicode form. The
    canonical spelling has the most events, with ties broken by ascending sort order.
    """
    spellings = materialize(
        events.where(isnotnull("brand"))
        .groupBy("brand")
        .agg(count("*").alias("events"), revenue())
        .withColumn("folded", _normalize_names("brand"))
    )
    most_frequent = F.min(struct(-col("events"), "brand"))["brand"]
    canonical_brands = spellings.groupBy("folded").agg(
        most_frequent.alias("usual_brand")
    )
    return (
        lookup_join(spellings, canonical_brands, ["folded"])
        .where(col("brand") != col("usual_brand"))
        .select("brand", "usual_brand", "events", "revenue")
    )
