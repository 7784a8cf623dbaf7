"""Exact quantiles per group, without holding a group's values in one task.

Spark's built-in ``median`` and ``percentile`` collect every distinct value of a group in one
buffer. This module first builds a histogram with narrow logarithmic buckets. The cumulative counts
identify the bucket that contains each requested rank, and only that bucket is sorted.
"""

import operator
from collections.abc import Callable, Mapping, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    col,
    floor,
    greatest,
    isnotnull,
    lit,
    log1p,
    signum,
    when,
)

from clickstrata.operators.joins import lookup_join

Rank = Callable[[Column], Column]

# Each histogram bucket (band) is about 0.4% wider than the previous one.
_BANDS_PER_E = 256


def percentile_rank(percent: int) -> Rank:
    """Return the rank function for a percentile, using the nearest-rank method."""
    return lambda count: greatest(ceil(count * percent / 100), lit(1))


def order_statistics(
    df: DataFrame, keys: Sequence[str], column: str, ranks: Mapping[str, Rank]
) -> DataFrame:
    """Return one row per group with the value at each rank. Null values are ignored.

    Each rank function maps the group's value count to a 1-based position in ascending order.
    """
    bucket = floor(signum(column) * log1p(F.abs(column)) * _BANDS_PER_E)
    value_counts = (
        df.filter(isnotnull(column))
        .groupBy(*keys, column)
        .agg(F.count("*").alias("_count"))
        .withColumn("_band", bucket)
    )

    def contains_rank(rank: Rank) -> Column:
        target_rank = rank(col("_total"))
        return (col("_upto") - col("_count") < target_rank) & (
            target_rank <= col("_upto")
        )

    group_window = Window.partitionBy(*keys)
    target_buckets = (
        value_counts.groupBy(*keys, "_band")
        .agg(F.sum("_count").alias("_count"))
        .withColumn("_upto", F.sum("_count").over(group_window.orderBy("_band")))
        .withColumn("_total", F.sum("_count").over(group_window))
        .filter(reduce(operator.or_, map(contains_rank, ranks.values())))
        .select(
            *keys, "_band", "_total", (col("_upto") - col("_count")).alias("_below")
        )
    )
    bucket_window = Window.partitionBy(*keys, "_band").orderBy(column)
    aggs = [
        F.max(when(contains_rank(rank), col(column))).alias(name)
        for name, rank in ranks.items()
    ]
    return (
        lookup_join(value_counts, target_buckets, [*keys, "_band"])
        .withColumn("_upto", col("_below") + F.sum("_count").over(bucket_window))
        .groupBy(*keys)
        .agg(*aggs)
    )


def exact_median(
    df: DataFrame, keys: Sequence[str], column: str, name: str
) -> DataFrame:
    """Return each group's median, averaging the two middle values when the count is even."""
    middle_ranks = {"_low": lambda n: ceil(n / 2), "_high": lambda n: floor(n / 2) + 1}
    median = col("_low") / 2 + col("_high") / 2
    return order_statistics(df, keys, column, middle_ranks).select(
        *keys, median.alias(name)
    )
