"""Approximate reports that shuffle small, mergeable sketches instead of distinct values."""

import math
from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    call_function,
    col,
    explode,
    greatest,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    inline,
    least,
    lit,
    percentile_approx,
    sequence,
    theta_intersection,
    theta_sketch_agg,
    theta_sketch_estimate,
)

from clickstrata.functions.measures import department, is_finite, sum_columns
from clickstrata.functions.utc import week_start
from clickstrata.operators.ordered import with_row_number
from clickstrata.sources.scratch import materialize

# Sketches of 2^14 entries have a 0.8% standard error, so a 5% error is six standard deviations.
SKETCH_LG_K = 14

# A quantile's rank error is at most the number of values divided by this accuracy.
QUANTILE_ACCURACY = 1000


def _estimate_distinct_count(sketch: Column, event_count: Column) -> Column:
    """Estimate a distinct count from an HLL sketch, clamped between 1 and ``event_count``."""
    return greatest(lit(1), least(hll_sketch_estimate(sketch), event_count))


def funnel(events: DataFrame) -> DataFrame:
    """Count events per type exactly, and estimate their distinct users and sessions."""
    count = F.count("*")
    return events.groupBy("event_type").agg(
        count.alias("events"),
        _estimate_distinct_count(hll_sketch_agg("user_id", SKETCH_LG_K), count).alias(
            "users"
        ),
        _estimate_distinct_count(
            hll_sketch_agg("session_id", SKETCH_LG_K), count
        ).alias("sessions"),
    )


def price_quantiles(
    events: DataFrame, percentiles: tuple[int, ...] = (25, 50, 75, 95)
) -> DataFrame:
    """Estimate quantiles of the finite prices for each category and event type."""
    fractions = [percent / 100 for percent in percentiles]
    quantiles = percentile_approx("price", fractions, QUANTILE_ACCURACY)
    return (
        events.filter(is_finite("price"))
        .groupBy("category_code", "event_type")
        .agg(
            F.count("*").alias("events"),
            *(
                quantiles[index].alias(f"p{percent}")
                for index, percent in enumerate(percentiles)
            ),
        )
    )


def write_daily_user_sketches(events: DataFrame, path: str) -> None:
    """Write one HLL sketch of user IDs per day and brand, each at most about 8 KB."""
    user_sketch = hll_sketch_agg("user_id", SKETCH_LG_K)
    daily_sketches = events.groupBy("event_date", "brand").agg(
        F.count("*").alias("events"), user_sketch.alias("audience")
    )
    daily_sketches.sortWithinPartitions("event_date").write.parquet(
        path, mode="overwrite"
    )


def _aggregate_reach(daily_sketches: DataFrame, *periods: Column) -> DataFrame:
    return daily_sketches.groupBy(*periods, "brand").agg(
        F.count("*").cast("int").alias("active_days"),
        *sum_columns("events"),
        _estimate_distinct_count(hll_union_agg("audience"), F.sum("events")).alias(
            "users"
        ),
    )


def reach_between(
    daily_sketches: DataFrame, start_date: date, end_date: date
) -> DataFrame:
    """Merge stored daily sketches to estimate each brand's reach over an inclusive date range."""
    return _aggregate_reach(
        daily_sketches.filter(col("event_date").between(start_date, end_date))
    )


def weekly_reach(daily_sketches: DataFrame) -> DataFrame:
    """Merge stored daily sketches to estimate each brand's weekly reach."""
    return _aggregate_reach(
        daily_sketches, week_start("event_date").alias("week_start")
    )


def heavy_hitters(
    raw: DataFrame,
    columns: tuple[str, ...] = ("user_id", "product_id", "brand"),
    min_share: float = 0.01,
) -> DataFrame:
    """Find skewed keys, i.e. values in at least ``min_share`` of the rows, in a single scan.

    The count error is under 10% of that threshold, so a cutoff at 75% of it includes every
    qualifying value and excludes all values below half the threshold.
    """
    k = math.ceil(2 / min_share)
    max_tracked = math.ceil(40 / min_share)
    top_values = [
        call_function("approx_top_k", col(name), lit(k), lit(max_tracked)).alias(name)
        for name in columns
    ]
    return (
        raw.agg(F.count("*").alias("total_rows"), *top_values)
        .unpivot("total_rows", list(columns), "column_name", "values")
        .select(
            "column_name",
            inline("values").alias("value", "estimated_rows"),
            "total_rows",
        )
        .filter(col("value") != "")
        .filter(col("estimated_rows") >= 0.75 * min_share * col("total_rows"))
    )


def audience_overlap(events: DataFrame) -> DataFrame:
    """Estimate the users shared by each pair of departments by intersecting theta sketches.

    Avoids a user-level self-join. Each department is aggregated into one sketch and joined to the
    departments that sort after it, so the join produces exactly one row per output row.
    """
    sketches = events.groupBy(department()).agg(
        theta_sketch_agg("user_id", SKETCH_LG_K).alias("audience")
    )
    numbered = materialize(with_row_number(sketches, ["department"], "number"))

    def prepare_join_side(df: DataFrame, suffix: str, join_key: Column) -> DataFrame:
        return df.select(
            col("department").alias(f"department_{suffix}"),
            col("audience").alias(f"audience_{suffix}"),
            theta_sketch_estimate("audience").alias(f"users_{suffix}"),
            join_key.alias("number_a"),
        )

    preceding_row_numbers = explode(sequence(lit(1), col("number") - 1))
    side_b = prepare_join_side(
        numbered.filter(col("number") > 1), "b", preceding_row_numbers
    )
    shared_users = theta_sketch_estimate(theta_intersection("audience_a", "audience_b"))
    return side_b.join(
        prepare_join_side(numbered, "a", col("number")), "number_a"
    ).select(
        "department_a",
        "department_b",
        "users_a",
        "users_b",
        least(shared_users, "users_a", "users_b").alias("shared_users"),
    )
