"""User analytics: RFM scores, cohort retention, active users, crawler detection and sampling."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    bool_or,
    col,
    count,
    count_distinct,
    count_if,
    date_add,
    datediff,
    explode,
    floor,
    lag,
    lead,
    least,
    lit,
    median,
    row_number,
    sequence,
    shiftrightunsigned,
    try_divide,
    unix_seconds,
    when,
    xxhash64,
    zeroifnull,
)

from clickstrata.functions.measures import (
    count_event_type,
    is_event_type,
    round_to_cents,
    revenue,
    sale_amount,
    sum_columns,
)
from clickstrata.functions.utc import DAY, HOUR, week_start
from clickstrata.operators.calendar import all_days, last_day
from clickstrata.operators.joins import lookup_join
from clickstrata.operators.ordered import with_running_aggregate
from clickstrata.operators.quantiles import order_statistics, percentile_rank
from clickstrata.schema import PURCHASE
from clickstrata.sources.scratch import keeps_only_result, materialize

# Rolling window sizes, in days, for active user counts (DAU, WAU and MAU).
ACTIVITY_WINDOW_DAYS = (1, 7, 30)

# An account with no purchases is flagged as a crawler if it has at least this many events in a day.
CRAWLER_MIN_DAILY_EVENTS = 50


@keeps_only_result
def rfm_scores(events: DataFrame) -> DataFrame:
    """Score each buyer from 1 to 5 on recency, frequency and monetary value.

    A score is 1 + floor(5 w / n), where w of the n buyers are strictly worse. That equals one plus
    the number of quintile boundaries the buyer exceeds, so no global ranking is needed.
    """
    buyers = materialize(
        events.filter(is_event_type(PURCHASE))
        .groupBy("user_id")
        .agg(
            F.max("event_date").alias("last_purchase"),
            count_distinct("session_id").alias("frequency"),
            revenue(),
        )
        .select(
            "user_id",
            datediff(last_day(events), "last_purchase").alias("recency_days"),
            "frequency",
            "revenue",
        )
    )
    metrics = {
        "r_score": -col("recency_days"),
        "f_score": col("frequency"),
        "m_score": col("revenue"),
    }
    quintiles = {
        f"p{percent}": percentile_rank(percent) for percent in (20, 40, 60, 80)
    }
    unpivoted = buyers.withColumns(metrics).unpivot([], list(metrics), "score", "merit")
    quintile_rows = order_statistics(unpivoted, ["score"], "merit", quintiles).collect()
    boundaries = {name: values for name, *values in quintile_rows}

    def compute_score(name: str) -> Column:
        exceeded = [
            (metrics[name] > boundary).cast("int")
            for boundary in boundaries.get(name, [])
        ]
        return sum(exceeded, lit(1))

    return buyers.withColumns({name: compute_score(name) for name in metrics})


@keeps_only_result
def retention_cohorts(events: DataFrame) -> DataFrame:
    """Compute weekly retention by the week users were first seen, including inactive weeks."""

    def weeks_since_cohort(week: Column | str) -> Column:
        return (datediff(week, "cohort_week") / 7).cast("int")

    cohort_activity = materialize(
        events.groupBy("user_id", week_start("event_date").alias("week"))
        .agg(
            bool_or(is_event_type(PURCHASE)).alias("bought"),
            F.sum(sale_amount()).alias("amount"),
        )
        .withColumn("cohort_week", F.min("week").over(Window.partitionBy("user_id")))
        .groupBy("cohort_week", "week")
        .agg(
            count("*").alias("active_users"),
            count_if("bought").alias("buyers"),
            round_to_cents(F.sum("amount")).alias("revenue"),
        )
        .withColumn("week_no", weeks_since_cohort("week"))
    )
    week_spine = (
        cohort_activity.filter(col("week_no") == 0)
        .withColumn(
            "last_week_no",
            weeks_since_cohort(cohort_activity.agg(F.max("week")).scalar()),
        )
        .select(
            "cohort_week",
            explode(sequence(lit(0), "last_week_no")).alias("week_no"),
            col("active_users").alias("cohort_users"),
        )
    )
    return (
        week_spine.join(
            cohort_activity.drop("week"), ["cohort_week", "week_no"], "left"
        )
        .withColumns(
            {name: zeroifnull(name) for name in ("active_users", "buyers", "revenue")}
        )
        .withColumn("retention", col("active_users") / col("cohort_users"))
    )


def rolling_active(events: DataFrame) -> DataFrame:
    """Compute exact rolling 1-, 7- and 30-day active user counts and new users for each day.

    For any given day, a user is attributed only to their most recent active day. This makes the
    counts additive, so users can be aggregated before the rows are exploded over 30 days.
    """
    max_window_days = max(ACTIVITY_WINDOW_DAYS)
    user_window = Window.partitionBy("user_id").orderBy("event_date")
    days_to_next = datediff(lead("event_date").over(user_window), "event_date")
    latest_visits = (
        events.select("user_id", "event_date")
        .distinct()
        .select(
            "event_date",
            least(days_to_next, lit(max_window_days)).alias("latest_for_days"),
            lag("event_date").over(user_window).isNull().alias("is_first"),
        )
        .groupBy("event_date", "latest_for_days", "is_first")
        .agg(count("*").alias("users"))
    )
    age = col("age")
    conditions = {f"users_{days}d": age < days for days in ACTIVITY_WINDOW_DAYS}
    conditions["new_users"] = (age == 0) & col("is_first")
    daily_counts = (
        latest_visits.withColumn(
            "age", explode(sequence(lit(0), lit(max_window_days - 1)))
        )
        .filter(age < col("latest_for_days"))
        .groupBy(date_add("event_date", age).alias("event_date"))
        .agg(
            *(
                F.sum(when(condition, col("users"))).alias(name)
                for name, condition in conditions.items()
            )
        )
    )
    return (
        all_days(events)
        .join(daily_counts, "event_date", "left")
        .fillna(0, list(conditions))
        .withColumn("stickiness", try_divide("users_1d", f"users_{max_window_days}d"))
    )


def repeat_purchases(events: DataFrame) -> DataFrame:
    """Count buyers who purchase again on a later day and summarize the intervals, per category.

    Intervals are whole days, so the histogram used for the median is bounded by the date range.
    """
    buyer_window = Window.partitionBy("category_code", "user_id").orderBy("event_date")
    return (
        events.filter(is_event_type(PURCHASE))
        .select("category_code", "user_id", "event_date")
        .distinct()
        .withColumn("number", row_number().over(buyer_window))
        .withColumn(
            "days", datediff("event_date", lag("event_date").over(buyer_window))
        )
        .groupBy("category_code")
        .agg(
            count_if(col("number") == 1).alias("buyers"),
            count_if(col("number") == 2).alias("repeat_buyers"),
            count("days").alias("intervals"),
            avg("days").alias("mean_days"),
            median("days").alias("median_days"),
        )
    )


def _compute_peak_hourly_events(events: DataFrame) -> DataFrame:
    """Compute each user's peak event count over a sliding 3600-second window."""
    expiry_flag = col("expires")
    deltas = (
        events.withColumn("expires", explode(lit([0, 1])))
        .groupBy(
            "user_id", (unix_seconds("event_time") + expiry_flag * HOUR).alias("second")
        )
        .agg(F.sum(1 - 2 * expiry_flag).alias("change"))
    )
    day = floor(col("second") / DAY)
    running_counts = with_running_aggregate(
        deltas, ["user_id"], day, ["second"], {"level": col("change")}
    )
    return running_counts.groupBy("user_id").agg(
        F.max("level").alias("busiest_hour_events")
    )


def crawler_accounts(
    events: DataFrame, min_daily_events: int = CRAWLER_MIN_DAILY_EVENTS
) -> DataFrame:
    """Return accounts with no purchases and at least ``min_daily_events`` events in a single day."""
    return materialize(
        events.groupBy("user_id", "event_date")
        .agg(count("*").alias("events"), count_event_type(PURCHASE).alias("purchases"))
        .groupBy("user_id")
        .agg(
            *sum_columns("events", "purchases"),
            F.max("events").alias("busiest_day_events"),
        )
        .filter(
            (col("purchases") == 0) & (col("busiest_day_events") >= min_daily_events)
        )
    )


def exclude_crawlers(
    events: DataFrame, min_daily_events: int = CRAWLER_MIN_DAILY_EVENTS
) -> DataFrame:
    """Filter out events from crawler accounts."""
    return lookup_join(
        events, crawler_accounts(events, min_daily_events), ["user_id"], "left_anti"
    )


def crawlers(
    events: DataFrame, min_daily_events: int = CRAWLER_MIN_DAILY_EVENTS
) -> DataFrame:
    """Report each crawler's event share, distinct products and peak daily and hourly event counts."""
    accounts = crawler_accounts(events, min_daily_events)
    crawler_events = lookup_join(events, accounts, ["user_id"], "left_semi")
    product_counts = crawler_events.groupBy("user_id").agg(
        count_distinct("product_id").alias("products")
    )
    event_share = col("events") / events.agg(count("*")).scalar()
    return (
        accounts.join(product_counts, "user_id")
        .join(_compute_peak_hourly_events(crawler_events), "user_id")
        .select(
            "user_id",
            "events",
            event_share.alias("event_share"),
            "products",
            "busiest_day_events",
            "busiest_hour_events",
        )
    )


def sample(events: DataFrame, fraction: float = 0.1, seed: int = 0) -> DataFrame:
    """Sample a fraction of users, keeping all their events so sessions and funnels stay intact.

    Users are selected by a hash of ``user_id``. The sample is deterministic and is a subset of any
    larger sample with the same seed.
    """
    normalized_hash = shiftrightunsigned(xxhash64(lit(seed), "user_id"), 11) / float(
        2**53
    )
    return events.filter(normalized_hash < fraction)
