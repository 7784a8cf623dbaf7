"""Session reports: activity, duration and sensitivity to the sessionization rule."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_join,
    array_position,
    avg,
    bool_or,
    col,
    collect_list,
    collect_set,
    count,
    count_distinct,
    count_if,
    desc,
    inline,
    isnotnull,
    lag,
    lit,
    pmod,
    regexp_replace,
    replace,
    sort_array,
    struct,
    substr,
    transform,
    unix_seconds,
    when,
)

from clickstrata.functions.measures import (
    funnel_counts,
    is_event_type,
    round_to_cents,
    sale_amount,
    sum_columns,
)
from clickstrata.functions.utc import HOUR, MINUTE, day_of, period_number
from clickstrata.operators.quantiles import exact_median
from clickstrata.operators.ranking import top_k
from clickstrata.operators.sessions import Sessionizer, is_session_start
from clickstrata.schema import FUNNEL_TYPES, PURCHASE, SESSION_KEY
from clickstrata.sources.scratch import keeps_only_result, materialize


def _session_duration() -> Column:
    """Return an aggregate of seconds from the earliest ``start_time`` to latest ``end_time``."""
    seconds = unix_seconds(F.max("end_time")) - unix_seconds(F.min("start_time"))
    return seconds.alias("duration_sec")


def summary(events: DataFrame) -> DataFrame:
    """Return one row per session: duration, event counts, revenue, and entry and exit products."""
    by_product = events.groupBy(*SESSION_KEY, "product_id").agg(
        F.min("event_time").alias("start_time"),
        F.max("event_time").alias("end_time"),
        count("*").alias("events"),
        *funnel_counts(),
        F.sum(sale_amount()).alias("amount"),
    )

    def product_sort_key(time_column: str) -> Column:
        return when(isnotnull("product_id"), struct(time_column, "product_id"))

    return by_product.groupBy(*SESSION_KEY).agg(
        F.min("start_time").alias("start_time"),
        F.max("end_time").alias("end_time"),
        _session_duration(),
        *sum_columns("events", "views", "carts", "purchases"),
        count("product_id").alias("products"),
        round_to_cents(F.sum("amount")).alias("revenue"),
        F.min(product_sort_key("start_time"))["product_id"].alias("entry_product_id"),
        F.max(product_sort_key("end_time"))["product_id"].alias("exit_product_id"),
    )


@keeps_only_result
def daily_metrics(events: DataFrame) -> DataFrame:
    """Return session count, bounce rate, conversion rate and duration by session start date."""
    epoch_seconds = unix_seconds("event_time")
    sessions = materialize(
        events.groupBy(*SESSION_KEY)
        .agg(
            day_of(F.min("event_time")).alias("start_date"),
            (F.max(epoch_seconds) - F.min(epoch_seconds)).alias("duration"),
            count("*").alias("events"),
            bool_or(is_event_type(PURCHASE)).alias("converted"),
        )
        .drop("session_id")
    )
    daily = sessions.groupBy("start_date").agg(
        count("*").alias("sessions"),
        count_distinct("user_id").alias("users"),
        avg((col("events") == 1).cast("int")).alias("bounce_rate"),
        avg(col("converted").cast("int")).alias("conversion_rate"),
        avg("events").alias("mean_events"),
        avg("duration").alias("mean_duration_sec"),
    )
    medians = exact_median(sessions, ["start_date"], "duration", "median_duration_sec")
    return daily.join(medians, "start_date")


def gap_sensitivity(
    events: DataFrame, gaps_minutes: Sequence[int] = (5, 15, 30, 60, 120)
) -> DataFrame:
    """Return session count and duration statistics for each inactivity gap.

    Time slots valid for the shortest gap are valid for all longer ones, so all gaps share one sort.
    """
    user_window = Window.partitionBy("user_id").orderBy("slot")

    def number_sessions(minutes: int) -> Column:
        is_start = is_session_start(
            col("last_seen"), col("start_time"), minutes * MINUTE
        )
        session_number = count_if(is_start).over(user_window)
        return struct(
            lit(minutes).alias("gap_minutes"), session_number.alias("session_no")
        )

    by_gap = (
        Sessionizer(min(gaps_minutes) * MINUTE)
        .slots(events)
        .withColumn("last_seen", lag("end_time").over(user_window))
        .withColumn("numberings", array(*map(number_sessions, gaps_minutes)))
        .select("user_id", "start_time", "end_time", inline("numberings"))
        .groupBy("user_id", "gap_minutes", "session_no")
        .agg(_session_duration())
        .groupBy("gap_minutes")
        .agg(
            count("*").alias("sessions"),
            count_if(col("duration_sec") == 0).alias("instant_sessions"),
            avg("duration_sec").alias("mean_duration_sec"),
            F.max("duration_sec").alias("max_duration_sec"),
        )
    )
    gaps = events.sparkSession.tvf.explode(lit(list(gaps_minutes))).toDF("gap_minutes")
    return gaps.join(by_gap, "gap_minutes", "left").fillna(
        0, ["sessions", "instant_sessions"]
    )


def top_paths(events: DataFrame, k: int = 100) -> DataFrame:
    """Return the k most common view/cart/purchase paths, with consecutive repeats collapsed.

    Paths are encoded as one digit per step, built in hourly segments and decoded only for output.
    This bounds the set collected per session and hour to three steps per second.
    """
    num_types = len(FUNNEL_TYPES)
    repeat_pattern = "|".join(f"(?<={digit}){digit}+" for digit in range(num_types))

    def encode_path(parts: Column) -> Column:
        return regexp_replace(array_join(parts, ""), repeat_pattern, "").alias("digits")

    digit = array_position(lit(list(FUNNEL_TYPES)), col("event_type")) - 1
    steps = sort_array(collect_set(unix_seconds("event_time") * num_types + digit))
    path_counts = (
        events.filter(is_event_type(*FUNNEL_TYPES))
        .groupBy(*SESSION_KEY, period_number("event_time", HOUR).alias("hour"))
        .agg(
            encode_path(
                transform(steps, lambda x: pmod(x, lit(num_types)).cast("string"))
            )
        )
        .groupBy(*SESSION_KEY)
        .agg(encode_path(sort_array(collect_list(struct("hour", "digits")))["digits"]))
        .groupBy("digits")
        .agg(count("*").alias("sessions"))
    )
    decoded_path = col("digits")
    for index, event_type in enumerate(FUNNEL_TYPES):
        decoded_path = replace(decoded_path, lit(str(index)), lit(f">{event_type}"))
    paths = path_counts.select(substr(decoded_path, lit(2)).alias("path"), "sessions")
    share = col("sessions") / path_counts.agg(F.sum("sessions")).scalar()
    return top_k(paths, [desc("sessions"), "path"], k).withColumn(
        "session_share", share
    )


def source_agreement(events: DataFrame) -> DataFrame:
    """Compare source session IDs with the computed sessions for each user.

    A source session is split if it spans several computed sessions, and a computed session is
    merged if it spans several source sessions. The two are identical if they map one-to-one.
    """
    pair_key = ["user_id", "user_session", "session_id"]
    pairs = events.select(*pair_key).distinct()
    # Key each session by its minimum matching ID, so one-to-one matches fall in the same group.
    source_sessions = pairs.groupBy("user_id", "user_session").agg(
        F.min("session_id").alias("session_id"), count("*").alias("sessions")
    )
    computed_sessions = pairs.groupBy(*SESSION_KEY).agg(
        F.min("user_session").alias("user_session"), count("*").alias("tokens")
    )
    return (
        source_sessions.unionByName(computed_sessions, allowMissingColumns=True)
        .groupBy(*pair_key)
        .agg(*sum_columns("sessions", "tokens"))
        .groupBy("user_id")
        .agg(
            count("sessions").alias("source_sessions"),
            count("tokens").alias("computed_sessions"),
            count_if(col("sessions") > 1).alias("split_sources"),
            count_if(col("tokens") > 1).alias("merged_sessions"),
            count_if((col("sessions") == 1) & (col("tokens") == 1)).alias("identical"),
        )
    )
