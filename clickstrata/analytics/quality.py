"""Data quality reports for raw and cleaned data. Violations are returned as rows, never raised."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count_if,
    explode_outer,
    isnull,
    length,
    lit,
    struct,
    unix_micros,
    when,
)

from clickstrata.functions.measures import funnel_counts, is_event_type, sum_columns
from clickstrata.functions.parsing import PARSERS, parse_text, parse_time
from clickstrata.functions.payloads import decode_payload
from clickstrata.functions.rules import (
    any_null,
    is_invalid_price,
    is_invalid_event_type,
    is_funnel_monotonic,
)
from clickstrata.functions.utc import HOUR, day_of, period_start
from clickstrata.operators.cleaning import (
    NullPolicy,
    drop_null_keys,
    fill_unknown,
    cast_events,
)
from clickstrata.operators.quantiles import order_statistics, percentile_rank
from clickstrata.schema import (
    EVENT_COLUMNS,
    FUNNEL_TYPES,
    KEY_COLUMNS,
    LATENESS_SECONDS,
)
from clickstrata.sources.scratch import keeps_only_result, materialize

# Columns that must be non-null in every silver row.
REQUIRED_IN_SILVER = ("event_time", "event_type", "user_id", "session_id")


def _count_rows_where(condition: Column) -> Column:
    """Return an aggregate that sums ``copies`` over pre-aggregated rows matching ``condition``."""
    return F.sum(when(condition, col("copies")).otherwise(0))


def report(
    events: DataFrame,
    required_columns: Sequence[str] = REQUIRED_IN_SILVER,
    allowed_types: Sequence[str] = FUNNEL_TYPES,
) -> DataFrame:
    """Validate cleaned events against all rules in one scan and return one row per rule."""
    violations = {
        f"not_null_{name}": count_if(isnull(name)) for name in required_columns
    }
    violations["price_positive"] = count_if(is_invalid_price())
    violations["event_type_allowed"] = count_if(is_invalid_event_type(allowed_types))
    violations["funnel_monotone"] = (~is_funnel_monotonic()).cast("bigint")
    return (
        events.agg(*(count.alias(name) for name, count in violations.items()))
        .unpivot([], list(violations), "check_name", "violations")
        .withColumn("passed", col("violations") == 0)
    )


def funnel_violations(events: DataFrame) -> DataFrame:
    """Find products with more carts than views or more purchases than carts.

    Either case indicates broken tracking.
    """
    return (
        events.filter(is_event_type(*FUNNEL_TYPES))
        .groupBy("product_id")
        .agg(*funnel_counts())
        .withColumn("more_carts_than_views", col("carts") > col("views"))
        .withColumn("more_purchases_than_carts", col("purchases") > col("carts"))
        .filter(col("more_carts_than_views") | col("more_purchases_than_carts"))
    )


def column_profile(raw: DataFrame) -> DataFrame:
    """Profile each raw export column: missing and unparseable values, cardinality and mode.

    Value counts are computed first so that each distinct string is parsed only once.
    """
    column_name = col("column_name")
    value = col("value")
    text = parse_text(value)
    parse_failed = coalesce(
        *(
            when(column_name == key, parse(value).isNull())
            for key, parse in PARSERS.items()
        )
    )
    counts = {
        "row_count": F.sum("copies"),
        "null_count": _count_rows_where(value.isNull()),
        "empty_count": _count_rows_where(value == ""),
        "unreadable": _count_rows_where(text.isNotNull() & parse_failed),
        "distinct_values": F.count(text),
    }
    mode = F.min(
        when(text.isNotNull(), struct((-col("copies")).alias("rarity"), value))
    )
    profile = (
        raw.unpivot([], list(EVENT_COLUMNS), "column_name", "value")
        .groupBy(column_name, value)
        .agg(F.count("*").alias("copies"))
        .groupBy(column_name)
        .agg(
            *(count.alias(key) for key, count in counts.items()),
            F.max(length(text)).alias("max_length"),
            mode["value"].alias("top_value"),
            (-mode["rarity"]).alias("top_count"),
        )
    )
    columns = raw.sparkSession.tvf.explode(lit(list(EVENT_COLUMNS))).toDF("column_name")
    return columns.join(profile, "column_name", "left").fillna(0, list(counts))


def duplicates(raw: DataFrame) -> DataFrame:
    """Find duplicate events in an export. ``spellings`` counts their distinct raw variants."""
    raw_variants = raw.groupBy(*EVENT_COLUMNS).agg(F.count("*").alias("copies"))
    return (
        fill_unknown(drop_null_keys(cast_events(raw_variants)))
        .groupBy(*EVENT_COLUMNS)
        .agg(*sum_columns("copies"), F.count("*").alias("spellings"))
        .filter(col("copies") > 1)
    )


def price_policy_effect(raw: DataFrame) -> DataFrame:
    """Apply the null price policy to raw events and return each price before and after."""
    keyed_events = drop_null_keys(cast_events(raw))
    policy = NullPolicy.measure(keyed_events)
    return policy.apply(keyed_events.withColumn("price_before", col("price"))).select(
        "event_time",
        "user_id",
        "product_id",
        "price_before",
        "price",
        lit(policy.null_rate).alias("null_rate"),
        lit(policy.action).alias("action"),
    )


def reconciliation(raw: DataFrame) -> DataFrame:
    """Reconcile daily bronze and silver row counts.

    Each bronze row is either retained or dropped for a null key, its price, or as a duplicate.
    """
    typed_events = cast_events(raw)
    policy = NullPolicy.measure(drop_null_keys(typed_events))
    has_null_key = any_null(KEY_COLUMNS)
    is_valid = ~has_null_key & ~policy.drops()
    return (
        fill_unknown(policy.fill(typed_events))
        .groupBy(*EVENT_COLUMNS)
        .agg(F.count("*").alias("copies"))
        .groupBy(day_of("event_time").alias("event_date"))
        .agg(
            F.sum("copies").alias("bronze_rows"),
            _count_rows_where(has_null_key).alias("dropped_keys"),
            _count_rows_where(~has_null_key & policy.drops()).alias("dropped_price"),
            (_count_rows_where(is_valid) - count_if(is_valid)).alias("dropped_repeats"),
            count_if(is_valid).alias("silver_rows"),
        )
    )


@keeps_only_result
def message_delays(
    messages: DataFrame, lateness_seconds: int = LATENESS_SECONDS
) -> DataFrame:
    """Count late, early and malformed messages per arrival hour, with exact delay percentiles."""
    delay_us = unix_micros("received_at") - unix_micros(
        parse_time(col("fields.event_time"))
    )
    delay = col("delay")
    delays = materialize(
        messages.withColumn(
            "fields", explode_outer(decode_payload(col("payload")))
        ).select(
            period_start("received_at", HOUR).alias("hour_start"),
            (delay_us / 1e6).alias("delay"),
        )
    )
    counts = delays.groupBy("hour_start").agg(
        F.count("*").alias("messages"),
        count_if(delay.isNull()).alias("unreadable"),
        count_if(delay < 0).alias("early"),
        count_if(delay > lateness_seconds).alias("late"),
    )
    ranks = {
        "p50_delay": percentile_rank(50),
        "p99_delay": percentile_rank(99),
        "max_delay": percentile_rank(100),
    }
    percentiles = order_statistics(delays, ["hour_start"], "delay", ranks)
    return counts.join(percentiles, "hour_start", "left")
