"""Streaming jobs for visitor behaviour: sessions, the hourly funnel and abandoned carts."""

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_get,
    bit_or,
    bitwise_not,
    call_function,
    col,
    count,
    explode,
    greatest,
    isnotnull,
    least,
    lit,
    sequence,
    session_window,
    timestamp_seconds,
    unix_seconds,
    when,
    window,
)

from clickstrata.functions.measures import (
    count_event_type,
    funnel_counts,
    is_event_type,
    sum_columns,
    view_rates,
)
from clickstrata.functions.utc import MINUTE
from clickstrata.schema import (
    CART,
    FUNNEL_TYPES,
    LATENESS_SECONDS,
    PURCHASE,
    SESSION_GAP_SECONDS,
)
from clickstrata.streaming.bus import after_watermark, filter_on_time_events
from clickstrata.streaming.job import AppendModeJob


def _rename_state_fields(state_df: DataFrame, fields_ddl: str) -> DataFrame:
    """Rename aggregation state fields, which Spark names after their aggregate functions."""
    return state_df.withColumn("value", col("value").cast(f"struct<{fields_ddl}>"))


@dataclass(frozen=True)
class LiveSessions(AppendModeJob):
    """Sessionize events as in batch, emitting each session once it can no longer be extended.

    Spark merges adjacent session windows, and event times are whole seconds, so events exactly
    ``gap_seconds`` apart stay in the same session, as they do in batch.
    """

    gap_seconds: int = SESSION_GAP_SECONDS
    lateness_seconds: int = LATENESS_SECONDS

    _measures = (
        "start_time timestamp, end_time timestamp, events bigint, purchases bigint"
    )
    columns = f"user_id bigint, {_measures}"

    def final_rows(self, messages: DataFrame) -> DataFrame:
        """Aggregate each user's events by session window."""
        return (
            filter_on_time_events(messages, self.lateness_seconds)
            .filter(isnotnull("user_id"))
            .groupBy(
                "user_id", session_window("event_time", f"{self.gap_seconds} seconds")
            )
            .agg(
                F.min("event_time").alias("start_time"),
                F.max("event_time").alias("end_time"),
                count("*").alias("events"),
                count_event_type(PURCHASE).alias("purchases"),
            )
            .drop("session_window")
        )

    def from_state(self, read_state: Callable[..., DataFrame]) -> DataFrame:
        """Return the open sessions from the state store."""
        fields_ddl = f"user_id bigint, span struct<start timestamp, end timestamp>, {self._measures}"
        return (
            _rename_state_fields(read_state(), fields_ddl)
            .select("value.*")
            .drop("span")
        )


@dataclass(frozen=True)
class HourlyFunnel(AppendModeJob):
    """Compute the conversion funnel per event-time hour, with an exact distinct user count.

    Streaming queries don't support distinct aggregations, so events are aggregated by hour and
    user, then rolled up by hour when the window closes.
    """

    lateness_seconds: int = LATENESS_SECONDS

    _counts = "views bigint, carts bigint, purchases bigint"
    _rates = "cart_rate_pct double, purchase_rate_pct double"
    columns = f"hour_start timestamp, {_counts}, users bigint, {_rates}"

    def final_rows(self, messages: DataFrame) -> DataFrame:
        """Aggregate funnel events by hour and user, then by hour."""
        events = filter_on_time_events(messages, self.lateness_seconds)
        funnel_events = events.filter(
            is_event_type(*FUNNEL_TYPES) & isnotnull("user_id")
        )
        user_counts = funnel_events.groupBy(
            window("event_time", "1 hour"), "user_id"
        ).agg(*funnel_counts())
        return self._by_hour(user_counts)

    def from_state(self, read_state: Callable[..., DataFrame]) -> DataFrame:
        """Aggregate open windows. Operator IDs start at the sink, so per-user state has ID 1."""
        user_counts = _rename_state_fields(read_state(operatorId=1), self._counts)
        return self._by_hour(user_counts.select("key.window", "value.*"))

    @staticmethod
    def _by_hour(user_counts: DataFrame) -> DataFrame:
        count_cols = ("views", "carts", "purchases")
        totals = user_counts.groupBy("window").agg(
            *sum_columns(*count_cols), count("*").alias("users")
        )
        hour_start = col("window.start").alias("hour_start")
        return totals.select(hour_start, *count_cols, "users", *view_rates())


def _seconds_below_mask(second: Column) -> Column:
    """Return a bitmask with one bit set for each second of the minute before ``second``."""
    clamped = greatest(least(second, lit(MINUTE)), lit(0)).cast("int")
    return call_function("shiftleft", lit(1).cast("bigint"), clamped) - 1


@dataclass(frozen=True)
class AbandonedCarts(AppendModeJob):
    """Emit an alert for each carted product that the user doesn't buy within ``wait_seconds``.

    Cart events are never joined to purchases. For each user, product and minute, the state holds
    two bitmasks: the seconds with a cart event, and the seconds covered by a purchase. Duplicate
    and out-of-order events don't affect the masks. A minute's alerts are emitted when its last cart
    is due. Each purchase updates one state row per minute of the wait, so this approach suits
    waits of up to a few hours.
    """

    wait_seconds: int = 30 * MINUTE
    lateness_seconds: int = LATENESS_SECONDS

    columns = (
        "user_id bigint, product_id bigint, cart_time timestamp, due_time timestamp"
    )

    def final_rows(self, messages: DataFrame) -> DataFrame:
        """Aggregate the bitmasks over sliding windows of one minute plus the wait period."""
        is_relevant = (
            is_event_type(CART, PURCHASE)
            & isnotnull("user_id")
            & isnotnull("product_id")
        )
        sliding_window = window(
            "event_time", f"{MINUTE + self.wait_seconds} seconds", "1 minute"
        )
        offset = unix_seconds("event_time") - unix_seconds("window.start")

        def build_mask(event_type: str, lookback_seconds: int) -> Column:
            covered_bits = _seconds_below_mask(offset + 1) - _seconds_below_mask(
                offset - lookback_seconds
            )
            return bit_or(when(is_event_type(event_type), covered_bits).otherwise(0))

        return self._alerts(
            filter_on_time_events(messages, self.lateness_seconds)
            .filter(after_watermark(is_relevant))
            .select("user_id", "product_id", "event_type", "event_time", sliding_window)
            .filter(is_event_type(PURCHASE) | (offset < MINUTE))
            .groupBy("window", "user_id", "product_id")
            .agg(
                build_mask(CART, 0).alias("carted"),
                build_mask(PURCHASE, self.wait_seconds).alias("settled"),
            )
        )

    def from_state(self, read_state: Callable[..., DataFrame]) -> DataFrame:
        """Return the pending carts that have no matching purchase yet."""
        state_df = _rename_state_fields(read_state(), "carted bigint, settled bigint")
        return self._alerts(state_df.select("key.*", "value.*"))

    def _alerts(self, minute_masks: DataFrame) -> DataFrame:
        abandoned_mask = col("carted").bitwiseAND(bitwise_not("settled"))
        cart_epoch_seconds = unix_seconds("window.start") + col("second")
        return (
            minute_masks.filter(abandoned_mask != 0)
            .withColumn("second", explode(sequence(lit(0), lit(MINUTE - 1))))
            .filter(bit_get(abandoned_mask, col("second")) == 1)
            .select(
                "user_id",
                "product_id",
                timestamp_seconds(cart_epoch_seconds).alias("cart_time"),
                timestamp_seconds(cart_epoch_seconds + self.wait_seconds).alias(
                    "due_time"
                ),
            )
        )
