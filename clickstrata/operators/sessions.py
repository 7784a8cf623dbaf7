"""Sessionization of user events by inactivity gap.

Sorting each user's events would send all of a crawler's traffic to one task. Instead, events are
bucketed into time slots short enough that inactivity within a slot can't exceed the gap. Each slot
therefore belongs to a single session, and only its first and last timestamps determine session
boundaries. With the default gap, the window covers at most 48 rows per user per day, regardless of
event volume.

Inactivity is measured in whole seconds. An interval equal to the gap doesn't start a new session.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    concat,
    count,
    count_distinct,
    count_if,
    isnotnull,
    lag,
    lit,
    timestamp_seconds,
    unix_seconds,
    zeroifnull,
)

from clickstrata.functions.utc import day_of, period_number
from clickstrata.operators.joins import lookup_join
from clickstrata.operators.layout import DayRangePartitioner
from clickstrata.schema import SESSION_GAP_SECONDS
from clickstrata.sources.scratch import materialize

# Slots with more events than this are too large to shuffle to one task before deduplication.
HOT_SLOT_EVENTS = 10_000


class Sessionizer:
    """Assigns gap-based sessions to an event log with the given user and time columns."""

    def __init__(
        self,
        gap_seconds: int = SESSION_GAP_SECONDS,
        user: str = "user_id",
        time: str = "event_time",
    ) -> None:
        if gap_seconds < 0:
            raise ValueError("the gap can't be negative")
        self.gap_seconds = gap_seconds
        self.user = user
        self.time = time
        self._slot_seconds = max(gap_seconds, 1)

    def assign(
        self, events: DataFrame, prior_state: DataFrame | None = None
    ) -> DataFrame:
        """Add ``session_id`` to every event, formatted as ``<user>_<1-based session number>``.

        Pass ``prior_state`` from ``standing`` to continue the sessions and numbering of earlier
        events, which must all precede ``events``. Events with a null user or time get no session.
        """
        return self.look_up(events, self.number(self.slots(events), prior_state))

    def assign_by_walk(self, events: DataFrame) -> DataFrame:
        """Add ``session_id`` like ``assign``, using a per-user window. Times must be non-null.

        Input already partitioned by user needs no shuffle, but each user must fit in one task.
        """
        window = Window.partitionBy(self.user).orderBy(self.time)
        is_start = is_session_start(
            lag(self.time).over(window), col(self.time), self.gap_seconds
        )
        sessionized_df = events.withColumn("_opens", is_start).withColumn(
            "session_no", count_if("_opens").over(window)
        )
        return sessionized_df.select(*events.columns, self.session_id())

    def standing(self, prior_events: DataFrame) -> DataFrame:
        """Aggregate sessionized events into per-user state: last event time and session count."""
        return prior_events.groupBy(self.user).agg(
            F.max(self.time).alias("seen_until"),
            count_distinct("session_id").alias("sessions_so_far"),
        )

    def assign_distinct(
        self,
        events: DataFrame,
        prior_state: DataFrame | None = None,
        crowded: int = HOT_SLOT_EVENTS,
    ) -> DataFrame:
        """Return ``assign(events.distinct())``, clustered by day, in one shuffle instead of three.

        Events and numbered slots are co-partitioned by day range. Duplicates share a slot, so they
        are colocated too. Only hot slots, those with more than ``crowded`` events, take a separate
        path that deduplicates before shuffling. ``events`` is read twice and should be cached.
        """
        slots = self.number(self.slots(events), prior_state)
        slots = materialize(slots.select(self.user, "slot", "events", "session_no"))
        slots = slots.withColumnRenamed("slot", "_slot")
        keys = [self.user, "_slot"]
        regular_slots = slots.filter(col("events") <= crowded)
        hot_slots = materialize(slots.filter(col("events") > crowded).drop("events"))
        slotted_df = events.withColumn("_slot", self._slot())

        day = day_of(timestamp_seconds(col("_slot") * self._slot_seconds))
        partitioner = DayRangePartitioner(
            events.sparkSession,
            dict(regular_slots.groupBy(day).sum("events").collect()),
        )
        # Partition size is bounded, so the slots fit in a hash table and the join needs no sort.
        lookup_df = partitioner.spread(regular_slots.drop("events"), day, keys).hint(
            "shuffle_hash"
        )
        regular_df = (
            partitioner.spread(
                lookup_join(slotted_df, hot_slots, keys, "left_anti"), day, keys
            )
            .join(lookup_df, [*keys, "lane"], "left")
            .distinct()
        )
        hot_df = (
            lookup_join(slotted_df, hot_slots, keys).distinct().withColumn("_day", day)
        )
        columns = [*events.columns, self.session_id()]
        return regular_df.select(columns).union(
            hot_df.hint("rebalance", "_day").select(columns)
        )

    def spans(self, events: DataFrame) -> DataFrame:
        """Return one row per session, with its number, ID, start time, end time and event count."""
        return (
            self.number(self.slots(events))
            .groupBy(self.user, "session_no")
            .agg(
                self.session_id(),
                F.min("start_time").alias("start_time"),
                F.max("end_time").alias("end_time"),
                F.sum("events").alias("events"),
            )
        )

    def slots(self, events: DataFrame, *extra_aggs: Column) -> DataFrame:
        """Aggregate to ``start_time``, ``end_time`` and ``events`` per user and ``slot``."""
        return (
            events.filter(isnotnull(self.user) & isnotnull(self.time))
            .groupBy(self.user, self._slot().alias("slot"))
            .agg(
                F.min(self.time).alias("start_time"),
                F.max(self.time).alias("end_time"),
                count("*").alias("events"),
                *extra_aggs,
            )
        )

    def number(
        self, slots: DataFrame, prior_state: DataFrame | None = None
    ) -> DataFrame:
        """Add each slot's session number as ``session_no``."""
        window = Window.partitionBy(self.user).orderBy("slot")
        last_seen = lag("end_time").over(window)
        offset = lit(0)
        if prior_state is not None:
            slots = slots.join(prior_state, self.user, "left")
            last_seen = coalesce(last_seen, "seen_until")
            offset = zeroifnull("sessions_so_far")
        is_start = is_session_start(last_seen, col("start_time"), self.gap_seconds)
        return slots.withColumn("opens", is_start).withColumn(
            "session_no", offset + count_if("opens").over(window)
        )

    def look_up(
        self, events: DataFrame, numbered_slots: DataFrame, name: str = "session_id"
    ) -> DataFrame:
        """Join events to numbered slots to add the session ID, or null if no slot matches."""
        slotted_df = events.withColumn("_slot", self._slot())
        lookup_df = numbered_slots.select(
            self.user, col("slot").alias("_slot"), "session_no"
        )
        joined_df = lookup_join(slotted_df, lookup_df, [self.user, "_slot"], "left")
        return joined_df.select(*events.columns, self.session_id().alias(name))

    def session_id(self) -> Column:
        """Build the ``session_id`` expression from the user column and ``session_no``."""
        parts = (
            col(self.user).cast("string"),
            lit("_"),
            col("session_no").cast("string"),
        )
        return concat(*parts).alias("session_id")

    def _slot(self) -> Column:
        return period_number(self.time, self._slot_seconds)


def is_session_start(last_seen: Column, time: Column, gap_seconds: int) -> Column:
    """Return whether an event at ``time`` starts a session, given the user's last event time."""
    return last_seen.isNull() | (
        unix_seconds(time) - unix_seconds(last_seen) > gap_seconds
    )


def sessionize(events: DataFrame, gap_seconds: int = SESSION_GAP_SECONDS) -> DataFrame:
    """Add ``session_id`` to an event log with ``user_id`` and ``event_time`` columns."""
    return Sessionizer(gap_seconds).assign(events)
