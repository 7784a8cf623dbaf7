"""Incremental silver loads: append new events and merge late-arriving events.

Unlike the full build, these jobs never impute prices. A delivery's median would differ from
the one used before, so a resent event would no longer be detected as a duplicate.

Neither job reads events from date partitions that it doesn't modify. User session history comes
from a table of session slots, which is stored under the silver path and kept in sync with it.
"""

import logging
from collections.abc import Iterator, Mapping
from contextlib import contextmanager
from datetime import UTC, date, datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    coalesce,
    col,
    concat_ws,
    count,
    explode,
    isnull,
    lit,
    substring_index,
    unix_micros,
    when,
)

from clickstrata.functions.measures import concat_matching_names
from clickstrata.functions.utc import day_of, period_number
from clickstrata.operators.cleaning import (
    drop_null_keys,
    drop_duplicate_events,
    fill_unknown,
    cast_events,
    cast_events_with_raw,
    exclude_existing_events,
)
from clickstrata.operators.sessions import Sessionizer
from clickstrata.plans.silver import with_load_columns
from clickstrata.schema import (
    EVENT_COLUMNS,
    KEY_COLUMNS,
    SESSION_GAP_SECONDS,
    SESSION_KEY,
)
from clickstrata.session import cached
from clickstrata.sources import files
from clickstrata.sources.partitioned import PartitionedTable, stored_days
from clickstrata.sources.scratch import materialize, working_tables
from clickstrata.sources.summaries import DaySummary

log = logging.getLogger(__name__)

REQUIRED_COLUMNS = (*KEY_COLUMNS, "price")


def complete_events(raw: DataFrame) -> DataFrame:
    """Return typed, deduplicated events with non-null keys and price."""
    typed_df = cast_events(raw).select(*EVENT_COLUMNS)
    return drop_duplicate_events(
        fill_unknown(drop_null_keys(typed_df, REQUIRED_COLUMNS))
    )


def deliveries(late_events: DataFrame) -> Iterator[tuple[date, DataFrame]]:
    """Split late-arriving events by ``delivered_on``, oldest first."""
    for (day,) in sorted(late_events.select("delivered_on").distinct().collect()):
        yield day, late_events.filter(col("delivered_on") == day).drop("delivered_on")


def _slot_boundaries(events: DataFrame) -> DataFrame:
    """Return the first and last event time per session and slot, which suffice to sessionize."""
    slot = period_number("event_time", SESSION_GAP_SECONDS)
    boundaries = array_distinct(array(F.min("event_time"), F.max("event_time")))
    slots_df = events.groupBy("event_date", *SESSION_KEY, slot).agg(
        boundaries.alias("ends")
    )
    return slots_df.select(
        "event_date", *SESSION_KEY, explode("ends").alias("event_time")
    )


def session_table(silver: PartitionedTable) -> DaySummary:
    """Return silver's table of session slots. Its first refresh scans all of silver."""
    return DaySummary(silver, files.join(silver.path, "_sessions"), _slot_boundaries)


def _read_session_history(users: DataFrame, silver: PartitionedTable) -> DataFrame:
    """Return these users' slot boundaries, which yield the same sessions as their stored events."""
    session_summary = session_table(silver)
    session_summary.refresh()
    user_ids_df = materialize(users.select("user_id").distinct())
    return session_summary.read().join(user_ids_df, "user_id", "left_semi")


@contextmanager
def _validated_events(
    raw: DataFrame, set_aside_path: str, more_reasons: Mapping[str, Column]
) -> Iterator[DataFrame]:
    """Quarantine invalid rows with their reasons and yield the valid rows, cached for the block."""
    rules = {f"no_{name}": isnull(name) for name in REQUIRED_COLUMNS} | dict(
        more_reasons
    )
    is_valid = col("reason") == ""
    df = (
        cast_events_with_raw(raw)
        .withColumn("reason", concat_matching_names(rules))
        .withColumn("raw", when(~is_valid, col("raw")))
    )
    with cached(df), working_tables(raw.sparkSession):
        df.filter(~is_valid).select("raw.*", "reason").write.parquet(
            set_aside_path, "overwrite"
        )
        yield fill_unknown(df.filter(is_valid).select(*EVENT_COLUMNS))


def append_newer(
    silver: PartitionedTable,
    raw: DataFrame,
    set_aside_path: str,
    loaded_at: datetime | None = None,
) -> list[date]:
    """Append raw events newer than the latest stored event time, and return their dates.

    Open sessions and their numbering are continued. Incomplete and late rows are quarantined in
    ``set_aside_path`` with the reason; ``merge_late`` can load the late ones. The append is
    all-or-nothing and idempotent.
    """
    silver.recover()
    last_day = stored_days(silver)[-1:]
    (high_watermark,) = (
        silver.read(last_day).agg(F.max(unix_micros("event_time"))).first()
    )
    is_late = coalesce(unix_micros("event_time") <= lit(high_watermark), lit(False))
    sessionizer = Sessionizer()
    with _validated_events(
        raw, set_aside_path, {"not_after_stored": is_late}
    ) as new_df:
        sessionized_df = sessionizer.assign_distinct(
            new_df, sessionizer.standing(_read_session_history(new_df, silver))
        )
        days = silver.append(
            with_load_columns(sessionized_df, loaded_at), arranged=True
        )
    log.info("appended to %d days of %s", len(days), silver.path)
    return [date.fromisoformat(day) for day in days]


def _stored_session_no() -> Column:
    """Aggregate to ``stored_no``: the session number if all rows share a valid ID, else null."""
    parsed_no = substring_index("session_id", "_", -1).try_cast("bigint")
    stored_no = when(
        col("session_id") == concat_ws("_", "user_id", parsed_no), parsed_no
    )
    is_consistent = (count(stored_no) == count("*")) & (
        F.min(stored_no) == F.max(stored_no)
    )
    return when(is_consistent, F.min(stored_no)).alias("stored_no")


def merge_late(
    silver: PartitionedTable,
    raw: DataFrame,
    set_aside_path: str,
    loaded_at: datetime | None = None,
) -> list[date]:
    """Insert a delivery's events that are missing from silver, and return the rewritten dates.

    A late event may extend, merge or add sessions, so its user's sessions are renumbered. Only
    partitions with new or renumbered rows are rewritten. The merge is idempotent.
    """
    silver.recover()
    with _validated_events(raw, set_aside_path, {}) as valid_df:
        existing_df = silver.read(silver.partitions_of(with_load_columns(valid_df)))
        new_df = materialize(
            exclude_existing_events(drop_duplicate_events(valid_df), existing_df)
        )
        new_df, sessionizer = with_load_columns(new_df, loaded_at), Sessionizer()

        def union_new_events(stored_df: DataFrame) -> DataFrame:
            return stored_df.unionByName(new_df, allowMissingColumns=True)

        slots_df = sessionizer.slots(
            union_new_events(_read_session_history(new_df, silver)),
            _stored_session_no(),
        )
        needs_renumbering = ~col("stored_no").eqNullSafe(col("session_no"))
        stale_df = materialize(sessionizer.number(slots_df).filter(needs_renumbering))
        days = silver.partitions_of(
            stale_df.select(day_of("start_time").alias("event_date"))
        )
        if days:
            merged_df = sessionizer.look_up(
                union_new_events(silver.read(days)), stale_df, "new_id"
            )
            renumbered_df = merged_df.withColumn(
                "session_id", coalesce("new_id", "session_id")
            )
            silver.replace_partitions(renumbered_df)
    log.info("rewrote %d days of %s", len(days), silver.path)
    return days


def merge_deliveries(
    silver: PartitionedTable,
    late_events: DataFrame,
    quarantine_root: str,
    loaded_at: datetime | None = None,
) -> None:
    """Merge late-arriving events one delivery at a time, in ``delivered_on`` order."""
    loaded_at = loaded_at or datetime.now(UTC)
    for day, batch_df in deliveries(late_events):
        merge_late(
            silver,
            batch_df,
            files.join(quarantine_root, f"delivered_on={day}"),
            loaded_at,
        )
