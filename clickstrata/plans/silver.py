"""Silver layer: typed, cleaned, deduplicated and sessionized events, partitioned by date."""

import logging
from contextlib import nullcontext
from datetime import UTC, datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from clickstrata.functions.utc import day_of
from clickstrata.operators.cleaning import (
    NullPolicy,
    drop_null_keys,
    drop_duplicate_events,
    fill_unknown,
    cast_events,
)
from clickstrata.operators.joins import lookup_join
from clickstrata.operators.ordered import LARGE_GROUP_ROWS
from clickstrata.operators.sessions import Sessionizer, sessionize
from clickstrata.plans.stopwatch import Stopwatch
from clickstrata.session import cached
from clickstrata.sources import files
from clickstrata.sources.exports import read_bronze
from clickstrata.sources.history import BASELINE
from clickstrata.sources.partitioned import silver_table
from clickstrata.sources.scratch import materialize, working_tables

log = logging.getLogger(__name__)

JOB_NAME = "silver_transform"


def with_load_columns(
    events: DataFrame, loaded_at: datetime | None = None
) -> DataFrame:
    """Add ``ingestion_ts`` (the same load time for all rows) and ``event_date`` (in UTC)."""
    load_time = lit(loaded_at or datetime.now(UTC))
    return events.withColumns(
        {"ingestion_ts": load_time, "event_date": day_of("event_time")}
    )


def _deduplicate_and_sessionize(events: DataFrame) -> DataFrame:
    """Deduplicate and sessionize events in one shuffle, since duplicates share a ``user_id``.

    Only skewed users, with too many events for one task, need a separate shuffle for each step.
    """
    user_key = ["user_id"]
    skewed_users_df = materialize(
        events.groupBy(user_key).count().filter(col("count") > LARGE_GROUP_ROWS)
    )

    def process_unskewed(df: DataFrame) -> DataFrame:
        return Sessionizer().assign_by_walk(
            drop_duplicate_events(df.repartition(*user_key))
        )

    if skewed_users_df.isEmpty():
        return process_unskewed(events)
    unskewed_df = process_unskewed(
        lookup_join(events, skewed_users_df, user_key, "left_anti")
    )
    return unskewed_df.union(
        sessionize(
            drop_duplicate_events(
                lookup_join(events, skewed_users_df, user_key, "left_semi")
            )
        )
    )


def _clean_and_enrich(
    df: DataFrame, policy: NullPolicy, one_shuffle: bool = False
) -> DataFrame:
    filled_df = fill_unknown(policy.apply(df))
    if one_shuffle:
        return with_load_columns(Sessionizer().assign_distinct(filled_df))
    return with_load_columns(_deduplicate_and_sessionize(filled_df))


def to_silver(bronze_df: DataFrame) -> DataFrame:
    """Transform raw events into silver rows. Eagerly computes price stats and per-user counts."""
    valid_df = drop_null_keys(cast_events(bronze_df))
    return _clean_and_enrich(valid_df, NullPolicy.measure(valid_df))


def build_silver(
    spark: SparkSession,
    bronze_path: str,
    silver_path: str,
    history_path: str,
    label: str = BASELINE,
    optimize: bool = False,
    multiline: bool = False,
) -> NullPolicy:
    """Rebuild silver from bronze, record the timings under a label, and return the price policy.

    With ``optimize``, the CSV is parsed once, the typed rows are cached for later passes, and one
    shuffle covers deduplication, sessionization and date partitioning. Otherwise every pass
    rereads bronze, which is slower but needs no cache space. The output is the same.
    """
    files.require_disjoint_paths(spark, bronze_path, silver_path)
    stopwatch = Stopwatch(JOB_NAME, label)
    typed_df = cast_events(read_bronze(spark, bronze_path, multiline))
    stopwatch.lap("list_bronze")

    with cached(typed_df) if optimize else nullcontext(), working_tables(spark):
        # Filter null keys after caching; otherwise Spark would parse the keys twice.
        valid_df = drop_null_keys(typed_df)
        policy = NullPolicy.measure(valid_df)
        log.info(
            "%d rows pass the key check; %.2f%% have no price; action: %s",
            policy.rows,
            100 * policy.null_rate,
            policy.action,
        )
        stopwatch.lap("check_prices")

        silver_df = _clean_and_enrich(valid_df, policy, one_shuffle=optimize)
        silver_table(spark, silver_path).overwrite(silver_df, arranged=optimize)
        stopwatch.lap("write_silver")

    stopwatch.record(spark, history_path)
    return policy
