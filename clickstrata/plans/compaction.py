"""Compaction of the small files that repeated loads leave in the silver table."""

import logging
from dataclasses import dataclass
from datetime import date
from itertools import accumulate

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_distinct, pmod, xxhash64

from clickstrata.operators.layout import build_day_lookup
from clickstrata.schema import EVENT_COLUMNS
from clickstrata.sources.partitioned import PartitionedTable

log = logging.getLogger(__name__)

TARGET_FILE_BYTES = 128 * 2**20


@dataclass(frozen=True)
class DayFileStats:
    """File count and sizes for one daily partition."""

    count: int
    total_bytes: int
    largest_bytes: int

    def wanted(self, target_bytes: int) -> int | None:
        """Return the target file count, or None if the partition doesn't need compaction."""
        target_count = max(1, round(self.total_bytes / target_bytes))
        max_count = 1 if self.total_bytes < target_bytes else 2 * target_count - 1
        has_oversized_file = self.largest_bytes > 2 * target_bytes
        return target_count if self.count > max_count or has_oversized_file else None


def _files_per_day(silver: PartitionedTable) -> dict[date, DayFileStats]:
    by_day = silver.stored_files().groupBy("partition")
    rows = by_day.agg(F.count("*"), F.sum("length"), F.max("length")).collect()
    return {
        date.fromisoformat(day): DayFileStats(*stats) for day, *stats in sorted(rows)
    }


def _rows_per_day(events: DataFrame) -> dict[date, int]:
    return dict(events.groupBy("event_date").count().collect())


def _rewrite_partitions(silver: PartitionedTable, file_counts: dict[date, int]) -> None:
    *offsets, total_files = accumulate(file_counts.values(), initial=0)
    layout_df = build_day_lookup(
        silver.spark,
        "event_date",
        list(file_counts),
        files=[*file_counts.values()],
        first_file=offsets,
    )
    source_df = silver.read(file_counts)

    def repartition_by_file(df: DataFrame) -> DataFrame:
        file_id = col("first_file") + pmod(xxhash64(*EVENT_COLUMNS), "files")
        shuffled_df = df.join(layout_df, "event_date").repartitionById(
            total_files, file_id.cast("int")
        )
        return shuffled_df.sortWithinPartitions("event_date", "event_time")

    def validate_row_counts(staged_df: DataFrame) -> None:
        if _rows_per_day(staged_df) != _rows_per_day(source_df):
            raise RuntimeError(
                f"rows per day changed while {silver.path} was being compacted"
            )

    silver.replace_partitions(source_df, repartition_by_file, validate_row_counts)


def compact(
    silver: PartitionedTable, target_bytes: int = TARGET_FILE_BYTES
) -> DataFrame:
    """Compact daily partitions to roughly the target file size and return stats for every day.

    Partitions already within tolerance are skipped. The rest are replaced only after their row
    counts are validated. If a run is interrupted, the next run recovers it.
    """
    silver.recover()
    stats_before = _files_per_day(silver)
    target_counts = {
        day: n
        for day, stats in stats_before.items()
        if (n := stats.wanted(target_bytes))
    }
    if target_counts:
        _rewrite_partitions(silver, target_counts)
    log.info(
        "compacted %d of %d days in %s",
        len(target_counts),
        len(stats_before),
        silver.path,
    )

    stats_after = _files_per_day(silver)
    file_counts = build_day_lookup(
        silver.spark,
        "event_date",
        list(stats_before),
        files_before=[stats.count for stats in stats_before.values()],
        files_after=[stats_after[day].count for day in stats_before],
    )
    by_day = silver.read().groupBy("event_date")
    return by_day.agg(
        F.count("*").alias("events"),
        count_distinct("user_id").alias("users"),
        F.min("event_time").alias("first_time"),
        F.max("event_time").alias("last_time"),
    ).join(file_counts, "event_date")
