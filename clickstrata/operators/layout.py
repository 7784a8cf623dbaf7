"""Repartitioning that gives date-partitioned writes a small number of evenly sized files."""

import math
from collections.abc import Mapping, Sequence
from datetime import date
from itertools import accumulate

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import broadcast, col, pmod, xxhash64, zeroifnull

from clickstrata.session import shuffle_partitions

# The minimum applies unless it would leave cores idle. The maximum corresponds to one large file.
MIN_PARTITION_ROWS = 20_000
MAX_PARTITION_ROWS = 2_000_000


def build_day_lookup(
    spark: SparkSession, date_col: str, days: Sequence[date], **columns: Sequence[int]
) -> DataFrame:
    """Build a lookup table with one row per day, which is always small enough to broadcast."""
    arrays = {name: pa.array(values, pa.int64()) for name, values in columns.items()}
    table = pa.table({date_col: pa.array(days, pa.date32()), **arrays})
    return broadcast(spark.createDataFrame(table))


class DayRangePartitioner:
    """Range-partitions rows by day into evenly sized partitions, one per task.

    Large days span several partitions and small days share one, so tasks stay balanced despite
    skew between days. The output file count is less than the number of partitions plus days.
    """

    def __init__(self, spark: SparkSession, rows_per_day: Mapping[date, int]) -> None:
        days = sorted(rows_per_day)
        row_counts = [rows_per_day[day] for day in days]
        *offsets, total_rows = accumulate(row_counts, initial=0)
        min_rows = min(
            MIN_PARTITION_ROWS, total_rows / spark.sparkContext.defaultParallelism
        )
        target_rows = max(total_rows / shuffle_partitions(spark), min_rows, 1)
        self._lane_rows = min(math.ceil(target_rows), MAX_PARTITION_ROWS)
        self._count = max(math.ceil(total_rows / self._lane_rows), 1)
        self._days = build_day_lookup(
            spark, "_day", days, _start=offsets, _size=row_counts
        )

    def spread(self, df: DataFrame, day: Column, hash_keys: Sequence[str]) -> DataFrame:
        """Repartition by a new ``lane`` ID, colocating rows with the same day and hash keys."""
        position = col("_start") + pmod(xxhash64(*hash_keys), "_size")
        partition_id = zeroifnull(position / self._lane_rows).cast("int")
        return (
            df.withColumn("_day", day)
            .join(self._days, "_day", "left")
            .select(*df.columns, partition_id.alias("lane"))
            .repartitionById(self._count, "lane")
        )
