"""Deterministic random ordering of documents, and prefix sums over that order."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_size,
    asc_nulls_last,
    broadcast,
    ceil,
    col,
    collect_list,
    lit,
    map_from_entries,
    map_keys,
    pmod,
    shiftright,
    spark_partition_id,
    struct,
    try_element_at,
    xxhash64,
)

from clickstrata.llm.tasks import staged
from clickstrata.operators.joins import lookup_join
from clickstrata.session import shuffle_partitions

CELL_KEY = ("range", "crowds_passed", "lane")

_RANGES_PER_PARTITION = 4


def random_key(seed: int) -> Column:
    """Return a seeded pseudorandom sort key. Duplicate texts with different ids get unrelated keys."""
    return xxhash64(lit(seed).cast("long"), "doc_id", "text")


def _range_bits(spark: SparkSession) -> int:
    return (_RANGES_PER_PARTITION * shuffle_partitions(spark)).bit_length()


def _with_range(df: DataFrame) -> DataFrame:
    return df.withColumn("range", shiftright("key", 64 - _range_bits(df.sparkSession)))


def _sum_before(partition_cols: Sequence[str], order_cols: Sequence[str]) -> Column:
    window = Window.partitionBy(*partition_cols).orderBy(
        *map(asc_nulls_last, order_cols)
    )
    return F.sum("size").over(window.rowsBetween(Window.unboundedPreceding, 0)) - col(
        "size"
    )


def find_skewed_keys(df: DataFrame) -> DataFrame:
    """Return, per ``range``, a map from each skewed ``key`` to its number of salt buckets.

    A key is skewed if it has more rows than an average range. Only duplicate rows share a key.
    There are always fewer skewed keys than ranges, regardless of the data.
    """
    rows_per_range = max(df.count() >> _range_bits(df.sparkSession), 1)
    skewed_keys = _with_range(
        df.groupBy("key").count().filter(col("count") > rows_per_range)
    )
    salt_counts = collect_list(struct("key", ceil(col("count") / rows_per_range)))
    return staged(
        skewed_keys.groupBy("range").agg(map_from_entries(salt_counts).alias("lanes"))
    )


def with_cells(df: DataFrame, skewed_keys: DataFrame) -> DataFrame:
    """Add the ``CELL_KEY`` columns, which range-partition rows by ``key`` into balanced cells.

    Keys are uniformly distributed, so their leading bits give balanced ranges without sampling. A
    skewed key splits its range, and its rows are salted by Spark partition id (``lane``).
    """
    key = col("key")
    subrange = array_size(
        F.filter(map_keys("lanes"), lambda skewed_key: skewed_key <= key)
    )
    salt = pmod(spark_partition_id(), try_element_at("lanes", key))
    joined = _with_range(df).join(broadcast(skewed_keys), "range", "left")
    return joined.withColumns({"crowds_passed": subrange, "lane": salt}).drop("lanes")


def with_offsets(
    df: DataFrame, skewed_keys: DataFrame, group_cols: Sequence[str] = ()
) -> DataFrame:
    """Add ``offset``, the exclusive prefix sum of ``size`` within each group, ordered by ``key``.

    Each cell is sorted and summed independently and only the cell totals are combined, so neither
    large groups nor skewed keys overload a single task. The input is computed and shuffled once.
    """
    cell_cols = [*group_cols, *CELL_KEY]
    local_offsets = staged(
        with_cells(df, skewed_keys).withColumn(
            "offset", _sum_before(cell_cols, ["key"])
        )
    )
    cell_totals = local_offsets.groupBy(*cell_cols).agg(F.sum("size").alias("size"))
    base_offsets = staged(
        cell_totals.select(*cell_cols, _sum_before(group_cols, CELL_KEY).alias("base"))
    )
    joined = lookup_join(local_offsets, base_offsets, cell_cols)
    return joined.select(*df.columns, (col("base") + col("offset")).alias("offset"))
