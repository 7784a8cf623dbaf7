"""Window functions for groups that are too large for one task.

Spark can't split a window partition. These operators split each group into ordered chunks, using
either a non-decreasing ``chunk`` expression, such as a timestamp's date, or range partitioning.
The window runs within each chunk, and only one or two rows per chunk are shuffled to combine the
chunks. The results match those of a regular window over the whole group.
"""

from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    isnotnull,
    isnull,
    lag,
    lead,
    lit,
    monotonically_increasing_id,
    shiftright,
    spark_partition_id,
    struct,
)

from clickstrata.operators.joins import lookup_join
from clickstrata.sources.scratch import materialize

Aggregate = Callable[[str], Column]

# Groups with more rows than this are split across tasks.
LARGE_GROUP_ROWS = 10_000


def with_neighbours(
    df: DataFrame,
    keys: Sequence[str],
    order: Sequence[str],
    threshold: int = LARGE_GROUP_ROWS,
) -> DataFrame:
    """Add the structs ``previous`` and ``next``, which hold the adjacent rows' order columns.

    They are null at group boundaries. Rows that tie in the order must be interchangeable. Only
    groups with more than ``threshold`` rows are range-partitioned; the rest use a regular window.
    """
    hot_keys = materialize(df.groupBy(*keys).count().filter(col("count") > threshold))
    if hot_keys.isEmpty():
        return _with_lag_and_lead(df, keys, order)
    regular_df = _with_lag_and_lead(
        lookup_join(df, hot_keys, keys, "left_anti"), keys, order
    )
    chunked_df = with_range_chunks(
        lookup_join(df, hot_keys, keys, "left_semi"), [*keys, *order]
    )
    hot_df = with_neighbours_in_chunks(chunked_df, keys, "chunk", order)
    return regular_df.unionByName(hot_df.drop("chunk"))


def with_neighbours_in_chunks(
    df: DataFrame, keys: Sequence[str], chunk: str, order: Sequence[str]
) -> DataFrame:
    """Add the same columns as ``with_neighbours``, splitting groups by an existing chunk column."""
    sort_key = struct(*order)
    windowed_df = _with_lag_and_lead(df, [*keys, chunk], order)
    boundary_window = Window.partitionBy(*keys).orderBy(*order, isnotnull("previous"))
    is_boundary = isnull("previous") | isnull("next")
    boundary_df = windowed_df.filter(is_boundary).withColumns(
        {
            "previous": coalesce("previous", lag(sort_key).over(boundary_window)),
            "next": coalesce("next", lead(sort_key).over(boundary_window)),
        }
    )
    return windowed_df.filter(~is_boundary).unionByName(boundary_df)


def _with_lag_and_lead(
    df: DataFrame, keys: Sequence[str], order: Sequence[str]
) -> DataFrame:
    sort_key = struct(*order)
    window = Window.partitionBy(*keys).orderBy(*order)
    return df.withColumns(
        {"previous": lag(sort_key).over(window), "next": lead(sort_key).over(window)}
    )


def with_running_aggregate(
    df: DataFrame,
    keys: Sequence[str],
    chunk: Column,
    order: Sequence[Column | str],
    values: Mapping[str, Column],
    aggregate: Aggregate = F.sum,
) -> DataFrame:
    """Add the running sum, minimum or maximum of each value, up to and including the current row.

    Each chunk is seeded with an extra row that holds the aggregate of all preceding chunks.
    """
    chunked_df = df.withColumns({"_chunk": chunk, "_own": lit(True), **values})
    preceding = (
        Window.partitionBy(*keys)
        .orderBy("_chunk")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    seed_df = (
        chunked_df.groupBy(*keys, "_chunk")
        .agg(*(aggregate(name).alias(name) for name in values))
        .withColumns({name: aggregate(name).over(preceding) for name in values})
        .withColumn("_own", lit(False))
    )
    running_window = Window.partitionBy(*keys, "_chunk").orderBy("_own", *order)
    return (
        chunked_df.unionByName(seed_df, allowMissingColumns=True)
        .withColumns({name: aggregate(name).over(running_window) for name in values})
        .filter("_own")
        .drop("_chunk", "_own")
    )


def with_range_chunks(df: DataFrame, order: Sequence[Column | str]) -> DataFrame:
    """Add the range partition ID as ``chunk``, for sort orders with no natural chunk key.

    Range boundaries are sampled, so the result is materialized to keep them stable.
    """
    return materialize(
        df.repartitionByRange(*order).withColumn("chunk", spark_partition_id())
    )


def with_row_number(
    df: DataFrame, order: Sequence[Column | str], name: str
) -> DataFrame:
    """Add a global 1-based row number without a single-task sort. The order must have no ties."""
    chunked_df = with_range_chunks(df, order)
    return with_running_aggregate(
        chunked_df, [], col("chunk"), order, {name: lit(1)}
    ).drop("chunk")


def distributed_limit(df: DataFrame, n: int) -> DataFrame:
    """Return the first ``n`` rows in read order, avoiding the single task that ``limit`` uses."""
    indexed_df = materialize(df.withColumn("_serial", monotonically_increasing_id()))
    partition_expr = shiftright("_serial", 33)
    end_id = 0
    for partition_id, row_count in sorted(
        indexed_df.groupBy(partition_expr).count().collect()
    ):
        if n > 0:
            end_id = (partition_id << 33) + min(row_count, n)
            n = n - row_count
    return indexed_df.filter(col("_serial") < end_id).drop("_serial")
