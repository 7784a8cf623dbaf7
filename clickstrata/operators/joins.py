"""Equi-joins for keys that may be skewed on one or both sides."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    ceil,
    coalesce,
    col,
    count_if,
    explode,
    lit,
    pmod,
    sequence,
    xxhash64,
)

from clickstrata.session import shuffle_partitions

TILE_ROWS = 512


def lookup_join(
    df: DataFrame, lookup: DataFrame, keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Join to a lookup table with few rows per key, allowing Spark to split skewed keys.

    Adaptive query execution (AQE) splits a skewed join only if both sides come directly from a
    shuffle and no downstream operator reuses the join's partitioning. A plain join next to an
    aggregation or window on the same key doesn't qualify, so the whole key goes to one task.
    Null-safe equality gives the join its own partitioning, and also makes null keys match.
    """
    aliases = {key: f"_looked_up_{key}" for key in keys}
    conditions = [col(key).eqNullSafe(col(alias)) for key, alias in aliases.items()]
    return df.join(lookup.withColumnsRenamed(aliases), conditions, how).drop(
        *aliases.values()
    )


def tiled_join(
    left: DataFrame, right: DataFrame, keys: Sequence[str], tile_rows: int = TILE_ROWS
) -> DataFrame:
    """Inner-join with salting to distribute keys that are skewed on both sides across tasks.

    AQE detects skew by input size, so it misses keys that are only large in the output. Each side
    of such a key is hashed into tiles of about ``tile_rows`` rows, and every pair of tiles gets
    its own join key. Non-skewed keys have a single tile and aren't replicated.
    """
    tagged_keys = left.select(*keys, lit(True).alias("_left")).unionByName(
        right.select(*keys, lit(False).alias("_left"))
    )
    tile_counts = (
        tagged_keys.groupBy(*keys)
        .agg(
            ceil(count_if("_left") / tile_rows).alias("_across"),
            ceil(count_if(~col("_left")) / tile_rows).alias("_down"),
        )
        .filter(col("_across") * col("_down") > 1)
    )
    tile_keys = [*keys, "_across", "_down"]

    def get_tile_count(axis: str) -> Column:
        return coalesce(axis, lit(1))

    def add_salt(df: DataFrame, salt_axis: str, replica_axis: str) -> DataFrame:
        return (
            lookup_join(df, tile_counts, keys, "left")
            .withColumn(
                salt_axis, pmod(xxhash64(*df.columns), get_tile_count(salt_axis))
            )
            .withColumn(
                replica_axis,
                explode(sequence(lit(0), get_tile_count(replica_axis) - 1)),
            )
            .repartition(shuffle_partitions(df.sparkSession), *tile_keys)
        )

    joined = add_salt(left, "_across", "_down").join(
        add_salt(right, "_down", "_across"), tile_keys
    )
    return joined.drop("_across", "_down")
