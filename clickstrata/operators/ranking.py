"""Top-k selections.

Spark also applies a ``row_number`` limit before the shuffle, so each task emits at most k rows
per group and hot keys don't cause skew.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, row_number, struct

Order = Sequence[Column | str]


def top_k(df: DataFrame, order: Order, k: int) -> DataFrame:
    """Return the first k rows in sort order, with the 1-based rank ``place`` as first column."""
    rank = row_number().over(Window.orderBy(*order))
    return df.orderBy(*order).limit(k).select(rank.alias("place"), "*")


def top_k_per_group(
    df: DataFrame, keys: Sequence[str], order: Order, k: int
) -> DataFrame:
    """Return the first k rows per group, with the 1-based rank ``place`` after the key columns."""
    rank = row_number().over(Window.partitionBy(*keys).orderBy(*order))
    other_cols = [name for name in df.columns if name not in keys]
    return df.select(*keys, rank.alias("place"), *other_cols).filter(col("place") <= k)


def latest_per_key(
    df: DataFrame, keys: Sequence[str], order: Sequence[str]
) -> DataFrame:
    """Deduplicate by key, keeping the row with the highest ``order`` values. Nulls sort lowest.

    The remaining columns break ties, so the result is deterministic regardless of input order.
    """
    tiebreakers = [name for name in df.columns if name not in (*keys, *order)]
    latest_df = df.groupBy(*keys).agg(
        F.max(struct(*order, *tiebreakers)).alias("_latest")
    )
    return latest_df.select(*keys, "_latest.*").select(*df.columns)
