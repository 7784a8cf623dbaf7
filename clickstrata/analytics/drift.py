"""Distribution drift between a new export and the silver table."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    broadcast,
    col,
    count_if,
    explode,
    inline,
    isnotnull,
    lit,
    struct,
    try_divide,
    when,
    zeroifnull,
)

from clickstrata.functions.measures import is_finite, sum_columns
from clickstrata.operators.cleaning import drop_null_keys, fill_unknown, cast_events
from clickstrata.operators.ordered import with_range_chunks, with_running_aggregate
from clickstrata.sources.scratch import keeps_only_result, materialize

CATEGORICAL_COLUMNS = (
    "event_type",
    "product_id",
    "category_id",
    "category_code",
    "brand",
    "user_id",
)


def _build_value_struct(name: str, text: Column, price: Column) -> Column:
    return struct(
        lit(name).alias("column_name"), text.alias("text"), price.alias("amount")
    )


@keeps_only_result
def export_drift(raw: DataFrame, silver: DataFrame) -> DataFrame:
    """Return per-column row counts, new and missing value counts, and the exact drift distance.

    ``distance`` is the total variation distance for categorical columns and the Kolmogorov-Smirnov
    distance for finite prices. It is null if either input has no values. Each input is scanned
    once for all columns.
    """
    value_structs = [
        _build_value_struct(name, col(name).cast("string"), lit(None))
        for name in CATEGORICAL_COLUMNS
    ]
    value_structs.append(
        _build_value_struct("price", lit(None), when(is_finite("price"), col("price")))
    )

    def unpivot_values(events: DataFrame, is_new: int) -> DataFrame:
        source_flags = lit(1 - is_new).alias("old"), lit(is_new).alias("new")
        return events.select(inline(array(*value_structs)), *source_flags)

    value_counts = materialize(
        unpivot_values(silver, 0)
        .union(unpivot_values(fill_unknown(drop_null_keys(cast_events(raw))), 1))
        .filter(isnotnull("text") | isnotnull("amount"))
        .groupBy("column_name", "text", "amount")
        .agg(*sum_columns("old", "new"))
    )
    old = col("old")
    new = col("new")
    is_price = col("column_name") == "price"
    column_names = raw.sparkSession.range(1).select(
        explode(lit([*CATEGORICAL_COLUMNS, "price"]))
    )
    totals = materialize(
        value_counts.unionByName(
            column_names.toDF("column_name"), allowMissingColumns=True
        )
        .groupBy("column_name")
        .agg(
            zeroifnull(F.sum(old)).alias("stored_rows"),
            zeroifnull(F.sum(new)).alias("export_rows"),
            count_if(old == 0).alias("new_values"),
            count_if(new == 0).alias("lost_values"),
        )
    )
    prices = with_range_chunks(value_counts.filter(is_price), ["amount"])
    cumulative_counts = with_running_aggregate(
        prices, [], col("chunk"), ["amount"], {"old": old, "new": new}
    )
    abs_diff = F.abs(try_divide(old, "stored_rows") - try_divide(new, "export_rows"))
    distances = (
        value_counts.filter(~is_price)
        .unionByName(cumulative_counts.drop("chunk"))
        .join(broadcast(totals), "column_name")
        .groupBy("column_name")
        .agg(
            when(is_price, F.max(abs_diff))
            .otherwise(F.sum(abs_diff) / 2)
            .alias("distance")
        )
    )
    return totals.join(distances, "column_name", "left")
