"""Backfill of unknown brands and categories from other events for the same product."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import bool_or, coalesce, col, isnotnull, lit, struct, when

from clickstrata.functions.utc import HOUR, period_number
from clickstrata.operators.joins import lookup_join
from clickstrata.operators.ordered import with_running_aggregate
from clickstrata.schema import UNKNOWN
from clickstrata.sources import files
from clickstrata.sources.partitioned import PartitionedTable
from clickstrata.sources.scratch import materialize, working_tables

# Maps each backfilled column to the flag column that marks its filled values.
FILL_FLAG_COLUMNS = {"brand": "brand_filled", "category_code": "category_filled"}

_PRODUCT_TIME_KEY = ["product_id", "event_time"]


def _compute_fill_values(events: DataFrame) -> DataFrame:
    """Return a ``fill`` struct for each product and timestamp that has an unknown attribute."""
    known_values = {
        name: F.min(when(col(name) != UNKNOWN, struct("event_time", name)))
        for name in FILL_FLAG_COLUMNS
    }
    has_unknown = bool_or(lit(UNKNOWN).isin(*map(col, FILL_FLAG_COLUMNS))).alias(
        "lacking"
    )
    history_df = materialize(
        events.filter(isnotnull("product_id"))
        .groupBy(*_PRODUCT_TIME_KEY)
        .agg(has_unknown, *(expr.alias(name) for name, expr in known_values.items()))
    )
    first_known = struct(
        *(F.min(name).alias(name) for name in FILL_FLAG_COLUMNS)
    ).alias("earliest")
    earliest_df = history_df.groupBy("product_id").agg(first_known)
    hour = period_number("event_time", HOUR)
    attrs = {name: col(name) for name in FILL_FLAG_COLUMNS}
    latest_df = with_running_aggregate(
        history_df, ["product_id"], hour, ["event_time"], attrs, F.max
    )
    fill = struct(
        *(
            coalesce(name, f"earliest.{name}")[name].alias(name)
            for name in FILL_FLAG_COLUMNS
        )
    )
    joined_df = lookup_join(latest_df.filter("lacking"), earliest_df, ["product_id"])
    return joined_df.select(*_PRODUCT_TIME_KEY, fill.alias("fill"))


def copy_with_backfilled_attributes(
    events: DataFrame, target_path: str
) -> PartitionedTable:
    """Write a backfilled copy of silver to an empty directory, flagging the filled values.

    Unknown values are forward-filled from the product's latest known value at or before the event
    time, falling back to the earliest later one. Timestamp ties resolve to the smallest value. If
    the product has no known value, the attribute stays unknown.
    """
    spark = events.sparkSession
    if files.names(spark, target_path):
        raise FileExistsError(f"{target_path} isn't empty")
    fills = {
        name: when(col(name) == UNKNOWN, col("fill")[name])
        for name in FILL_FLAG_COLUMNS
    }
    values = {name: coalesce(fill, name) for name, fill in fills.items()}
    flags = {FILL_FLAG_COLUMNS[name]: fill.isNotNull() for name, fill in fills.items()}
    with working_tables(spark):
        joined_df = lookup_join(
            events, _compute_fill_values(events), _PRODUCT_TIME_KEY, "left"
        )
        filled_df = joined_df.withColumns(values | flags).drop("fill")
        target_table = PartitionedTable(
            spark, target_path, filled_df.schema, "event_date"
        )
        target_table.overwrite(filled_df)
    return target_table
