"""A gold table of daily sales per brand, updated incrementally with late-arriving purchases."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, collect_set, count_if, lit, trunc, when
from pyspark.sql.types import StructType

from clickstrata.functions.measures import (
    is_event_type,
    round_to_cents,
    sale_amount,
    sum_columns,
)
from clickstrata.functions.utc import day_of
from clickstrata.operators.cleaning import exclude_existing_events
from clickstrata.plans.incremental import complete_events, deliveries
from clickstrata.schema import EVENT_SCHEMA, PURCHASE
from clickstrata.sources import files
from clickstrata.sources.partitioned import PartitionedTable
from clickstrata.sources.scratch import materialize

_KEYS = ("event_date", "brand")
_TOTALS_SCHEMA = (
    "event_date date, brand string, purchases bigint, late_purchases bigint, revenue double, "
    "on_time_amount double, month date"
)


class DailyBrandSales:
    """Purchases and revenue by day and brand, from silver plus late purchases not yet in silver.

    Late purchases are appended to a deduplicated ledger, and their share of each total is always
    recomputed from it. Applying a delivery is therefore idempotent and safe to retry after a
    failure at any point. Call ``rebuild`` once late events have been merged into silver.

    Both tables are partitioned by month, since daily partitions would produce tiny files.
    """

    def __init__(self, silver_events: DataFrame, root: str) -> None:
        def make_monthly_table(name: str, ddl: str) -> PartitionedTable:
            path = files.join(root, name)
            schema = StructType.fromDDL(ddl)
            return PartitionedTable(silver_events.sparkSession, path, schema, "month")

        self.stored_purchases = silver_events.filter(is_event_type(PURCHASE))
        self.totals = make_monthly_table("daily_brand_sales", _TOTALS_SCHEMA)
        self.ledger = make_monthly_table(
            "late_sales", f"{EVENT_SCHEMA.toDDL()}, event_date date, month date"
        )

    def read(self) -> DataFrame:
        """Return the current totals."""
        return self.totals.read().drop("on_time_amount", "month")

    def rebuild(self) -> None:
        """Truncate the ledger and recompute the totals from the purchases in silver."""
        self._recover()
        if self.ledger.partitions():
            self.ledger.overwrite(self.ledger.read([]))
        self.totals.overwrite(
            _aggregate_totals(_purchase_measures(self.stored_purchases, late=False))
        )

    def apply(self, delivery: DataFrame) -> None:
        """Add a raw delivery's purchases to the totals, skipping those in silver or the ledger."""
        self._recover()
        typed_df = complete_events(delivery.filter(is_event_type(PURCHASE)))
        purchases = materialize(typed_df.withColumn("event_date", day_of("event_time")))
        days = purchases.agg(collect_set("event_date")).first()[0]
        if not days:
            return
        months = {day.replace(day=1) for day in days}
        silver_df = self.stored_purchases.filter(col("event_date").isin(days))
        existing_df = silver_df.unionByName(
            self.ledger.read(months), allowMissingColumns=True
        )
        self.ledger.append(
            exclude_existing_events(purchases, existing_df).select("*", _month())
        )

        on_time_df = self.totals.read(months).select(
            *_KEYS,
            (col("purchases") - col("late_purchases")).alias("purchases"),
            col("on_time_amount").alias("amount"),
            lit(False).alias("late"),
        )
        late_df = _purchase_measures(self.ledger.read(months), late=True)
        self.totals.replace_partitions(
            _aggregate_totals(on_time_df.unionByName(late_df))
        )

    def apply_all(self, late: DataFrame) -> None:
        """Apply a feed of late-arriving events, one ``delivered_on`` batch at a time."""
        for _, delivery in deliveries(late):
            self.apply(delivery)

    def _recover(self) -> None:
        self.ledger.recover()
        self.totals.recover()


def _month() -> Column:
    return trunc("event_date", "month").alias("month")


def _purchase_measures(purchases: DataFrame, late: bool) -> DataFrame:
    measures = {"purchases": lit(1), "amount": sale_amount(), "late": lit(late)}
    return purchases.withColumns(measures).select(*_KEYS, *measures)


def _aggregate_totals(measures_df: DataFrame) -> DataFrame:
    is_late = col("late")
    return measures_df.groupBy(*_KEYS).agg(
        *sum_columns("purchases"),
        count_if(is_late).alias("late_purchases"),
        round_to_cents(F.sum("amount")).alias("revenue"),
        F.sum(when(is_late, 0.0).otherwise(col("amount"))).alias("on_time_amount"),
        _month(),
    )
