"""Streaming sales aggregations: sliding windows, a brand leaderboard and running product totals."""

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, desc, isnotnull, lit, window
from pyspark.sql.streaming import DataStreamWriter

from clickstrata.analytics.sales import SLIDE_SECONDS, WINDOW_SECONDS, sliding_sales
from clickstrata.functions.measures import (
    count_event_type,
    is_event_type,
    round_to_cents,
    revenue,
    sale_amount,
    sum_columns,
)
from clickstrata.functions.utc import day_of
from clickstrata.operators.cleaning import fill_unknown
from clickstrata.operators.ranking import top_k_per_group
from clickstrata.schema import LATENESS_SECONDS, PURCHASE, VIEW
from clickstrata.session import cached
from clickstrata.sources import files
from clickstrata.sources.partitioned import PartitionedTable
from clickstrata.streaming.bus import (
    parse_bus_events,
    prefilter_messages,
    filter_on_time_events,
)
from clickstrata.streaming.job import StreamingJob


@dataclass(frozen=True)
class SlidingSales(StreamingJob):
    """Revenue and number of sales in sliding windows, updated with every batch.

    Each batch contains the full totals of the windows it changed, so the upsert is
    idempotent.
    """

    window_seconds: int = WINDOW_SECONDS
    slide_seconds: int = SLIDE_SECONDS
    lateness_seconds: int = LATENESS_SECONDS

    def writer(self, messages: DataFrame) -> DataStreamWriter:
        """Upsert the changed windows."""
        events = filter_on_time_events(
            prefilter_messages(messages, PURCHASE), self.lateness_seconds
        )
        totals = sliding_sales(events, self.window_seconds, self.slide_seconds)
        totals_with_day = totals.withColumn("day", day_of("window_start"))
        return totals_with_day.writeStream.outputMode("update").foreachBatch(
            self._store
        )

    def result(self) -> DataFrame:
        """Return one row per window with a sale."""
        return self._windows().read().drop("day")

    def _windows(self) -> PartitionedTable:
        columns_ddl = (
            "window_start timestamp, window_end timestamp, sales bigint, revenue double"
        )
        return self.table("windows", f"{columns_ddl}, day date", "day")

    def _store(self, updates: DataFrame, batch_id: int) -> None:
        with cached(updates):
            self._windows().upsert(updates, ["window_start"])


@dataclass(frozen=True)
class TopBrands(StreamingJob):
    """An hourly leaderboard of the top brands by revenue.

    Totals are kept for all brands, since a refund or a late sale can move any of them into the top
    ranks. The leaderboard is recomputed for each changed day, which removes displaced brands.
    """

    places: int = 5
    lateness_seconds: int = LATENESS_SECONDS

    def writer(self, messages: DataFrame) -> DataStreamWriter:
        """Upsert the changed brand totals and refresh the leaderboard."""
        events = filter_on_time_events(
            prefilter_messages(messages, PURCHASE), self.lateness_seconds
        )
        totals = (
            fill_unknown(events.filter(is_event_type(PURCHASE)))
            .groupBy(window("event_time", "1 hour"), "brand")
            .agg(count("*").alias("purchases"), revenue())
            .withColumns(
                {"hour_start": col("window.start"), "day": day_of("window.start")}
            )
            .drop("window")
        )
        return totals.writeStream.outputMode("update").foreachBatch(self._store)

    def result(self) -> DataFrame:
        """Return the leaderboard."""
        return self._table("leaderboard", "place int,").read().drop("day")

    def _table(self, name: str, extra_ddl: str = "") -> PartitionedTable:
        totals_ddl = "brand string, purchases bigint, revenue double, day date"
        return self.table(
            name, f"hour_start timestamp, {extra_ddl} {totals_ddl}", "day"
        )

    def _store(self, updates: DataFrame, batch_id: int) -> None:
        brand_totals = self._table("brand_totals")
        with cached(updates):
            changed_days = brand_totals.upsert(updates, ["hour_start", "brand"])
        if changed_days:
            order_by = [desc("revenue"), "brand"]
            leaderboard = top_k_per_group(
                brand_totals.read(changed_days), ["hour_start"], order_by, self.places
            )
            self._table("leaderboard", "place int,").overwrite_partitions(leaderboard)


@dataclass(frozen=True)
class ProductTotals(StreamingJob):
    """Views, purchases and revenue per product, seeded from silver and updated from the bus.

    Each batch writes only its deltas, which are merged with the stored totals on read. Every
    ``fold_every`` batches, the deltas are compacted into a second copy of the totals, which a
    commit marker then activates. A retried batch overwrites its previous output.
    """

    fold_every: int = 50

    _measures = ("views", "purchases", "live_purchases", "amount")

    def seed(self, silver_events: DataFrame) -> None:
        """Write the initial totals. Call this once, before the stream first starts."""
        self._counts("totals").overwrite_partition(
            0, self._count(silver_events, batch_id=-1)
        )

    def writer(self, messages: DataFrame) -> DataStreamWriter:
        """Add each batch to the totals, regardless of event lateness."""
        return parse_bus_events(messages).writeStream.foreachBatch(self._add)

    def result(self) -> DataFrame:
        """Return one row per product with a view or a purchase."""
        return (
            self._current()
            .withColumn("revenue", round_to_cents("amount"))
            .drop("amount", "batch")
        )

    def _counts(self, name: str) -> PartitionedTable:
        counts_ddl = (
            "product_id bigint, views bigint, purchases bigint, live_purchases bigint"
        )
        return self.table(
            name, f"{counts_ddl}, amount double, batch bigint, slot int", "slot"
        )

    def _folds(self) -> tuple[int, int]:
        """Return the active totals slot and the ID of the last batch compacted into it."""
        batch_ids = [int(name) for name in files.names(self.spark, self.path("folded"))]
        return len(batch_ids) % 2, max(batch_ids, default=-1)

    def _current(self) -> DataFrame:
        active_slot, last_compacted_batch = self._folds()
        deltas = (
            self._counts("changes").read().filter(col("batch") > last_compacted_batch)
        )
        combined = self._counts("totals").read([active_slot]).union(deltas)
        return combined.groupBy("product_id").agg(
            *sum_columns(*self._measures), F.max("batch").alias("batch")
        )

    def _count(self, events: DataFrame, batch_id: int) -> DataFrame:
        return (
            events.filter(is_event_type(VIEW, PURCHASE) & isnotnull("product_id"))
            .groupBy("product_id")
            .agg(
                count_event_type(VIEW).alias("views"),
                count_event_type(PURCHASE).alias("purchases"),
                (count_event_type(PURCHASE) * int(batch_id >= 0)).alias(
                    "live_purchases"
                ),
                F.sum(sale_amount()).alias("amount"),
                lit(batch_id).cast("bigint").alias("batch"),
            )
        )

    def _add(self, events: DataFrame, batch_id: int) -> None:
        active_slot, last_compacted_batch = self._folds()
        pending_batches = batch_id - last_compacted_batch
        if pending_batches > 0:
            self._counts("changes").overwrite_partition(
                pending_batches, self._count(events, batch_id)
            )
        if pending_batches >= self.fold_every:
            self._counts("totals").overwrite_partition(1 - active_slot, self._current())
            files.write_text(self.spark, self.path("folded", str(batch_id)))
