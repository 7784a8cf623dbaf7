"""Named queries that backfill a streaming job from archived messages and return its result."""

import logging
import math

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clickstrata.functions.payloads import decode_payload
from clickstrata.schema import EVENT_COLUMNS
from clickstrata.session import settings, shuffle_partitions
from clickstrata.sources import files
from clickstrata.sources.scratch import scratch_folder, temporary_folder
from clickstrata.sources.tables import load
from clickstrata.streaming.backfill import Backfill, export_to_messages
from clickstrata.streaming.ingestion import BronzeLanding, CleanEvents
from clickstrata.streaming.job import StreamingJob
from clickstrata.streaming.replay import Replay, read_export
from clickstrata.streaming.sales import ProductTotals, SlidingSales, TopBrands
from clickstrata.streaming.visits import AbandonedCarts, HourlyFunnel, LiveSessions

log = logging.getLogger(__name__)

# A rate limit high enough to use a replay as a backfill.
BACKFILL_ROWS_PER_SECOND = 5_000_000


def _run_backfill(job: StreamingJob, messages: DataFrame) -> DataFrame:
    spark = job.spark
    # AQE can't coalesce state store partitions, so cap them at one per core.
    num_partitions = min(
        shuffle_partitions(spark), spark.sparkContext.defaultParallelism
    )
    shuffle_conf = {"spark.sql.shuffle.partitions": num_partitions}
    with temporary_folder(spark, "bus") as bus_dir, settings(spark, shuffle_conf):
        sent_count, late_count = Backfill(spark, bus_dir).feed(messages, job)
    log.info("%d messages sent, %d dropped as late", sent_count, late_count)
    return job.result()


def _backfill_from_bus(job: StreamingJob, data_dir: str) -> DataFrame:
    return _run_backfill(job, load(job.spark, data_dir, "bus_messages"))


def stream_sliding_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return sales and revenue in ten-minute windows that slide every five minutes."""
    return _backfill_from_bus(
        SlidingSales(spark, scratch_folder(spark, "sliding-sales")), data_dir
    )


def stream_top_brands(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top five brands by revenue for each hour."""
    return _backfill_from_bus(
        TopBrands(spark, scratch_folder(spark, "top-brands")), data_dir
    )


def stream_product_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return product totals seeded from silver and updated with streamed views and purchases."""
    job = ProductTotals(spark, scratch_folder(spark, "product-totals"))
    job.seed(load(spark, data_dir, "silver_events"))
    return _backfill_from_bus(job, data_dir)


def stream_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sessionize the bus events and return both closed and open sessions."""
    return _backfill_from_bus(
        LiveSessions(spark, scratch_folder(spark, "sessions")), data_dir
    )


def stream_hourly_funnel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the hourly conversion funnel, including the hour in progress."""
    return _backfill_from_bus(
        HourlyFunnel(spark, scratch_folder(spark, "hourly-funnel")), data_dir
    )


def stream_abandoned_carts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return carts with no purchase within 30 minutes, including those still pending."""
    return _backfill_from_bus(
        AbandonedCarts(spark, scratch_folder(spark, "abandoned-carts")), data_dir
    )


def stream_bronze_landing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all ingested messages from bronze and quarantine."""
    return _backfill_from_bus(
        BronzeLanding(spark, scratch_folder(spark, "landing")), data_dir
    )


def stream_clean_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the typed, deduplicated bus events, including all late arrivals."""
    return _backfill_from_bus(
        CleanEvents(spark, scratch_folder(spark, "clean-events")), data_dir
    )
