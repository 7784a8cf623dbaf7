"""Batch jobs exposed as named queries over a folder of input tables.

Each query runs its job in a new scratch lake and returns the output written there.
"""

from collections.abc import Iterator
from contextlib import contextmanager
from datetime import UTC, date, datetime, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from clickstrata.analytics import funnels, timings, users
from clickstrata.plans import gates, gold, incremental
from clickstrata.plans.attribute_repair import copy_with_backfilled_attributes
from clickstrata.plans.daily_sales import DailyBrandSales
from clickstrata.plans.erasure import copy_without_users
from clickstrata.plans.gold_refresh import refresh_gold
from clickstrata.plans.medallion import Lake, run_daily
from clickstrata.plans.silver import build_silver
from clickstrata.sources import history
from clickstrata.sources.history import BASELINE, OPTIMIZED
from clickstrata.sources.partitioned import (
    PartitionedTable,
    read_days,
    silver_table,
    stored_days,
)
from clickstrata.sources.scratch import scratch_folder, temporary_folder
from clickstrata.sources.tables import load


def _create_scratch_lake(spark: SparkSession) -> Lake:
    return Lake.under(scratch_folder(spark, "lake"))


def _stored_silver(spark: SparkSession, data_dir: str) -> PartitionedTable:
    silver = silver_table(spark, scratch_folder(spark, "silver"))
    silver.overwrite(load(spark, data_dir, "silver_events"))
    return silver


def _write_and_read_gold(
    spark: SparkSession, data_dir: str, table: gold.GoldTable
) -> DataFrame:
    events = load(spark, data_dir, "silver_events")
    return spark.read.parquet(table.write(events, scratch_folder(spark, "gold")))


def _stored_history(spark: SparkSession, data_dir: str) -> DataFrame:
    path = scratch_folder(spark, "timings")
    multiline = history.import_history(load(spark, data_dir, "step_timings"), path)
    # Job and step are always set, so a null here is an empty string lost in the CSV round trip.
    return history.read_history(spark, path, multiline).fillna("", ["job", "step"])


def rejected_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the quarantined raw rows with the keys that failed validation."""
    quarantine_path = scratch_folder(spark, "quarantine")
    gates.quarantine_rejected(load(spark, data_dir, "raw_events"), quarantine_path)
    return spark.read.parquet(quarantine_path)


def delivery_quality_gate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Split late deliveries into valid and invalid rows, and return each delivery's result."""
    valid_path = scratch_folder(spark, "sound")
    invalid_path = scratch_folder(spark, "violations")
    return gates.validate_deliveries(
        load(spark, data_dir, "late_events"), valid_path, invalid_path
    )


def silver_month_append(spark: SparkSession, data_dir: str) -> DataFrame:
    """Append the raw export to silver and return the added events."""
    silver = _stored_silver(spark, data_dir)
    now = datetime.now(UTC)
    raw_df = load(spark, data_dir, "raw_events")
    days = incremental.append_newer(
        silver, raw_df, scratch_folder(spark, "set-aside"), now
    )
    return silver.read(days).filter(col("ingestion_ts") == now).drop("ingestion_ts")


def silver_late_merge(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return silver after merging all late deliveries, with new rows flagged as ``inserted``."""
    silver = _stored_silver(spark, data_dir)
    now = datetime.now(UTC)
    late_df = load(spark, data_dir, "late_events")
    incremental.merge_deliveries(
        silver, late_df, scratch_folder(spark, "set-aside"), now
    )
    return (
        silver.read()
        .withColumn("inserted", col("ingestion_ts") == now)
        .drop("ingestion_ts")
    )


def silver_crawler_erasure(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return daily activity from a copy of silver that excludes crawler accounts."""
    events = load(spark, data_dir, "silver_events")
    target_path = scratch_folder(spark, "silver")
    filtered_table = copy_without_users(
        events, users.crawler_accounts(events), target_path
    )
    return funnels.activity(filtered_table.read(), ["event_date"])


def silver_attribute_backfill(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a copy of silver with unknown brands and categories backfilled per product."""
    events = load(spark, data_dir, "silver_events")
    target_path = scratch_folder(spark, "silver")
    return (
        copy_with_backfilled_attributes(events, target_path).read().drop("ingestion_ts")
    )


def silver_date_range_read(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return activity by date and event type, reading only the last seven days of silver."""
    silver = _stored_silver(spark, data_dir)
    end_date = max(stored_days(silver), default=date.max)
    last_week_df = read_days(silver, end_date - timedelta(days=6), end_date)
    return funnels.activity(last_week_df, ["event_date", "event_type"])


def gold_funnel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return event, user and session counts and the conversion rate per event type."""
    return _write_and_read_gold(spark, data_dir, gold.FUNNEL)


def gold_top_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return revenue, purchases and views for each product, brand and category with sales."""
    return _write_and_read_gold(spark, data_dir, gold.TOP_PRODUCTS)


def gold_temporal(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return event counts by weekday, hour and event type."""
    return _write_and_read_gold(spark, data_dir, gold.TEMPORAL)


def gold_analytics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build gold and describe the three tables published to the catalog."""
    gold.build_gold(
        spark, _stored_silver(spark, data_dir).path, scratch_folder(spark, "gold")
    )
    return gold.describe_published_tables(spark)


def gold_daily_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return daily sales per brand after upserting the purchases from all late deliveries."""
    sales = DailyBrandSales(
        load(spark, data_dir, "silver_events"), scratch_folder(spark, "gold")
    )
    sales.rebuild()
    sales.apply_all(load(spark, data_dir, "late_events"))
    return sales.read()


def gold_incremental_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Refresh gold for the late deliveries, then the export, and return the union of its tables."""
    silver = _stored_silver(spark, data_dir)
    gold_root = scratch_folder(spark, "gold")
    late_df = load(spark, data_dir, "late_events")
    raw_df = load(spark, data_dir, "raw_events")
    refresh_gold(silver, gold_root)
    incremental.merge_deliveries(silver, late_df, scratch_folder(spark, "set-aside"))
    refresh_gold(silver, gold_root)
    incremental.append_newer(silver, raw_df, scratch_folder(spark, "set-aside"))
    refresh_gold(silver, gold_root)
    return gold.union_gold_tables(spark, gold_root)


def timing_history_append(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the timing history after appending two reports: baseline runs, then all others."""
    path = scratch_folder(spark, "timings")
    timings_df = load(spark, data_dir, "step_timings")
    is_baseline = col("label").eqNullSafe(BASELINE)
    reports = timings_df.filter(is_baseline), timings_df.filter(~is_baseline)
    multiline_flags = [history.append_report(spark, report, path) for report in reports]
    return history.read_history(spark, path, any(multiline_flags))


def run_comparison(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each step's latest baseline and optimized durations, with the improvement."""
    return timings.compare_runs(_stored_history(spark, data_dir))


def run_comparison_all_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the run comparison with one duration column per label in the history."""
    return timings.compare_all_labels(_stored_history(spark, data_dir))
