"""Tests for gold tables, catalog registration, daily sales and the end-to-end medallion run."""

import re

import pytest

from clickstrata.analytics import funnels, sales
from clickstrata.plans import gold, silver
from clickstrata.plans.daily_sales import DailyBrandSales
from clickstrata.plans.medallion import Lake, run_daily
from clickstrata.plans.silver import to_silver
from clickstrata.sources.partitioned import PartitionedTable
from tests.builders import (
    NOON,
    make_event_fields,
    make_raw_events,
    stopping,
    write_silver,
)
from tests.compare import assert_rows_equal


def make_purchase_event(seconds=0, **overrides):
    return make_event_fields(seconds, event_type="purchase", **overrides)


def test_funnel_rates_are_null_without_views(spark):
    events_df = to_silver(
        make_raw_events(
            spark, make_purchase_event(), make_event_fields(event_type="View")
        )
    )
    assert_rows_equal(
        funnels.funnel(events_df),
        [("purchase", 1, 1, 1, None), ("View", 1, 1, 1, None)],
    )


def test_ranking_views_are_null_for_unviewed_products_and_null_ids(spark):
    purchases = [
        make_purchase_event(product_id=product_id) for product_id in ("1", "2", None)
    ]
    views = [
        make_event_fields(product_id=product_id) for product_id in ("1", "3", None)
    ]
    ranking_df = sales.entity_ranking(
        to_silver(make_raw_events(spark, *purchases, *views))
    )
    products_df = ranking_df.filter("dimension = 'product'").select("value", "views")
    assert_rows_equal(products_df, [("1", 1), ("2", None), (None, None)])


def test_rerun_updates_external_table_locations(spark, tmp_path):
    for run, events in enumerate(
        [[make_purchase_event()], [make_purchase_event(), make_event_fields()]]
    ):
        silver_table = write_silver(spark, tmp_path, *events)
        result = gold.build_gold(
            spark, silver_table.path, f"{tmp_path}/gold-{run}", "shop"
        )
    assert result.silver_rows == spark.table("shop.gold_funnel").count() == 2
    assert result.catalog_tables == [
        "gold_funnel",
        "gold_temporal",
        "gold_top_products",
    ]
    assert spark.catalog.getTable("shop.gold_funnel").tableType == "EXTERNAL"
    assert spark.read.parquet(f"{tmp_path}/gold-0/gold_funnel").count() == 1


def test_failed_registration_preserves_output_and_managed_tables(
    spark, tmp_path, caplog
):
    spark.sql("CREATE DATABASE taken")
    spark.range(5).write.saveAsTable("taken.gold_funnel")
    silver_table = write_silver(spark, tmp_path, make_purchase_event())
    result = gold.build_gold(spark, silver_table.path, f"{tmp_path}/gold", "taken")
    assert result.catalog_tables == [] and "not registered" in caplog.text
    assert spark.read.parquet(result.folders["gold_top_products"]).count() == 3
    assert spark.table("taken.gold_funnel").count() == 5


@pytest.mark.parametrize("stop_at", ["_write", "_move_in", "overwrite_partitions"])
def test_retrying_interrupted_batch_is_idempotent(spark, tmp_path, stop_at):
    daily_sales = DailyBrandSales(
        write_silver(spark, tmp_path, make_purchase_event()).read(), f"{tmp_path}/gold"
    )
    daily_sales.rebuild()
    batch_df = make_raw_events(
        spark,
        make_purchase_event(),
        make_purchase_event(1),
        make_purchase_event(1),
        make_purchase_event(2, brand=None),
        make_purchase_event(3, price=""),
    )
    with stopping(PartitionedTable, stop_at, after=True):
        daily_sales.apply(batch_df)
    daily_sales.apply(batch_df)
    day = NOON.date()
    assert_rows_equal(
        daily_sales.read(), [(day, "acme", 2, 1, 5.0), (day, "unknown", 1, 1, 2.5)]
    )
    daily_sales.rebuild()
    assert daily_sales.ledger.read().isEmpty()
