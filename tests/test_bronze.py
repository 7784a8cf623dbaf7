"""Tests for bronze ingestion and the quality gates before silver. Malformed input is synthetic."""

import pytest
from pyspark.sql.functions import lit
from clickstrata.plans import gates
from clickstrata.sources.tables import load
from tests.builders import NOON, make_event_fields, make_raw_events, table
from tests.compare import assert_rows_equal


def test_quarantine_reports_accepted_and_rejected_counts(spark, tmp_path):
    events_df = make_raw_events(
        spark,
        make_event_fields(),
        make_event_fields(price="x"),
        make_event_fields(event_time="", user_id="guest"),
    )
    assert gates.quarantine_rejected(events_df, str(tmp_path)) == gates.KeyCheckResult(
        2, 1
    )
    quarantined_df = spark.read.parquet(str(tmp_path)).select(
        "event_time", "failed_keys"
    )
    assert_rows_equal(quarantined_df, [("", "event_time,user_id")])


def test_validation_splits_valid_and_invalid_rows(spark, tmp_path):
    events_df = make_raw_events(
        spark, make_event_fields(), make_event_fields(price="-1", event_type="View")
    )
    valid_path = str(tmp_path / "sound")
    violations_path = str(tmp_path / "violations")
    gates.validate_deliveries(
        events_df.withColumn("delivered_on", lit(NOON.date())),
        valid_path,
        violations_path,
    )
    assert_rows_equal(spark.read.parquet(valid_path).select("price"), [(2.5,)])
    rejected_df = spark.read.parquet(violations_path).select("price", "broken_rules")
    assert_rows_equal(rejected_df, [("-1", "bad_prices,bad_types")])
