"""Tests for streaming jobs, covering restarts, replayed batches and when rows are finalized."""

import json
from pathlib import Path

import pytest
from pyspark.sql.functions import current_timestamp
from clickstrata.schema import MESSAGE_SCHEMA
from clickstrata.sources import files
from clickstrata.sources.tables import load
from clickstrata.streaming.backfill import Backfill, export_to_messages
from clickstrata.streaming.bus import from_kafka, read_topic
from clickstrata.streaming.ingestion import BronzeLanding, CleanEvents
from clickstrata.streaming.replay import Replay, read_export
from clickstrata.streaming.sales import ProductTotals, SlidingSales, TopBrands
from clickstrata.streaming.visits import AbandonedCarts, HourlyFunnel, LiveSessions
from tests.builders import (
    at,
    make_event_fields,
    list_parquet_files,
    make_raw_events,
    table,
)
from tests.compare import assert_rows_equal

JOBS = {
    "stream_sliding_sales": SlidingSales,
    "stream_top_brands": TopBrands,
    "stream_product_upsert": ProductTotals,
    "stream_sessions": LiveSessions,
    "stream_hourly_funnel": HourlyFunnel,
    "stream_abandoned_carts": AbandonedCarts,
    "stream_bronze_landing": BronzeLanding,
    "stream_clean_events": CleanEvents,
}


def remove_last_commit(job):
    """Simulate a crash after the last batch was written but before its checkpoint commit."""
    last_commit = max(
        Path(job.path("checkpoint", "commits")).glob("[0-9]*"),
        key=lambda p: int(p.name),
    )
    last_commit.unlink()
    last_commit.with_name(f".{last_commit.name}.crc").unlink()


def feed(job, *arrivals):
    """Publish (arrival time in seconds, event) pairs to the job's topic and process them."""
    messages = [
        (
            arrival_seconds,
            at(arrival_seconds),
            event if isinstance(event, str) else json.dumps(event),
        )
        for arrival_seconds, event in arrivals
    ]
    table(job.spark, MESSAGE_SCHEMA, messages).write.parquet(
        job.path("topic"), mode="append"
    )
    return job.catch_up(read_topic(job.spark, job.path("topic")))


def make_stream_event(seconds, event_type, delay=0, **overrides):
    return seconds + delay, make_event_fields(
        seconds, event_type=event_type, **overrides
    )


def test_state_stays_bounded_during_backfill_without_file_mtimes(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr(files, "set_modified", lambda *args: None)
    events_df = make_raw_events(
        spark,
        *(make_event_fields(600 * n, user_id=str(n)) for n in reversed(range(100))),
    )
    job = LiveSessions(spark, str(tmp_path / "job"))
    backfill = Backfill(spark, str(tmp_path / "bus"), batch_messages=20)
    assert backfill.feed(export_to_messages(events_df), job) == (100, 0)
    assert len(files.names(spark, backfill.topic)) == 5 and job.result().count() == 100
    for batch_id in (0, 4, 8):
        assert (
            spark.read.load(
                job.path("checkpoint"), "statestore", batchId=batch_id
            ).count()
            <= 26
        )


def test_late_messages_are_counted(spark, tmp_path):
    messages_df = export_to_messages(
        make_raw_events(spark, make_event_fields(0, event_type="purchase"))
    )
    late_df = messages_df.withColumn("received_at", current_timestamp())
    job = SlidingSales(spark, str(tmp_path / "job"))
    assert Backfill(spark, str(tmp_path / "bus")).feed(late_df, job) == (1, 1)


def test_product_totals_are_rewritten_only_on_compaction(spark, tmp_path):
    job = ProductTotals(spark, str(tmp_path), fold_every=2)
    feed(job, make_stream_event(0, "view"))
    assert not list_parquet_files(job.path("totals"))
    feed(job, make_stream_event(1, "purchase"))
    compacted_files = list_parquet_files(job.path("totals"))
    remove_last_commit(job)
    assert_rows_equal(feed(job, make_stream_event(2, "view")), [(10, 2, 1, 1, 2.5)])
    assert compacted_files and list_parquet_files(job.path("totals")) == compacted_files


def test_window_length_slide_and_lateness_are_configurable(spark, tmp_path):
    job = SlidingSales(
        spark, str(tmp_path), window_seconds=60, slide_seconds=30, lateness_seconds=5
    )
    escaped_payload = json.dumps(make_event_fields(31, event_type="TYPE")).replace(
        "TYPE", "\\u0070urchase"
    )
    windows_df = feed(
        job,
        make_stream_event(30, "purchase", delay=5),
        (31, escaped_payload),
        make_stream_event(30, "purchase", delay=6),
    )
    assert_rows_equal(windows_df, [(at(0), at(60), 2, 5.0), (at(30), at(90), 2, 5.0)])


def test_outranked_brand_is_removed_from_top_brands(spark, tmp_path):
    job = TopBrands(spark, str(tmp_path), places=1)
    feed(
        job,
        make_stream_event(0, "purchase", brand="a", price="9"),
        make_stream_event(1, "purchase", brand="b"),
    )
    top_brands_df = feed(job, make_stream_event(2, "purchase", brand="a", price="-9"))
    assert_rows_equal(top_brands_df, [(at(0), 1, "b", 1, 2.5)])


def test_session_is_written_when_no_message_can_extend_it(spark, tmp_path):
    job = LiveSessions(spark, str(tmp_path))
    assert (
        feed(job, make_stream_event(0, "view"), make_stream_event(2400, "view")).count()
        == 2
    )
    assert job.written().isEmpty()
    feed(
        job,
        make_stream_event(1800, "purchase", delay=600),
        make_stream_event(5000, "view", user_id="2"),
    )
    assert_rows_equal(job.written(), [(1, at(0), at(2400), 3, 1)])


def test_abandoned_cart_alert_waits_for_late_purchases(spark, tmp_path):
    job = AbandonedCarts(spark, str(tmp_path))
    assert (
        feed(
            job,
            make_stream_event(58, "cart"),
            make_stream_event(59, "cart"),
            make_stream_event(2459, "view"),
        ).count()
        == 2
    )
    assert job.written().isEmpty()
    feed(
        job,
        make_stream_event(1859, "purchase", delay=600),
        make_stream_event(2461, "view"),
    )
    assert_rows_equal(job.written(), [(1, 10, at(58), at(1858))])
    assert job.waiting().isEmpty()


def test_quarantine_preserves_malformed_payload(spark, tmp_path):
    job = BronzeLanding(spark, str(tmp_path))
    # This payload is intentionally truncated.
    feed(job, (0, '{"event_type": "vi'), make_stream_event(1, "view"))
    assert_rows_equal(
        job.quarantine().read().select("payload"), [('{"event_type": "vi',)]
    )


def test_kafka_offsets_stay_distinct_across_partitions(spark):
    schema = "partition int, offset bigint, timestamp timestamp, value binary"
    kafka_df = table(spark, schema, [(0, 1, at(0), b"{}"), (1, 1, at(0), b"{}")])
    assert_rows_equal(
        from_kafka(kafka_df), [(65536, at(0), "{}"), (65537, at(0), "{}")]
    )
