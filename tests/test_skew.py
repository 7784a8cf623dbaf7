"""No single task reads all rows of a hot key that accounts for a third of the data.

The Spark session simulates a large cluster at small scale: automatic broadcast joins are disabled
and the skewed partition threshold is scaled down to match the data. Per-task shuffle read metrics
come from the Spark event log.
"""

import json
import time
from pathlib import Path

import pytest
from pyspark.sql.functions import (
    col,
    concat_ws,
    explode,
    floor,
    get,
    lit,
    pmod,
    sequence,
    timestamp_seconds,
    when,
    xxhash64,
)

from clickstrata.analytics import (
    cross_selling,
    funnels,
    journeys,
    products,
    sales,
    sessions,
    users,
)
from clickstrata.models import patterns, recommendations
from clickstrata.models.conversion_chain import transitions
from clickstrata.operators.sessions import Sessionizer
from clickstrata.plans import incremental
from clickstrata.plans.silver import with_load_columns
from clickstrata.sources.partitioned import silver_table
from clickstrata.sources.scratch import materialize
from clickstrata.streaming.backfill import export_to_messages
from clickstrata.streaming.bus import read_topic
from clickstrata.streaming.ingestion import CleanEvents
from tests.builders import NOON, make_event_fields, make_raw_events

N_ROWS = 90_000
N_HOT_KEY_ROWS = N_ROWS // 3


@pytest.fixture(scope="module")
def spark_options(tmp_path_factory):
    return {
        "spark.sql.shuffle.partitions": "16",
        "spark.sql.files.minPartitionNum": "8",
        "spark.sql.autoBroadcastJoinThreshold": "-1",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": "16k",
        "spark.sql.adaptive.coalescePartitions.minPartitionSize": "8k",
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "16k",
        "spark.shuffle.compress": "false",
        "spark.eventLog.enabled": "true",
        "spark.eventLog.compress": "false",
        "spark.eventLog.rolling.enabled": "false",
        "spark.eventLog.dir": str(tmp_path_factory.mktemp("event-log")),
    }


@pytest.fixture(scope="module")
def events(spark):
    """Generate skewed events: a third belong to one session and another third to one product."""
    row_id = col("id")
    user_id = when(row_id % 3 == 0, 1).otherwise(floor(row_id / 12) + 2).cast("bigint")
    product_id = when(row_id % 3 == 1, 0).otherwise(pmod(xxhash64(row_id), lit(997)))
    columns = {
        "event_time": timestamp_seconds(int(NOON.timestamp()) - 30 * row_id - 86_400),
        "event_type": get(
            lit(["view"] * 8 + ["cart", "purchase"]), (row_id % 10).cast("int")
        ),
        "product_id": product_id,
        "category_id": product_id % 50,
        "category_code": concat_ws(".", product_id % 5, product_id % 50),
        "brand": (product_id % 99).cast("string"),
        "price": row_id % 2 + 1.0,
        "user_id": user_id,
        "user_session": user_id.cast("string"),
        "session_id": concat_ws("_", user_id, lit(1)),
    }
    events_df = spark.range(N_ROWS, numPartitions=8).withColumns(columns).drop("id")
    return materialize(with_load_columns(events_df))


@pytest.fixture
def rows_read(spark):
    """Return a function that lists the current test's per-task records read for a metric group."""
    (log_path,) = Path(spark.conf.get("spark.eventLog.dir")).glob("local-*")
    start_offset = log_path.stat().st_size

    def get_records_read(metric_group):
        # The event log is written asynchronously, so run a sentinel job and wait for it to appear.
        spark.sparkContext.setJobDescription(f"closing {start_offset}")
        spark.range(1).collect()
        spark.sparkContext.setJobDescription(None)
        for _ in range(300):
            log_bytes, sentinel, _ = log_path.read_bytes()[start_offset:].partition(
                f"closing {start_offset}".encode()
            )
            if sentinel:
                break
            time.sleep(0.1)
        assert sentinel
        tasks = [
            json.loads(line)
            for line in log_bytes.splitlines()[1:]
            if b"ListenerTaskEnd" in line
        ]
        read_metrics = [
            task.get("Task Metrics", {}).get(metric_group, {}) for task in tasks
        ]
        return [
            metrics.get("Total Records Read", metrics.get("Records Read", 0))
            for metrics in read_metrics
        ]

    return get_records_read


@pytest.fixture
def largest_task(rows_read):
    """Return a function that gets the maximum shuffle records read by any task in the test."""
    return lambda: max(rows_read("Shuffle Read Metrics"))


@pytest.mark.parametrize(
    "report",
    [
        funnels.funnel,
        sales.entity_ranking,
        sessions.summary,
        products.price_history,
        products.viewed_next,
        cross_selling.viewed_then_bought,
        journeys.time_to_purchase,
        users.crawlers,
        transitions,
        cross_selling.bought_together,
        patterns.frequent_sequences,
    ],
)
def test_reports_avoid_skew_on_hot_session_and_product(events, largest_task, report):
    report(events).write.format("noop").mode("overwrite").save()
    assert largest_task() < 0.7 * N_HOT_KEY_ROWS


def test_recommendations_avoid_skew_on_ranks_shared_by_all_users(
    spark, events, largest_task
):
    template_event = (
        events.limit(1).drop("user_id", "product_id", "event_type").first().asDict()
    )
    columns = {name: lit(value) for name, value in template_event.items()}
    columns |= {"event_type": lit("view"), "product_id": col("user_id") % 3}
    views_df = (
        spark.range(N_HOT_KEY_ROWS, numPartitions=8)
        .toDF("user_id")
        .withColumns(columns)
    )
    assert (
        recommendations.recommend(views_df, k=1, test_days=0).count() == N_HOT_KEY_ROWS
    )
    assert largest_task() < 0.7 * N_HOT_KEY_ROWS


def test_sessionization_avoids_skew_on_hot_user_and_duplicates(
    spark, events, largest_task
):
    user_events_df = events.filter(col("product_id") != 0).select(
        "user_id", "event_time"
    )
    duplicates_df = spark.range(N_HOT_KEY_ROWS).select(
        lit(0).cast("bigint"), timestamp_seconds(lit(0))
    )
    assert (
        Sessionizer().assign_distinct(user_events_df.union(duplicates_df)).count()
        == user_events_df.count() + 1
    )
    assert largest_task() < 0.7 * N_HOT_KEY_ROWS


@pytest.mark.parametrize("job", [incremental.append_newer, incremental.merge_late])
def test_incremental_update_avoids_skew_on_hot_user_history(
    spark, events, largest_task, tmp_path, job
):
    silver = silver_table(spark, str(tmp_path / "silver"))
    silver.overwrite(events)
    job(silver, make_raw_events(spark, make_event_fields()), str(tmp_path / "aside"))
    assert largest_task() < 0.7 * N_HOT_KEY_ROWS


def publish(job, raw_df):
    export_to_messages(raw_df).write.parquet(job.path("topic"), mode="append")
    return job.catch_up(read_topic(job.spark, job.path("topic")))


@pytest.fixture
def busy_day(spark, tmp_path):
    """Return a streaming job that has already written many events to one date partition."""
    job = CleanEvents(spark, str(tmp_path))
    user_ids = sequence(lit(1), lit(N_HOT_KEY_ROWS))
    raw_df = make_raw_events(spark, make_event_fields()).withColumn(
        "user_id", explode(user_ids.cast("array<string>"))
    )
    publish(job, raw_df)
    return job


def test_small_batch_does_not_rescan_entire_date_partition(spark, busy_day, rows_read):
    stored_df = publish(busy_day, make_raw_events(spark, make_event_fields(3600)))
    assert 0 < sum(rows_read("Input Metrics")) < 100
    assert (
        stored_df.groupBy("event_date").count().first()["count"] == N_HOT_KEY_ROWS + 1
    )
