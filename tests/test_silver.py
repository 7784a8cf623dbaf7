"""Test silver table builds and incremental updates, including failure recovery and idempotency."""

from datetime import date
from pathlib import Path

import pytest
from pyspark.sql.functions import col

from clickstrata.functions.utc import DAY
from clickstrata.plans import compaction, incremental
from clickstrata.plans.erasure import copy_without_users
from clickstrata.plans.silver import build_silver, to_silver
from clickstrata.sources import files, history
from clickstrata.sources.partitioned import PartitionedTable
from clickstrata.sources.tables import load
from tests.builders import (
    at,
    make_event_fields,
    list_parquet_files,
    make_raw_events,
    stopping,
    write_silver,
)
from tests.compare import assert_rows_equal, collect_rows

FIRST_DAY, SECOND_DAY, THIRD_DAY = (date(2025, 11, day) for day in (3, 4, 5))


def read_sessions(silver):
    return silver.read().select("event_time", "session_id")


def list_partition_files(silver, day):
    return {
        path
        for path in list_parquet_files(silver.path)
        if path.parent.name.endswith(str(day))
    }


@pytest.mark.parametrize(("move", "after"), [(1, False), (1, True), (2, True)])
def test_retrying_interrupted_append_writes_no_duplicates(spark, tmp_path, move, after):
    silver = write_silver(
        spark, tmp_path, make_event_fields(-DAY), make_event_fields(0)
    )
    quarantine_path = f"{tmp_path}/aside"
    batch_df = make_raw_events(
        spark, make_event_fields(1800), make_event_fields(DAY), make_event_fields(DAY)
    )
    files_before = list_parquet_files(silver.path)
    with stopping(files, "move", after, call=move):
        incremental.append_newer(silver, batch_df, quarantine_path)
    assert incremental.append_newer(silver, batch_df, quarantine_path) == []
    expected = [(at(-DAY), "1_1"), (at(0), "1_2"), (at(1800), "1_2"), (at(DAY), "1_3")]
    assert_rows_equal(read_sessions(silver), expected)
    assert files_before < list_parquet_files(silver.path)


def test_append_quarantines_rejected_rows_with_reasons(spark, tmp_path):
    silver = write_silver(spark, tmp_path, make_event_fields(0))
    quarantine_path = f"{tmp_path}/aside"
    batch_df = make_raw_events(
        spark,
        make_event_fields(0),
        make_event_fields(5, price="", user_id="x"),
        make_event_fields(9),
    )
    assert incremental.append_newer(silver, batch_df, quarantine_path) == [FIRST_DAY]
    reasons_df = spark.read.parquet(quarantine_path).select("reason")
    assert_rows_equal(reasons_df, [("not_after_stored",), ("no_user_id,no_price",)])


def test_late_event_merges_sessions_without_rewriting_unaffected_partitions(
    spark, tmp_path
):
    existing_events = [
        make_event_fields(0),
        make_event_fields(3600),
        make_event_fields(DAY, user_id="2"),
        make_event_fields(2 * DAY),
    ]
    silver = write_silver(spark, tmp_path, *existing_events)
    quarantine_path = f"{tmp_path}/aside"
    unaffected_files = list_partition_files(silver, SECOND_DAY)
    late_df = make_raw_events(spark, make_event_fields(1800), make_event_fields(0))

    assert incremental.merge_late(silver, late_df, quarantine_path) == [
        FIRST_DAY,
        THIRD_DAY,
    ]
    assert incremental.merge_late(silver, late_df, quarantine_path) == []
    merged_session_rows = [(at(seconds), "1_1") for seconds in (0, 1800, 3600)]
    assert_rows_equal(
        read_sessions(silver),
        [*merged_session_rows, (at(DAY), "2_1"), (at(2 * DAY), "1_2")],
    )
    assert list_partition_files(silver, SECOND_DAY) == unaffected_files


def test_merge_and_append_do_not_read_unaffected_partitions(spark, tmp_path):
    silver = write_silver(spark, tmp_path, make_event_fields(0), make_event_fields(DAY))
    quarantine_path = f"{tmp_path}/aside"
    assert incremental.session_table(silver).refresh() == [FIRST_DAY, SECOND_DAY]
    (unaffected_file,) = list_partition_files(silver, FIRST_DAY)
    original_bytes = unaffected_file.read_bytes()
    # Temporarily corrupt the file so that any attempt to read it fails.
    unaffected_file.write_bytes(bytes(len(original_bytes)))
    incremental.merge_late(
        silver, make_raw_events(spark, make_event_fields(DAY - 7200)), quarantine_path
    )
    incremental.append_newer(
        silver, make_raw_events(spark, make_event_fields(2 * DAY)), quarantine_path
    )
    unaffected_file.write_bytes(original_bytes)
    event_times = map(at, (0, DAY - 7200, DAY, 2 * DAY))
    assert_rows_equal(
        read_sessions(silver), zip(event_times, ["1_1", "1_2", "1_3", "1_4"])
    )


def test_interrupted_merge_completes_on_retry(spark, tmp_path):
    silver = write_silver(spark, tmp_path, make_event_fields(DAY))
    late_df = make_raw_events(spark, make_event_fields(0))
    with stopping(PartitionedTable, "overwrite_partitions"):
        incremental.merge_late(silver, late_df, f"{tmp_path}/aside")
    incremental.merge_late(silver, late_df, f"{tmp_path}/aside")
    assert_rows_equal(read_sessions(silver), [(at(0), "1_1"), (at(DAY), "1_2")])


def test_erasure_writes_copy_and_rejects_existing_target(spark, tmp_path):
    silver = write_silver(
        spark,
        tmp_path,
        make_event_fields(0),
        make_event_fields(0, user_id="2"),
        make_event_fields(DAY),
    )
    users_df = spark.range(2).toDF("user_id")
    silver_copy = copy_without_users(silver.read(), users_df, f"{tmp_path}/copy")
    assert_rows_equal(read_sessions(silver_copy), [(at(0), "2_1")])
    with pytest.raises(FileExistsError):
        copy_without_users(silver.read(), users_df, silver.path)
    assert silver.read().count() == 3


@pytest.fixture
def fragmented(spark, tmp_path):
    silver = write_silver(spark, tmp_path, make_event_fields(DAY))
    events_df = to_silver(
        make_raw_events(spark, *(make_event_fields(second) for second in range(300)))
    )
    events_df.repartition(5).write.partitionBy("event_date").parquet(
        silver.path, mode="append"
    )
    return silver


def test_compaction_preserves_data_and_skips_unfragmented_partitions(fragmented):
    rows_before = collect_rows(fragmented.read())
    unaffected_files = list_partition_files(fragmented, SECOND_DAY)
    report_df = compaction.compact(fragmented).select(
        "events", "files_before", "files_after"
    )
    assert_rows_equal(report_df, [(300, 5, 1), (1, 1, 1)])
    assert_rows_equal(fragmented.read(), rows_before)
    assert list_partition_files(fragmented, SECOND_DAY) == unaffected_files


def test_compaction_splits_file_larger_than_twice_target_size(fragmented):
    compaction.compact(fragmented)
    (compacted_file,) = list_partition_files(fragmented, FIRST_DAY)
    report_df = compaction.compact(
        fragmented, target_bytes=Path(compacted_file).stat().st_size // 3
    )
    first_day_df = report_df.filter(col("event_date") == FIRST_DAY)
    assert_rows_equal(first_day_df.select("events", "files_after"), [(300, 3)])


def test_compaction_aborts_on_row_count_mismatch(fragmented, monkeypatch):
    files_before = list_parquet_files(fragmented.path)
    original_staged = PartitionedTable._staged
    monkeypatch.setattr(
        PartitionedTable, "_staged", lambda *args: original_staged(*args).limit(9)
    )
    with pytest.raises(RuntimeError, match="rows per day changed"):
        compaction.compact(fragmented)
    fragmented.recover()
    assert list_parquet_files(fragmented.path) == files_before
