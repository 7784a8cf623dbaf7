"""Test directory handling, scratch space, leases and crash-safe partition replacement."""

import os
import time
from datetime import date
from pathlib import Path
from types import SimpleNamespace

import pytest
from pyspark.sql.functions import lit

from clickstrata.functions.utc import DAY
from clickstrata.plans.silver import to_silver
from clickstrata.session import session_options, settings
from clickstrata.sources import files, scratch
from clickstrata.sources.lease import LeaseHeldError, exclusive_run
from clickstrata.sources.partitioned import PartitionedTable, read_days
from tests.builders import (
    at,
    make_event_fields,
    list_parquet_files,
    make_raw_events,
    stopping,
    write_silver,
)
from tests.compare import assert_rows_equal


def test_only_directories_owned_by_current_run_can_be_removed(spark, tmp_path):
    with pytest.raises(PermissionError):
        files.remove_owned_path(spark, str(tmp_path))
    with scratch.temporary_folder(spark, "trial") as scratch_dir:
        assert files.exists(spark, scratch_dir)
    assert tmp_path.exists() and not files.exists(spark, scratch_dir)


def test_materialize_writes_to_shared_checkpoint_dir(spark):
    (checkpoint_file,) = scratch.materialize(
        spark.range(3, numPartitions=1)
    ).inputFiles()
    assert spark.conf.get("spark.checkpoint.dir") in checkpoint_file


def test_cluster_requires_checkpoint_dir():
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match=r"spark\.checkpoint\.dir"):
        scratch.checkpoint_root(SimpleNamespace(sparkContext=context, conf={}))


def test_settings_are_restored_after_an_error(spark):
    with pytest.raises(KeyError), settings(spark, {"spark.sql.shuffle.partitions": 99}):
        raise KeyError
    assert spark.conf.get("spark.sql.shuffle.partitions") == "2"


def test_object_store_options_contain_no_credentials():
    options = session_options("http://store.example:9000")
    assert options["spark.hadoop.fs.s3a.connection.ssl.enabled"] == "false"
    assert not [name for name in options if "key" in name]


def test_read_days_prunes_partitions_outside_date_range(spark, tmp_path):
    silver = write_silver(
        spark, tmp_path, *(make_event_fields(day * DAY) for day in range(4))
    )
    events_df = read_days(silver, date(2025, 11, 4), date(2025, 11, 5))
    partition_dirs = {Path(path).parent.name for path in events_df.inputFiles()}
    assert partition_dirs == {"event_date=2025-11-04", "event_date=2025-11-05"}
    assert_rows_equal(
        events_df.select("event_date"), [(date(2025, 11, 4),), (date(2025, 11, 5),)]
    )


def test_recovery_restores_partition_lost_during_replacement(spark, tmp_path):
    silver = write_silver(spark, tmp_path, make_event_fields(0), make_event_fields(DAY))
    with stopping(PartitionedTable, "overwrite_partitions"):
        silver.replace_partitions(silver.read().withColumn("brand", lit("new")))
    silver.overwrite_partition(date(2025, 11, 3), silver.read([]))

    silver.recover()
    assert_rows_equal(silver.read().select("brand"), [("new",), ("new",)])
    silver.replace_partitions(silver.read().withColumn("brand", lit("newer")))
    silver.recover()
    assert_rows_equal(silver.read().select("brand"), [("newer",), ("newer",)])


def test_append_ignores_uncommitted_files_from_killed_job(spark, tmp_path):
    silver = write_silver(spark, tmp_path, make_event_fields(0))
    (committed_file,) = list_parquet_files(silver.path)
    uncommitted_dir = Path(
        silver.path, "_temporary/0/task_1_0001_m_000009", committed_file.parent.name
    )
    uncommitted_dir.mkdir(parents=True)
    (uncommitted_dir / "part-00009.parquet").write_bytes(committed_file.read_bytes())
    assert silver.append(to_silver(make_raw_events(spark, make_event_fields(1)))) == [
        "2025-11-03"
    ]
    assert_rows_equal(silver.read().select("event_time"), [(at(0),), (at(1),)])


def test_lease_is_renewed_while_held_and_released_on_exit(spark, tmp_path):
    with exclusive_run(spark, str(tmp_path), lease_seconds=2):
        time.sleep(2.5)
        with pytest.raises(LeaseHeldError), exclusive_run(
            spark, str(tmp_path), lease_seconds=2
        ):
            pass
    with exclusive_run(spark, str(tmp_path)):
        pass


def test_expired_lease_from_killed_run_can_be_acquired(spark, tmp_path):
    (tmp_path / "000000001").touch()
    os.utime(tmp_path / "000000001", (1, 1))
    with exclusive_run(spark, str(tmp_path)):
        assert (tmp_path / "000000002").exists()


def test_keeps_only_result_removes_intermediate_checkpoints(spark):
    @scratch.keeps_only_result
    def run_job(df):
        return scratch.Snapshots().advance(scratch.materialize(df).filter("id > 0"))

    checkpoint_dir = Path(scratch.checkpoint_root(spark))
    paths_before = set(checkpoint_dir.iterdir())
    assert run_job(spark.range(3)).count() == 2
    assert len(set(checkpoint_dir.iterdir()) - paths_before) == 1
