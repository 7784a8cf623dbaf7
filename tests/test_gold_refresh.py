"""Incremental gold refresh matches a full rebuild and reads only changed partitions."""

from datetime import date

from clickstrata.functions.utc import DAY
from clickstrata.plans import gold, incremental
from clickstrata.plans.gold_refresh import refresh_gold
from tests.builders import (
    make_event_fields,
    list_parquet_files,
    make_raw_events,
    stopping,
    write_silver,
)
from tests.compare import assert_rows_equal, get_formatted_plan, collect_rows


def test_refresh_reads_only_changed_partitions_and_recovers_from_failure(
    spark, tmp_path
):
    cross_midnight_events = [
        make_event_fields(DAY + 43_000, user_id="2"),
        make_event_fields(DAY + 43_300, user_id="2"),
    ]
    silver = write_silver(spark, tmp_path, make_event_fields(0), *cross_midnight_events)
    gold_path, rebuilt_path, quarantine_path = (
        str(tmp_path / name) for name in ("gold", "rebuilt", "aside")
    )
    assert len(refresh_gold(silver, gold_path)) == 3

    late_purchase = make_event_fields(DAY, user_id="2", event_type="purchase")
    incremental.merge_late(
        silver, make_raw_events(spark, late_purchase), quarantine_path
    )
    unaffected_file = min(list_parquet_files(silver.path))
    original_bytes = unaffected_file.read_bytes()
    # Temporarily corrupt the file so that any attempt to read it fails.
    unaffected_file.write_bytes(bytes(len(original_bytes)))
    assert refresh_gold(silver, gold_path) == [date(2025, 11, 4), date(2025, 11, 5)]
    incremental.append_newer(
        silver,
        make_raw_events(spark, make_event_fields(5 * DAY, event_type="cart")),
        quarantine_path,
    )
    with stopping(gold.GoldTable, "store"):
        refresh_gold(silver, gold_path)
    assert refresh_gold(silver, gold_path) == []

    unaffected_file.write_bytes(original_bytes)
    for table in gold.TABLES:
        table.write(silver.read(), rebuilt_path)
    assert_rows_equal(
        gold.union_gold_tables(spark, gold_path),
        gold.union_gold_tables(spark, rebuilt_path),
    )
    assert_rows_equal(
        gold.read_highlights(spark, gold_path)["Step rates"],
        [(3, 1, 1, 33.33, 33.33, 100.0)],
    )
    hours = collect_rows(
        spark.read.parquet(f"{gold_path}/gold_temporal").select("dow", "hour")
    )
    assert hours == sorted(hours)
    assert (
        get_formatted_plan(gold.FUNNEL.build(silver.read())).count(") Scan parquet")
        == 1
    )
