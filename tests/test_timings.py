"""Tests for the timing history and timing comparisons across labels."""

import pytest

from clickstrata.analytics.timings import compare_all_labels
from clickstrata.session import settings
from clickstrata.sources.history import append_report, read_history
from tests.compare import assert_rows_equal

EARLIER = "2025-10-01 03:00:00"
LATER = "2025-10-02 03:00:00"


def test_each_report_is_one_file_with_a_header(spark, tmp_path):
    rows = [
        (EARLIER, "load", None, 'a, "b"', 1.5),
        (EARLIER, "load", None, "TOTAL", None),
    ]
    append_report(spark, rows, str(tmp_path))
    append_report(
        spark, read_history(spark, str(tmp_path)).repartition(2), str(tmp_path)
    )
    headers = [path.read_text().splitlines()[0] for path in tmp_path.glob("*.csv")]
    assert headers == ["timestamp,job,label,step,duration_sec"] * 2
    assert_rows_equal(read_history(spark, str(tmp_path)), rows * 2)


def test_every_label_gets_a_column(spark, tmp_path):
    duration_by_label = {
        "baseline": 8.0,
        "optimized": 6.0,
        "Baseline": 1.0,
        "v.2": 2.0,
        None: 3.0,
    }
    rows = [
        (LATER, "load", label, "TOTAL", seconds)
        for label, seconds in duration_by_label.items()
    ]
    older_rows = [
        (EARLIER, "load", "baseline", step, 0.0) for step in ("TOTAL", "write")
    ]
    append_report(spark, rows + older_rows, str(tmp_path))

    comparison_df = compare_all_labels(read_history(spark, str(tmp_path)))
    assert comparison_df.columns[2:-2] == [
        "baseline",
        "optimized",
        "unlabelled",
        "Baseline_",
        "v.2",
    ]
    expected_total = ("load", "TOTAL", 8.0, 6.0, 3.0, 1.0, 2.0, 25.0, 2)
    assert_rows_equal(
        comparison_df, [expected_total, ("load", "write", 0.0, *[None] * 5, 1)]
    )


def test_large_report_is_read_in_multiple_partitions_and_supports_many_labels(
    spark, tmp_path
):
    rows = [(LATER, "load", f"v{i}", "TOTAL", 1.0) for i in range(1001)]
    append_report(spark, rows, str(tmp_path))
    with settings(spark, {"spark.sql.files.maxPartitionBytes": 10_000}):
        timings_df = read_history(spark, str(tmp_path))
        assert timings_df.rdd.getNumPartitions() > 1
        assert len(compare_all_labels(timings_df).columns) == 1007
