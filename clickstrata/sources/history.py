"""Job timing history, stored as a folder with one CSV file per report."""

from collections.abc import Sequence

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from clickstrata.functions.parsing import parse_number
from clickstrata.sources.exports import CSV_DIALECT, write_export

# Report columns. The first is named "timestamp" in the CSV header.
TIMING_COLUMNS = ("run_ts", "job", "label", "step", "duration_sec")

# Step name for the total duration of a run.
TOTAL = "TOTAL"

# Labels of the two job variants that are compared by default.
BASELINE, OPTIMIZED = "baseline", "optimized"

TimingRow = tuple[str, str, str | None, str, float | None]

_ROW_SCHEMA = pa.schema(
    zip(TIMING_COLUMNS, [pa.string()] * 4 + [pa.float64()], strict=True)
)


def cast_timings(timings: DataFrame) -> DataFrame:
    """Cast ``duration_sec`` from string to double. Unparseable values become null."""
    return timings.withColumn("duration_sec", parse_number(col("duration_sec")))


def import_history(timings: DataFrame, path: str) -> bool:
    """Bulk append timings in parallel, and return whether reading them requires ``multiline``."""
    export_df = timings.select(*TIMING_COLUMNS).withColumnRenamed("run_ts", "timestamp")
    return write_export(export_df, path, mode="append")


def append_report(
    spark: SparkSession, report: DataFrame | Sequence[TimingRow], path: str
) -> bool:
    """Append a report, given as a DataFrame or as rows, to the history as a single new file."""
    if not isinstance(report, DataFrame):
        records = [dict(zip(TIMING_COLUMNS, row, strict=True)) for row in report]
        report = spark.createDataFrame(pa.Table.from_pylist(records, _ROW_SCHEMA))
    return import_history(report.repartition(1), path)


def read_history(spark: SparkSession, path: str, multiline: bool = False) -> DataFrame:
    """Read all reports as strings, splitting large files across tasks, then cast the durations.

    ``multiline`` allows line breaks inside names, but limits parallelism to one task per file.
    """
    string_schema = ", ".join(f"{name} string" for name in TIMING_COLUMNS)
    return cast_timings(
        spark.read.options(**CSV_DIALECT, multiLine=multiline).csv(path, string_schema)
    )
