"""Input tables for the named queries, stored as ``<name>.parquet`` in one data directory."""

from pyspark.sql import DataFrame, SparkSession

from clickstrata.schema import MESSAGE_SCHEMA, RAW_SCHEMA, SILVER_SCHEMA
from clickstrata.sources import files

_RAW_FIELDS = ", ".join(f"{name} string" for name in RAW_SCHEMA.names)

SCHEMAS = {
    "raw_events": RAW_SCHEMA,
    "csv_lines": "file_name string, line_no bigint, line_text string",
    "silver_events": SILVER_SCHEMA,
    "late_events": f"delivered_on date, {_RAW_FIELDS}",
    "bus_messages": MESSAGE_SCHEMA,
    "step_timings": "run_ts string, job string, label string, step string, duration_sec string",
}


def load(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read one input table with its declared schema."""
    return spark.read.schema(SCHEMAS[name]).parquet(
        files.join(data_dir, f"{name}.parquet")
    )
