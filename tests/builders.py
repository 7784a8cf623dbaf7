"""Builders for synthetic test events, with defaults for any fields a test doesn't set."""

from collections.abc import Iterator
from contextlib import contextmanager
from datetime import datetime, timedelta
from pathlib import Path

import pyarrow as pa
import pytest
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from clickstrata.plans.silver import to_silver
from clickstrata.schema import RAW_SCHEMA
from clickstrata.sources.partitioned import PartitionedTable, silver_table

NOON = datetime(2025, 11, 3, 12)


def at(seconds: float) -> datetime:
    """Return the naive UTC timestamp ``seconds`` after ``NOON``."""
    return NOON + timedelta(seconds=seconds)


def make_event_fields(
    seconds: int = 0, **overrides: str | None
) -> dict[str, str | None]:
    """Return the raw string fields of a valid event, with any overrides applied."""
    return {
        "event_time": f"{at(seconds)} UTC",
        "event_type": "view",
        "product_id": "10",
        "category_id": "20",
        "category_code": "garden.tools",
        "brand": "acme",
        "price": "2.5",
        "user_id": "1",
        "user_session": "token",
    } | overrides


def table(spark: SparkSession, schema: StructType | str, rows) -> DataFrame:
    """Create a DataFrame from tuples, interpreting naive timestamps as UTC."""
    schema = StructType.fromDDL(schema) if isinstance(schema, str) else schema
    records = [dict(zip(schema.names, row, strict=True)) for row in rows]
    return spark.createDataFrame(pa.Table.from_pylist(records, to_arrow_schema(schema)))


def make_raw_events(spark: SparkSession, *events: dict) -> DataFrame:
    """Create a DataFrame of raw events."""
    return table(spark, RAW_SCHEMA, [event.values() for event in events])


def write_silver(
    spark: SparkSession, base_dir: Path, *events: dict
) -> PartitionedTable:
    """Write events to a silver table and return the table."""
    silver = silver_table(spark, str(base_dir / "silver"))
    silver.overwrite(to_silver(make_raw_events(spark, *events)))
    return silver


def list_parquet_files(table_dir: Path | str) -> set[Path]:
    """List the Parquet files in a table's partitions."""
    return set(Path(table_dir).glob("*=*/*.parquet"))


@contextmanager
def stopping(
    owner: object, method: str, after: bool = False, call: int = 1
) -> Iterator[None]:
    """Inject a failure before or after the nth call to a method and expect the block to raise."""
    original, calls = getattr(owner, method), []

    def inject_failure(*args, **kwargs):
        calls.append(method)
        if len(calls) < call:
            return original(*args, **kwargs)
        if after:
            original(*args, **kwargs)
        raise InterruptedError("stopped by the test")

    with pytest.MonkeyPatch.context() as patch:
        patch.setattr(owner, method, inject_failure)
        with pytest.raises(Exception, match="stopped by the test"):
            yield
