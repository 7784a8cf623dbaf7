"""Helpers to run Python on size-bounded Arrow batches and to materialize intermediate results."""

import io
import zipfile
from collections.abc import Callable, Iterator, Mapping
from pathlib import Path
from weakref import WeakSet

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import SparkContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from clickstrata.session import settings
from clickstrata.sources import files
from clickstrata.sources.scratch import materialize, scratch_folder

Columns = Mapping[str, object]

SLICE_BYTES = 2 * 2**20
SLICE_ROWS = 10_000

# Shuffle files are never read again once a result is materialized.
_SHUFFLE_CLEANUP_CONF = {
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true"
}

# A row can be megabytes, so Parquet must not wait the default 100 rows to check the page size.
_TABLE_OPTIONS = {"compression": "zstd", "parquet.page.size.row.check.min": "1"}

_PACKAGE_DIR = Path(__file__).parents[1]
_shipped_contexts: WeakSet[SparkContext] = WeakSet()


def ship_package(spark: SparkSession) -> None:
    """Make the library importable on the executors, unless it was submitted as an archive."""
    context = spark.sparkContext
    if context in _shipped_contexts or not _PACKAGE_DIR.is_dir():
        return
    buffer = io.BytesIO()
    with zipfile.ZipFile(buffer, "w") as archive:
        for module in _PACKAGE_DIR.rglob("*.py"):
            archive.writestr(
                module.relative_to(_PACKAGE_DIR.parent).as_posix(), module.read_bytes()
            )
    folder = scratch_folder(spark, _PACKAGE_DIR.name)
    path = files.join(folder, f"{folder.rpartition('/')[2]}.zip")
    files.write_bytes(spark, path, buffer.getvalue())
    context.addPyFile(files.qualify_path(spark, path))
    _shipped_contexts.add(context)


def staged(df: DataFrame) -> DataFrame:
    """Materialize a DataFrame to shared storage, clean up its shuffle files and read it back."""
    with settings(df.sparkSession, _SHUFFLE_CLEANUP_CONF):
        return materialize(df, **_TABLE_OPTIONS)


def arrow_schema(ddl: str) -> pa.Schema:
    """Convert a DDL string, such as ``"doc_id long, text string"``, to an Arrow schema."""
    return to_arrow_schema(StructType.fromDDL(ddl))


def iter_slices(
    batch: pa.RecordBatch, max_bytes: int = SLICE_BYTES
) -> Iterator[pa.RecordBatch]:
    """Split a batch into slices of at most ``max_bytes`` of text, or a single oversized row."""
    row_bytes = np.zeros(batch.num_rows + 1, np.int64)
    for column in batch.columns:
        if column.type in (pa.string(), pa.large_string()):
            row_bytes[1:] += pc.binary_length(column).fill_null(0).to_numpy()
    offsets, start = row_bytes.cumsum(), 0
    while start < batch.num_rows:
        max_rows = (
            int(np.searchsorted(offsets, offsets[start] + max_bytes, "right"))
            - 1
            - start
        )
        n_rows = min(max(max_rows, 1), SLICE_ROWS)
        yield batch.slice(start, n_rows)
        start += n_rows


def map_slices(
    df: DataFrame,
    func: Callable[[pa.RecordBatch], Columns],
    output_ddl: str,
    max_bytes: int = SLICE_BYTES,
) -> DataFrame:
    """Apply ``func`` to each slice of rows. It must return the output values by column name."""
    ship_package(df.sparkSession)
    schema = arrow_schema(output_ddl)

    def process_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for batch_slice in iter_slices(batch, max_bytes):
                yield pa.RecordBatch.from_pydict(func(batch_slice), schema)

    return df.mapInArrow(process_batches, output_ddl)


def map_groups(
    df: DataFrame, keys: list[str], func: Callable[[pa.Table], Columns], output_ddl: str
) -> DataFrame:
    """Apply ``func`` to each group. The caller must ensure that group sizes are bounded."""
    ship_package(df.sparkSession)
    schema = arrow_schema(output_ddl)

    def process_group(group: pa.Table) -> pa.Table:
        return pa.Table.from_pydict(func(group), schema)

    return df.groupBy(*keys).applyInArrow(process_group, output_ddl)
