"""Partitioned Parquet tables with crash-safe partition updates."""

from collections.abc import Callable, Iterable, Iterator, Sequence
from contextlib import contextmanager
from dataclasses import dataclass, replace
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import regexp_extract, substring_index
from pyspark.sql.types import StructType

from clickstrata.schema import SILVER_SCHEMA
from clickstrata.sources import files

Layout = Callable[[DataFrame], DataFrame]

_STAGING = "_staging"
_READY = "_READY"
_PUBLISHED = "_PUBLISHED"
_ADDITION = "addition"
_REPLACEMENT = "replacement"


@dataclass(frozen=True)
class PartitionedTable:
    """A single-writer Parquet table, partitioned by one date or integer column.

    Spark's built-in writes aren't crash-safe. A dynamic overwrite deletes a partition before moving
    the new files in, and an append also commits leftover task output from a killed append.
    ``append`` and ``replace_partitions`` therefore write to a new staging folder first. ``recover``
    completes an interrupted commit; call it before reading a table in order to modify it.
    """

    spark: SparkSession
    path: str
    schema: StructType
    partition_column: str

    def partitions(self) -> dict[str, str]:
        """Map each existing partition value, as a string, to its path."""
        prefix = f"{self.partition_column}="
        return {
            name.removeprefix(prefix): files.join(self.path, name)
            for name in files.names(self.spark, self.path)
            if name.startswith(prefix)
        }

    def stored_files(self) -> DataFrame:
        """List each data file's ``partition``, ``name`` and ``length`` without opening it."""
        files_df = self.spark.read.format("binaryFile").load(
            self.path, recursiveFileLookup=True
        )
        partition = regexp_extract(
            "path", rf"/{self.partition_column}=([^/]+)/[^/]+$", 1
        )
        name = substring_index("path", "/", -1).alias("name")
        return files_df.filter(partition != "").select(
            partition.alias("partition"), name, "length"
        )

    def partitions_of(self, df: DataFrame) -> list:
        """Return the sorted, distinct, non-null partition values in ``df``."""
        values_df = df.select(self.partition_column).dropna().distinct()
        return sorted(value for (value,) in values_df.collect())

    def read(self, partition_values: Iterable | None = None) -> DataFrame:
        """Read the whole table, or only the given partitions without listing files in the rest."""
        reader = self.spark.read.schema(self.schema)
        if partition_values is None:
            return reader.parquet(self.path).select(*self.schema.names)
        existing = self.partitions()
        paths = [
            existing[str(value)] for value in partition_values if str(value) in existing
        ]
        if not paths:
            return self.spark.createDataFrame([], self.schema).limit(0)
        return (
            reader.option("basePath", self.path)
            .parquet(*paths)
            .select(*self.schema.names)
        )

    def create_if_missing(self) -> None:
        """Create the table folder so that it can be read before the first write."""
        files.ensure_folder(self.spark, self.path)

    def overwrite(self, df: DataFrame, arranged: bool = False) -> None:
        """Overwrite the table. ``arranged`` skips the shuffle for data clustered by partition."""
        self._write(df if arranged else self._balanced(df), "overwrite", "static")

    def append(self, df: DataFrame, arranged: bool = False) -> list[str]:
        """Append all rows or none, keeping existing files, and return the affected partitions."""
        staging_path = self._new_stage(_ADDITION)
        staging_table = replace(self, path=staging_path)
        staging_table._write(df if arranged else self._balanced(df), "append", "static")
        partition_values = list(staging_table.partitions())
        with self._publishing(staging_path):
            self._move_in(staging_path)
        return partition_values

    def overwrite_partitions(self, df: DataFrame, layout: Layout | None = None) -> None:
        """Overwrite the partitions in ``df`` without staging. The data must be recomputable."""
        self._write((layout or self._balanced)(df), "overwrite", "dynamic")

    def overwrite_partition(self, value: date | int, df: DataFrame) -> None:
        """Overwrite a single partition, even if ``df`` is empty."""
        data_columns = [
            name for name in self.schema.names if name != self.partition_column
        ]
        df.select(*data_columns).write.parquet(self._folder(value), mode="overwrite")

    def replace_partitions(
        self,
        df: DataFrame,
        layout: Layout | None = None,
        validate: Callable[[DataFrame], None] | None = None,
    ) -> None:
        """Overwrite the partitions in ``df`` via staging, so ``df`` can derive from this table.

        ``layout`` controls how rows are distributed across files. ``validate`` receives the staged
        rows and can abort the write by raising.
        """
        staging_path = self._new_stage(_REPLACEMENT)
        df.select(*self.schema.names).write.mode("append").parquet(staging_path)
        if validate:
            validate(self._staged(staging_path))
        with self._publishing(staging_path):
            self.overwrite_partitions(self._staged(staging_path), layout)

    def upsert(self, df: DataFrame, keys: Sequence[str]) -> list:
        """Upsert rows by key and return the affected partitions."""
        self.recover()
        affected_partitions = self.partitions_of(df)
        if affected_partitions:
            unchanged_df = self.read(affected_partitions).join(
                df, list(keys), "left_anti"
            )
            self.replace_partitions(unchanged_df.unionByName(df))
        return affected_partitions

    def recover(self) -> None:
        """Complete interrupted commits. Their staging folders are kept and marked as published."""
        for entry in files.list_entries(self.spark, files.join(self.path, _STAGING)):
            ready = files.join(entry.path, _READY)
            published = files.join(entry.path, _PUBLISHED)
            if files.exists(self.spark, ready) and not files.exists(
                self.spark, published
            ):
                if entry.name.startswith(_ADDITION):
                    self._move_in(entry.path)
                else:
                    self.overwrite_partitions(self._staged(entry.path))
                files.write_text(self.spark, published)

    def _folder(self, value: object) -> str:
        return files.join(self.path, f"{self.partition_column}={value}")

    def _new_stage(self, operation: str) -> str:
        return files.create_unique_folder(
            self.spark, files.join(self.path, _STAGING), operation
        )

    @contextmanager
    def _publishing(self, staging_path: str) -> Iterator[None]:
        """Mark a staging folder ready. Delete it on success; keep it for ``recover`` on failure."""
        ready_marker = files.join(staging_path, _READY)
        files.create_if_absent(self.spark, ready_marker)
        yield
        # Delete the marker first so that a partially deleted staging folder never appears ready.
        files.remove_owned_path(self.spark, ready_marker)
        files.remove_owned_path(self.spark, staging_path)

    def _move_in(self, staging_path: str) -> None:
        existing = self.partitions()
        for value, folder in replace(self, path=staging_path).partitions().items():
            if value in existing:
                for entry in files.list_data_files(self.spark, folder):
                    files.move(
                        self.spark, entry.path, files.join(existing[value], entry.name)
                    )
            else:
                files.move(self.spark, folder, self._folder(value))

    def _staged(self, staging_path: str) -> DataFrame:
        return self.spark.read.schema(self.schema).parquet(staging_path)

    def _balanced(self, df: DataFrame) -> DataFrame:
        # Rebalance to avoid small files while letting AQE split skewed partitions.
        return df.hint("rebalance", self.partition_column)

    def _write(self, df: DataFrame, mode: str, overwrite_mode: str) -> None:
        writer = df.select(*self.schema.names).write.partitionBy(self.partition_column)
        writer.mode(mode).option("partitionOverwriteMode", overwrite_mode).parquet(
            self.path
        )


def silver_table(spark: SparkSession, path: str) -> PartitionedTable:
    """Return the silver table at ``path``, partitioned by ``event_date``."""
    return PartitionedTable(spark, path, SILVER_SCHEMA, "event_date")


def stored_days(table: PartitionedTable) -> list[date]:
    """Return the table's sorted partition dates, parsed from its folder names."""
    return sorted(date.fromisoformat(value) for value in table.partitions())


def read_days(table: PartitionedTable, start_date: date, end_date: date) -> DataFrame:
    """Read only the partitions in an inclusive date range."""
    if not files.exists(table.spark, table.path):
        raise FileNotFoundError(table.path)
    return table.read(
        day for day in stored_days(table) if start_date <= day <= end_date
    )
