"""Daily summaries stored alongside a table and recomputed only for changed partitions."""

import json
from collections.abc import Callable
from dataclasses import dataclass
from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql.functions import bit_xor, xxhash64

from clickstrata.sources import files
from clickstrata.sources.partitioned import PartitionedTable

_FINGERPRINTS_FILE = "_stamps.json"


def _partition_fingerprints(table: PartitionedTable) -> dict[str, int]:
    """Hash file names and sizes per partition without reading data. Every write uses new names."""
    fingerprint = bit_xor(xxhash64("name", "length"))
    return dict(table.stored_files().groupBy("partition").agg(fingerprint).collect())


@dataclass(frozen=True)
class DaySummary:
    """An incremental summary of a date-partitioned table.

    ``summarise`` must return at least one row per day. Source files are fingerprinted, so changes
    from any writer are detected and an interrupted refresh is safe to retry.
    """

    source: PartitionedTable
    path: str
    summarise: Callable[[DataFrame], DataFrame]

    def refresh(self) -> list[date]:
        """Recompute partitions added or rewritten since the last refresh and return their dates."""
        current = _partition_fingerprints(self.source)
        previous = self._known_stamps()
        stale_days = sorted(
            day
            for day, fingerprint in current.items()
            if previous.get(day) != fingerprint
        )
        if stale_days:
            self._table().overwrite_partitions(
                self.summarise(self.source.read(stale_days))
            )
            files.write_text(
                self.source.spark,
                files.join(self.path, _FINGERPRINTS_FILE),
                json.dumps(current),
            )
        return list(map(date.fromisoformat, stale_days))

    def read(self) -> DataFrame:
        """Return the summary for the source's current partitions, as of the last refresh."""
        return self._table().read(self.source.partitions())

    def _table(self) -> PartitionedTable:
        schema = self.summarise(self.source.read([])).schema
        return PartitionedTable(
            self.source.spark, self.path, schema, self.source.partition_column
        )

    def _known_stamps(self) -> dict[str, int]:
        spark = self.source.spark
        path = files.join(self.path, _FINGERPRINTS_FILE)
        text = files.read_text(spark, path) if files.exists(spark, path) else ""
        return json.loads(text) if text.endswith("}") else {}
