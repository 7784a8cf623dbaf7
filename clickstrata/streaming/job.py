"""Base classes for streaming jobs, covering storage, checkpointing, execution and results."""

import logging
from abc import ABC, abstractmethod
from collections.abc import Callable
from dataclasses import dataclass
from functools import partial
from typing import ClassVar

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery
from pyspark.sql.types import StructType

from clickstrata.session import settings
from clickstrata.sources import files
from clickstrata.sources.partitioned import PartitionedTable
from clickstrata.streaming.bus import LATE_MESSAGES

log = logging.getLogger(__name__)

# Polling interval for query progress, which Spark retains only for the most recent batches.
_REPORT_SECONDS = 5


@dataclass(frozen=True)
class StreamingJob(ABC):
    """A streaming job that stores its checkpoint and tables under ``root``.

    Restarting with the same root resumes the job without losing or duplicating messages.
    """

    spark: SparkSession
    root: str

    # No-data micro-batches are only needed by jobs that emit rows when the watermark advances.
    stream_settings: ClassVar = {
        "spark.sql.streaming.noDataMicroBatches.enabled": "false"
    }

    @abstractmethod
    def writer(self, messages: DataFrame) -> DataStreamWriter:
        """Define the streaming transformations and the sink."""

    @abstractmethod
    def result(self) -> DataFrame:
        """Return the job's output for the messages processed so far."""

    def start(
        self, messages: DataFrame, trigger_seconds: int | None = None
    ) -> StreamingQuery:
        """Start the query. Without a trigger interval, it processes available data and stops."""
        writer = self.writer(messages).option(
            "checkpointLocation", self.path("checkpoint")
        )
        if trigger_seconds is None:
            writer = writer.trigger(availableNow=True)
        else:
            writer = writer.trigger(processingTime=f"{trigger_seconds} seconds")
        with settings(self.spark, self.stream_settings):
            return writer.start()

    def run(self, messages: DataFrame, trigger_seconds: int | None = None) -> int:
        """Run the query until it terminates and return the number of late messages dropped."""
        query = self.start(messages, trigger_seconds)
        late_counts = {}
        terminated = False
        while not terminated:
            terminated = query.awaitTermination(_REPORT_SECONDS)
            for progress in query.recentProgress:
                metrics = progress.observedMetrics.get(LATE_MESSAGES)
                if metrics and metrics.messages and progress.batchId not in late_counts:
                    late_counts[progress.batchId] = metrics.messages
                    log.warning(
                        "batch %d: %d messages came too late",
                        progress.batchId,
                        *metrics,
                    )
        return sum(late_counts.values())

    def catch_up(self, messages: DataFrame) -> DataFrame:
        """Process all currently available messages and return the result."""
        self.run(messages)
        return self.result()

    def path(self, *parts: str) -> str:
        """Return a path under the job's root."""
        return files.join(self.root, *parts)

    def table(
        self, name: str, columns: StructType | str, partition_column: str
    ) -> PartitionedTable:
        """Return one of the job's partitioned tables, creating it empty if it doesn't exist."""
        schema = StructType.fromDDL(columns) if isinstance(columns, str) else columns
        table = PartitionedTable(self.spark, self.path(name), schema, partition_column)
        table.create_if_missing()
        return table


class AppendModeJob(StreamingJob):
    """A job that appends each row once, after the watermark finalizes it.

    Pending rows remain in Spark's state store and can be read with ``waiting``.
    """

    columns: ClassVar[str]

    # Merge each user's sessions locally before the shuffle to reduce skew from crawlers.
    stream_settings: ClassVar = {
        "spark.sql.streaming.sessionWindow.merge.sessions.in.local.partition": "true"
    }

    @abstractmethod
    def final_rows(self, messages: DataFrame) -> DataFrame:
        """Build the stream of finalized rows."""

    @abstractmethod
    def from_state(self, read_state: Callable[..., DataFrame]) -> DataFrame:
        """Convert stored state to result rows. ``read_state`` accepts state data source options."""

    def writer(self, messages: DataFrame) -> DataStreamWriter:
        """Append to a Parquet sink, whose metadata log provides exactly-once semantics."""
        return (
            self.final_rows(messages)
            .writeStream.format("parquet")
            .option("path", self._sink)
        )

    def written(self) -> DataFrame:
        """Return the finalized rows from the sink."""
        files.ensure_folder(self.spark, self._sink)
        return self.spark.read.schema(self.columns).parquet(self._sink)

    def waiting(self) -> DataFrame:
        """Return the pending rows as they would be finalized if no more messages arrived."""
        checkpoint = self.path("checkpoint")
        if not files.list_data_files(self.spark, files.join(checkpoint, "commits")):
            return self.written().limit(0)
        return self.from_state(partial(self.spark.read.load, checkpoint, "statestore"))

    def result(self) -> DataFrame:
        """Return finalized and pending rows. The two are consistent while the job is stopped."""
        return self.written().unionByName(self.waiting())

    @property
    def _sink(self) -> str:
        return self.path("output")
