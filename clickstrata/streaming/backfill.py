"""Backfill streaming jobs with historical messages in arrival order, in size-limited batches."""

import logging
import math
import time
from collections.abc import Iterator
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    coalesce,
    floor,
    lit,
    monotonically_increasing_id,
    spark_partition_id,
    timestamp_seconds,
)

from clickstrata.functions.parsing import parse_field
from clickstrata.functions.payloads import encode_payload
from clickstrata.sources import files
from clickstrata.streaming.bus import read_topic
from clickstrata.streaming.job import StreamingJob

log = logging.getLogger(__name__)

# Maximum number of messages per core in a batch.
MESSAGES_PER_CORE = 250_000

# When rate limited, a batch holds at most this many seconds of messages.
_BATCH_SECONDS = 60


def export_to_messages(raw_events: DataFrame) -> DataFrame:
    """Convert export rows to messages, using the event time as ``received_at``.

    Rows with a missing or unparseable event time fall back to the Unix epoch.
    """
    return raw_events.select(
        monotonically_increasing_id().alias("msg_offset"),
        coalesce(parse_field("event_time"), timestamp_seconds(lit(0))).alias(
            "received_at"
        ),
        encode_payload().alias("payload"),
    )


@dataclass(frozen=True)
class Backfill:
    """Publishes a table of messages to the ``topic`` directory in ``received_at`` order.

    Messages are range-partitioned into batches once, in parallel. The staged batches are then moved
    to the topic one at a time, so a restart with the same ``root`` sends only the remaining ones.
    The default batch size depends on the number of cores, regardless of the table size.
    """

    spark: SparkSession
    root: str
    rows_per_second: float = math.inf
    batch_messages: int | None = None

    @property
    def topic(self) -> str:
        """The directory that ``read_topic`` streams the published messages from."""
        return files.join(self.root, "topic")

    def publish(self, messages: DataFrame) -> int:
        """Publish all batches at the configured rate and return the topic's message count."""
        for _ in self._batches(messages):
            pass
        return self._total()

    def feed(self, messages: DataFrame, job: StreamingJob) -> tuple[int, int]:
        """Run a job after each published batch. Return the sent and dropped late message counts.

        The job sees one batch at a time, so ordering doesn't depend on file modification times.
        """
        files.ensure_folder(self.spark, self.topic)
        stream = read_topic(self.spark, self.topic)
        late_count = job.run(stream) if files.names(self.spark, self.topic) else 0
        late_count += sum(job.run(stream) for _ in self._batches(messages))
        return self._total(), late_count

    @property
    def _outbox(self) -> str:
        return files.join(self.root, "outbox")

    def _total(self) -> int:
        (count,) = files.names(self.spark, files.join(self._outbox, "_packed"))
        return int(count)

    def _pack(self, messages: DataFrame) -> None:
        cores = self.spark.sparkContext.defaultParallelism
        total = messages.count()
        batch_size = self.batch_messages or cores * MESSAGES_PER_CORE
        num_batches = max(
            math.ceil(total / min(batch_size, self.rows_per_second * _BATCH_SECONDS)), 2
        )
        partitions_per_batch = min(
            math.ceil(10 * (total + 1) / num_batches / MESSAGES_PER_CORE), cores
        )
        partitioned = messages.repartitionByRange(
            num_batches * partitions_per_batch, "received_at", "msg_offset"
        )
        batched = partitioned.withColumn(
            "batch", floor(spark_partition_id() / partitions_per_batch)
        )
        batched.write.partitionBy("batch").parquet(self._outbox, mode="overwrite")
        files.write_text(self.spark, files.join(self._outbox, "_packed", str(total)))

    def _batches(self, messages: DataFrame) -> Iterator[None]:
        if not files.names(self.spark, files.join(self._outbox, "_packed")):
            self._pack(messages)
        files.ensure_folder(self.spark, self.topic)
        pending_dirs = [
            name for name in files.names(self.spark, self._outbox) if "=" in name
        ]
        num_batches = len(pending_dirs) + len(files.names(self.spark, self.topic))
        for batch_id in sorted(int(name.partition("=")[2]) for name in pending_dirs):
            batch_dir = files.join(self._outbox, f"batch={batch_id}")
            # Touch the files, since other consumers read a backlog in modification time order.
            for entry in files.list_data_files(self.spark, batch_dir):
                files.set_modified(self.spark, entry.path, time.time_ns() // 10**6)
            files.move(self.spark, batch_dir, files.join(self.topic, f"{batch_id:09d}"))
            yield
            time.sleep(self._total() / num_batches / self.rows_per_second)
        log.info("%d messages are published in %s", self._total(), self.topic)
