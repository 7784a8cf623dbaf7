"""Replay incoming CSV exports to the bus with rate limiting and wall-clock arrival timestamps.

Windowed jobs drop events that are late by wall-clock time; use ``backfill`` for historical exports.
"""

from dataclasses import dataclass
from time import sleep

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    current_timestamp,
    monotonically_increasing_id,
    zeroifnull,
)
from pyspark.sql.streaming import DataStreamWriter

from clickstrata.functions.payloads import encode_payload
from clickstrata.operators.ordered import distributed_limit
from clickstrata.schema import MESSAGE_SCHEMA, RAW_SCHEMA
from clickstrata.sources import files
from clickstrata.sources.exports import CSV_DIALECT
from clickstrata.sources.scratch import working_tables
from clickstrata.streaming.job import StreamingJob

_CHUNK_SCHEMA = "file_name string, messages bigint, last_offset bigint, batch bigint"


def read_export(
    spark: SparkSession,
    source_dir: str,
    files_per_batch: int = 1,
    multiline: bool = False,
) -> DataFrame:
    """Stream CSV exports as nine string columns, limiting the number of files per micro-batch."""
    reader = spark.readStream.options(**CSV_DIALECT, maxFilesPerTrigger=files_per_batch)
    return reader.csv(source_dir, RAW_SCHEMA, multiLine=multiline)


@dataclass(frozen=True)
class Replay(StreamingJob):
    """Publishes each row of an export stream as one JSON message to the ``topic`` directory.

    Each batch is staged in parallel as chunks of at most ``rows_per_second`` messages. The chunks
    are recorded in a manifest and moved to the topic one at a time, which enforces the rate limit
    regardless of source file size. A restart sends only the chunks that haven't been moved yet.
    """

    rows_per_second: int = 200
    row_limit: int | None = None

    @property
    def topic(self) -> str:
        """The directory that ``read_topic`` streams the published messages from."""
        return self.path("topic")

    def writer(self, messages: DataFrame) -> DataStreamWriter:
        """Encode the rows and publish each batch."""
        payloads = messages.select(encode_payload().alias("payload"))
        return payloads.writeStream.foreachBatch(self._publish)

    def result(self) -> DataFrame:
        """Return the messages published so far."""
        files.ensure_folder(self.spark, self.topic)
        return self.spark.read.schema(MESSAGE_SCHEMA).parquet(self.topic)

    def _publish(self, payloads: DataFrame, batch_id: int) -> None:
        staging_dir = self.path("outbox", str(batch_id))
        manifest = self.table("parcels", _CHUNK_SCHEMA, "batch")
        marker_path = files.join(staging_dir, "_PACKED")
        if not files.exists(self.spark, marker_path):
            previous_chunks = manifest.read().filter(col("batch") < batch_id)
            with working_tables(self.spark):
                manifest.overwrite_partition(
                    batch_id, self._pack(payloads, previous_chunks, staging_dir)
                )
            files.write_text(self.spark, marker_path)

        message_counts = dict(
            manifest.read([batch_id]).select("file_name", "messages").collect()
        )
        files.ensure_folder(self.spark, self.topic)
        for chunk in files.list_data_files(self.spark, staging_dir):
            if chunk.name in message_counts:
                files.move(self.spark, chunk.path, files.join(self.topic, chunk.name))
                sleep(message_counts[chunk.name] / self.rows_per_second)

    def _pack(
        self, payloads: DataFrame, previous_chunks: DataFrame, staging_dir: str
    ) -> DataFrame:
        sent_count, next_offset = previous_chunks.agg(
            zeroifnull(F.sum("messages")), zeroifnull(F.max("last_offset") + 1)
        ).first()
        if self.row_limit is not None:
            payloads = distributed_limit(payloads, self.row_limit - sent_count)
        messages = payloads.select(
            (monotonically_increasing_id() + next_offset).alias("msg_offset"),
            current_timestamp().alias("received_at"),
            "payload",
        )
        chunk_writer = messages.write.option("maxRecordsPerFile", self.rows_per_second)
        chunk_writer.parquet(staging_dir, mode="overwrite")
        staged_messages = self.spark.read.schema(MESSAGE_SCHEMA).parquet(staging_dir)
        return staged_messages.groupBy("_metadata.file_name").agg(
            count("*").alias("messages"), F.max("msg_offset").alias("last_offset")
        )
