"""The message bus as a stream of ``msg_offset``, ``received_at`` and ``payload``.

The source is either a Kafka topic or a directory of Parquet files that are read as they arrive.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, count_if, inline, shiftleft, unix_micros, when

from clickstrata.functions.payloads import decode_payload
from clickstrata.operators.cleaning import cast_events
from clickstrata.schema import EVENT_COLUMNS, LATENESS_SECONDS, MESSAGE_SCHEMA

# Name of the observed metric that reports late messages in the query progress.
LATE_MESSAGES = "late_messages"

MESSAGES_PER_BATCH = 5_000_000


def read_topic(
    spark: SparkSession, topic_dir: str, bytes_per_batch: int | None = None
) -> DataFrame:
    """Stream messages from a topic directory, with an optional byte limit per micro-batch."""
    options = {"maxBytesPerTrigger": bytes_per_batch} if bytes_per_batch else {}
    reader = spark.readStream.schema(MESSAGE_SCHEMA).options(**options)
    return reader.parquet(topic_dir, recursiveFileLookup=True)


def from_kafka(records: DataFrame) -> DataFrame:
    """Convert Kafka records to messages, packing the partition ID into the offset's low 16 bits."""
    return records.select(
        (shiftleft("offset", 16) + col("partition")).alias("msg_offset"),
        col("timestamp").alias("received_at"),
        col("value").cast("string").alias("payload"),
    )


def read_kafka(
    spark: SparkSession,
    servers: str,
    topic: str,
    messages_per_batch: int = MESSAGES_PER_BATCH,
) -> DataFrame:
    """Stream a topic from the earliest offset. Requires the Kafka connector on the classpath."""
    options = {
        "kafka.bootstrap.servers": servers,
        "subscribe": topic,
        "startingOffsets": "earliest",
        "maxOffsetsPerTrigger": messages_per_batch,
    }
    return from_kafka(spark.readStream.load(format="kafka", **options))


def prefilter_messages(messages: DataFrame, keyword: str) -> DataFrame:
    """Keep messages containing the keyword or any Unicode escape, to avoid decoding the rest."""
    payload = col("payload")
    return messages.filter(payload.contains(keyword) | payload.contains("\\u"))


def parse_bus_events(messages: DataFrame) -> DataFrame:
    """Parse messages into typed events with ``received_at``, skipping malformed payloads."""
    decoded = messages.select("received_at", inline(decode_payload(col("payload"))))
    return cast_events(decoded.select("received_at", *EVENT_COLUMNS))


def filter_on_time_events(
    messages: DataFrame, lateness_seconds: int = LATENESS_SECONDS
) -> DataFrame:
    """Keep events received within the allowed lateness and apply a watermark.

    Filtering on each message's own arrival time makes results independent of batch boundaries and
    stops future-dated events from advancing the watermark. The watermark delay is one second
    longer, so it only evicts state and never drops a message that arrived in order.
    """
    delay_micros = unix_micros("received_at") - unix_micros("event_time")
    late_count = count_if(delay_micros > lateness_seconds * 1_000_000).alias("messages")
    observed_events = parse_bus_events(messages).observe(LATE_MESSAGES, late_count)
    on_time_events = observed_events.filter(
        delay_micros.between(0, lateness_seconds * 1_000_000)
    )
    return on_time_events.withWatermark("event_time", f"{lateness_seconds + 1} seconds")


def after_watermark(condition: Column) -> Column:
    """Wrap a predicate so that filtered-out rows still advance the watermark.

    Spark pushes a predicate below the watermark unless it references the event time. In a job that
    keeps only purchases, the watermark would then stall as soon as purchases stop.
    """
    return when(condition, col("event_time")).isNotNull()
