"""Streaming ingestion from the bus into the bronze layer and a clean event table."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_set,
    explode_outer,
    isnotnull,
    isnull,
    lit,
    sha2,
    struct,
    substring,
    to_json,
    unhex,
    when,
)
from pyspark.sql.streaming import DataStreamWriter
from pyspark.sql.types import StructType

from clickstrata.functions.parsing import parse_text
from clickstrata.functions.payloads import decode_payload
from clickstrata.functions.utc import MINUTE, day_of, period_number
from clickstrata.operators.cleaning import drop_null_keys, fill_unknown
from clickstrata.schema import EVENT_COLUMNS, EVENT_SCHEMA, MESSAGE_SCHEMA, RAW_SCHEMA
from clickstrata.session import cached
from clickstrata.sources.partitioned import PartitionedTable
from clickstrata.streaming.bus import parse_bus_events
from clickstrata.streaming.job import StreamingJob


def _extend_schema(schema: StructType, columns_ddl: str) -> StructType:
    return StructType([*schema, *StructType.fromDDL(columns_ddl)])


class BronzeLanding(StreamingJob):
    """Ingests each message exactly once: into bronze as strings, or into quarantine if malformed.

    Each batch overwrites its own partition in both tables, so retries are idempotent.
    """

    def writer(self, messages: DataFrame) -> DataStreamWriter:
        """Decode each batch once and route its messages to bronze or quarantine."""
        decoded = messages.withColumn(
            "fields", explode_outer(decode_payload(col("payload")))
        )
        return decoded.select(
            "msg_offset",
            "received_at",
            isnotnull("fields").alias("accepted"),
            when(isnull("fields"), col("payload")).alias("payload"),
            *(parse_text(col("fields")[name]).alias(name) for name in EVENT_COLUMNS),
        ).writeStream.foreachBatch(self._land)

    def bronze(self) -> PartitionedTable:
        """Return the table of accepted messages."""
        metadata_ddl = "msg_offset bigint, received_at timestamp, batch bigint"
        return self.table("bronze", _extend_schema(RAW_SCHEMA, metadata_ddl), "batch")

    def quarantine(self) -> PartitionedTable:
        """Return the table of messages whose payload isn't a JSON object."""
        return self.table(
            "quarantine", _extend_schema(MESSAGE_SCHEMA, "batch bigint"), "batch"
        )

    def result(self) -> DataFrame:
        """Return one row per message from bronze and quarantine, with an ``accepted`` flag."""
        accepted = self.bronze().read().withColumn("accepted", lit(True))
        quarantined = self.quarantine().read().withColumn("accepted", lit(False))
        all_messages = accepted.unionByName(quarantined, allowMissingColumns=True)
        return all_messages.select(
            "msg_offset", "received_at", "accepted", *EVENT_COLUMNS
        )

    def _land(self, batch_df: DataFrame, batch_id: int) -> None:
        with cached(batch_df):
            self.bronze().overwrite_partition(batch_id, batch_df.filter("accepted"))
            self.quarantine().overwrite_partition(
                batch_id, batch_df.filter("NOT accepted")
            )


class CleanEvents(StreamingJob):
    """Maintains a typed, deduplicated event table that accepts arbitrarily late messages.

    Unbounded lateness rules out a watermark, so batches are deduplicated against the table itself.
    Each event is stored with its minute and a 128-bit fingerprint. A batch uses Parquet statistics
    to read only the fingerprints for its own minutes and appends only new events, so retries are
    idempotent.
    """

    def writer(self, messages: DataFrame) -> DataStreamWriter:
        """Append the events in each batch that aren't already in the table."""
        events = fill_unknown(drop_null_keys(parse_bus_events(messages)))
        return events.writeStream.foreachBatch(self._add)

    def result(self) -> DataFrame:
        """Return one row per event, with the time it was first received."""
        return self._events().read().drop("minute", "fingerprint")

    def _events(self) -> PartitionedTable:
        extra_ddl = "event_date date, first_received_at timestamp, minute bigint, fingerprint binary"
        return self.table(
            "events", _extend_schema(EVENT_SCHEMA, extra_ddl), "event_date"
        )

    def _add(self, batch_df: DataFrame, batch_id: int) -> None:
        table = self._events()
        table.recover()
        event_json = to_json(struct(*EVENT_COLUMNS), {"timeZone": "UTC"})
        deduplicated = batch_df.groupBy(*EVENT_COLUMNS).agg(
            day_of("event_time").alias("event_date"),
            F.min("received_at").alias("first_received_at"),
            period_number("event_time", MINUTE).cast("bigint").alias("minute"),
            unhex(substring(sha2(event_json, 256), 1, 32)).alias("fingerprint"),
        )
        with cached(deduplicated):
            minutes_by_day = dict(
                deduplicated.groupBy("event_date").agg(collect_set("minute")).collect()
            )
            if minutes_by_day:
                minutes_sql = ", ".join(
                    f"{minute}L"
                    for minutes in minutes_by_day.values()
                    for minute in minutes
                )
                existing_events = table.read(minutes_by_day).filter(
                    f"minute IN ({minutes_sql})"
                )
                new_events = deduplicated.join(
                    existing_events, "fingerprint", "left_anti"
                )
                rebalanced = new_events.hint("rebalance", "event_date")
                table.append(
                    rebalanced.sortWithinPartitions("event_date", "minute"),
                    arranged=True,
                )
