"""Columns, schemas and business constants shared by all layers."""

from pyspark.sql.types import (
    DateType,
    DoubleType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)

# Exported event fields, in file order, with their silver data types.
EVENT_SCHEMA = StructType(
    [
        StructField("event_time", TimestampType()),
        StructField("event_type", StringType()),
        StructField("product_id", LongType()),
        StructField("category_id", LongType()),
        StructField("category_code", StringType()),
        StructField("brand", StringType()),
        StructField("price", DoubleType()),
        StructField("user_id", LongType()),
        StructField("user_session", StringType()),
    ]
)
EVENT_COLUMNS = tuple(EVENT_SCHEMA.names)

RAW_SCHEMA = StructType([StructField(name, StringType()) for name in EVENT_COLUMNS])

SILVER_SCHEMA = StructType(
    [
        *EVENT_SCHEMA,
        StructField("session_id", StringType()),
        StructField("ingestion_ts", TimestampType()),
        StructField("event_date", DateType()),
    ]
)

MESSAGE_SCHEMA = StructType(
    [
        StructField("msg_offset", LongType()),
        StructField("received_at", TimestampType()),
        StructField("payload", StringType()),
    ]
)

# Required to identify an event; rows with a null in any of these are excluded from silver.
KEY_COLUMNS = ("event_time", "event_type", "user_id", "user_session")

# Composite key of a session in silver.
SESSION_KEY = ("user_id", "session_id")

# Event types in funnel order, from top to bottom.
VIEW, CART, PURCHASE = FUNNEL_TYPES = ("view", "cart", "purchase")

# Placeholder for a missing brand or category.
UNKNOWN = "unknown"

# An inactivity gap longer than this starts a new session.
SESSION_GAP_SECONDS = 1800

# Allowed lateness for messages in streaming jobs, relative to event time.
LATENESS_SECONDS = 600
