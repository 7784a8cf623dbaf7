"""Pre-silver data quality checks that quarantine invalid rows, with reasons, for upstream fixes."""

import logging
from dataclasses import dataclass

from pyspark.sql import DataFrame, Observation
from pyspark.sql.functions import col, count, count_if, when

from clickstrata.functions.measures import concat_matching_names
from clickstrata.functions.rules import (
    any_null,
    is_invalid_price,
    is_invalid_event_type,
    is_funnel_monotonic,
)
from clickstrata.operators.cleaning import missing_columns, cast_events_with_raw
from clickstrata.schema import EVENT_COLUMNS, KEY_COLUMNS
from clickstrata.sources.scratch import materialize

log = logging.getLogger(__name__)


@dataclass(frozen=True)
class KeyCheckResult:
    """Counts of rows that passed and failed the key check."""

    accepted: int
    rejected: int


def quarantine_rejected(raw_df: DataFrame, quarantine_path: str) -> KeyCheckResult:
    """Quarantine rows that fail the key check, writing their raw values and ``failed_keys``."""
    is_rejected = col("failed_keys") != ""
    metrics = count_if(~is_rejected).alias("accepted"), count_if(is_rejected).alias(
        "rejected"
    )
    observation = Observation()
    (
        cast_events_with_raw(raw_df)
        .select("raw.*", missing_columns().alias("failed_keys"))
        .observe(observation, *metrics)
        .filter(is_rejected)
        .write.parquet(quarantine_path, mode="overwrite")
    )
    result = KeyCheckResult(**observation.get)
    log.info("%d rows accepted, %d quarantined", result.accepted, result.rejected)
    return result


def validate_deliveries(
    late_df: DataFrame, valid_path: str, violations_path: str
) -> DataFrame:
    """Validate raw deliveries against the quality rules and return a result per ``delivered_on``.

    Valid rows are written with typed columns. Invalid rows are written with their raw values and
    ``broken_rules``. A failed delivery is reported in the result and doesn't raise an exception.
    """
    rules = {
        "null_keys": any_null(KEY_COLUMNS),
        "bad_prices": is_invalid_price(),
        "bad_types": is_invalid_event_type(),
    }
    violated_rules = concat_matching_names(rules)
    is_valid = col("broken_rules") == ""
    checked_df = materialize(
        cast_events_with_raw(late_df)
        .withColumn("broken_rules", violated_rules)
        .withColumn("raw", when(~is_valid, col("raw")))
    )
    outputs = {
        valid_path: checked_df.filter(is_valid).select("delivered_on", *EVENT_COLUMNS),
        violations_path: checked_df.filter(~is_valid).select(
            "delivered_on", "raw.*", "broken_rules"
        ),
    }
    for path, df in outputs.items():
        df.write.parquet(path, mode="overwrite")
    return (
        checked_df.groupBy("delivered_on")
        .agg(
            count("*").alias("row_count"),
            *(count_if(rule).alias(name) for name, rule in rules.items()),
            count_if(is_valid).alias("sound_rows"),
            is_funnel_monotonic().alias("funnel_ok"),
        )
        .withColumn(
            "passed", col("funnel_ok") & (col("sound_rows") == col("row_count"))
        )
    )
