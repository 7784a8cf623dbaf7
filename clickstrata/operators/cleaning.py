"""Raw event cleaning: type casting, key validation, null handling and deduplication."""

import operator
from collections.abc import Sequence
from dataclasses import dataclass, replace
from functools import lru_cache, reduce

from pyspark import SparkContext
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    col,
    count,
    count_if,
    isnan,
    isnull,
    lit,
    percentile_approx,
    struct,
    when,
    xxhash64,
)

from clickstrata.functions.measures import concat_matching_names
from clickstrata.functions.parsing import PARSERS, parse_field
from clickstrata.functions.rules import any_null
from clickstrata.operators.joins import lookup_join
from clickstrata.schema import EVENT_COLUMNS, KEY_COLUMNS, UNKNOWN

# Below this null rate, rows with nulls are dropped; at or above it, the nulls are imputed.
DROP_NULL_RATE_THRESHOLD = 0.05


@lru_cache(maxsize=1)
def _typed_columns(context: SparkContext) -> dict[str, Column]:
    """Build the parsing expressions once per application, as this takes thousands of JVM calls."""
    return {name: parse_field(name) for name in EVENT_COLUMNS}


def cast_events(raw: DataFrame) -> DataFrame:
    """Cast the nine event columns. Unparseable values become null; no rows are dropped."""
    return raw.withColumns(_typed_columns(raw.sparkSession.sparkContext))


def cast_events_with_raw(raw: DataFrame) -> DataFrame:
    """Cast the event columns and keep the original strings in the struct column ``raw``."""
    return cast_events(raw.withColumn("raw", struct(*EVENT_COLUMNS)))


def cast_events_with_error_count(raw: DataFrame) -> DataFrame:
    """Cast the event columns and count each row's parse errors in ``unreadable``."""
    errors = [
        when((col("raw")[name] != "") & isnull(name), 1).otherwise(0)
        for name in PARSERS
    ]
    return (
        cast_events_with_raw(raw)
        .withColumn("unreadable", reduce(operator.add, errors))
        .drop("raw")
    )


def missing_columns(columns: Sequence[str] = KEY_COLUMNS) -> Column:
    """Return a comma-separated list of the given columns that are null in each row."""
    return concat_matching_names({name: isnull(name) for name in columns})


def drop_null_keys(events: DataFrame, keys: Sequence[str] = KEY_COLUMNS) -> DataFrame:
    """Drop rows with any null key. After casting, this includes rows with an unparseable key."""
    return events.filter(~any_null(keys))


def fill_unknown(
    events: DataFrame, columns: Sequence[str] = ("category_code", "brand")
) -> DataFrame:
    """Fill null string dimensions with ``unknown`` so they can serve as grouping and join keys."""
    return events.fillna(UNKNOWN, list(columns))


def drop_duplicate_events(events: DataFrame) -> DataFrame:
    """Deduplicate rows on all columns. Nulls compare as equal, as do NaNs."""
    return events.distinct()


def exclude_existing_events(events: DataFrame, existing: DataFrame) -> DataFrame:
    """Anti-join ``events`` against ``existing`` on all nine event columns.

    ``existing`` is usually much larger, so it is prefiltered by a 64-bit hash to avoid shuffling
    it in full. ``events`` is read twice and should be materialized or cached.
    """
    row_hash = xxhash64(*EVENT_COLUMNS)
    hashes = events.select(row_hash.alias("sought"))
    candidates = existing.select(*EVENT_COLUMNS).join(
        hashes, row_hash == col("sought"), "semi"
    )
    return lookup_join(events, candidates, EVENT_COLUMNS, "anti")


@dataclass(frozen=True)
class NullPolicy:
    """Null-handling policy for a numeric column, based on its null rate.

    At a low null rate, dropping the rows is preferable to imputing values. At a high rate, dropping
    them would distort every count, so the median is imputed. NaN doesn't count as missing, but is
    filled along with the nulls.
    """

    column: str
    rows: int
    nulls: int
    median: float | None = None
    drop_below: float = DROP_NULL_RATE_THRESHOLD

    @classmethod
    def measure(
        cls,
        events: DataFrame,
        column: str = "price",
        drop_below: float = DROP_NULL_RATE_THRESHOLD,
        relative_error: float = 0.005,
    ) -> "NullPolicy":
        """Build a policy from the row and null counts, estimating the median only if needed."""
        row_count, null_count = events.agg(count("*"), count_if(isnull(column))).first()
        policy = cls(column, row_count, null_count, drop_below=drop_below)
        if policy.action != "fill":
            return policy
        non_nan = when(~isnan(column), col(column))
        (median,) = events.agg(
            percentile_approx(non_nan, 0.5, round(1 / relative_error))
        ).first()
        return replace(policy, median=median)

    @property
    def null_rate(self) -> float:
        """The fraction of rows where the column is null; 0 for an empty table."""
        return self.nulls / max(self.rows, 1)

    @property
    def action(self) -> str:
        """One of ``keep``, ``drop`` or ``fill``."""
        if not self.nulls:
            return "keep"
        return "drop" if self.null_rate < self.drop_below else "fill"

    def drops(self) -> Column:
        """Return a predicate matching the rows that the policy drops."""
        return isnull(self.column) & lit(self.action == "drop")

    def fill(self, events: DataFrame) -> DataFrame:
        """Impute the median if the action is ``fill`` and a median is available."""
        if self.action == "fill" and self.median is not None:
            return events.fillna(self.median, [self.column])
        return events

    def apply(self, events: DataFrame) -> DataFrame:
        """Drop or impute nulls according to the policy."""
        return self.fill(events.filter(~self.drops()))
