"""Time-based train/test splits for evaluating models on unseen days."""

from dataclasses import dataclass
from datetime import date, timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col


@dataclass(frozen=True)
class Holdout:
    """A training period from ``first_day`` to ``test_start`` (exclusive), then a test period."""

    first_day: date
    test_start: date

    @classmethod
    def last_days(cls, events: DataFrame, days: int) -> "Holdout":
        """Hold out the last ``days`` days of events. With 0, all events are used for training."""
        min_date, max_date = events.agg(
            F.min("event_date"), F.max("event_date")
        ).first()
        if max_date is None:
            min_date = max_date = date.today()
        return cls(min_date, max_date - timedelta(days=days - 1))

    @property
    def history_days(self) -> int:
        """The number of days in the training period."""
        return max((self.test_start - self.first_day).days, 0)

    def history(self, events: DataFrame) -> DataFrame:
        """Return the training events, which are those before ``test_start``."""
        return events.filter(col("event_date") < self.test_start)
