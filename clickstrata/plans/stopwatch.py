"""Measure job step durations for the timing history."""

import logging
import time
from datetime import UTC, datetime

from pyspark.sql import SparkSession

from clickstrata.sources.history import TOTAL, TimingRow, append_report

log = logging.getLogger(__name__)


class Stopwatch:
    """Step timer for one job run. The label identifies the variant being measured."""

    def __init__(self, job: str, label: str) -> None:
        self.job, self.label = job, label
        self._laps: dict[str, float] = {}
        self._lap_start = time.monotonic()

    def lap(self, step: str) -> None:
        """Add the time elapsed since the last lap to the step that just finished."""
        now = time.monotonic()
        self._laps[step] = self._laps.get(step, 0.0) + now - self._lap_start
        self._lap_start = now
        log.info(
            "%s (%s): %s took %.2f s", self.job, self.label, step, self._laps[step]
        )

    def report(self) -> list[TimingRow]:
        """Return one row per step plus a total row, each with the current UTC timestamp."""
        run_ts = f"{datetime.now(UTC):%Y-%m-%d %H:%M:%S}"
        durations = {**self._laps, TOTAL: sum(self._laps.values())}
        return [
            (run_ts, self.job, self.label, step, round(seconds, 2))
            for step, seconds in durations.items()
        ]

    def record(self, spark: SparkSession, history_path: str) -> None:
        """Append the report to the history. Errors are logged and never fail the job."""
        try:
            append_report(spark, self.report(), history_path)
        except Exception:
            log.warning(
                "timings of %s weren't added to %s",
                self.job,
                history_path,
                exc_info=True,
            )
