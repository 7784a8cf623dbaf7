"""Daily pipeline that loads one export through bronze, silver and gold."""

import logging
import time
from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import SparkSession

from clickstrata.plans import bronze, gold, silver
from clickstrata.sources import files
from clickstrata.sources.history import OPTIMIZED
from clickstrata.sources.lease import exclusive_run

log = logging.getLogger(__name__)

RETRY_DELAY_SECONDS = 120.0


@dataclass(frozen=True)
class Lake:
    """Storage paths for the layers and the timing history. Each may be in a separate bucket."""

    bronze: str
    silver: str
    gold: str
    history: str

    @classmethod
    def under(cls, root: str) -> "Lake":
        """Return the standard layout under a root path."""
        return cls(
            *(
                files.join(root, name)
                for name in ("bronze", "silver", "gold", "timings")
            )
        )


def _run_with_retry(
    stage: str, run_stage: Callable[[], object], delay_seconds: float
) -> None:
    try:
        run_stage()
    except Exception:
        log.warning(
            "%s failed; trying again in %.0f s", stage, delay_seconds, exc_info=True
        )
        time.sleep(delay_seconds)
        run_stage()


def run_daily(
    spark: SparkSession,
    source: str,
    lake: Lake,
    database: str = gold.DATABASE,
    retry_delay_seconds: float = RETRY_DELAY_SECONDS,
    multiline: bool = False,
) -> None:
    """Rebuild bronze, silver and gold in order, each from the previous stage's output.

    A failed stage is retried once without rerunning completed stages; a second failure aborts the
    run. Every stage overwrites its layer, so rerunning after an interruption leaves no partial or
    duplicate data. Only one run per lake can be active.
    """
    silver_paths = lake.bronze, lake.silver, lake.history
    stages = {
        "bronze": lambda: bronze.land_export(spark, source, lake.bronze, multiline),
        "silver": lambda: silver.build_silver(
            spark, *silver_paths, OPTIMIZED, optimize=True, multiline=multiline
        ),
        "gold": lambda: gold.build_gold(spark, lake.silver, lake.gold, database),
    }
    with exclusive_run(spark, files.join(lake.gold, "_daily_run")):
        for stage, run_stage in stages.items():
            _run_with_retry(stage, run_stage, retry_delay_seconds)
