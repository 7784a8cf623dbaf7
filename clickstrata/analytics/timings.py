"""Reports on job timing history. All expect timings with a numeric ``duration_sec`` column."""

from collections.abc import Mapping

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    isnotnull,
    max_by,
    row_number,
    try_divide,
    when,
)

from clickstrata.functions.measures import is_finite, percent
from clickstrata.operators.joins import lookup_join
from clickstrata.operators.quantiles import exact_median
from clickstrata.operators.ranking import latest_per_key
from clickstrata.sources.history import BASELINE, OPTIMIZED, TOTAL

_SERIES_KEY = ["job", "label", "step"]


def _pivot_latest_durations(
    timings: DataFrame, extra_labels: Mapping[str, str | None]
) -> DataFrame:
    labels = {BASELINE: BASELINE, OPTIMIZED: OPTIMIZED, **extra_labels}
    durations = [
        F.max(when(col("label").eqNullSafe(label), col("duration_sec"))).alias(column)
        for column, label in labels.items()
    ]
    job_window = Window.partitionBy("job").orderBy(col("step") == TOTAL, "step")
    return (
        latest_per_key(timings, _SERIES_KEY, ["run_ts", "duration_sec"])
        .groupBy("job", "step")
        .agg(*durations)
        .withColumn(
            "gain_pct", percent(col(BASELINE) - col(OPTIMIZED), col(BASELINE), 1)
        )
        .withColumn("step_order", row_number().over(job_window))
    )


def compare_runs(timings: DataFrame) -> DataFrame:
    """Return each step's latest baseline and optimized durations, with the percentage improvement.

    ``step_order`` numbers the steps of a job by name, with the total last.
    """
    return _pivot_latest_durations(timings, {})


def compare_all_labels(timings: DataFrame) -> DataFrame:
    """Like ``compare_runs``, with an extra duration column for each additional label.

    Column names are case-insensitive; name collisions are resolved by appending underscores.
    """
    labels = [label for (label,) in timings.select("label").distinct().collect()]
    used_names = {"job", "step", BASELINE, OPTIMIZED, "gain_pct", "step_order"}
    extra_labels = {}
    for label in sorted(
        set(labels) - {BASELINE, OPTIMIZED}, key=lambda label: label or ""
    ):
        column = label or "unlabelled"
        while column.lower() in used_names:
            column += "_"
        used_names.add(column.lower())
        extra_labels[column] = label
    return _pivot_latest_durations(timings, extra_labels)


def _deduplicate_timings(timings: DataFrame) -> DataFrame:
    """Deduplicate steps within each run, keeping the maximum finite duration."""
    finite_duration = when(is_finite("duration_sec"), col("duration_sec"))
    return timings.groupBy(*_SERIES_KEY, "run_ts").agg(
        F.max(finite_duration).alias("duration_sec")
    )


def step_shares(timings: DataFrame) -> DataFrame:
    """Return each step's share of total duration in the latest run of each job and label."""
    deduped = _deduplicate_timings(timings)
    total = when(col("step") == TOTAL, col("duration_sec")).alias("total_sec")
    keys = ["job", "label", "run_ts"]
    latest = latest_per_key(
        deduped.select(*keys, total), ["job", "label"], ["run_ts", "total_sec"]
    )
    return lookup_join(deduped.filter(col("step") != TOTAL), latest, keys).withColumn(
        "share_pct", try_divide(100 * col("duration_sec"), "total_sec")
    )


def regressions(timings: DataFrame) -> DataFrame:
    """Compare each step's latest duration with the median of its earlier runs."""
    deduped = _deduplicate_timings(timings).filter(isnotnull("duration_sec"))
    latest = deduped.groupBy(*_SERIES_KEY).agg(
        F.max("run_ts").alias("latest_ts"),
        max_by("duration_sec", "run_ts").alias("latest_sec"),
        (count("*") - 1).alias("earlier_runs"),
    )
    earlier = lookup_join(deduped, latest, _SERIES_KEY).filter(
        col("run_ts") < col("latest_ts")
    )
    keys = [*_SERIES_KEY, "latest_sec", "earlier_runs"]
    return exact_median(earlier, keys, "duration_sec", "usual_sec").withColumn(
        "slowdown", try_divide("latest_sec", "usual_sec")
    )
