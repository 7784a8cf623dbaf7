"""K-means segmentation of users by visit, browsing and purchase activity."""

from functools import partial

from pyspark.ml.clustering import KMeans, KMeansModel
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_position,
    avg,
    count_distinct,
    desc,
    lit,
    log1p,
    stddev_pop,
    struct,
)

from clickstrata.functions.measures import funnel_counts, sum_columns
from clickstrata.schema import SESSION_KEY
from clickstrata.session import run_concurrently
from clickstrata.sources.scratch import keeps_only_result, materialize

FEATURE_COLUMNS = ("sessions", "active_days", "views", "carts", "purchases")


def build_user_profiles(events: DataFrame) -> DataFrame:
    """Count every user's sessions, active days, views, carts and purchases."""
    session_day_counts = events.groupBy(*SESSION_KEY, "event_date").agg(
        *funnel_counts()
    )
    return session_day_counts.groupBy("user_id").agg(
        count_distinct("session_id").alias("sessions"),
        count_distinct("event_date").alias("active_days"),
        *sum_columns("views", "carts", "purchases"),
    )


def _standardized_features(users: DataFrame) -> Column:
    """Return a vector of log-transformed features, standardized to mean 0 and variance 1."""
    log_features = [log1p(name) for name in FEATURE_COLUMNS]
    moments = users.agg(
        *(struct(avg(col), stddev_pop(col)) for col in log_features)
    ).first()
    scaled = [
        (col - mean) / stddev if stddev > 1e-9 else lit(0.0)
        for col, (mean, stddev) in zip(log_features, moments, strict=True)
    ]
    return array_to_vector(array(*scaled))


def _fit_best_kmeans(points: DataFrame, k: int, restarts: int) -> KMeansModel:
    """Fit k-means concurrently with several seeds and return the lowest-cost model."""
    runs = [
        partial(
            KMeans(k=k, seed=seed, weightCol="count", maxIter=100, initSteps=3).fit,
            points,
        )
        for seed in range(restarts)
    ]
    models = run_concurrently(points.sparkSession, runs)
    return min(models, key=lambda model: model.summary.trainingCost)


@keeps_only_result
def segment_users(events: DataFrame, k: int = 5, restarts: int = 6) -> DataFrame:
    """Return every user's profile and ``segment``. Segments are numbered by descending size.

    Most users have one of a few common profiles, so k-means runs on the distinct profiles,
    weighted by user count.
    """
    users = materialize(build_user_profiles(events))
    if users.isEmpty():
        return users.withColumn("segment", lit(0))
    features = _standardized_features(users)
    points = materialize(
        users.groupBy(*FEATURE_COLUMNS).count().withColumn("features", features)
    )
    model = _fit_best_kmeans(points, k, restarts)
    sizes = model.transform(points).groupBy("prediction").agg(*sum_columns("count"))
    ids_by_size = [
        cluster for cluster, _ in sizes.orderBy(desc("count"), "prediction").take(k)
    ]
    segment = array_position(lit(ids_by_size), F.col("prediction")).cast("int") - 1
    clustered = model.transform(users.withColumn("features", features))
    return clustered.select("user_id", *FEATURE_COLUMNS, segment.alias("segment"))
