"""SparkSession setup for the CLI, and helpers for scoped changes to an active session."""

from collections.abc import Callable, Iterator, Mapping, Sequence
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from typing import TypeVar

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession

Result = TypeVar("Result")


def session_options(
    s3_endpoint: str | None = None, metastore: str | None = None
) -> dict[str, str]:
    """Return the Spark config for the jobs, with an optional object store and Hive metastore.

    The S3A connector resolves credentials from the environment or the
    instance profile.
    """
    options = {"spark.sql.session.timeZone": "UTC"}
    if s3_endpoint:
        ssl_enabled = not s3_endpoint.startswith("http://")
        options["spark.hadoop.fs.s3a.endpoint"] = s3_endpoint
        options["spark.hadoop.fs.s3a.path.style.access"] = "true"
        options["spark.hadoop.fs.s3a.connection.ssl.enabled"] = str(ssl_enabled).lower()
    if metastore:
        options["spark.sql.catalogImplementation"] = "hive"
        options["spark.hadoop.hive.metastore.uris"] = metastore
    return options


def build_session(
    app_name: str, s3_endpoint: str | None = None, metastore: str | None = None
) -> SparkSession:
    """Get or create a SparkSession. Master and resources come from spark-submit."""
    options = session_options(s3_endpoint, metastore)
    return SparkSession.builder.appName(app_name).config(map=options).getOrCreate()


def shuffle_partitions(spark: SparkSession) -> int:
    """Return the configured number of shuffle partitions."""
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


@contextmanager
def settings(spark: SparkSession, values: Mapping[str, object]) -> Iterator[None]:
    """Temporarily override Spark SQL settings, restoring the previous values on exit."""
    previous_values = {key: spark.conf.get(key, None) for key in values}
    try:
        for key, value in values.items():
            spark.conf.set(key, value)
        yield
    finally:
        for key, value in previous_values.items():
            if value is None:
                spark.conf.unset(key)
            else:
                spark.conf.set(key, value)


@contextmanager
def cached(rows: DataFrame) -> Iterator[DataFrame]:
    """Persist rows compressed in memory or on disk until exit. Lost blocks are recomputed."""
    rows.persist()
    try:
        yield rows
    finally:
        rows.unpersist()


def run_concurrently(
    spark: SparkSession, actions: Sequence[Callable[[], Result]]
) -> list[Result]:
    """Run independent Spark actions concurrently to use otherwise idle cores.

    Waits for all actions to finish before returning or raising.
    """
    with ThreadPoolExecutor(len(actions)) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(action)) for action in actions
        ]
        return [future.result() for future in futures]
