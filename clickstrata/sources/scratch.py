"""Intermediate tables stored in the shared checkpoint directory to survive executor loss."""

import functools
import tempfile
from collections.abc import Callable, Iterator
from contextlib import contextmanager
from contextvars import ContextVar

from pyspark.sql import DataFrame, SparkSession

from clickstrata.session import settings
from clickstrata.sources import files

# Omit stage IDs from generated class names so that iterations reuse the compiled code.
_CODEGEN_REUSE_CONF = {"spark.sql.codegen.useIdInClassName": "false"}

# Paths of the intermediate tables created so far in the innermost ``working_tables`` block.
_scoped_tables: ContextVar[list[str]] = ContextVar("tables_of_block")


def checkpoint_root(spark: SparkSession) -> str:
    """Return the shared folder named by ``spark.checkpoint.dir``.

    Only a local session may do without the setting, and then gets a temporary folder.
    """
    sc = spark.sparkContext
    root = spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    if root:
        return root
    if not sc.master.startswith("local"):
        raise RuntimeError(
            "set spark.checkpoint.dir to a folder that all executors can reach"
        )
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="clickstrata-"))
    return sc.getCheckpointDir()


def scratch_folder(spark: SparkSession, purpose: str) -> str:
    """Create a unique shared directory that is deleted when the application exits."""
    return files.create_unique_folder(
        spark, checkpoint_root(spark), purpose, until_exit=True
    )


@contextmanager
def temporary_folder(spark: SparkSession, purpose: str) -> Iterator[str]:
    """Create a unique shared directory that is deleted when the block exits."""
    path = scratch_folder(spark, purpose)
    try:
        yield path
    finally:
        files.remove_owned_path(spark, path)


def _store(df: DataFrame, path: str, **options: str) -> DataFrame:
    _scoped_tables.get([]).append(path)
    df.write.mode("append").options(**options).parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def materialize(df: DataFrame, **options: str) -> DataFrame:
    """Write a DataFrame to Parquet with the given options and read it back.

    Unlike caching, this truncates the lineage, survives executor loss, and gives the optimizer
    accurate size statistics for choosing join strategies.
    """
    return _store(df, scratch_folder(df.sparkSession, "table"), **options)


@contextmanager
def working_tables(spark: SparkSession) -> Iterator[None]:
    """Delete the intermediate tables and snapshots written inside the block on exit."""
    paths: list[str] = []
    token = _scoped_tables.set(paths)
    try:
        yield
    finally:
        _scoped_tables.reset(token)
        for path in filter(files.is_own, paths):
            files.remove_owned_path(spark, path)


def keeps_only_result(job: Callable[..., DataFrame]) -> Callable[..., DataFrame]:
    """Decorate a DataFrame job to materialize its result and delete its intermediate tables."""

    @functools.wraps(job)
    def wrapper(df: DataFrame, *args, **kwargs) -> DataFrame:
        path = scratch_folder(df.sparkSession, "result")
        _scoped_tables.get([]).append(path)
        with working_tables(df.sparkSession):
            result = job(df, *args, **kwargs)
            result.write.mode("append").parquet(path)
        return df.sparkSession.read.schema(result.schema).parquet(path)

    return wrapper


class Snapshots:
    """Checkpoints an iterative computation, keeping only the latest snapshot on disk."""

    def __init__(self) -> None:
        self._folder: str | None = None

    def advance(self, df: DataFrame) -> DataFrame:
        """Write the next snapshot. This invalidates the previously returned DataFrame."""
        spark = df.sparkSession
        previous_path, self._folder = self._folder, scratch_folder(spark, "state")
        with settings(spark, _CODEGEN_REUSE_CONF):
            snapshot = _store(df, self._folder)
        if previous_path:
            files.remove_owned_path(spark, previous_path)
        return snapshot
