"""Hadoop FileSystem helpers that handle local, HDFS and object-store paths uniformly.

This module handles only file metadata and small marker files; Spark reads and writes the data.
"""

import re
import uuid
from dataclasses import dataclass

from py4j.protocol import Py4JJavaError
from pyspark.sql import SparkSession

# Paths created by this process. Only these can be deleted through this module.
_owned_paths: set[str] = set()


@dataclass(frozen=True)
class FileEntry:
    """Metadata for a listed file or folder."""

    name: str
    path: str
    is_folder: bool
    size: int
    modified_ms: int


def _resolve_filesystem(spark: SparkSession, path: str):
    hadoop_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def join(folder: str, *parts: str) -> str:
    """Join path components onto a folder path."""
    return "/".join([str(folder).rstrip("/"), *parts])


def escape_glob(path: str) -> str:
    """Escape glob characters so that Spark readers treat the path literally."""
    return re.sub(r"([\\*?\[\]{}])", r"\\\1", path)


def qualify_path(spark: SparkSession, path: str) -> str:
    """Return the fully qualified path, including its scheme."""
    fs, hadoop_path = _resolve_filesystem(spark, path)
    return fs.makeQualified(hadoop_path).toString()


def exists(spark: SparkSession, path: str) -> bool:
    """Return whether a file or folder exists at the path."""
    fs, hadoop_path = _resolve_filesystem(spark, path)
    return fs.exists(hadoop_path)


def _list_statuses(spark: SparkSession, folder: str):
    fs, hadoop_path = _resolve_filesystem(spark, folder)
    return fs.listStatus(hadoop_path) if fs.exists(hadoop_path) else []


def names(spark: SparkSession, folder: str) -> list[str]:
    """Return the sorted entry names in a folder, or an empty list if it is missing."""
    return sorted(
        status.getPath().getName() for status in _list_statuses(spark, folder)
    )


def list_entries(spark: SparkSession, folder: str) -> list[FileEntry]:
    """Return entry metadata sorted by name, or an empty list if the folder is missing."""
    entries = []
    for status in _list_statuses(spark, folder):
        name = status.getPath().getName()
        metadata = status.isDirectory(), status.getLen(), status.getModificationTime()
        entries.append(FileEntry(name, join(folder, name), *metadata))
    return sorted(entries, key=lambda entry: entry.name)


def list_data_files(spark: SparkSession, folder: str) -> list[FileEntry]:
    """List the files that Spark would read in a folder, excluding markers and checksums."""
    return [
        entry
        for entry in list_entries(spark, folder)
        if not entry.is_folder and not entry.name.startswith(("_", "."))
    ]


def require_disjoint_paths(spark: SparkSession, source: str, target: str) -> None:
    """Raise ``ValueError`` if overwriting the target would delete the source."""
    if join(qualify_path(spark, source), "").startswith(
        join(qualify_path(spark, target), "")
    ):
        raise ValueError(f"{target} can't be overwritten: it holds the source {source}")


def read_text(spark: SparkSession, path: str) -> str:
    """Read a small text file."""
    fs, hadoop_path = _resolve_filesystem(spark, path)
    stream = fs.open(hadoop_path)
    try:
        return bytes(stream.readAllBytes()).decode()
    finally:
        stream.close()


def write_bytes(
    spark: SparkSession, path: str, content: bytes, overwrite: bool = True
) -> None:
    """Write a small file."""
    fs, hadoop_path = _resolve_filesystem(spark, path)
    stream = fs.create(hadoop_path, overwrite)
    try:
        stream.write(content)
    finally:
        stream.close()


def write_text(
    spark: SparkSession, path: str, text: str = "", overwrite: bool = True
) -> None:
    """Write a small text file or an empty marker file."""
    write_bytes(spark, path, text.encode(), overwrite)


def create_if_absent(spark: SparkSession, path: str) -> bool:
    """Create an empty file if it doesn't exist, and return whether this call created it."""
    try:
        write_text(spark, path, overwrite=False)
    except Py4JJavaError:
        if exists(spark, path):
            return False
        raise
    _owned_paths.add(path)
    return True


def set_modified(spark: SparkSession, path: str, modified_ms: int) -> None:
    """Set a file's modification time. Object stores ignore this."""
    fs, hadoop_path = _resolve_filesystem(spark, path)
    fs.setTimes(hadoop_path, modified_ms, -1)


def ensure_folder(spark: SparkSession, path: str) -> None:
    """Create a folder and its parents if they are missing."""
    fs, hadoop_path = _resolve_filesystem(spark, path)
    fs.mkdirs(hadoop_path)


def move(spark: SparkSession, source: str, target: str) -> None:
    """Move a file or folder. Raise ``FileExistsError`` if the target already exists."""
    fs, source_path = _resolve_filesystem(spark, source)
    _, target_path = _resolve_filesystem(spark, target)
    if fs.exists(target_path):
        raise FileExistsError(target)
    if not fs.rename(source_path, target_path):
        raise OSError(f"can't move {source} to {target}")


def create_unique_folder(
    spark: SparkSession, parent: str, prefix: str, until_exit: bool = False
) -> str:
    """Create a uniquely named folder. With ``until_exit``, it is deleted when the JVM exits."""
    path = join(parent, f"{prefix}-{uuid.uuid4().hex}")
    fs, hadoop_path = _resolve_filesystem(spark, path)
    fs.mkdirs(hadoop_path)
    if until_exit:
        fs.deleteOnExit(hadoop_path)
    _owned_paths.add(path)
    return path


def is_own(path: str) -> bool:
    """Return whether this process created the path and hasn't removed it yet."""
    return path in _owned_paths


def remove_owned_path(spark: SparkSession, path: str) -> None:
    """Delete a path this process created with ``create_unique_folder`` or ``create_if_absent``."""
    if not is_own(path):
        raise PermissionError(f"{path} wasn't created by this run")
    fs, hadoop_path = _resolve_filesystem(spark, path)
    fs.delete(hadoop_path, True)
    fs.cancelDeleteOnExit(hadoop_path)
    _owned_paths.remove(path)
