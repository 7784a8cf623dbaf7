"""Streaming file I/O from within tasks, for formats that Spark has no writer for.

Paths must be fully qualified URIs with a scheme PyArrow supports, such as file:, hdfs:, s3a: or gs:.
"""

import re
import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from urllib.parse import quote

import pyarrow as pa
from pyarrow.fs import FileSystem
from pyspark.sql import SparkSession

from clickstrata.sources import files


def _resolve_filesystem(uri: str) -> tuple[FileSystem, str]:
    return FileSystem.from_uri(quote(re.sub(r"^s3a:", "s3:", uri), safe=":/@"))


def create_empty_folder(spark: SparkSession, folder: str) -> str:
    """Create an output folder and return its URI. Raise ``FileExistsError`` if it isn't empty."""
    if files.names(spark, folder):
        raise FileExistsError(f"{folder} isn't empty")
    files.ensure_folder(spark, folder)
    return files.qualify_path(spark, folder)


def open_file(uri: str) -> pa.NativeFile:
    """Open a file for random-access reads."""
    filesystem, path = _resolve_filesystem(uri)
    return filesystem.open_input_file(path)


class StagedFile:
    """A file written to a hidden temporary path, invisible to readers until it is published."""

    def __init__(self, folder: str) -> None:
        self._system, self._folder = _resolve_filesystem(folder)
        self._path = f"{self._folder}/.draft-{uuid.uuid4().hex}"
        self.stream = self._system.open_output_stream(
            self._path, None, buffer_size=2**20
        )

    def publish(self, name: str) -> None:
        """Close the file and move it to its final name. Task retries must write identical bytes."""
        self.stream.close()
        self._system.move(self._path, f"{self._folder}/{name}")

    def discard(self) -> None:
        """Delete the temporary file unless it was published."""
        if not self.stream.closed:
            self.stream.close()
            self._system.delete_file(self._path)


@contextmanager
def draft(folder: str) -> Iterator[StagedFile]:
    """Yield a staged file, and delete it on exit unless it was published."""
    file = StagedFile(folder)
    try:
        yield file
    finally:
        file.discard()
