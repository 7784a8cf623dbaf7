"""A lease in a shared folder that prevents concurrent job runs from writing the same tables."""

import threading
import time
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import SparkSession

from clickstrata.sources import files

LEASE_SECONDS = 120.0


class LeaseHeldError(RuntimeError):
    """Raised when another run holds the lease."""


@contextmanager
def exclusive_run(
    spark: SparkSession, folder: str, lease_seconds: float = LEASE_SECONDS
) -> Iterator[None]:
    """Acquire the folder's lease for the duration of the block, or raise ``LeaseHeldError``.

    The holder periodically renews its numbered lease file. A killed run's lease expires, and the
    next run takes over by creating the next file in the sequence, which only one contender can do.
    This requires a file system with atomic file creation, such as HDFS.
    """
    leases = files.list_data_files(spark, folder)
    if leases and time.time() - leases[-1].modified_ms / 1000 < lease_seconds:
        raise LeaseHeldError(f"another run holds {leases[-1].path}")
    lease_path = files.join(folder, f"{int(leases[-1].name) + 1 if leases else 1:09d}")
    if not files.create_if_absent(spark, lease_path):
        raise LeaseHeldError(f"another run has just taken {lease_path}")

    stop_event = threading.Event()

    def renew_lease() -> None:
        while not stop_event.wait(lease_seconds / 4):
            files.write_text(spark, lease_path)

    renewal_thread = threading.Thread(
        target=renew_lease, name="lease-renewal", daemon=True
    )
    renewal_thread.start()
    try:
        yield
    finally:
        stop_event.set()
        renewal_thread.join()
        files.remove_owned_path(spark, lease_path)
