"""Lease-based locking that serialises writes to a table across threads and applications.

Parquet has no unique constraint, so check-then-insert is only safe with a single writer. A writer
creates a lock file and proceeds if it then finds no other active one. This requires consistent
listings but no atomic rename, so it also works on object stores. The lock holder renews its lease
periodically; a crashed writer's lease expires and its lock file is ignored.
"""

import random
import threading
import time
from contextlib import suppress

from py4j.protocol import Py4JJavaError
from pyspark.sql import SparkSession

from ridemill.errors import LockError
from ridemill.sources.files import OwnPath, modification_times

LEASE_SECONDS = 120.0
ACQUIRE_TIMEOUT_SECONDS = 6 * 3600.0
MIN_BACKOFF_SECONDS = 0.1
MAX_BACKOFF_SECONDS = 10.0


class WriterLock:
    """Context manager that blocks until no other writer holds an active lease in `lock_dir`."""

    def __init__(
        self,
        spark: SparkSession,
        lock_dir: str,
        lease_seconds: float = LEASE_SECONDS,
        patience_seconds: float = ACQUIRE_TIMEOUT_SECONDS,
    ):
        self._spark = spark
        self._folder = lock_dir
        self._lease = lease_seconds
        self._patience = patience_seconds
        self._claim = OwnPath(spark, lock_dir)
        self._released = threading.Event()
        self._renewer = threading.Thread(target=self._keep_renewing, daemon=True)
        self._renewed_at = 0.0

    def __enter__(self) -> "WriterLock":
        start_time = time.monotonic()
        while not self._try_to_claim():
            elapsed = time.monotonic() - start_time
            if elapsed > self._patience:
                raise LockError(
                    f"Another writer held {self._folder} for over {elapsed:.0f} s"
                )
            backoff = min(MIN_BACKOFF_SECONDS + elapsed / 10, MAX_BACKOFF_SECONDS)
            time.sleep(random.uniform(0, 2 * backoff))
        self._renewer.start()
        return self

    def __exit__(self, exc_type, exc_value, traceback) -> None:
        self._released.set()
        self._renewer.join()
        lease_expired = self._lapsed()
        self._claim.discard()
        if lease_expired and exc_value is None:
            raise LockError(
                f"The claim in {self._folder} lapsed during a write, so another writer may have "
                "run at the same time; check the table for repeated keys"
            )

    def _try_to_claim(self) -> bool:
        self._renew()
        lock_mtimes = modification_times(self._spark, self._folder)
        now = lock_mtimes.pop(self._claim.name)
        acquired = all(now - mtime > self._lease for mtime in lock_mtimes.values())
        if not acquired:
            self._claim.discard()
        return acquired

    def _renew(self) -> None:
        start_time = time.monotonic()
        self._claim.touch()
        self._renewed_at = start_time

    def _lapsed(self) -> bool:
        return time.monotonic() - self._renewed_at > self._lease

    def _keep_renewing(self) -> None:
        while not self._released.wait(self._lease / 4) and not self._lapsed():
            # The lease tolerates a few failed renewals, and `__exit__` reports if it expired.
            with suppress(Py4JJavaError):
                self._renew()
