"""Lease-based exclusive lock that requires only consistent listings from the storage layer."""

import logging
import random
import threading
import time
from collections.abc import Iterator
from contextlib import contextmanager

from py4j.protocol import Py4JError
from pyspark.sql import SparkSession

from ticklake.functions import epoch
from ticklake.sources import storage

LEASE_MS = 2 * epoch.MINUTE

logger = logging.getLogger(__name__)


class LakeBusyError(RuntimeError):
    """Another run is writing to the same tables."""


class LeaseLostError(RuntimeError):
    """This run could not renew its lease in time, so another run may hold the lock."""


class Lease:
    """The period for which a lock is guaranteed to be held. An expired lease cannot be renewed."""

    def __init__(self, folder: str, lease_ms: int):
        self._folder = folder
        self._seconds = lease_ms / epoch.SECOND
        self._ends = time.monotonic() + self._seconds

    def extend(self) -> None:
        if (now := time.monotonic()) < self._ends:
            self._ends = now + self._seconds

    def require(self) -> None:
        if time.monotonic() >= self._ends:
            raise LeaseLostError(f"The claim on {self._folder} has run out.")


@contextmanager
def exclusive(
    spark: SparkSession, folder: str, wait: bool = False, lease_ms: int = LEASE_MS
) -> Iterator[Lease]:
    """Hold the lock in ``folder`` for the block. If another run holds it, ``wait`` or raise.

    Each run writes its lock file before checking for others, so two runs can never both proceed.
    The lease is renewed in the background, and expires if the run crashes.
    """
    claim = storage.OwnedPath(spark, folder, "claim")
    try:
        while not _try_acquire_lock(spark, folder, claim, lease_ms):
            claim.remove()
            if not wait:
                raise LakeBusyError(f"Another run holds {folder}.")
            time.sleep(random.uniform(0.1, 1))
        lease = Lease(folder, lease_ms)
        with _auto_renew_lease(spark, claim, lease, lease_ms / epoch.SECOND / 6):
            yield lease
    finally:
        claim.remove()


def _try_acquire_lock(
    spark: SparkSession, folder: str, claim: storage.OwnedPath, lease_ms: int
) -> bool:
    """Write the lock file and return whether all other lock files have expired.

    Ages are measured on the storage system's clock, which all runs share.
    """
    storage.touch(spark, claim.path)
    lock_mtimes = storage.children(spark, folder)
    now = lock_mtimes.pop(claim.name)
    return all(now - renewed_at >= lease_ms for renewed_at in lock_mtimes.values())


@contextmanager
def _auto_renew_lease(
    spark: SparkSession, claim: storage.OwnedPath, lease: Lease, seconds: float
) -> Iterator[None]:
    stop_event = threading.Event()

    def renew() -> None:
        while not stop_event.wait(seconds):
            try:
                storage.touch(spark, claim.path)
                lease.extend()
            except Py4JError:
                logger.exception("Could not renew %s; trying again.", claim.path)

    renewal_thread = threading.Thread(target=renew, daemon=True)
    renewal_thread.start()
    try:
        yield
    finally:
        stop_event.set()
        renewal_thread.join()
