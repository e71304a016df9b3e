"""Leases: how a store tells a write under way from one that died.

A writer holds a lease on the folder it writes: an empty file below
``_writes/<folder>`` whose name is the time at which the lease ends. While
the write goes on, the lease is renewed. A writer that fails gives it up; one
that dies stops renewing it. Both leave files that nobody will commit.
"""

from __future__ import annotations

import threading
import time
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import SparkSession

from cellsight.sources import fs

WRITES = "_writes"
#: How long a lease lasts without being renewed, and how much longer others wait, as clocks differ.
LEASE_SECONDS = 600
GRACE_SECONDS = 120


class LeaseLost(RuntimeError):
    """The lease ended during the write, so the files may be gone."""


class Lease:
    def __init__(self, spark: SparkSession, root: str, folder: str) -> None:
        self._spark, self._path = spark, f"{root}/{WRITES}/{folder}"
        self._stopped = threading.Event()
        self._ends = 0.0
        self.renew()

    def renew(self) -> None:
        before, self._ends = self._ends, time.time() + LEASE_SECONDS
        fs.write_small_text(self._spark, f"{self._path}/{self._ends * 1000:.0f}", "")
        if before:
            fs.delete_own(self._spark, f"{self._path}/{before * 1000:.0f}")

    def keep_renewing(self) -> None:
        while not self._stopped.wait(LEASE_SECONDS / 3):
            self.renew()

    def check(self) -> None:
        """Call before a commit."""
        if time.time() > self._ends:
            raise LeaseLost(f"the lease {self._path} has ended")

    def give_up(self) -> None:
        self._stopped.set()
        fs.delete_own(self._spark, self._path)


@contextmanager
def held(spark: SparkSession, root: str, folder: str) -> Iterator[Lease]:
    """Hold a lease on a folder of the store while it is written and committed."""
    lease = Lease(spark, root, folder)
    renewal = threading.Thread(target=lease.keep_renewing, daemon=True)
    renewal.start()
    try:
        yield lease
    finally:
        lease.give_up()


def being_written(spark: SparkSession, root: str) -> set[str]:
    """The folders on which somebody holds a lease."""
    now = (time.time() - GRACE_SECONDS) * 1000
    folders = fs.list_dirs(spark, f"{root}/{WRITES}")
    return {f for f in folders if any(int(end) > now for end in fs.list_files(spark, f"{root}/{WRITES}/{f}") if end.isdigit())}
