"""Leases: one writer at a time owns a table, whichever application it runs in.

A writer that wants a lease puts an empty file of its own into a folder that all
writers share, and then looks around. If it sees another live file it takes its
own back and tries again later; of two writers, the second to come always sees
the first. Files are live while their modification time is recent. The owner
renews it; a writer that was killed stops doing so, and after ``seconds`` the next
one takes over. An owner that was only held up notices that its own time has run
out and stops before it publishes anything. Clocks of the writers may differ by a
few seconds.
"""

from __future__ import annotations

import random
import threading
import time
import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import SparkSession


class LeaseLost(RuntimeError):
    """The owner did not renew its lease in time; another writer may have taken over."""


def _files(spark: SparkSession, folder: str):
    path = spark._jvm.org.apache.hadoop.fs.Path(folder)
    return path.getFileSystem(spark._jsc.hadoopConfiguration()), path


def folder_exists(spark: SparkSession, folder: str) -> bool:
    files, path = _files(spark, folder)
    return files.exists(path)


def remove_folder(spark: SparkSession, folder: str) -> None:
    """Remove a folder that the caller wrote itself."""
    files, path = _files(spark, folder)
    files.delete(path, True)


class Lease:
    """A held lease; ``check`` before every step that others must not repeat."""

    def __init__(self, seconds: float):
        self.seconds, self.renewed = seconds, time.time()

    def check(self) -> None:
        if time.time() > self.renewed + self.seconds:
            raise LeaseLost("the lease ran out before the table was written")


def _try_to_take(spark: SparkSession, folder: str, seconds: float):
    """The lease file, or None while somebody else has a live one."""
    files, root = _files(spark, folder)
    files.mkdirs(root)

    def live() -> list[str]:
        now = time.time()
        return [s.getPath().getName() for s in files.listStatus(root) if s.getModificationTime() / 1000 + seconds > now]

    if live():
        return None
    mine = spark._jvm.org.apache.hadoop.fs.Path(root, uuid.uuid4().hex)
    files.create(mine, False).close()
    if live() != [mine.getName()]:
        files.delete(mine, False)
        return None
    return mine


@contextmanager
def lease(spark: SparkSession, folder: str, seconds: float = 120, patience: float = 6 * 3600) -> Iterator[Lease]:
    """Hold the lease of ``folder``, waiting up to ``patience`` seconds for it."""
    began = time.time()
    while (mine := _try_to_take(spark, folder, seconds)) is None:
        if time.time() > began + patience:
            raise TimeoutError(f"another writer still holds {folder}")
        time.sleep(random.uniform(0.05, 0.5))
    held, done, files = Lease(seconds), threading.Event(), _files(spark, folder)[0]

    def renew() -> None:
        while not done.wait(seconds / 4):
            now = time.time()
            if now > held.renewed + seconds:
                return
            files.setTimes(mine, int(now * 1000), -1)
            held.renewed = now

    keeper = threading.Thread(target=renew, daemon=True)
    keeper.start()
    try:
        yield held
    finally:
        done.set()
        keeper.join()
        files.delete(mine, False)
