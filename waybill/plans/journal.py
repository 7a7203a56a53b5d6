"""Checkpoints for resuming an interrupted run, and a lock that prevents concurrent runs."""

from __future__ import annotations

import datetime as dt
import time
from collections.abc import Sequence

from pyspark.sql import SparkSession

from waybill.sources.folders import Folder, SequentialLog

DEFAULT_LEASE = dt.timedelta(hours=12)

_INITIAL_ENTRY = {"number": 0}


class RunActiveError(RuntimeError):
    """Raised when another run holds the warehouse lock."""


class RunLock:
    """A lease-based lock on the warehouse, used as a context manager.

    Acquiring, renewing and releasing each append the next numbered log entry, which only one
    process can write. Another run can take over the lock once the last entry is older than `lease`.
    If the previous holder was slow rather than dead, its next renewal fails and it stops.
    """

    def __init__(
        self, spark: SparkSession, folder: str, lease: dt.timedelta = DEFAULT_LEASE
    ):
        self._entries = SequentialLog(spark, folder)
        self._lease = lease
        self._number = 0

    def __enter__(self) -> RunLock:
        last_entry = self._entries.last() or _INITIAL_ENTRY
        if (
            last_entry.get("held")
            and time.time() - last_entry["at"] < self._lease.total_seconds()
        ):
            raise RunActiveError(f"another run is active, see {self._entries.uri}")
        self._number = last_entry["number"]
        self.renew()
        return self

    def renew(self) -> None:
        self._publish(held=True)

    def __exit__(self, exc_type, exc_value, traceback) -> None:
        if exc_type is not RunActiveError:
            self._publish(held=False)

    def _publish(self, held: bool) -> None:
        next_number = self._number + 1
        entry = {"number": next_number, "held": held, "at": time.time()}
        try:
            self._entries.add(entry)
        except FileExistsError as error:
            raise RunActiveError(
                f"another run took over, see {self._entries.uri}"
            ) from error
        self._number = next_number


class Journal:
    """A checkpoint log of one run's completed steps.

    The latest run is resumed if it has the same `request` and `steps` and is incomplete.
    Otherwise a new run starts.
    """

    def __init__(
        self, spark: SparkSession, folder: str, request: dict, steps: Sequence[str]
    ):
        run_log = SequentialLog(spark, folder)
        last_run = run_log.last() or _INITIAL_ENTRY
        run_number = last_run["number"]
        last_run_folder = Folder(spark, f"{folder}/{run_number:010d}")
        is_same_request = (last_run.get("request"), last_run.get("steps")) == (
            request,
            list(steps),
        )
        if not is_same_request or last_run_folder.read(f"{steps[-1]}.json") is not None:
            run_number += 1
            run_log.add(
                {"number": run_number, "request": request, "steps": list(steps)}
            )
        self.path = f"{folder}/{run_number:010d}"
        self._steps = Folder(spark, self.path)

    def result(self, step: str) -> dict | None:
        """Return the step's recorded result, or None if it has not completed."""
        return self._steps.read(f"{step}.json")

    def finish(self, step: str, result: dict) -> None:
        self._steps.publish(f"{step}.json", result)
