"""Results and reports of the daily pipeline steps."""

from __future__ import annotations

import logging
from collections.abc import Callable, Mapping
from dataclasses import dataclass
from functools import cached_property

from pyspark.sql import Column, DataFrame, Observation
from pyspark.sql import functions as F

from waybill.sources.table import Table

log = logging.getLogger("waybill")


class StepFailedError(RuntimeError):
    """Raised when a step completed with one or more failed items."""


@dataclass(frozen=True)
class Outcome:
    """The result of a step that continues past a failed file, dataset, model or check.

    Attributes:
        make_report: builds `report` lazily, on first access.
        counts: the step's row counts by name.
        failures: the number of failed items.
    """

    step: str
    make_report: Callable[[], DataFrame]
    counts: Mapping[str, int]
    failures: int = 0

    def __post_init__(self) -> None:
        level = logging.INFO if self.passed else logging.ERROR
        log.log(
            level,
            "%s: %d failed, counts %s",
            self.step,
            self.failures,
            dict(self.counts),
        )

    @cached_property
    def report(self) -> DataFrame:
        """The step's report, with one row per item, whether it passed or failed."""
        return self.make_report()

    @property
    def passed(self) -> bool:
        return self.failures == 0

    def raise_on_failure(self) -> Outcome:
        if not self.passed:
            raise StepFailedError(f"{self.step}: {self.failures} failed")
        return self

    def checked_report(self, strict: bool) -> DataFrame:
        """Return the report, or raise `StepFailedError` if `strict` is set and any item failed."""
        return (self.raise_on_failure() if strict else self).report


def store_report(
    step: str, table: Table, report: DataFrame, failed: Column, **counts: Column
) -> Outcome:
    """Write a step's report, collecting its failure count and `counts` in the same pass."""
    observation = Observation()
    totals = [F.coalesce(count, F.lit(0)).alias(name) for name, count in counts.items()]
    table.overwrite(
        report.observe(observation, F.count_if(failed).alias("failures"), *totals)
    )
    metrics = dict(observation.get)
    failures = metrics.pop("failures")
    stored_report = table.read()
    return Outcome(step, lambda: stored_report, metrics, failures)
