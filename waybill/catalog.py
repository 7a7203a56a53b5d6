"""Registry of built-in jobs, keyed by name."""

from __future__ import annotations

import inspect
from collections.abc import Callable
from types import ModuleType

from pyspark.sql import DataFrame

from waybill import upkeep
from waybill.analytics import jobs as analytics
from waybill.audits import jobs as audits
from waybill.learning import jobs as learning
from waybill.plans import jobs as plans
from waybill.reports import jobs as reports
from waybill.streaming import jobs as streaming


def _discover_jobs(*modules: ModuleType) -> dict[str, Callable[..., DataFrame]]:
    return {
        name: job
        for module in modules
        for name, job in vars(module).items()
        if inspect.isfunction(job)
        and job.__module__ == module.__name__
        and name[0] != "_"
    }


# Jobs that take a directory of input tables.
JOBS = _discover_jobs(plans, reports, audits, analytics, learning, streaming)

# Jobs that take a warehouse directory.
MAINTENANCE_JOBS = _discover_jobs(upkeep)
