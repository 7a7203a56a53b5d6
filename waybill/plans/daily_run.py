"""The daily run: extract, validate, transform, load, rebuild the models and check them.

Steps are idempotent and exchange data only through stored tables, so an interrupted run can be
resumed by repeating the same call. If new input has arrived in the meantime, that call restarts
from the first step and processes both the old and the new input.
"""

from __future__ import annotations

import datetime as dt
import itertools
import time
from collections.abc import Callable
from dataclasses import dataclass
from functools import cached_property

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from waybill.operators.frames import Dates, literal_rows, on_dates, collect_run_dates
from waybill.plans import checks, extract, gate, load, star_schema, transform
from waybill.plans.journal import DEFAULT_LEASE, Journal, RunLock
from waybill.plans.outcome import Outcome, log
from waybill.plans.run_report import build_itemized_report
from waybill.schemas import DELIVERIES, DEPOT_RUN, DIMENSIONS, EVENTS, Entity
from waybill.session import tasks_sized_for
from waybill.sources.raw_zone import list_folder, read_landings
from waybill.sources.table import Table
from waybill.sources.warehouse import Warehouse

STEPS = (
    "extract",
    "validate",
    "transform",
    "load_dimensions",
    "load_deliveries",
    "load_events",
    "build_models",
    "check_models",
)

_REPORT_SCHEMA = (
    "step_no int, step string, status string, attempts int, failures bigint, "
    "measure string, row_count bigint"
)


@dataclass(frozen=True)
class RetryPolicy:
    """The maximum number of retries for a step that raises, and the delay before each retry."""

    retries: int = 2
    pause: dt.timedelta = dt.timedelta(seconds=10)


@dataclass(frozen=True)
class RunOutcome(Outcome):
    """The outcome of a run. After all `STEPS`, `items` returns the `build_itemized_report` rows."""

    items: Callable[[], DataFrame] | None = None


def run_daily(
    warehouse: Warehouse,
    *,
    responses: DataFrame | None = None,
    raw_zone: DataFrame | str | None = None,
    dates: Dates = None,
    with_models: bool = True,
    stop_after: str | None = None,
    retry: RetryPolicy = RetryPolicy(),
    lease: dt.timedelta = DEFAULT_LEASE,
    max_days: int | None = star_schema.CALENDAR_DAYS,
) -> RunOutcome:
    """Run or resume all steps in order for the given dates (all dates by default).

    Depots that fail extraction or validation are excluded from later steps, and failed data checks
    do not trigger a rollback; both count as failures in the outcome. Any other error aborts the run
    once its retries are exhausted. The report lists each step's status and row counts.

    Args:
        responses: fetched pages to land in the warehouse's raw zone. If omitted, the run starts
            at validation.
        raw_zone: a folder or table of envelopes landed by another process.
        with_models: if false, the run is complete once the events are loaded.
        stop_after: the last of `STEPS` to run in this call; the next call resumes from there.
        lease: how long the lock left by a killed run blocks other runs. If no run can still be
            active, pass zero to take over the lock immediately.
        max_days: the length of the calendar dimension; None for all delivery days.
    """
    if responses is not None and raw_zone is not None:
        raise ValueError("give responses to land or a raw zone to read, not both")
    first_step = "validate" if responses is None else "extract"
    last_step = "check_models" if with_models else "load_events"
    step_names = STEPS[STEPS.index(first_step) : STEPS.index(last_step) + 1]
    if stop_after not in (None, *step_names):
        raise ValueError(f"stop_after must be one of {step_names}")
    steps_to_run = (
        step_names[: step_names.index(stop_after) + 1] if stop_after else step_names
    )
    source = warehouse.raw_zone if raw_zone is None else raw_zone

    spark = warehouse.spark
    with RunLock(spark, f"{warehouse.runs}/lock", lease) as lock:
        request = {
            "dates": None if dates is None else sorted(map(str, dates)),
            "input": _get_input_stats(warehouse, responses, source, dates),
            "max_days": max_days,
        }
        journal = Journal(spark, warehouse.runs, request, step_names)
        steps = _Steps(warehouse, journal, responses, source, dates, max_days)
        for name in steps_to_run:
            if journal.result(name) is None:
                result = _run_with_retries(name, getattr(steps, name), retry)
                lock.renew()
                journal.finish(name, result)
    results = {name: journal.result(name) for name in step_names}
    return _summarize(
        warehouse, results, steps.items if steps_to_run == STEPS else None
    )


def _get_input_stats(
    warehouse: Warehouse,
    responses: DataFrame | None,
    raw_zone: DataFrame | str,
    dates: Dates,
) -> list[int | None]:
    """Return the count and maximum id of the responses or files for the given dates."""
    if responses is not None:
        ids_df = on_dates(responses, dates).select("response_id")
    elif isinstance(raw_zone, DataFrame):
        ids_df = read_landings(warehouse.spark, raw_zone, dates).select("file_id")
    else:
        ids_df = list_folder(warehouse.spark, raw_zone, dates).select("file_id")
    return list(ids_df.agg(F.count("*"), F.max(ids_df[0])).first())


@dataclass
class _Steps:
    """Implementations of the steps in `STEPS`. Reports are stored in the journal's folder."""

    warehouse: Warehouse
    journal: Journal
    responses: DataFrame | None
    raw_zone: DataFrame | str
    dates: Dates
    max_days: int | None

    def extract(self) -> Outcome:
        report = self._report("extract")
        return extract.extract(
            self.responses, self.warehouse.raw_zone, report, self.dates
        )

    def validate(self) -> Outcome:
        """Validate envelopes. After an extraction, ignore older files so they cannot mask gaps."""
        if self.responses is None:
            validation_df = gate.validate_files(self._landings)
        else:
            validation_df = gate.validate_extracted_files(
                self._report("extract").read(), self.warehouse.raw_zone
            )
        return gate.validate(validation_df, self._report("validate"), self.dates)

    def transform(self) -> Outcome:
        if self.responses is None:
            return transform.transform_files(
                self._landings, self._cleared, self.warehouse
            )
        pages_df = extract.filter_successful_responses(
            on_dates(self.responses, self.dates)
        )
        used_pages_df = extract.select_used_pages(
            pages_df, self._report("extract").read()
        )
        return transform.transform_pages(
            pages_df, used_pages_df, self._cleared, self.warehouse
        )

    def load_dimensions(self) -> Outcome:
        return self._load(*DIMENSIONS)

    def load_deliveries(self) -> Outcome:
        return self._load(DELIVERIES)

    def load_events(self) -> Outcome:
        return self._load(EVENTS)

    def build_models(self) -> Outcome:
        source = star_schema.staging_source(self.warehouse)
        models = star_schema.with_calendar(self.max_days)
        return star_schema.rebuild_models(
            self.warehouse, source, models
        ).raise_on_failure()

    def check_models(self) -> Outcome:
        get_model = star_schema.stored_models(self.warehouse)
        return checks.run_checks(get_model, self._report("check_models"))

    def items(self) -> DataFrame:
        extraction_df, validation_df, check_results_df = (
            self._report(step).read()
            for step in ("extract", "validate", "check_models")
        )
        model_row_counts = self.journal.result("build_models")["counts"]
        report_df = build_itemized_report(
            self.warehouse,
            extraction_df,
            validation_df,
            model_row_counts,
            check_results_df,
        )
        with tasks_sized_for(report_df):
            return self._report("items").store(report_df)

    def _load(self, *entities: Entity) -> Outcome:
        """Load only validated runs; a date's batch may hold stale rows of a run that now failed."""
        datasets = [entity.dataset for entity in entities]
        valid_runs_df = self._cleared.select(*DEPOT_RUN)
        load_outcome = load.load(
            self.warehouse, self._cleared_dates, datasets, runs=valid_runs_df
        )
        return load_outcome.raise_on_failure()

    def _report(self, step: str) -> Table:
        return Table(self.warehouse.spark, f"{self.journal.path}/{step}")

    @cached_property
    def _landings(self) -> DataFrame:
        return read_landings(self.warehouse.spark, self.raw_zone, self.dates)

    @cached_property
    def _cleared(self) -> DataFrame:
        """The validation report rows for the runs that passed."""
        return self._report("validate").read().filter("run_passed")

    @cached_property
    def _cleared_dates(self) -> list[dt.date]:
        return collect_run_dates(self._cleared)


def _run_with_retries(
    name: str, step: Callable[[], Outcome], retry: RetryPolicy
) -> dict:
    for attempt in itertools.count(1):
        try:
            outcome = step()
        except Exception:
            if attempt > retry.retries:
                raise
            log.exception("%s: attempt %d failed, trying again", name, attempt)
            time.sleep(retry.pause.total_seconds())
        else:
            return {
                "attempts": attempt,
                "failures": outcome.failures,
                "counts": outcome.counts,
            }


def _summarize(
    warehouse: Warehouse,
    results: dict[str, dict | None],
    items: Callable[[], DataFrame] | None,
) -> RunOutcome:
    rows = []
    for step_no, (step, result) in enumerate(results.items(), start=1):
        if result is None:
            rows.append([step_no, step, "PENDING", 0, None, None, None])
            continue
        status = "WITH_FAILURES" if result["failures"] else "SUCCESS"
        step_fields = [step_no, step, status, result["attempts"], result["failures"]]
        rows += [
            [*step_fields, measure, count]
            for measure, count in result["counts"].items()
        ]
    finished_results = [result for result in results.values() if result]
    return RunOutcome(
        "daily_run",
        lambda: literal_rows(warehouse.spark, rows, _REPORT_SCHEMA),
        counts={"finished_steps": len(finished_results)},
        failures=sum(result["failures"] for result in finished_results),
        items=items,
    )
