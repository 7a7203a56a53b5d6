"""Backfill multiple run dates in a single pass."""

from __future__ import annotations

import datetime as dt

from waybill.operators.frames import collect_run_dates
from waybill.plans import star_schema
from waybill.plans.concurrency import together
from waybill.plans.load import load
from waybill.plans.outcome import Outcome
from waybill.plans.transform import Batch, transform_tables
from waybill.schemas import ENTITIES
from waybill.sources.inputs import Inputs
from waybill.sources.warehouse import Warehouse


def backfill(
    inputs: Inputs,
    warehouse: Warehouse,
    start_date: dt.date = dt.date.min,
    end_date: dt.date = dt.date.max,
) -> Outcome:
    """Transform and load the record tables for an inclusive date range, then rebuild the marts.

    Equivalent to one run per date in ascending order, but each table is merged only once.
    Returns the outcome of the load.
    """
    available_dates = collect_run_dates(*map(inputs.records, ENTITIES))
    dates = [
        run_date for run_date in available_dates if start_date <= run_date <= end_date
    ]
    transform_tables(Batch.of_tables(inputs), warehouse, dates=dates)
    load_outcome = load(warehouse, dates).raise_on_failure()

    get_view = star_schema.model_views(star_schema.staging_source(warehouse))
    together(
        warehouse.spark,
        lambda: warehouse.model("daily_metrics").overwrite(get_view("daily_metrics")),
        lambda: warehouse.model("zone_delay_summary").overwrite(
            get_view("zone_delay_summary")
        ),
    )
    return load_outcome
