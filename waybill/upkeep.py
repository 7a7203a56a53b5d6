"""Maintenance jobs for an existing warehouse: load, audit, publish and roll back."""

from __future__ import annotations

import datetime as dt
from collections.abc import Collection

from pyspark.sql import DataFrame, SparkSession

from waybill.audits.models import audit_models
from waybill.plans import star_schema
from waybill.plans.load import load, roll_back_date
from waybill.reports.publishing import publish
from waybill.schemas import FACTS
from waybill.sources.inputs import Inputs
from waybill.sources.warehouse import Warehouse


def load_batches(
    spark: SparkSession,
    warehouse_dir: str,
    processed_dir: str | None = None,
    dates: Collection[dt.date] | None = None,
    datasets: Collection[str] | None = None,
    strict: bool = False,
) -> DataFrame:
    """Merge Parquet batches from any writer into the five tables and report failure reasons.

    Batches are read from `<dataset>/<any name>=<date>/` under `processed_dir`, which defaults to
    the warehouse's processed zone.
    """
    result = load(
        Warehouse.at(spark, warehouse_dir), dates, datasets, zone=processed_dir
    )
    return result.checked_report(strict).drop("rows_inserted", "rows_updated")


def audit_warehouse(
    spark: SparkSession,
    warehouse_dir: str,
    max_days: int | None = star_schema.CALENDAR_DAYS,
    strict: bool = False,
) -> DataFrame:
    """Find stored models that fail a check or differ from a full rebuild."""
    warehouse = Warehouse.at(spark, warehouse_dir)
    models = star_schema.with_calendar(max_days)
    expected = star_schema.model_views(star_schema.staging_source(warehouse), models)
    result = audit_models(star_schema.stored_models(warehouse), expected, warehouse)
    return result.checked_report(strict)


def publish_stored_reports(
    spark: SparkSession, warehouse_dir: str, reports: Collection[str] | None = None
) -> DataFrame:
    """Publish the standard reports using only the stored models, and return metrics for each."""
    warehouse = Warehouse.at(spark, warehouse_dir)
    return publish(star_schema.stored_models(warehouse), warehouse, reports)


def roll_back_run_date(
    spark: SparkSession, warehouse_dir: str, run_date: dt.date, history_dir: str
) -> DataFrame:
    """Roll back a loaded run date in the five tables and report the outcome for its keys.

    `history_dir` is the data directory whose staged deliveries and events seeded the tables.
    """
    history = {fact: Inputs(spark, history_dir).history(fact) for fact in FACTS}
    return roll_back_date(Warehouse.at(spark, warehouse_dir), run_date, history.get)
