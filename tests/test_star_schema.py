"""Tests for the star schema models, data quality checks and report sort order."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from tests.builders import (
    at,
    row_multiset,
    write_input_tables,
    delivery,
    make_event,
    received,
    collect_row_counts,
    make_run_records,
)
from tests.odd_tables import EdgeCaseTables
from waybill.catalog import JOBS
from waybill.plans import checks
from waybill.plans.star_schema import (
    MODELS,
    Model,
    calendar,
    create_sql_views,
    input_models,
    rebuild_models,
)
from waybill.schemas import VEHICLES
from waybill.sources.folders import materialize


def test_calendar_is_contiguous_and_respects_max_days(frame):
    start_date = dt.date(2026, 9, 19)
    days_df = frame(
        "delivery_day date", [start_date], [None], [start_date + dt.timedelta(399)]
    )
    assert [calendar(days_df).count(), calendar(days_df, max_days=None).count()] == [
        365,
        400,
    ]
    assert collect_row_counts(
        calendar(days_df, max_days=3).drop("date_day")
    ) == row_multiset(
        (2026, 9, 19, 6, 38, 262, False),
        (2026, 9, 20, 7, 38, 263, False),
        (2026, 9, 21, 1, 39, 264, True),
    )


def test_failed_model_keeps_its_table_and_skips_dependent_models(warehouse, frame):
    def rebuild(vehicle_id):
        def fail_on_new_vehicle(df):
            return df.filter(F.assert_true(F.col("vehicle_id") == "old").isNull())

        models = [
            Model("dependant", "vehicle_id", ("fragile",)),
            Model("fragile", "vehicle_id", ("base",), fail_on_new_vehicle),
            Model("companion", "vehicle_id", ("base",), agrees_with=("fragile",)),
            Model("sibling", "vehicle_id", ("base",)),
            Model("base", "vehicle_id", (VEHICLES,)),
        ]
        vehicles_df = frame(VEHICLES.schema.toDDL(), [vehicle_id, "van", 1])
        return rebuild_models(warehouse, lambda _: vehicles_df, models)

    assert rebuild("old").passed
    outcome = rebuild("new")
    states = {
        row.model: (
            row.status,
            *collect_row_counts(warehouse.model(row.model).read(), "vehicle_id"),
        )
        for row in outcome.report.collect()
    }
    assert not outcome.passed
    assert states == {
        "base": ("BUILT", ("new",)),
        "sibling": ("BUILT", ("new",)),
        "fragile": ("FAILED", ("old",)),
        "dependant": ("SKIPPED", ("old",)),
        "companion": ("SKIPPED", ("old",)),
    }


@pytest.fixture(scope="module")
def sound_models(spark, tmp_path_factory):
    history = {
        "staged_deliveries": [delivery("a")],
        "staged_events": [make_event("e", "a")],
    }
    tables = received({at(0).date(): make_run_records()}) | history
    view = input_models(
        spark, write_input_tables(tmp_path_factory.mktemp("sound"), **tables)
    )
    return {model.name: materialize(view(model.name)) for model in MODELS}


def test_models_can_be_queried_in_sql(spark, sound_models):
    create_sql_views(sound_models.get)
    query = "select name, sum(distance_km) from fact_delivery join dim_driver using (driver_id)"
    assert collect_row_counts(spark.sql(f"{query} group by name")) == row_multiset(
        ("Ann", 12.0)
    )


def test_all_checks_pass_on_valid_models(sound_models):
    assert collect_row_counts(
        checks.evaluate(sound_models.get), "status", "failures"
    ) == {("PASS", 0): 34}


def test_every_check_can_fail(sound_models, warehouse):
    def add_invalid_rows(name):
        duplicate_df = sound_models[name].limit(1)
        invalid_values = {
            "string": f"only in {name}",
            "int": -1,
            "double": -1.0,
            "boolean": True,
        }
        nulls_df = duplicate_df.select(
            *(F.lit(None).cast(dtype) for _, dtype in duplicate_df.dtypes)
        )
        invalid_df = duplicate_df.select(
            *(
                F.lit(invalid_values.get(dtype)).cast(dtype)
                for _, dtype in duplicate_df.dtypes
            )
        )
        return sound_models[name].union(duplicate_df).union(nulls_df).union(invalid_df)

    outcome = checks.run_checks(add_invalid_rows, warehouse.audit("checks"))
    assert outcome.failures == 34
    assert collect_row_counts(outcome.report, "status", "failures") == {("FAIL", 1): 34}


def test_failures_count_rows_or_distinct_values_by_check_type(frame):
    models = {
        "child": frame("id string", *zip(["it's", "x", "x", "x", None, None])),
        "parent": frame("id string", ["it's"], ["it's"], ["unused"], [None]),
    }
    suite = [
        checks.not_null("child", "id"),
        checks.unique("child", "id"),
        checks.accepted_values("child", "id", ["it's", "back\\slash"]),
        checks.relationship("child", "id", "parent", "id"),
    ]
    failures_df = checks.find_failing_values(models.get, suite)
    assert collect_row_counts(
        failures_df, "check_name", "value", "row_count", "failures"
    ) == row_multiset(
        ("not_null", "id is null", 2, 2),
        ("unique", "x", 3, 1),
        ("accepted_values", "x", 3, 1),
        ("relationships", "x", 3, 3),
    )


@pytest.fixture(scope="module")
def odd_folder(tmp_path_factory):
    return write_input_tables(
        tmp_path_factory.mktemp("odd"), **EdgeCaseTables(seed=2).all()
    )


def ascending(value):
    return (value is None, value)


def descending_key(number):
    return (number is not None, -(number or 0))


REPORT_SORT_KEYS = {
    "daily_metrics": lambda row: ascending(row.delivery_day),
    "late_trend_by_day": lambda row: ascending(row.delivery_day),
    "peak_delivery_hours": lambda row: ascending(row.delivery_hour),
    "zone_delay_summary": lambda row: -row.late_delivery_rate_pct,
    "driver_performance": lambda row: (-row.total_deliveries, -row.late_rate_pct),
    "vehicle_workload": lambda row: -row.total_deliveries,
    "distance_bucket_performance": lambda row: int(row.distance_bucket[:2].rstrip("-")),
    "event_counts_by_type": lambda row: (-row.event_count, ascending(row.event_type)),
    "duplicate_delivery_keys": lambda row: (-row.row_count, row.delivery_id),
    "failed_delivery_investigation": lambda row: [
        descending_key(number)
        for number in (row.delivery_attempts, row.delay_minutes, row.distance_km)
    ],
}


@pytest.mark.parametrize("report", REPORT_SORT_KEYS)
def test_reports_are_sorted_with_null_as_greatest_value(spark, odd_folder, report):
    sort_keys = list(
        map(REPORT_SORT_KEYS[report], JOBS[report](spark, odd_folder).collect())
    )
    assert len(sort_keys) > 1 and sort_keys == sorted(sort_keys)
