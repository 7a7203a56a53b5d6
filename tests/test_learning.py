"""Test the ML jobs for holdout accuracy, data leakage and valid output on edge-case rows."""

import datetime as dt
import random

import numpy as np
import pytest

from tests.builders import (
    DAY_1,
    at,
    row_multiset,
    write_input_tables,
    delivery,
    make_event,
    received,
    collect_row_counts,
    make_run_records,
)
from tests.comparison import run_sql
from tests.odd_tables import EdgeCaseTables
from waybill.learning import jobs
from waybill.plans.duckdb_sql import MODELS


@pytest.fixture(scope="module")
def sample(sample_data):
    return str(sample_data / "sf0.1")


@pytest.fixture
def odd_twins(tmp_path):
    """Return a helper that writes two edge-case datasets differing only in deliveries from a cutoff date on."""

    def write_datasets(cutoff_date, transform):
        tables = EdgeCaseTables(seed=6).all()
        modified_rows = [
            (
                transform(row)
                if (row["scheduled_pickup_time"] or dt.datetime.min) >= cutoff
                else row
            )
            for cutoff in [dt.datetime.combine(cutoff_date, dt.time())]
            for row in tables["staged_deliveries"]
        ]
        modified = tables | {"staged_deliveries": [row for row in modified_rows if row]}
        return write_input_tables(tmp_path / "given", **tables), write_input_tables(
            tmp_path / "twin", **modified
        )

    return write_datasets


def test_late_probabilities_meet_auc_and_calibration_thresholds_on_holdout(
    spark, sample
):
    scored = jobs.predict_late_delivery(spark, sample).toPandas()
    num_late = scored.is_late.sum()
    num_on_time = (~scored.is_late).sum()
    u_statistic = (
        scored.late_probability.rank()[scored.is_late].sum()
        - num_late * (num_late + 1) / 2
    )
    assert u_statistic / (num_late * num_on_time) >= 0.68
    assert scored.late_probability.mean() == pytest.approx(
        scored.is_late.mean(), abs=0.05
    )


def test_duration_predictions_beat_median_baseline_on_holdout(spark, sample):
    scored = jobs.predict_delivery_duration(spark, sample).toPandas().dropna()
    train_filter = (
        f"delivery_day < '{jobs.SCORING_START}' and delivery_duration_minutes > 0"
    )
    median_sql = f"select median(delivery_duration_minutes) from distinct_deliveries where {train_filter}"
    baseline_errors = (
        scored.actual_minutes
        - run_sql(f"with {MODELS} {median_sql}", sample)[0][0].as_py()
    ).abs()
    assert (
        scored.actual_minutes - scored.predicted_minutes
    ).abs().mean() <= 0.8 * baseline_errors.mean()


@pytest.mark.parametrize(
    ("job", "highest"),
    [(jobs.predict_late_delivery, 1), (jobs.predict_delivery_duration, 24 * 60)],
)
def test_outcomes_of_scored_deliveries_do_not_leak_into_predictions(
    spark, odd_twins, job, highest
):
    outcome = {
        "actual_pickup_time": at(0),
        "actual_delivery_time": None,
        "delivery_status": "?",
    }
    original, modified = (
        {row[0]: row[1] for row in job(spark, input_dir).collect()}
        for input_dir in odd_twins(jobs.SCORING_START, lambda row: row | outcome)
    )
    assert len(original) > 100 and all(
        0 < value <= highest for value in original.values()
    )
    assert modified == pytest.approx(original, rel=1e-6)


def test_forecast_beats_recent_mean_baseline_on_holdout(spark, sample):
    forecast = jobs.forecast_zone_volume(spark, sample).toPandas()
    baseline_sql = f"""with {MODELS} select zone, count(*) / 28 as recent_mean
        from distinct_deliveries join dim_location on location_id = delivery_location_id
        where date '{jobs.FORECAST_START}' - delivery_day between 1 and 28 group by zone"""
    joined = forecast.merge(run_sql(baseline_sql, sample).to_pandas(), on="zone")
    error = (joined.actual_deliveries - joined.forecast_deliveries).abs().sum()
    assert len(joined) == 14 * joined.zone.nunique()
    assert error <= 0.85 * (joined.actual_deliveries - joined.recent_mean).abs().sum()


def test_forecast_does_not_use_data_from_forecast_horizon(spark, odd_twins):
    original, modified = (
        {
            row[:2]: row[2]
            for row in jobs.forecast_zone_volume(spark, input_dir).collect()
        }
        for input_dir in odd_twins(jobs.FORECAST_START, lambda row: None)
    )
    assert 0 <= min(original.values()) < max(original.values()) < 1000
    assert modified == pytest.approx(original)


def test_zone_without_deliveries_in_last_month_has_nonzero_forecast(spark, tmp_path):
    trips = [
        delivery(
            f"{dropoff} {days_ago}",
            delivery_location_id=dropoff,
            scheduled_pickup_time=at(-days_ago * 24 * 60),
        )
        for dropoff, inactive_days in (("shop", 0), ("hub", 30))
        for days_ago in range(1 + inactive_days, 380)
    ]
    input_dir = write_input_tables(
        tmp_path, **received({DAY_1: make_run_records()}), staged_deliveries=trips
    )
    forecast = jobs.forecast_zone_volume(spark, input_dir, DAY_1).toPandas()
    means = forecast.groupby("zone").forecast_deliveries.mean()
    assert 0.05 < means["A"] < means["B"] < 2


def test_proposed_zones_are_compact_and_centred_on_weighted_centroids(spark, sample):
    points = jobs.propose_delivery_zones(spark, sample).toPandas()
    locations = run_sql(f"with {MODELS} select * from dim_location", sample).to_pandas()
    points = points.merge(locations, on="location_id")

    def compute_centroid(group):
        return np.average(
            group[["latitude", "longitude"]], axis=0, weights=group.delivery_count
        )

    def compute_inertia(group):
        squared_distances = (
            (group[["latitude", "longitude"]] - compute_centroid(group)) ** 2
        ).sum(axis=1)
        return (squared_distances * group.delivery_count).sum()

    zones = dict(list(points.groupby("proposed_zone")))
    assert list(zones) == [1, 2, 3, 4, 5]
    assert sum(map(compute_inertia, zones.values())) <= 0.35 * compute_inertia(points)
    for group in zones.values():
        assert np.allclose(
            group[["centre_latitude", "centre_longitude"]], compute_centroid(group)
        )


def test_fewer_distinct_coordinates_than_zones_get_one_zone_each(spark, tmp_path):
    latitudes = {
        "a": 1.0,
        "same as a": 1.0,
        "b": 2.0,
        "off the globe": 91.0,
        "unplaced": None,
    }
    locations = [
        {"location_id": name, "latitude": lat, "longitude": 0.0}
        for name, lat in latitudes.items()
    ]
    deliveries = [delivery(name, delivery_location_id=name) for name in latitudes] * 2
    tables = received({DAY_1: {"locations": locations}}) | {
        "staged_deliveries": deliveries
    }
    zones_df = jobs.propose_delivery_zones(
        spark, write_input_tables(tmp_path, **tables)
    )
    assert collect_row_counts(
        zones_df, "location_id", "delivery_count", "proposed_zone"
    ) == row_multiset(("a", 1, 1), ("same as a", 1, 1), ("b", 1, 2))


def test_injected_anomalies_rank_first_with_expected_main_signal(spark, tmp_path):
    rng = random.Random(0)
    deliveries = [
        delivery(f"{n}", actual_delivery_time=at(rng.gauss(60, 5))) for n in range(200)
    ]
    deliveries += [
        delivery("detour", distance_km=120.0),
        *[delivery("stored twice", distance_km=120.0)] * 2,
        delivery("too quick", actual_delivery_time=at(1)),
        delivery("negative", distance_km=-500.0),
        delivery("sparse", actual_pickup_time=None, distance_km=None, driver_id=None),
    ]
    tables = received({DAY_1: make_run_records()}) | {
        "staged_deliveries": deliveries,
        "staged_events": [
            make_event(row["delivery_id"], row["delivery_id"]) for row in deliveries
        ],
    }
    scores = jobs.delivery_anomaly_scores(
        spark, write_input_tables(tmp_path, **tables)
    ).collect()
    assert len(scores) == 203 and sum(row.is_anomaly for row in scores) == 2
    assert [(row.delivery_id, row.main_signal) for row in scores[:2]] == [
        ("detour", "distance_over_straight_line"),
        ("too quick", "duration_over_planned"),
    ]


def test_every_edge_case_delivery_gets_one_finite_score(spark, tmp_path):
    input_dir = write_input_tables(tmp_path, **EdgeCaseTables(seed=7).all())
    scores = jobs.delivery_anomaly_scores(spark, input_dir).toPandas()
    assert len(scores) > 50 and scores.delivery_id.is_unique
    assert np.isfinite(scores.anomaly_score).all()
