"""Test each exact analytics job against a small hand-written dataset."""

import datetime as dt

import pytest

from tests.builders import (
    DAY_1,
    DAY_2,
    DAY_3,
    at,
    row_multiset,
    write_input_tables,
    delivery,
    make_event,
    received,
    collect_row_counts,
    make_run_records,
)
from waybill.analytics import jobs

# A tenth of a degree of latitude.
HUB_TO_SHOP_KM = 11.1195


@pytest.fixture
def run(spark, tmp_path):
    def run_job(job, trips=(), events=(), **tables):
        staged_tables = {
            "staged_deliveries": list(trips),
            "staged_events": list(events),
        }
        return job(
            spark,
            write_input_tables(
                tmp_path,
                **received({DAY_1: make_run_records()}) | staged_tables | tables,
            ),
        )

    return run_job


def scans(delivery_id, *steps):
    return [
        make_event(
            f"{delivery_id}{n}", delivery_id, status=status, event_timestamp=at(minute)
        )
        for n, (status, minute) in enumerate(steps)
    ]


def trip(delivery_id, start_minute, end_minute, **overrides):
    """Build a delivery picked up and delivered on schedule at the given minute offsets."""
    times = dict.fromkeys(
        ["scheduled_pickup_time", "actual_pickup_time"], at(start_minute)
    )
    times |= dict.fromkeys(
        ["scheduled_delivery_time", "actual_delivery_time"], at(end_minute)
    )
    return delivery(delivery_id, **times | overrides)


def late(delivery_id, **overrides):
    return delivery(delivery_id, actual_delivery_time=at(80), **overrides)


def test_status_timeline_has_five_steps_regardless_of_events(run):
    events = scans("a", ("ASSIGNED", 5), ("ASSIGNED", 1), ("DELIVERED", 60))
    assert collect_row_counts(
        run(jobs.status_timeline, [delivery("a")], events).drop("delivery_id")
    ) == row_multiset(
        (1, "ASSIGNED", "hub", 2, at(1), True),
        (2, "PICKED_UP", "hub", 0, None, False),
        (3, "IN_TRANSIT", "shop", 0, None, False),
        (4, "OUT_FOR_DELIVERY", "shop", 0, None, False),
        (5, "DELIVERED", "shop", 1, at(60), False),
    )


def test_stored_milestones_use_latest_terminal_event(spark, warehouse, tmp_path):
    events = scans("a", ("ASSIGNED", 0), ("FAILED", 30), ("RETURNED", 30))
    jobs.delivery_milestones(
        spark, write_input_tables(tmp_path, staged_events=events * 2), warehouse.root
    )
    assert collect_row_counts(
        warehouse.model("delivery_milestones").read()
    ) == row_multiset(("a", 3, at(0), None, None, None, at(30), "RETURNED", 30.0))


def test_reconciliation_finds_mismatches_between_deliveries_and_events(run):
    events = scans("a", ("DELIVERED", 1)) + scans("b", ("DELIVERED", 1), ("FAILED", 2))
    mismatches_df = run(
        jobs.status_reconciliation, map(delivery, "abc"), events + scans("d", (None, 1))
    )
    assert collect_row_counts(
        mismatches_df, "delivery_id", "finding", "last_event_id"
    ) == row_multiset(
        ("b", "STATUS_MISMATCH", "b1"),
        ("c", "NO_EVENTS", None),
        ("d", "NO_DELIVERY", "d0"),
    )


def test_event_sequence_violations_are_classified(run):
    statuses = ["PICKED_UP", "PICKED_UP", "ASSIGNED", "CANCELLED", "DELIVERED"]
    violations_df = run(
        jobs.event_sequence_violations, events=scans("a", *zip(statuses, range(5)))
    )
    assert collect_row_counts(violations_df, "event_id", "violation") == row_multiset(
        ("a0", "SKIPPED"), ("a1", "REPEATED"), ("a2", "BACKWARD"), ("a4", "AFTER_FINAL")
    )


def test_transition_percentiles_are_not_interpolated(run):
    events = [
        event for n in (1, 2, 3, 10) for event in scans(f"d{n}-", ("A", 0), ("B", n))
    ]
    assert collect_row_counts(
        run(jobs.status_transition_times, events=events)
    ) == row_multiset(("A", "B", 4, 4, 2, 10))


def test_null_region_is_grouped_separately_from_subtotal(run):
    summary_df = run(
        jobs.weekly_fleet_summary, [late("a"), delivery("b", driver_id="?")]
    )
    assert collect_row_counts(summary_df, "week_start") == {(dt.date(2026, 1, 26),): 6}
    assert collect_row_counts(
        summary_df, "grain", "region", "vehicle_type", "late_rate_pct"
    ) == row_multiset(
        ("DETAIL", "N", "van", 100),
        ("DETAIL", None, "van", 0),
        ("REGION", "N", None, 100),
        ("REGION", None, None, 0),
        ("VEHICLE", None, "van", 50),
        ("TOTAL", None, None, 50),
    )


def test_driver_ranking_requires_ten_deliveries(run):
    trips = [late("late"), *(delivery(f"a{n}") for n in range(9))]
    trips += [late(f"b{n}", driver_id="bob") for n in range(9)] * 2
    tables = received(
        {DAY_1: {"drivers": [{"driver_id": "ann"}, {"driver_id": "bob"}]}}
    )
    ranked_df = run(jobs.least_punctual_drivers, trips, **tables)
    assert collect_row_counts(ranked_df) == row_multiset(
        (DAY_1, None, 1, "ann", 10, 1, 10)
    )


def test_tenure_band_boundaries(run):
    hire_date = dt.datetime(2020, 1, 1)
    times = [None, *(hire_date + dt.timedelta(days) for days in (-1, 0, 29, 30, 365))]
    trips = [delivery(str(time), scheduled_pickup_time=time) for time in times]
    bands = collect_row_counts(
        run(jobs.driver_tenure_performance, trips), "tenure_band", "total_deliveries"
    )
    assert bands == row_multiset(
        ("unknown", 1), ("before_hire", 1), ("0-29", 2), ("30-179", 1), ("365+", 1)
    )


def test_adjacent_or_same_driver_bookings_do_not_conflict(run):
    trips = [
        trip("a", 0, 200),
        trip("b", 30, 300, driver_id="bob"),
        trip("c", 300, 310),
    ]
    trips += [trip("d", 0, 20), trip("e", 0, 300, delivery_status="CANCELLED")]
    assert collect_row_counts(run(jobs.vehicle_double_bookings, trips)) == row_multiset(
        ("van", "a", "b", 170 * 60)
    )


def test_shift_ends_after_more_than_four_idle_hours(run):
    trips = [
        trip("a", 0, 60),
        trip("b", 10, 20),
        trip("c", 300, 310),
        trip("d", 551, 560),
    ]
    assert collect_row_counts(run(jobs.driver_shifts, trips)) == row_multiset(
        ("ann", at(0), at(310), 3, 70 * 60, 240 * 60),
        ("ann", at(551), at(560), 1, 540, 0),
    )


def test_delay_chain_continues_while_each_delivery_overruns_next_pickup(run):
    delayed_trip = trip("c", 65, 70, actual_delivery_time=at(90))
    trips = [trip("a", 0, 60), trip("b", 59, 70), delayed_trip, trip("d", 90, 100)]
    assert collect_row_counts(run(jobs.knock_on_delay_chains, trips)) == row_multiset(
        ("a", "ann", "c", 2, 1)
    )


def test_evenly_split_delay_is_attributed_to_pickup(run):
    lanes_df = run(
        jobs.lane_delay_attribution, [late("a", actual_pickup_time=at(10)), late("b")]
    )
    assert collect_row_counts(lanes_df) == row_multiset(("A", "B", 2, 2, 1, 1, 5, 15))


def test_rolling_late_rate_includes_days_without_deliveries(run):
    trips = [late("a"), delivery("b", scheduled_pickup_time=at(7 * 24 * 60))]
    daily_rows = (
        run(jobs.zone_rolling_late_rate, trips).orderBy("delivery_day").collect()
    )
    assert [row[-2:] for row in daily_rows] == [(100, None)] * 7 + [(0, 100)]


def test_zone_metrics_use_zone_as_of_delivery_day(run):
    rezoned_run = {"locations": [{"location_id": "shop", "zone": "C"}]}
    rezoned_run["deliveries"] = [
        late("a"),
        delivery("b", scheduled_pickup_time=at(0, DAY_2)),
    ]
    metrics_df = run(
        jobs.zone_metrics_as_of,
        **received({DAY_1: make_run_records(), DAY_2: rezoned_run}),
    )
    assert collect_row_counts(metrics_df) == row_multiset(
        ("B", "C", 1, 1), ("C", "C", 1, 0)
    )


def test_distances_just_outside_tolerance_are_flagged(run):
    trips = [delivery(str(km), distance_km=km) for km in (10.6, 10.7, 35.3, 35.4)]
    assert collect_row_counts(
        run(jobs.distance_plausibility, trips), "distance_km", "finding"
    ) == row_multiset((10.6, "TOO_SHORT"), (35.4, "TOO_LONG"))


def test_peak_load_uses_earliest_time_with_most_open_deliveries(run):
    trips = [trip("a", 0, 10), trip("b", 5, 20), trip("c", 10, 30)]
    assert collect_row_counts(run(jobs.location_peak_load, trips)) == row_multiset(
        ("hub", 3, 2, at(5))
    )


def test_empty_running_is_counted_only_between_same_day_trips(run):
    trips = [trip("a", 0, 30), trip("b", 60, 90), trip("next day", 1440, 1470)]
    ((vehicle, *totals),) = run(jobs.vehicle_empty_running, trips).collect()
    assert vehicle == "van"
    assert totals == pytest.approx(
        [3, 3 * HUB_TO_SHOP_KM, HUB_TO_SHOP_KM, 25], abs=0.001
    )


def test_outstanding_backlog_has_one_row_per_day(run):
    overdue = delivery("a", actual_delivery_time=at(0, DAY_3))
    incomplete_fields = {"actual_delivery_time": None, "delivery_status": None}
    undelivered = delivery("b", delivery_location_id="hub", **incomplete_fields)
    assert collect_row_counts(
        run(jobs.zone_overdue_backlog, [overdue, undelivered, delivery("punctual")])
    ) == row_multiset(
        ("B", DAY_1, 1, 0, 1),
        ("B", DAY_2, 0, 0, 1),
        ("B", DAY_3, 0, 1, 0),
        ("A", DAY_1, 1, 0, 1),
        ("A", DAY_2, 0, 0, 1),
        ("A", DAY_3, 0, 0, 1),
    )


def test_driver_and_vehicle_with_same_id_are_distinct_pool_members(run):
    assignments = [("a", "x"), ("b", "x"), ("x", "y")]
    trips = [
        delivery(driver, driver_id=driver, vehicle_id=vehicle)
        for driver, vehicle in assignments
    ]
    assert collect_row_counts(run(jobs.fleet_sharing_pools, trips)) == row_multiset(
        ("DRIVER", "a", "a", 2, 1),
        ("DRIVER", "b", "a", 2, 1),
        ("VEHICLE", "x", "a", 2, 1),
        ("DRIVER", "x", "x", 1, 1),
        ("VEHICLE", "y", "x", 1, 1),
    )


def test_pagerank_propagates_from_pickup_to_drop_off(run):
    hub_rank = 0.5
    for _ in range(10):
        hub_rank = 0.15 / 2 + 0.85 * (1 - hub_rank) / 2
    ranks = (
        run(jobs.location_flow_rank, [delivery("a")] * 2)
        .orderBy("location_id")
        .collect()
    )
    assert ranks == [
        ("hub", pytest.approx(hub_rank), 0, 1),
        ("shop", pytest.approx(1 - hub_rank), 1, 0),
    ]
