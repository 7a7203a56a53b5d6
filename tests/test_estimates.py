"""Test the approximate and routing jobs against exact results computed in plain Python."""

import datetime as dt
import heapq
import math
import statistics
from collections import Counter, defaultdict
from unittest.mock import Mock

import pytest

from tests.builders import (
    at,
    row_multiset,
    write_input_tables,
    delivery,
    make_event,
    collect_row_counts,
)
from tests.comparison import run_sql
from tests.odd_tables import EdgeCaseTables
from waybill.analytics import jobs
from waybill.operators import graph
from waybill.plans.duckdb_sql import MODELS


@pytest.fixture(scope="module", params=["odd", "sample", "crowded"])
def folder(request, sample_data, tmp_path_factory):
    if request.param == "sample":
        return str(sample_data / "sf0.01")
    tables = (
        EdgeCaseTables(seed=5).all()
        if request.param == "odd"
        else make_high_cardinality_tables()
    )
    return write_input_tables(tmp_path_factory.mktemp(request.param), **tables)


def make_high_cardinality_tables(num_rows=60_000):
    """Build tables with more distinct IDs and values than any sketch can store exactly."""
    deliveries = [
        delivery(
            f"{n}",
            driver_id=f"{n // 2}",
            vehicle_id=f"{n}",
            actual_delivery_time=at(n * 7919 % 5000 / 7),
        )
        for n in range(num_rows)
    ]
    heavy_hitters = {0: "hub", 1: "hub", 2: "just over"}
    events = [
        make_event(f"{n}", "a", location_id=heavy_hitters.get(n % 490, f"{n}"))
        for n in range(num_rows)
    ]
    return {"staged_deliveries": deliveries, "staged_events": events}


def read(input_dir, from_clause):
    return run_sql(f"with {MODELS} select * from {from_clause}", input_dir).to_pylist()


def test_active_fleet_estimate_is_within_five_percent(spark, folder):
    deliveries = read(folder, "distinct_deliveries where delivery_day is not null")
    estimates = jobs.approx_active_fleet(spark, folder).collect()
    assert row_multiset(*(row[0] for row in estimates)) == row_multiset(
        *{d["delivery_day"] for d in deliveries}
    )
    for day, total, drivers, vehicles in estimates:
        window_rows = [
            d for d in deliveries if day - dt.timedelta(27) <= d["delivery_day"] <= day
        ]
        assert total == len(window_rows)
        for estimate, column in ((drivers, "driver_id"), (vehicles, "vehicle_id")):
            exact = len({row[column] for row in window_rows} - {None})
            assert abs(estimate - exact) <= max(2, 0.05 * exact)


def test_delay_percentile_rank_error_is_within_half_a_percent(spark, folder):
    groups = defaultdict(list)
    location_join = "distinct_deliveries left join dim_location on location_id = delivery_location_id"
    for row in read(
        folder, f"{location_join} where delivery_day is not null order by delay_minutes"
    ):
        if row["delay_minutes"] is not None:
            groups[row["delivery_day"].replace(day=1), row["zone"]].append(
                row["delay_minutes"]
            )
    for month, zone, count, *estimates in jobs.approx_delay_percentiles(
        spark, folder
    ).collect():
        delays = groups.pop((month, zone))
        assert count == len(delays) and estimates == sorted(estimates)
        for quantile, estimate in zip((0.5, 0.9, 0.99), estimates):
            min_rank = max(math.floor((quantile - 0.005) * count), 1)
            assert (
                delays[min_rank - 1]
                <= estimate
                <= delays[math.ceil((quantile + 0.005) * count) - 1]
            )
    assert not groups


def test_busiest_locations_include_all_heavy_hitters_and_no_rare_locations(
    spark, folder
):
    counts_by_month = defaultdict(Counter)
    for row in read(folder, "staged_events where event_timestamp is not null"):
        if row["location_id"] is not None:
            counts_by_month[row["event_timestamp"].date().replace(day=1)][
                row["location_id"]
            ] += 1
    reported = jobs.approx_busiest_locations(spark, folder).collect()
    for month, location, estimate, total in reported:
        exact = counts_by_month[month][location]
        assert total == counts_by_month[month].total()
        assert exact >= 0.001 * total >= abs(estimate - exact)
    for month, counts in counts_by_month.items():
        threshold = 0.002 * counts.total()
        heavy_hitters = {
            (month, location) for location, count in counts.items() if count > threshold
        }
        assert heavy_hitters <= {row[:2] for row in reported}


def compute_dijkstra_routes(input_dir):
    lane_durations = defaultdict(lambda: defaultdict(list))
    departures = Counter()
    trip_filter = (
        "pickup_location_id != delivery_location_id and delivery_duration_minutes > 0"
    )
    for trip in read(input_dir, f"distinct_deliveries where {trip_filter}"):
        seconds = round(trip["delivery_duration_minutes"] * 60)
        lane_durations[trip["pickup_location_id"]][trip["delivery_location_id"]].append(
            seconds
        )
        departures[trip["pickup_location_id"]] += 1

    hub = min(departures, key=lambda location: (-departures[location], location))
    routes, queue = {}, [(0, 0, None, hub)]
    while queue:
        seconds, hops, predecessor, node = heapq.heappop(queue)
        if node not in routes:
            routes[node] = (node, seconds, hops, predecessor)
            for neighbour, durations in lane_durations[node].items():
                arrival = seconds + statistics.median_low(durations)
                heapq.heappush(queue, (arrival, hops + 1, node, neighbour))
    return row_multiset(*routes.values())


def test_fastest_routes_match_dijkstra(spark, folder):
    assert collect_row_counts(
        jobs.fastest_routes_from_hub(spark, folder)
    ) == compute_dijkstra_routes(folder)


RING_EDGES = [(node, (node + step) % 600) for node in range(600) for step in (1, -1)]
BRANCHED_CHAIN_EDGES = [
    (node, node + step) for node in range(200) for step in (1, 1000, 2000)
]


@pytest.mark.parametrize(
    "lanes", [RING_EDGES, BRANCHED_CHAIN_EDGES], ids=["ring", "sidings"]
)
def test_long_routes_are_exact_and_converge_in_few_iterations(
    spark, tmp_path, monkeypatch, lanes
):
    trips = [
        delivery(
            f"{start} to {end}",
            pickup_location_id=f"{start}",
            delivery_location_id=f"{end}",
            actual_delivery_time=at(10 + start % 2),
        )
        for start, end in [*lanes, (0, 2), (100, 200)]
    ]
    input_dir = write_input_tables(tmp_path, staged_deliveries=trips)
    monkeypatch.setattr(graph, "checkpoint", Mock(wraps=graph.checkpoint))
    assert collect_row_counts(
        jobs.fastest_routes_from_hub(spark, input_dir)
    ) == compute_dijkstra_routes(input_dir)
    assert graph.checkpoint.call_count < 35
