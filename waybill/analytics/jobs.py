"""Job entry points that run each analysis on a directory of input tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from waybill.analytics import fleet, lifecycle, network, places
from waybill.audits.history import get_daily_snapshots
from waybill.functions.measures import with_measures
from waybill.plans.star_schema import get_current_dimension, input_models
from waybill.schemas import DELIVERIES, LOCATIONS, RUN_DATE
from waybill.sources.inputs import Inputs
from waybill.sources.warehouse import Warehouse


def status_timeline(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build each delivery's five expected steps and match its scans to them."""
    get_model = input_models(spark, data_dir)
    return lifecycle.build_status_timeline(
        get_model("stg_deliveries"), get_model("stg_delivery_events")
    )


def delivery_milestones(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write one row of milestone timestamps per delivery, built from the event log."""
    milestones = lifecycle.compute_milestones(
        input_models(spark, data_dir)("stg_delivery_events")
    )
    return (
        Warehouse.at(spark, output_dir).model("delivery_milestones").store(milestones)
    )


def status_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile the deliveries table against the event log and return the mismatches."""
    get_model = input_models(spark, data_dir)
    return lifecycle.find_status_mismatches(
        get_model("stg_deliveries"), get_model("stg_delivery_events")
    )


def event_sequence_violations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag scans that violate the status order of the delivery lifecycle."""
    return lifecycle.find_sequence_violations(
        input_models(spark, data_dir)("stg_delivery_events")
    )


def status_transition_times(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute duration statistics for each status transition."""
    return lifecycle.compute_transition_times(
        input_models(spark, data_dir)("stg_delivery_events")
    )


def weekly_fleet_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize each week by driver region and vehicle type, with subtotals."""
    get_model = input_models(spark, data_dir)
    return fleet.compute_weekly_summary(
        get_model("stg_deliveries"), get_model("dim_driver"), get_model("dim_vehicle")
    )


def least_punctual_drivers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the five drivers with the highest late rate in each region and month."""
    get_model = input_models(spark, data_dir)
    return fleet.rank_least_punctual_drivers(
        get_model("stg_deliveries"), get_model("dim_driver")
    )


def driver_tenure_performance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate delivery outcomes by driver tenure band."""
    get_model = input_models(spark, data_dir)
    return fleet.compute_tenure_performance(
        get_model("stg_deliveries"), get_model("dim_driver")
    )


def vehicle_double_bookings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find deliveries that book one vehicle for different drivers at overlapping times."""
    return fleet.find_double_bookings(input_models(spark, data_dir)("stg_deliveries"))


def driver_shifts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sessionize each driver's trips into shifts, with busy and idle time."""
    return fleet.sessionize_shifts(input_models(spark, data_dir)("stg_deliveries"))


def knock_on_delay_chains(spark: SparkSession, data_dir: str) -> DataFrame:
    """Trace how an overrunning delivery delays the same driver's subsequent deliveries."""
    return fleet.find_delay_chains(input_models(spark, data_dir)("stg_deliveries"))


def vehicle_empty_running(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure how far each vehicle drives empty between a drop-off and its next pickup."""
    get_model = input_models(spark, data_dir)
    return fleet.compute_empty_distance(
        get_model("stg_deliveries"), get_model("dim_location")
    )


def approx_active_fleet(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate rolling 28-day counts of active drivers and vehicles for each delivery day."""
    return fleet.estimate_active_fleet(input_models(spark, data_dir)("stg_deliveries"))


def lane_delay_attribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Attribute the delay for each pair of zones to late pickup and slow transit."""
    get_model = input_models(spark, data_dir)
    return places.compute_lane_delays(
        get_model("stg_deliveries"), get_model("dim_location")
    )


def zone_rolling_late_rate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each zone's rolling seven-day late rate, with missing dates filled in."""
    get_model = input_models(spark, data_dir)
    return places.compute_rolling_late_rate(
        get_model("stg_deliveries"), get_model("dim_location")
    )


def zone_metrics_as_of(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count received deliveries by their zone as of the delivery day and their current zone."""
    inputs = Inputs(spark, data_dir)
    location_records = inputs.records(LOCATIONS)
    return places.compute_rezoning_impact(
        with_measures(get_current_dimension(inputs.records(DELIVERIES), DELIVERIES)),
        get_daily_snapshots(location_records, LOCATIONS).withColumnRenamed(
            RUN_DATE, "listed_on"
        ),
        get_current_dimension(location_records, LOCATIONS),
    )


def distance_plausibility(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag deliveries whose reported distance is inconsistent with their location coordinates."""
    get_model = input_models(spark, data_dir)
    return places.find_implausible_distances(
        get_model("stg_deliveries"), get_model("dim_location")
    )


def location_peak_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the peak number of concurrent in-transit deliveries per pickup location."""
    return places.compute_peak_load(input_models(spark, data_dir)("stg_deliveries"))


def zone_overdue_backlog(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each zone's daily backlog of overdue deliveries."""
    model_names = ("stg_deliveries", "stg_delivery_events", "dim_location")
    return places.compute_overdue_backlog(
        *map(input_models(spark, data_dir), model_names)
    )


def approx_delay_percentiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the median and tail delays for each zone and month."""
    get_model = input_models(spark, data_dir)
    return places.estimate_delay_percentiles(
        get_model("stg_deliveries"), get_model("dim_location")
    )


def approx_busiest_locations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate which locations account for more than 0.2 percent of a month's scans."""
    return places.estimate_busiest_locations(
        input_models(spark, data_dir)("stg_delivery_events")
    )


def fleet_sharing_pools(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group drivers and vehicles into pools that can be planned independently."""
    return network.find_sharing_pools(input_models(spark, data_dir)("stg_deliveries"))


def location_flow_rank(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each location's PageRank in the delivery network."""
    return network.flow_rank(input_models(spark, data_dir)("stg_deliveries"))


def fastest_routes_from_hub(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the shortest travel time from the hub to every reachable location."""
    return network.find_fastest_routes(input_models(spark, data_dir)("stg_deliveries"))
