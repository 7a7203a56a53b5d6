"""Independent DuckDB SQL reference queries for testing the jobs in this package."""

from waybill.plans.duckdb_sql import (
    DAILY_METRICS,
    LATE_RATE,
    MEAN_ATTEMPTS,
    MEAN_DELAY,
    MEAN_DISTANCE,
    MEAN_DURATION,
    MILLIMETRES,
    MODELS,
    OUTCOME_COUNTS,
    ZONE_DELAY_SUMMARY,
    rounded_ratio,
)

_TIMING_AGGREGATES = f"""count(*) as total_deliveries, {MEAN_DURATION} as avg_duration_minutes,
    {MEAN_DELAY} as avg_delay_minutes, {LATE_RATE} as late_rate_pct"""

DRIVER_PERFORMANCE = f"""
with {MODELS}
select driver_id, name, region, {OUTCOME_COUNTS}, {LATE_RATE} as late_rate_pct,
    {MEAN_ATTEMPTS} as avg_attempts, {MEAN_DISTANCE} as avg_distance_km
from stg_deliveries join dim_driver using (driver_id) group by all"""

VEHICLE_WORKLOAD = f"""
with {MODELS}
select vehicle_id, vehicle_type, capacity_kg, count(*) as total_deliveries,
    {rounded_ratio(f"sum({MILLIMETRES})", "1000000")} as total_distance_km,
    {MEAN_DISTANCE} as avg_distance_km, {MEAN_ATTEMPTS} as avg_attempts,
    count(*) filter (is_late) as late_deliveries, {LATE_RATE} as late_rate_pct
from stg_deliveries join dim_vehicle using (vehicle_id) group by all"""

FAILED_DELIVERY_INVESTIGATION = f"""
with {MODELS}
select delivery_id, driver_id, vehicle_id, a.city as pickup_city, a.zone as pickup_zone,
    b.city as delivery_city, b.zone as delivery_zone,
    delivery_attempts, distance_km, delay_minutes, delivery_status
from (from fact_delivery where delivery_status = 'FAILED')
left join dim_location a on a.location_id = pickup_location_id
left join dim_location b on b.location_id = delivery_location_id"""

LATE_TREND_BY_DAY = f"""
with {MODELS}
select delivery_day, count(*) as total_deliveries, count(*) filter (is_late) as late_deliveries,
    {LATE_RATE} as late_delivery_rate_pct, {MEAN_DELAY} as avg_delay_minutes
from stg_deliveries group by all"""

DISTANCE_BUCKET_PERFORMANCE = f"""
with {MODELS} select distance_bucket, {_TIMING_AGGREGATES} from stg_deliveries group by all"""

PEAK_DELIVERY_HOURS = f"""
with {MODELS} select delivery_hour, {_TIMING_AGGREGATES} from stg_deliveries group by all"""

EVENT_COUNTS_BY_TYPE = """
select event_type, status, count(*) as event_count from staged_events group by all"""

DUPLICATE_DELIVERY_KEYS = """
select delivery_id, count(*) as row_count from staged_deliveries
group by all having row_count > 1"""

# Report name -> (query, expression for source records per row, whether it counts late deliveries).
_PUBLISHED_REPORTS = {
    "daily_metrics": (DAILY_METRICS, "total_deliveries", True),
    "late_trend_by_day": (LATE_TREND_BY_DAY, "total_deliveries", True),
    "zone_delay_summary": (ZONE_DELAY_SUMMARY, "total_deliveries", True),
    "driver_performance": (DRIVER_PERFORMANCE, "total_deliveries", True),
    "vehicle_workload": (VEHICLE_WORKLOAD, "total_deliveries", True),
    "failed_delivery_investigation": (FAILED_DELIVERY_INVESTIGATION, "1", False),
    "distance_bucket_performance": (
        DISTANCE_BUCKET_PERFORMANCE,
        "total_deliveries",
        False,
    ),
    "event_counts_by_type": (EVENT_COUNTS_BY_TYPE, "event_count", False),
    "peak_delivery_hours": (PEAK_DELIVERY_HOURS, "total_deliveries", False),
    "duplicate_delivery_keys": (DUPLICATE_DELIVERY_KEYS, "row_count", False),
}

PUBLISH_REPORTS = " union all ".join(
    f"""select '{name}' as report, count(*) as report_rows,
        coalesce(sum({count_expr}), 0)::bigint as records_covered,
        {"coalesce(sum(late_deliveries), 0)" if has_late_count else "null"}::bigint as late_covered
    from ({query})"""
    for name, (query, count_expr, has_late_count) in _PUBLISHED_REPORTS.items()
)
