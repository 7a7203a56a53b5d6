"""DuckDB reference queries used to test this package's exact (non-approximate) jobs."""

from waybill.plans.duckdb_sql import (
    CLEAN_DELIVERY,
    FINAL_STATUSES,
    KNOWN_STATUSES,
    MEASURES,
    MODELS,
    latest_per_key_sql,
    seconds,
)

_SCAN_WINDOW = "partition by delivery_id order by event_timestamp, event_id"
_SCAN_ORDER_DESC = "event_timestamp desc nulls last, event_id desc"
_LATE_COUNTS = (
    "count(*) as total_deliveries, count(*) filter (is_late) as late_deliveries"
)

STATUS_TIMELINE = f"""
with {MODELS},
steps as (
    select delivery_id, unnest([1, 2, 3, 4, 5]) as step_no,
        unnest(['ASSIGNED', 'PICKED_UP', 'IN_TRANSIT', 'OUT_FOR_DELIVERY', delivery_status])
            as expected_status,
        unnest([pickup_location_id, pickup_location_id, delivery_location_id,
                delivery_location_id, delivery_location_id]) as expected_location_id
    from distinct_deliveries)
select s.*, count(event_id) as event_count, min(event_timestamp) as first_event_time,
    coalesce(bool_or(location_id = expected_location_id), false) as location_confirmed
from steps s
left join distinct_events e on e.delivery_id = s.delivery_id and status = expected_status
group by all"""

DELIVERY_MILESTONES = f"""
with {MODELS}
select delivery_id, count(*) as event_count,
    min(event_timestamp) filter (status = 'ASSIGNED') as assigned_at,
    min(event_timestamp) filter (status = 'PICKED_UP') as picked_up_at,
    min(event_timestamp) filter (status = 'IN_TRANSIT') as in_transit_at,
    min(event_timestamp) filter (status = 'OUT_FOR_DELIVERY') as out_for_delivery_at,
    max(event_timestamp) filter (status in {FINAL_STATUSES}) as closed_at,
    last(status order by event_timestamp, event_id)
        filter (status in {FINAL_STATUSES} and event_timestamp is not null) as final_status,
    {seconds("assigned_at", "closed_at")} / 60 as cycle_minutes
from distinct_events group by delivery_id"""

STATUS_RECONCILIATION = f"""
with {MODELS}
select coalesce(d.delivery_id, e.delivery_id) as delivery_id,
    case when e.delivery_id is null then 'NO_EVENTS' when d.delivery_id is null then 'NO_DELIVERY'
         when delivery_status is distinct from status then 'STATUS_MISMATCH' end as finding,
    delivery_status, event_id as last_event_id, status as last_event_status
from distinct_deliveries d
full join ({latest_per_key_sql("staged_events", "delivery_id", _SCAN_ORDER_DESC)}) e
    on e.delivery_id = d.delivery_id
where finding is not null"""

EVENT_SEQUENCE_VIOLATIONS = f"""
with {MODELS},
staged as (
    select *, coalesce(list_position(
        ['ASSIGNED', 'PICKED_UP', 'IN_TRANSIT', 'OUT_FOR_DELIVERY'], status), 5) as stage
    from distinct_events where event_timestamp is not null and status in {KNOWN_STATUSES}),
paired as (
    select *, lag(status) over w as previous_status, lag(stage, 1, 0) over w as previous_stage
    from staged window w as ({_SCAN_WINDOW}))
select event_id, delivery_id, event_timestamp, previous_status, status,
    case when status = previous_status then 'REPEATED' when previous_stage = 5 then 'AFTER_FINAL'
         when stage < previous_stage then 'BACKWARD'
         when stage > previous_stage + 1 and status != 'CANCELLED' then 'SKIPPED' end as violation
from paired where violation is not null"""

STATUS_TRANSITION_TIMES = f"""
with {MODELS},
transitions as (
    select lag(status) over w as from_status, status as to_status,
        {seconds("lag(event_timestamp) over w", "event_timestamp")} / 60 as minutes
    from distinct_events where event_timestamp is not null and status is not null
    window w as ({_SCAN_WINDOW}))
select from_status, to_status, count(*) as transition_count, avg(minutes) as avg_minutes,
    list(minutes order by minutes)[(count(*) + 1) // 2] as median_minutes,
    list(minutes order by minutes)[(9 * count(*) + 9) // 10] as p90_minutes
from transitions where from_status is not null group by from_status, to_status"""

WEEKLY_FLEET_SUMMARY = f"""
with {MODELS}
select date_trunc('week', delivery_day)::date as week_start,
    ['DETAIL', 'REGION', 'VEHICLE', 'TOTAL'][grouping(region, vehicle_type) + 1] as grain,
    region, vehicle_type, count(*) as total_deliveries,
    count(*) filter (delivery_status = 'FAILED') as failed_deliveries,
    count(*) filter (is_late) as late_deliveries,
    100 * late_deliveries / total_deliveries as late_rate_pct
from distinct_deliveries
left join dim_driver using (driver_id) left join dim_vehicle using (vehicle_id)
where delivery_day is not null group by week_start, cube (region, vehicle_type)"""

LEAST_PUNCTUAL_DRIVERS = f"""
with {MODELS},
monthly as (
    select date_trunc('month', delivery_day)::date as month_start, region, driver_id,
        {_LATE_COUNTS}, 100 * late_deliveries / total_deliveries as late_rate_pct
    from distinct_deliveries join dim_driver using (driver_id)
    where delivery_day is not null group by 1, 2, 3 having count(*) >= 10)
select month_start, region,
    (row_number() over (partition by month_start, region
        order by late_rate_pct desc, total_deliveries desc, driver_id))::int as rank_no,
    driver_id, total_deliveries, late_deliveries, late_rate_pct
from monthly qualify rank_no <= 5"""

DRIVER_TENURE_PERFORMANCE = f"""
with {MODELS}
select case when tenure < 0 then 'before_hire' when tenure < 30 then '0-29'
            when tenure < 180 then '30-179' when tenure < 365 then '180-364'
            when tenure >= 365 then '365+' else 'unknown' end as tenure_band,
    count(distinct driver_id) as driver_count, count(*) as total_deliveries,
    count(*) filter (delivery_status = 'FAILED') as failed_deliveries,
    count(*) filter (delivery_status = 'DELIVERED' and delivery_attempts = 1)
        as first_attempt_deliveries,
    count(*) filter (is_late) as late_deliveries
from (select *, delivery_day - hire_date as tenure
      from distinct_deliveries left join dim_driver using (driver_id))
group by all"""

VEHICLE_DOUBLE_BOOKINGS = """
with bookings as (
    select distinct delivery_id, vehicle_id, driver_id,
        date_trunc('second', scheduled_pickup_time) as starts,
        date_trunc('second', scheduled_delivery_time) as ends
    from staged_deliveries where delivery_status is distinct from 'CANCELLED' and ends > starts)
select vehicle_id, a.delivery_id as delivery_id_a, b.delivery_id as delivery_id_b,
    date_diff('second', greatest(a.starts, b.starts), least(a.ends, b.ends)) as overlap_seconds
from bookings a join bookings b using (vehicle_id)
where a.delivery_id < b.delivery_id and a.driver_id != b.driver_id
  and a.starts < b.ends and b.starts < a.ends"""

DRIVER_SHIFTS = """
with trips as (
    select distinct delivery_id, driver_id, date_trunc('second', actual_pickup_time) as starts,
        date_trunc('second', actual_delivery_time) as ends
    from staged_deliveries where driver_id is not null and ends > starts),
reached as (
    select *, max(ends) over (partition by driver_id order by starts, delivery_id
        rows between unbounded preceding and 1 preceding) as reach from trips),
numbered as (
    select *, count(*) filter (starts > reach + interval 4 hour)
        over (partition by driver_id order by starts, delivery_id) as shift_no from reached)
select driver_id, min(starts) as shift_start, max(ends) as shift_end, count(*) as trip_count,
    sum(greatest(0, date_diff('second', greatest(starts, reach), ends)))::bigint as busy_seconds,
    date_diff('second', shift_start, shift_end) - busy_seconds as idle_seconds
from numbered group by driver_id, shift_no"""

KNOCK_ON_DELAY_CHAINS = f"""
with {MODELS},
flagged as (
    select *, row_number() over w as place,
        coalesce(lag(actual_delivery_time) over w > scheduled_pickup_time, false) as held_up
    from distinct_deliveries
    where driver_id is not null and delivery_day is not null and actual_delivery_time is not null
    window w as (partition by driver_id order by scheduled_pickup_time, delivery_id)),
chained as (
    select *, count(*) filter (not held_up) over (partition by driver_id order by place) as chain_no
    from flagged)
select arg_min(delivery_id, place) as root_delivery_id, driver_id,
    arg_max(delivery_id, place) as last_delivery_id, count(*) - 1 as held_up_deliveries,
    count(*) filter (held_up and is_late) as late_held_up
from chained group by driver_id, chain_no having count(*) > 1"""

LANE_DELAY_ATTRIBUTION = f"""
with {MODELS},
trips as (
    select *, {seconds("scheduled_pickup_time", "actual_pickup_time")} as waited,
        {seconds("scheduled_delivery_time", "actual_delivery_time")} - waited as overrun
    from distinct_deliveries where overrun is not null)
select a.zone as pickup_zone, b.zone as delivery_zone, {_LATE_COUNTS},
    count(*) filter (is_late and waited >= overrun) as late_by_pickup,
    count(*) filter (is_late and waited < overrun) as late_by_transit,
    avg(waited) / 60 as avg_pickup_delay_minutes, avg(overrun) / 60 as avg_overrun_minutes
from trips
left join dim_location a on a.location_id = pickup_location_id
left join dim_location b on b.location_id = delivery_location_id group by all"""

ZONE_ROLLING_LATE_RATE = f"""
with {MODELS},
zoned as (
    from distinct_deliveries left join dim_location on location_id = delivery_location_id
    where delivery_day is not null),
grid as (
    select zone, unnest((select list(date_day) from calendar)) as delivery_day
    from (select distinct zone from zoned)),
daily as (
    select g.zone, g.delivery_day, count(delivery_id) as total_deliveries,
        count(*) filter (is_late) as late_deliveries
    from grid g
    left join zoned z on z.zone is not distinct from g.zone and z.delivery_day = g.delivery_day
    group by all),
weekly as (
    select *, (sum(total_deliveries) over w)::bigint as total_7d,
        (sum(late_deliveries) over w)::bigint as late_7d,
        100 * late_7d / nullif(total_7d, 0) as late_rate_7d_pct
    from daily window w as (partition by zone order by delivery_day rows 6 preceding))
select *, lag(late_rate_7d_pct, 7) over (partition by zone order by delivery_day) prior_rate_7d_pct
from weekly"""

ZONE_METRICS_AS_OF = f"""
with {MODELS},
latest as (select {CLEAN_DELIVERY} from ({latest_per_key_sql("deliveries", "delivery_id")})),
dated as (
    select *, {MEASURES} from latest where delivery_id is not null and delivery_day is not null),
zoned as (
    select *, (select zone from locations l
               where l.location_id = d.delivery_location_id and l.extraction_date <= d.delivery_day
               order by l.extraction_date desc, l.record_seq desc limit 1) as zone_then
    from dated d)
select zone_then, zone as zone_now, {_LATE_COUNTS}
from zoned left join dim_location on location_id = delivery_location_id group by all"""

_POINTS_CTE = """
points as (
    select location_id, [cos(radians(latitude)) * cos(radians(longitude)),
        cos(radians(latitude)) * sin(radians(longitude)), sin(radians(latitude))] as xyz
    from dim_location where abs(latitude) <= 90 and abs(longitude) <= 180)"""


def _great_circle_km(start: str, end: str) -> str:
    """Return SQL for the great-circle distance in km via chord length; 0 if a point is null."""
    return f"2 * 6371 * asin(least(1, coalesce(list_distance({start}.xyz, {end}.xyz), 0) / 2))"


DISTANCE_PLAUSIBILITY = f"""
with {MODELS}, {_POINTS_CTE}
select delivery_id, distance_km, {_great_circle_km("a", "b")} as straight_km,
    case when distance_km < straight_km - 0.5 then 'TOO_SHORT'
         when distance_km > 3 * straight_km + 2 then 'TOO_LONG' end as finding
from distinct_deliveries
join points a on a.location_id = pickup_location_id
join points b on b.location_id = delivery_location_id
where finding is not null"""

VEHICLE_EMPTY_RUNNING = f"""
with {MODELS}, {_POINTS_CTE},
trips as (
    select *, lag(delivery_location_id) over (
        partition by vehicle_id, actual_pickup_time::date order by actual_pickup_time, delivery_id
    ) as came_from
    from distinct_deliveries where vehicle_id is not null and actual_pickup_time is not null)
select vehicle_id, count(*) as trip_count, sum({_great_circle_km("b", "c")}) as loaded_km,
    sum({_great_circle_km("a", "b")}) as empty_km,
    100 * empty_km / nullif(empty_km + loaded_km, 0) as empty_share_pct
from trips
left join points a on a.location_id = came_from
left join points b on b.location_id = pickup_location_id
left join points c on c.location_id = delivery_location_id
group by vehicle_id"""

ZONE_OVERDUE_BACKLOG = f"""
with {MODELS},
spans as (
    select zone, scheduled_delivery_time::date as due,
        coalesce(actual_delivery_time::date,
                 (select min(event_timestamp)::date from staged_events e
                  where e.delivery_id = d.delivery_id and status in {FINAL_STATUSES}),
                 if(delivery_status in {FINAL_STATUSES}, due, 'infinity'::date)) as closed
    from distinct_deliveries d left join dim_location on location_id = delivery_location_id),
left_over as (from spans where closed > due),
ends as (
    select zone, min(due) as first_day,
        (select max(if(isfinite(closed), closed, due)) from left_over) as last_day
    from left_over group by zone),
days as (
    select zone, unnest(generate_series(first_day, last_day, interval 1 day))::date as day
    from ends)
select days.zone, day, count(*) filter (due = day) as newly_overdue,
    count(*) filter (closed = day) as cleared,
    count(*) filter (due <= day and day < closed) as backlog
from days join left_over on left_over.zone is not distinct from days.zone
group by all"""

LOCATION_PEAK_LOAD = f"""
with {MODELS},
changes as (
    select pickup_location_id, unnest([actual_pickup_time, actual_delivery_time]) as instant,
        unnest([1, -1]) as step
    from distinct_deliveries
    where pickup_location_id is not null and actual_delivery_time > actual_pickup_time),
levels as (
    select *, sum(step) over (partition by pickup_location_id order by instant) as level
    from changes)
select pickup_location_id, count(*) // 2 as total_deliveries, max(level)::bigint as peak_open,
    first(instant order by level desc, instant) as peak_time
from levels group by all"""

FLEET_SHARING_POOLS = """
with recursive uses as (
    select distinct driver_id, vehicle_id from staged_deliveries
    where driver_id is not null and vehicle_id is not null),
links as (
    select 'D' || driver_id as here, 'V' || vehicle_id as there from uses
    union all select 'V' || vehicle_id, 'D' || driver_id from uses),
labels (member, pool_id) using key (member) as (
    select distinct 'D' || driver_id, driver_id from uses
    union all
    select there, min(l.pool_id) from labels l join links on here = l.member
    left join recurring.labels known on known.member = there
    where known.pool_id is null or l.pool_id < known.pool_id group by there)
select if(member[1] = 'D', 'DRIVER', 'VEHICLE') as member_type, member[2:] as member_id, pool_id,
    count(*) filter (member[1] = 'D') over (partition by pool_id) as pool_drivers,
    count(*) filter (member[1] = 'V') over (partition by pool_id) as pool_vehicles
from labels"""

_RANK_ITERATIONS = "".join(f""",
rank_{step + 1} as materialized (
    select n.location_id, n.inbound_deliveries, n.outbound_deliveries,
        0.15 / size + 0.85 * (coalesce(received, 0) + (
            select coalesce(sum(flow_rank), 0) from rank_{step} where outbound_deliveries = 0
        ) / size) as flow_rank
    from nodes n left join (
        select target, sum(flow_rank / outbound_deliveries) as received
        from moves join rank_{step} on location_id = source group by target
    ) on target = n.location_id)""" for step in range(10))

LOCATION_FLOW_RANK = f"""
with moves as (
    select distinct delivery_id, pickup_location_id as source, delivery_location_id as target
    from staged_deliveries where source != target),
nodes as (
    select location_id, count(*) filter (inbound) as inbound_deliveries,
        count(*) filter (not inbound) as outbound_deliveries, count(*) over () as size
    from (select unnest([source, target]) location_id, unnest([false, true]) inbound from moves)
    group by location_id),
rank_0 as (select *, 1 / size as flow_rank from nodes){_RANK_ITERATIONS}
select location_id, flow_rank, inbound_deliveries, outbound_deliveries from rank_10"""
