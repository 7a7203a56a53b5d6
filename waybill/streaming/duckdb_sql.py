"""DuckDB batch queries that compute the expected final result of each stream for the tests."""

from waybill.plans.duckdb_sql import (
    CLEAN_DELIVERY,
    CLEAN_EVENT,
    DELIVERY_COLUMNS,
    EVENT_COLUMNS,
    FINAL_STATUSES,
    LANDINGS,
    MEASURES,
    MODELS,
    OUTCOME_COUNTS,
    RECORD_RUN_CTES,
    file_run_ctes,
    upsert_sql,
    latest_per_key_sql,
    seconds,
    stored_count,
)

_USABLE_EVENTS = f"""(
    from (select {CLEAN_EVENT} from delivery_events)
    where event_id is not null and delivery_id is not null and event_timestamp is not null)"""

STREAM_RAW_ZONE_GATE = (
    f"with {LANDINGS} select file_id, path, code, actual_count from judged_files"
)

STREAM_TRANSFORM_RUNS = f"""
with {LANDINGS}, {file_run_ctes("run_", "current_files")},
runs as (
    select depot_id, extraction_date, count(*)::int as files_present,
        case when count(*) < 5 then 'WAITING' when bool_and(code = 'PASS') then 'PROCESSED'
             else 'REJECTED' end as state
    from current_files group by depot_id, extraction_date)
select *, {stored_count("run_kept_deliveries")} as delivery_count,
    {stored_count("run_kept_events")} as event_count
from runs r"""

STREAM_DEDUP_EVENTS = f"select distinct {EVENT_COLUMNS} from {_USABLE_EVENTS}"

STREAM_MERGE_DELIVERIES = f"""
with {RECORD_RUN_CTES},
accepted_records as (select {CLEAN_DELIVERY} from judged_deliveries where accepted)
select {DELIVERY_COLUMNS}, record_seq
from ({upsert_sql("staged_deliveries", "accepted_records", "delivery_id", "record_seq desc")})"""

STREAM_DAILY_METRICS = f"""
with latest as (select {CLEAN_DELIVERY} from ({latest_per_key_sql("deliveries", "delivery_id")}))
select delivery_day, {OUTCOME_COUNTS}
from (select *, {MEASURES} from latest where delivery_id is not null) group by all"""

STREAM_DELIVERY_STATUS = f"""
select delivery_id, event_id as last_event_id, event_timestamp as last_event_time, location_id,
    status, min(event_timestamp) over (partition by delivery_id) as first_event_time,
    coalesce(status in {FINAL_STATUSES}, false) as is_closed
from {_USABLE_EVENTS}
qualify row_number()
    over (partition by delivery_id order by event_timestamp desc, record_seq desc) = 1"""

STREAM_HOURLY_ZONE_EVENTS = f"""
with {MODELS}
select date_trunc('hour', event_timestamp) as hour_start, zone, count(*) as event_count,
    count(*) filter (status = 'DELIVERED') as delivered_events,
    count(*) filter (status = 'FAILED') as failed_events
from distinct_events left join dim_location using (location_id)
where event_timestamp is not null group by all"""

STREAM_LATE_ALERTS = f"""
select distinct event_id, delivery_id, driver_id, scheduled_delivery_time, event_timestamp,
    {seconds("scheduled_delivery_time", "event_timestamp")} / 60 as delay_minutes
from staged_events join staged_deliveries using (delivery_id)
where status = 'DELIVERED' and delay_minutes > 15"""

STREAM_STALLED_DELIVERIES = """
select event_id, delivery_id, status, event_timestamp as silent_since,
    lead(event_timestamp) over (partition by delivery_id order by event_timestamp, event_id)
        as resumed_at
from (select distinct * from staged_events where event_timestamp is not null)
qualify status in ('ASSIGNED', 'PICKED_UP', 'IN_TRANSIT', 'OUT_FOR_DELIVERY')
    and coalesce(resumed_at, max(event_timestamp) over ()) > silent_since + interval 180 minute"""
