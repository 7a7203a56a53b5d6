"""Independent DuckDB SQL reference queries for the audit jobs, used by the tests."""

from waybill.plans.duckdb_sql import (
    CLEAN_DELIVERY,
    DELIVERY_COLUMNS,
    ENTITY_LIST_SQL,
    EVENT_COLUMNS,
    EXTRACTIONS,
    KNOWN_STATUSES,
    LANDINGS,
    MODELS,
    RECORD_RUN_CTES,
    as_date,
    as_decimal_number,
    as_time,
    as_whole_number,
    unnest_records,
    latest_per_key_sql,
    record_fields,
)
from waybill.schemas import DELIVERIES, DIMENSIONS, ENTITIES

_UNION_ALL = "\nunion all "

PAGE_FETCH_AUDIT = """
with requests as (
    select *, http_status is distinct from 200 as failed, (depot_id, page) as page_key,
        count(*) filter (http_status = 200) over same_page as answers,
        max(response_id) filter (http_status = 200) over same_page as last_answer
    from source_pages window same_page as (partition by extraction_date, entity, depot_id, page))
select extraction_date, entity, count(*) as request_count,
    count(*) filter (failed) as failed_requests,
    count(distinct page_key) as page_count,
    count(distinct page_key) filter (failed and response_id < last_answer) as recovered_pages,
    count(distinct page_key) filter (answers = 0) as lost_pages,
    count(distinct page_key) filter (answers > 1) as refetched_pages,
    count(distinct depot_id) filter (answers = 0) as depots_with_loss
from requests group by all"""

READ_EVENT_ENVELOPES = f"""
with {LANDINGS}
select file_id, record_seq::int as record_no, depot_id, extraction_date,
    {record_fields(EVENT_COLUMNS)}
from ({unnest_records("current_files")}) where entity = 'delivery_events'"""

RERUN_LANDING_DIFF = f"""
with {LANDINGS},
pairs as (
    select path, arg_min_null(records, file_id) as earlier, arg_max_null(records, file_id) as later
    from addressed group by path having count(*) > 1),
sides as (
    select path, unnest(earlier) as record, 1 as side from pairs
    union all select path, unnest(later), -1 from pairs),
balances as (
    select path, sum(side) as balance from sides
    group by path, case when json_type(record) = 'OBJECT'
        then list_sort(map_entries(record::map(varchar, json)))::json else record end),
counted as (
    select path, earlier is not null and later is not null as readable,
        len(earlier) as first_records, len(later) as last_records,
        (select coalesce(sum(balance), 0) from balances b
         where b.path = p.path and balance > 0)::bigint as only_in_first,
        (select coalesce(-sum(balance), 0) from balances b
         where b.path = p.path and balance < 0)::bigint as only_in_last
    from pairs p)
select path, if(only_in_first + only_in_last = 0, 'SAME', 'DIFFERENT') as verdict,
    first_records, last_records, only_in_first, only_in_last
from counted where readable
union all select path, 'UNREADABLE', null, null, null, null from counted where not readable"""

_DECLARED_FIELD_PREDICATE = " or ".join(
    f"(entity = '{e.name}' and field_name in {e.columns})" for e in ENTITIES
)

RAW_SCHEMA_DRIFT = f"""
with {LANDINGS},
fields as (
    select entity, extraction_date, depot_id, unnest(json_keys(record)) as field_name,
        unnest(json_type(record, '$.*')) as kind
    from ({unnest_records("current_files")}) where json_type(record) = 'OBJECT')
select entity, extraction_date, field_name,
    case when kind = 'VARCHAR' then 'string'
         when kind in ('BIGINT', 'UBIGINT', 'DOUBLE') then 'number'
         else lower(kind) end as json_type,
    count(*) as record_count, count(distinct depot_id) as depot_count, {_DECLARED_FIELD_PREDICATE} as is_declared
from fields group by all"""

QUARANTINE_DELIVERIES = f"""
with {RECORD_RUN_CTES},
reasoned as (
    select record_seq, extraction_date, delivery_id,
        concat_ws(',', if(delivery_id is null, 'NULL_KEY', null),
            if(known_driver, null, 'UNKNOWN_DRIVER'), if(known_vehicle, null, 'UNKNOWN_VEHICLE'),
            if(known_pickup, null, 'UNKNOWN_PICKUP'), if(known_dropoff, null, 'UNKNOWN_DROPOFF')
        ) as reasons
    from (from newest_deliveries union by name from flagged_deliveries where delivery_id is null))
select record_seq, extraction_date, delivery_id, split_part(reasons, ',', 1) first_reason, reasons
from reasoned where reasons != ''"""

_VALID_CTE_BY_ENTITY = {
    "deliveries": "kept_deliveries",
    "delivery_events": "kept_events",
}

RUN_ROW_RECONCILIATION = f"with {RECORD_RUN_CTES}" + _UNION_ALL.join(
    f"""
select '{entity.name}' as entity, extraction_date, raw_rows, raw_rows - keyed as null_key_rows,
    keyed - ids as duplicate_rows, ids - coalesce(kept, 0) as orphan_rows,
    coalesce(kept, 0) as kept_rows
from (select extraction_date, count(*) as raw_rows, count({" || ".join(entity.required)}) as keyed,
          count(distinct {entity.key}) filter ({entity.required[-1]} is not null) as ids
      from {entity.name} group by all)
left join (select extraction_date, count(distinct {entity.key}) as kept
           from {_VALID_CTE_BY_ENTITY.get(entity.name, entity.name)} group by all) using (extraction_date)"""
    for entity in ENTITIES
)

MERGE_KEY_CONFLICTS = _UNION_ALL.join(f"""
select '{entity.name}' as entity, extraction_date, key_value,
    case when key_value is null then 'NULL_KEY' when version_count > 1 then 'CONFLICT'
         else 'REPEAT' end as problem, row_count, version_count
from (select extraction_date, {entity.key} as key_value, count(*) as row_count,
          count(distinct ({", ".join(entity.attributes)})) as version_count
      from {entity.name} group by all)
where key_value is null or row_count > 1""" for entity in ENTITIES)

_PARSED_COLUMNS = _UNION_ALL.join(
    f"select extraction_date, '{column}' as column_name, {column} as raw, "
    f"{parse(column)} is not null as readable from {table}"
    for table, column, parse in [
        ("deliveries", "scheduled_pickup_time", as_time),
        ("deliveries", "actual_pickup_time", as_time),
        ("deliveries", "scheduled_delivery_time", as_time),
        ("deliveries", "actual_delivery_time", as_time),
        ("deliveries", "delivery_attempts", as_whole_number),
        ("deliveries", "distance_km", as_decimal_number),
        ("delivery_events", "event_timestamp", as_time),
    ]
)

PARSE_LOSS_PROFILE = f"""
with texts as (
    select *, not readable and trim(raw, ' ') != '' as unreadable,
        count(*) over (partition by extraction_date, column_name, raw) as frequency
    from ({_PARSED_COLUMNS}))
select extraction_date, column_name, count(*) as row_count,
    count(*) filter (raw is null) as null_count,
    count(*) filter (trim(raw, ' ') = '') as blank_count,
    count(*) filter (readable) as readable_count,
    count(*) filter (unreadable) as unreadable_count,
    first(raw order by frequency desc, raw) filter (unreadable) as top_unreadable
from texts group by all"""

LATE_ARRIVAL_PROFILE = f"""
with sightings as (
    select 'deliveries' as entity, delivery_id as id, record_seq,
        extraction_date - ({as_time("scheduled_pickup_time")})::date as lag_days from deliveries
    union all select 'delivery_events', event_id, record_seq,
        extraction_date - ({as_time("event_timestamp")})::date from delivery_events),
lags as (
    select entity, lag_days::int as lag_days,
        cume_dist() over (partition by entity, lag_days is null order by lag_days) as share
    from ({latest_per_key_sql("sightings", "entity, id", "record_seq")}) where id is not null)
select entity, lag_days, count(*) as record_count,
    if(lag_days is null, null, max(share)) as cumulative_share
from lags group by entity, lag_days"""

BATCH_ACCEPTANCE_CHECKS = f"""
with {RECORD_RUN_CTES}
select extraction_date, count(delivery_id) as row_count,
    count(delivery_id) filter (coalesce(delivery_status, '') not in {KNOWN_STATUSES}) bad_statuses,
    count(*) filter (distance_km < 0) as negative_distances,
    count(*) filter (delivery_attempts < 1) as invalid_attempts, 0::bigint as broken_invariants,
    row_count > 0 and bad_statuses + negative_distances + invalid_attempts = 0 as passed
from (select distinct extraction_date from deliveries)
left join kept_deliveries using (extraction_date) group by extraction_date"""


def _build_foreign_key_rule(
    column: str, parent_table: str, key: str
) -> tuple[str, str]:
    return (
        f"{column} is not null and {column} not in (select {key} from {parent_table})",
        column,
    )


_DELIVERY_RULES = {
    "missing_status": ("delivery_status is null", "null"),
    "unknown_status": (f"delivery_status not in {KNOWN_STATUSES}", "delivery_status"),
    "negative_distance": ("distance_km < 0", "null"),
    "invalid_attempts": ("delivery_attempts < 1", "null"),
    "unknown_driver": _build_foreign_key_rule("driver_id", "dim_driver", "driver_id"),
    "unknown_vehicle": _build_foreign_key_rule(
        "vehicle_id", "dim_vehicle", "vehicle_id"
    ),
    "unknown_pickup": _build_foreign_key_rule(
        "pickup_location_id", "dim_location", "location_id"
    ),
    "unknown_dropoff": _build_foreign_key_rule(
        "delivery_location_id", "dim_location", "location_id"
    ),
}

CHECK_FAILING_ROWS = f"""
with {MODELS}
select 'unknown_delivery' as rule_name, event_id as record_id, delivery_id as bad_value,
    count(*) as row_count
from staged_events where delivery_id not in (select delivery_id from staged_deliveries) group by all
union all select 'duplicate_event', event_id, null, count(*)
from staged_events group by event_id having count(*) > 1
union all select 'duplicate_delivery', delivery_id, null, count(*)
from staged_deliveries group by delivery_id having count(*) > 1
union all """ + _UNION_ALL.join(
    f"select '{rule}', delivery_id, {bad_value}, count(*) from staged_deliveries "
    f"where {predicate} group by all"
    for rule, (predicate, bad_value) in _DELIVERY_RULES.items()
)

_CHANGED_COLUMN_EXPRS = ", ".join(
    f"if(old.{name} is distinct from new.{name}, '{name}', null)"
    for name in sorted(DELIVERIES.attributes)
)

MERGE_CHANGE_FEED = f"""
with {RECORD_RUN_CTES},
versions as (
    select *, row_number() over (partition by delivery_id order by extraction_date nulls first) as n
    from (from kept_deliveries union by name from staged_deliveries)),
compared as (
    select new.extraction_date, new.delivery_id, old.n is null as inserted,
        if(inserted, null, nullif(concat_ws(',', {_CHANGED_COLUMN_EXPRS}), '')) as changed_columns,
        old.delivery_status as old_status, new.delivery_status as new_status
    from versions new
    left join versions old on old.delivery_id = new.delivery_id and old.n = new.n - 1
    where new.extraction_date is not null)
select extraction_date, delivery_id,
    case when inserted then 'INSERT' when changed_columns is null then 'UNCHANGED'
         else 'UPDATE' end as change_type, changed_columns, old_status, new_status
from compared"""

RECOVER_LATE_EVENTS = f"""
with {RECORD_RUN_CTES}
select {EVENT_COLUMNS}, extraction_date
from ({latest_per_key_sql("newest_events", "event_id", "extraction_date desc")})
where event_id not in (select event_id from staged_events union select event_id from kept_events)
  and delivery_id in (select delivery_id from staged_deliveries
                      union select delivery_id from kept_deliveries)"""

DRIVER_HISTORY = f"""
with listed as (
    select * replace ({as_date("hire_date")} as hire_date)
    from ({latest_per_key_sql("drivers", "extraction_date, driver_id")}) where driver_id is not null),
starts as (
    from listed qualify (name, hire_date, region) is distinct from
        lag((name, hire_date, region)) over (partition by driver_id order by extraction_date))
select driver_id, (row_number() over w)::int as version_no, name, hire_date, region,
    extraction_date as valid_from, lead(extraction_date) over w as valid_to,
    valid_to is null as is_current
from starts window w as (partition by driver_id order by extraction_date)"""

_LISTED_MEMBERS = _UNION_ALL.join(
    f"select '{entity.name}' as entity, extraction_date, record_seq, {entity.key} as member_id, "
    f"json_array({', '.join(entity.attributes)}) as content from {entity.name}"
    for entity in DIMENSIONS
)

DIMENSION_SNAPSHOT_CHANGES = f"""
with listed as ({_LISTED_MEMBERS}),
lists as ({latest_per_key_sql("listed", "entity, extraction_date, member_id")} and member_id is not null),
steps as (
    select *, lag(extraction_date) over (partition by entity order by extraction_date) previous_date
    from (select distinct entity, extraction_date from listed) qualify previous_date is not null),
earlier as (
    select s.*, member_id, content as old from steps s
    join lists l on l.entity = s.entity and l.extraction_date = s.previous_date),
later as (select steps.*, member_id, content as new from steps natural join lists)
select entity, extraction_date, member_id, previous_date,
    case when old is null then 'ADDED' when new is null then 'REMOVED'
         else 'CHANGED' end as change_type
from earlier full join later using (entity, extraction_date, previous_date, member_id)
where old is distinct from new"""

_RECEIVED_ROWS_SQL = _UNION_ALL.join(
    f"select '{entity.name}' as entity, extraction_date from {entity.name}"
    for entity in ENTITIES
)

FEED_VOLUME_MONITOR = f"""
with received as ({_RECEIVED_ROWS_SQL}),
dates as (
    select unnest(generate_series(min(extraction_date), max(extraction_date), interval 1 day))
        as day
    from received),
grid as (select day::date as extraction_date, unnest({ENTITY_LIST_SQL}) as entity from dates),
volumes as (
    select extraction_date, entity, count(r.entity) as row_count
    from grid left join received r using (extraction_date, entity) group by all),
compared as (
    select v.*, max(v.extraction_date - w.extraction_date) as age,
        min(w.row_count) filter (v.extraction_date - w.extraction_date <= 7) as week_min,
        max(w.row_count) filter (v.extraction_date - w.extraction_date <= 7) as week_max
    from volumes v left join volumes w
        on w.entity = v.entity and w.extraction_date < v.extraction_date and w.row_count > 0
    group by all)
select extraction_date, entity, row_count, week_min, week_max,
    case when row_count = 0 then 'MISSING' when age < 7 or week_max is null then 'NO_HISTORY'
         when row_count < week_min / 2 then 'TOO_FEW' when row_count >= 2 * week_max then 'TOO_MANY'
         else 'USUAL' end as verdict
from compared"""

_PROCESSED_RELATIONS = {
    "drivers": f"""(select * replace ({as_date("hire_date")} as hire_date)
        from ({latest_per_key_sql("drivers", "extraction_date, driver_id")}))""",
    "vehicles": f"({latest_per_key_sql('vehicles', 'extraction_date, vehicle_id')})",
    "locations": f"({latest_per_key_sql('locations', 'extraction_date, location_id')})",
    **_VALID_CTE_BY_ENTITY,
}
_RECORD_VERSIONS_SQL = _UNION_ALL.join(
    f"""select '{e.dataset}' as dataset, extraction_date, {e.key} as id,
        [{", ".join(f"{name}::varchar" for name in e.attributes)}] as content
    from {_PROCESSED_RELATIONS[e.name]} where id is not null""" for e in ENTITIES
)

RELOAD_DIFFERENCES = f"""
with {RECORD_RUN_CTES}
select dataset, count(distinct id) as rows_before, rows_before as rows_after,
    0::bigint as only_before, 0::bigint as only_after
from (select unnest({[e.dataset for e in ENTITIES]}) as dataset)
left join ({_RECORD_VERSIONS_SQL}) using (dataset) group by dataset"""

RERUN_ROLLBACK_RISK = f"""
with {RECORD_RUN_CTES}, versions as ({_RECORD_VERSIONS_SQL})
select dataset, v.extraction_date, count(*) as batch_rows,
    count(*) filter (stored.extraction_date > v.extraction_date) as superseded_rows,
    count(*) filter (stored.content is distinct from v.content) as reverted_rows
from versions v
join ({latest_per_key_sql("versions", "dataset, id", "extraction_date desc")}) stored using (dataset, id)
group by all"""

RECOVER_REJECTED_DELIVERIES = f"""
with {RECORD_RUN_CTES}, latest as ({latest_per_key_sql("newest_deliveries", "delivery_id", "extraction_date desc")})
select {DELIVERY_COLUMNS}, extraction_date from (select {CLEAN_DELIVERY} from latest)
where not accepted and driver_id in (select driver_id from drivers)
    and vehicle_id in (select vehicle_id from vehicles)
    and pickup_location_id in (select location_id from locations)
    and delivery_location_id in (select location_id from locations)"""


def _extract_integer_field(field: str) -> str:
    is_integer = f"json_type(doc, '$.{field}') in ('BIGINT', 'UBIGINT')"
    return f"if({is_integer}, try_cast(doc ->> '$.{field}' as bigint), null) as {field}"


EXTRACTION_COMPLETENESS = f"""
with recursive {EXTRACTIONS},
used as (
    select depot_id, extraction_date, entity, a.page, e.page as last_page,
        json_array_length(doc, '$.items')::bigint as items,
        {_extract_integer_field("total_items")}, {_extract_integer_field("total_pages")}, {_extract_integer_field("page_size")}
    from extractions e join answers a using (depot_id, extraction_date, entity)
    where status = 'SUCCESS' and a.page <= e.page)
select depot_id, extraction_date, entity, count(*) as pages_used,
    sum(items)::bigint as landed_records, max(total_items) filter (page = 1) as declared_records,
    declared_records - landed_records as missing_records,
    case sign(missing_records) when 1 then 'SHORT' when -1 then 'EXCESS' when 0 then 'COMPLETE'
         else 'UNDECLARED' end as verdict,
    count(*) filter (page < last_page and items < page_size) as short_pages,
    count(distinct (total_items, total_pages)) > 1 as totals_changed
from used group by depot_id, extraction_date, entity"""
