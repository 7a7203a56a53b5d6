"""Independent DuckDB SQL reference queries used to test the output of this package's jobs.

The queries expect each input table to be registered as a view with the same name. The common table
expressions (CTEs) at the top are shared with the other packages' queries.
"""

KNOWN_STATUSES = (
    "('ASSIGNED', 'PICKED_UP', 'IN_TRANSIT', 'OUT_FOR_DELIVERY', "
    "'DELIVERED', 'FAILED', 'RETURNED', 'CANCELLED')"
)
FINAL_STATUSES = "('DELIVERED', 'FAILED', 'RETURNED', 'CANCELLED')"
ENTITY_LIST_SQL = (
    "['drivers', 'vehicles', 'locations', 'deliveries', 'delivery_events']"
)

DELIVERY_COLUMNS = """
    delivery_id, driver_id, vehicle_id, pickup_location_id, delivery_location_id,
    scheduled_pickup_time, actual_pickup_time, scheduled_delivery_time, actual_delivery_time,
    delivery_status, delivery_attempts, distance_km"""
EVENT_COLUMNS = (
    "event_id, delivery_id, event_timestamp, event_type, location_id, status"
)


def as_date(text: str) -> str:
    return rf"if(regexp_full_match({text}, '\d{{4}}-\d\d-\d\d'), try_cast({text} as date), null)"


def as_time(text: str) -> str:
    pattern = r"\d{4}-\d\d-\d\d[T ]([01]\d|2[0-3]):\d\d:\d\d(\.\d+)?(Z|[+-]\d\d:\d\d)?"
    with_offset = (
        rf"if(regexp_matches({text}, '(Z|[+-]\d\d:\d\d)$'), {text}, {text} || 'Z')"
    )
    utc_timestamp = f"make_timestamp(epoch_us(try_cast({with_offset} as timestamptz)))"
    return f"if(regexp_full_match({text}, '{pattern}'), {utc_timestamp}, null)"


def as_whole_number(text: str) -> str:
    return rf"if(regexp_full_match({text}, '[+-]?\d+'), try_cast({text} as int), null)"


def as_decimal_number(text: str) -> str:
    pattern = r"[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?"
    return (
        f"if(regexp_full_match({text}, '{pattern}'), try_cast({text} as double), null)"
    )


def seconds(start: str, end: str) -> str:
    return f"(epoch(date_trunc('second', {end})) - epoch(date_trunc('second', {start})))::bigint"


def rounded_ratio(numerator: str, denominator: str) -> str:
    """Build SQL that rounds an integer ratio exactly to two decimals, half away from zero."""
    dividend = f"({numerator})::hugeint"
    divisor = f"nullif({denominator}, 0)::hugeint"
    return f"(sign({dividend}) * ((200 * abs({dividend}) + {divisor}) // (2 * {divisor})))::double / 100"


def latest_per_key_sql(table: str, key: str, order_by: str = "record_seq desc") -> str:
    return f"from {table} qualify row_number() over (partition by {key} order by {order_by}) = 1"


MILLIMETRES = "round(distance_km * 1000000)::hugeint"
LATE_RATE = rounded_ratio("100 * count(*) filter (is_late)", "count(*)")
MEAN_DURATION = rounded_ratio(
    "sum(round(delivery_duration_minutes * 60))",
    "60 * count(delivery_duration_minutes)",
)
MEAN_DELAY = rounded_ratio(
    "sum(round(delay_minutes * 60))", "60 * count(delay_minutes)"
)
MEAN_ATTEMPTS = rounded_ratio("sum(delivery_attempts)", "count(delivery_attempts)")
MEAN_DISTANCE = rounded_ratio(f"sum({MILLIMETRES})", "1000000 * count(distance_km)")

OUTCOME_COUNTS = """
    count(*) as total_deliveries,
    count(*) filter (delivery_status = 'DELIVERED') as delivered_deliveries,
    count(*) filter (delivery_status = 'FAILED') as failed_deliveries,
    count(*) filter (is_late) as late_deliveries"""

MEASURES = f"""
    {seconds("actual_pickup_time", "actual_delivery_time")} / 60 as delivery_duration_minutes,
    {seconds("scheduled_delivery_time", "actual_delivery_time")} / 60 as delay_minutes,
    coalesce(delay_minutes > 15, false) as is_late,
    case when distance_km < 10 then '0-10km' when distance_km < 25 then '10-25km'
         when distance_km < 50 then '25-50km' else '50km+' end as distance_bucket,
    hour(scheduled_pickup_time)::int as delivery_hour,
    scheduled_pickup_time::date as delivery_day,
    weekofyear(scheduled_pickup_time)::int as delivery_week"""

CLEAN_DELIVERY = f"""* replace (
    {as_time("scheduled_pickup_time")} as scheduled_pickup_time,
    {as_time("actual_pickup_time")} as actual_pickup_time,
    {as_time("scheduled_delivery_time")} as scheduled_delivery_time,
    {as_time("actual_delivery_time")} as actual_delivery_time,
    upper(trim(delivery_status, ' ')) as delivery_status,
    {as_whole_number("delivery_attempts")} as delivery_attempts,
    {as_decimal_number("distance_km")} as distance_km)"""
CLEAN_EVENT = f"""* replace (
    {as_time("event_timestamp")} as event_timestamp, upper(trim(status, ' ')) as status)"""

MODELS = f"""
dim_driver as (
    select driver_id, name, {as_date("hire_date")} as hire_date, region
    from ({latest_per_key_sql("drivers", "driver_id")}) where driver_id is not null),
dim_vehicle as (
    select vehicle_id, type as vehicle_type, capacity_kg
    from ({latest_per_key_sql("vehicles", "vehicle_id")}) where vehicle_id is not null),
dim_location as (
    select location_id, city, zone, latitude, longitude
    from ({latest_per_key_sql("locations", "location_id")}) where location_id is not null),
stg_deliveries as (select *, {MEASURES} from staged_deliveries),
distinct_deliveries as (select distinct * from stg_deliveries),
distinct_events as (select distinct * from staged_events),
fact_delivery as (
    select s.* replace (d.driver_id as driver_id, v.vehicle_id as vehicle_id)
    from stg_deliveries s
    left join dim_driver d on s.driver_id = d.driver_id
    left join dim_vehicle v on s.vehicle_id = v.vehicle_id),
calendar as (
    select unnest(generate_series(first_day, last_day, interval 1 day))::date as date_day, first_day
    from (select min(delivery_day) first_day, max(delivery_day) last_day from stg_deliveries))"""


def transform_ctes(prefix: str, *run_columns: str) -> str:
    """Build CTEs that validate, deduplicate and clean records from the five prefixed relations."""
    run_key = ", ".join(run_columns)
    same_run = " and ".join(f"other.{column} = this.{column}" for column in run_columns)

    def exists_in_run(table: str, key: str, foreign_key: str) -> str:
        same_id = f"other.{key} = this.{foreign_key}"
        return f"exists (from {prefix}{table} other where {same_run} and {same_id})"

    keys_not_null = "event_id is not null and delivery_id is not null"
    events_with_keys = f"(from {prefix}delivery_events where {keys_not_null})"
    return f"""
{prefix}flagged_deliveries as (
    select *,
        {exists_in_run("drivers", "driver_id", "driver_id")} as known_driver,
        {exists_in_run("vehicles", "vehicle_id", "vehicle_id")} as known_vehicle,
        {exists_in_run("locations", "location_id", "pickup_location_id")} as known_pickup,
        {exists_in_run("locations", "location_id", "delivery_location_id")} as known_dropoff
    from {prefix}deliveries this),
{prefix}judged_deliveries as (
    select *, known_driver and known_vehicle and known_pickup and known_dropoff as accepted
    from {prefix}flagged_deliveries where delivery_id is not null),
{prefix}newest_deliveries as ({latest_per_key_sql(f"{prefix}judged_deliveries", f"{run_key}, delivery_id")}),
{prefix}kept_deliveries as (
    select {run_key}, {DELIVERY_COLUMNS}
    from (select {CLEAN_DELIVERY} from {prefix}newest_deliveries where accepted)),
{prefix}newest_events as (
    select {CLEAN_EVENT}, {exists_in_run("kept_deliveries", "delivery_id", "delivery_id")} as accepted
    from ({latest_per_key_sql(events_with_keys, f"{run_key}, event_id")}) this),
{prefix}kept_events as (
    select {run_key}, {EVENT_COLUMNS} from {prefix}newest_events where accepted)"""


RECORD_RUN_CTES = transform_ctes("", "extraction_date")

LANDINGS = f"""
addressed as (
    select file_id, path, if(json_valid(body), body, null)::json as doc,
        string_split(path, '/') as parts, parts[1] as depot_id, parts[3] as entity,
        if(len(parts) = 5 and depot_id != '' and parts[2] = 'raw' and entity in {ENTITY_LIST_SQL}
           and parts[5] = entity || '.json', {as_date("parts[4]")}, null) as extraction_date,
        if(json_type(doc, '$.records') = 'ARRAY', json_extract(doc, '$.records[*]'), null)
            as records
    from raw_files),
judged_files as (
    select *,
        case when extraction_date is null then 'BAD_PATH'
             when doc is null then 'BAD_JSON'
             when json_type(doc) != 'OBJECT' then 'NOT_OBJECT'
             when (doc ->> '$.entity') is distinct from entity then 'ENTITY_MISMATCH'
             when (doc ->> '$.extraction_date') is distinct from parts[4] then 'DATE_MISMATCH'
             when records is null then 'RECORDS_NOT_LIST'
             when len(records) = 0 then 'EMPTY'
             when json_type(doc, '$.record_count') in ('UBIGINT', 'BIGINT', 'DOUBLE')
                  and try_cast(doc ->> '$.record_count' as double) = len(records) then 'PASS'
             else 'COUNT_MISMATCH' end as code,
        if(code in ('EMPTY', 'COUNT_MISMATCH', 'PASS'), len(records), null) as actual_count
    from addressed),
landings as (from judged_files where extraction_date is not null),
current_files as ({latest_per_key_sql("landings", "path", "file_id desc")}),
first_files as ({latest_per_key_sql("landings", "path", "file_id")})"""


def unnest_records(files: str) -> str:
    """Build SQL that unnests `records` to one row per element, with a 1-based `record_seq`."""
    return f"""
    select * exclude (records), unnest(records) as record,
        generate_subscripts(records, 1) as record_seq
    from (select file_id, depot_id, extraction_date, entity, records from {files})"""


def record_fields(columns: str) -> str:
    return ", ".join(
        f"record ->> '$.{c.strip()}' as {c.strip()}" for c in columns.split(",")
    )


def file_run_ctes(prefix: str, validated_files: str) -> str:
    """Build CTEs that apply `transform_ctes` to runs whose five files all passed validation."""
    columns_by_entity = {
        "drivers": "driver_id",
        "vehicles": "vehicle_id",
        "locations": "location_id",
        "deliveries": DELIVERY_COLUMNS,
        "delivery_events": EVENT_COLUMNS,
    }
    entity_ctes = "".join(
        f"""
{prefix}{entity} as (
    select depot_id, extraction_date, record_seq, {record_fields(columns)}
    from {prefix}records where entity = '{entity}'),"""
        for entity, columns in columns_by_entity.items()
    )
    return f"""
{prefix}passed as (
    from {validated_files}
    qualify count(*) filter (code = 'PASS') over (partition by depot_id, extraction_date) = 5),
{prefix}records as ({unnest_records(f"{prefix}passed")}),{entity_ctes}
{transform_ctes(prefix, "depot_id", "extraction_date")}"""


def upsert_sql(
    target: str, source: str, key: str, order_by: str = "extraction_date desc"
) -> str:
    """Build a query for the rows of `target` after upserting `source` into it."""
    source_sql = f"select *, 0 as tier from {source}"
    target_sql = f"select *, 1 as tier from {target}"
    return latest_per_key_sql(
        f"({source_sql} union all by name {target_sql})", key, f"tier, {order_by}"
    )


def stored_count(relation: str) -> str:
    """Build a correlated subquery that counts the relation's rows for the depot run `r`."""
    return f"""(select count(*) from {relation} k
        where k.depot_id = r.depot_id and k.extraction_date = r.extraction_date)"""


def daily_mart(facts: str) -> str:
    return f"""
select delivery_day, {OUTCOME_COUNTS},
    {LATE_RATE} as late_delivery_rate_pct,
    {MEAN_DURATION} as avg_delivery_duration_minutes,
    {MEAN_DELAY} as avg_delay_minutes,
    {MEAN_ATTEMPTS} as avg_delivery_attempts,
    {MEAN_DISTANCE} as avg_distance_km
from {facts} group by delivery_day"""


def zone_mart(facts: str, locations: str = "dim_location") -> str:
    return f"""
select zone, count(*) as total_deliveries, count(*) filter (is_late) as late_deliveries,
    {LATE_RATE} as late_delivery_rate_pct,
    {MEAN_DELAY} as avg_delay_minutes,
    {MEAN_DURATION} as avg_delivery_duration_minutes,
    {MEAN_DISTANCE} as avg_distance_km
from {facts} left join {locations} on delivery_location_id = location_id group by zone"""


_LATEST_RUN_FIRST = "extraction_date desc, depot_id desc"
_MERGED_DELIVERIES = upsert_sql("staged_deliveries", "kept_deliveries", "delivery_id")

# Paginate sequentially with a recursive CTE, as a client of the source would.
EXTRACTIONS = f"""
answers as (
    select depot_id, extraction_date, entity, page, if(json_valid(body), body, null)::json as doc,
        coalesce(json_type(doc, '$.items') = 'ARRAY'
                 and json_type(doc, '$.total_pages') in ('BIGINT', 'UBIGINT'), false) as sound
    from ({latest_per_key_sql("(from source_pages where http_status = 200)",
                  "depot_id, extraction_date, entity, page", "response_id desc")})),
walk as (
    select depot_id, extraction_date, unnest({ENTITY_LIST_SQL}) as entity, 0 as page,
        'OPEN' as status, []::json[] as records
    from (select distinct depot_id, extraction_date from source_pages)
    union all
    select w.depot_id, w.extraction_date, w.entity, w.page + 1,
        case when a.page is null then 'MISSING_PAGE' when not a.sound then 'BAD_PAGE'
             when (a.doc ->> '$.total_pages')::bigint <= a.page then 'SUCCESS' else 'OPEN' end,
        list_concat(w.records, json_extract(a.doc, '$.items[*]'))
    from walk w left join answers a
        on a.depot_id = w.depot_id and a.extraction_date = w.extraction_date
        and a.entity = w.entity and a.page = w.page + 1
    where w.status = 'OPEN'),
extractions as (from walk where status != 'OPEN')"""

EXTRACT_TO_RAW_ZONE = f"""
with recursive {EXTRACTIONS}
select depot_id, extraction_date, entity, status,
    if(status = 'SUCCESS', len(records), null) as record_count,
    if(status = 'SUCCESS',
       concat_ws('/', folder, 'raw', entity, extraction_date, entity || '.json'), null) as path
from (
    select *, if(depot_id in ('', '.', '..') or contains(depot_id, '/'),
                 '_escaped/x' || hex(depot_id), depot_id) as folder
    from extractions)"""

VALIDATE_RAW_ZONE = f"""
with {LANDINGS},
expected as (
    select *, unnest({ENTITY_LIST_SQL}) as entity
    from (select distinct depot_id, extraction_date from landings))
select depot_id, extraction_date, entity, coalesce(f.code, 'MISSING') as code, actual_count,
    count(*) filter (f.code = 'PASS') over run = 5 as run_passed,
    if(run_passed, sum(actual_count) over run, null)::bigint as run_records
from expected left join current_files f using (depot_id, extraction_date, entity)
window run as (partition by depot_id, extraction_date)"""

TRANSFORM_RAW_ZONE = f"""
with {LANDINGS}, {file_run_ctes("run_", "current_files")}
select *, {MEASURES},
    (select count(*) from run_kept_events e
     where e.depot_id = d.depot_id and e.extraction_date = d.extraction_date
       and e.delivery_id = d.delivery_id) as event_count
from run_kept_deliveries d"""

TRANSFORM_DELIVERIES = (
    f"with {RECORD_RUN_CTES} select *, {MEASURES} from kept_deliveries"
)

TRANSFORM_DELIVERY_EVENTS = f"with {RECORD_RUN_CTES} select * from kept_events"

RERUN_REPLACES_OUTPUT = f"""
with {LANDINGS}, {file_run_ctes("first_", "first_files")}, {file_run_ctes("last_", "current_files")},
runs as (
    select depot_id, extraction_date, count(*) > count(distinct path) as rerun
    from landings group by all),
counted as (
    select depot_id, extraction_date,
        case when not rerun then 'NOT_RERUN' when {stored_count("last_passed")} > 0 then 'REPLACED'
             else 'RERUN_REJECTED' end as outcome,
        {stored_count("first_kept_deliveries")} as first_deliveries,
        {stored_count("first_kept_events")} as first_events,
        {stored_count("last_kept_deliveries")} as final_deliveries,
        {stored_count("last_kept_events")} as final_events
    from runs r)
select * replace (
    if(outcome = 'REPLACED', final_deliveries, first_deliveries) as final_deliveries,
    if(outcome = 'REPLACED', final_events, first_events) as final_events)
from counted"""

LOAD_STAGING_TABLES = f"""
with {RECORD_RUN_CTES},
sent as (
    select 'dim_driver' as dataset, extraction_date, driver_id as id from drivers
    union select 'dim_vehicle', extraction_date, vehicle_id from vehicles
    union select 'dim_location', extraction_date, location_id from locations
    union select 'fact_delivery', extraction_date, delivery_id from kept_deliveries
    union select 'fact_delivery_event', extraction_date, event_id from kept_events),
arrivals as (
    select dataset, id, min(extraction_date) as since
    from (from sent where id is not null
          union select 'fact_delivery', '-infinity'::date, delivery_id from staged_deliveries
          union select 'fact_delivery_event', '-infinity'::date, event_id from staged_events)
    group by all),
grid as (
    select extraction_date, unnest(['dim_driver', 'dim_vehicle', 'dim_location',
                                    'fact_delivery', 'fact_delivery_event']) as dataset
    from (select extraction_date from sent union select extraction_date from deliveries
          union select extraction_date from delivery_events)),
counted as (
    select *,
        (select count(id) from sent s
         where s.dataset = g.dataset and s.extraction_date = g.extraction_date) as rows_loaded,
        (select count(*) from arrivals a
         where a.dataset = g.dataset and since = g.extraction_date) as rows_inserted,
        (select count(*) from arrivals a
         where a.dataset = g.dataset and since <= g.extraction_date) as table_rows
    from grid g)
select extraction_date, dataset, if(rows_loaded > 0, 'MERGED', 'SKIPPED') as status,
    rows_loaded, rows_inserted, rows_loaded - rows_inserted as rows_updated, table_rows
from counted"""

MERGE_DELIVERIES = f"""
with {RECORD_RUN_CTES}
select {DELIVERY_COLUMNS}, scheduled_pickup_time::date as delivery_day, extraction_date
from ({_MERGED_DELIVERIES})"""

MERGE_DELIVERY_EVENTS = f"""
with {RECORD_RUN_CTES}
select {EVENT_COLUMNS}, extraction_date
from ({upsert_sql("staged_events", "kept_events", "event_id")})"""

MERGE_ASSIGNMENT_KEYS = """
with pairs as (
    select null as sent_on, driver_id, vehicle_id from staged_deliveries
    union select extraction_date, driver_id, vehicle_id from deliveries)
select distinct driver_id, vehicle_id from pairs
where driver_id is not null and vehicle_id is not null
union all
select driver_id, vehicle_id from pairs where driver_id is null or vehicle_id is null"""


def _extract_field_ignore_case(name: str) -> str:
    matched_key = (
        f"list_filter(json_keys(record), lambda key: lower(key) = '{name}')[-1]"
    )
    return f"json_extract_string(record, '$.' || {matched_key}) as {name}"


TYPED_LOAD_BY_NAME = f"""
with {LANDINGS}
select * replace ({as_date("hire_date")} as hire_date) from (
    select depot_id, extraction_date, record_seq::int as record_no,
        {", ".join(map(_extract_field_ignore_case, ["driver_id", "name", "hire_date", "region"]))}
    from ({unnest_records("current_files")}) where entity = 'drivers')"""

DIM_DRIVER = f"with {MODELS} select * from dim_driver"
DIM_VEHICLE = f"with {MODELS} select * from dim_vehicle"
DIM_LOCATION = f"with {MODELS} select * from dim_location"
FACT_DELIVERY = f"with {MODELS} select * from fact_delivery"
FACT_DELIVERY_EVENT = f"select {EVENT_COLUMNS} from staged_events"
DAILY_METRICS = f"with {MODELS} {daily_mart('stg_deliveries')}"
ZONE_DELAY_SUMMARY = f"with {MODELS} {zone_mart('stg_deliveries')}"

DIM_DATE = f"""
with {MODELS}
select date_day, year(date_day)::int as year, month(date_day)::int as month,
    day(date_day)::int as day, isodow(date_day)::int as day_of_week,
    weekofyear(date_day)::int as week_of_year, dayofyear(date_day)::int as day_of_year,
    isodow(date_day) <= 5 as is_weekday
from calendar where date_day < first_day + 365"""

# Model name -> (relation containing its rows, key column).
_KEYED_MODELS = {
    "stg_drivers": ("dim_driver", "driver_id"),
    "stg_vehicles": ("dim_vehicle", "vehicle_id"),
    "stg_locations": ("dim_location", "location_id"),
    "stg_deliveries": ("stg_deliveries", "delivery_id"),
    "stg_delivery_events": ("staged_events", "event_id"),
    "dim_driver": ("dim_driver", "driver_id"),
    "dim_vehicle": ("dim_vehicle", "vehicle_id"),
    "dim_location": ("dim_location", "location_id"),
    "fact_delivery": ("fact_delivery", "delivery_id"),
    "fact_delivery_event": ("staged_events", "event_id"),
}
_ALL_MODELS = _KEYED_MODELS | {
    "dim_date": ("(from calendar where date_day < first_day + 365)", "date_day"),
    "daily_metrics": (f"({daily_mart('fact_delivery')})", "delivery_day"),
    "zone_delay_summary": (f"({zone_mart('fact_delivery')})", "zone"),
}

BUILD_STAR_SCHEMA = f"with {MODELS}\n" + "\nunion all ".join(
    f"select '{model}' as model, count(*) as row_count, count(distinct {key}) as key_count "
    f"from {relation}"
    for model, (relation, key) in _ALL_MODELS.items()
)


def _check(model: str, name: str, column: str, failure_condition: str) -> str:
    return f"""
select '{model}' as model, '{name}' as check_name, '{column}' as column_name, count(*) as failures,
    if(count(*) > 0, 'FAIL', 'PASS') as status
from (select {column} from {_ALL_MODELS[model][0]} where {failure_condition})"""


def _not_null(model: str, column: str) -> str:
    return _check(model, "not_null", column, f"{column} is null")


def _unique(model: str, column: str) -> str:
    return _check(
        model, "unique", column, f"{column} is not null group by 1 having count(*) > 1"
    )


def _relationship(model: str, column: str, parent: str) -> str:
    relation, key = _ALL_MODELS[parent]
    is_orphan = (
        f"{column} is not null and {column} not in (select {key} from {relation})"
    )
    return _check(model, "relationships", column, is_orphan)


_CHECKS = [
    *(_not_null(model, key) for model, (_, key) in _KEYED_MODELS.items()),
    *(_unique(model, key) for model, (_, key) in _KEYED_MODELS.items()),
    _not_null("stg_deliveries", "delivery_status"),
    _not_null("stg_delivery_events", "delivery_id"),
    _not_null("fact_delivery_event", "delivery_id"),
    _check(
        "stg_deliveries",
        "accepted_values",
        "delivery_status",
        f"delivery_status not in {KNOWN_STATUSES} group by 1",
    ),
    _relationship("stg_delivery_events", "delivery_id", "stg_deliveries"),
    _relationship("fact_delivery_event", "delivery_id", "fact_delivery"),
    _relationship("fact_delivery", "driver_id", "dim_driver"),
    _relationship("fact_delivery", "vehicle_id", "dim_vehicle"),
    _relationship("fact_delivery", "pickup_location_id", "dim_location"),
    _relationship("fact_delivery", "delivery_location_id", "dim_location"),
    _check("fact_delivery", "late_flag", "is_late", "is_late != (delay_minutes > 15)"),
    _check("fact_delivery", "non_negative", "distance_km", "distance_km < 0"),
    _check(
        "fact_delivery", "valid_attempts", "delivery_attempts", "delivery_attempts < 1"
    ),
    _check(
        "daily_metrics",
        "valid_rate",
        "late_delivery_rate_pct",
        "late_delivery_rate_pct not between 0 and 100",
    ),
]
RUN_DATA_CHECKS = f"with {MODELS}" + "\nunion all".join(_CHECKS)

INCREMENTAL_DAILY_METRICS = f"""
with {RECORD_RUN_CTES},
facts as (select *, {MEASURES} from ({_MERGED_DELIVERIES})),
touched as (
    select delivery_day from facts where tier = 0
    union select scheduled_pickup_time::date from staged_deliveries
    where delivery_id in (select delivery_id from kept_deliveries))
select *, exists (from touched t where t.delivery_day is not distinct from m.delivery_day) refreshed
from ({daily_mart("facts")}) m"""

_LOADED_LOCATIONS = latest_per_key_sql(
    "locations", "location_id", "extraction_date desc, record_seq desc"
)

BACKFILL_RUN_DATES = f"""
with {MODELS}, {RECORD_RUN_CTES}, facts as (select *, {MEASURES} from ({_MERGED_DELIVERIES}))
{zone_mart("facts", f"({_LOADED_LOCATIONS})")}"""

_DELIVERIES_AFTER_RUNS = upsert_sql(
    "staged_deliveries", "run_kept_deliveries", "delivery_id", _LATEST_RUN_FIRST
)

DAILY_RUN_END_TO_END = f"""
with recursive {EXTRACTIONS},
envelopes as (
    select *, 0 as file_id, 'PASS' as code
    from extractions where status = 'SUCCESS' and len(records) > 0),
{file_run_ctes("run_", "envelopes")},
facts as (select *, {MEASURES} from ({_DELIVERIES_AFTER_RUNS}))
{daily_mart("facts")}"""

DAILY_RUN_RESTART = f"""
with {LANDINGS}, {file_run_ctes("run_", "current_files")},
final_events as ({upsert_sql("staged_events", "run_kept_events", "event_id", _LATEST_RUN_FIRST)})
select delivery_id, extraction_date, delivery_status, actual_delivery_time,
    (select count(*) from final_events e where e.delivery_id = d.delivery_id) as event_count
from ({_DELIVERIES_AFTER_RUNS}) d"""

# Dataset name -> (key column, status expression, batch relation, initial table contents).
_DATASETS = {
    "dim_driver": ("driver_id", "null", "drivers", "(from drivers limit 0)"),
    "dim_vehicle": ("vehicle_id", "null", "vehicles", "(from vehicles limit 0)"),
    "dim_location": ("location_id", "null", "locations", "(from locations limit 0)"),
    "fact_delivery": (
        "delivery_id",
        "delivery_status",
        "kept_deliveries",
        "staged_deliveries",
    ),
    "fact_delivery_event": ("event_id", "status", "kept_events", "staged_events"),
}
_ALL_VERSIONS = " union all ".join(
    f"select '{dataset}', {key}, {run_date}, {status}::varchar from {relation} where {key} is not null"
    for dataset, (key, status, batches, initial) in _DATASETS.items()
    for relation, run_date in ((batches, "extraction_date"), (initial, "null"))
)

REVERT_RUN_DATE = f"""
with {RECORD_RUN_CTES},
versions(dataset, record_id, day, status) as ({_ALL_VERSIONS}),
withdrawn as (select distinct dataset, record_id, day from versions where day = '2026-02-18'),
others as (from versions anti join withdrawn using (dataset, record_id, day))
select w.dataset, w.record_id,
    case when r.record_id is null then 'DELETED' when r.day > w.day then 'KEPT'
         else 'RESTORED' end as action,
    r.day as source_date, r.status as stored_status
from withdrawn w left join ({latest_per_key_sql("others", "dataset, record_id", "day desc nulls last")}) r
    on r.dataset = w.dataset and r.record_id = w.record_id"""
