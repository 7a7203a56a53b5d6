"""Builders for small test input tables. All people, places and records are fictional."""

from __future__ import annotations

import datetime as dt
import json
import uuid
from collections import Counter
from collections.abc import Iterable
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import to_arrow_schema

from waybill.sources.inputs import INPUT_SCHEMAS

DAY_1, DAY_2, DAY_3 = (dt.date(2026, 2, day) for day in (1, 2, 3))


def at(minutes: float, day: dt.date = DAY_1) -> dt.datetime:
    """Return the timestamp `minutes` after 08:00 on `day`."""
    return dt.datetime.combine(day, dt.time(8)) + dt.timedelta(minutes=minutes)


def delivery(delivery_id: str | None, **changes: object) -> dict:
    """Build an on-time delivery whose foreign keys all exist in `make_dimension_records`."""
    return {
        "delivery_id": delivery_id,
        "driver_id": "ann",
        "vehicle_id": "van",
        "pickup_location_id": "hub",
        "delivery_location_id": "shop",
        "scheduled_pickup_time": at(0),
        "actual_pickup_time": at(0),
        "scheduled_delivery_time": at(60),
        "actual_delivery_time": at(60),
        "delivery_status": "DELIVERED",
        "delivery_attempts": 1,
        "distance_km": 12.0,
    } | changes


def make_event(
    event_id: str | None, delivery_id: str | None, **changes: object
) -> dict:
    return {
        "event_id": event_id,
        "delivery_id": delivery_id,
        "event_timestamp": at(0),
        "event_type": "STATUS_CHANGE",
        "location_id": "hub",
        "status": "ASSIGNED",
    } | changes


def make_dimension_records() -> dict[str, list[dict]]:
    return {
        "drivers": [
            {
                "driver_id": "ann",
                "name": "Ann",
                "hire_date": "2020-01-01",
                "region": "N",
            }
        ],
        "vehicles": [{"vehicle_id": "van", "type": "van", "capacity_kg": 500}],
        "locations": [
            {
                "location_id": "hub",
                "city": "Aa",
                "zone": "A",
                "latitude": 50.0,
                "longitude": 8.0,
            },
            {
                "location_id": "shop",
                "city": "Bb",
                "zone": "B",
                "latitude": 50.1,
                "longitude": 8.0,
            },
        ],
    }


def make_run_records(*deliveries: dict) -> dict[str, list[dict]]:
    """Build records for all five entities of a valid run, with one event per delivery."""
    events = [
        make_event(f"scan of {row['delivery_id']}", row["delivery_id"])
        for row in deliveries
    ]
    return make_dimension_records() | {
        "deliveries": list(deliveries),
        "delivery_events": events,
    }


def stringify_values(record: dict) -> dict:
    return {
        name: None if value is None else str(value) for name, value in record.items()
    }


def received(runs: dict[dt.date, dict[str, list[dict]]]) -> dict[str, list[dict]]:
    """Build the five entity tables from `runs`, assigning `record_seq` in input order."""
    tables: dict[str, list[dict]] = {}
    for day, entities in runs.items():
        for name, records in entities.items():
            rows = tables.setdefault(name, [])
            for record in records:
                fields = (
                    stringify_values(record) if name.startswith("deliver") else record
                )
                rows.append({"record_seq": len(rows), "extraction_date": day, **fields})
    return tables


def make_envelope(name: str, day: dt.date, records: list, /, **changes: object) -> str:
    metadata = {"entity": name, "extraction_date": day, "record_count": len(records)}
    return json.dumps(metadata | {"records": records} | changes, default=str)


def envelope_path(depot: str, day: dt.date | str, entity: str) -> str:
    return f"{depot}/raw/{entity}/{day}/{entity}.json"


def envelopes(depot: str, day: dt.date, run: dict[str, list[dict]]) -> dict[str, str]:
    """Return a mapping of file path to JSON envelope for each entity in a run."""
    return {
        envelope_path(depot, day, name): make_envelope(name, day, run[name])
        for name in run
    }


def landed(*batches: dict[str, str | None], first_id: int = 0) -> list[dict]:
    """Build `raw_files` rows, assigning file IDs and landing times in input order."""
    files = [file for batch in batches for file in batch.items()]
    return [
        {"file_id": file_id, "landed_at": at(file_id), "path": path, "body": body}
        for file_id, (path, body) in enumerate(files, start=first_id)
    ]


def pages(
    depot: str, day: dt.date, run: dict[str, list[dict]], size: int = 2
) -> list[dict]:
    """Build successful paginated API responses for a run, without response IDs."""
    responses = []
    for entity, records in run.items():
        chunks = [
            records[start : start + size] for start in range(0, len(records), size)
        ] or [[]]
        for page, items in enumerate(chunks, start=1):
            body = json.dumps({"items": items, "total_pages": len(chunks)}, default=str)
            request = {
                "depot_id": depot,
                "extraction_date": day,
                "entity": entity,
                "page": page,
            }
            responses.append(request | {"attempt": 1, "http_status": 200, "body": body})
    return responses


def make_source_pages(responses: Iterable[dict]) -> list[dict]:
    """Build `source_pages` rows, assigning response IDs and fetch times in input order."""
    return [
        row | {"response_id": i, "fetched_at": at(i)} for i, row in enumerate(responses)
    ]


def append_parquet_file(data_dir: Path, table_name: str, rows: list[dict]) -> None:
    """Append one Parquet file to an input table."""
    table_dir = data_dir / f"{table_name}.parquet"
    table_dir.mkdir(parents=True, exist_ok=True)
    arrow_table = pa.Table.from_pylist(rows, to_arrow_schema(INPUT_SCHEMAS[table_name]))
    pq.write_table(arrow_table, table_dir / f"{uuid.uuid4().hex}.parquet")


def write_input_tables(data_dir: Path, **tables: list[dict]) -> str:
    """Write all input tables, creating empty ones for any not provided."""
    for name in INPUT_SCHEMAS:
        append_parquet_file(data_dir, name, tables.get(name, []))
    return str(data_dir)


def collect_row_counts(df: DataFrame, *columns: str) -> Counter:
    """Collect rows as a multiset of tuples for comparison with `row_multiset`."""
    return Counter(map(tuple, (df.select(*columns) if columns else df).collect()))


def row_multiset(*rows: tuple) -> Counter:
    return Counter(rows)
