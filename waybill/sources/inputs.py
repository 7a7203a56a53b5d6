"""Readers for the input tables in a data directory, using explicit schemas."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import DataType, StructType

from waybill.schemas import (
    DATE,
    DELIVERIES,
    DOUBLE,
    DRIVERS,
    EVENTS,
    INT,
    LOCATIONS,
    LONG,
    TEXT,
    TIME,
    VEHICLES,
    Entity,
    schema_of,
)

# Caps the micro-batch size when a stream catches up on a backlog.
MICRO_BATCH_BYTES = 64 * 2**30


def _record_schema(entity: Entity, **type_overrides: DataType) -> StructType:
    fields = {name: type_overrides.get(name, TEXT) for name in entity.columns}
    return schema_of(record_seq=LONG, extraction_date=DATE, **fields)


INPUT_SCHEMAS = {
    "source_pages": schema_of(
        response_id=LONG,
        fetched_at=TIME,
        depot_id=TEXT,
        extraction_date=DATE,
        entity=TEXT,
        page=INT,
        attempt=INT,
        http_status=INT,
        body=TEXT,
    ),
    "raw_files": schema_of(file_id=LONG, landed_at=TIME, path=TEXT, body=TEXT),
    "drivers": _record_schema(DRIVERS),
    "vehicles": _record_schema(VEHICLES, capacity_kg=LONG),
    "locations": _record_schema(LOCATIONS, latitude=DOUBLE, longitude=DOUBLE),
    "deliveries": _record_schema(DELIVERIES),
    "delivery_events": _record_schema(EVENTS),
    "staged_deliveries": DELIVERIES.schema,
    "staged_events": EVENTS.schema,
}

_HISTORY_TABLES = {DELIVERIES: "staged_deliveries", EVENTS: "staged_events"}


@dataclass(frozen=True)
class Inputs:
    """A directory of input tables, each a Parquet file or directory named `<name>.parquet`."""

    spark: SparkSession
    folder: str

    def table(self, name: str) -> DataFrame:
        return self.spark.read.schema(INPUT_SCHEMAS[name]).parquet(
            f"{self.folder}/{name}.parquet"
        )

    def records(self, entity: Entity) -> DataFrame:
        """Read an entity's raw, uncleaned records; `record_seq` gives their arrival order."""
        return self.table(entity.name)

    def history(self, entity: Entity) -> DataFrame:
        """Read previously loaded deliveries or events. Rows sharing a key are exact duplicates."""
        return self.table(_HISTORY_TABLES[entity])

    def stream(self, name: str, files_per_batch: int | None = None) -> DataFrame:
        """Read a table as a streaming file source."""
        reader = self.spark.readStream.schema(INPUT_SCHEMAS[name])
        if files_per_batch:
            reader = reader.option("maxFilesPerTrigger", files_per_batch)
        else:
            reader = reader.option("maxBytesPerTrigger", MICRO_BATCH_BYTES)
        # The file source treats a plain path as a directory; a glob can also match a single file.
        return reader.parquet(f"{self.folder}/{{{name}.parquet}}")
