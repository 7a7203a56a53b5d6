"""The five entities of a daily run, with their keys and warehouse types."""

from __future__ import annotations

from collections.abc import Iterable
from dataclasses import dataclass

from pyspark.sql.types import (
    DataType,
    DateType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

TEXT = StringType()
DATE = DateType()
TIME = TimestampNTZType()
INT = IntegerType()
LONG = LongType()
DOUBLE = DoubleType()

# A delivery moves through the open statuses in this order and ends in a final status.
OPEN_STATUSES = ("ASSIGNED", "PICKED_UP", "IN_TRANSIT", "OUT_FOR_DELIVERY")
FINAL_STATUSES = ("DELIVERED", "FAILED", "RETURNED", "CANCELLED")
KNOWN_STATUSES = OPEN_STATUSES + FINAL_STATUSES

RUN_DATE = "extraction_date"
DEPOT_RUN = ["depot_id", RUN_DATE]


def schema_of(**columns: DataType) -> StructType:
    """Build a schema of nullable columns in keyword argument order."""
    return StructType(
        [StructField(name, data_type) for name, data_type in columns.items()]
    )


@dataclass(frozen=True, eq=False)
class Entity:
    """Schema and key metadata for a source record type.

    Attributes:
        name: the entity name in the source system and the raw zone.
        dataset: the dataset name in the processed zone.
        key: the primary key column.
        schema: the entity's fields with their warehouse data types.
        status: the delivery status column, if any.
        parent_key: the required foreign key to the parent record, if any.
        time: the event time column, if any.
    """

    name: str
    dataset: str
    key: str
    schema: StructType
    status: str | None = None
    parent_key: str | None = None
    time: str | None = None

    @property
    def columns(self) -> list[str]:
        return self.schema.fieldNames()

    @property
    def attributes(self) -> list[str]:
        return [column for column in self.columns if column != self.key]

    @property
    def required(self) -> list[str]:
        return [self.key, self.parent_key] if self.parent_key else [self.key]

    @property
    def staging_schema(self) -> StructType:
        """The staging table schema: the entity's fields and the run date that last wrote the row."""
        return StructType([*self.schema, StructField(RUN_DATE, DATE)])


DRIVERS = Entity(
    name="drivers",
    dataset="dim_driver",
    key="driver_id",
    schema=schema_of(driver_id=TEXT, name=TEXT, hire_date=DATE, region=TEXT),
)
VEHICLES = Entity(
    name="vehicles",
    dataset="dim_vehicle",
    key="vehicle_id",
    schema=schema_of(vehicle_id=TEXT, type=TEXT, capacity_kg=LONG),
)
LOCATIONS = Entity(
    name="locations",
    dataset="dim_location",
    key="location_id",
    schema=schema_of(
        location_id=TEXT, city=TEXT, zone=TEXT, latitude=DOUBLE, longitude=DOUBLE
    ),
)
DELIVERIES = Entity(
    name="deliveries",
    dataset="fact_delivery",
    key="delivery_id",
    status="delivery_status",
    time="scheduled_pickup_time",
    schema=schema_of(
        delivery_id=TEXT,
        driver_id=TEXT,
        vehicle_id=TEXT,
        pickup_location_id=TEXT,
        delivery_location_id=TEXT,
        scheduled_pickup_time=TIME,
        actual_pickup_time=TIME,
        scheduled_delivery_time=TIME,
        actual_delivery_time=TIME,
        delivery_status=TEXT,
        delivery_attempts=INT,
        distance_km=DOUBLE,
    ),
)
EVENTS = Entity(
    name="delivery_events",
    dataset="fact_delivery_event",
    key="event_id",
    status="status",
    parent_key="delivery_id",
    time="event_timestamp",
    schema=schema_of(
        event_id=TEXT,
        delivery_id=TEXT,
        event_timestamp=TIME,
        event_type=TEXT,
        location_id=TEXT,
        status=TEXT,
    ),
)

DIMENSIONS = (DRIVERS, VEHICLES, LOCATIONS)
FACTS = (DELIVERIES, EVENTS)
ENTITIES = DIMENSIONS + FACTS
DELIVERIES_AND_DIMENSIONS = (*DIMENSIONS, DELIVERIES)
ENTITY_NAMES = tuple(entity.name for entity in ENTITIES)


@dataclass(frozen=True)
class ForeignKey:
    """A column that must reference the primary key of a `parent` record."""

    role: str
    column: str
    parent: Entity


FOREIGN_KEYS = {
    DELIVERIES: (
        ForeignKey("driver", "driver_id", DRIVERS),
        ForeignKey("vehicle", "vehicle_id", VEHICLES),
        ForeignKey("pickup", "pickup_location_id", LOCATIONS),
        ForeignKey("dropoff", "delivery_location_id", LOCATIONS),
    ),
    EVENTS: (ForeignKey("delivery", "delivery_id", DELIVERIES),),
}


def select_entities(names: Iterable[str] | None) -> tuple[Entity, ...]:
    """Return the entities matching these entity or dataset names (all if None), parents first."""
    if names is None:
        return ENTITIES
    requested = set(names)
    unknown = requested - {name for e in ENTITIES for name in (e.name, e.dataset)}
    if unknown:
        raise ValueError(f"unknown entities or datasets: {sorted(unknown)}")
    return tuple(
        entity for entity in ENTITIES if requested & {entity.name, entity.dataset}
    )
