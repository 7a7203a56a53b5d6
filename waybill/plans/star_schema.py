"""The analytics schema: five staging models, four dimensions, two facts and two marts."""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass, replace
from functools import cache, partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from waybill.functions.measures import with_measures
from waybill.operators.dedup import latest_per_key
from waybill.operators.frames import conform_to_schema, literal_rows, union_all
from waybill.operators.joins import skew_join
from waybill.plans import marts
from waybill.plans.concurrency import run_concurrently
from waybill.plans.outcome import Outcome, log
from waybill.schemas import (
    DELIVERIES,
    DIMENSIONS,
    DRIVERS,
    EVENTS,
    LOCATIONS,
    VEHICLES,
    Entity,
)
from waybill.sources.inputs import Inputs
from waybill.sources.warehouse import Warehouse

# Default maximum number of days in the date dimension.
CALENDAR_DAYS = 365

_REPORT_SCHEMA = "model string, status string, row_count bigint"

# Returns an entity's rows, cast to the warehouse schema.
Source = Callable[[Entity], DataFrame]


def get_current_dimension(snapshots: DataFrame, entity: Entity) -> DataFrame:
    """Return the latest row per key from daily dimension snapshots, cast to the entity schema."""
    keyed_df = snapshots.filter(F.col(entity.key).isNotNull()).select(
        "record_seq", *entity.columns
    )
    return conform_to_schema(
        latest_per_key(keyed_df, [entity.key], ["record_seq"]), entity.schema
    )


def input_source(inputs: Inputs) -> Source:
    """Return a source that reads fact history and current dimensions from a data directory."""

    def read_entity(entity: Entity) -> DataFrame:
        if entity in DIMENSIONS:
            return get_current_dimension(inputs.records(entity), entity)
        return inputs.history(entity)

    return read_entity


def staging_source(warehouse: Warehouse) -> Source:
    return lambda entity: warehouse.staging(entity).read()


def calendar(deliveries: DataFrame, max_days: int | None = CALENDAR_DAYS) -> DataFrame:
    """Build the date dimension for the delivery date range, capped at `max_days` unless None."""
    start_date = F.min("delivery_day")
    end_date = F.max("delivery_day")
    if max_days is not None:
        if max_days < 1:
            raise ValueError("a calendar needs at least one day")
        end_date = F.least(end_date, F.date_add(start_date, max_days - 1))
    date_range_df = deliveries.agg(F.sequence(start_date, end_date).alias("days"))
    return date_range_df.select(F.explode("days").alias("date_day")).select(
        "date_day",
        F.year("date_day").alias("year"),
        F.month("date_day").alias("month"),
        F.day("date_day").alias("day"),
        (F.weekday("date_day") + 1).alias("day_of_week"),
        F.weekofyear("date_day").alias("week_of_year"),
        F.dayofyear("date_day").alias("day_of_year"),
        (F.weekday("date_day") < 5).alias("is_weekday"),
    )


def delivery_facts(
    deliveries: DataFrame, drivers: DataFrame, vehicles: DataFrame
) -> DataFrame:
    """Build the delivery facts, nulling driver and vehicle ids missing from their dimensions.

    Location ids are left unchanged, so no join to the location dimension is needed.
    """
    facts = deliveries
    for dim_df, key in ((drivers, "driver_id"), (vehicles, "vehicle_id")):
        facts = skew_join(facts, dim_df.select(key, F.lit(True).alias("known")), [key])
        facts = facts.withColumn(key, F.when(F.col("known"), F.col(key))).drop("known")
    return facts.select(*deliveries.columns)


def with_location(
    rows: DataFrame, locations: DataFrame, role: str, *attributes: str
) -> DataFrame:
    """Join `pickup` or `delivery` location attributes, prefixed by role (e.g. `pickup_zone`)."""
    key = f"{role}_location_id"
    prefixed_cols = [F.col(name).alias(f"{role}_{name}") for name in attributes]
    return skew_join(
        rows, locations.select(F.col("location_id").alias(key), *prefixed_cols), [key]
    )


def _build_vehicle_dimension(vehicles: DataFrame) -> DataFrame:
    return vehicles.withColumnRenamed("type", "vehicle_type")


def _identity(rows: DataFrame) -> DataFrame:
    return rows


@dataclass(frozen=True)
class Model:
    """A table that `build` computes from its `inputs`: warehouse entities or other models.

    `agrees_with` lists ordering-only dependencies. They must build successfully first, so this
    model is never fresher than they are.
    """

    name: str
    key: str
    inputs: tuple[Entity | str, ...]
    build: Callable[..., DataFrame] = _identity
    agrees_with: tuple[str, ...] = ()

    @property
    def parents(self) -> set[str]:
        return {dep for dep in self.inputs + self.agrees_with if isinstance(dep, str)}

    def rows(self, source: Source, get_model: Callable[[str], DataFrame]) -> DataFrame:
        input_dfs = [
            get_model(dep) if isinstance(dep, str) else source(dep).select(*dep.columns)
            for dep in self.inputs
        ]
        return self.build(*input_dfs)


MODELS = (
    Model("stg_drivers", "driver_id", (DRIVERS,)),
    Model("stg_vehicles", "vehicle_id", (VEHICLES,)),
    Model("stg_locations", "location_id", (LOCATIONS,)),
    Model("stg_deliveries", "delivery_id", (DELIVERIES,), with_measures),
    Model("stg_delivery_events", "event_id", (EVENTS,)),
    Model("dim_driver", "driver_id", ("stg_drivers",)),
    Model("dim_vehicle", "vehicle_id", ("stg_vehicles",), _build_vehicle_dimension),
    Model("dim_location", "location_id", ("stg_locations",)),
    Model("dim_date", "date_day", ("stg_deliveries",), calendar),
    Model(
        "fact_delivery",
        "delivery_id",
        ("stg_deliveries", "dim_driver", "dim_vehicle"),
        delivery_facts,
    ),
    Model("fact_delivery_event", "event_id", ("stg_delivery_events",)),
    # The marts use no driver or vehicle ids, so they read the deliveries without those joins.
    Model(
        "daily_metrics",
        "delivery_day",
        ("stg_deliveries",),
        marts.daily_metrics,
        agrees_with=("fact_delivery",),
    ),
    Model(
        "zone_delay_summary",
        "zone",
        ("stg_deliveries", "dim_location"),
        marts.zone_delay_summary,
        agrees_with=("fact_delivery",),
    ),
)
MODEL_BY_NAME = {model.name: model for model in MODELS}


def with_calendar(max_days: int | None) -> list[Model]:
    """Return the models with `dim_date` capped at `max_days`, or uncapped if None."""
    build = partial(calendar, max_days=max_days)
    return [
        replace(model, build=build) if model.name == "dim_date" else model
        for model in MODELS
    ]


def model_views(
    source: Source, models: Sequence[Model] = MODELS
) -> Callable[[str], DataFrame]:
    """Return a lookup from model name to a lazy DataFrame over the source. Nothing is written."""
    models_by_name = {model.name: model for model in models}

    @cache
    def get_model(name: str) -> DataFrame:
        return models_by_name[name].rows(source, get_model)

    return get_model


def folder_source(spark: SparkSession, data_dir: str) -> Source:
    """Return a source over the staging tables in `data_dir`, falling back to its input tables."""
    warehouse = Warehouse.at(spark, data_dir)
    if warehouse.staging(DELIVERIES).exists():
        return staging_source(warehouse)
    return input_source(Inputs(spark, data_dir))


def input_models(spark: SparkSession, data_dir: str) -> Callable[[str], DataFrame]:
    """Return a lookup of materialized models, or of views over the source if none were built."""
    warehouse = Warehouse.at(spark, data_dir)
    if warehouse.model("stg_deliveries").exists():
        return stored_models(warehouse)
    return model_views(folder_source(spark, data_dir))


def stored_models(warehouse: Warehouse) -> Callable[[str], DataFrame]:
    """Return a memoized lookup from model name to its stored table as of first access."""
    return cache(lambda name: warehouse.model(name).read())


def create_sql_views(get_model: Callable[[str], DataFrame]) -> None:
    """Register each model as a temporary view so `spark.sql` can query it by name."""
    for name in MODEL_BY_NAME:
        get_model(name).createOrReplaceTempView(name)


def rebuild_models(
    warehouse: Warehouse, source: Source, models: Sequence[Model] = MODELS
) -> Outcome:
    """Fully refresh the models in dependency order, building independent ones concurrently.

    If a model fails, its table and all downstream tables are left unchanged. The report
    has one row per model, with status BUILT, FAILED or SKIPPED.
    """
    get_model = stored_models(warehouse)

    def build_model(model: Model) -> int:
        return warehouse.model(model.name).overwrite(model.rows(source, get_model))

    row_counts: dict[str, int] = {}
    status: dict[str, str] = {}
    while ready := [
        m for m in models if m.name not in status and m.parents <= row_counts.keys()
    ]:
        for model, future in run_concurrently(
            warehouse.spark, ready, build_model
        ).items():
            if future.exception():
                log.error("%s: build failed", model.name, exc_info=future.exception())
                status[model.name] = "FAILED"
            else:
                status[model.name], row_counts[model.name] = "BUILT", future.result()

    if {"dim_date", "daily_metrics"} <= row_counts.keys():
        _warn_if_calendar_truncated(get_model("dim_date"), get_model("daily_metrics"))
    report_rows = [
        [m.name, status.get(m.name, "SKIPPED"), row_counts.get(m.name)] for m in models
    ]
    report = partial(literal_rows, warehouse.spark, report_rows, _REPORT_SCHEMA)
    return Outcome(
        "build_models", report, row_counts, failures=len(models) - len(row_counts)
    )


def _warn_if_calendar_truncated(dim_date: DataFrame, daily_df: DataFrame) -> None:
    uncovered_df = daily_df.filter(
        F.col("delivery_day") > dim_date.agg(F.max("date_day")).scalar()
    )
    if counts := [
        count for count, in uncovered_df.select("total_deliveries").collect()
    ]:
        log.warning(
            "dim_date: %d deliveries on %d days lie after its end",
            sum(counts),
            len(counts),
        )


def measure_models(warehouse: Warehouse, models: Sequence[Model] = MODELS) -> DataFrame:
    """Count the rows and distinct non-null keys in each model's stored table."""
    get_model = stored_models(warehouse)
    keys_df = union_all(
        get_model(model.name).selectExpr(
            f"{index} as number", f"string({model.key}) as key"
        )
        for index, model in enumerate(models)
    )
    zero_counts_df = literal_rows(
        warehouse.spark,
        [[index, None, 0] for index in range(len(models))],
        "number int, key string, count bigint",
    )
    model_name = F.get(F.lit([model.name for model in models]), "number")
    return (
        keys_df.groupBy("number", "key")
        .count()
        .unionByName(zero_counts_df)
        .groupBy("number")
        .agg(F.sum("count").alias("row_count"), F.count("key").alias("key_count"))
        .select(model_name.alias("model"), "row_count", "key_count")
    )
