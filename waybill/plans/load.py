"""The load step: upsert processed batches into the five warehouse tables, or roll them back."""

from __future__ import annotations

import datetime as dt
from collections import defaultdict
from collections.abc import Callable, Collection
from dataclasses import dataclass, field
from functools import partial

from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException
from pyspark.sql import DataFrame, Row, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructField, StructType

from waybill.functions.times import truncate_to_day
from waybill.operators.dedup import all_not_null, distinct_rows, latest_per_key
from waybill.operators.frames import Dates, conform_to_schema, literal_rows, union_all
from waybill.operators.joins import semi_join, anti_join, split_by_bloom_filter
from waybill.operators.upsert import upsert
from waybill.plans.concurrency import run_concurrently, together
from waybill.plans.outcome import Outcome, log
from waybill.schemas import (
    DEPOT_RUN,
    ENTITIES,
    FACTS,
    RUN_DATE,
    TEXT,
    Entity,
    select_entities,
)
from waybill.sources.folders import materialize, scratch_folder
from waybill.sources.processed_zone import Dataset
from waybill.sources.table import DAY
from waybill.sources.warehouse import Warehouse

# When several runs contain the same key, keep the latest run date, then the highest depot id.
_PRECEDENCE = [RUN_DATE, "depot_id"]

# Table metadata key that tracks the run dates merged into the table.
_LOADED = "loaded_dates"

_GRID = f"""{RUN_DATE} date, dataset string, status string, loaded bigint, nulls bigint,
    error string, added bigint"""


@dataclass
class _MergeResult:
    """A dataset's pre-merge table snapshot, its input batches, and each date's stats or error."""

    entity: Entity
    before: DataFrame
    batches: DataFrame
    sizes: dict[dt.date, Row] = field(default_factory=dict)
    errors: dict[dt.date, str] = field(default_factory=dict)


def import_tables(
    warehouse: Warehouse,
    source: Callable[[Entity], DataFrame],
    entities: Collection[Entity],
) -> None:
    """Initialize any missing staging tables from `source`, dropping exact duplicate rows."""

    def import_table(entity: Entity) -> None:
        df = source(entity)
        df = distinct_rows(df, entity.key) if entity in FACTS else df.distinct()
        warehouse.staging(entity).overwrite(
            conform_to_schema(df, entity.staging_schema)
        )

    missing_entities = [
        entity for entity in entities if not warehouse.staging(entity).exists()
    ]
    together(
        warehouse.spark, *(partial(import_table, entity) for entity in missing_entities)
    )


def load(
    warehouse: Warehouse,
    dates: Dates = None,
    datasets: Collection[str] | None = None,
    keep_newer: bool = False,
    runs: DataFrame | None = None,
    zone: str | None = None,
) -> Outcome:
    """Upsert the processed batches for `dates` into their tables, creating the tables if needed.

    Batches are Parquet from any writer. Columns are matched by case-insensitive name, and missing
    or unparseable values become null. All dates of a dataset are merged in one pass, equivalent to
    merging them in date order. A batch that has duplicate keys or cannot be read is rejected
    without affecting the others. The report has one row per date and dataset: MERGED, SKIPPED
    (no rows) or FAILED.

    Args:
        keep_newer: preserve stored rows written by a later run date. By default the batch
            always overwrites them, so reloading an old date restores its values.
        runs: load only the rows of these depots and dates.
        zone: root directory of the datasets; defaults to the warehouse's processed zone.
    """

    def merge_entity(entity: Entity) -> _MergeResult:
        return _merge_dataset(
            warehouse, warehouse.processed(entity, zone), dates, runs, keep_newer
        )

    futures = run_concurrently(warehouse.spark, select_entities(datasets), merge_entity)
    merges = [future.result() for future in futures.values()]
    if dates is None:
        dates = {
            day
            for entity in futures
            for day, _ in warehouse.processed(entity, zone).folders()
        }
    for merge in merges:
        for day, error in merge.errors.items():
            log.error("%s: load of %s failed: %s", merge.entity.dataset, day, error)
        skipped = sorted(
            map(str, set(dates) - merge.sizes.keys() - merge.errors.keys())
        )
        if skipped or not dates:
            log.warning(
                "%s: nothing to load for %s",
                merge.entity.dataset,
                skipped or "any date",
            )
    row_counts = {
        m.entity.dataset: sum(stats.rows for stats in m.sizes.values()) for m in merges
    }
    build_summary = partial(_build_load_summary, warehouse.spark, merges, set(dates))
    return Outcome(
        "load", build_summary, row_counts, sum(len(merge.errors) for merge in merges)
    )


def roll_back_date(
    warehouse: Warehouse, day: dt.date, history: Callable[[Entity], DataFrame | None]
) -> DataFrame:
    """Roll back `day` in the five tables, as if only their other dates had been loaded.

    A key last written by `day` is restored from the latest other loaded batch, falling back to the
    table's initial `history`, and is deleted if neither has it. Returns each key in the day's
    batches with its `action`: KEPT, RESTORED or DELETED. The batches remain and can be reloaded.
    """

    def roll_back_table(entity: Entity) -> DataFrame:
        table = warehouse.staging(entity).create_if_absent(entity.staging_schema)
        dataset = warehouse.processed(entity)
        key = entity.key
        remaining_dates = sorted(
            set(table.version().marks.get(_LOADED, ())) - {str(day)}
        )
        versions = _read_batches(
            dataset, set(map(dt.date.fromisoformat, remaining_dates))
        )
        if (initial_rows := history(entity)) is not None:
            versions = versions.unionByName(initial_rows, allowMissingColumns=True)
        partition_columns = (
            [truncate_to_day(entity.time).alias(DAY)] if entity.time else []
        )
        with scratch_folder(warehouse.spark) as scratch:
            affected = (
                table.read()
                .filter(F.col(RUN_DATE) == day)
                .select(key, RUN_DATE, *partition_columns)
            )
            affected = materialize(affected.distinct(), scratch)
            candidates, _ = split_by_bloom_filter(versions, affected.select(key))
            matched = materialize(candidates, scratch).join(
                affected.select(key), key, "left_semi"
            )
            restored = latest_per_key(matched, [key], _PRECEDENCE).drop("depot_id")
            table.replace(affected, restored, {_LOADED: remaining_dates})

        keys = (
            _read_batches(dataset, {day})
            .filter(all_not_null([key]))
            .select(key)
            .distinct()
        )
        action = (
            F.when(F.col("stored").isNull(), "DELETED")
            .when(F.col(RUN_DATE) > day, "KEPT")
            .otherwise("RESTORED")
        )
        stored, _ = split_by_bloom_filter(table.read(), keys)
        return keys.join(stored.withColumn("stored", F.lit(True)), key, "left").select(
            F.lit(entity.dataset).alias("dataset"),
            F.col(key).alias("record_id"),
            action.alias("action"),
            F.col(RUN_DATE).alias("source_date"),
            F.expr(entity.status or "string(null)").alias("stored_status"),
        )

    futures = run_concurrently(warehouse.spark, ENTITIES, roll_back_table)
    return union_all(future.result() for future in futures.values())


def _merge_dataset(
    warehouse: Warehouse,
    dataset: Dataset,
    dates: Dates,
    runs: DataFrame | None,
    keep_newer: bool,
) -> _MergeResult:
    entity = dataset.entity
    table = warehouse.staging(entity).create_if_absent(entity.staging_schema)
    merge = _MergeResult(entity, table.read(), _read_batches(dataset, set()))
    pending = [
        sorted({day for day, _ in dataset.folders() if dates is None or day in dates})
    ]
    while days := pending and pending.pop():
        try:
            batches = _read_batches(dataset, set(days))
            batches = batches if runs is None else _filter_to_runs(batches, runs)
            merge.sizes |= {
                stats[RUN_DATE]: stats
                for stats in _collect_batch_stats(batches, entity)
            }
            merge.batches = merge.batches.unionByName(batches)
        except (PySparkException, Py4JJavaError) as error:
            # Bisect the dates to isolate those with unreadable files.
            if len(days) > 1:
                pending += [days[: len(days) // 2], days[len(days) // 2 :]]
            else:
                merge.errors[days[0]] = _format_error(error)

    for day, stats in list(merge.sizes.items()):
        if stats.repeated is not None:
            merge.errors[day] = (
                f"the batch repeats {entity.key} {merge.sizes.pop(day).repeated!r}"
            )
    if merge.sizes:
        loaded_dates = sorted(
            {*table.version().marks.get(_LOADED, ()), *map(str, merge.sizes)}
        )
        options = {
            "recency": RUN_DATE if keep_newer else None,
            "marks": {_LOADED: loaded_dates},
        }
        try:
            upsert(
                table,
                _get_accepted_batches(merge),
                [entity.key],
                precedence=_PRECEDENCE,
                **options,
            )
        except Exception as error:
            log.exception("%s: merge failed", entity.dataset)
            merge.errors |= dict.fromkeys(merge.sizes, _format_error(error))
            merge.sizes = {}
    return merge


def _filter_to_runs(batches: DataFrame, runs: DataFrame) -> DataFrame:
    """Filter the batches to the given runs.

    Batches rarely contain other runs, so checking first usually keeps the join out of later plans.
    """
    unmatched = anti_join(batches.select(*runs.columns), runs)
    return batches if unmatched.isEmpty() else semi_join(batches, runs)


def _get_accepted_batches(merge: _MergeResult) -> DataFrame:
    return merge.batches.filter(
        F.col(RUN_DATE).cast("string").isin(list(map(str, merge.sizes)))
    )


def _format_error(error: Exception) -> str:
    cause = (
        error.java_exception.getMessage() if isinstance(error, Py4JJavaError) else error
    )
    return f"{type(error).__name__}: {cause}".splitlines()[0]


def _read_batches(dataset: Dataset, dates: set[dt.date]) -> DataFrame:
    """Read the batches for `dates` into the table schema, with one scan per source schema."""
    spark = dataset.spark
    target_fields = [*dataset.entity.schema, StructField("depot_id", TEXT)]
    paths = [path for day, path in dataset.folders() if day in dates]
    paths_by_schema = defaultdict(list)
    for path, future in run_concurrently(
        spark, paths, lambda p: spark.read.parquet(p).schema
    ).items():
        paths_by_schema[future.result()].append(path)

    partition_date = F.regexp_extract(
        "_metadata.file_path", r"=([^/]+)/[^/]+$", 1
    ).cast("date")
    scans = [
        spark.read.schema(schema).parquet(*paths)
        for schema, paths in paths_by_schema.items()
    ]
    dated_scans = [scan.withColumn("_date", partition_date) for scan in scans]
    empty_df = spark.read.schema("_date date").parquet().limit(0)
    conformed = (
        conform_to_schema(df, StructType(target_fields), keep=["_date"])
        for df in dated_scans or [empty_df]
    )
    return union_all(conformed).withColumnRenamed("_date", RUN_DATE)


def _collect_batch_stats(batches: DataFrame, entity: Entity) -> list[Row]:
    """Collect each date's row count, null count and one key duplicated within a run, if any."""
    null_count = sum(F.col(column).isNull().cast("int") for column in entity.columns)
    return (
        batches.groupBy(*DEPOT_RUN, entity.key)
        .agg(F.count("*").alias("rows"), F.sum(null_count).alias("nulls"))
        .groupBy(RUN_DATE)
        .agg(
            F.sum("rows").alias("rows"),
            F.sum("nulls").alias("nulls"),
            F.min(F.when(F.col("rows") > 1, F.col(entity.key))).alias("repeated"),
        )
        .collect()
    )


def _build_load_summary(
    spark: SparkSession, merges: list[_MergeResult], dates: set[dt.date]
) -> DataFrame:
    """Summarize inserts, updates and table sizes per date. Only computed if the report is read."""

    def get_summary_values(merge: _MergeResult, day: dt.date) -> list:
        if stats := merge.sizes.get(day):
            return ["MERGED", stats.rows, stats.nulls, None]
        return [
            "FAILED" if day in merge.errors else "SKIPPED",
            0,
            0,
            merge.errors.get(day),
        ]

    rows = [
        [day, m.entity.dataset, *get_summary_values(m, day), 0]
        for m in merges
        for day in dates
    ]
    daily_totals = (
        literal_rows(spark, rows, _GRID)
        .unionByName(
            union_all(map(_count_inserted_keys, merges)), allowMissingColumns=True
        )
        .groupBy(RUN_DATE, "dataset")
        .agg(
            F.max("status").alias("status"),
            F.sum("loaded").alias("rows_loaded"),
            F.sum("nulls").alias("null_values"),
            F.sum("added").alias("rows_inserted"),
            F.max("error").alias("error"),
        )
    )
    cumulative_window = Window.partitionBy("dataset").orderBy(
        F.col(RUN_DATE).asc_nulls_first()
    )
    return daily_totals.select(
        *daily_totals.columns[:-1],
        (F.col("rows_loaded") - F.col("rows_inserted")).alias("rows_updated"),
        F.sum("rows_inserted").over(cumulative_window).alias("table_rows"),
        "error",
    ).filter(F.col(RUN_DATE).isNotNull())


def _count_inserted_keys(merge: _MergeResult) -> DataFrame:
    """Count the rows inserted per run date; pre-existing rows are counted under a null date."""
    key = merge.entity.key
    batches = _get_accepted_batches(merge)
    new_rows = anti_join(batches, merge.before.select(key))
    insert_dates = union_all(
        [
            merge.before.select(F.lit(None).cast("date").alias(RUN_DATE)),
            batches.filter(F.col(key).isNull()).select(RUN_DATE),
            new_rows.filter(F.col(key).isNotNull())
            .groupBy(key)
            .agg(F.min(RUN_DATE).alias(RUN_DATE))
            .select(RUN_DATE),
        ]
    )
    dataset = F.lit(merge.entity.dataset).alias("dataset")
    return insert_dates.groupBy(RUN_DATE).agg(dataset, F.count("*").alias("added"))
