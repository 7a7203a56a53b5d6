"""Transform step: deduplicate, check foreign keys, cast and enrich records for many runs at once.

A run is identified by a date, or by a depot and a date. The run columns are part of every grouping
and join key, so runs are isolated from each other and a large run is still distributed across the
cluster.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Collection, Mapping
from dataclasses import dataclass, field, replace
from functools import partial

from pyspark.sql import Column, DataFrame, Observation
from pyspark.sql import functions as F

from waybill.functions.measures import with_measures
from waybill.functions.parsing import normal_status
from waybill.operators.dedup import all_not_null, latest_per_key, latest_with_count
from waybill.operators.frames import (
    Dates,
    conform_to_schema,
    create_dates_df,
    literal_rows,
    on_dates,
    collect_run_dates,
)
from waybill.operators.joins import skew_join
from waybill.plans.concurrency import run_concurrently
from waybill.plans.outcome import Outcome, log
from waybill.schemas import (
    DELIVERIES,
    DEPOT_RUN,
    DIMENSIONS,
    ENTITIES,
    EVENTS,
    FOREIGN_KEYS,
    RUN_DATE,
    Entity,
)
from waybill.sources.folders import scratch_folder
from waybill.sources.inputs import Inputs
from waybill.sources.raw_zone import filter_by_files, parse_all_records
from waybill.sources.warehouse import Warehouse

NULL_KEY = "NULL_KEY"

_ACCOUNT_SCHEMA = (
    "dataset string, raw_rows bigint, null_key_rows bigint, duplicate_rows bigint, "
    "orphan_rows bigint, kept_rows bigint"
)


@dataclass(frozen=True)
class Batch:
    """The raw records for a set of runs.

    Attributes:
        records: a DataFrame per entity with its raw fields, the `run` columns and `record_seq`,
            which orders records within a run.
        run: the columns that identify a run.
        stored: already processed rows by entity, reused to avoid recomputing them.
    """

    records: Mapping[Entity, DataFrame]
    run: list[str]
    stored: Mapping[Entity, DataFrame] = field(default_factory=dict)

    @classmethod
    def of_tables(
        cls, inputs: Inputs, entities: Collection[Entity] = ENTITIES
    ) -> Batch:
        """Create a batch from parsed record tables, with one run per date across all depots."""
        return cls({entity: inputs.records(entity) for entity in entities}, [RUN_DATE])

    @classmethod
    def of_unpacked(cls, records: DataFrame, scratch_dir: str) -> Batch:
        """Create a batch from `parse_all_records` output that has a `record_seq` column.

        The records are first materialized in `scratch_dir`, partitioned by entity.
        """
        records.write.parquet(scratch_dir, partitionBy="entity")
        materialized_df = records.sparkSession.read.schema(records.schema).parquet(
            scratch_dir
        )

        def select_records(entity: Entity) -> DataFrame:
            entity_df = materialized_df.filter(F.col("entity") == entity.name)
            return entity_df.select("record_seq", *DEPOT_RUN, *entity.columns)

        return cls({entity: select_records(entity) for entity in ENTITIES}, DEPOT_RUN)

    def on_dates(self, dates: Dates) -> Batch:
        """Filter the batch to the given run dates, or keep all dates if None."""
        return replace(
            self, records={e: on_dates(df, dates) for e, df in self.records.items()}
        )

    def ids_only(self) -> Batch:
        """Prune the batch to the columns needed for deduplication and key validation."""

        def get_id_cols(entity: Entity) -> list[str]:
            fk_cols = [fk.column for fk in FOREIGN_KEYS.get(entity, ())]
            return [*self.run, "record_seq", entity.key, *fk_cols]

        return replace(
            self,
            records={e: df.select(get_id_cols(e)) for e, df in self.records.items()},
        )

    def with_reasons(self, records: DataFrame, entity: Entity) -> DataFrame:
        """Add a `reasons` array of validation failures: null keys and unmatched foreign keys."""
        checks = [F.when(~all_not_null(entity.required), NULL_KEY)]
        joined_df = records
        for fk in FOREIGN_KEYS.get(entity, ()):
            parent_keys_df = self._accepted_ids(fk.parent).select(
                *self.run,
                F.col(fk.parent.key).alias(fk.column),
                F.lit(True).alias(f"known_{fk.role}"),
            )
            joined_df = skew_join(joined_df, parent_keys_df, [*self.run, fk.column])
            is_orphan = F.col(f"known_{fk.role}").isNull()
            checks.append(F.when(is_orphan, f"UNKNOWN_{fk.role.upper()}"))
        return joined_df.select(
            *records.columns, F.array_compact(F.array(*checks)).alias("reasons")
        )

    def screened(self, entity: Entity, counted: bool = False) -> DataFrame:
        """Deduplicate to the latest record per run and key, and add validation `reasons`.

        Records with a null required key are all retained. If `counted` is set, a `copies` column
        holds the number of raw rows that each output row represents.
        """
        null_key_seq = F.when(~all_not_null(entity.required), F.col("record_seq"))
        raw_df = self.records[entity].withColumn("unkeyed", null_key_seq)
        dedup_keys = [entity.key, *self.run, "unkeyed"]
        if counted:
            latest_df = latest_with_count(raw_df, dedup_keys, ["record_seq"], "copies")
        else:
            latest_df = latest_per_key(raw_df, dedup_keys, ["record_seq"])
        latest_df = latest_df.drop("unkeyed")
        if len(FOREIGN_KEYS.get(entity, ())) < 2:
            return self.with_reasons(latest_df, entity)

        # Run the foreign key joins on ids only. Full rows are joined once, to the few invalid rows.
        invalid_df = self.with_reasons(self.ids_only().records[entity], entity).filter(
            ~is_valid_record()
        )
        join_keys = [*self.run, "record_seq"]
        joined_df = latest_df.join(
            invalid_df.select(*join_keys, "reasons").distinct(), join_keys, "left"
        )
        return joined_df.select(
            *latest_df.columns, F.coalesce("reasons", F.array()).alias("reasons")
        )

    def processed(self, entity: Entity) -> DataFrame:
        """Return the valid records, deduplicated and cleaned, with their run columns."""
        return clean_records(
            self.screened(entity).filter(is_valid_record()), entity, self.run
        )

    def _accepted_ids(self, entity: Entity) -> DataFrame:
        if entity in self.stored:
            return self.stored[entity]
        if entity in FOREIGN_KEYS:
            return self.processed(entity)
        return self.records[entity].select(*self.run, entity.key).distinct()


def is_valid_record() -> Column:
    return F.array_size("reasons") == 0


def clean_records(records: DataFrame, entity: Entity, keep: list[str]) -> DataFrame:
    """Cast to the entity schema and normalize the status, passing through the `keep` columns."""
    df = conform_to_schema(records, entity.schema, keep)
    return (
        df.withColumn(entity.status, normal_status(entity.status))
        if entity.status
        else df
    )


def row_count_metrics() -> list[Column]:
    """Return aggregates that reconcile raw row counts for `Batch.screened(..., counted=True)`."""
    has_key = ~F.array_contains("reasons", NULL_KEY)

    def sum_or_zero(column: Column) -> Column:
        return F.coalesce(F.sum(column), F.lit(0))

    return [
        sum_or_zero(F.col("copies")).alias("raw_rows"),
        sum_or_zero(F.when(~has_key, F.col("copies"))).alias("null_key_rows"),
        sum_or_zero(F.when(has_key, F.col("copies") - 1)).alias("duplicate_rows"),
        F.count_if(has_key & ~is_valid_record()).alias("orphan_rows"),
        F.count_if(is_valid_record()).alias("kept_rows"),
    ]


def transform_tables(
    batch: Batch,
    warehouse: Warehouse,
    entities: Collection[Entity] = ENTITIES,
    dates: Dates = None,
) -> Outcome:
    """Write the processed datasets of `entities` for `dates` (default: all dates in the batch).

    Those dates are fully overwritten, even if the new output is empty. Other dates are unchanged.
    """
    if dates is None:
        dates = collect_run_dates(*batch.records.values())
    else:
        batch = batch.on_dates(dates)
    return _transform(
        batch, create_dates_df(warehouse.spark, dates), dates, warehouse, entities
    )


def transform_files(
    raw_files: DataFrame,
    gate_report: DataFrame,
    warehouse: Warehouse,
    entities: Collection[Entity] = ENTITIES,
    withdraw_failed: bool = False,
) -> Outcome:
    """Write processed datasets for runs that passed the quality gate, from the files it checked.

    Each passing run's previous output is fully overwritten. A failed run keeps its previous
    output unless `withdraw_failed` is set. Other runs on the same date are never affected.
    """
    passed_df = gate_report.filter("run_passed")
    runs = (gate_report if withdraw_failed else passed_df).select(*DEPOT_RUN)
    records = filter_by_files(
        parse_all_records(raw_files), passed_df
    ).withColumnRenamed("record_no", "record_seq")
    return _transform_unpacked(records, runs, warehouse, entities)


def transform_pages(
    pages: DataFrame,
    used_responses: DataFrame,
    gate_report: DataFrame,
    warehouse: Warehouse,
) -> Outcome:
    """Like `transform_files`, but read the pages that the runs' envelopes were built from.

    `used_responses` identifies those pages. An envelope would be parsed by a single task, whereas
    its pages can be parsed in parallel.
    """
    runs = gate_report.filter("run_passed").select(*DEPOT_RUN)
    # With entity as the first join key, the output is already sorted for the partitioned write.
    join_keys = ["entity", "response_id"]
    passed_df = skew_join(used_responses, runs, DEPOT_RUN, "left_semi").select(
        *join_keys
    )
    records = parse_all_records(
        pages.select("response_id", *DEPOT_RUN, "entity", "page", "body"), "items"
    )
    record_seq = F.shiftleft(F.col("page").cast("bigint"), 32) + F.col("record_no")
    records = records.join(passed_df, join_keys, "left_semi").withColumn(
        "record_seq", record_seq
    )
    return _transform_unpacked(records, runs, warehouse, ENTITIES)


def _transform_unpacked(
    records: DataFrame,
    runs: DataFrame,
    warehouse: Warehouse,
    entities: Collection[Entity],
) -> Outcome:
    with scratch_folder(warehouse.spark) as scratch_dir:
        batch = Batch.of_unpacked(records, scratch_dir)
        return _transform(batch, runs, collect_run_dates(runs), warehouse, entities)


def with_stored_counts(
    runs: DataFrame, warehouse: Warehouse, delivery_count_col: str, event_count_col: str
) -> DataFrame:
    """Add the current processed-zone delivery and event counts to each depot run."""
    for entity, count_col in (
        (DELIVERIES, delivery_count_col),
        (EVENTS, event_count_col),
    ):
        processed_df = warehouse.processed(entity).read()
        counts_df = processed_df.groupBy(*DEPOT_RUN).agg(F.count("*").alias(count_col))
        runs = runs.join(counts_df, DEPOT_RUN, "left").fillna(0, count_col)
    return runs


def _transform(
    batch: Batch,
    runs: DataFrame,
    dates: Collection[dt.date],
    warehouse: Warehouse,
    entities: Collection[Entity],
) -> Outcome:
    """Write each entity's processed dataset and report its row count metrics.

    Deliveries are written before events and read back to avoid recomputing their joins.
    """

    def write_dataset(entity: Entity) -> dict[str, int]:
        validated_df = batch.screened(entity, counted=True)
        observation = Observation()
        if "depot_id" not in batch.run:
            validated_df = validated_df.withColumn(
                "depot_id", F.lit(None).cast("string")
            )
        # Cast before shuffling, since typed values are smaller than raw strings.
        typed_df = clean_records(
            validated_df, entity, [*DEPOT_RUN, "copies", "reasons"]
        )
        if len(dates) > 1:
            # Rebalance by date to avoid small files while still splitting oversized partitions.
            typed_df = typed_df.hint("rebalance", RUN_DATE)
        valid_df = typed_df.observe(observation, *row_count_metrics()).filter(
            is_valid_record()
        )
        output_df = valid_df.drop("copies", "reasons")
        output_df = with_measures(output_df) if entity is DELIVERIES else output_df
        warehouse.processed(entity).replace(runs, dates, output_df)
        return observation.get

    dataset_metrics = {}
    for stage in ([*DIMENSIONS, DELIVERIES], [EVENTS]):
        futures = run_concurrently(
            warehouse.spark, (e for e in stage if e in entities), write_dataset
        )
        dataset_metrics.update(
            {entity.dataset: future.result() for entity, future in futures.items()}
        )
        if DELIVERIES in futures and EVENTS in entities:
            deliveries_df = on_dates(warehouse.processed(DELIVERIES).read(), dates)
            batch = replace(batch, stored={**batch.stored, DELIVERIES: deliveries_df})

    for dataset, metrics in dataset_metrics.items():
        if metrics["orphan_rows"]:
            log.warning(
                "%s: dropped %d for unknown references", dataset, metrics["orphan_rows"]
            )
    report_rows = [
        [dataset, *metrics.values()] for dataset, metrics in dataset_metrics.items()
    ]
    counts = {
        f"{d}.{name}": n
        for d, metrics in dataset_metrics.items()
        for name, n in metrics.items()
    }
    report = partial(literal_rows, warehouse.spark, report_rows, _ACCOUNT_SCHEMA)
    return Outcome("transform", report, counts)
