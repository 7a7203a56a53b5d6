"""Audits of the warehouse tables and the changes that loads make to them."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from waybill.operators.dedup import all_not_null, latest_per_key
from waybill.operators.frames import union_all
from waybill.operators.joins import skew_join, semi_join
from waybill.plans.transform import Batch, clean_records, is_valid_record
from waybill.schemas import (
    DELIVERIES,
    EVENTS,
    FOREIGN_KEYS,
    KNOWN_STATUSES,
    RUN_DATE,
    Entity,
)
from waybill.sources.folders import materialize


def failing_records(tables: Mapping[Entity, DataFrame]) -> DataFrame:
    """Return one row per warehouse record and violated rule.

    Rows that share a key are assumed to be exact duplicates.
    """
    validated_by_entity = {
        DELIVERIES: _validate_deliveries(tables, []),
        EVENTS: _with_violations(
            tables, EVENTS, [], _build_violation("duplicate_event", F.col("count") > 1)
        ),
    }
    violations = union_all(
        records.select(
            F.inline("offences"), F.col(entity.key).alias("record_id"), "count"
        )
        for entity, records in validated_by_entity.items()
    )
    return violations.select(
        "rule_name", "record_id", "bad_value", F.col("count").alias("row_count")
    )


def get_valid_deliveries(tables: Mapping[Entity, DataFrame]) -> DataFrame:
    """Return the deliveries that `failing_records` does not report."""
    validated_df = _validate_deliveries(tables, DELIVERIES.columns)
    return validated_df.filter(F.array_size("offences") == 0).select(
        *DELIVERIES.columns
    )


def _validate_deliveries(
    tables: Mapping[Entity, DataFrame], extra_columns: list[str]
) -> DataFrame:
    """Annotate deliveries with their rule violations.

    Foreign keys are checked here, before the fact table replaces unmatched ones with nulls.
    """
    status = F.col("delivery_status")
    is_duplicate = F.col("count") > 1
    return _with_violations(
        tables,
        DELIVERIES,
        [*extra_columns, "delivery_status", "distance_km", "delivery_attempts"],
        _build_violation("duplicate_delivery", is_duplicate),
        _build_violation("missing_status", status.isNull()),
        _build_violation("unknown_status", ~status.isin(*KNOWN_STATUSES), status),
        _build_violation("negative_distance", F.col("distance_km") < 0),
        _build_violation("invalid_attempts", F.col("delivery_attempts") < 1),
    )


def _build_violation(
    name: str, condition: Column, value: Column | None = None
) -> Column:
    bad_value = F.lit(value).cast("string")
    return F.when(
        condition,
        F.struct(F.lit(name).alias("rule_name"), bad_value.alias("bad_value")),
    )


def _with_violations(
    tables: Mapping[Entity, DataFrame],
    entity: Entity,
    columns: list[str],
    *rules: Column,
) -> DataFrame:
    """Deduplicate records, adding `count` and their rule and foreign key violations (`offences`)."""
    foreign_keys = FOREIGN_KEYS[entity]
    group_columns = dict.fromkeys(
        [entity.key, *columns, *(fk.column for fk in foreign_keys)]
    )
    records = tables[entity].groupBy(*group_columns).count()
    for fk in foreign_keys:
        match_col = f"known_{fk.role}"
        parent_keys = (
            tables[fk.parent].select(F.col(fk.parent.key).alias(fk.column)).distinct()
        )
        records = skew_join(
            records, parent_keys.withColumn(match_col, F.lit(True)), [fk.column]
        )
        is_orphan = F.col(fk.column).isNotNull() & F.col(match_col).isNull()
        rules += (_build_violation(f"unknown_{fk.role}", is_orphan, F.col(fk.column)),)
    return records.withColumn("offences", F.array_compact(F.array(*rules)))


def build_change_feed(target_df: DataFrame, source_df: DataFrame) -> DataFrame:
    """Classify processed deliveries as INSERT, UPDATE or UNCHANGED when merged in date order.

    A delivery has at most one version per run date, which bounds its window partition.
    """
    compare_columns = sorted(DELIVERIES.attributes)
    attributes = F.struct(*compare_columns)
    existing_df = target_df.select(*DELIVERIES.columns).distinct()
    key_window = Window.partitionBy("delivery_id").orderBy(RUN_DATE)
    version_pairs = (
        source_df.select(RUN_DATE, "delivery_id", attributes.alias("new"))
        .withColumn("earlier", F.lag("new").over(key_window))
        .join(
            existing_df.select("delivery_id", attributes.alias("stored")),
            "delivery_id",
            "left",
        )
        .withColumn("old", F.coalesce("earlier", "stored"))
    )
    old, new = F.col("old"), F.col("new")
    diff_exprs = [
        F.when(~old[name].eqNullSafe(new[name]), name) for name in compare_columns
    ]
    changed_columns = F.when(
        old.isNotNull(), F.nullif(F.concat_ws(",", *diff_exprs), F.lit(""))
    )
    change_type = (
        F.when(old.isNull(), "INSERT")
        .when(changed_columns.isNull(), "UNCHANGED")
        .otherwise("UPDATE")
    )
    return version_pairs.select(
        RUN_DATE,
        "delivery_id",
        change_type.alias("change_type"),
        changed_columns.alias("changed_columns"),
        old["delivery_status"].alias("old_status"),
        new["delivery_status"].alias("new_status"),
    )


def find_recoverable_events(
    batch: Batch, deliveries: DataFrame, events: DataFrame
) -> DataFrame:
    """Return cleaned events that never load only because their delivery arrived in another run.

    Args:
        deliveries, events: the warehouse tables before the batch is loaded.
    """
    candidates = batch.screened(EVENTS).filter(all_not_null(EVENTS.required))
    flagged_df = candidates.select(
        RUN_DATE, *EVENTS.columns, is_valid_record().alias("loads")
    )
    deduped_df = latest_per_key(flagged_df, ["event_id"], ["loads", RUN_DATE])
    rejected_df = materialize(deduped_df.filter(~F.col("loads")))

    def find_matching_keys(table: DataFrame, key: str) -> DataFrame:
        """Return the keys of rejected events that also appear in `table`.

        If few events were rejected, their keys are broadcast to avoid shuffling the table.
        """
        return semi_join(
            table.select(key), rejected_df.select(key).distinct()
        ).distinct()

    accepted_ids = batch.processed(DELIVERIES).select("delivery_id")
    known_ids = find_matching_keys(
        deliveries.select("delivery_id").unionByName(accepted_ids), "delivery_id"
    )
    missing_events = rejected_df.join(
        find_matching_keys(events, "event_id"), "event_id", "left_anti"
    )
    return clean_records(
        skew_join(missing_events, known_ids, ["delivery_id"], "left_semi"),
        EVENTS,
        [RUN_DATE],
    )


def find_recoverable_deliveries(batch: Batch) -> DataFrame:
    """Return deliveries whose latest version was rejected only for a gap in that date's snapshots.

    Their driver, vehicle and locations each appear in some snapshot, so they exist in the
    dimension tables.
    """
    candidates = batch.screened(DELIVERIES).filter(all_not_null(DELIVERIES.required))
    rejected_df = latest_per_key(candidates, ["delivery_id"], [RUN_DATE]).filter(
        ~is_valid_record()
    )
    all_dates_batch = Batch(batch.records, run=[])
    revalidated_df = all_dates_batch.with_reasons(
        rejected_df.drop("reasons"), DELIVERIES
    )
    return clean_records(
        revalidated_df.filter(is_valid_record()), DELIVERIES, [RUN_DATE]
    )


def compute_rollback_risk(batch: Batch) -> DataFrame:
    """Count, per dataset and date, the rows that reloading that date would revert to older values.

    A record has at most one version per run date, which bounds its window partition.
    """

    def flag_versions(entity: Entity) -> DataFrame:
        latest_first = Window.partitionBy(entity.key).orderBy(F.desc(RUN_DATE))
        attributes = F.struct(*entity.attributes)
        return batch.processed(entity).select(
            F.lit(entity.dataset).alias("dataset"),
            RUN_DATE,
            (F.row_number().over(latest_first) > 1).alias("superseded"),
            (~attributes.eqNullSafe(F.first(attributes).over(latest_first))).alias(
                "reverted"
            ),
        )

    return (
        union_all(map(flag_versions, batch.records))
        .groupBy("dataset", RUN_DATE)
        .agg(
            F.count("*").alias("batch_rows"),
            F.count_if("superseded").alias("superseded_rows"),
            F.count_if("reverted").alias("reverted_rows"),
        )
    )
