"""Audits of raw records: what the transform rejects, sets to null, or deduplicates."""

from __future__ import annotations

import datetime as dt
from collections.abc import Collection, Mapping

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructField

from waybill.functions.measures import is_late
from waybill.functions.parsing import parse_as, parse_timestamp
from waybill.functions.times import truncate_to_day
from waybill.operators.frames import create_dates_df, union_all
from waybill.plans.transform import Batch, is_valid_record, row_count_metrics
from waybill.schemas import KNOWN_STATUSES, RUN_DATE, TEXT, Entity

_PARSE_OUTCOMES = ("null", "blank", "readable", "unreadable")

# A feed's volume is flagged if it falls outside the previous week's range by this factor.
VOLUME_TOLERANCE = 2


def get_rejected_records(batch: Batch, entity: Entity) -> DataFrame:
    """Return the raw records that fail validation, with all their rejection reasons."""
    return (
        batch.screened(entity)
        .filter(~is_valid_record())
        .withColumns(
            {
                "first_reason": F.get("reasons", 0),
                "reasons": F.array_join("reasons", ","),
            }
        )
    )


def reconcile_row_counts(batch: Batch) -> DataFrame:
    """Break down the received row count into dropped and kept rows per entity and run."""
    id_batch = batch.ids_only()
    validated_df = union_all(
        id_batch.screened(entity, counted=True).select(
            _entity_column(entity), *id_batch.run, "copies", "reasons"
        )
        for entity in id_batch.records
    )
    return validated_df.groupBy("entity", *batch.run).agg(*row_count_metrics())


def find_key_conflicts(records: Mapping[Entity, DataFrame]) -> DataFrame:
    """Find null and duplicate keys per run date, flagging duplicates with conflicting values."""
    contents_df = union_all(
        df.select(
            _entity_column(entity),
            RUN_DATE,
            F.col(entity.key).alias("key_value"),
            F.array(*(F.col(name).cast("string") for name in entity.attributes)).alias(
                "content"
            ),
        )
        for entity, df in records.items()
    )
    group_keys = ["entity", RUN_DATE, "key_value"]
    row_count = F.sum("count")
    version_count = F.count("*")
    problem = (
        F.when(F.col("key_value").isNull(), "NULL_KEY")
        .when(version_count > 1, "CONFLICT")
        .when(row_count > 1, "REPEAT")
    )
    return (
        contents_df.groupBy(*group_keys, "content")
        .count()
        .groupBy(*group_keys)
        .agg(
            problem.alias("problem"),
            row_count.alias("row_count"),
            version_count.alias("version_count"),
        )
        .filter(F.col("problem").isNotNull())
    )


def profile_parse_failures(records: Mapping[Entity, DataFrame]) -> DataFrame:
    """Count null, blank, parseable and unparseable values per run date and non-string column."""

    def classify_field(field: StructField) -> Column:
        raw_value = F.col(field.name)
        outcome = (
            F.when(raw_value.isNull(), "null")
            .when(F.trim(raw_value) == "", "blank")
            .when(parse_as(raw_value, field.dataType).isNotNull(), "readable")
            .otherwise("unreadable")
        )
        return F.struct(
            F.lit(field.name), outcome.alias("kind"), raw_value.alias("text")
        )

    def unpivot_typed_columns(entity: Entity) -> DataFrame:
        fields = F.array(
            *(
                classify_field(field)
                for field in entity.schema
                if field.dataType != TEXT
            )
        )
        exploded_fields = F.inline(fields).alias("column_name", "kind", "text")
        return records[entity].select(RUN_DATE, exploded_fields)

    values_df = union_all(map(unpivot_typed_columns, records))
    unparseable = F.when(F.col("kind") == "unreadable", F.col("text")).alias(
        "unreadable"
    )
    value_counts_df = values_df.groupBy(
        RUN_DATE, "column_name", "kind", unparseable
    ).count()
    sort_key = F.when(
        F.col("unreadable").isNotNull(), F.struct(-F.col("count"), "unreadable")
    )
    return value_counts_df.groupBy(RUN_DATE, "column_name").agg(
        F.sum("count").alias("row_count"),
        *(
            F.sum(F.when(F.col("kind") == outcome, F.col("count")).otherwise(0)).alias(
                f"{outcome}_count"
            )
            for outcome in _PARSE_OUTCOMES
        ),
        F.min_by("unreadable", sort_key).alias("top_unreadable"),
    )


def compute_arrival_lags(records: Mapping[Entity, DataFrame]) -> DataFrame:
    """Count IDs by days from business date to first arrival, with the cumulative share."""

    def compute_entity_lags(entity: Entity) -> DataFrame:
        business_date = truncate_to_day(parse_timestamp(F.col(entity.time)))
        return (
            records[entity]
            .filter(F.col(entity.key).isNotNull())
            .groupBy(entity.key)
            .agg(
                F.min_by(F.datediff(RUN_DATE, business_date), "record_seq").alias(
                    "lag_days"
                )
            )
            .select(_entity_column(entity), "lag_days")
        )

    histogram_df = (
        union_all(map(compute_entity_lags, records))
        .groupBy("entity", "lag_days")
        .agg(F.count("*").alias("record_count"))
    )
    has_lag = F.col("lag_days").isNotNull()
    count_with_lag = F.sum(F.when(has_lag, F.col("record_count")))
    entity_window = Window.partitionBy("entity")
    share = count_with_lag.over(
        entity_window.orderBy("lag_days")
    ) / count_with_lag.over(entity_window)
    return histogram_df.withColumn("cumulative_share", F.when(has_lag, share))


def check_feed_volumes(
    records: Mapping[Entity, DataFrame], last_date: dt.date | None = None
) -> DataFrame:
    """Compare each feed's row count per run date with its range over the previous week.

    A full week includes the weekend dip, so only truncated or duplicated feeds fall out of range.
    The verdict is MISSING, TOO_FEW, TOO_MANY, USUAL or, in a feed's first week, NO_HISTORY. Covers
    every date from the first received to the latest received or `last_date`, whichever is later.
    """
    received_df = union_all(
        df.select(_entity_column(entity), RUN_DATE) for entity, df in records.items()
    )
    entity_names = [entity.name for entity in records]
    daily_counts_df = received_df.groupBy(RUN_DATE).agg(
        *(F.count_if(F.col("entity") == name).alias(name) for name in entity_names)
    )
    end_date = F.greatest(F.max(RUN_DATE), F.lit(last_date).cast("date"))
    date_range_df = daily_counts_df.agg(
        F.sequence(F.min(RUN_DATE), end_date).alias("dates")
    )
    volumes_df = (
        date_range_df.select(F.explode("dates").alias(RUN_DATE))
        .join(daily_counts_df, RUN_DATE, "left")
        .fillna(0, entity_names)
        .unpivot(RUN_DATE, entity_names, "entity", "row_count")
    )
    feed_window = Window.partitionBy("entity").orderBy(F.unix_date(RUN_DATE))
    prior_week = feed_window.rangeBetween(-7, -1)
    row_count = F.col("row_count")
    week_min, week_max = (
        agg_func(F.nullifzero(row_count)).over(prior_week)
        for agg_func in (F.min, F.max)
    )
    history_days = F.datediff(
        RUN_DATE, F.min(F.when(row_count > 0, F.col(RUN_DATE))).over(feed_window)
    )
    verdict = (
        F.when(row_count == 0, "MISSING")
        .when((history_days < 7) | week_max.isNull(), "NO_HISTORY")
        .when(row_count * VOLUME_TOLERANCE < week_min, "TOO_FEW")
        .when(row_count >= week_max * VOLUME_TOLERANCE, "TOO_MANY")
        .otherwise("USUAL")
    )
    return volumes_df.withColumns(
        {"week_min": week_min, "week_max": week_max, "verdict": verdict}
    )


def check_batch_acceptance(
    processed_df: DataFrame, dates: Collection[dt.date]
) -> DataFrame:
    """Run pre-load quality checks on each date's processed deliveries. An empty batch fails."""
    status = F.col("delivery_status")
    violations = {
        "bad_statuses": status.isNull() | ~status.isin(*KNOWN_STATUSES),
        "negative_distances": F.col("distance_km") < 0,
        "invalid_attempts": F.col("delivery_attempts") < 1,
        "broken_invariants": F.col("distance_bucket").isNull()
        | ~F.col("is_late").eqNullSafe(is_late(F.col("delay_minutes"))),
    }
    per_id_df = processed_df.groupBy(RUN_DATE, "delivery_id").agg(
        F.count("*").alias("row_count"),
        *(F.count_if(condition).alias(name) for name, condition in violations.items()),
    )
    duplicate_count = F.when(F.col("row_count") > 1, F.col("row_count"))
    per_date_df = (
        per_id_df.withColumn(
            "broken_invariants", F.coalesce(duplicate_count, "broken_invariants")
        )
        .unionByName(
            create_dates_df(processed_df.sparkSession, dates), allowMissingColumns=True
        )
        .groupBy(RUN_DATE)
        .agg(
            *(
                F.coalesce(F.sum(name), F.lit(0)).alias(name)
                for name in ["row_count", *violations]
            )
        )
    )
    return per_date_df.withColumn(
        "passed", (F.col("row_count") > 0) & (F.greatest(*violations) == 0)
    )


def _entity_column(entity: Entity) -> Column:
    return F.lit(entity.name).alias("entity")
