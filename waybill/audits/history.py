"""Reconstruct the dimension history that full-row upserts overwrite.

Every function first deduplicates the snapshots to one row per key and date, so each window
partition is bounded by the number of run dates.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from waybill.operators.dedup import latest_per_key
from waybill.operators.frames import conform_to_schema
from waybill.schemas import RUN_DATE, Entity


def get_daily_snapshots(snapshots: DataFrame, entity: Entity) -> DataFrame:
    """Return the latest raw row for each non-null key and snapshot date."""
    keyed_df = snapshots.filter(F.col(entity.key).isNotNull())
    return latest_per_key(keyed_df, [entity.key, RUN_DATE], ["record_seq"]).drop(
        "record_seq"
    )


def build_scd2_history(snapshots: DataFrame, entity: Entity) -> DataFrame:
    """Build an SCD Type 2 history in which each version is valid until the next one starts."""
    key_window = Window.partitionBy(entity.key).orderBy(RUN_DATE)
    attributes = F.struct(*entity.attributes)
    versions = (
        conform_to_schema(
            get_daily_snapshots(snapshots, entity), entity.schema, keep=[RUN_DATE]
        )
        .withColumn(
            "unchanged", attributes.eqNullSafe(F.lag(attributes).over(key_window))
        )
        .filter(~F.col("unchanged"))
    )
    valid_to = F.lead(RUN_DATE).over(key_window)
    return versions.select(
        entity.key,
        F.row_number().over(key_window).alias("version_no"),
        *entity.attributes,
        F.col(RUN_DATE).alias("valid_from"),
        valid_to.alias("valid_to"),
        valid_to.isNull().alias("is_current"),
    )


def diff_snapshots(snapshots: DataFrame, entity: Entity) -> DataFrame:
    """Return the dimension members ADDED, REMOVED or CHANGED between consecutive snapshots."""
    dates = (
        snapshots.select(RUN_DATE)
        .distinct()
        .agg(F.sort_array(F.collect_list(RUN_DATE)))
        .scalar()
    )
    date_index = F.array_position("dates", F.col(RUN_DATE)).cast("int") - 1
    key_window = Window.partitionBy(entity.key).orderBy(RUN_DATE)
    attributes = F.struct(*entity.attributes)
    member_snapshots = (
        get_daily_snapshots(snapshots, entity)
        .withColumn("dates", dates)
        .select(
            F.col(entity.key).alias("member_id"),
            RUN_DATE,
            F.get("dates", date_index - 1).alias("previous_list"),
            F.get("dates", date_index + 1).alias("next_list"),
            F.lag(RUN_DATE).over(key_window).alias("last_seen"),
            F.lead(RUN_DATE).over(key_window).alias("next_seen"),
            attributes.eqNullSafe(F.lag(attributes).over(key_window)).alias(
                "unchanged"
            ),
        )
    )

    def build_change(kind: Column, from_col: str, to_col: str) -> Column:
        return F.struct(
            F.col(to_col).alias("on"),
            F.col(from_col).alias("since"),
            kind.alias("kind"),
        )

    was_absent = ~F.col("last_seen").eqNullSafe(F.col("previous_list"))
    upsert_kind = F.when(was_absent, "ADDED").when(~F.col("unchanged"), "CHANGED")
    delete_kind = F.when(~F.col("next_seen").eqNullSafe(F.col("next_list")), "REMOVED")
    changes = F.array(
        build_change(upsert_kind, "previous_list", RUN_DATE),
        build_change(delete_kind, RUN_DATE, "next_list"),
    )
    return (
        member_snapshots.select("member_id", F.inline(changes))
        .filter(F.col("kind").isNotNull() & F.col("since").isNotNull())
        .select(
            F.lit(entity.name).alias("entity"),
            F.col("on").alias(RUN_DATE),
            "member_id",
            F.col("since").alias("previous_date"),
            F.col("kind").alias("change_type"),
        )
    )
