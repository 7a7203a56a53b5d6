"""Live operational tables: counts, current statuses and alerts.

Each function starts a streaming query whose final result is independent of arrival order and
micro-batch boundaries. Calling it again on the same warehouse resumes from the checkpoint.

The tables are partitioned by day. Spark's state store tracks which partitions contain each
delivery and emits only the deliveries changed by a batch. Each batch therefore reads and writes
only the affected partitions, regardless of the history's length or a delivery id's age.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from waybill.analytics.lifecycle import build_scan_sequences
from waybill.functions.measures import is_late, with_measures
from waybill.functions.times import truncate_to_day, hour_start, minutes_between
from waybill.operators.dedup import all_not_null, deduplicate_stream
from waybill.operators.joins import skew_join, anti_join
from waybill.plans.marts import outcome_counts
from waybill.plans.transform import clean_records
from waybill.schemas import (
    DELIVERIES,
    EVENTS,
    FINAL_STATUSES,
    OPEN_STATUSES,
    TEXT,
    TIME,
    schema_of,
)
from waybill.sources.table import DAY, get_distinct_dates
from waybill.sources.warehouse import Warehouse
from waybill.streaming.micro_batches import StreamingResult, MicroBatch, for_each_batch

STALL_THRESHOLD = dt.timedelta(hours=3)

_SCAN_GAP_SCHEMA = schema_of(
    event_id=TEXT, delivery_id=TEXT, status=TEXT, silent_since=TIME, resumed_at=TIME
)


def daily_counts(
    records: DataFrame,
    warehouse: Warehouse,
    trigger_interval: dt.timedelta | None = None,
) -> StreamingResult:
    """Maintain outcome counts per delivery day, counting only each delivery's latest record."""
    cleaned = clean_records(
        records.filter(all_not_null(DELIVERIES.required)),
        DELIVERIES,
        keep=["record_seq"],
    )
    version = F.struct("record_seq", "delivery_day", "delivery_status", "is_late")
    latest_deliveries = (
        with_measures(cleaned)
        .groupBy("delivery_id")
        .agg(F.max(version).alias("version"), _collect_distinct_dates("delivery_day"))
        .select("delivery_id", "version.*", "days")
    )

    def count_by_day(deliveries: DataFrame) -> DataFrame:
        return deliveries.groupBy("delivery_day").agg(*outcome_counts())

    deliveries_table = warehouse.live("counted_deliveries", "delivery_day")
    deliveries_table.create_if_absent(latest_deliveries.drop("days").schema)
    counts_table = warehouse.live("daily_counts").create_if_absent(
        count_by_day(deliveries_table.read(())).schema
    )

    def process_batch(batch: MicroBatch) -> None:
        changed_deliveries = batch.keep(batch.rows)
        affected_keys = _explode_delivery_keys(changed_deliveries)
        deliveries_table.replace(affected_keys, changed_deliveries.drop("days"))
        affected_days = affected_keys.select(
            F.col(DAY).alias("delivery_day")
        ).distinct()
        counts_table.replace(
            affected_days,
            count_by_day(deliveries_table.read(get_distinct_dates(affected_keys, DAY))),
        )

    checkpoint = warehouse.stream_checkpoint("daily_counts")
    query = for_each_batch(
        latest_deliveries,
        process_batch,
        checkpoint,
        trigger_interval,
        output_mode="update",
    )
    return StreamingResult(query, counts_table.read)


def delivery_status(
    records: DataFrame,
    warehouse: Warehouse,
    trigger_interval: dt.timedelta | None = None,
) -> StreamingResult:
    """Maintain each delivery's latest status and location, by event time and then arrival order."""
    events = clean_records(records, EVENTS, keep=["record_seq"])
    scan = F.struct(
        "event_timestamp", "record_seq", "event_id", "location_id", "status"
    )
    statuses = (
        events.filter(all_not_null([*EVENTS.required, "event_timestamp"]))
        .groupBy("delivery_id")
        .agg(
            F.max(scan).alias("last"),
            F.min("event_timestamp").alias("first_event_time"),
            _collect_distinct_dates("event_timestamp"),
        )
        .select(
            "delivery_id",
            F.col("last.event_id").alias("last_event_id"),
            F.col("last.event_timestamp").alias("last_event_time"),
            "last.location_id",
            "last.status",
            "first_event_time",
            F.col("last.status")
            .isin(*FINAL_STATUSES)
            .eqNullSafe(True)
            .alias("is_closed"),
            "days",
        )
    )
    status_table = warehouse.live("delivery_status", "first_event_time")
    status_table.create_if_absent(statuses.drop("days").schema)

    def process_batch(batch: MicroBatch) -> None:
        changed_deliveries = batch.keep(batch.rows)
        status_table.replace(
            _explode_delivery_keys(changed_deliveries), changed_deliveries.drop("days")
        )

    checkpoint = warehouse.stream_checkpoint("delivery_status")
    query = for_each_batch(
        statuses, process_batch, checkpoint, trigger_interval, output_mode="update"
    )
    return StreamingResult(query, status_table.read)


def hourly_zone_events(
    events: DataFrame,
    locations: DataFrame,
    warehouse: Warehouse,
    trigger_interval: dt.timedelta | None = None,
) -> StreamingResult:
    """Maintain counts of scans, completions and failures per zone and event-time hour."""
    hour = hour_start("event_timestamp").alias("hour_start")
    timestamped_events = events.filter(all_not_null(["event_timestamp"]))
    deduplicated_events = deduplicate_stream(
        timestamped_events.select("event_id", hour, "location_id", "status"),
        ["event_id"],
    )
    group_keys = ["hour_start", "zone"]

    def count_by_zone(scans: DataFrame) -> DataFrame:
        """Count scans per zone and hour, pre-aggregating by location to avoid hub join skew."""
        location_counts = scans.groupBy("hour_start", "location_id").agg(
            F.count("*").alias("event_count"),
            F.count_if(F.col("status") == "DELIVERED").alias("delivered_events"),
            F.count_if(F.col("status") == "FAILED").alias("failed_events"),
        )
        counts_with_zone = location_counts.join(
            locations.select("location_id", "zone"), "location_id", "left"
        )
        return counts_with_zone.groupBy(*group_keys).agg(
            *(F.sum(c).alias(c) for c in location_counts.columns[2:])
        )

    counts_table = warehouse.live("hourly_zone_events").create_if_absent(
        count_by_zone(deduplicated_events).schema
    )

    def process_batch(batch: MicroBatch) -> None:
        batch.add_counts(counts_table, count_by_zone(batch.rows), group_keys)

    checkpoint = warehouse.stream_checkpoint("hourly_zone_events")
    query = for_each_batch(
        deduplicated_events, process_batch, checkpoint, trigger_interval
    )
    return StreamingResult(query, counts_table.read)


def late_alerts(
    deliveries: DataFrame,
    events: DataFrame,
    warehouse: Warehouse,
    trigger_interval: dt.timedelta | None = None,
) -> StreamingResult:
    """Append one alert for each DELIVERED scan that is late relative to its scheduled time.

    Either stream may lag arbitrarily behind the other. A stream-stream join would put all scans
    for a skewed delivery id in one partition, so each delivery's deadline is kept in the state
    store and joined to scans stored in a table.
    """
    deadline_columns = ["delivery_id", "driver_id", "scheduled_delivery_time"]
    scan_columns = ["event_id", "delivery_id", "event_timestamp"]
    new_deadlines = deliveries.select(*deadline_columns)
    new_scans = events.filter(F.col("status") == "DELIVERED").select(*scan_columns)
    new_scans = new_scans.filter(all_not_null(scan_columns))
    delay = minutes_between("scheduled_delivery_time", "event_timestamp")

    def build_alerts(df: DataFrame) -> DataFrame:
        return df.filter(is_late(delay)).select(
            "event_id",
            *deadline_columns,
            "event_timestamp",
            delay.alias("delay_minutes"),
        )

    combined_stream = new_deadlines.unionByName(new_scans, allowMissingColumns=True)
    deadline_aggregates = [
        F.max(column).alias(column) for column in deadline_columns[1:]
    ]
    changes = _aggregate_scans_and_deliveries(
        combined_stream, scan_columns, *deadline_aggregates
    )
    scans_table = warehouse.live("delivery_scans", EVENTS.time).create_if_absent(
        new_scans.schema
    )
    alerts_table = warehouse.live("late_alerts", EVENTS.time).create_if_absent(
        build_alerts(combined_stream).schema
    )

    def process_batch(batch: MicroBatch) -> None:
        batch_scans, changed_deliveries = _split_scans_and_deliveries(
            batch.keep(batch.rows)
        )
        batch.append(scans_table, batch_scans)
        deadlines = changed_deliveries.filter(all_not_null(["scheduled_delivery_time"]))
        alerts = build_alerts(
            skew_join(
                scans_table.find(_explode_delivery_keys(deadlines)),
                deadlines,
                ["delivery_id"],
                "inner",
            )
        ).distinct()
        batch.append(
            alerts_table,
            alerts.join(
                alerts_table.find(_explode_delivery_keys(deadlines)),
                "event_id",
                "left_anti",
            ),
        )

    checkpoint = warehouse.stream_checkpoint("late_alerts")
    query = for_each_batch(
        changes, process_batch, checkpoint, trigger_interval, output_mode="update"
    )
    return StreamingResult(query, alerts_table.read)


def detect_stalled_deliveries(
    events: DataFrame,
    warehouse: Warehouse,
    trigger_interval: dt.timedelta | None = None,
) -> StreamingResult:
    """Maintain a table of open-status scans followed by a gap longer than `STALL_THRESHOLD`.

    Stream time is the maximum event time seen so far, never wall-clock time. Each batch recomputes
    gaps only for the affected deliveries, so a late-arriving scan that fills a gap retracts the
    stall. Ongoing gaps are stored and become stalls once they exceed the threshold in stream time.
    """
    timestamped_events = events.filter(all_not_null(["event_timestamp"]))
    timestamped_events = timestamped_events.select(
        "event_id", "delivery_id", "status", "event_timestamp"
    )
    scans_table = warehouse.live("scans", EVENTS.time).create_if_absent(
        timestamped_events.schema
    )
    stalls_table = warehouse.live("stalls", "silent_since").create_if_absent(
        _SCAN_GAP_SCHEMA
    )
    # These gaps started within `STALL_THRESHOLD` of the stream time, so the table stays bounded.
    ongoing_gaps_table = warehouse.live("ongoing_silences").create_if_absent(
        _SCAN_GAP_SCHEMA
    )

    def process_batch(batch: MicroBatch) -> None:
        batch_scans, changed_deliveries = _split_scans_and_deliveries(
            batch.keep(batch.rows)
        )
        batch.append(scans_table, batch_scans)
        recomputed_gaps = _find_scan_gaps(
            scans_table.find(_explode_delivery_keys(changed_deliveries)), batch.scratch
        )
        unchanged_gaps = anti_join(
            ongoing_gaps_table.read(), changed_deliveries.select("delivery_id")
        )
        gaps = batch.keep(recomputed_gaps.unionByName(unchanged_gaps))

        previous_stream_time = stalls_table.version().marks.get("stream_time")
        max_event_time = F.greatest(
            F.max("event_timestamp"), F.lit(previous_stream_time).cast(TIME)
        )
        stream_time = batch_scans.agg(max_event_time.cast("string")).first()[0]
        if not batch.is_applied_to(stalls_table):
            commit_metadata = {**batch.mark, "stream_time": stream_time}
            stalls_table.replace(
                _explode_delivery_keys(changed_deliveries),
                gaps.filter(_is_stalled(stream_time)),
                commit_metadata,
            )
        ongoing_gaps_table.overwrite(gaps.filter(~_is_stalled(stream_time)))

    changes = _aggregate_scans_and_deliveries(
        timestamped_events, timestamped_events.columns
    )
    checkpoint = warehouse.stream_checkpoint("stalls")
    query = for_each_batch(
        changes, process_batch, checkpoint, trigger_interval, output_mode="update"
    )
    return StreamingResult(query, stalls_table.read)


def _collect_distinct_dates(time_column: str) -> Column:
    """Aggregate a column's distinct dates, including null, into a `days` array.

    The array's size is bounded by the number of calendar days the data spans.
    """
    return F.collect_set(F.struct(truncate_to_day(time_column).alias(DAY))).alias(
        "days"
    )


def _explode_delivery_keys(deliveries: DataFrame) -> DataFrame:
    """Explode `days` into table lookup keys, one row per delivery and day."""
    return deliveries.select("delivery_id", F.inline("days"))


def _aggregate_scans_and_deliveries(
    stream: DataFrame, scan_columns: list[str], *aggregates: Column
) -> DataFrame:
    """Apply a stateful aggregation per distinct `scan` and per delivery (where `scan` is null)."""
    scan = F.when(F.col("event_id").isNotNull(), F.struct(*scan_columns))
    grouping_levels = F.when(scan.isNull(), F.array(scan)).otherwise(
        F.array(scan, F.lit(None))
    )
    grouped = stream.withColumn("scan", F.explode(grouping_levels)).groupBy(
        "delivery_id", "scan"
    )
    return grouped.agg(_collect_distinct_dates(EVENTS.time), *aggregates)


def _split_scans_and_deliveries(changes: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Split a batch from `_aggregate_scans_and_deliveries` into scan rows and delivery rows."""
    is_scan = F.col("scan").isNotNull()
    return changes.filter(is_scan).select("scan.*"), changes.filter(~is_scan).drop(
        "scan"
    )


def _find_scan_gaps(scans: DataFrame, scratch_dir: str) -> DataFrame:
    """Return open-status scans whose next scan is missing or more than `STALL_THRESHOLD` later."""
    return (
        build_scan_sequences(scans, scratch=scratch_dir)
        .with_next("resumed_at", F.col("event_timestamp"))
        .rows.withColumnRenamed("event_timestamp", "silent_since")
        .filter(F.col("status").isin(*OPEN_STATUSES))
        .filter(F.col("resumed_at").isNull() | _is_stalled(None))
        .select(*_SCAN_GAP_SCHEMA.fieldNames())
    )


def _is_stalled(stream_time: str | None) -> Column:
    gap_end = F.coalesce("resumed_at", F.lit(stream_time).cast(TIME))
    return (gap_end > F.col("silent_since") + F.lit(STALL_THRESHOLD)).eqNullSafe(True)
