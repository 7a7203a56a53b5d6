"""Delivery lifecycle analytics based on the event log. Duplicate rows are counted once."""

from __future__ import annotations

from fractions import Fraction

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from waybill.functions.times import minutes_between, seconds_between
from waybill.operators.dedup import all_not_null, latest_per_key
from waybill.operators.ordered import OrderedGroups
from waybill.operators.quantiles import exact_quantiles
from waybill.schemas import FINAL_STATUSES, KNOWN_STATUSES, OPEN_STATUSES

_SCAN_ORDER = ["event_timestamp", "event_id"]
_FINAL_STAGE = len(OPEN_STATUSES) + 1
_STEPS_AT_PICKUP = 2


def build_scan_sequences(
    events: DataFrame, *columns: str, scratch: str | None = None
) -> OrderedGroups:
    """Order each delivery's events by timestamp and event ID, keeping status and `columns`.

    The result is partitioned by delivery, so grouping it by delivery needs no further shuffle.
    """
    scans = events.select("delivery_id", *_SCAN_ORDER, "status", *columns)
    return OrderedGroups.of(scans, ["delivery_id"], _SCAN_ORDER, scratch)


def build_status_timeline(deliveries: DataFrame, events: DataFrame) -> DataFrame:
    """Return each delivery's five expected steps, with a summary of the scans for each step.

    Each delivery is unioned with its events as a row with a null timestamp. That row sorts first,
    and its status and locations are forward-filled onto the scans. This shuffles both tables once
    and avoids a join.
    """
    plan_cols = ["delivery_status", "pickup_location_id", "delivery_location_id"]
    plans = deliveries.select("delivery_id", F.struct(*plan_cols).alias("own_plan"))
    events_and_plans = events.unionByName(plans, allowMissingColumns=True)
    scans = (
        build_scan_sequences(events_and_plans, "location_id", "own_plan")
        .with_earlier_max("plan", F.col("own_plan"))
        .rows.withColumn("plan", F.coalesce("own_plan", "plan"))
        .filter(F.col("plan").isNotNull())
        .select("delivery_id", "plan.*", "status", "event_timestamp", "location_id")
    )

    def aggregate_step(step_no: int, status: Column) -> Column:
        role = "pickup" if step_no <= _STEPS_AT_PICKUP else "delivery"
        location = F.col(f"{role}_location_id")
        is_match = F.col("status") == status
        return F.struct(
            F.lit(step_no).alias("step_no"),
            status.alias("expected_status"),
            location.alias("expected_location_id"),
            F.count_if(is_match).alias("event_count"),
            F.min(F.when(is_match, F.col("event_timestamp"))).alias("first_event_time"),
            (F.count_if(is_match & (F.col("location_id") == location)) > 0).alias(
                "location_confirmed"
            ),
        )

    statuses = [*map(F.lit, OPEN_STATUSES), F.col("delivery_status")]
    steps = [
        aggregate_step(step_no, status)
        for step_no, status in enumerate(statuses, start=1)
    ]
    return (
        scans.groupBy("delivery_id", *plan_cols)
        .agg(F.array(*steps).alias("steps"))
        .select("delivery_id", F.inline("steps"))
    )


def compute_milestones(events: DataFrame) -> DataFrame:
    """Return each delivery's earliest time per open status and its latest final status and time."""
    ts = F.col("event_timestamp")
    status = F.col("status")
    milestones = {
        f"{name.lower()}_at": F.min(F.when(status == name, ts))
        for name in OPEN_STATUSES
    }
    is_final = ts.isNotNull() & status.isin(*FINAL_STATUSES)
    per_delivery = (
        build_scan_sequences(events)
        .rows.groupBy("delivery_id")
        .agg(
            F.count("*").alias("event_count"),
            *(expr.alias(name) for name, expr in milestones.items()),
            F.max(F.when(is_final, F.struct(*_SCAN_ORDER, status))).alias("closing"),
        )
    )
    return per_delivery.select(
        "delivery_id",
        "event_count",
        *milestones,
        F.col("closing.event_timestamp").alias("closed_at"),
        F.col("closing.status").alias("final_status"),
        minutes_between("assigned_at", "closing.event_timestamp").alias(
            "cycle_minutes"
        ),
    )


def find_status_mismatches(deliveries: DataFrame, events: DataFrame) -> DataFrame:
    """Find deliveries missing from either table, or whose status differs from their latest scan."""
    delivery_statuses = deliveries.groupBy("delivery_id").agg(
        F.max("delivery_status").alias("delivery_status"), F.lit(True).alias("recorded")
    )
    scans = events.select("delivery_id", *_SCAN_ORDER, "status")
    latest_scans = latest_per_key(scans, ["delivery_id"], _SCAN_ORDER)
    finding = (
        F.when(F.col("event_id").isNull(), "NO_EVENTS")
        .when(F.col("recorded").isNull(), "NO_DELIVERY")
        .when(~F.col("delivery_status").eqNullSafe(F.col("status")), "STATUS_MISMATCH")
    )
    return (
        delivery_statuses.join(latest_scans, "delivery_id", "full")
        .select(
            "delivery_id",
            finding.alias("finding"),
            "delivery_status",
            F.col("event_id").alias("last_event_id"),
            F.col("status").alias("last_event_status"),
        )
        .filter(F.col("finding").isNotNull())
    )


def find_sequence_violations(events: DataFrame) -> DataFrame:
    """Find scans that repeat a status, follow a final status, move backward or skip a step."""

    def get_stage(status: Column) -> Column:
        open_stage = F.zeroifnull(F.array_position(F.lit(list(OPEN_STATUSES)), status))
        return F.when(status.isin(*FINAL_STATUSES), _FINAL_STAGE).otherwise(open_stage)

    status = F.col("status")
    previous = F.col("previous_status")
    violation = (
        F.when(status == previous, "REPEATED")
        .when(get_stage(previous) == _FINAL_STAGE, "AFTER_FINAL")
        .when(get_stage(status) < get_stage(previous), "BACKWARD")
        .when(
            (get_stage(status) > get_stage(previous) + 1) & (status != "CANCELLED"),
            "SKIPPED",
        )
    )
    timestamped_events = events.filter(all_not_null(["event_timestamp"]))
    sequences = build_scan_sequences(
        timestamped_events.filter(status.isin(*KNOWN_STATUSES))
    )
    return (
        sequences.with_previous("previous_status", status)
        .rows.select("event_id", "delivery_id", "event_timestamp", previous, status)
        .withColumn("violation", violation)
        .filter(F.col("violation").isNotNull())
    )


def compute_transition_times(events: DataFrame) -> DataFrame:
    """Compute the count and the mean, exact median and p90 duration of each status transition."""
    sequences = build_scan_sequences(
        events.filter(all_not_null(["status", "event_timestamp"]))
    )
    transitions = (
        sequences.with_previous("before", F.struct("status", "event_timestamp"))
        .rows.filter(F.col("before").isNotNull())
        .select(
            F.col("before.status").alias("from_status"),
            F.col("status").alias("to_status"),
            seconds_between("before.event_timestamp", "event_timestamp").alias(
                "seconds"
            ),
        )
    )
    group_cols = ["from_status", "to_status"]
    quantiles = {"median": Fraction(1, 2), "p90": Fraction(9, 10)}
    duration_stats = exact_quantiles(transitions, group_cols, "seconds", **quantiles)
    return duration_stats.select(
        *group_cols,
        F.col("count").alias("transition_count"),
        (F.col("mean") / 60).alias("avg_minutes"),
        (F.col("median") / 60).alias("median_minutes"),
        (F.col("p90") / 60).alias("p90_minutes"),
    )
