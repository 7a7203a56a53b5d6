"""Anomaly scoring for deliveries based on trip measures and scan events.

Baselines are estimated from the deliveries themselves. Each numeric signal is compared with the
median and spread of the delivery's peer group, both of which are robust to outliers. The scan
pattern is scored by how rare it is for the delivery's status.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from waybill.analytics.lifecycle import build_scan_sequences
from waybill.functions.measures import is_valid_position, straight_km
from waybill.functions.times import minutes_between
from waybill.operators.joins import skew_join
from waybill.plans.star_schema import with_location
from waybill.schemas import FINAL_STATUSES, KNOWN_STATUSES
from waybill.sources.folders import materialize, scratch_folder

# Minimum score, in standard deviations, at which a delivery is flagged as an anomaly.
ANOMALY_THRESHOLD = 6.0

_PEER_GROUP_COLUMNS = ["delivery_status", "vehicle_type", "region", "delivery_zone"]

# Standard deviations between the 10th and 90th percentiles of a normal distribution.
_STDDEVS_P10_TO_P90 = 2.563


@dataclass(frozen=True)
class _Signal:
    """A numeric delivery feature. Differences below `min_spread` are never anomalous."""

    name: str
    min_spread: float


_SIGNALS = (
    _Signal("duration_over_planned", 0.1),
    _Signal("distance_over_straight_line", 0.1),
    _Signal("pickup_delay_minutes", 5.0),
    _Signal("pickup_scan_offset_minutes", 5.0),
    _Signal("closing_scan_offset_minutes", 5.0),
    _Signal("scan_span_minutes", 15.0),
)


def score_anomalies(
    deliveries: DataFrame,
    events: DataFrame,
    drivers: DataFrame,
    vehicles: DataFrame,
    locations: DataFrame,
    prior_weight: float = 10.0,
) -> DataFrame:
    """Rank deliveries by descending anomaly score, with the top contributing signal.

    Expects one row per delivery. The score is the L2 norm of all signal deviations. For the
    `scan_pattern` signal, the observed and typical values are the relative frequencies of the
    delivery's pattern and of the most common pattern. Each peer group baseline is shrunk toward
    the baseline for its status, which is weighted as `prior_weight` observations.
    """
    enriched_df = _enrich_deliveries(deliveries, drivers, vehicles, locations)
    signals_df = _compute_signals(
        enriched_df.join(_summarize_scans(events), "delivery_id", "left")
    )
    with scratch_folder(deliveries.sparkSession) as scratch_dir:
        scores_df = materialize(
            _score_signals(materialize(signals_df, scratch_dir), prior_weight)
        )
    return scores_df.orderBy(F.desc("anomaly_score"), "delivery_id")


def _score_signals(signals_df: DataFrame, prior_weight: float) -> DataFrame:
    joined_df = skew_join(
        signals_df, _compute_baselines(signals_df, "peers", "peer_norms"), ["peers"]
    )
    joined_df = skew_join(
        joined_df, _compute_baselines(signals_df, "status", "status_norms"), ["status"]
    )
    joined_df = skew_join(
        joined_df, _compute_pattern_frequencies(signals_df), ["status", "scan_pattern"]
    )

    rarity_score = F.sqrt(2 * F.log(F.col("top_share") / F.col("share")))
    findings = F.array(
        _build_finding(
            "scan_pattern", rarity_score, F.col("share"), F.col("top_share")
        ),
        *(_score_deviation(signal, prior_weight) for signal in _SIGNALS),
    )
    sum_of_squares = F.aggregate(
        "findings", F.lit(0.0), lambda acc, x: acc + x["deviation"] ** 2
    )
    return (
        joined_df.withColumn("findings", findings)
        .withColumns(
            {"anomaly_score": F.sqrt(sum_of_squares), "main": F.array_max("findings")}
        )
        .select(
            "delivery_id",
            "anomaly_score",
            (F.col("anomaly_score") >= ANOMALY_THRESHOLD).alias("is_anomaly"),
            F.col("main.signal").alias("main_signal"),
            "main.observed_value",
            "main.typical_value",
            "scan_pattern",
        )
    )


def _enrich_deliveries(
    deliveries: DataFrame, drivers: DataFrame, vehicles: DataFrame, locations: DataFrame
) -> DataFrame:
    enriched_df = skew_join(
        deliveries, drivers.select("driver_id", "region"), ["driver_id"]
    )
    enriched_df = skew_join(
        enriched_df, vehicles.select("vehicle_id", "vehicle_type"), ["vehicle_id"]
    )
    clean_locations_df = locations.withColumn(
        "latitude", F.when(is_valid_position(), F.col("latitude"))
    )
    for prefix in ("pickup", "delivery"):
        enriched_df = with_location(
            enriched_df, clean_locations_df, prefix, "zone", "latitude", "longitude"
        )
    return enriched_df


def _summarize_scans(events: DataFrame) -> DataFrame:
    """Aggregate key scan times and scanned statuses per delivery, marking repeats with `+`."""
    event_time = F.col("event_timestamp")
    status = F.col("status")
    status_conditions = {name: status == name for name in KNOWN_STATUSES}
    status_conditions["OTHER"] = status.isNull() | ~status.isin(*KNOWN_STATUSES)
    pattern_parts = [
        F.when(F.count_if(condition) == 1, name).when(
            F.count_if(condition) > 1, f"{name}+"
        )
        for name, condition in status_conditions.items()
    ]
    return (
        build_scan_sequences(events)
        .rows.groupBy("delivery_id")
        .agg(
            F.concat_ws(" ", *pattern_parts).alias("scan_pattern"),
            minutes_between(F.min(event_time), F.max(event_time)).alias(
                "scan_span_minutes"
            ),
            F.min(F.when(status == "PICKED_UP", event_time)).alias("pickup_scan"),
            F.max(F.when(status.isin(*FINAL_STATUSES), event_time)).alias(
                "closing_scan"
            ),
        )
    )


def _compute_signals(enriched_df: DataFrame) -> DataFrame:
    planned_minutes = minutes_between(
        "scheduled_pickup_time", "scheduled_delivery_time"
    )
    haversine_km = straight_km("pickup", "delivery")
    offset_columns = {
        "pickup_delay_minutes": ("scheduled_pickup_time", "actual_pickup_time"),
        "pickup_scan_offset_minutes": ("actual_pickup_time", "pickup_scan"),
        "closing_scan_offset_minutes": ("actual_delivery_time", "closing_scan"),
    }
    return enriched_df.select(
        "delivery_id",
        F.to_json(
            F.array(*(F.lower(F.trim(column)) for column in _PEER_GROUP_COLUMNS))
        ).alias("peers"),
        F.coalesce("delivery_status", F.lit("")).alias("status"),
        F.coalesce("scan_pattern", F.lit("NONE")).alias("scan_pattern"),
        F.try_divide("delivery_duration_minutes", planned_minutes).alias(
            "duration_over_planned"
        ),
        ((F.col("distance_km") + 1) / (haversine_km + 1)).alias(
            "distance_over_straight_line"
        ),
        *(
            minutes_between(*columns).alias(name)
            for name, columns in offset_columns.items()
        ),
        "scan_span_minutes",
    )


def _compute_baselines(
    signals_df: DataFrame, group_key: str, output_column: str
) -> DataFrame:
    """Compute a struct per group of each signal's `median`, `spread` and count (`measured`)."""

    def build_baseline(signal: _Signal) -> Column:
        percentiles = F.percentile_approx(signal.name, [0.1, 0.5, 0.9], 1_000)
        spread = (percentiles[2] - percentiles[0]) / _STDDEVS_P10_TO_P90
        return F.struct(
            percentiles[1].alias("median"),
            F.greatest(spread, F.lit(signal.min_spread)).alias("spread"),
            F.count(signal.name).alias("measured"),
        ).alias(signal.name)

    return signals_df.groupBy(group_key).agg(
        F.struct(*map(build_baseline, _SIGNALS)).alias(output_column)
    )


def _compute_pattern_frequencies(signals_df: DataFrame) -> DataFrame:
    """Compute each scan pattern's relative frequency per status. Patterns have low cardinality."""
    status_window = Window.partitionBy("status")
    total_count = F.sum("count").over(status_window)
    max_count = F.max("count").over(status_window)
    return (
        signals_df.groupBy("status", "scan_pattern")
        .count()
        .withColumns(
            {
                "share": F.col("count") / total_count,
                "top_share": max_count / total_count,
            }
        )
        .drop("count")
    )


def _score_deviation(signal: _Signal, prior_weight: float) -> Column:
    value = F.col(signal.name)
    peer_baseline = F.col("peer_norms")[signal.name]
    status_baseline = F.col("status_norms")[signal.name]
    peer_weight = F.try_divide(
        peer_baseline["measured"], peer_baseline["measured"] + prior_weight
    )
    median = (
        peer_weight * peer_baseline["median"]
        + (1 - peer_weight) * status_baseline["median"]
    )
    spread = peer_baseline["spread"] ** peer_weight * status_baseline["spread"] ** (
        1 - peer_weight
    )
    deviation = F.nanvl(F.abs(value - median) / spread, F.lit(0.0))
    return _build_finding(signal.name, F.zeroifnull(deviation), value, median)


def _build_finding(
    signal_name: str, deviation: Column, observed: Column, typical: Column
) -> Column:
    return F.struct(
        deviation.alias("deviation"),
        F.lit(signal_name).alias("signal"),
        observed.alias("observed_value"),
        typical.alias("typical_value"),
    )
