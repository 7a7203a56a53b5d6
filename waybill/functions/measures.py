"""Derived delivery columns: duration, delay, lateness, distance bucket and date parts."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from waybill.functions.times import truncate_to_day, minutes_between

# A delivery is late if its delay exceeds this threshold.
LATE_AFTER_MINUTES = 15

# Distance buckets in ascending order, and the exclusive upper bounds of all but the last.
DISTANCE_BUCKETS = ("0-10km", "10-25km", "25-50km", "50km+")
DISTANCE_BOUNDS_KM = (10, 25, 50)

EARTH_RADIUS_KM = 6371.0


def band(value: Column, upper_bounds: Sequence[float], labels: Sequence[str]) -> Column:
    """Bucket a value by exclusive upper bounds. Nulls and unmatched values get the last label."""
    cases = [F.when(value < bound, label) for bound, label in zip(upper_bounds, labels)]
    return F.coalesce(*cases, F.lit(labels[-1]))


def is_late(delay_minutes: Column) -> Column:
    """Check whether a delay exceeds the lateness threshold. A null delay is not late."""
    return F.coalesce(delay_minutes > LATE_AFTER_MINUTES, F.lit(False))


def with_measures(deliveries: DataFrame) -> DataFrame:
    """Add the seven derived columns to typed deliveries."""
    delay = minutes_between("scheduled_delivery_time", "actual_delivery_time")
    day = truncate_to_day("scheduled_pickup_time")
    return deliveries.withColumns(
        {
            "delivery_duration_minutes": minutes_between(
                "actual_pickup_time", "actual_delivery_time"
            ),
            "delay_minutes": delay,
            "is_late": is_late(delay),
            "distance_bucket": band(
                F.col("distance_km"), DISTANCE_BOUNDS_KM, DISTANCE_BUCKETS
            ),
            "delivery_hour": F.hour("scheduled_pickup_time"),
            "delivery_day": day,
            "delivery_week": F.weekofyear(day),
        }
    )


def percentage(numerator: str, denominator: str) -> Column:
    """Return `100 * numerator / denominator`, or null if the denominator is 0."""
    return F.try_divide(F.col(numerator) * 100.0, F.col(denominator))


def two_decimals(value: Column) -> Column:
    """Round to two decimal places, with ties rounded away from zero.

    Floating-point error in a sum of doubles depends on the order of addition. Removing that
    error first makes a tie such as 12.345 round the same way regardless of partitioning.
    """
    return F.round(F.round(value, 9), 2)


def is_valid_position() -> Column:
    """Check whether a row's `latitude` and `longitude`, in degrees, are within valid ranges."""
    return F.col("latitude").between(-90, 90) & F.col("longitude").between(-180, 180)


def straight_km(start_prefix: str, end_prefix: str) -> Column:
    """Return the haversine distance in km between two stops with columns like `pickup_latitude`."""
    start_lat = F.col(f"{start_prefix}_latitude")
    end_lat = F.col(f"{end_prefix}_latitude")
    lat_term = F.sin(F.radians(end_lat - start_lat) / 2) ** 2
    lon_term = (
        F.sin(
            F.radians(
                F.col(f"{end_prefix}_longitude") - F.col(f"{start_prefix}_longitude")
            )
            / 2
        )
        ** 2
    )
    haversine = (
        lat_term + F.cos(F.radians(start_lat)) * F.cos(F.radians(end_lat)) * lon_term
    )
    return (
        2
        * EARTH_RADIUS_KM
        * F.asin(F.sqrt(F.when(haversine > 1, 1.0).otherwise(haversine)))
    )
