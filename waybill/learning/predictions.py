"""Predict delivery lateness and duration from features available at planning time.

Driver and location ids have unbounded cardinality, so they are not used as model inputs directly.
They are target encoded with an aggregation that is joined back. The models therefore have a small,
fixed size and train on every row.
"""

from __future__ import annotations

import datetime as dt
import math
from dataclasses import dataclass

from pyspark.ml import Estimator, Model
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import FeatureHasher, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.ml.regression import LinearRegression
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from waybill.functions.times import minutes_between
from waybill.operators.dedup import all_not_null, deduplicate_by_key
from waybill.operators.joins import skew_join
from waybill.plans.star_schema import with_location
from waybill.sources.folders import materialize, new_folder_path, scratch_folder

_NON_FEATURE_COLUMNS = [
    "delivery_id",
    "is_past",
    "is_late",
    "planned_minutes",
    "actual_minutes",
]
_CATEGORICAL_COLUMNS = ["delivery_hour", "delivery_zone", "vehicle_type", "region"]
_NUM_HASH_BUCKETS = 512

# Smoothing: target encodings shrink toward zero as if each key had this many extra zero outcomes.
_PRIOR_DELIVERIES = 10

# Fallback for deliveries with an incomplete schedule.
_DEFAULT_PLANNED_MINUTES = 60.0


@dataclass(frozen=True)
class ClipBounds:
    """Clipping ranges for inputs and predictions, so that one bad value cannot dominate a fit."""

    minutes: tuple[float, float] = (1.0, 24 * 60.0)
    km: tuple[float, float] = (1.0, 100.0)
    pickup_delay: tuple[float, float] = (-30.0, 60.0)
    log_pace: tuple[float, float] = (-1.0, 1.0)


def build_planning_features(
    deliveries: DataFrame,
    drivers: DataFrame,
    vehicles: DataFrame,
    locations: DataFrame,
    cutoff: dt.date,
    clip_bounds: ClipBounds = ClipBounds(),
) -> DataFrame:
    """Return one row per scheduled delivery with its features, outcomes and an `is_past` flag.

    To avoid target leakage, features only use outcomes from before the cutoff, and never a
    delivery's own outcome.
    """
    planned_minutes = minutes_between(
        "scheduled_pickup_time", "scheduled_delivery_time"
    )
    actual_minutes = F.col("delivery_duration_minutes")
    trips = deduplicate_by_key(
        deliveries.filter(all_not_null(["scheduled_pickup_time"])),
        "delivery_id",
        "driver_id",
        "vehicle_id",
        "pickup_location_id",
        "delivery_location_id",
        "delivery_hour",
        "distance_km",
        "is_late",
        (F.col("delivery_day") < cutoff).alias("is_past"),
        F.when(planned_minutes > 0, planned_minutes).alias("planned_minutes"),
        F.when(actual_minutes > 0, actual_minutes).alias("actual_minutes"),
        minutes_between("scheduled_pickup_time", "actual_pickup_time").alias(
            "pickup_delay"
        ),
    )
    trips = skew_join(trips, drivers.select("driver_id", "region"), ["driver_id"])
    trips = skew_join(
        trips, vehicles.select("vehicle_id", "vehicle_type"), ["vehicle_id"]
    )
    with scratch_folder(deliveries.sparkSession) as scratch_dir:
        trips = materialize(
            with_location(trips, locations, "delivery", "zone"), scratch_dir
        )
        return materialize(_build_features(trips, clip_bounds))


def _build_features(trips: DataFrame, clip_bounds: ClipBounds) -> DataFrame:
    duration_ratio = F.col("actual_minutes") / F.col("planned_minutes")
    targets = {
        "pace": _clip(F.log(duration_ratio), clip_bounds.log_pace),
        "wait": _clip(F.col("pickup_delay"), clip_bounds.pickup_delay),
    }
    numeric_features = {
        "log_planned": F.log(_planned_minutes(clip_bounds)),
        "unplanned": F.col("planned_minutes").isNull().cast("double"),
        "log_distance": F.zeroifnull(
            F.log(_clip(F.col("distance_km"), clip_bounds.km))
        ),
    }
    encoded_df = trips
    for key_col in ("driver_id", "pickup_location_id"):
        encoded_df = _with_target_encoding(encoded_df, trips, key_col, targets)
        numeric_features |= {
            f"{key_col}_{name}": F.col(f"{key_col}_{name}") for name in targets
        }

    categorical_features = {
        name: F.lower(F.trim(F.col(name).cast("string")))
        for name in _CATEGORICAL_COLUMNS
    }
    features = numeric_features | categorical_features
    return encoded_df.withColumns(features).select(*_NON_FEATURE_COLUMNS, *features)


def predict_late_probabilities(
    features: DataFrame, model_dir: str | None = None
) -> DataFrame:
    """Fit a logistic regression on past deliveries and score the remaining ones."""
    past_df = features.filter("is_past")
    scoring_df = _with_feature_vector(features.filter(~F.col("is_past")))
    label = F.col("is_late").cast("double")
    late_rate = past_df.agg(F.avg(label)).first()[0] or 0.0
    train_df = _with_feature_vector(past_df).withColumn("label", label)
    if 0 < late_rate < 1:
        model = _fit_and_save(
            LogisticRegression(regParam=1e-3, maxIter=30, tol=1e-4), train_df, model_dir
        )
        scoring_df = model.transform(scoring_df)
        probability = vector_to_array("probability")[1]
    else:
        probability = F.lit(late_rate)
    return scoring_df.select(
        "delivery_id", probability.alias("late_probability"), "is_late"
    )


def predict_durations(
    features: DataFrame,
    model_dir: str | None = None,
    clip_bounds: ClipBounds = ClipBounds(),
) -> DataFrame:
    """Fit a linear model of log duration on past deliveries and score the remaining ones.

    Traffic, vehicle and driver effects are multiplicative rather than additive, and on the log
    scale the estimate is close to the median, which is robust to very late deliveries.
    """
    past_df = features.filter(F.col("is_past") & F.col("actual_minutes").isNotNull())
    scoring_df = _with_feature_vector(features.filter(~F.col("is_past")))
    label = F.log(_clip(F.col("actual_minutes"), clip_bounds.minutes))
    min_label, max_label = past_df.agg(F.min(label), F.max(label)).first()
    train_df = _with_feature_vector(past_df).withColumn("label", label)
    if min_label is None:
        minutes = _planned_minutes(clip_bounds)
    elif min_label == max_label:
        minutes = F.lit(math.exp(min_label))
    else:
        model = _fit_and_save(
            LinearRegression(regParam=1e-4, solver="normal"), train_df, model_dir
        )
        scoring_df = model.transform(scoring_df)
        minutes = _clip(F.exp("prediction"), clip_bounds.minutes)
    return scoring_df.select(
        "delivery_id", minutes.alias("predicted_minutes"), "actual_minutes"
    )


def _with_feature_vector(df: DataFrame) -> DataFrame:
    """Add the `features` vector. This step blocks predicate pushdown, so filter first."""
    numeric_cols = [
        name
        for name in df.columns
        if name not in _NON_FEATURE_COLUMNS + _CATEGORICAL_COLUMNS
    ]
    hasher = FeatureHasher(
        inputCols=_CATEGORICAL_COLUMNS, outputCol="slots", numFeatures=_NUM_HASH_BUCKETS
    )
    assembler = VectorAssembler(
        inputCols=[*numeric_cols, "slots"], outputCol="features"
    )
    return assembler.transform(hasher.transform(df))


def _fit_and_save(
    estimator: Estimator, train_df: DataFrame, model_dir: str | None
) -> Model:
    """Fit a model, save it to a directory that must not exist yet, and return the reloaded model.

    A newly fitted model references its session, and cannot be serialized to executors once that
    session has observed any metrics. The reloaded model holds only the coefficients.
    """
    model_path = model_dir or new_folder_path(train_df.sparkSession, "model")
    model = estimator.fit(train_df)
    model.save(model_path)
    return type(model).load(model_path)


def _with_target_encoding(
    df: DataFrame, trips: DataFrame, key_col: str, targets: dict[str, Column]
) -> DataFrame:
    """Add each target's smoothed leave-one-out mean over past deliveries with the same key."""
    past_targets = {
        name: F.when(F.col("is_past"), value) for name, value in targets.items()
    }
    stats_df = trips.groupBy(key_col).agg(
        *(
            F.struct(F.sum(value).alias("total"), F.count(value).alias("trips")).alias(
                name
            )
            for name, value in past_targets.items()
        )
    )
    encodings = {
        f"{key_col}_{name}": (F.zeroifnull(f"{name}.total") - F.zeroifnull(own_value))
        / (
            F.zeroifnull(f"{name}.trips")
            - own_value.isNotNull().cast("int")
            + _PRIOR_DELIVERIES
        )
        for name, value in past_targets.items()
        for own_value in [F.when(F.col(key_col).isNotNull(), value)]
    }
    return skew_join(df, stats_df, [key_col]).withColumns(encodings).drop(*past_targets)


def _planned_minutes(clip_bounds: ClipBounds) -> Column:
    clipped = _clip(F.col("planned_minutes"), clip_bounds.minutes)
    return F.coalesce(clipped, F.lit(_DEFAULT_PLANNED_MINUTES))


def _clip(value: Column, bounds: tuple[float, float]) -> Column:
    low, high = bounds
    return F.when(value < low, low).when(value > high, high).otherwise(value)
