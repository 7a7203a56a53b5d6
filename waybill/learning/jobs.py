"""Job entry points that run the models on a directory of input tables."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession

from waybill.audits.loads import get_valid_deliveries
from waybill.functions.measures import with_measures
from waybill.learning import anomalies, forecast, predictions, zoning
from waybill.plans.star_schema import input_models
from waybill.schemas import DELIVERIES_AND_DIMENSIONS

# Default prediction start dates. Only earlier dates are used for training.
SCORING_START = dt.date(2026, 1, 1)
FORECAST_START = dt.date(2026, 1, 18)

_DIMENSIONS = ("dim_driver", "dim_vehicle", "dim_location")


def predict_late_delivery(
    spark: SparkSession, data_dir: str, first_day: dt.date = SCORING_START
) -> DataFrame:
    """Predict the probability that each delivery on or after `first_day` is late."""
    return predictions.predict_late_probabilities(
        _load_features(spark, data_dir, first_day)
    )


def predict_delivery_duration(
    spark: SparkSession, data_dir: str, first_day: dt.date = SCORING_START
) -> DataFrame:
    """Predict the duration of each delivery on or after `first_day`."""
    return predictions.predict_durations(_load_features(spark, data_dir, first_day))


def forecast_zone_volume(
    spark: SparkSession, data_dir: str, first_day: dt.date = FORECAST_START
) -> DataFrame:
    """Forecast each zone's daily delivery volume for the two weeks starting on `first_day`."""
    get_table = input_models(spark, data_dir)
    return forecast.forecast_daily_zone_volume(
        get_table("stg_deliveries"), get_table("dim_location"), first_day
    )


def propose_delivery_zones(spark: SparkSession, data_dir: str) -> DataFrame:
    """Propose five compact zones based on actual delivery destinations."""
    get_table = input_models(spark, data_dir)
    return zoning.propose_zones(get_table("stg_deliveries"), get_table("dim_location"))


def delivery_anomaly_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank the deliveries that pass all validation rules by anomaly score."""
    get_table = input_models(spark, data_dir)
    tables = {
        entity: get_table(f"stg_{entity.name}") for entity in DELIVERIES_AND_DIMENSIONS
    }
    valid_df = with_measures(get_valid_deliveries(tables))
    return anomalies.score_anomalies(
        valid_df, get_table("stg_delivery_events"), *map(get_table, _DIMENSIONS)
    )


def _load_features(spark: SparkSession, data_dir: str, cutoff: dt.date) -> DataFrame:
    get_table = input_models(spark, data_dir)
    return predictions.build_planning_features(
        get_table("stg_deliveries"), *map(get_table, _DIMENSIONS), cutoff
    )
