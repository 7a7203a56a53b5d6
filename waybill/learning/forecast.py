"""Daily delivery volume forecasts per zone.

Individual zones are noisy, so weekly seasonality and trend are fitted on the whole network. The
network forecast is then allocated to zones by share. All history is used, with exponential decay.
"""

from __future__ import annotations

import datetime as dt
import math
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from waybill.analytics.places import get_dated_deliveries_with_zone
from waybill.sources.folders import materialize, scratch_folder


@dataclass(frozen=True)
class ForecastSettings:
    """Hyperparameters for the volume forecast.

    Attributes:
        half_life_days: number of days over which an observation's weight halves.
        closed_below: days below this fraction of the same weekday's average in nearby weeks are
            treated as closures and excluded from the seasonality and trend fit. 0 keeps all days.
        max_daily_growth: cap on the absolute daily growth rate used for extrapolation.
    """

    half_life_days: float = 14.0
    closed_below: float = 0.25
    max_daily_growth: float = 0.03


def forecast_daily_zone_volume(
    deliveries: DataFrame,
    locations: DataFrame,
    first_day: dt.date,
    horizon_days: int = 14,
    settings: ForecastSettings = ForecastSettings(),
) -> DataFrame:
    """Return forecasts and actuals for `horizon_days` from `first_day`, fitted on earlier days."""
    volumes_df = (
        get_dated_deliveries_with_zone(deliveries, locations)
        .groupBy("zone", F.datediff("delivery_day", F.lit(first_day)).alias("day_no"))
        .count()
    )
    with scratch_folder(deliveries.sparkSession) as scratch_dir:
        return materialize(
            _build_zone_forecasts(
                materialize(volumes_df, scratch_dir), first_day, horizon_days, settings
            )
        )


def _build_zone_forecasts(
    volumes_df: DataFrame,
    first_day: dt.date,
    horizon_days: int,
    settings: ForecastSettings,
) -> DataFrame:
    decay_weight = F.pow(2.0, F.col("day_no") / settings.half_life_days)
    history_df = volumes_df.filter(F.col("day_no") < 0).withColumn(
        "weight", decay_weight
    )
    weighted_volume = F.sum(F.col("weight") * F.col("count"))
    network_forecast = F.lit(
        _forecast_network_volume(history_df, horizon_days, settings)
    )
    forecasts_df = (
        history_df.filter(F.col("zone").isNotNull())
        .groupBy("zone")
        .agg(weighted_volume.alias("weighed"))
        .withColumn(
            "share",
            F.zeroifnull(
                F.try_divide("weighed", history_df.agg(weighted_volume).scalar())
            ),
        )
        .select("*", F.posexplode(network_forecast).alias("day_no", "network"))
    )
    return forecasts_df.join(volumes_df, ["zone", "day_no"], "left").select(
        "zone",
        F.date_add(F.lit(first_day), "day_no").alias("delivery_day"),
        (F.col("share") * F.col("network")).alias("forecast_deliveries"),
        F.zeroifnull("count").alias("actual_deliveries"),
    )


def _forecast_network_volume(
    history_df: DataFrame, horizon_days: int, settings: ForecastSettings
) -> list[float]:
    """Forecast by weighted least squares on log volume, with weekday intercepts and one slope."""
    weekday_window = Window.partitionBy("weekday").orderBy("day_no").rowsBetween(-3, 3)
    daily_df = (
        history_df.groupBy(
            "day_no", "weight", F.pmod("day_no", F.lit(7)).alias("weekday")
        )
        .agg(F.sum("count").alias("volume"))
        .withColumn("usual", F.avg("volume").over(weekday_window))
    )
    day = F.col("day_no").cast("double")
    log_volume = F.log("volume")
    weight = F.col("weight") * F.col("usual")

    def weighted_mean(value: Column) -> Column:
        return F.sum(weight * value) / F.sum(weight)

    weekday_stats_df = (
        daily_df.filter(
            (F.col("volume") >= settings.closed_below * F.col("usual")) & (weight > 0)
        )
        .groupBy("weekday")
        .agg(
            F.sum(weight).alias("mass"),
            weighted_mean(day).alias("day"),
            weighted_mean(log_volume).alias("level"),
            F.round(
                weighted_mean(day * log_volume)
                - weighted_mean(day) * weighted_mean(log_volume),
                6,
            ).alias("covariance"),
            F.round(weighted_mean(day * day) - weighted_mean(day) ** 2, 6).alias(
                "variance"
            ),
        )
    )
    stats_by_weekday = {stats.weekday: stats for stats in weekday_stats_df.collect()}
    variance_sum = sum(
        stats.mass * stats.variance for stats in stats_by_weekday.values()
    )
    covariance_sum = sum(
        stats.mass * stats.covariance for stats in stats_by_weekday.values()
    )
    growth_rate = covariance_sum / variance_sum if variance_sum > 0 else 0.0
    growth_rate = max(
        -settings.max_daily_growth, min(settings.max_daily_growth, growth_rate)
    )

    def predict_volume(day_offset: int) -> float:
        if not (stats := stats_by_weekday.get(day_offset % 7)):
            return 0.0
        # Limit trend extrapolation when this weekday has no recent data.
        elapsed_days = day_offset - max(stats.day, -4 * settings.half_life_days)
        return math.exp(stats.level + growth_rate * elapsed_days)

    return [predict_volume(day_offset) for day_offset in range(horizon_days)]
