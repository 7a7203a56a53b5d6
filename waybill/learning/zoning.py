"""Propose compact geographic zones by clustering delivery locations."""

from __future__ import annotations

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from waybill.functions.measures import is_valid_position
from waybill.operators.dedup import deduplicate_by_key
from waybill.sources.folders import materialize

Position = tuple[float, float]


def propose_zones(
    deliveries: DataFrame, locations: DataFrame, num_zones: int = 5
) -> DataFrame:
    """Cluster drop-off locations by position, weighted by delivery count.

    Degrees are treated as planar coordinates, which is adequate for a country-sized area. Produces
    exactly `num_zones` non-empty clusters, numbered from south to north, or one per distinct
    position if there are fewer positions.
    """
    delivery_counts = (
        deduplicate_by_key(deliveries, "delivery_id", "delivery_location_id")
        .groupBy(F.col("delivery_location_id").alias("location_id"))
        .agg(F.count("*").alias("delivery_count"))
    )
    valid_locations = locations.filter(is_valid_position())
    points = materialize(
        delivery_counts.join(
            valid_locations.select("location_id", "latitude", "longitude"),
            "location_id",
        )
    )

    seeds = _fit_k_means(points, num_zones)
    while True:
        clusters = _summarize_clusters(points, seeds)
        outlier = max((cluster.farthest for cluster in clusters), default=None)
        if len(clusters) >= num_zones or outlier is None or outlier.distance == 0:
            break
        # k-means can leave a cluster empty. Reseed it with the point farthest from its own seed.
        seeds = [
            *(seeds[cluster.seed] for cluster in clusters),
            (outlier.latitude, outlier.longitude),
        ]

    proposed_zone = F.lit(None).cast(
        "struct<number int, latitude double, longitude double>"
    )
    for zone_number, cluster in enumerate(sorted(clusters), start=1):
        fields = {
            "number": zone_number,
            "latitude": cluster.latitude,
            "longitude": cluster.longitude,
        }
        zone = F.struct(*(F.lit(value).alias(name) for name, value in fields.items()))
        proposed_zone = F.when(F.col("seed") == cluster.seed, zone).otherwise(
            proposed_zone
        )
    return points.withColumn("seed", _nearest_seed(seeds)["seed"]).select(
        "location_id",
        "delivery_count",
        proposed_zone["number"].alias("proposed_zone"),
        proposed_zone["latitude"].alias("centre_latitude"),
        proposed_zone["longitude"].alias("centre_longitude"),
    )


def _fit_k_means(points: DataFrame, num_zones: int) -> list[Position]:
    if num_zones == 1 or points.isEmpty():
        return [(0.0, 0.0)]
    features_df = points.withColumn(
        "features", array_to_vector(F.array("latitude", "longitude"))
    )
    model = KMeans(k=num_zones, weightCol="delivery_count", seed=0, tol=1e-3).fit(
        features_df
    )
    return [tuple(centroid.tolist()) for centroid in model.clusterCenters()]


def _nearest_seed(seeds: list[Position]) -> Column:
    """Return a struct of the squared `distance` to the nearest seed and its index, `seed`."""
    candidates = [
        F.struct(
            ((F.col("latitude") - lat) ** 2 + (F.col("longitude") - lon) ** 2).alias(
                "distance"
            ),
            F.lit(index).alias("seed"),
        )
        for index, (lat, lon) in enumerate(seeds)
    ]
    return F.array_min(F.array(*candidates))


def _summarize_clusters(points: DataFrame, seeds: list[Position]) -> list:
    """Collect each non-empty cluster's weighted centroid and the point farthest from its seed."""

    def weighted_mean(axis: str) -> Column:
        return (
            F.sum(F.col(axis) * F.col("delivery_count")) / F.sum("delivery_count")
        ).alias(axis)

    clusters = (
        points.withColumn("nearest", _nearest_seed(seeds))
        .groupBy("nearest.seed")
        .agg(
            weighted_mean("latitude"),
            weighted_mean("longitude"),
            F.max(F.struct("nearest.distance", "latitude", "longitude")).alias(
                "farthest"
            ),
        )
    )
    return clusters.select("latitude", "longitude", "seed", "farthest").collect()
