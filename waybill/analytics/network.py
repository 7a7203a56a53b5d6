"""Graph analytics on deliveries: vehicle sharing among drivers, and flows between locations."""

from __future__ import annotations

from fractions import Fraction

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from waybill.functions.times import seconds_between
from waybill.operators.dedup import all_not_null, deduplicate_by_key
from waybill.operators.graph import connected_components, page_rank, shortest_paths
from waybill.operators.joins import skew_join
from waybill.operators.quantiles import exact_quantiles
from waybill.sources.folders import materialize, scratch_folder


def find_sharing_pools(deliveries: DataFrame) -> DataFrame:
    """Group drivers and vehicles into connected components, identified by their minimum driver ID.

    Each vehicle is represented by its minimum driver ID, so the graph contains only driver nodes.
    """
    key_cols = ["driver_id", "vehicle_id"]
    with scratch_folder(deliveries.sparkSession) as scratch:
        assignments = materialize(
            deliveries.filter(all_not_null(key_cols)).select(*key_cols).distinct(),
            scratch,
        )
        return materialize(_assign_pools(assignments, scratch))


def _assign_pools(assignments: DataFrame, scratch: str) -> DataFrame:
    vehicles = assignments.groupBy("vehicle_id").agg(F.min("driver_id").alias("node"))
    edges = skew_join(assignments, vehicles, ["vehicle_id"], "inner").select(
        "driver_id", "node"
    )
    roots = connected_components(edges.toDF("source", "target"), scratch)

    drivers = assignments.select("driver_id").distinct()
    members = (
        drivers.select(F.lit("DRIVER"), "driver_id", "driver_id")
        .union(vehicles.select(F.lit("VEHICLE"), "vehicle_id", "node"))
        .toDF("member_type", "member_id", "node")
    )
    pool_members = skew_join(members, roots, ["node"]).withColumn(
        "pool_id", F.coalesce("root", "node")
    )
    pool_sizes = pool_members.groupBy("pool_id").agg(
        F.count_if(F.col("member_type") == "DRIVER").alias("pool_drivers"),
        F.count_if(F.col("member_type") == "VEHICLE").alias("pool_vehicles"),
    )
    return skew_join(pool_members, pool_sizes, ["pool_id"]).select(
        "member_type", "member_id", "pool_id", "pool_drivers", "pool_vehicles"
    )


def flow_rank(
    deliveries: DataFrame, damping: float = 0.85, iterations: int = 10
) -> DataFrame:
    """Compute each location's PageRank, with edges weighted by delivery count."""
    edges = (
        _build_delivery_edges(deliveries)
        .groupBy("source", "target")
        .agg(F.count("*").alias("weight"))
    )
    ranks = page_rank(edges, damping, iterations)
    return ranks.toDF(
        "location_id", "flow_rank", "inbound_deliveries", "outbound_deliveries"
    )


def find_fastest_routes(deliveries: DataFrame) -> DataFrame:
    """Find the shortest path by time from the busiest pickup location to each reachable location.

    The cost of an edge is the lower median of its trip durations.
    """
    duration = seconds_between("actual_pickup_time", "actual_delivery_time")
    trips = _build_delivery_edges(
        deliveries.filter(duration > 0), duration.alias("seconds")
    )
    medians = exact_quantiles(
        trips, ["source", "target"], "seconds", cost=Fraction(1, 2)
    )
    with scratch_folder(deliveries.sparkSession) as scratch:
        edges = materialize(medians, scratch)
        departures = edges.groupBy("source").agg(F.sum("count").alias("trips"))
        hub = departures.agg(
            F.min_by("source", F.struct(-F.col("trips"), "source")).alias("node")
        )
        routes = shortest_paths(edges, hub.filter(F.col("node").isNotNull()))
    return routes.toDF(
        "location_id", "travel_seconds", "leg_count", "previous_location_id"
    )


def _build_delivery_edges(deliveries: DataFrame, *columns: Column) -> DataFrame:
    """Return one (`source`, `target`) edge per distinct delivery, excluding self-loops."""
    source = F.col("pickup_location_id")
    target = F.col("delivery_location_id")
    return deduplicate_by_key(
        deliveries.filter(source != target),
        "delivery_id",
        source.alias("source"),
        target.alias("target"),
        *columns,
    )
