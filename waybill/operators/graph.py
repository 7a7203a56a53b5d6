"""Iterative graph algorithms over a DataFrame of edges from `source` to `target`.

Iterations consist of joins and aggregations, so high-degree nodes are aggregated map-side and
split across tasks in each join. Each iteration is checkpointed to shared storage, which truncates
the lineage and limits the cost of losing an executor to one iteration's work.
"""

from __future__ import annotations

import itertools
from collections.abc import Iterator

from pyspark.sql import Column, DataFrame, Observation, Window
from pyspark.sql import functions as F

from waybill.operators.frames import union_all
from waybill.operators.joins import skew_join
from waybill.sources.folders import (
    IterationCheckpointer,
    checkpoint,
    materialize,
    scratch_folder,
)

# After this many iterations, the shortest-path search adds shortcuts spanning up to 2^16 edges.
_ITERATIONS_WITHOUT_SHORTCUTS = 12
_SHORTCUT_DOUBLINGS = 16
_SHORTCUTS_PER_NODE = 3

# Route checkpoints are compacted once there are more than this many, to keep query plans small.
_SAVED_APART = 10


def connected_components(
    edges: DataFrame, checkpoint_dir: str | None = None
) -> DataFrame:
    """Map each `node` to `root`, the smallest node in its component. Root nodes have no row.

    Uses the alternating star operations of Kiveris et al., "Connected Components in MapReduce
    and Beyond" (2014), which converge in few iterations even when a component is one long chain.
    The result is stored in `checkpoint_dir`, by default a new directory in shared storage.
    """
    checkpointer = IterationCheckpointer(edges.sparkSession, checkpoint_dir)
    links = edges.filter(F.col("source") != F.col("target")).select(
        F.greatest("source", "target").alias("node"),
        F.least("source", "target").alias("root"),
    )
    links = checkpointer.save(links.distinct())
    while True:
        observation = Observation()
        updated_links = _small_star(_large_star(links))
        links = checkpointer.save(
            updated_links.observe(observation, F.count_if("moved").alias("moved"))
        )
        links = links.drop("moved")
        if observation.get["moved"] == 0:
            return links


def _min_neighbours(links: DataFrame) -> DataFrame:
    return links.groupBy("node").agg(F.min("root").alias("lowest"))


def _large_star(links: DataFrame) -> DataFrame:
    """Apply large-star: redirect each link to its root's minimum neighbour, if that is smaller."""
    min_neighbours = _min_neighbours(links).withColumnRenamed("node", "root")
    return skew_join(links, min_neighbours, ["root"]).select(
        "node",
        F.coalesce("lowest", "root").alias("root"),
        F.col("lowest").isNotNull().alias("moved"),
    )


def _small_star(links: DataFrame) -> DataFrame:
    """Apply small-star: link each node and its smaller neighbours to its minimum neighbour."""
    needs_relink = F.col("root") != F.col("lowest")
    return (
        skew_join(links, _min_neighbours(links), ["node"], "inner")
        .groupBy(
            F.when(needs_relink, F.col("root"))
            .otherwise(F.col("node"))
            .alias("linked"),
            "lowest",
        )
        .agg(F.bool_or(F.col("moved") | needs_relink))
        .toDF("node", "root", "moved")
    )


def page_rank(edges: DataFrame, damping: float, num_iterations: int) -> DataFrame:
    """Compute the weighted PageRank `rank` and total `inbound` and `outbound` weight per `node`.

    Edges must have a positive `weight`. Dangling nodes distribute their rank over all nodes.
    """
    with scratch_folder(edges.sparkSession) as scratch:
        return _page_rank(materialize(edges, scratch), damping, num_iterations, scratch)


def _page_rank(
    edges: DataFrame, damping: float, num_iterations: int, scratch: str
) -> DataFrame:
    endpoints = edges.select(
        F.posexplode(F.array("source", "target")).alias("is_end", "node"), "weight"
    )
    nodes = materialize(
        endpoints.groupBy("node").agg(
            F.sum(F.col("weight") * F.col("is_end")).alias("inbound"),
            F.sum(F.col("weight") * (1 - F.col("is_end"))).alias("outbound"),
        )
    )
    num_nodes = max(nodes.count(), 1)
    outbound_weights = nodes.select(F.col("node").alias("source"), "outbound")
    transitions = materialize(
        skew_join(edges, outbound_weights, ["source"], "inner").select(
            F.col("source").alias("node"),
            "target",
            (damping * F.col("weight") / F.col("outbound")).alias("share"),
        ),
        scratch,
    )

    # A node's rank is the sum of its incoming contributions plus a uniform term.
    # Ranks sum to 1, so the uniform term can be derived from the total of all contributions.
    contributions = nodes.select("node", F.lit(0.0).alias("received")).limit(0)
    rank = F.lit(1 / num_nodes)
    for _ in range(num_iterations):
        next_contributions = (
            skew_join(transitions, contributions, ["node"])
            .groupBy(F.col("target").alias("node"))
            .agg(F.sum(rank * F.col("share")).alias("received"))
        )
        contributions, total = _checkpoint_with_metric(
            next_contributions, F.sum("received")
        )
        rank = F.coalesce("received", F.lit(0.0)) + (1 - (total or 0.0)) / num_nodes
    return nodes.join(contributions, "node", "left").select(
        "node", rank.alias("rank"), "inbound", "outbound"
    )


def shortest_paths(edges: DataFrame, origins: DataFrame) -> DataFrame:
    """Find the minimum `cost` to each `node` reachable from `origins` over positive-cost edges.

    `legs` is the lowest edge count among minimum-cost routes, and `previous` is the smallest
    predecessor on such a route. Each iteration checkpoints only the routes it improved, which form
    the next frontier. The edges are read in every iteration, so they should be materialized.
    """
    initial_route = F.struct(
        F.lit(0).cast(edges.schema["cost"].dataType).alias("cost"),
        F.lit(0).alias("legs"),
        F.lit(None).cast(edges.schema["source"].dataType).alias("previous"),
    )
    frontier, frontier_size = _checkpoint_with_metric(
        origins.select("node", initial_route.alias("route")), F.count("*")
    )
    checkpoints = [frontier]
    checkpointer = IterationCheckpointer(edges.sparkSession)
    hops = edges.selectExpr(
        "source", "target", "cost", "1 as legs", "source as previous"
    )
    shortcut_placeholders = [None] * _ITERATIONS_WITHOUT_SHORTCUTS
    with scratch_folder(edges.sparkSession) as scratch:
        shortcuts = itertools.chain(
            shortcut_placeholders, _build_shortcuts(hops, scratch)
        )
        while frontier_size:
            if (new_shortcuts := next(shortcuts, None)) is not None:
                hops = hops.unionByName(new_shortcuts)
            if len(checkpoints) > _SAVED_APART:
                checkpoints = [
                    checkpointer.save(_min_cost_routes(union_all(checkpoints)))
                ]
            candidates = skew_join(
                hops, frontier.toDF("source", "so_far"), ["source"], "inner"
            ).select(
                F.col("target").alias("node"),
                F.struct(*_add_route_totals("so_far"), "previous").alias("route"),
            )
            known_routes = union_all(checkpoints).toDF("known_node", "known_route")
            is_dominated = F.expr("known_node = node and known_route <= route")
            improved_routes = _min_cost_routes(candidates).join(
                known_routes, is_dominated, "left_anti"
            )
            frontier, frontier_size = _checkpoint_with_metric(
                improved_routes, F.count("*")
            )
            checkpoints.append(frontier)
    return _min_cost_routes(union_all(checkpoints)).select("node", "route.*")


def _min_cost_routes(routes: DataFrame) -> DataFrame:
    return routes.groupBy("node").agg(F.min("route").alias("route"))


def _build_shortcuts(hops: DataFrame, scratch: str) -> Iterator[DataFrame]:
    """Yield shortcuts spanning 2, 4, 8, ... edges along each node's lowest-cost outgoing edges.

    With this path doubling, a chain of n nodes takes about log n iterations. Each shortcut is a
    real route, so the result stays exact. Edges to dead ends are skipped, since those nodes are
    reached in one more iteration anyway.
    """
    successor_bounds = hops.groupBy(F.col("source").alias("node")).agg(
        F.min("target").alias("first_exit"), F.max("target").alias("last_exit")
    )
    has_onward_edge = (F.col("first_exit") != F.col("source")) | (
        F.col("last_exit") != F.col("source")
    )
    cost_window = Window.partitionBy("source").orderBy("cost", "target")
    shortcuts = (
        skew_join(
            hops,
            successor_bounds.withColumnRenamed("node", "target"),
            ["target"],
            "inner",
        )
        .filter(has_onward_edge)
        .withColumn("place", F.row_number().over(cost_window))
        .filter(F.col("place") <= _SHORTCUTS_PER_NODE)
        .select(*hops.columns, F.col("target").alias("exit"))
    )
    for _ in range(_SHORTCUT_DOUBLINGS):
        next_hops = shortcuts.select(
            "source", F.struct("cost", "legs", "previous", "target", "exit")
        )
        doubled = (
            skew_join(
                shortcuts, next_hops.toDF("target", "onward"), ["target"], "inner"
            )
            .filter(F.col("onward.exit") != F.col("previous"))
            .groupBy("source", "exit", "cost", "legs")
            .agg(F.min("onward").alias("onward"))
            .select(
                "source",
                "exit",
                "onward.target",
                "onward.previous",
                *_add_route_totals("onward"),
            )
        )
        shortcuts = materialize(doubled, scratch)
        if shortcuts.isEmpty():
            return
        yield shortcuts.drop("exit")


def _add_route_totals(route_column: str) -> list[Column]:
    """Add the `cost` and `legs` fields of the `route_column` struct to the row's own values."""
    return [
        (F.col(name) + F.col(route_column)[name]).alias(name)
        for name in ("cost", "legs")
    ]


def _checkpoint_with_metric(
    rows: DataFrame, metric: Column
) -> tuple[DataFrame, float | None]:
    """Checkpoint `rows` and return the result with an aggregate observed during the write."""
    observation = Observation()
    checkpointed = checkpoint(rows.observe(observation, metric.alias("value")))
    return checkpointed, observation.get["value"]
