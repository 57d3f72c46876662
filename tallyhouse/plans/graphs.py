"""Graph traversal to arbitrary depth, using a number of joins that is logarithmic in the depth."""

from collections.abc import Sequence
from itertools import count

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyhouse.plans.joins import lookup_join
from tallyhouse.plans.scratch import materialize, materialize_iteration


def connected_components(edge_list: DataFrame) -> DataFrame:
    """Return ``node`` and ``component`` for each node connected to another in a two-column edge list.

    A component's ID is its smallest node. This is the alternating star algorithm of Kiveris et
    al., "Connected Components in MapReduce and Beyond" (2014). Neighbourhoods are only aggregated
    and joined, never collected, so there is no limit on node degree.
    """
    endpoint_cols = edge_list.columns
    edges = edge_list.select(
        F.greatest(*endpoint_cols).alias("high"), F.least(*endpoint_cols).alias("low")
    )
    edges = materialize(edges.filter(F.col("high") != F.col("low")).distinct())
    iterations = count(1)
    while not _is_star_forest(edges):
        edges = materialize_iteration(_small_star(_large_star(edges)), next(iterations))
    roots = edges.select(F.col("low").alias("high"), "low").distinct()
    return edges.unionByName(roots).toDF("node", "component")


def _min_neighbours(edges: DataFrame) -> DataFrame:
    return edges.groupBy("high").agg(F.min("low").alias("lowest"))


def _large_star(edges: DataFrame) -> DataFrame:
    """Connect each node's larger neighbours to the minimum of the node and its neighbours."""
    joined = lookup_join(
        edges, _min_neighbours(edges).toDF("low", "lowest"), ["low"], "left"
    )
    return joined.select("high", F.coalesce("lowest", "low").alias("low"))


def _small_star(edges: DataFrame) -> DataFrame:
    """Connect each node and its smaller neighbours to its minimum neighbour."""
    new_high = F.when(F.col("low") == F.col("lowest"), F.col("high")).otherwise(
        F.col("low")
    )
    joined = lookup_join(edges, _min_neighbours(edges), ["high"])
    return joined.select(
        new_high.alias("high"), F.col("lowest").alias("low")
    ).distinct()


def _is_star_forest(edges: DataFrame) -> bool:
    """Return whether every node with a smaller neighbour has degree 1."""
    endpoints = edges.select(
        F.posexplode(F.array("low", "high")).alias("points_down", "node")
    )
    degrees = endpoints.groupBy("node").agg(
        F.max("points_down").alias("points_down"), F.count("*").alias("edges")
    )
    return degrees.filter("points_down = 1 AND edges > 1").isEmpty()


def find_chain_roots(edges: DataFrame, weight_cols: Sequence[str]) -> DataFrame:
    """Resolve each ``node`` to the root of its ``parent`` chain, summing ``weight_cols`` along the path.

    The graph must be acyclic, with at most one parent per node. Returns the same columns, with ``parent``
    set to the root. Uses pointer jumping: each iteration doubles the distance covered by unresolved nodes.
    """
    pending = materialize(
        edges.select("node", "parent", *weight_cols, F.lit(False).alias("arrived"))
    )
    resolved = pending.limit(0)
    iterations = count(1)
    while not pending.isEmpty():
        hops = pending.unionByName(resolved).select(
            F.col("node").alias("parent"),
            F.struct("parent", "arrived", *weight_cols).alias("hop"),
        )
        updated = lookup_join(pending, hops, ["parent"], "left").select(
            "node",
            F.coalesce("hop.parent", "parent").alias("parent"),
            *[
                (F.col(name) + F.coalesce(f"hop.{name}", F.lit(0))).alias(name)
                for name in weight_cols
            ],
            F.coalesce("hop.arrived", F.lit(True)).alias("arrived"),
        )
        updated = materialize_iteration(updated, next(iterations))
        pending = updated.filter("NOT arrived")
        resolved = resolved.unionByName(updated.filter("arrived"))
    return resolved.drop("arrived")


def find_ancestors(edges: DataFrame) -> DataFrame:
    """Return the transitive closure as ``node``, ``ancestor`` and shortest ``distance``, including self-pairs.

    ``edges`` has one row per ``node``, with a ``parent`` that is null or another node. Cycles are allowed.
    """
    self_paths = edges.select(
        "node", F.col("node").alias("ancestor"), F.lit(0).alias("distance")
    )
    parent_paths = edges.filter(F.col("node") != F.col("parent")).select(
        "node", "parent", F.lit(1)
    )
    paths = materialize(self_paths.union(parent_paths))
    max_distance = 1
    iterations = count(1)
    while not (frontier := paths.filter(F.col("distance") == max_distance)).isEmpty():
        outgoing_paths = paths.toDF("via", "ancestor", "distance")
        extended = lookup_join(
            frontier.select("node", F.col("ancestor").alias("via")),
            outgoing_paths,
            ["via"],
        )
        candidates = paths.union(
            extended.select("node", "ancestor", F.col("distance") + max_distance)
        )
        shortest = candidates.groupBy("node", "ancestor").agg(
            F.min("distance").alias("distance")
        )
        paths = materialize_iteration(shortest, next(iterations))
        max_distance = max_distance * 2
    return paths
