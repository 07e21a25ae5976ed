"""Graph algorithms implemented as iterative joins and aggregations over edge tables.

Both algorithms run to convergence, regardless of path length. Each iteration is materialized in the
shared scratch folder. Neighbours are never collected into a list: minima are partially aggregated
before each shuffle, and adaptive query execution (AQE) splits joins skewed by high-degree nodes.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tardigrid.scratch import iterate_until, materialize

# Each hop references the previous one twice. Spark computes it once, but the query plan doubles.
_HOPS_PER_PASS = 3


def connected_components(nodes: DataFrame, links: DataFrame) -> DataFrame:
    """Label each ``node`` with ``component``, the smallest node id in its connected component.

    ``links`` has ``source`` and ``target`` and is treated as undirected. Uses the alternating
    algorithm of Kiveris et al., "Connected Components in MapReduce and Beyond" (2014), whose
    iteration count grows with the logarithm of a component's size rather than with its diameter.
    """
    edges = links.filter(F.col("source") != F.col("target")).select(
        F.greatest("source", "target").alias("high"),
        F.least("source", "target").alias("low"),
    )
    stars = iterate_until(
        edges, lambda current: _small_star(_large_star(current)), _is_star_forest
    )
    labelled = nodes.join(stars.withColumnRenamed("high", "node"), "node", "left")
    return labelled.select("node", F.coalesce("low", "node").alias("component"))


def _min_neighbours(edges: DataFrame, join_key: str) -> DataFrame:
    # AQE splits a skewed join only if both sides are shuffled for it. Deriving the join key from an
    # aggregate hides the existing partitioning from Spark, which forces that shuffle.
    grouped = edges.groupBy(F.col("high").alias("_node"))
    return grouped.agg(F.max("high").alias(join_key), F.min("low").alias("least")).drop(
        "_node"
    )


def _large_star(edges: DataFrame) -> DataFrame:
    """Connect each node's larger neighbours to the minimum of the node and its neighbours."""
    joined = edges.join(_min_neighbours(edges, "low"), "low", "left")
    return joined.select("high", F.coalesce("least", "low").alias("low"))


def _small_star(edges: DataFrame) -> DataFrame:
    """Connect each node and its smaller neighbours to the smallest of them."""
    joined = edges.join(_min_neighbours(edges, "high"), "high")
    member = F.when(F.col("low") == F.col("least"), F.col("high")).otherwise(
        F.col("low")
    )
    return joined.select(member.alias("high"), F.col("least").alias("low")).distinct()


def _is_star_forest(edges: DataFrame) -> bool:
    """Return whether every node with a smaller neighbour has degree 1."""
    endpoints = edges.select(
        F.posexplode(F.array("low", "high")).alias("is_high", "node")
    )
    degrees = endpoints.groupBy("node").agg(
        F.count("*").alias("degree"), F.max("is_high").alias("leaf")
    )
    return degrees.filter("leaf = 1 and degree > 1").isEmpty()


def find_nearest_goal(links: DataFrame, goals: DataFrame) -> DataFrame:
    """Return the nearest ``goal`` and shortest-path ``cost`` for each ``node`` that can reach one.

    ``links`` has ``source``, ``target`` and a positive integer ``cost``; ``goals`` has ``node``.
    Ties are broken by the smallest goal id. Uses multi-source Bellman-Ford starting from the goals,
    relaxing only the edges of nodes that improved in the previous hop.
    """
    links = materialize(links.select("source", "target", "cost"))

    def run_relaxation_pass(distances: DataFrame) -> DataFrame:
        for _ in range(_HOPS_PER_PASS):
            distances = relax_edges(distances, links)
        return distances

    initial = goals.select(
        "node",
        F.lit(0).cast("bigint").alias("cost"),
        F.col("node").alias("goal"),
        F.lit(True).alias("improved"),
    )
    converged = iterate_until(
        initial, run_relaxation_pass, lambda df: df.filter("improved").isEmpty()
    )
    return converged.drop("improved")


def relax_edges(distances: DataFrame, links: DataFrame) -> DataFrame:
    """Relax the incoming edges of ``improved`` nodes once, keeping the lowest cost per node."""
    frontier = distances.filter("improved").select(
        F.col("node").alias("target"), F.col("cost").alias("onward"), "goal"
    )
    candidates = frontier.join(links, "target").select(
        F.col("source").alias("node"),
        (F.col("cost") + F.col("onward")).alias("cost"),
        "goal",
        F.lit(True).alias("improved"),
    )
    combined = distances.withColumn("improved", F.lit(False)).unionByName(candidates)
    shortest = F.min(F.struct("cost", "goal", "improved")).alias("least")
    return combined.groupBy("node").agg(shortest).select("node", "least.*")
