"""Weighted k-means over positions, adding convergence and non-empty cluster guarantees to MLlib."""

from pyspark.ml.clustering import KMeans
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F

Centre = tuple[float, float]

_SEED = 20_250_308
_INIT_ITERATIONS = 10


def cluster_positions(points: DataFrame, k: int, tolerance: float = 0.002) -> DataFrame:
    """Return ``cluster`` (1-based), ``lat``, ``lng`` and total ``weight`` for ``k`` centres.

    ``points`` is a materialized table of distinct ``lat`` and ``lng`` with their ``weight``; if
    there are fewer than ``k``, each is a centre. MLlib computes the initial centres. It may stop
    early or leave a cluster empty, so Lloyd iterations follow until no cluster is empty and another
    iteration would reduce the squared-distance cost by less than the relative ``tolerance``. Only
    centres are collected to the driver.
    """
    centres = [(row.lat, row.lng) for row in points.take(k + 1)]
    if not centres:
        return points.select(F.lit(1).alias("cluster"), "lat", "lng", "weight")
    if len(centres) > k:
        centres = _refine_centres(points, _init_centres(points, k), k, tolerance)
    return (
        _with_nearest_centre(points, sorted(centres))
        .groupBy("centre.cluster", "centre.lat", "centre.lng")
        .agg(F.sum("weight").alias("weight"))
    )


def _init_centres(points: DataFrame, k: int) -> list[Centre]:
    vectors = VectorAssembler(inputCols=["lat", "lng"], outputCol="features").transform(
        points
    )
    model = KMeans(k=k, weightCol="weight", seed=_SEED, maxIter=_INIT_ITERATIONS).fit(
        vectors
    )
    return [(float(lat), float(lng)) for lat, lng in model.clusterCenters()]


def _with_nearest_centre(points: DataFrame, centres: list[Centre]) -> DataFrame:
    """Add the nearest ``centre`` as a struct with ``squared`` distance. Ties go to the first."""
    candidates = [
        F.struct(
            (F.pow(F.col("lat") - lat, 2) + F.pow(F.col("lng") - lng, 2)).alias(
                "squared"
            ),
            F.lit(cluster_id).alias("cluster"),
            F.lit(lat).alias("lat"),
            F.lit(lng).alias("lng"),
        )
        for cluster_id, (lat, lng) in enumerate(centres, start=1)
    ]
    return points.withColumn("centre", F.array_min(F.array(*candidates)))


def _compute_centre_updates(assigned: DataFrame) -> list[Row]:
    """Collect each non-empty cluster's weight, cost and offset from centre to weighted mean."""
    weight = F.col("weight")

    def mean_offset(axis: str) -> Column:
        return F.sum(weight * (F.col(axis) - F.col("centre")[axis])) / F.sum(weight)

    return (
        assigned.groupBy("centre.lat", "centre.lng")
        .agg(
            F.sum(weight).alias("weight"),
            F.sum(weight * F.col("centre.squared")).alias("cost"),
            mean_offset("lat").alias("north"),
            mean_offset("lng").alias("east"),
        )
        .collect()
    )


def _refine_centres(
    points: DataFrame, centres: list[Centre], k: int, tolerance: float
) -> list[Centre]:
    while True:
        assigned = _with_nearest_centre(points, sorted(centres))
        updates = _compute_centre_updates(assigned)
        centres = [(row.lat, row.lng) for row in updates]
        cost = sum(row.cost for row in updates)
        cost_reduction = sum(
            row.weight * (row.north**2 + row.east**2) for row in updates
        )
        if len(centres) < k and cost > 0:
            farthest = assigned.orderBy(F.desc("centre.squared"), "lat", "lng").first()
            centres.append((farthest.lat, farthest.lng))
        elif cost_reduction > tolerance * cost:
            new_centres = [(row.lat + row.north, row.lng + row.east) for row in updates]
            if new_centres == centres:
                return centres
            centres = new_centres
        else:
            return centres
