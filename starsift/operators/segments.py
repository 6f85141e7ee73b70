"""K-means clustering of brands by price and rating."""

from __future__ import annotations

import math
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F

from starsift.functions.statistics import varies
from starsift.workspace import materialize

Point = tuple[float, float]

# Both are in standard deviations. A run converges when no centroid moves more than the tolerance,
# and points within epsilon of each other are treated as identical.
CONVERGENCE_TOLERANCE = 0.02
DISTANCE_EPSILON = 1e-10


@dataclass
class _KMeansRun:
    centres: list[Point]
    cost: float = math.inf
    settled: bool = False


def cluster_brands(
    positions: DataFrame, num_clusters: int = 4, num_runs: int = 3
) -> DataFrame:
    """Add a k-means ``segment`` to the output of ``compute_brand_positioning``.

    The features are standardised log price and rating. Runs start from fixed rings of centroids and
    share each pass over the brands; the lowest-cost run is selected. Unlike random initialisation,
    this is independent of partitioning and leaves no cluster empty if there are enough distinct
    points. Segments are numbered by price.
    """
    points = _standardise_features(materialize(positions))
    runs = [
        _KMeansRun(_init_ring_centroids(num_clusters, i / num_runs))
        for i in range(num_runs)
    ]
    while active_runs := [run for run in runs if not run.settled]:
        cluster_stats = _collect_cluster_stats(points, active_runs)
        for index, run in enumerate(active_runs):
            _update_centroids(
                run, [row for row in cluster_stats if row.attempt == index]
            )
    best_run = min(runs, key=lambda run: float(f"{run.cost:.9g}"))
    return points.withColumn(
        "segment", _nearest_centroid(best_run.centres)["segment"]
    ).drop("x", "y")


def _standardise_features(positions: DataFrame) -> DataFrame:
    features = {"x": F.log("avg_price"), "y": F.col("avg_stars")}
    features = {
        name: F.when(F.abs(value) < math.inf, value) for name, value in features.items()
    }
    moments = [
        F.struct(F.avg(v), F.when(varies(v), F.stddev_pop(v)))
        for v in features.values()
    ]
    for (name, value), (mean, stddev) in zip(
        features.items(), positions.agg(*moments).first()
    ):
        can_scale = stddev is not None and DISTANCE_EPSILON < stddev < math.inf
        z_score = (
            F.coalesce((value - mean) / stddev, F.lit(0.0)) if can_scale else F.lit(0.0)
        )
        positions = positions.withColumn(name, z_score)
    return positions


def _init_ring_centroids(num_clusters: int, offset: float) -> list[Point]:
    angles = [
        2 * math.pi * (index + offset) / num_clusters for index in range(num_clusters)
    ]
    return sorted((math.cos(angle), math.sin(angle)) for angle in angles)


def _nearest_centroid(centroids: list[Point]) -> Column:
    distance_exprs = [
        f"struct(hypot(x - {x!r}D, y - {y!r}D) AS distance, {index} AS segment)"
        for index, (x, y) in enumerate(centroids)
    ]
    return F.expr(f"array_min(array({', '.join(distance_exprs)}))")


def _collect_cluster_stats(points: DataFrame, runs: list[_KMeansRun]) -> list[Row]:
    """Collect one row of statistics per run and non-empty cluster."""
    assignments = F.array(*[_nearest_centroid(run.centres) for run in runs])
    return (
        points.select("x", "y", F.posexplode(assignments).alias("attempt", "nearest"))
        .groupBy("attempt", "nearest.segment")
        .agg(
            F.expr("struct(avg(x), avg(y)) AS mean"),
            F.expr("sum(nearest.distance * nearest.distance) AS cost"),
            F.expr("max(struct(nearest.distance, x, y)) AS farthest"),
        )
        .collect()
    )


def _update_centroids(run: _KMeansRun, cluster_stats: list[Row]) -> None:
    """Move centroids to their cluster means and reseed one empty cluster at the farthest point."""
    centroids = list(run.centres)
    for row in cluster_stats:
        centroids[row.segment] = tuple(row.mean)
    run.cost = sum(row.cost for row in cluster_stats)
    run.settled = max(map(math.dist, centroids, run.centres)) <= CONVERGENCE_TOLERANCE

    empty_clusters = set(range(len(centroids))) - {row.segment for row in cluster_stats}
    farthest = max((row.farthest for row in cluster_stats), default=None)
    if empty_clusters and farthest is not None and farthest.distance > DISTANCE_EPSILON:
        centroids[min(empty_clusters)] = (farthest.x, farthest.y)
        run.settled = False
    if not run.settled:
        run.centres = sorted(centroids)
