"""Deterministic k-means from a given initial cluster assignment.

MLlib samples its initial centres per partition, so its clusters depend on the file layout and
the number of executors. Rule-based initialization makes them reproducible across environments.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import desc, expr, lit

MAX_ITERATIONS = 300

# Stop iterating once at most this fraction of the points would be reassigned.
CONVERGENCE_FRACTION = 0.005

# Points closer than this are treated as identical, to allow for floating-point error.
DISTANCE_EPSILON = 1e-12

Centres = Mapping[int, Sequence[float]]


def k_means(
    points: DataFrame,
    features: Sequence[str],
    initial_cluster: Column,
    k: int,
    max_passes: int = MAX_ITERATIONS,
) -> DataFrame:
    """Add `cluster`, from 0 to `k - 1`, and the `distance` to the mean of that cluster.

    `initial_cluster` is each point's initial assignment. Every iteration scans `points`, so materialize it first.
    Raises `RuntimeError` if the clusters have not converged after `max_passes` iterations.
    """
    mean = expr(
        f"array({', '.join(f'avg({feature})' for feature in features)}) AS mean"
    )
    assignment = initial_cluster.cast("int")
    centres = dict(points.groupBy(assignment).agg(mean).collect())
    if not centres:
        return points.withColumns({"cluster": assignment, "distance": lit(0.0)})

    for _ in range(max_passes):
        reseeded = _reseed_empty_clusters(points, features, centres, k)
        nearest = _nearest_centre(features, reseeded)["cluster"]
        cluster_stats = (
            points.withColumns({"cluster": nearest, "before": assignment})
            .groupBy("cluster")
            .agg(
                mean,
                expr("count(*) AS size"),
                expr("count_if(cluster != before) AS joined"),
            )
            .collect()
        )
        reassigned_fraction = sum(row.joined for row in cluster_stats) / sum(
            row.size for row in cluster_stats
        )
        if reassigned_fraction <= CONVERGENCE_FRACTION and len(reseeded) == len(
            centres
        ):
            break
        assignment, centres = nearest, {row.cluster: row.mean for row in cluster_stats}
    else:
        raise RuntimeError(f"k-means has not settled after {max_passes} passes")

    cases = " ".join(
        f"WHEN {cluster} THEN {_build_distance_sql(features, centre)}"
        for cluster, centre in centres.items()
    )
    return points.withColumn("cluster", assignment).selectExpr(
        "*", f"CASE cluster {cases} END AS distance"
    )


def _reseed_empty_clusters(
    points: DataFrame, features: Sequence[str], centres: Centres, k: int
) -> Centres:
    """Reseed each empty cluster with the point farthest from its nearest existing centre."""
    reseeded = dict(centres)
    for cluster in sorted(set(range(k)) - set(centres)):
        distances = points.select(
            _nearest_centre(features, reseeded)["distance"].alias("gap"), *features
        )
        max_distance, *point = distances.orderBy(desc("gap"), *features).first()
        if max_distance < DISTANCE_EPSILON:
            break
        reseeded[cluster] = point
    return reseeded


def _build_distance_sql(features: Sequence[str], centre: Sequence[float]) -> str:
    squared_diffs = (
        f"pow({feature} - ({value!r}D), 2)" for feature, value in zip(features, centre)
    )
    return f"sqrt({' + '.join(squared_diffs)})"


def _nearest_centre(features: Sequence[str], centres: Centres) -> Column:
    candidates = (
        f"struct({_build_distance_sql(features, centre)} AS distance, {cluster} AS cluster)"
        for cluster, centre in centres.items()
    )
    return expr(f"array_min(array({', '.join(candidates)}))")
