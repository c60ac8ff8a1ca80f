"""Deterministic K-means, independent of input row order and partitioning.

Count features contain many duplicates, so the algorithm runs on distinct feature vectors weighted
by row count. Only centroids and per-cluster aggregates are collected to the driver.
"""

import math
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from logwarden.operators.frames import materialize_and_measure

Point = tuple[float, ...]

SEED = 42
MAX_ITERATIONS = 20

_ROWS_PER_PARTITION = 250_000
_EXTRA_COPIES = 10_000
_CONVERGENCE_TOLERANCE = 1e-12


def repartition_deterministically(rows: DataFrame, row_count: int) -> DataFrame:
    """Repartition and sort distinct ``rows`` so that their layout depends only on their values.

    MLlib's seeded algorithms sample per partition, so reproducibility requires a stable layout.
    """
    num_partitions = max(1, math.ceil(row_count / _ROWS_PER_PARTITION))
    return rows.repartition(num_partitions, *rows.columns).sortWithinPartitions(
        *rows.columns
    )


def squared_distance(coordinates: Sequence[Column], point: Point) -> Column:
    """Return the squared Euclidean distance from a row's coordinates to a fixed point."""
    diffs = [
        coordinate - value for coordinate, value in zip(coordinates, point, strict=True)
    ]
    return sum(diff * diff for diff in diffs)


def _find_nearest_centroid(
    coordinates: Sequence[Column], centroids: Sequence[Point]
) -> tuple[Column, Column]:
    distances = F.array(
        *(squared_distance(coordinates, centroid) for centroid in centroids)
    )
    min_distance = F.array_min(distances)
    return (F.array_position(distances, min_distance) - 1).cast("int"), min_distance


def assign_clusters(
    rows: DataFrame, coordinates: Sequence[Column], centroids: Sequence[Point]
) -> DataFrame:
    """Add the ``cluster_id`` of the nearest centroid and the ``squared_distance`` to it.

    Ties go to the lowest cluster ID. Both columns are null if there are no centroids.
    """
    cluster_id, distance = (
        _find_nearest_centroid(coordinates, centroids)
        if centroids
        else (F.lit(None),) * 2
    )
    return rows.withColumns(
        {
            "cluster_id": cluster_id.cast("int"),
            "squared_distance": distance.cast("double"),
        }
    )


@dataclass(frozen=True)
class Cluster:
    """A centroid with the count, mean and sum of squared deviations (``spread``) of its rows."""

    centre: Point
    size: int
    mean: Point
    spread: float


class WeightedPoints:
    """Distinct feature vectors weighted by row count and materialized for iterative use."""

    def __init__(self, rows: DataFrame, coordinates: Sequence[Column]):
        feature_cols = [
            coordinate.alias(f"x{index}")
            for index, coordinate in enumerate(coordinates)
        ]
        weighted_df = rows.groupBy(*feature_cols).agg(F.count("*").alias("weight"))
        self.frame, metrics = materialize_and_measure(
            weighted_df, distinct=F.count("*"), rows=F.sum("weight")
        )
        self.coordinates = [F.col(f"x{index}") for index in range(len(feature_cols))]
        self.distinct = metrics["distinct"]
        self.rows = metrics["rows"]

    def fit(self, k: int) -> list[Cluster]:
        """Fit ``k`` non-empty clusters, or one per distinct vector if there are at most ``k``."""
        if self.distinct <= k:
            return self.describe(
                sorted(map(tuple, self.frame.drop("weight").collect()))
            )

        # MLlib's initialization ignores weights, which would waste centroids on outliers.
        # Replicate high-weight vectors and split their weight evenly across the copies.
        num_copies = F.ceil(F.col("weight") * _EXTRA_COPIES / self.rows)
        replicated_df = self.frame.select(
            *self.coordinates,
            (F.col("weight") / num_copies).alias("weight"),
            F.explode(F.sequence(F.lit(1), num_copies)).alias("copy"),
        )
        training_df = repartition_deterministically(
            replicated_df, self.distinct + _EXTRA_COPIES
        ).select(
            array_to_vector(F.array(*self.coordinates)).alias("features"), "weight"
        )
        estimator = KMeans(
            k=k, seed=SEED, maxIter=MAX_ITERATIONS, tol=0.0, weightCol="weight"
        )
        centroids = [
            tuple(centroid.tolist())
            for centroid in estimator.fit(training_df).clusterCenters()
        ]
        return self.fill_up(centroids, k)

    def fill_up(self, centroids: Sequence[Point], k: int) -> list[Cluster]:
        """Reseed missing and empty clusters at the points farthest from their nearest centroid.

        Each step lowers the within-cluster sum of squares, so the loop terminates as long as
        there are at least ``k`` distinct vectors.
        """
        while True:
            clusters = [cluster for cluster in self.describe(centroids) if cluster.size]
            if len(clusters) >= k:
                return clusters
            centroids = [cluster.centre for cluster in clusters]
            assigned_df = assign_clusters(self.frame, self.coordinates, centroids)
            farthest = assigned_df.agg(
                F.max(F.array("squared_distance", *self.coordinates))
            ).first()[0]
            centroids = self.refine([*centroids, tuple(farthest[1:])])

    def refine(self, centroids: Sequence[Point]) -> list[Point]:
        """Run Lloyd's algorithm from the given centroids, preserving their cluster IDs.

        MLlib's Python API does not accept initial centroids. The centroid of an empty cluster
        is left unchanged.
        """
        centroids = list(centroids)
        for _ in range(MAX_ITERATIONS):
            previous, centroids = centroids, [
                cluster.mean for cluster in self.describe(centroids)
            ]
            if all(
                math.dist(old, new) < _CONVERGENCE_TOLERANCE
                for old, new in zip(previous, centroids)
            ):
                break
        return centroids

    def describe(self, centroids: Sequence[Point]) -> list[Cluster]:
        """Compute cluster statistics for each centroid."""
        weight = F.col("weight")
        stats_df = (
            assign_clusters(self.frame, self.coordinates, centroids)
            .groupBy("cluster_id")
            .agg(
                F.sum(weight),
                F.array(*(F.sum(weight * x) / F.sum(weight) for x in self.coordinates)),
                F.sum(weight * F.col("squared_distance")),
            )
        )
        clusters = [Cluster(centroid, 0, centroid, 0.0) for centroid in centroids]
        for cluster_id, size, mean, centroid_sse in stats_df.collect():
            spread = max(
                0.0, centroid_sse - size * math.dist(mean, centroids[cluster_id]) ** 2
            )
            clusters[cluster_id] = Cluster(
                centroids[cluster_id], size, tuple(mean), spread
            )
        return clusters

    def silhouette(self, clusters: Sequence[Cluster]) -> float:
        """Return the mean silhouette score using squared distance; singleton clusters score 0.

        A row's mean squared distance to the members of a cluster is its squared distance to
        their mean plus their variance, so no pairwise distances are needed.
        """
        cluster_id = F.col("cluster_id")
        mean_distances = F.array(
            *(
                squared_distance(self.coordinates, cluster.mean)
                + cluster.spread / cluster.size
                for cluster in clusters
            )
        )
        size = F.get(
            F.array(*(F.lit(float(cluster.size)) for cluster in clusters)), cluster_id
        )
        intra_dist = F.try_divide(F.get("to_members", cluster_id) * size, size - 1)
        inter_dist = F.array_min(
            F.filter("to_members", lambda _, index: index != cluster_id)
        )
        score = F.coalesce(
            F.try_divide(inter_dist - intra_dist, F.greatest(intra_dist, inter_dist)),
            F.lit(0.0),
        )
        assigned_df = assign_clusters(
            self.frame, self.coordinates, [cluster.centre for cluster in clusters]
        )
        return (
            assigned_df.withColumn("to_members", mean_distances)
            .agg(F.sum(score * F.col("weight")) / F.sum("weight"))
            .first()[0]
        )
