"""Classify sources and blocks as NORMAL, SUSPECT or CRITIQUE using k-means clustering."""

from collections.abc import Mapping, Sequence
from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass

from pyspark import inheritable_thread_target
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from logwarden.functions.numbers import array_literal, percent, snap_to_zero
from logwarden.functions.rules import CRITIQUE, SEVERITIES, matches_ground_truth
from logwarden.operators.extract import where_present
from logwarden.operators.frames import materialize, ensure_rereadable, create_small_df
from logwarden.operators.kmeans import Point, WeightedPoints, assign_clusters
from logwarden.operators.scaling import Scaling
from logwarden.plans.blocks import BLOCK_COLUMNS, is_warning_or_above
from logwarden.plans.candidates import (
    COUNT_COLUMNS,
    GROUP_KEY,
    MART_COLUMNS,
    suspicion_sort_order,
)

# Feature columns for each model. Severity increases with the first feature.
SOURCE_FEATURES = ("total_events", "suspicious_events", "suspicion_rate")
BLOCK_FEATURES = ("anomaly_rate", "anomaly_events", "total_events")
BEHAVIOUR_COUNTS = ("problem_events", "total_events", "sender_count", "template_count")

_TIE_DECIMALS = 9


@dataclass(frozen=True)
class SeverityModel:
    """A k-means model: feature scaling, centroids in scaled units, and a label per centroid."""

    scaling: Scaling
    centres: tuple[Point, ...]
    labels: tuple[str, ...]

    @classmethod
    def fit(cls, rows: DataFrame, features: Sequence[str]) -> "SeverityModel":
        """Cluster ``rows`` and number the clusters by ascending severity. Reads ``rows`` twice.

        Clusters can tie on a feature up to floating-point error, as all normal blocks do on
        anomaly rate. Rounding to 9 decimals lets the next feature break the tie.
        """
        scaling = Scaling.fit(rows, features).reproducible()
        clusters = WeightedPoints(rows, scaling.scaled()).fit(len(SEVERITIES))
        clusters.sort(key=lambda c: ([round(x, _TIE_DECIMALS) for x in c.mean], c.mean))
        return cls(
            scaling, tuple(c.centre for c in clusters), SEVERITIES[: len(clusters)]
        )

    @classmethod
    def with_centres(
        cls,
        rows: DataFrame,
        features: Sequence[str],
        centroids: Sequence[Sequence[float]],
        labels: Sequence[str] = SEVERITIES,
    ) -> "SeverityModel":
        """Build a model from the given centroids and labels, fitting the scaling on ``rows``."""
        if len(centroids) != len(labels):
            raise ValueError(
                f"{len(centroids)} centres need as many labels, not {len(labels)}"
            )
        points = tuple(tuple(map(float, centroid)) for centroid in centroids)
        return cls(Scaling.fit(rows, features), points, tuple(labels))

    def refit(self, rows: DataFrame) -> "SeverityModel":
        """Refit the centroids on ``rows``, preserving cluster IDs and labels."""
        centroids = WeightedPoints(rows, self.scaling.scaled()).refine(self.centres)
        return SeverityModel(self.scaling, tuple(centroids), self.labels)

    def apply(self, rows: DataFrame) -> DataFrame:
        """Add ``cluster_id``, ``centre_distance`` and ``anomaly_label``; null without centroids."""
        return (
            assign_clusters(rows, self.scaling.scaled(), self.centres)
            .withColumns(
                {
                    "centre_distance": snap_to_zero(F.sqrt("squared_distance")),
                    "anomaly_label": _lookup_by_cluster(self.labels, "string"),
                }
            )
            .drop("squared_distance")
        )

    def centre_columns(self, names: Sequence[str]) -> dict[str, Column]:
        """Return each row's centroid coordinates in original units, for use after :meth:`apply`."""
        unscaled_centroids = [
            self.scaling.restore(centroid) for centroid in self.centres
        ]
        return {
            name: _lookup_by_cluster(
                [centroid[index] for centroid in unscaled_centroids], "double"
            )
            for index, name in enumerate(names)
        }

    @classmethod
    def from_dict(cls, data: Mapping) -> "SeverityModel":
        """Rebuild a model from ``dataclasses.asdict`` output, including after a JSON round trip."""
        scaling = Scaling(
            **{name: tuple(values) for name, values in data["scaling"].items()}
        )
        return cls(scaling, tuple(map(tuple, data["centres"])), tuple(data["labels"]))


def _lookup_by_cluster(values: Sequence, data_type: str) -> Column:
    return F.get(array_literal(values, f"array<{data_type}>"), F.col("cluster_id"))


def scale_features(
    rows: DataFrame,
    keys: Sequence[str],
    features: Sequence[str],
    aliases: Sequence[str],
) -> DataFrame:
    """Return the key columns and the standardised ``features``, renamed to ``aliases``."""
    rows = ensure_rereadable(rows.select(*keys, *features))
    scaled = Scaling.fit(rows, features).scaled()
    return rows.select(
        *keys, *(column.alias(name) for column, name in zip(scaled, aliases))
    )


def assign_source_clusters(mart: DataFrame, model: SeverityModel) -> DataFrame:
    """Add cluster assignments to the source mart, casting counts to double like the features."""
    labelled = model.apply(mart).select(*MART_COLUMNS, "anomaly_label", "cluster_id")
    return labelled.withColumns(
        {name: F.col(name).cast("double") for name in COUNT_COLUMNS}
    )


def assign_block_clusters(blocks: DataFrame, model: SeverityModel) -> DataFrame:
    """Add cluster assignments to the block summary."""
    return model.apply(blocks).select(*BLOCK_COLUMNS, "anomaly_label", "cluster_id")


def compute_source_distribution(results: DataFrame) -> DataFrame:
    """Count source groups and events per severity label."""
    return results.groupBy("anomaly_label").agg(
        F.count("*").alias("group_count"),
        F.sum(F.col("total_events").cast("bigint")).alias("event_count"),
        F.sum(F.col("suspicious_events").cast("bigint")).alias("suspicious_count"),
    )


def summarize_source_clusters(results: DataFrame, model: SeverityModel) -> DataFrame:
    """Return each source cluster's size, unscaled means and standardised sum of squared errors."""
    aliases = ("mean_total", "mean_suspicious", "mean_rate")
    variance = sum(F.var_pop(column) for column in model.scaling.scaled())
    return results.groupBy("anomaly_label", "cluster_id").agg(
        F.count("*").alias("group_count"),
        *(
            F.avg(feature).alias(name)
            for feature, name in zip(SOURCE_FEATURES, aliases)
        ),
        (F.count("*") * variance).cast("double").alias("spread"),
    )


def get_critical_sources(results: DataFrame, limit: int = 10) -> DataFrame:
    """Return the most suspicious source groups in the highest-severity cluster."""
    critical = results.filter(F.col("anomaly_label") == CRITIQUE)
    return critical.orderBy(*suspicion_sort_order()).limit(limit)


def get_critical_blocks(results: DataFrame, limit: int = 10) -> DataFrame:
    """Return the top blocks by anomaly rate in the highest-severity cluster."""
    return (
        results.filter(F.col("anomaly_label") == CRITIQUE)
        .orderBy(F.desc("anomaly_rate"), F.desc("anomaly_events"), "block_id")
        .select("block_id", "total_events", "anomaly_events", "anomaly_rate")
        .limit(limit)
    )


def _is_correct_prediction() -> Column:
    return matches_ground_truth(F.col("anomaly_label"), F.col("is_truly_anomaly"))


def compute_block_distribution(results: DataFrame) -> DataFrame:
    """Count blocks per severity label, broken down by ground-truth label."""
    return results.groupBy("anomaly_label").agg(
        F.count("*").alias("block_count"),
        F.count_if(F.col("is_truly_anomaly") == 1).alias("anomalous_blocks"),
        F.count_if(F.col("is_truly_anomaly") == 0).alias("normal_blocks"),
        F.count_if(_is_correct_prediction()).alias("correct_blocks"),
    )


def compute_block_accuracy(results: DataFrame) -> DataFrame:
    """Compute the accuracy of the cluster labels against the ground truth.

    The block features are derived from the ground-truth label (label leakage), so this does not
    measure performance on unlabelled blocks.
    """
    return results.agg(
        F.count("*").alias("total_blocks"),
        F.count_if(F.col("is_truly_anomaly") == 1).alias("anomalous_blocks"),
        F.count_if(_is_correct_prediction()).alias("correct_blocks"),
    ).withColumn("accuracy_pct", percent("correct_blocks", "total_blocks"))


def assign_blocks_to_centroids(
    blocks: DataFrame,
    centroids: Sequence[Sequence[float]],
    labels: Sequence[str] = SEVERITIES,
) -> DataFrame:
    """Assign blocks to the given standardised centroids and flag matches with the ground truth."""
    blocks = ensure_rereadable(blocks)
    model = SeverityModel.with_centres(blocks, BLOCK_FEATURES, centroids, labels)
    return model.apply(blocks).select(
        "block_id",
        "cluster_id",
        "centre_distance",
        "anomaly_label",
        "is_truly_anomaly",
        _is_correct_prediction().cast("int").alias("correct"),
    )


def compute_source_assignments(mart: DataFrame, model: SeverityModel) -> DataFrame:
    """Return each source group's cluster and its distance from the centroid."""
    return model.apply(mart).select(
        *GROUP_KEY, "cluster_id", "centre_distance", "anomaly_label"
    )


def behaviour_clusters(events: DataFrame) -> DataFrame:
    """Cluster blocks on features derived from their log events, without using labels."""
    blocks = materialize(
        where_present(events, "block_id")
        .groupBy("block_id")
        .agg(
            F.count_if(is_warning_or_above()).alias("problem_events"),
            F.count("*").alias("total_events"),
            F.count_distinct("sender_ip").alias("sender_count"),
            F.count_distinct("template").alias("template_count"),
        )
    )
    log1p_cols = {f"log_{name}": F.log1p(name) for name in BEHAVIOUR_COUNTS}
    features = blocks.withColumns(log1p_cols)
    model = SeverityModel.fit(features, list(log1p_cols))
    return model.apply(features).select(*blocks.columns, "cluster_id", "anomaly_label")


def sweep_cluster_counts(
    rows: DataFrame, features: Sequence[str], k_values: Sequence[int] = range(2, 9)
) -> DataFrame:
    """Compute the cost and silhouette score for each feasible k and flag the best one."""
    spark = rows.sparkSession
    rows = ensure_rereadable(rows.select(*features))
    points = WeightedPoints(rows, Scaling.fit(rows, features).reproducible().scaled())

    def evaluate(k: int) -> dict:
        clusters = points.fit(k)
        return {
            "k": k,
            "group_count": sum(c.size for c in clusters),
            "total_spread": sum(
                c.spread + c.size * sum(x * x for x in c.mean) for c in clusters
            ),
            "cost": sum(c.spread for c in clusters),
            "smallest_cluster": min(c.size for c in clusters),
            "silhouette": points.silhouette(clusters),
        }

    # Each fit is a long chain of small Spark jobs, so run the fits concurrently.
    with ThreadPoolExecutor() as pool:
        valid_k_values = [k for k in k_values if k <= points.distinct]
        fits = list(
            pool.map(inheritable_thread_target(spark)(evaluate), valid_k_values)
        )
    best_fit = max(fits, key=lambda fit: (fit["silhouette"], -fit["k"]), default=None)
    return create_small_df(
        spark,
        [(*fit.values(), fit is best_fit) for fit in fits],
        "k int, group_count bigint, total_spread double, cost double, "
        "smallest_cluster bigint, silhouette double, is_best boolean",
    )
