"""Severity clustering queries for sources and blocks."""

from pyspark.sql import DataFrame, SparkSession

from logwarden.functions.rules import HDFS, LINUX, SSH
from logwarden.jobs import detection, ingest, models
from logwarden.operators.frames import materialize
from logwarden.plans import severity
from logwarden.plans.candidates import GROUP_KEY
from logwarden.plans.severity import BLOCK_FEATURES, SOURCE_FEATURES, SeverityModel
from logwarden.queries.dataset import Dataset
from logwarden.sources import tables
from logwarden.sources.warehouse import Warehouse

# Standardised centroids for NORMAL, SUSPECT and CRITIQUE, with coordinates in feature order.
BLOCK_CENTROIDS = ((-0.17, -0.15, -0.5), (-0.17, -0.15, 1.3), (4, 4, 0))
INITIAL_SOURCE_CENTROIDS = ((0, 0, -1), (0, 0, 1), (3, 3, 1))


def _build_warehouse_with_mart(dataset: Dataset) -> Warehouse:
    warehouse = dataset.new_warehouse()
    warehouse.replace(tables.CANDIDATES, dataset.mart())
    return warehouse


def _cluster_sources(dataset: Dataset) -> tuple[DataFrame, SeverityModel]:
    mart = materialize(dataset.mart())
    model = SeverityModel.fit(mart, SOURCE_FEATURES)
    return severity.assign_source_clusters(mart, model), model


def _cluster_blocks(dataset: Dataset) -> DataFrame:
    summary = materialize(dataset.blocks())
    return severity.assign_block_clusters(
        summary, SeverityModel.fit(summary, BLOCK_FEATURES)
    )


def source_features_scaled(spark: SparkSession, folder: str) -> DataFrame:
    """Return the standardised features of the source mart."""
    output_columns = ("z_total", "z_suspicious", "z_rate")
    mart = Dataset(spark, folder).mart()
    return severity.scale_features(mart, GROUP_KEY, SOURCE_FEATURES, output_columns)


def source_clusters(spark: SparkSession, folder: str) -> DataFrame:
    """Cluster the source mart into NORMAL, SUSPECT and CRITIQUE by volume."""
    return models.cluster_sources(_build_warehouse_with_mart(Dataset(spark, folder)))


def source_cluster_centres(spark: SparkSession, folder: str) -> DataFrame:
    """Summarise each source cluster's size, centroid and spread, and save the model."""
    dataset = Dataset(spark, folder)
    assignments, model = _cluster_sources(dataset)
    models.save_model(dataset.new_warehouse(), tables.SOURCE_MODEL, model)
    return severity.summarize_source_clusters(assignments, model)


def critical_sources_top10(spark: SparkSession, folder: str) -> DataFrame:
    """Return the ten most suspicious source groups in the CRITIQUE cluster."""
    assignments, _ = _cluster_sources(Dataset(spark, folder))
    return severity.get_critical_sources(assignments)


def source_clusters_warm_start(spark: SparkSession, folder: str) -> DataFrame:
    """Warm-start source clustering from previous centroids to keep cluster IDs stable."""
    dataset = Dataset(spark, folder)
    return models.refit_sources(
        dataset.new_warehouse(), dataset.mart(), INITIAL_SOURCE_CENTROIDS
    )


def source_cluster_count_sweep(spark: SparkSession, folder: str) -> DataFrame:
    """Compare clusterings of the source mart with two to eight clusters."""
    return severity.sweep_cluster_counts(Dataset(spark, folder).mart(), SOURCE_FEATURES)


def syslog_detection_run(spark: SparkSession, folder: str) -> DataFrame:
    """Run the syslog pipeline from raw lines to stored clusters and report cluster sizes."""
    dataset = Dataset(spark, folder)
    report = detection.detect_source_anomalies(
        dataset.new_warehouse(), dataset.lines(SSH), dataset.lines(LINUX)
    )
    return report.distribution


def block_features_scaled(spark: SparkSession, folder: str) -> DataFrame:
    """Return the standardised features of the block summary."""
    output_columns = ("z_rate", "z_anomaly", "z_total")
    summary = Dataset(spark, folder).blocks()
    return severity.scale_features(
        summary, ["block_id"], BLOCK_FEATURES, output_columns
    )


def block_clusters(spark: SparkSession, folder: str) -> DataFrame:
    """Cluster the stored blocks into NORMAL, SUSPECT and CRITIQUE by anomaly rate."""
    dataset = Dataset(spark, folder)
    warehouse = dataset.new_warehouse()
    ingest.load_hdfs(warehouse, dataset.lines(HDFS), dataset.labels())
    return models.cluster_blocks(warehouse)


def block_cluster_report(spark: SparkSession, folder: str) -> DataFrame:
    """Count blocks by cluster and ground-truth label."""
    return severity.compute_block_distribution(_cluster_blocks(Dataset(spark, folder)))


def critical_blocks_top10(spark: SparkSession, folder: str) -> DataFrame:
    """Return the ten most anomalous blocks in the CRITIQUE cluster."""
    return severity.get_critical_blocks(_cluster_blocks(Dataset(spark, folder)))


def block_centre_assignment(spark: SparkSession, folder: str) -> DataFrame:
    """Assign blocks to fixed centroids and flag agreement with the ground-truth label."""
    return severity.assign_blocks_to_centroids(
        Dataset(spark, folder).blocks(), BLOCK_CENTROIDS
    )


def block_behaviour_clusters(spark: SparkSession, folder: str) -> DataFrame:
    """Cluster blocks using only log-derived features, for unlabelled logs."""
    return severity.behaviour_clusters(Dataset(spark, folder).events(HDFS))


def block_detection_run(spark: SparkSession, folder: str) -> DataFrame:
    """Run the HDFS pipeline from raw lines to stored clusters and evaluate against the labels."""
    dataset = Dataset(spark, folder)
    return detection.detect_block_anomalies(
        dataset.new_warehouse(), dataset.lines(HDFS), dataset.labels()
    ).accuracy
