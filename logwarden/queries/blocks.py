"""HDFS log queries by block, message template, component and node."""

from pyspark.sql import DataFrame, SparkSession

from logwarden.functions.rules import HDFS
from logwarden.jobs import models
from logwarden.plans import blocks, outliers, scorecard
from logwarden.queries.dataset import Dataset


def block_aggregate(spark: SparkSession, folder: str) -> DataFrame:
    """Compute event, anomaly and error counts and the anomaly rate per block."""
    return Dataset(spark, folder).blocks()


def hdfs_component_levels(spark: SparkSession, folder: str) -> DataFrame:
    """Count warnings and errors per component and day."""
    return blocks.count_component_levels(Dataset(spark, folder).events(HDFS))


def hdfs_templates(spark: SparkSession, folder: str) -> DataFrame:
    """List message templates and their association with anomalous blocks."""
    dataset = Dataset(spark, folder)
    return blocks.build_template_catalogue(dataset.events(HDFS), dataset.label_map())


def block_template_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Compute template counts and TF-IDF weights per block."""
    return blocks.compute_template_tfidf(Dataset(spark, folder).events(HDFS))


def block_replica_audit(spark: SparkSession, folder: str) -> DataFrame:
    """Find blocks that were never stored, are under-replicated or have inconsistent sizes."""
    return blocks.replica_audit(Dataset(spark, folder).events(HDFS))


def node_health(spark: SparkSession, folder: str) -> DataFrame:
    """Rank DataNodes by their share of anomalous blocks."""
    dataset = Dataset(spark, folder)
    return blocks.compute_node_health(dataset.events(HDFS), dataset.label_map())


def write_latency_quantiles(spark: SparkSession, folder: str) -> DataFrame:
    """Compute median and tail block write latency per DataNode."""
    return blocks.write_latency_quantiles(Dataset(spark, folder).events(HDFS))


def block_anomaly_classifier(spark: SparkSession, folder: str) -> DataFrame:
    """Score blocks with a classifier trained with the latest week held out."""
    dataset = Dataset(spark, folder)
    return models.train_classifier(
        dataset.new_warehouse(), dataset.lines(HDFS), dataset.labels()
    )


def block_subspace_outliers(spark: SparkSession, folder: str) -> DataFrame:
    """Compute subspace outlier scores from each block's template distribution."""
    return outliers.subspace_outliers(Dataset(spark, folder).events(HDFS))


def block_sequence_surprise(spark: SparkSession, folder: str) -> DataFrame:
    """Score blocks by the surprisal of their message sequence."""
    return outliers.sequence_surprise(Dataset(spark, folder).events(HDFS))


def block_detector_scorecard(spark: SparkSession, folder: str) -> DataFrame:
    """Compute each unsupervised detector's precision and recall against ground-truth labels."""
    dataset = Dataset(spark, folder)
    return scorecard.score_detectors(dataset.events(HDFS), dataset.label_map())
