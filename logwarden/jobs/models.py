"""Train models on the warehouse tables and save the models and results to the ``ml`` layer."""

import logging
from collections.abc import Sequence
from dataclasses import asdict
from datetime import timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from logwarden.functions.times import start_of_day
from logwarden.operators.frames import materialize, ensure_rereadable
from logwarden.plans import blocks, classifier, severity
from logwarden.plans.classifier import BlockClassifier
from logwarden.plans.labels import filter_anomalous_blocks, label_map
from logwarden.plans.parsing import parse_hdfs
from logwarden.plans.severity import SeverityModel
from logwarden.plans.staging import hdfs_events
from logwarden.sources import tables
from logwarden.sources.labels import read_labels
from logwarden.sources.lines import Input, get_last_received_date, read_lines
from logwarden.sources.warehouse import Warehouse

logger = logging.getLogger(__name__)


def save_model(warehouse: Warehouse, name: str, model: SeverityModel) -> None:
    """Save a model's scaling, centroids and labels, and log each cluster's label and centroid."""
    warehouse.save_document(name, asdict(model))
    for cluster_id, (label, centroid) in enumerate(zip(model.labels, model.centres)):
        unscaled_centroid = dict(
            zip(model.scaling.features, model.scaling.restore(centroid))
        )
        logger.info(
            "%s: cluster %d is %s, around %s",
            name,
            cluster_id,
            label,
            unscaled_centroid,
        )


def load_model(warehouse: Warehouse, name: str) -> SeverityModel:
    """Load a model saved by :func:`save_model`."""
    return SeverityModel.from_dict(_load_model_document(warehouse, name))


def _load_model_document(warehouse: Warehouse, name: str) -> dict:
    if (document := warehouse.load_document(name)) is None:
        raise LookupError(f"there is no model {name} in {warehouse.root}")
    return document


def cluster_sources(warehouse: Warehouse) -> DataFrame:
    """Cluster the source mart, overwrite the saved model and results, and return the results."""
    mart_df = warehouse.read(tables.CANDIDATES)
    model = SeverityModel.fit(mart_df, severity.SOURCE_FEATURES)
    save_model(warehouse, tables.SOURCE_MODEL, model)
    warehouse.replace(
        tables.SOURCE_CLUSTERS, severity.assign_source_clusters(mart_df, model)
    )
    return warehouse.read(tables.SOURCE_CLUSTERS)


def cluster_blocks(warehouse: Warehouse) -> DataFrame:
    """Cluster the raw HDFS table's blocks, overwrite the model and results, and return results."""
    summary_df = materialize(blocks.block_aggregate(warehouse.read(tables.RAW_HDFS)))
    model = SeverityModel.fit(summary_df, severity.BLOCK_FEATURES)
    save_model(warehouse, tables.BLOCK_MODEL, model)
    warehouse.replace(
        tables.BLOCK_CLUSTERS, severity.assign_block_clusters(summary_df, model)
    )
    return warehouse.read(tables.BLOCK_CLUSTERS)


def refit_sources(
    warehouse: Warehouse,
    mart_df: DataFrame,
    centroids: Sequence[Sequence[float]] | None = None,
) -> DataFrame:
    """Warm-start clustering of the mart from standardised ``centroids``, by default the last run's.

    Cluster ids and labels are preserved, so results are comparable across runs.
    """
    if centroids is None:
        centroids = load_model(warehouse, tables.WARM_SOURCE_MODEL).centres
    mart_df = ensure_rereadable(mart_df)
    model = SeverityModel.with_centres(
        mart_df, severity.SOURCE_FEATURES, centroids
    ).refit(mart_df)
    warehouse.replace(
        tables.WARM_SOURCE_CLUSTERS, severity.compute_source_assignments(mart_df, model)
    )
    save_model(warehouse, tables.WARM_SOURCE_MODEL, model)
    return warehouse.read(tables.WARM_SOURCE_CLUSTERS)


def train_classifier(
    warehouse: Warehouse, lines: Input, labels: Input, test_days: int = 7
) -> DataFrame:
    """Train on the older blocks, score all blocks, and return the saved scores.

    Blocks first seen in the last ``test_days`` days are held out as the test set. The test metrics
    are logged and saved with the model.
    """
    lines = read_lines(warehouse.spark, lines)
    test_start = start_of_day(
        get_last_received_date(lines) - timedelta(days=test_days - 1)
    )
    anomalies_df = filter_anomalous_blocks(
        label_map(read_labels(warehouse.spark, labels))
    )
    examples_df = materialize(
        classifier.extract_block_tokens(hdfs_events(parse_hdfs(lines)))
        .join(anomalies_df, "block_id", "left")
        .select(
            "block_id",
            (F.col("first_received_at") >= test_start).alias("is_test"),
            F.col("is_anomaly").isNotNull().cast("int").alias("is_truly_anomaly"),
            "traits",
        )
    )
    model = BlockClassifier.fit(examples_df.filter(~F.col("is_test")))
    warehouse.replace(tables.BLOCK_SCORES, model.score(examples_df).drop("traits"))
    scores_df = warehouse.read(tables.BLOCK_SCORES)

    metrics = classifier.evaluate(scores_df.filter("is_test"))
    logger.info("block classifier on the held-out blocks: %s", metrics)
    document = {"model": asdict(model), "quality": asdict(metrics)}
    warehouse.save_document(tables.BLOCK_CLASSIFIER, document)
    return scores_df


def load_classifier(warehouse: Warehouse) -> BlockClassifier:
    """Load the model saved by :func:`train_classifier`."""
    return BlockClassifier(
        **_load_model_document(warehouse, tables.BLOCK_CLASSIFIER)["model"]
    )


def classify_blocks(warehouse: Warehouse, lines: Input) -> DataFrame:
    """Score the blocks of a log with the saved classifier, then save and return the scores."""
    tokens_df = classifier.extract_block_tokens(
        hdfs_events(parse_hdfs(read_lines(warehouse.spark, lines)))
    )
    scores_df = load_classifier(warehouse).score(tokens_df).drop("traits")
    warehouse.replace(tables.BLOCK_PREDICTIONS, scores_df)
    return warehouse.read(tables.BLOCK_PREDICTIONS)
