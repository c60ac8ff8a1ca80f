"""Supervised anomaly classification of HDFS blocks, using only log message features."""

import math
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.ml.feature import CountVectorizerModel
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from logwarden.functions.numbers import array_literal
from logwarden.operators.extract import where_present
from logwarden.operators.frames import materialize_and_measure
from logwarden.operators.kmeans import repartition_deterministically
from logwarden.plans.blocks import REPLICATION_FACTOR, extract_stored_size

# Feature hashing bounds both the model size and the number of tokens per block.
_TOKEN_HASH_BUCKETS = 1 << 18
_THRESHOLD = 0.5


def extract_block_tokens(events: DataFrame) -> DataFrame:
    """Return each block's first arrival time and its sorted, hashed tokens (``traits``).

    A token encodes an event type (log level and template), either alone, with its sender count,
    or with a size mismatch flag. Duplicate deliveries do not affect the tokens.
    """
    event_type_stats = (
        where_present(events, "block_id")
        .withColumn("size", extract_stored_size().try_cast("bigint"))
        .groupBy("block_id", F.xxhash64("log_level", "template").alias("kind"))
        .agg(
            F.min("received_at").alias("first_received_at"),
            F.least(F.count_distinct("sender_ip"), F.lit(REPLICATION_FACTOR)).alias(
                "senders"
            ),
            (F.min("size") != F.max("size")).alias("sizes_differ"),
        )
    )

    def hash_token(*parts: Column | str) -> Column:
        return F.pmod(F.xxhash64("kind", *parts), F.lit(_TOKEN_HASH_BUCKETS))

    tokens = (
        hash_token(),
        hash_token("senders"),
        F.when(F.col("sizes_differ"), hash_token(F.lit("sizes"))),
    )
    return event_type_stats.groupBy("block_id").agg(
        F.min("first_received_at").alias("first_received_at"),
        F.array_sort(F.array_distinct(F.concat(*map(F.collect_set, tokens)))).alias(
            "traits"
        ),
    )


def _with_features(blocks: DataFrame, vocabulary: Sequence[int]) -> DataFrame:
    """Add ``features``, a sparse multi-hot encoding of each block's tokens over ``vocabulary``."""
    vectorizer = CountVectorizerModel.from_vocabulary(
        list(map(str, vocabulary)), "names", "features"
    )
    vectorizer_input = blocks.withColumn("names", F.col("traits").cast("array<string>"))
    return vectorizer.transform(vectorizer_input).drop("names")


@dataclass(frozen=True)
class BlockClassifier:
    """Logistic regression over tokens. ``base_score`` is the anomaly probability with no tokens."""

    base_score: float
    traits: Sequence[int] = ()
    weights: Sequence[float] = ()

    @classmethod
    def fit(cls, blocks: DataFrame) -> "BlockClassifier":
        """Fit ``is_truly_anomaly`` on ``traits``, grouping identical blocks into weighted examples.

        If the training data has only one class, every score equals the anomaly rate.
        """
        label = F.col("is_truly_anomaly").alias("label")
        examples, counts = materialize_and_measure(
            blocks.groupBy("traits", label).agg(F.count("*").alias("weight")),
            distinct=F.count("*"),
            total=F.sum("weight"),
            anomalies=F.sum(F.col("weight") * F.col("label")),
        )
        total = counts["total"]
        anomalies = counts["anomalies"]
        if not total or anomalies in (0, total):
            return cls(anomalies / total if total else 0.0)

        distinct_tokens = examples.select(F.explode("traits")).distinct()
        vocabulary = sorted(token for (token,) in distinct_tokens.collect())
        training_data = _with_features(
            repartition_deterministically(examples, counts["distinct"]), vocabulary
        )
        # A unit Gaussian prior (L2) keeps rare tokens' weights small and weakens with more data.
        model = LogisticRegression(
            weightCol="weight",
            regParam=1 / total,
            standardization=False,
            maxIter=50,
            tol=1e-5,
        ).fit(training_data)
        base_score = 1 / (1 + math.exp(-model.intercept))
        return cls(base_score, vocabulary, model.coefficients.toArray().tolist())

    def score(self, blocks: DataFrame) -> DataFrame:
        """Add ``anomaly_score`` and ``predicted_anomaly`` to blocks with a ``traits`` column."""
        score = F.lit(self.base_score)
        if self.weights:
            blocks = _with_features(blocks, self.traits)
            weights = array_literal(self.weights, "array<double>")
            log_odds = F.aggregate(
                F.unwrap_udt("features")["indices"],
                F.lit(math.log(self.base_score / (1 - self.base_score))),
                lambda acc, index: acc + weights[index],
            )
            score = 1 / (1 + F.exp(-log_odds))
        scored = blocks.withColumn("anomaly_score", score).drop("features")
        return scored.withColumn(
            "predicted_anomaly", F.col("anomaly_score") >= _THRESHOLD
        )


@dataclass(frozen=True)
class ClassificationMetrics:
    """Binary classification metrics. Undefined metrics are None."""

    blocks: int
    precision: float | None
    recall: float | None
    f1: float | None
    roc_area: float | None


def evaluate(predictions: DataFrame) -> ClassificationMetrics:
    """Evaluate block predictions against the ``is_truly_anomaly`` label."""
    is_anomaly = F.col("is_truly_anomaly") == 1
    is_predicted_anomaly = F.col("predicted_anomaly")
    block_count, actual_positives, predicted_positives, true_positives = (
        predictions.agg(
            F.count("*"),
            F.count_if(is_anomaly),
            F.count_if(is_predicted_anomaly),
            F.count_if(is_anomaly & is_predicted_anomaly),
        ).first()
    )
    evaluator = BinaryClassificationEvaluator(
        rawPredictionCol="anomaly_score", labelCol="is_truly_anomaly"
    )
    return ClassificationMetrics(
        blocks=block_count,
        precision=true_positives / predicted_positives if predicted_positives else None,
        recall=true_positives / actual_positives if actual_positives else None,
        f1=(
            2 * true_positives / (predicted_positives + actual_positives)
            if predicted_positives + actual_positives
            else None
        ),
        roc_area=(
            evaluator.evaluate(predictions)
            if 0 < actual_positives < block_count
            else None
        ),
    )
