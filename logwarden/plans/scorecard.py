"""Evaluate the unsupervised block detectors against ground-truth labels.

Block severity clustering leaks the label into its features, so its accuracy does not generalise to
unlabelled logs. These metrics do, and show which detector is worth running on such logs.
"""

import math
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from logwarden.functions import rules
from logwarden.functions.numbers import percent
from logwarden.operators.extract import where_present
from logwarden.operators.frames import materialize
from logwarden.plans import blocks, outliers, severity

# Flag a block if any transition in its message sequence has a probability below this threshold.
_RARE_TRANSITION_THRESHOLD = 0.01


def _run_detectors(events: DataFrame) -> dict[str, DataFrame]:
    return {
        "replica_audit": blocks.replica_audit(events).filter(F.col("status") != "OK"),
        "behaviour_clusters": severity.behaviour_clusters(events).filter(
            F.col("anomaly_label") == rules.CRITIQUE
        ),
        "subspace_outliers": outliers.subspace_outliers(events).filter("is_outlier"),
        "sequence_surprise": outliers.sequence_surprise(events).filter(
            F.col("max_surprise") > -math.log(_RARE_TRANSITION_THRESHOLD)
        ),
    }


def score_detectors(events: DataFrame, resolved_labels: DataFrame) -> DataFrame:
    """Compute precision, recall and F1 per detector on logged blocks labelled Normal or Anomaly."""
    compact_cols = (
        blocks.truncate_message().alias("message"),
        F.xxhash64("template").alias("template"),
    )
    passthrough_cols = ("line_id", "block_id", "sender_ip", "event_time", "log_level")
    events = materialize(
        where_present(events, "block_id").select(*passthrough_cols, *compact_cols)
    )
    flagged_by_detector = _run_detectors(events)
    predictions = reduce(
        DataFrame.unionByName,
        (
            df.select("block_id", F.lit(name).alias("detector"))
            for name, df in flagged_by_detector.items()
        ),
        events.select("block_id", F.lit("").alias("detector")),
    )
    valid_labels = resolved_labels.filter(
        F.col("label").isin(rules.NORMAL_LABEL, rules.ANOMALY_LABEL)
    )
    labelled_predictions = (
        predictions.groupBy("block_id")
        .agg(
            *(
                F.bool_or(F.col("detector") == name).alias(name)
                for name in flagged_by_detector
            )
        )
        .join(valid_labels, "block_id")
    )
    counts = (
        F.struct(
            F.lit(name).alias("detector"),
            F.count("*").alias("labelled_blocks"),
            F.count_if("is_anomaly").alias("anomalous_blocks"),
            F.count_if(name).alias("flagged_blocks"),
            F.count_if(F.col(name) & F.col("is_anomaly")).alias("hits"),
        )
        for name in flagged_by_detector
    )
    return (
        labelled_predictions.agg(F.array(*counts).alias("counts"))
        .select(F.inline("counts"))
        .withColumns(
            {
                "precision_pct": percent("hits", "flagged_blocks"),
                "recall_pct": percent("hits", "anomalous_blocks"),
                "f1_pct": percent(
                    2 * F.col("hits"),
                    F.col("flagged_blocks") + F.col("anomalous_blocks"),
                ),
            }
        )
    )
