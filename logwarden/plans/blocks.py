"""HDFS log aggregations by block, message template, component and node."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from logwarden.functions import rules
from logwarden.functions.numbers import percent
from logwarden.functions.text import extract_first_match
from logwarden.functions.times import to_epoch_seconds
from logwarden.operators.extract import where_present
from logwarden.operators.frames import materialize
from logwarden.operators.skew import lookup_join, skew_join
from logwarden.plans.labels import filter_anomalous_blocks

REPLICATION_FACTOR = 3

# Message prefixes for each step of a block write.
ALLOCATED = "Allocated "
RECEIVING = "Receiving "
STORED = "Stored "

BLOCK_COLUMNS = (
    "block_id",
    "total_events",
    "is_truly_anomaly",
    "anomaly_events",
    "error_events",
    "anomaly_rate",
)


def message_starts_with(prefix: str) -> Column:
    """Return whether the message starts with ``prefix``."""
    return F.col("message").startswith(prefix)


def is_warning_or_above() -> Column:
    """Return whether the log level is warning or higher."""
    return F.col("log_level").isin(*rules.PROBLEM_LEVELS)


def count_block_events(events: DataFrame, *extra_aggregates: Column) -> DataFrame:
    """Count events and errors per block, and compute any ``extra_aggregates``."""
    return (
        where_present(events, "block_id")
        .groupBy("block_id")
        .agg(
            F.count("*").alias("total_events"),
            F.count_if(F.col("log_level") == "ERROR").alias("error_events"),
            *extra_aggregates,
        )
    )


def _with_anomaly_rate(counts: DataFrame) -> DataFrame:
    return counts.withColumns(
        {
            "is_truly_anomaly": (F.col("anomaly_events") > 0).cast("int"),
            "anomaly_rate": percent("anomaly_events", "total_events"),
        }
    ).select(*BLOCK_COLUMNS)


def block_aggregate(labelled_events: DataFrame) -> DataFrame:
    """Build the block summary from events that are already labelled."""
    anomaly_events = F.count_if("is_anomaly").alias("anomaly_events")
    return _with_anomaly_rate(count_block_events(labelled_events, anomaly_events))


def label_blocks(counts: DataFrame, resolved_labels: DataFrame) -> DataFrame:
    """Build the block summary by joining labels to the output of :func:`count_block_events`.

    A label applies to every event of its block, so it can be joined one-to-one after aggregation.
    """
    labelled = lookup_join(
        counts, filter_anomalous_blocks(resolved_labels), ["block_id"]
    )
    anomaly_events = F.when(F.col("is_anomaly"), F.col("total_events")).otherwise(0)
    return _with_anomaly_rate(labelled.withColumn("anomaly_events", anomaly_events))


def count_component_levels(events: DataFrame) -> DataFrame:
    """Count warnings and errors per day and component; a null ``event_time`` gives a null date."""
    level = F.col("log_level")
    return events.groupBy(F.to_date("event_time").alias("event_date"), "component").agg(
        F.count("*").alias("total_events"),
        *(
            F.count_if(level == name).alias(f"{name.lower()}_events")
            for name in rules.PROBLEM_LEVELS
        ),
        percent(F.count_if(level == "ERROR"), F.count("*")).alias("error_rate"),
        F.count_distinct(F.when(level == "ERROR", F.col("block_id"))).alias(
            "error_blocks"
        ),
    )


def _aggregate_anomaly_share(
    block_stats: DataFrame, resolved_labels: DataFrame, key: str, *aggregates: Column
) -> DataFrame:
    """Roll up one row per ``key`` and block to one per ``key``, with its anomalous block share."""
    labelled = skew_join(
        block_stats,
        filter_anomalous_blocks(resolved_labels),
        ["block_id"],
        "left",
        spread_by=[key],
    )
    return (
        labelled.groupBy(key)
        .agg(
            *aggregates,
            F.count("block_id").alias("block_count"),
            F.count("is_anomaly").alias("anomalous_blocks"),
        )
        .withColumn("anomalous_pct", percent("anomalous_blocks", "block_count"))
    )


def build_template_catalogue(
    events: DataFrame, resolved_labels: DataFrame
) -> DataFrame:
    """List each message template with its frequency and its share of anomalous blocks."""
    block_stats = events.groupBy("template", "block_id").agg(
        F.count("*").alias("lines"), F.min("event_time").alias("first")
    )
    return _aggregate_anomaly_share(
        block_stats,
        resolved_labels,
        "template",
        F.sum("lines").alias("line_count"),
        F.min("first").alias("first_seen"),
    ).select(
        "template",
        "line_count",
        "block_count",
        "anomalous_blocks",
        "anomalous_pct",
        "first_seen",
    )


def compute_node_health(events: DataFrame, resolved_labels: DataFrame) -> DataFrame:
    """Rank nodes by the share of anomalous blocks among those they handled."""
    block_stats = (
        events.filter(F.col("sender_ip").isNotNull())
        .groupBy("sender_ip", "block_id")
        .agg(
            F.count("*").alias("lines"),
            F.count_if(is_warning_or_above()).alias("problems"),
        )
    )
    nodes = materialize(
        _aggregate_anomaly_share(
            block_stats,
            resolved_labels,
            "sender_ip",
            F.sum("lines").alias("total_events"),
            F.sum("problems").alias("problem_events"),
        )
    )
    # A percentage with 2 decimals has 10,001 values, which bounds the window and broadcast sizes.
    higher_pct_window = Window.orderBy(F.desc("anomalous_pct")).rowsBetween(
        Window.unboundedPreceding, -1
    )
    ranks = (
        nodes.dropna(subset="anomalous_pct")
        .groupBy("anomalous_pct")
        .count()
        .select(
            "anomalous_pct",
            (F.coalesce(F.sum("count").over(higher_pct_window), F.lit(0)) + 1).alias(
                "node_rank"
            ),
        )
    )
    return nodes.join(F.broadcast(ranks), "anomalous_pct", "left").select(
        *nodes.columns, "node_rank"
    )


def count_templates(events: DataFrame) -> DataFrame:
    """Count the occurrences of each template per block."""
    return (
        where_present(events, "block_id")
        .groupBy("block_id", "template")
        .agg(F.count("*").alias("event_count"))
    )


def compute_template_tfidf(events: DataFrame) -> DataFrame:
    """Compute template counts and TF-IDF weights per block, as features without label leakage."""
    counts = materialize(count_templates(events))
    block_count = counts.select("block_id").distinct().count()
    idf = counts.groupBy("template").agg(
        F.log(block_count / F.count("*")).alias("rarity")
    )
    return skew_join(counts, idf, ["template"], spread_by=["block_id"]).select(
        *counts.columns, (F.col("event_count") * F.col("rarity")).alias("weight")
    )


def truncate_message() -> Column:
    """Trim the message to what :func:`message_starts_with` and :func:`extract_stored_size` need."""
    matched_prefix = F.coalesce(
        *(
            F.when(message_starts_with(prefix), prefix)
            for prefix in (ALLOCATED, RECEIVING, STORED)
        )
    )
    return F.concat_ws(
        "", matched_prefix, F.concat(F.lit("size "), extract_stored_size(), F.lit(" "))
    )


def extract_stored_size() -> Column:
    """Extract the size as a string from a stored-replica message; null for other messages."""
    return F.when(
        message_starts_with(STORED), extract_first_match("message", r" size (\d+) ", 1)
    )


def replica_audit(events: DataFrame) -> DataFrame:
    """Check from the log alone that each block is stored, fully replicated and uniform in size."""
    status = (
        F.when(F.col("stored_nodes") == 0, "NOT_STORED")
        .when(F.col("stored_nodes") < REPLICATION_FACTOR, "UNDER_REPLICATED")
        .when(F.col("size_count") > 1, "SIZE_MISMATCH")
        .otherwise("OK")
    )
    return (
        where_present(events, "block_id")
        .groupBy("block_id")
        .agg(
            F.count_distinct(
                F.when(message_starts_with(RECEIVING), F.col("sender_ip"))
            ).alias("receiving_nodes"),
            F.count_distinct(
                F.when(message_starts_with(STORED), F.col("sender_ip"))
            ).alias("stored_nodes"),
            F.count_distinct(extract_stored_size()).alias("size_count"),
        )
        .withColumn("status", status)
    )


def write_latency_quantiles(events: DataFrame) -> DataFrame:
    """Compute each node's median and tail latency, in seconds, from receiving to storing a block.

    The quantiles are approximated with mergeable sketches and have a rank error of at most 0.1%.
    """
    write_events = events.filter(
        F.col("sender_ip").isNotNull()
        & (message_starts_with(RECEIVING) | message_starts_with(STORED))
    )
    start_time, end_time = (
        F.min(F.when(message_starts_with(prefix), to_epoch_seconds("event_time")))
        for prefix in (RECEIVING, STORED)
    )
    durations = (
        where_present(write_events, "block_id", "event_time")
        .groupBy("sender_ip", "block_id")
        .agg((end_time - start_time).alias("seconds"))
        .filter(F.col("seconds") >= 0)
    )
    percentiles = (50, 95, 99)
    quantiles = F.percentile_approx(
        "seconds", [p / 100 for p in percentiles], accuracy=1_000
    )
    return durations.groupBy("sender_ip").agg(
        F.count("*").alias("write_count"),
        *(
            quantiles[index].alias(f"p{p}_seconds")
            for index, p in enumerate(percentiles)
        ),
        F.max("seconds").alias("max_seconds"),
    )
