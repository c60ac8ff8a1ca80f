"""Approximate attacker metrics computed from bounded-size sketches."""

from datetime import date

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from logwarden.plans.attacks import attack_events

# A theta sketch retains the 2^14 smallest hashes: exact up to that cardinality, with about 0.8%
# error above it. Unlike HyperLogLog's running estimate, it is independent of row order.
_SKETCH_LG_NOM_ENTRIES = 14

# This many counters bound a frequent-items sketch's error at 0.0054% of its input row count.
_MAX_ITEMS_TRACKED = 49_152
_MERGE_FAN_IN = 256


def build_daily_attacker_sketches(events: DataFrame) -> DataFrame:
    """Build an attack count and a theta sketch of source IPs per log source and day."""
    return (
        attack_events(events, dated=True)
        .groupBy("log_source", F.to_date("event_time").alias("event_date"))
        .agg(
            F.count("*").alias("suspicious_events"),
            F.theta_sketch_agg("source_ip", _SKETCH_LG_NOM_ENTRIES).alias("sources"),
        )
    )


def merge_sketches(existing: DataFrame, incoming: DataFrame) -> DataFrame:
    """Merge two sets of daily sketches, reporting the incoming event count as ``added_events``."""
    combined = existing.withColumn("added_events", F.lit(0)).unionByName(
        incoming.withColumn("added_events", F.col("suspicious_events"))
    )
    return combined.groupBy("log_source", "event_date").agg(
        F.sum("suspicious_events").alias("suspicious_events"),
        F.sum("added_events").alias("added_events"),
        F.theta_union_agg("sources", _SKETCH_LG_NOM_ENTRIES).alias("sources"),
    )


def estimate_cumulative_attackers(sketches: DataFrame) -> DataFrame:
    """Replace each sketch with its distinct IP estimate and a cumulative one across all logs.

    The running union processes one row per log source and day, regardless of log volume.
    """
    running_union = F.theta_union_agg("sources", _SKETCH_LG_NOM_ENTRIES).over(
        Window.orderBy("event_date")
    )
    sketch_columns = {"day_sources": F.col("sources"), "sources_to_date": running_union}
    return sketches.withColumns(
        {
            name: F.theta_sketch_estimate(sketch)
            for name, sketch in sketch_columns.items()
        }
    ).drop("sources")


def _estimate_distinct(sketches: Column) -> Column:
    return F.theta_sketch_estimate(F.theta_union_agg(sketches, _SKETCH_LG_NOM_ENTRIES))


def estimate_attackers_between(
    sketches: DataFrame, start_date: date, end_date: date
) -> DataFrame:
    """Estimate distinct attacker IPs per log source over an inclusive date range."""
    return (
        sketches.filter(F.col("event_date").between(start_date, end_date))
        .groupBy("log_source")
        .agg(_estimate_distinct(F.col("sources")).alias("sources"))
    )


def estimate_daily_and_weekly_attackers(sketches: DataFrame) -> DataFrame:
    """Estimate daily and trailing 7-day distinct attacker IPs per log source."""
    is_same_day = F.col("days_later") == 0
    return (
        sketches.withColumn("days_later", F.explode(F.sequence(F.lit(0), F.lit(6))))
        .groupBy(
            "log_source", F.date_add("event_date", "days_later").alias("event_date")
        )
        .agg(
            F.sum(F.when(is_same_day, F.col("suspicious_events"))).alias(
                "suspicious_events"
            ),
            _estimate_distinct(F.when(is_same_day, F.col("sources"))).alias(
                "day_sources"
            ),
            _estimate_distinct(F.col("sources")).alias("week_sources"),
        )
        .filter(F.col("suspicious_events").isNotNull())
    )


def find_heavy_hitters(events: DataFrame, min_share: float = 0.001) -> DataFrame:
    """Find the source IPs with at least ``min_share`` of all attacks in a single pass.

    The threshold is 10% below ``min_share``, a margin that exceeds the sketch's error bound.
    """
    threshold = 0.9 * min_share
    if threshold * _MAX_ITEMS_TRACKED < 30:
        raise ValueError(
            f"a share of {min_share} is too close to the error of the sketch"
        )
    partial_sketches = (
        attack_events(events)
        .withColumn("branch", F.spark_partition_id() % _MERGE_FAN_IN)
        .groupBy("branch")
        .agg(
            F.count("*").alias("events"),
            F.expr(f"approx_top_k_accumulate(source_ip, {_MAX_ITEMS_TRACKED})").alias(
                "sketch"
            ),
        )
    )
    combine_sql = f"approx_top_k_combine(sketch, {_MAX_ITEMS_TRACKED})"
    # Spark cannot merge an empty set of sketches. Group by a constant to return no rows instead.
    top_k = partial_sketches.groupBy(F.lit(True)).agg(
        F.sum("events").alias("all_events"),
        F.expr(f"approx_top_k_estimate({combine_sql}, {int(2 / threshold)})").alias(
            "top"
        ),
    )
    return (
        top_k.select("all_events", F.inline("top"))
        .filter(F.col("count") >= F.col("all_events") * threshold)
        .select(
            F.col("item").alias("source_ip"),
            F.col("count").alias("estimated_events"),
            "all_events",
        )
    )
