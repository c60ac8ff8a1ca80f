"""The candidates mart (event counts per source IP, log source and attack type) and its views."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from logwarden.functions import rules
from logwarden.functions.numbers import percent
from logwarden.operators.extract import where_present
from logwarden.operators.ranking import top_n_per_group, add_global_row_number

GROUP_KEY = ("source_ip", "log_source", "attack_type")
COUNT_COLUMNS = ("total_events", "suspicious_events")
MART_COLUMNS = (*GROUP_KEY, *COUNT_COLUMNS, "suspicion_rate", "risk_level")


def count_group_events(staged: DataFrame, *extra_aggregates: Column) -> DataFrame:
    """Count events that have a source IP by ``GROUP_KEY``, and compute any ``extra_aggregates``."""
    return (
        where_present(staged, "source_ip")
        .groupBy(*GROUP_KEY)
        .agg(
            F.count("*").alias("total_events"),
            F.count_if("is_suspicious").alias("suspicious_events"),
            *extra_aggregates,
        )
    )


def with_risk(counts: DataFrame) -> DataFrame:
    """Add the suspicion rate and risk level. Risk depends only on the total event count."""
    return counts.withColumns(
        {
            "suspicion_rate": percent("suspicious_events", "total_events"),
            "risk_level": rules.risk_level(F.col("total_events")),
        }
    )


def anomaly_candidates(staged: DataFrame) -> DataFrame:
    """Build the candidates mart from staged SSH and Linux events."""
    return with_risk(count_group_events(staged))


def suspicion_sort_order() -> list[Column]:
    """Return the sort order for analyst triage, with the group key as a unique tiebreaker."""
    return [F.desc("suspicious_events"), *(F.asc(column) for column in GROUP_KEY)]


def rank_candidates(mart: DataFrame) -> DataFrame:
    """Add each mart row's global position in the triage order."""
    return add_global_row_number(mart, suspicion_sort_order(), "list_position")


def merge_counts(mart: DataFrame, new_counts: DataFrame) -> DataFrame:
    """Upsert new :func:`count_group_events` output, summing counts and recording merge actions."""
    existing = mart.select(
        *GROUP_KEY, *COUNT_COLUMNS, F.col("risk_level").alias("previous_risk_level")
    )
    increments = new_counts.withColumnsRenamed(
        {"total_events": "added_events", "suspicious_events": "added_suspicious"}
    )
    merged = existing.join(increments, list(GROUP_KEY), "full").fillna(0)
    action = (
        F.when(F.col("previous_risk_level").isNull(), "INSERTED")
        .when(F.col("added_events") > 0, "UPDATED")
        .otherwise("UNCHANGED")
    )
    updated_counts = merged.withColumns(
        {
            "total_events": F.col("total_events") + F.col("added_events"),
            "suspicious_events": F.col("suspicious_events") + F.col("added_suspicious"),
        }
    )
    return with_risk(updated_counts).select(
        *MART_COLUMNS,
        "added_events",
        action.alias("merge_action"),
        "previous_risk_level",
    )


def build_risk_overview(mart: DataFrame) -> DataFrame:
    """Cube the mart by log source, attack type and risk level, marking subtotals as ``ALL``."""
    dimensions = ["log_source", "attack_type", "risk_level"]
    return (
        mart.cube(*dimensions)
        .agg(
            F.count("*").alias("group_count"),
            F.count_distinct("source_ip").alias("source_count"),
            *(F.sum(column).alias(column) for column in COUNT_COLUMNS),
        )
        .fillna("ALL", dimensions)
        .withColumn("suspicion_rate", percent("suspicious_events", "total_events"))
    )


def find_risk_escalations(staged: DataFrame) -> DataFrame:
    """Find the events, by arrival order, at which each group reached MEDIUM, HIGH and CRITICAL."""
    arrivals = where_present(staged, "source_ip").select(
        *GROUP_KEY, "received_at", "line_id"
    )
    escalation_counts = [threshold + 1 for threshold in rules.RISK_THRESHOLDS.values()]
    earliest_events = top_n_per_group(
        arrivals,
        GROUP_KEY,
        ["received_at", "line_id"],
        max(escalation_counts),
        "events",
    )
    escalation = F.struct("events", "line_id", "received_at")
    groups = earliest_events.groupBy(*GROUP_KEY).agg(
        F.min("received_at").alias("first_received_at"),
        F.collect_list(
            F.when(F.col("events").isin(escalation_counts), escalation)
        ).alias("crossings"),
    )
    return groups.select("*", F.inline("crossings")).select(
        *GROUP_KEY,
        rules.risk_level(F.col("events")).alias("risk_level"),
        "line_id",
        F.col("received_at").alias("reached_at"),
        "first_received_at",
    )


def aggregate_by_subnet(mart: DataFrame) -> DataFrame:
    """Roll up the mart to /24 subnets, excluding sources that are not valid IPv4 addresses."""
    sources = mart.groupBy("source_ip").agg(
        *(F.sum(column).alias(column) for column in COUNT_COLUMNS)
    )
    network_octets = F.slice(rules.split_octets("source_ip"), 1, 3).cast(
        "array<string>"
    )
    subnet = F.concat(F.array_join(network_octets, "."), F.lit(".0/24"))
    is_attacker = F.col("suspicious_events") > 0
    attacker_sort_key = F.when(
        is_attacker, F.struct(-F.col("suspicious_events"), "source_ip")
    )
    subnets = (
        sources.withColumn("subnet", F.when(rules.is_valid_ipv4("source_ip"), subnet))
        .transform(where_present, "subnet")
        .groupBy("subnet")
        .agg(
            F.count("*").alias("source_count"),
            F.count_if(is_attacker).alias("attacker_count"),
            *(F.sum(column).alias(column) for column in COUNT_COLUMNS),
            F.min(attacker_sort_key)["source_ip"].alias("top_source"),
        )
    )
    return subnets.select(
        "subnet",
        "source_count",
        "attacker_count",
        *COUNT_COLUMNS,
        rules.risk_level(F.col("total_events")).alias("risk_level"),
        "top_source",
    )
