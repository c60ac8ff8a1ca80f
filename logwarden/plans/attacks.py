"""Attack analytics over syslog events by source IP: trends, profiles, sessions and blocklists."""

from datetime import date, timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from logwarden.functions import rules
from logwarden.functions.numbers import percent
from logwarden.functions.text import anchor_pattern, extract_first_match
from logwarden.functions.times import (
    HOUR,
    MINUTE,
    floor_to_interval,
    from_epoch_seconds,
    to_epoch_seconds,
)
from logwarden.operators.extract import computed_once, where_present
from logwarden.operators.frames import materialize
from logwarden.operators.ranking import top_n_per_group
from logwarden.operators.skew import skew_join
from logwarden.plans.logins import ATTEMPT_PATTERN
from logwarden.sources.lines import filter_received_between

_INVALID_USER_PATTERN = r"(?i:(?:invalid|illegal) user .* from (\S+)(?: port \d+)?)"
_OCTET = r"(?:25[0-5]|2[0-4]\d|1?\d?\d)"
_IPV4_OR_IPV6 = (
    rf"(?:{_OCTET}\.){{3}}{_OCTET}|(?:[0-9a-f]{{0,4}}:){{2,7}}[0-9a-f.]{{0,15}}"
)


def attack_events(events: DataFrame, dated: bool = False) -> DataFrame:
    """Return suspicious events with a source IP, also requiring ``event_time`` if ``dated``."""
    suspicious = computed_once(events, "is_suspicious").filter("is_suspicious")
    return where_present(suspicious, "source_ip", *(["event_time"] if dated else []))


def compute_hourly_trend(events: DataFrame) -> DataFrame:
    """Aggregate events by event-time hour, log source and attack type."""
    hour_start = from_epoch_seconds(
        floor_to_interval(to_epoch_seconds("event_time"), HOUR)
    )
    return (
        where_present(events, "event_time")
        .groupBy(hour_start.alias("hour_start"), "log_source", "attack_type")
        .agg(
            F.count("*").alias("total_events"),
            F.count_if("is_suspicious").alias("suspicious_events"),
            F.count_distinct("source_ip").alias("source_count"),
            F.count_distinct("host").alias("host_count"),
        )
    )


def build_source_profiles(events: DataFrame) -> DataFrame:
    """Summarize each source IP's events, hosts, attack types and active period across both logs."""
    is_ssh, is_linux = (
        F.col("log_source") == name for name in (rules.SSH, rules.LINUX)
    )
    is_suspicious = F.col("is_suspicious")
    return (
        where_present(events, "source_ip")
        .withColumn("event_date", F.to_date("event_time"))
        .groupBy("source_ip")
        .agg(
            F.count_if(is_ssh).alias("ssh_events"),
            F.count_if(is_linux).alias("linux_events"),
            F.count_if(is_suspicious).alias("suspicious_events"),
            (
                F.bool_or(is_suspicious & is_ssh) & F.bool_or(is_suspicious & is_linux)
            ).alias("suspicious_in_both"),
            F.count_distinct("host").alias("host_count"),
            rules.collect_attack_types().alias("attack_types"),
            F.min("event_time").alias("first_seen"),
            F.max("event_time").alias("last_seen"),
            F.count_distinct("event_date").alias("active_days"),
        )
    )


def count_daily_new_attackers(events: DataFrame) -> DataFrame:
    """Count active, new, returning and cumulative attacker IPs per day."""
    daily_sources = (
        attack_events(events, dated=True)
        .select("source_ip", F.to_date("event_time").alias("event_date"))
        .distinct()
    )
    # In both windows, a partition holds at most one row per calendar day.
    is_new = F.col("event_date") == F.min("event_date").over(
        Window.partitionBy("source_ip")
    )
    daily_counts = (
        daily_sources.withColumn("is_new", is_new)
        .groupBy("event_date")
        .agg(
            F.count("*").alias("active_sources"),
            F.count_if("is_new").alias("new_sources"),
        )
    )
    return daily_counts.withColumns(
        {
            "returning_sources": F.col("active_sources") - F.col("new_sources"),
            "known_sources": F.sum("new_sources").over(Window.orderBy("event_date")),
        }
    )


def get_top_attackers_per_host(events: DataFrame, limit: int = 10) -> DataFrame:
    """Return each host's top source IPs by attack count, with their share of its attacks."""
    counts = materialize(
        attack_events(events)
        .groupBy("host", "source_ip")
        .agg(F.count("*").alias("suspicious_events"))
    )
    host_totals = counts.groupBy("host").agg(
        F.sum("suspicious_events").alias("host_events")
    )
    sort_order = [F.desc("suspicious_events"), "source_ip"]
    return (
        top_n_per_group(counts, ["host"], sort_order, limit, "source_rank")
        .join(host_totals, "host")
        .withColumn("share_pct", percent("suspicious_events", "host_events"))
        .drop("host_events")
    )


def build_blocklist(
    staged: DataFrame, end_date: date, days: int = 7, threshold: int = 20
) -> DataFrame:
    """Return valid IPs with more than ``threshold`` attacks in the ``days`` ending on ``end_date``.

    Account names are client-controlled, so an IP elsewhere in a message can be spoofed. Only the
    peer IP that the SSH server appends to a login attempt is trusted. The action is BLOCK if these
    ``failed_logins`` exceed ``threshold``. It is INVESTIGATE if the evidence is weaker or blocking
    could lock out legitimate users: the IP also logged in successfully during the period, or
    belongs to a host that sends logs.
    """
    recent_events = filter_received_between(
        staged, end_date - timedelta(days=days - 1), end_date
    )

    def extract_ssh_peer(pattern: str, group: int) -> Column:
        extracted = extract_first_match("message", anchor_pattern(pattern), group)
        return F.when(F.col("log_source") == rules.SSH, F.lower(extracted))

    peer_ip = F.coalesce(
        "client", extract_ssh_peer(_INVALID_USER_PATTERN, 1), "source_ip"
    )
    attempts = computed_once(
        recent_events.withColumn("client", extract_ssh_peer(ATTEMPT_PATTERN, 5)),
        "client",
    )
    is_attempt = F.isnotnull("client")
    is_accepted = F.lower("message").startswith("accepted ")
    attackers = (
        where_present(attempts.withColumn("source_ip", peer_ip), "source_ip")
        .groupBy("source_ip")
        .agg(
            F.count_if("is_suspicious").alias("suspicious_events"),
            F.max(F.when(F.col("is_suspicious"), F.col("received_at"))).alias(
                "last_attack_at"
            ),
            F.count_if(is_attempt & ~is_accepted).alias("failed_logins"),
            F.count_if(is_attempt & is_accepted).alias("logins"),
        )
        .filter(F.col("suspicious_events") > threshold)
        .transform(computed_once, "source_ip")
        .filter(F.col("source_ip").rlike(anchor_pattern(_IPV4_OR_IPV6)))
    )
    senders = recent_events.groupBy(F.col("sender_ip").alias("source_ip")).count()
    is_own_machine = F.col("count").isNotNull()
    is_safe_to_block = (
        (F.col("failed_logins") > threshold) & (F.col("logins") == 0) & ~is_own_machine
    )
    return attackers.join(senders, "source_ip", "left").select(
        *attackers.columns,
        is_own_machine.alias("is_own_machine"),
        F.when(is_safe_to_block, "BLOCK").otherwise("INVESTIGATE").alias("action"),
    )


def attack_episodes(events: DataFrame, gap_seconds: int = 30 * MINUTE) -> DataFrame:
    """Sessionize each source IP's suspicious events, splitting on gaps over ``gap_seconds``.

    Such a gap cannot fit inside a time bucket of ``gap_seconds``, so events are pre-aggregated by
    bucket. Finding session boundaries then takes a few dozen rows per IP and day at any volume.
    """
    epoch_seconds = to_epoch_seconds("event_time")
    activity = materialize(
        attack_events(events, dated=True)
        .groupBy(
            "source_ip",
            floor_to_interval(epoch_seconds, gap_seconds).alias("slot"),
            "host",
            "attack_type",
        )
        .agg(
            F.min(epoch_seconds).alias("first"),
            F.max(epoch_seconds).alias("last"),
            F.count("*").alias("events"),
        )
    )
    buckets = activity.groupBy("source_ip", "slot").agg(
        F.min("first").alias("first"), F.max("last").alias("last")
    )
    source_window = Window.partitionBy("source_ip").orderBy("slot")
    is_same_session = F.col("first") - F.lag("last").over(source_window) <= gap_seconds
    session_starts = buckets.withColumn(
        "start", F.when(is_same_session, None).otherwise(F.col("first"))
    )
    bucket_sessions = session_starts.select(
        "source_ip", "slot", F.max("start").over(source_window).alias("start")
    )
    return (
        skew_join(
            activity,
            bucket_sessions,
            ["source_ip", "slot"],
            spread_by=["host", "attack_type"],
        )
        .groupBy("source_ip", from_epoch_seconds(F.col("start")).alias("started_at"))
        .agg(
            from_epoch_seconds(F.max("last")).alias("ended_at"),
            F.sum("events").alias("event_count"),
            F.count_distinct("host").alias("host_count"),
            rules.collect_attack_types().alias("attack_types"),
        )
    )


def infer_missing_source_ips(events: DataFrame, tolerance: int = MINUTE) -> DataFrame:
    """Infer the source IP of each suspicious event that has none.

    Uses the IP from the nearest event of the same process within ``tolerance`` seconds,
    breaking ties by the lowest ``line_id``.
    """
    process_key = ["log_source", "host", "pid"]
    has_source_ip = F.col("source_ip").isNotNull()
    relevant_events = materialize(
        computed_once(events, "source_ip")
        .filter(has_source_ip | F.col("is_suspicious"))
        .withColumn("second", to_epoch_seconds("event_time"))
        .select(*process_key, "second", "line_id", "source_ip", "attack_type")
    )
    evidence = F.when(has_source_ip, F.struct("line_id", "source_ip", "second"))
    evidence_by_second = (
        relevant_events.dropna(subset=["pid", "second"])
        .groupBy(*process_key, "second")
        .agg(
            F.min(evidence).alias("evidence"), F.bool_or(~has_source_ip).alias("wanted")
        )
    )

    # Partition each process into time buckets that overlap, so matches can cross bucket boundaries.
    bucket_width = 60 * tolerance
    epoch_seconds = F.col("second")
    buckets = F.array_distinct(
        F.array(
            *(
                floor_to_interval(epoch_seconds + offset, bucket_width)
                for offset in (-tolerance, tolerance)
            )
        )
    )
    bucket_window = Window.partitionBy(*process_key, "slot")

    def find_nearest_evidence(sort_order: Column) -> Column:
        window = bucket_window.orderBy(sort_order).rowsBetween(
            Window.unboundedPreceding, Window.currentRow
        )
        return F.last("evidence", ignorenulls=True).over(window)

    def score_match(direction: str) -> Column:
        distance = F.abs(F.col(f"{direction}.second") - epoch_seconds)
        return F.when(
            distance <= tolerance,
            F.struct(
                distance.alias("distance"),
                f"{direction}.line_id",
                f"{direction}.source_ip",
            ),
        )

    best_matches = (
        evidence_by_second.withColumn("slot", F.explode(buckets))
        .withColumns(
            {
                "before": find_nearest_evidence(epoch_seconds.asc()),
                "after": find_nearest_evidence(epoch_seconds.desc()),
            }
        )
        .filter(
            F.col("wanted")
            & (F.col("slot") == floor_to_interval(epoch_seconds, bucket_width))
        )
        .select(
            *process_key,
            "second",
            F.least(score_match("before"), score_match("after")).alias("best"),
        )
    )
    events_without_ip = relevant_events.filter(~has_source_ip)
    joined = skew_join(
        events_without_ip,
        best_matches,
        [*process_key, "second"],
        "left",
        spread_by=["line_id"],
    )
    return joined.select(
        "log_source",
        "line_id",
        "attack_type",
        F.col("best.source_ip").alias("attributed_ip"),
        F.col("best.line_id").alias("evidence_line_id"),
    )
