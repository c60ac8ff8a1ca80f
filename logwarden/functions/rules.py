"""Classification rules for log lines, sources and blocks."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from logwarden.functions.text import (
    any_phrase_sql,
    extract_first_match,
    first_phrase_sql,
)

SSH = "SSH"
LINUX = "Linux"
HDFS = "HDFS"

# Keywords that determine a syslog message's level, and phrases that flag it as suspicious.
WARNING_WORDS = ("error", "failed", "failure", "invalid", "break-in")
INFO_WORDS = ("accepted", "opened", "session")
SUSPICIOUS_PHRASES = (
    "failed password",
    "invalid user",
    "break-in",
    "authentication failure",
    "check pass",
    "illegal user",
)

# (phrase, attack type) rules per log source. The first matching rule takes precedence.
ATTACK_PHRASES = {
    SSH: (
        ("invalid user", "INVALID_USER"),
        ("failed password", "FAILED_PASSWORD"),
        ("break-in attempt", "BREAK_IN"),
        ("authentication failure", "AUTH_FAILURE"),
        ("accepted password", "ACCEPTED"),
    ),
    LINUX: (
        ("authentication failure", "AUTH_FAILURE"),
        ("check pass", "CHECK_PASS"),
        ("user unknown", "UNKNOWN_USER"),
        ("sudo", "SUDO_EVENT"),
    ),
}
OTHER_ATTACK = "OTHER"
ATTACK_TYPES = sorted(
    {OTHER_ATTACK, *(name for rules in ATTACK_PHRASES.values() for _, name in rules)}
)

# A source reaches a risk level when its event count exceeds that level's threshold.
RISK_THRESHOLDS = {"CRITICAL": 100, "HIGH": 20, "MEDIUM": 5}
LOWEST_RISK = "LOW"

# Patterns for IP addresses and block ids in a message. Octets are not range-checked.
IPV4 = r"\d{1,3}\.\d{1,3}\.\d{1,3}\.\d{1,3}"
BLOCK_ID = r"blk_-?\d+"

# HDFS log levels that indicate a problem.
PROBLEM_LEVELS = ("WARN", "ERROR", "FATAL")

# Label file values, and cluster labels in order of increasing severity.
ANOMALY_LABEL = "Anomaly"
NORMAL_LABEL = "Normal"
SEVERITIES = NORMAL, SUSPECT, CRITIQUE = ("NORMAL", "SUSPECT", "CRITIQUE")


def log_level(message_col: str) -> Column:
    """Infer WARNING, INFO or DEBUG for syslog messages, which have no explicit level."""
    return (
        F.when(F.expr(any_phrase_sql(message_col, WARNING_WORDS)), "WARNING")
        .when(F.expr(any_phrase_sql(message_col, INFO_WORDS)), "INFO")
        .otherwise("DEBUG")
    )


def is_suspicious(message_col: str) -> Column:
    """Return whether a syslog message indicates an intrusion attempt."""
    return F.expr(any_phrase_sql(message_col, SUSPICIOUS_PHRASES))


def attack_type_sql(log_source: str) -> str:
    """Build SQL that derives the attack type from an SSH or Linux ``message`` column."""
    return first_phrase_sql("message", ATTACK_PHRASES[log_source], OTHER_ATTACK)


def collect_attack_types() -> Column:
    """Aggregate the distinct ``attack_type`` values into a sorted array.

    Uses one flag per type because ``collect_set`` would disable codegen for the aggregation.
    """
    observed_types = (
        F.when(F.bool_or(F.col("attack_type") == name), name) for name in ATTACK_TYPES
    )
    return F.array_compact(F.array(*observed_types))


def extract_syslog_ip(message: Column | str) -> Column:
    """Extract the first IPv4 address from a message."""
    return extract_first_match(message, IPV4)


def extract_hdfs_ip(message: Column | str) -> Column:
    """Extract the first slash-prefixed IPv4 address, the format HDFS uses for peers."""
    return extract_first_match(message, f"/({IPV4})", 1)


def split_octets(address: Column | str) -> Column:
    """Split an IPv4 address into its four integer octets."""
    return F.split(address, r"\.").cast("array<int>")


def is_valid_ipv4(address: Column | str) -> Column:
    """Return whether every octet of a dotted-quad address is at most 255."""
    return F.array_max(split_octets(address)) <= 255


def block_id(message: Column | str) -> Column:
    """Extract the first block id from a message."""
    return extract_first_match(message, BLOCK_ID)


def risk_level(event_count: Column) -> Column:
    """Map an event count to a risk level."""
    levels = (
        F.when(event_count > threshold, level)
        for level, threshold in RISK_THRESHOLDS.items()
    )
    return F.coalesce(*levels, F.lit(LOWEST_RISK))


def is_anomaly(label: Column) -> Column:
    """Return whether a label marks an anomaly; false for a null label."""
    return label.eqNullSafe(ANOMALY_LABEL)


def matches_ground_truth(anomaly_label: Column, is_truly_anomaly: Column) -> Column:
    """Return whether the cluster label matches the ground truth. SUSPECT never matches."""
    return F.when(is_truly_anomaly == 1, anomaly_label == CRITIQUE).otherwise(
        anomaly_label == NORMAL
    )
