"""Host health analytics: sessions, logging gaps, warning spikes and kernel faults."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from logwarden.functions.text import first_phrase_sql
from logwarden.functions.times import (
    DAY,
    HOUR,
    floor_to_interval,
    from_epoch_seconds,
    parse_syslog_timestamp,
    to_epoch_seconds,
)
from logwarden.operators.extract import (
    computed_once,
    where_present,
    extract_regex_groups,
)
from logwarden.operators.frames import materialize
from logwarden.operators.sequences import with_lags_and_running_sums

_SESSION_PATTERN = r"session (opened|closed) for user (\S+).*"

# Kernel lines have no PID, so the main parser drops them.
_KERNEL_LINE_PATTERN = r"(\w{3}\s+\d+\s+[\d:]+)\s+(\S+)\s+kernel:\s++(.++)"
# Maps message phrases to kernel fault types. The first match takes precedence.
_FAULT_PHRASES = (
    ("panic", "PANIC"),
    ("out of memory", "OUT_OF_MEMORY"),
    ("i/o error", "IO_ERROR"),
    ("segfault", "SEGFAULT"),
)


def build_sessions(linux_events: DataFrame) -> DataFrame:
    """Pair each session open with its process and account's next session event, if that is a close.

    A close is therefore never matched to two opens, even when a PID is reused.
    """
    session_key = ["host", "process", "pid", "account"]
    session_lines = linux_events.filter(F.col("message").startswith("session "))
    session_events = extract_regex_groups(
        session_lines, "message", _SESSION_PATTERN, ["kind", "account"]
    )
    deduplicated = (
        where_present(session_events, "pid", "event_time")
        .select(*session_key, to_epoch_seconds("event_time").alias("second"), "kind")
        .distinct()
    )
    # Order by descending time, with closes first on ties, so that lag returns the next event.
    with_sort_key = deduplicated.withColumns(
        {
            "age": -F.col("second"),
            "closing": F.when(F.col("kind") == "closed", F.col("second")),
        }
    )
    paired = with_lags_and_running_sums(
        with_sort_key, session_key, ["age", "kind"], previous={"closed": "closing"}
    )
    return paired.filter(F.col("kind") == "opened").select(
        *session_key,
        from_epoch_seconds(F.col("second")).alias("opened_at"),
        from_epoch_seconds(F.col("closed")).alias("closed_at"),
        (F.col("closed") - F.col("second")).alias("duration_seconds"),
    )


def find_logging_gaps(events: DataFrame, gap_seconds: int = 6 * HOUR) -> DataFrame:
    """Find each host's logging gaps longer than ``gap_seconds``, including ongoing ones.

    Such a gap cannot fit inside a time bucket of ``gap_seconds``, so only the first and last
    timestamps of each bucket are compared.
    """
    epoch_seconds = to_epoch_seconds("event_time")
    buckets = materialize(
        where_present(events, "event_time")
        .groupBy("host", floor_to_interval(epoch_seconds, gap_seconds).alias("slot"))
        .agg(F.min(epoch_seconds).alias("first"), F.max(epoch_seconds).alias("last"))
    )
    max_event_time = buckets.agg(F.max("last")).first()[0]
    next_event_time = F.lead("first").over(Window.partitionBy("host").orderBy("slot"))
    return (
        buckets.withColumn("resumed", next_event_time)
        .select(
            "host",
            from_epoch_seconds(F.col("last")).alias("silent_from"),
            from_epoch_seconds(F.col("resumed")).alias("silent_until"),
            (F.coalesce("resumed", F.lit(max_event_time)) - F.col("last")).alias(
                "silence_seconds"
            ),
        )
        .filter(F.col("silence_seconds") > gap_seconds)
    )


def detect_warning_spikes(
    linux_events: DataFrame, threshold: int = 20, factor: int = 5
) -> DataFrame:
    """Find hours with warnings over ``threshold`` and ``factor`` times the host's prior 24h mean."""
    warnings = computed_once(linux_events, "log_level").filter(
        F.col("log_level") == "WARNING"
    )
    hourly_counts = (
        where_present(warnings, "event_time")
        .groupBy(
            "host",
            floor_to_interval(to_epoch_seconds("event_time"), HOUR).alias("hour"),
            "process",
        )
        .count()
        .groupBy("host", "hour")
        .agg(
            F.sum("count").alias("warnings"),
            F.min(F.struct(-F.col("count"), "process"))["process"].alias("top_process"),
        )
    )
    baseline_window = (
        Window.partitionBy("host").orderBy("hour").rangeBetween(-DAY, -HOUR)
    )
    return (
        hourly_counts.withColumn(
            "previous_warnings",
            F.coalesce(F.sum("warnings").over(baseline_window), F.lit(0)),
        )
        .filter(F.col("warnings") > threshold)
        .filter(F.col("warnings") * (DAY // HOUR) > F.col("previous_warnings") * factor)
        .select(
            "host",
            from_epoch_seconds(F.col("hour")).alias("hour_start"),
            "warnings",
            "previous_warnings",
            "top_process",
        )
    )


def kernel_faults(linux_lines: DataFrame) -> DataFrame:
    """Summarize kernel panics, OOM errors, I/O errors and segfaults per host from raw Linux logs."""
    kernel_lines = extract_regex_groups(
        linux_lines.filter(F.col("raw_line").contains("kernel:")),
        "raw_line",
        _KERNEL_LINE_PATTERN,
        ["stamp", "hostname", "message"],
    )
    faults = kernel_lines.select(
        F.lower("hostname").alias("host"),
        F.expr(first_phrase_sql("message", _FAULT_PHRASES, None)).alias("fault"),
        parse_syslog_timestamp("stamp", "received_at").alias("event_time"),
    )
    return (
        faults.filter(F.col("fault").isNotNull())
        .groupBy("host", "fault")
        .agg(
            F.count("*").alias("line_count"),
            F.min("event_time").alias("first_seen"),
            F.max("event_time").alias("last_seen"),
        )
    )
