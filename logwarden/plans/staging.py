"""Staging models and event tables used by downstream analyses."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from logwarden.functions import rules
from logwarden.functions.rules import HDFS, LINUX, SSH
from logwarden.functions.text import mask_variables
from logwarden.functions.times import parse_hdfs_timestamp, parse_syslog_timestamp
from logwarden.plans.parsing import (
    DELIVERY_COLUMNS,
    SYSLOG_COLUMNS,
    parse_hdfs,
    parse_syslog,
)

STAGED_COLUMNS = (*SYSLOG_COLUMNS, "attack_type", "time_of_day")
SYSLOG_EVENT_COLUMNS = (
    "log_source",
    "line_id",
    *DELIVERY_COLUMNS,
    "event_time",
    "host",
    "process",
    "pid",
    "message",
    "log_level",
    "is_suspicious",
    "source_ip",
    "attack_type",
)
HDFS_EVENT_COLUMNS = (
    "line_id",
    *DELIVERY_COLUMNS,
    "event_time",
    "log_level",
    "component",
    "message",
    "block_id",
    "source_ip",
    "template",
)


def build_staging_exprs(log_source: str) -> list[str]:
    """Build the staging SQL expressions over parsed lines, shared by DataFrames and views.

    ``time_of_day`` splits the timestamp on single spaces, so a space-padded day yields the day
    instead of the time. Dashboards depend on this behaviour; ``event_time`` is the reliable column.
    """
    return [
        "*",
        f"{rules.attack_type_sql(log_source)} AS attack_type",
        "split_part(timestamp_raw, ' ', 3) AS time_of_day",
    ]


def stage(parsed: DataFrame, log_source: str) -> DataFrame:
    """Add the attack type and the time of day to parsed SSH or Linux lines."""
    return parsed.selectExpr(*build_staging_exprs(log_source))


def stage_lines(
    lines: DataFrame, log_source: str, keep_unparsed: bool = False
) -> DataFrame:
    """Parse and stage raw SSH or Linux lines."""
    return stage(parse_syslog(lines, log_source, keep_unparsed), log_source)


def stage_syslogs(
    ssh_lines: DataFrame, linux_lines: DataFrame, keep_unparsed: bool = False
) -> DataFrame:
    """Stage the SSH and Linux lines and union the results."""
    return stage_lines(ssh_lines, SSH, keep_unparsed).unionByName(
        stage_lines(linux_lines, LINUX, keep_unparsed)
    )


def syslog_events(staged: DataFrame) -> DataFrame:
    """Add an ``event_time`` timestamp (null if unparsable) and a lowercase ``host``."""
    return staged.withColumns(
        {
            "event_time": parse_syslog_timestamp("timestamp_raw", "received_at"),
            "host": F.lower("hostname"),
        }
    )


def hdfs_events(parsed: DataFrame) -> DataFrame:
    """Add an ``event_time`` timestamp and a message ``template`` to parsed HDFS lines."""
    return parsed.withColumns(
        {
            "event_time": parse_hdfs_timestamp("date_raw", "time_raw"),
            "template": mask_variables("message"),
        }
    )


def parse_events(
    lines: DataFrame, log_source: str, keep_unparsed: bool = False
) -> DataFrame:
    """Parse raw SSH, Linux or HDFS lines into events."""
    if log_source == HDFS:
        return hdfs_events(parse_hdfs(lines, keep_unparsed))
    return syslog_events(stage_lines(lines, log_source, keep_unparsed))
