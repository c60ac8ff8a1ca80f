"""Parse raw log lines into typed columns. All functions also support streaming DataFrames."""

from collections.abc import Mapping
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from logwarden.functions import rules
from logwarden.functions.rules import HDFS, LINUX, SSH
from logwarden.functions.text import decode_utf8, split_lines, trim
from logwarden.operators.extract import LineFormat

# SQL expressions that extract fields from a header such as "Jan  5 09:14:02 web-17 sshd[4120]: ".
_SYSLOG_FIELD_EXPRS = {
    "timestamp_raw": "left(header, 15)",
    "hostname": "substring_index(substring(header, 17), ' ', 1)",
    "process": "substring(substring_index(header, '[', 1), locate(' ', header, 17) + 1)",
    "pid": "substring_index(substring_index(header, '[', -1), ']', 1)",
}
# The equivalent for an HDFS header such as "250105 091402 311 INFO fs.Node$Intake: ".
_HDFS_FIELD_EXPRS = {
    "date_raw": "left(header, 6)",
    "time_raw": "substring(header, 8, 6)",
    "thread": "substring_index(substring(header, 15), ' ', 1)",
    "log_level": "substring_index(substring_index(header, ' ', 4), ' ', -1)",
    "component": "substring_index(substring_index(header, ' ', -2), ':', 1)",
}
_STANDARD_TIMESTAMP_PATTERN = r"\w{3} [ \d]\d \d\d:\d\d:\d\d"
# The visible ASCII ranges on either side of the square brackets.
_NAME_CHARS = "!-Z_-~"

# The format of a trimmed line for each log source. A Linux process name may contain spaces and
# brackets, so its header ends at the last "[pid]:" in the line. The name may even be a single
# space, but backtracking further into the leading whitespace would only repeat a failed search
# once per character.
LAYOUTS = {
    SSH: LineFormat(
        r"(\w{3}\s+\d+\s+[\d:]+)\s+(\S+)\s+(\S+)\[(\d+)\]:\s++(.++)",
        rf"{_STANDARD_TIMESTAMP_PATTERN} [{_NAME_CHARS}]+ [{_NAME_CHARS}]+\[\d+\]: (?!\s)",
        _SYSLOG_FIELD_EXPRS,
    ),
    LINUX: LineFormat(
        r"(\w{3}\s+\d+\s+[\d:]+)\s+(\S+)\s+(?!\s\s)(.+)\[(\d+)\]:\s++(.++)",
        rf"{_STANDARD_TIMESTAMP_PATTERN} [{_NAME_CHARS}]+ (?!\s)[ {_NAME_CHARS}]+\[\d+\]: (?!\s)(?=[^\]]*\z)",
        _SYSLOG_FIELD_EXPRS,
    ),
    HDFS: LineFormat(
        r"(\d{6})\s(\d{6})\s(\d+)\s(\w+)\s([\w.$]+):\s(.+)",
        r"\d{6} \d{6} \d+ \w+ [\w.$]+: ",
        _HDFS_FIELD_EXPRS,
    ),
}

DELIVERY_COLUMNS = ("sender_ip", "received_at")
SYSLOG_COLUMNS = (
    "line_id",
    *_SYSLOG_FIELD_EXPRS,
    "message",
    "log_level",
    "is_suspicious",
    "source_ip",
    "log_source",
)
HDFS_COLUMNS = ("line_id", *_HDFS_FIELD_EXPRS, "message", "block_id", "source_ip")


def parse_syslog(
    lines: DataFrame, log_source: str, keep_unparsed: bool = False
) -> DataFrame:
    """Add :data:`SYSLOG_COLUMNS` to SSH or Linux lines.

    Malformed lines are dropped, or kept with a null ``message`` if ``keep_unparsed`` is set.
    """
    parsed = LAYOUTS[log_source].with_fields(lines, "raw_line", keep_unparsed)
    return parsed.withColumns(
        {
            "pid": F.col("pid").try_cast("bigint"),
            "log_level": rules.log_level("message"),
            "is_suspicious": rules.is_suspicious("message"),
            "source_ip": rules.extract_syslog_ip("message"),
            "log_source": F.lit(log_source),
        }
    )


def parse_hdfs(lines: DataFrame, keep_unparsed: bool = False) -> DataFrame:
    """Add :data:`HDFS_COLUMNS` and ``log_source`` to HDFS lines.

    Malformed lines are dropped, or kept with a null ``message`` if ``keep_unparsed`` is set.
    """
    parsed = LAYOUTS[HDFS].with_fields(lines, "raw_line", keep_unparsed)
    return parsed.withColumns(
        {
            "block_id": rules.block_id("message"),
            "source_ip": rules.extract_hdfs_ip("message"),
            "log_source": F.lit(HDFS),
        }
    )


def is_parsable(line_col: str, log_source: str) -> Column:
    """Check whether a line matches the format of its log source; false for a null line."""
    return F.coalesce(LAYOUTS[log_source].matches(line_col), F.lit(False))


def rejection_reason(raw_line: Column) -> Column:
    """Return the rejection reason for a line that failed to parse."""
    return (
        F.when(raw_line.isNull(), "MISSING")
        .when(trim(raw_line) == "", "BLANK")
        .otherwise("NO_MATCH")
    )


def get_rejected_lines(lines_by_source: Mapping[str, DataFrame]) -> DataFrame:
    """Return the unmodified lines that the parsers drop, each with a rejection reason."""
    rejected_dfs = (
        lines.filter(~is_parsable("raw_line", log_source)).select(
            F.lit(log_source).alias("log_source"),
            "line_id",
            "raw_line",
            rejection_reason(F.col("raw_line")).alias("reason"),
        )
        for log_source, lines in lines_by_source.items()
    )
    return reduce(DataFrame.unionByName, rejected_dfs)


def split_into_numbered_lines(chunks: DataFrame) -> DataFrame:
    """Explode log file chunks into numbered lines.

    Replaces ``file_bytes`` and ``lines_before`` with ``line_no`` and ``raw_line``. Invalid UTF-8
    bytes are dropped before the lines are split.
    """
    lines = F.posexplode(split_lines(decode_utf8(F.col("file_bytes")))).alias(
        "index", "raw_line"
    )
    return (
        chunks.select(*chunks.drop("file_bytes").columns, lines)
        .withColumn("line_no", F.col("lines_before") + F.col("index") + 1)
        .drop("lines_before", "index")
    )


def extract_file_lines(chunks: DataFrame) -> DataFrame:
    """Extract numbered, trimmed lines from log file chunks and flag whether each one parses."""
    parse_checks = (
        F.when(F.col("log_source") == log_source, is_parsable("raw_line", log_source))
        for log_source in LAYOUTS
    )
    return split_into_numbered_lines(chunks).select(
        "file_id",
        "line_no",
        "log_source",
        trim("raw_line").alias("line_text"),
        F.coalesce(*parse_checks, F.lit(False)).alias("parsed"),
    )
