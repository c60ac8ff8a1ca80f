"""Tests for log parsing and classification. All lines, including malformed ones, are synthetic."""

import random
import re
import time
from datetime import datetime
from fractions import Fraction

import pytest
from pyspark.sql import functions as F

from logwarden.functions import rules
from logwarden.functions.numbers import percent
from logwarden.functions.rules import HDFS, LINUX, SSH
from logwarden.functions.text import WHITESPACE, mask_variables
from logwarden.functions.times import parse_hdfs_timestamp, parse_syslog_timestamp
from logwarden.operators.frames import create_small_df
from logwarden.plans.hosts import kernel_faults
from logwarden.plans.parsing import LAYOUTS
from logwarden.plans.staging import stage_lines
from logwarden.sources.lines import LINE_SCHEMA
from tests.support import timestamp_at, add_row_ids, to_records, make_syslog_line

VALID_LINES = (
    "Jan  5 09:14:02 web-17 sshd[4120]: Failed password for root",
    "Dec 25 23:00:59 db-1 disk monitor[7]: /srv is 72% full",
    "250105 091402 311 INFO fs.Node$Intake: Stored blk_-17 size 4 from /10.0.0.1",
)
CORRUPTION_FRAGMENTS = (
    *WHITESPACE,
    "",
    "  ",
    "[",
    "]",
    ":",
    ": ",
    "[9]: ",
    "7",
    "é",
    "\x01",
    "\x85",
    "\u2028",
)


def generate_corrupted_lines(count: int) -> list[str]:
    rng = random.Random(2)
    lines = []
    for line in rng.choices(VALID_LINES, k=count):
        for _ in range(rng.randint(0, 3)):
            pos = rng.randint(0, len(line))
            line = (
                line[:pos]
                + rng.choice(CORRUPTION_FRAGMENTS)
                + line[pos + rng.choice((0, 0, 1, 40)) :]
            )
        lines.append(line)
    return lines


def collect_column(df, column) -> list:
    return [row["value"] for row in to_records(df.select(column.alias("value")))]


def staged(spark, log_source, messages) -> list[dict]:
    lines_df = create_small_df(
        spark,
        add_row_ids(make_syslog_line(timestamp_at(0), m) for m in messages),
        LINE_SCHEMA,
    )
    return to_records(stage_lines(lines_df, log_source).orderBy("line_id"))


@pytest.mark.parametrize("keep_unmatched", [False, True])
@pytest.mark.parametrize("log_source", [SSH, LINUX, HDFS])
def test_parsed_fields_match_regex_capture_groups(spark, log_source, keep_unmatched):
    layout = LAYOUTS[log_source]
    lines = generate_corrupted_lines(30_000)
    backtracking_pattern = layout.pattern.replace("++", "+").replace(r"(?!\s\s)", "")
    lines.append("Jan  5 09:14:02 web-17    [1]: a blank for a name")
    field_names = [*layout.cuts, "message"]
    expected = {}
    for line_no, line in enumerate(lines):
        if match := re.fullmatch(
            backtracking_pattern, line.strip(WHITESPACE), re.ASCII
        ):
            expected[line_no] = match.groups()
        elif keep_unmatched:
            expected[line_no] = (None,) * len(field_names)

    df = create_small_df(spark, enumerate(lines), "number int, line string")
    parsed_rows = to_records(layout.with_fields(df, "line", keep_unmatched))
    assert {
        row["number"]: tuple(row[name] for name in field_names) for row in parsed_rows
    } == expected
    matched_line_numbers = collect_column(
        df.filter(layout.matches("line")), F.col("number")
    )
    assert matched_line_numbers == [
        line_no for line_no, fields in expected.items() if fields[0]
    ]


@pytest.mark.parametrize("log_source", [SSH, LINUX, "kernel"])
def test_long_whitespace_runs_parse_in_linear_time(spark, log_source):
    def benchmark_parse(num_spaces):
        process = "kernel:" if log_source == "kernel" else "sshd[1]:"
        parts = ["Jan", "5", "09:14:02", "web", process, "panic", "now", ""]
        raw_lines = [
            " ".join(parts[:pos]) + " " * num_spaces + suffix
            for pos in range(len(parts))
            for suffix in (" ".join(parts[pos:]), "", "x", "x\ny")
        ]
        lines_df = create_small_df(
            spark,
            add_row_ids((None, timestamp_at(0), line) for line in raw_lines),
            LINE_SCHEMA,
        )
        parsed_df = (
            kernel_faults(lines_df)
            if log_source == "kernel"
            else stage_lines(lines_df, log_source)
        )
        start_time = time.perf_counter()
        return len(to_records(parsed_df)), time.perf_counter() - start_time

    (baseline_count, baseline_seconds), (row_count, seconds) = benchmark_parse(
        3
    ), benchmark_parse(60_000)
    assert row_count == baseline_count > 0 and seconds < baseline_seconds + 5


def test_ssh_classification_uses_first_matching_rule(spark):
    expected = {
        "Failed password for invalid user x": ("WARNING", True, "INVALID_USER"),
        "FAILED PASSWORD for root": ("WARNING", True, "FAILED_PASSWORD"),
        "possible Break-In Attempt": ("WARNING", True, "BREAK_IN"),
        "a break-in": ("WARNING", True, "OTHER"),
        "session: authentication failure": ("WARNING", True, "AUTH_FAILURE"),
        "Accepted password for x": ("INFO", False, "ACCEPTED"),
        "Accepted publickey for x": ("INFO", False, "OTHER"),
        "Illegal user x": ("DEBUG", True, "OTHER"),
    }
    rows = staged(spark, SSH, expected)
    actual = {
        r["message"]: (r["log_level"], r["is_suspicious"], r["attack_type"])
        for r in rows
    }
    assert actual == expected


def test_linux_classification_uses_first_matching_rule(spark):
    expected = {
        "sudo: authentication failure": "AUTH_FAILURE",
        "check pass; user unknown": "CHECK_PASS",
        "User Unknown": "UNKNOWN_USER",
        "ran visudo": "SUDO_EVENT",
        "Invalid user x": "OTHER",
    }
    assert {
        r["message"]: r["attack_type"] for r in staged(spark, LINUX, expected)
    } == expected


def test_long_messages_are_not_truncated(spark):
    message = "x [1] " * 50_000 + "check pass from 1.2.3.4"
    (row,) = staged(spark, LINUX, [message])
    assert (row["message"], row["source_ip"], row["is_suspicious"]) == (
        message,
        "1.2.3.4",
        True,
    )


def test_time_of_day_holds_day_of_month_when_day_is_space_padded(spark):
    lines = [
        make_syslog_line(datetime(2025, 7, day, 0, 21, 28), "hello") for day in (1, 11)
    ]
    staged_df = stage_lines(
        create_small_df(spark, add_row_ids(lines), LINE_SCHEMA), SSH
    )
    assert collect_column(staged_df.orderBy("line_id"), F.col("time_of_day")) == [
        "1",
        "00:21:28",
    ]


def test_syslog_timestamp_year_is_inferred_from_received_time(spark):
    cases = {
        ("Dec 31 23:59:59", datetime(2025, 1, 1)): datetime(2024, 12, 31, 23, 59, 59),
        ("Jan  1 00:00:00", datetime(2024, 12, 31)): datetime(2025, 1, 1),
        ("Jul 01 00:00:00", datetime(2025, 1, 1)): datetime(2025, 7, 1),
        ("Aug 1\t00:00:00", datetime(2025, 1, 1)): datetime(2024, 8, 1),
        ("Feb 29 00:00:00", datetime(2024, 3, 1)): datetime(2024, 2, 29),
        ("Feb 29 00:00:00", datetime(2025, 3, 1)): None,
        ("Mar  9 02:30:00", datetime(2025, 3, 9)): datetime(2025, 3, 9, 2, 30),
        ("Dez  9 02:30:00", datetime(2025, 3, 9)): None,
        ("Mar  9 2:30:00", datetime(2025, 3, 9)): None,
    }
    df = create_small_df(spark, cases, "stamp string, received timestamp_ntz")
    assert collect_column(df, parse_syslog_timestamp("stamp", "received")) == list(
        cases.values()
    )


def test_hdfs_two_digit_years_parse_as_2000s(spark):
    cases = {
        ("991231", "235959"): datetime(2099, 12, 31, 23, 59, 59),
        ("000229", "000000"): datetime(2000, 2, 29),
        ("250101", "235960"): None,
        ("251301", "000000"): None,
    }
    df = create_small_df(spark, cases, "day string, clock string")
    assert collect_column(df, parse_hdfs_timestamp("day", "clock")) == list(
        cases.values()
    )


def test_masking_preserves_plain_words_and_whitespace(spark):
    df = create_small_df(
        spark, [("Got  blk_1\tfrom a/b, naïve x\u00a09",)], "message string"
    )
    assert collect_column(df, mask_variables("message")) == [
        "Got  <*>\tfrom <*> naïve <*>"
    ]


def test_masking_matches_per_token_reference(spark):
    messages = [
        *generate_corrupted_lines(5_000),
        "word " * 50_000 + "x" * 200_000,
        "x" * 200_000 + "1",
    ]
    expected = [
        re.sub(
            r"(?a)\S+",
            lambda match: "<*>" if re.search("[0-9/]", match[0]) else match[0],
            message,
        )
        for message in messages
    ]
    df = create_small_df(spark, zip(messages), "message string")
    assert collect_column(df, mask_variables("message")) == expected


def test_risk_level_lower_bounds_are_exclusive(spark):
    levels = {
        5: "LOW",
        6: "MEDIUM",
        20: "MEDIUM",
        21: "HIGH",
        100: "HIGH",
        101: "CRITICAL",
    }
    df = create_small_df(spark, zip(levels), "events bigint")
    assert collect_column(df, rules.risk_level(F.col("events"))) == list(
        levels.values()
    )


def test_percent_rounds_half_up(spark):
    pairs = [
        (count, total) for total in (3, 32, 160, 4_000) for count in range(total + 1)
    ]
    df = create_small_df(spark, [*pairs, (0, 0)], "part bigint, whole bigint")
    expected = [
        int(Fraction(10_000 * count, total) + Fraction(1, 2)) / 100
        for count, total in pairs
    ]
    assert collect_column(df, percent("part", "whole")) == [*expected, None]
