"""Test analyses against hand-calculated results. All log lines are synthetic."""

import math

import pytest

from tests.support import (
    timestamp_at,
    add_row_ids,
    make_syslog_line,
    to_sorted_tuples,
    write_folder,
)

SECONDS_PER_WEEK = 7 * 86_400


def test_only_server_observed_peer_ips_are_blocked(result, tmp_path):
    messages = [
        "Failed password for invalid user 192.0.2.53 from 203.0.113.9 port 22",
        "Invalid user 192.0.2.53 from 203.0.113.9",
        "Failed password for x from 192.0.2.54 port 1 from 203.0.113.10 port 2",
        "Failed password for root from 2001:DB8::7 port 22",
        "Failed password for root from 10.0.0.1 port 22",
        "Failed password for root from 203.0.113.11 port 22",
        "Failed password for root from 999.0.0.1 port 22",
        "auth: authentication failure; remote=somewhere account=192.0.2.55",
    ] * 30 + ["Accepted password for 203.0.113.9 from 203.0.113.11 port 22"]
    lines = add_row_ids(
        make_syslog_line(timestamp_at(0), message, sender="10.0.0.1")
        for message in messages
    )
    actual = result("source_blocklist", write_folder(tmp_path, ssh_lines=lines))
    assert set(to_sorted_tuples(actual.drop_columns("last_attack_at"))) == {
        ("203.0.113.9", 60, 30, 0, False, "BLOCK"),
        ("203.0.113.10", 30, 30, 0, False, "BLOCK"),
        ("2001:db8::7", 30, 30, 0, False, "BLOCK"),
        ("10.0.0.1", 30, 30, 0, True, "INVESTIGATE"),
        ("203.0.113.11", 30, 30, 1, False, "INVESTIGATE"),
        ("192.0.2.55", 30, 0, 0, False, "INVESTIGATE"),
    }


def test_drift_is_flagged_only_for_shifted_feature(result, tmp_path):
    lines = [
        make_syslog_line(
            timestamp_at(week * SECONDS_PER_WEEK), f"call from 192.0.2.{source}"
        )
        for week, events_per_source in enumerate((1, 4))
        for source in range(4)
        for _ in range(events_per_source)
    ]
    actual = result(
        "source_feature_drift", write_folder(tmp_path, ssh_lines=add_row_ids(lines))
    )
    # All four sources change bins. Additive smoothing (0.5 per bin) gives proportions 0.9 and 0.1.
    assert to_sorted_tuples(actual) == [
        ("suspicion_rate", 4, 4, 0.0, False),
        ("suspicious_events", 4, 4, 0.0, False),
        ("total_events", 4, 4, pytest.approx(2 * 0.8 * math.log(9)), True),
    ]


def test_clock_skew_is_distinguished_from_late_arrivals(result, tmp_path):
    delays = {
        "ahead": [-300, -290, -310, 7_200],
        "right": [1, 2, 900, 3_000],
        "tied": [120, -180],
    }
    lines = [
        make_syslog_line(timestamp_at(0), "hi", sender=sender, delay=delay)
        for sender in delays
        for delay in delays[sender]
    ]
    actual = result(
        "sender_clock_offsets", write_folder(tmp_path, ssh_lines=add_row_ids(lines))
    )
    assert to_sorted_tuples(actual) == [
        ("ahead", 4, 5, 75.0),
        ("right", 4, 0, 50.0),
        ("tied", 2, -2, 50.0),
    ]
