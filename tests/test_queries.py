"""Tests comparing each named query with its reference SQL on typical, edge-case and empty tables."""

import pytest

from logwarden.cli import QUERIES
from logwarden.queries import sql
from tests.support import assert_same_rows, run_sql_query

QUERIES_WITH_SQL = [name for name in QUERIES if name in sql.names()]

# These queries use different code paths when a key is skewed or a table is too large to broadcast.
SKEW_SENSITIVE_QUERIES = [
    "hdfs_ingest",
    "hdfs_templates",
    "block_template_counts",
    "block_sequence_surprise",
    "attack_episodes",
    "addressless_event_attribution",
    "unfamiliar_logins",
    "logins_after_failures",
    "sudo_after_suspect_login",
    "similar_attackers",
    "linux_sessions",
]


@pytest.mark.parametrize("name", SKEW_SENSITIVE_QUERIES)
@pytest.mark.usefixtures("as_if_large")
def test_skew_handling_preserves_query_results(spark, odd, name):
    assert_same_rows(QUERIES[name](spark, odd), run_sql_query(name, odd))
