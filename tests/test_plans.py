"""Physical plan checks that guard against performance regressions on large inputs."""

import re
from datetime import date

import pytest

from logwarden.cli import QUERIES
from logwarden.functions.rules import HDFS, SSH
from logwarden.operators import bloom
from logwarden.plans.labels import parse_and_label
from logwarden.plans.staging import stage_lines
from logwarden.queries.dataset import Dataset
from logwarden.sources.lines import received_on


@pytest.fixture
def plan(capsys):
    def capture_plan(df) -> str:
        df.explain("formatted")
        return capsys.readouterr().out

    return capture_plan


def count_plan_nodes(plan_text: str, node_name: str) -> int:
    return len(re.findall(rf"^\(\d+\) {node_name}", plan_text, re.MULTILINE))


def test_mart_reads_one_column_and_shuffles_only_partial_counts(spark, plan, odd):
    plan_text = plan(Dataset(spark, odd).mart())
    assert set(re.findall(r"ReadSchema: (.*)", plan_text)) == {
        "struct<raw_line:string>"
    }
    assert count_plan_nodes(plan_text, "Exchange") == 1 and "partial_count" in plan_text


def test_ip_regex_is_evaluated_once_per_line(spark, plan, odd):
    plan_text = plan(Dataset(spark, odd).mart())
    assert plan_text.count(r"\d{1,3}\.\d{1,3}\.\d{1,3}\.\d{1,3}") == count_plan_nodes(
        plan_text, "Scan parquet"
    )


def test_received_date_filter_is_pushed_down(spark, plan, odd):
    staged_df = stage_lines(Dataset(spark, odd).lines(SSH), SSH)
    plan_text = plan(received_on(staged_df, date(2025, 1, 1)))
    assert re.search(r"PushedFilters: .*LessThan\(received_at", plan_text)


@pytest.mark.parametrize("name", ["syslog_events", "hdfs_events", "login_attempts"])
def test_event_queries_have_no_shuffles_or_python_udfs(spark, plan, odd, name):
    plan_text = plan(QUERIES[name](spark, odd))
    assert count_plan_nodes(plan_text, "Exchange") == 0 and "Python" not in plan_text


def get_shuffled_columns(plan_text: str) -> list[str]:
    return re.findall(
        r"^\(\d+\) Exchange\nInput \[\d+\]: (.*)", plan_text, re.MULTILINE
    )


def test_duplicate_lines_are_counted_without_shuffling_raw_text(spark, plan, odd):
    shuffle_inputs = get_shuffled_columns(
        plan(QUERIES["sender_delivery_quality"](spark, odd))
    )
    assert shuffle_inputs and not any(
        "raw_line" in columns for columns in shuffle_inputs
    )


def test_only_duplicate_files_are_shuffled(spark, plan, odd):
    plan_text = plan(QUERIES["log_file_lines"](spark, odd))
    assert len(get_shuffled_columns(plan_text)) == 1
    assert re.search(
        r"(?s)LeftAnti.*\+- Exchange.*BroadcastHashJoin LeftSemi", plan_text
    )


@pytest.mark.usefixtures("as_if_large")
def test_unlabeled_block_lines_bypass_label_join_shuffle(spark, plan, odd):
    dataset = Dataset(spark, odd)
    plan_tree = plan(
        parse_and_label(dataset.lines(HDFS), dataset.label_map())
    ).partition("\n\n")[0]
    join_branch, _, bypass_branch = plan_tree.partition("BroadcastHashJoin LeftAnti")
    assert re.search(r"(?s)- Exchange.*BroadcastHashJoin LeftSemi", join_branch)
    assert (
        bypass_branch and "Exchange" not in bypass_branch.partition("Scan parquet")[0]
    )


@pytest.mark.parametrize(("cells", "most_passing"), [(bloom.CELLS, 1_010), (1, 20_000)])
def test_bloom_filter_has_no_false_negatives_even_when_saturated(
    spark, monkeypatch, cells, most_passing
):
    monkeypatch.setattr(bloom, "CELLS", cells)
    df = spark.range(20_000).selectExpr("nullif(id, 0) id", "1 cell", "2 bits")
    keys_df = spark.range(1_000).selectExpr("nullif(id, 0) id")
    candidate_ids, rejected_ids = (
        [row.id for row in split_df.collect()]
        for split_df in bloom.split(df, "id", keys_df)
    )
    assert {None, *range(1, 1_000)} <= set(candidate_ids) and len(
        candidate_ids
    ) <= most_passing
    assert (
        len(candidate_ids + rejected_ids)
        == len(set(candidate_ids + rejected_ids))
        == 20_000
    )
