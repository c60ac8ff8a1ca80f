"""Tests for batch job idempotency and crash recovery."""

from datetime import date
from pathlib import Path

import pytest
from pyspark.sql import functions as F

from logwarden.functions.rules import HDFS, LINUX, SSH
from logwarden.jobs import archive, detection, ingest, labels, marts, models
from logwarden.operators.frames import create_small_df
from logwarden.plans.candidates import MART_COLUMNS
from logwarden.plans.parsing import SYSLOG_COLUMNS
from logwarden.queries.dataset import Dataset
from logwarden.sources import folders, tables
from logwarden.sources.database import Database
from logwarden.sources.lines import LINE_SCHEMA, get_last_received_date
from logwarden.sources.warehouse import Warehouse
from tests import support
from tests.support import (
    SimulatedCrash,
    assert_same_rows,
    run_sql_query,
    read_table,
    stopping_at,
    to_sorted_tuples,
)


@pytest.fixture
def data(spark, odd):
    return Dataset(spark, odd)


def test_daily_merge_is_idempotent_and_order_independent(
    warehouse, data, odd, monkeypatch
):
    logs = (data.log(SSH), data.log(LINUX))
    start_date = date(2025, 3, 9)
    lines = read_table(odd, "ssh_lines") + read_table(odd, "linux_lines")
    days = sorted(
        {day for line in lines if (day := line["received_at"].date()) >= start_date}
    )
    marts.init_daily_candidates(warehouse, *logs, before=start_date)
    with stopping_at(monkeypatch, folders, "create_json"), pytest.raises(
        SimulatedCrash
    ):
        marts.merge_day(warehouse, *logs, days[0])
    for day in [*reversed(days), *days, date(2025, 1, 1)]:
        mart_df = marts.merge_day(warehouse, *logs, day)
    assert_same_rows(
        mart_df.select(*MART_COLUMNS), run_sql_query("anomaly_candidates", odd)
    )
    assert warehouse.snapshot(tables.DAILY_CANDIDATES).notes["merged_days"] == list(
        map(str, days)
    )


def test_restarted_archive_load_writes_no_duplicates(warehouse, data, odd, monkeypatch):
    with support.crash_before_commit(monkeypatch), pytest.raises(SimulatedCrash):
        archive.archive_lines(warehouse, data.all_lines(), "all")
    for _ in range(2):
        archive.archive_lines(warehouse, data.all_lines(), "all")
    expected = run_sql_query("all_events", odd)
    assert_same_rows(
        warehouse.read(tables.ARCHIVE).select(*expected.column_names), expected
    )
    archive_dir = Path(warehouse.path(tables.ARCHIVE).removeprefix("file:"))
    assert (archive_dir / "log_source=HDFS" / "event_date=2025-01-01").is_dir()


def test_label_corrections_update_stored_rows_after_crash(
    warehouse, data, odd, result, monkeypatch
):
    label_files_path = data.location("label_files")
    ingest.load_hdfs(warehouse, data.log(HDFS), data.labels())
    crash = stopping_at(
        monkeypatch,
        warehouse,
        "replace",
        lambda table, *_: table == tables.BLOCK_LABELS,
    )
    with crash, pytest.raises(SimulatedCrash):
        labels.apply_corrections(warehouse, label_files_path)

    expected = result("label_corrections_merge", odd)
    assert_same_rows(labels.apply_corrections(warehouse, label_files_path), expected)
    rerun_df = labels.apply_corrections(warehouse, label_files_path)
    assert set(to_sorted_tuples(rerun_df.select("merge_action", "flipped_rows"))) == {
        ("UNCHANGED", 0)
    }

    final_labels = dict(to_sorted_tuples(expected.select(["block_id", "label"])))
    stored_df = warehouse.read(tables.RAW_HDFS).select(
        "block_id", "true_label", "is_anomaly"
    )
    assert stored_df.count() == run_sql_query("hdfs_ingest", odd).num_rows
    for block_id, label, is_anomaly in to_sorted_tuples(stored_df.distinct()):
        assert (label, is_anomaly) == (
            final_labels.get(block_id, "Normal"),
            final_labels.get(block_id) == "Anomaly",
        )


def test_label_correction_rewrites_only_affected_file(spark, warehouse, tmp_path):
    lines = support.add_row_ids(
        support.make_hdfs_line(support.timestamp_at(0), f"Served blk_{n}")
        for n in range(4)
    )
    empty_labels_df = create_small_df(
        spark, [], "label_no bigint, block_id string, label string"
    )
    ingest.load_hdfs(
        warehouse, create_small_df(spark, lines, LINE_SCHEMA), empty_labels_df
    )
    files_before = set(warehouse.read(tables.RAW_HDFS).inputFiles())

    (tmp_path / "files").mkdir()
    (tmp_path / "files" / "review.csv").write_text("BlockId,Label\nblk_2,Anomaly\n")
    labels.apply_corrections(warehouse, str(tmp_path / "files"))
    assert (
        len(files_before & set(warehouse.read(tables.RAW_HDFS).inputFiles()))
        == len(files_before) - 1
        > 0
    )
    for stored_df in (warehouse.read(tables.RAW_HDFS), spark.table(tables.RAW_HDFS)):
        flags = to_sorted_tuples(stored_df.select("block_id", "is_anomaly"))
        assert flags == [(f"blk_{n}", n == 2) for n in range(4)]
    assert not warehouse.superseded(tables.RAW_HDFS)


def test_daily_sketch_merge_is_idempotent(warehouse, data, odd, result):
    events = [
        e
        for e in support.to_records(run_sql_query("attack_events", odd))
        if e["event_date"]
    ]
    last_day = get_last_received_date(data.lines(SSH), data.lines(LINUX))
    expected = set()
    for log_source, day in {(e["log_source"], e["event_date"]) for e in events}:
        group_events = [
            e for e in events if (e["log_source"], e["event_date"]) == (log_source, day)
        ]
        added_count = sum(e["received_at"].date() == last_day for e in group_events)
        cumulative_ips = {e["source_ip"] for e in events if e["event_date"] <= day}
        source_ips = {e["source_ip"] for e in group_events}
        expected.add(
            (
                log_source,
                day,
                len(group_events),
                added_count,
                len(source_ips),
                len(cumulative_ips),
            )
        )
    assert (
        set(to_sorted_tuples(result("attacker_summaries_daily_merge", odd))) == expected
    )
    for _ in range(2):
        sketches_df = marts.merge_daily_sketches(
            warehouse, data.log(SSH), data.log(LINUX), last_day
        )
        assert sketches_df.agg(F.sum("suspicious_events")).first()[0] == len(events)


def test_detection_run_resumes_from_failed_step(
    spark, data, odd, result, tmp_path, monkeypatch
):
    warehouse = Warehouse(spark, tmp_path, run_id="monday")
    with stopping_at(monkeypatch, marts, "build_candidates"), pytest.raises(
        SimulatedCrash
    ):
        detection.detect_source_anomalies(warehouse, data.log(SSH), data.log(LINUX))
    assert warehouse.snapshot(tables.SOURCE_CLUSTERS) is None

    with stopping_at(monkeypatch, ingest, "load_syslog"):
        report = detection.detect_source_anomalies(
            warehouse, data.log(SSH), data.log(LINUX)
        )
    assert_same_rows(
        warehouse.read(tables.SOURCE_CLUSTERS), result("source_clusters", odd)
    )
    assert_same_rows(report.critical, result("critical_sources_top10", odd))


def test_loaded_model_predictions_match_fitted_model(warehouse, data):
    warehouse.replace(tables.CANDIDATES, data.mart())
    clusters_df = models.cluster_sources(warehouse)
    model = models.load_model(warehouse, tables.SOURCE_MODEL)
    assert_same_rows(model.apply(clusters_df).select(*clusters_df.columns), clusters_df)


def test_database_requires_jdbc_url(spark):
    with pytest.raises(ValueError, match="jdbc.url"):
        Database.from_settings(spark)


def test_database_repr_hides_password():
    # Dummy credentials.
    assert "secret" not in repr(
        Database("jdbc:postgresql://db.example/logs", "user", "secret")
    )
