"""Test that streaming output is unaffected by micro-batch boundaries and restarts."""

from itertools import count
from pathlib import Path

import numpy as np
import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql import functions as F

from logwarden.functions.rules import HDFS, LINUX, SEVERITIES, SSH
from logwarden.jobs.models import load_model
from logwarden.plans.candidates import GROUP_KEY
from logwarden.plans.severity import SOURCE_FEATURES
from logwarden.plans.staging import STAGED_COLUMNS
from logwarden.queries.dataset import Dataset
from logwarden.sources import tables
from logwarden.sources.lines import read_lines
from logwarden.streaming import alerts, ingest, marts
from logwarden.streaming.backfill import backfill
from logwarden.streaming.runner import BATCH_BYTES_SETTING, stream_lines
from tests import support
from tests.support import (
    assert_same_rows,
    timestamp_at,
    run_sql_query,
    make_hdfs_line,
    add_row_ids,
    to_records,
    to_sorted_tuples,
)


@pytest.fixture
def deliveries(spark, odd, tmp_path):
    """Return a helper that lands the edge-case data in two parts, yielding streams after each."""

    def deliver(*table_names):
        for part in range(2):
            for name in table_names:
                rows = [row.values() for row in support.read_table(odd, name)[part::2]]
                support.write_table(tmp_path / name / f"{part}.parquet", name, rows)
            yield [stream_lines(spark, str(tmp_path / name)) for name in table_names]

    return deliver


@pytest.fixture
def in_batches(spark, warehouse, odd, monkeypatch):
    """Return a helper that backfills the edge-case data in four batches.

    The backfill crashes before its second write to the given table and is then resumed.
    """

    def run_backfill(job, log_sources, write_method, table):
        paths = [Dataset(spark, odd).log(log_source) for log_source in log_sources]
        total_bytes = sum(Path(path).stat().st_size for path in paths)
        write_counter = count()
        crash = support.stopping_at(
            monkeypatch,
            warehouse,
            write_method,
            lambda name, *_: name == table and next(write_counter) == 1,
        )
        with support.settings(spark, {BATCH_BYTES_SETTING: total_bytes // 4 + 1}):
            with crash, pytest.raises(
                (StreamingQueryException, support.SimulatedCrash)
            ):
                backfill(warehouse, job, paths)
            backfill(warehouse, job, paths)

    return run_backfill


def total(warehouse, table):
    return warehouse.read(table).agg(F.sum("line_count")).first()[0]


def test_live_mart_recovers_from_crash_after_write(
    warehouse, deliveries, odd, monkeypatch
):
    for streams in deliveries("ssh_lines", "linux_lines"):
        crash = support.stopping_at(
            monkeypatch, type(warehouse.catalog), "replace_view"
        )
        with crash, pytest.raises(StreamingQueryException):
            marts.maintain_candidates(warehouse, *streams).awaitTermination()
        marts.maintain_candidates(warehouse, *streams).awaitTermination()
    candidates_df = warehouse.read(tables.LIVE_CANDIDATES)
    assert_same_rows(candidates_df, run_sql_query("stream_anomaly_candidates", odd))


def test_running_query_picks_up_new_files(spark, warehouse, deliveries, odd):
    delivery_iter = deliveries("hdfs_lines")
    labels = Dataset(spark, odd).labels()
    query = marts.maintain_blocks(
        warehouse, *next(delivery_iter), labels, interval="100 milliseconds"
    )
    try:
        query.processAllAvailable()
        next(delivery_iter)
        query.processAllAvailable()
        (state_operator,) = query.recentProgress[0].stateOperators
        assert any(
            metric.startswith("rocksdb") for metric in state_operator.customMetrics
        )
    finally:
        query.stop()
    assert_same_rows(
        warehouse.read(tables.LIVE_BLOCKS), run_sql_query("block_aggregate", odd)
    )


def test_groups_active_in_last_week_are_scored_on_full_history(result, sample):
    scored = result("stream_source_scoring", sample)
    key_cols = list(GROUP_KEY)
    mart_pdf = run_sql_query("stream_anomaly_candidates", sample).to_pandas()
    age = (
        mart_pdf.last_received_at.max().normalize()
        - mart_pdf.last_received_at.dt.normalize()
    ).dt
    expected_pdf = mart_pdf[age.days < 7][[*key_cols, *SOURCE_FEATURES]]
    assert set(to_sorted_tuples(scored.select(list(expected_pdf)))) == set(
        expected_pdf.itertuples(index=False)
    )

    scored = scored.to_pandas()
    centres = scored.filter(regex="^(centre_|anomaly_label)").drop_duplicates()
    assert centres.sort_values("centre_total").anomaly_label.tolist() == list(
        SEVERITIES
    )


@pytest.mark.usefixtures("as_if_large")
def test_scoring_adds_new_lines_to_stored_counts(spark, warehouse, deliveries, odd):
    dataset = Dataset(spark, odd)
    marts.prepare_scoring(warehouse, dataset.log(SSH), dataset.log(LINUX))
    for streams in deliveries("ssh_lines", "linux_lines"):
        marts.score_sources(warehouse, *streams).awaitTermination()

    key_cols = list(GROUP_KEY)
    feature_cols = list(SOURCE_FEATURES)
    baseline = (
        run_sql_query("anomaly_candidates", odd)
        .to_pandas()
        .sort_values(key_cols)[feature_cols]
        .to_numpy()
    )
    scored_pdf = (
        warehouse.read(tables.LIVE_SCORED_SOURCES).toPandas().sort_values(key_cols)
    )
    assert (scored_pdf[feature_cols].to_numpy() == baseline * [2, 2, 1]).all()

    centres = np.array(load_model(warehouse, tables.LIVE_SCORING_MODEL).centres)
    mean = baseline.mean(0)
    stddev = baseline.std(0, ddof=1)
    scaled_features = (scored_pdf[feature_cols].to_numpy() - mean) / stddev
    nearest_clusters = (
        ((scaled_features[:, None] - centres[None]) ** 2).sum(2).argmin(1)
    )
    assert scored_pdf.anomaly_label.tolist() == [
        SEVERITIES[cluster] for cluster in nearest_clusters
    ]
    unscaled_centres = centres[nearest_clusters] * stddev + mean
    assert scored_pdf.filter(like="centre_").to_numpy() == pytest.approx(
        unscaled_centres, abs=1e-6
    )


def test_bursts_are_counted_across_batches(warehouse, in_batches, odd):
    dropped_table = tables.LIVE_WINDOW_ALERTS_LEFT_OUT
    in_batches(alerts.alert_on_bursts, [SSH, LINUX], "upsert", dropped_table)
    alerts_df = warehouse.read(tables.LIVE_WINDOW_ALERTS)
    assert_same_rows(alerts_df, run_sql_query("stream_suspicious_windows", odd))
    events = to_records(run_sql_query("on_time_syslog", odd))
    on_time_count = sum(
        1 for event in events if event["is_suspicious"] and event["source_ip"]
    )
    assert (
        total(warehouse, dropped_table)
        == run_sql_query("attack_events", odd).num_rows - on_time_count
    )


def test_logins_are_matched_across_batches(warehouse, in_batches, odd):
    in_batches(
        alerts.alert_on_logins,
        [SSH, LINUX],
        "save_document",
        "backfill.alert_on_logins",
    )
    assert_same_rows(
        warehouse.read(tables.LIVE_LOGIN_ALERTS),
        run_sql_query("stream_login_alerts", odd),
    )


def test_stalled_writes_are_detected_across_batches(spark, warehouse, in_batches, odd):
    in_batches(
        alerts.alert_on_stalled_writes, [HDFS], "append", tables.LIVE_STALLED_WRITES
    )
    stalled_df = alerts.finalize_stalled_writes(
        warehouse, Dataset(spark, odd).log(HDFS)
    )
    assert_same_rows(stalled_df, run_sql_query("stream_stalled_writes", odd))


def test_block_with_no_events_after_allocation_triggers_alert(
    spark, warehouse, tmp_path
):
    lines = [
        make_hdfs_line(timestamp_at(0), "Allocated blk_1 for file /a"),
        make_hdfs_line(timestamp_at(4 * 3_600), "Heartbeat"),
    ]
    path = support.write_table(
        tmp_path / "lines.parquet", "hdfs_lines", add_row_ids(lines)
    )
    alerts.alert_on_stalled_writes(
        warehouse, stream_lines(spark, path)
    ).awaitTermination()
    alerts_df = warehouse.read(tables.LIVE_STALLED_WRITES).select(
        *alerts.STALLED_WRITE_COLUMNS
    )
    assert to_sorted_tuples(alerts_df) == [("blk_1", timestamp_at(0), 0)]


def test_subsequent_backfill_accepts_newer_data_and_rejects_older_data(
    warehouse, tmp_path
):
    def backfill_day(day):
        lines = add_row_ids(
            support.make_syslog_line(timestamp_at(86_400 * day + n), "hello")
            for n in range(5)
        )
        path = support.write_table(tmp_path / f"{day}.parquet", "ssh_lines", lines)
        backfill(warehouse, ingest.deduplicate_ssh, [path])
        return warehouse.spark.table(tables.LIVE_DISTINCT_LINES).count()

    assert [backfill_day(1), backfill_day(1), backfill_day(2)] == [5, 5, 10]
    with pytest.raises(ValueError, match="has been run up to"):
        backfill_day(0)
    assert not list((tmp_path / "warehouse" / "backfill").rglob("*.parquet"))


@pytest.mark.parametrize(("batches", "passes"), [(1, 1), (2, 2)])
def test_backfill_scans_input_only_to_split_and_copy(
    spark, warehouse, tmp_path, monkeypatch, batches, passes
):
    lines = add_row_ids(
        support.make_syslog_line(timestamp_at(n), "hello") for n in reversed(range(20))
    )
    path = support.write_table(tmp_path / "lines.parquet", "ssh_lines", lines)
    rows_read = spark.sparkContext.accumulator(0)
    count_rows_udf = F.udf(
        lambda: rows_read.add(1) or True, "boolean"
    ).asNondeterministic()
    monkeypatch.setattr(
        "logwarden.streaming.backfill.read_lines",
        lambda *args: read_lines(*args).where(count_rows_udf()),
    )
    with support.settings(
        spark, {BATCH_BYTES_SETTING: Path(path).stat().st_size // batches + 1}
    ):
        backfill(warehouse, ingest.deduplicate_ssh, [path])
    progress = warehouse.load_document("backfill.deduplicate_ssh")
    assert (progress["done"], progress["until"]) == (batches, str(timestamp_at(20)))
    assert warehouse.read(tables.LIVE_DISTINCT_LINES).count() == len(lines)
    assert rows_read.value == passes * len(lines)


@pytest.mark.parametrize("batch_bytes", [1 << 20, 500])
def test_malformed_and_empty_backfills_preserve_high_water_mark(
    spark, warehouse, tmp_path, batch_bytes
):
    def run_backfill(name, lines):
        path = support.write_table(tmp_path / f"{name}.parquet", "ssh_lines", lines)
        with support.settings(spark, {BATCH_BYTES_SETTING: batch_bytes}):
            backfill(warehouse, ingest.deduplicate_ssh, [path])
        return warehouse.load_document("backfill.deduplicate_ssh")["until"]

    # The log line and its malformed variants are synthetic test data.
    sender, received_at, raw_line = support.make_syslog_line(timestamp_at(0), "hello")
    malformed_rows = [
        (1, None, received_at, raw_line),
        (1, sender, received_at, None),
        (2, sender, None, raw_line),
    ]
    assert [run_backfill("damaged", malformed_rows * 2), run_backfill("empty", [])] == [
        str(received_at)
    ] * 2
    deduplicated_df = warehouse.read(tables.LIVE_DISTINCT_LINES).select(
        "sender_ip", "raw_line"
    )
    assert to_sorted_tuples(deduplicated_df) == [(None, raw_line)]


def test_reallocated_block_is_deduplicated_without_reading_history(
    spark, warehouse, tmp_path, monkeypatch
):
    for day, blocks in enumerate((["blk_1"], ["blk_1", "blk_2"])):
        lines = [
            make_hdfs_line(timestamp_at(86_400 * day), f"Allocated {block} for file /a")
            for block in blocks
        ]
        lines.append(
            make_hdfs_line(timestamp_at(86_400 * day + 4 * 3_600), "Heartbeat")
        )
        support.write_table(
            tmp_path / "lines" / f"{day}.parquet", "hdfs_lines", add_row_ids(lines)
        )
        with support.stopping_at(monkeypatch, warehouse, "read"):
            stream = stream_lines(spark, str(tmp_path / "lines"))
            alerts.alert_on_stalled_writes(warehouse, stream).awaitTermination()
    alerts_df = warehouse.read(tables.LIVE_STALLED_WRITES).select(
        *alerts.STALLED_WRITE_COLUMNS
    )
    assert to_sorted_tuples(alerts_df) == [
        ("blk_1", timestamp_at(0), 0),
        ("blk_2", timestamp_at(86_400), 0),
    ]


def test_stalled_write_query_reads_input_once_without_per_host_state_rows(
    spark, warehouse, tmp_path
):
    lines = [
        make_hdfs_line(timestamp_at(0), f"Allocated blk_{number} for file /a")
        for number in (1, 2)
    ]
    lines += [
        make_hdfs_line(timestamp_at(n), "Stored blk_1 size 5", sender=f"10.0.1.{n}")
        for n in range(50)
    ]
    lines += [
        make_hdfs_line(timestamp_at(n), "Stored blk_2 size 5", sender=f"n{n}")
        for n in (-1, 0, 0, 600, 601)
    ]
    lines += [
        make_hdfs_line(timestamp_at(1_800), "Allocated blk_1 for file /a"),
        make_hdfs_line(timestamp_at(14_400), "Beat"),
    ]
    path = support.write_table(
        tmp_path / "lines.parquet", "hdfs_lines", add_row_ids(lines)
    )
    query = alerts.alert_on_stalled_writes(warehouse, stream_lines(spark, path))
    query.awaitTermination()
    batches = query.recentProgress
    assert sum(batch.numInputRows for batch in batches) == len(lines)
    assert (
        sum(
            operator.numRowsUpdated
            for batch in batches
            for operator in batch.stateOperators
        )
        < 20
    )
    allocations_df = warehouse.read(tables.LIVE_ALLOCATIONS).select(
        *alerts.STALLED_WRITE_COLUMNS
    )
    assert to_sorted_tuples(allocations_df) == [
        ("blk_1", timestamp_at(0), 50),
        ("blk_2", timestamp_at(0), 2),
    ]
