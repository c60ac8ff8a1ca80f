"""Queries that run the streaming jobs to completion over the landed tables.

Jobs that retain all their state stream directly from the tables. Jobs with a watermark need
lines in arrival order, so they run as a backfill.
"""

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession

from logwarden.functions.rules import HDFS, LINUX, SSH
from logwarden.plans.staging import STAGED_COLUMNS
from logwarden.queries.dataset import Dataset
from logwarden.sources import tables
from logwarden.sources.lines import (
    get_last_received_date,
    received_before,
    filter_received_since,
)
from logwarden.streaming import alerts, ingest, marts
from logwarden.streaming.backfill import backfill


def stream_syslog_ingest(spark: SparkSession, folder: str) -> DataFrame:
    """Stream the SSH and Linux syslogs into one staging table with exactly-once semantics."""
    dataset = Dataset(spark, folder)
    warehouse = dataset.new_warehouse()
    ingest.ingest_syslog(
        warehouse, dataset.stream(SSH), dataset.stream(LINUX)
    ).awaitTermination()
    return ingest.read_staged_lines(warehouse).select(*STAGED_COLUMNS)


def stream_anomaly_candidates(spark: SparkSession, folder: str) -> DataFrame:
    """Incrementally update the anomaly candidates mart as lines arrive."""
    dataset = Dataset(spark, folder)
    warehouse = dataset.new_warehouse()
    marts.maintain_candidates(
        warehouse, dataset.stream(SSH), dataset.stream(LINUX)
    ).awaitTermination()
    return warehouse.read(tables.LIVE_CANDIDATES)


def stream_block_aggregate(spark: SparkSession, folder: str) -> DataFrame:
    """Incrementally update the labelled block aggregates as lines arrive."""
    dataset = Dataset(spark, folder)
    warehouse = dataset.new_warehouse()
    marts.maintain_blocks(
        warehouse, dataset.stream(HDFS), dataset.labels()
    ).awaitTermination()
    return warehouse.read(tables.LIVE_BLOCKS)


def stream_source_scoring(spark: SparkSession, folder: str) -> DataFrame:
    """Score the last week's source groups with a model trained on the preceding weeks."""
    dataset = Dataset(spark, folder)
    warehouse = dataset.new_warehouse()
    line_dfs = (dataset.lines(SSH), dataset.lines(LINUX))
    week_start = get_last_received_date(*line_dfs) - timedelta(days=6)
    marts.prepare_scoring(
        warehouse, *(received_before(df, week_start) for df in line_dfs)
    )
    streams = (
        filter_received_since(dataset.stream(log_source), week_start)
        for log_source in (SSH, LINUX)
    )
    marts.score_sources(warehouse, *streams).awaitTermination()
    return warehouse.read(tables.LIVE_SCORED_SOURCES)


def stream_deduplicated_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Deduplicate SSH lines, excluding late arrivals."""
    dataset = Dataset(spark, folder)
    warehouse = dataset.new_warehouse()
    backfill(warehouse, ingest.deduplicate_ssh, [dataset.log(SSH)])
    return warehouse.read(tables.LIVE_DISTINCT_LINES).select(
        *ingest.DISTINCT_LINE_COLUMNS
    )


def stream_suspicious_windows(spark: SparkSession, folder: str) -> DataFrame:
    """Alert on IP addresses with a burst of suspicious events in a ten-minute window."""
    dataset = Dataset(spark, folder)
    warehouse = dataset.new_warehouse()
    backfill(warehouse, alerts.alert_on_bursts, [dataset.log(SSH), dataset.log(LINUX)])
    return warehouse.read(tables.LIVE_WINDOW_ALERTS)


def stream_login_alerts(spark: SparkSession, folder: str) -> DataFrame:
    """Alert on SSH logins from IP addresses with recent suspicious events in the Linux log."""
    dataset = Dataset(spark, folder)
    warehouse = dataset.new_warehouse()
    backfill(warehouse, alerts.alert_on_logins, [dataset.log(SSH), dataset.log(LINUX)])
    return warehouse.read(tables.LIVE_LOGIN_ALERTS).select(*alerts.LOGIN_ALERT_COLUMNS)


def stream_stalled_writes(spark: SparkSession, folder: str) -> DataFrame:
    """Alert on blocks with fewer than three replicas ten minutes after allocation."""
    dataset = Dataset(spark, folder)
    warehouse = dataset.new_warehouse()
    backfill(warehouse, alerts.alert_on_stalled_writes, [dataset.log(HDFS)])
    return alerts.finalize_stalled_writes(warehouse, dataset.lines(HDFS))
