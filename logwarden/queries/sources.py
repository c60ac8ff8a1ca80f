"""Queries for the source mart and attacker IP activity in the syslogs."""

from pyspark.sql import DataFrame, SparkSession

from logwarden.functions.rules import LINUX, SSH
from logwarden.jobs import marts, publishing
from logwarden.plans import attacks, candidates, drift, sketches
from logwarden.plans.staging import stage_lines
from logwarden.queries.dataset import Dataset
from logwarden.sources.database import Database
from logwarden.sources.lines import get_last_received_date


def anomaly_candidates(spark: SparkSession, folder: str) -> DataFrame:
    """Build the mart of event counts, rate and risk level per IP, log source and attack type."""
    dataset = Dataset(spark, folder)
    staged = (
        stage_lines(dataset.lines(log_source), log_source)
        for log_source in (SSH, LINUX)
    )
    return marts.build_candidates(dataset.new_warehouse(), *staged)


def candidates_ranked(spark: SparkSession, folder: str) -> DataFrame:
    """Rank all mart rows for triage, most suspicious first."""
    return candidates.rank_candidates(Dataset(spark, folder).mart())


def candidates_daily_merge(spark: SparkSession, folder: str) -> DataFrame:
    """Build the mart from earlier days, then incrementally merge the latest day's lines."""
    dataset = Dataset(spark, folder)
    warehouse = dataset.new_warehouse()
    ssh_lines = dataset.lines(SSH)
    linux_lines = dataset.lines(LINUX)
    last_day = get_last_received_date(ssh_lines, linux_lines)
    marts.init_daily_candidates(warehouse, ssh_lines, linux_lines, before=last_day)
    return marts.merge_day(warehouse, ssh_lines, linux_lines, last_day)


def warehouse_round_trip(spark: SparkSession, folder: str) -> DataFrame:
    """Publish the mart to the database configured in the session and read it back."""
    database = Database.from_settings(spark, or_in_memory=True)
    return publishing.publish(
        Dataset(spark, folder).mart(), database, "mart_anomaly_candidates"
    )


def risk_overview(spark: SparkSession, folder: str) -> DataFrame:
    """Aggregate the mart by log source, attack type and risk level, with all subtotals."""
    return candidates.build_risk_overview(Dataset(spark, folder).mart())


def risk_escalations(spark: SparkSession, folder: str) -> DataFrame:
    """Find when each mart group reached each risk level."""
    return candidates.find_risk_escalations(Dataset(spark, folder).staged())


def subnet_activity(spark: SparkSession, folder: str) -> DataFrame:
    """Aggregate the mart by /24 subnet."""
    return candidates.aggregate_by_subnet(Dataset(spark, folder).mart())


def attack_trend_hourly(spark: SparkSession, folder: str) -> DataFrame:
    """Count events per hour, log source and attack type."""
    return attacks.compute_hourly_trend(Dataset(spark, folder).syslog_events())


def source_profiles(spark: SparkSession, folder: str) -> DataFrame:
    """Profile each source IP by event volume, targets, attack types and time of activity."""
    return attacks.build_source_profiles(Dataset(spark, folder).syslog_events())


def new_attackers_daily(spark: SparkSession, folder: str) -> DataFrame:
    """Count new and returning attacker IPs per day."""
    return attacks.count_daily_new_attackers(Dataset(spark, folder).syslog_events())


def host_top_attackers(spark: SparkSession, folder: str) -> DataFrame:
    """Return the top ten attacker IPs per host."""
    return attacks.get_top_attackers_per_host(Dataset(spark, folder).syslog_events())


def attack_episodes(spark: SparkSession, folder: str) -> DataFrame:
    """Sessionize each source IP's suspicious events into attack episodes."""
    return attacks.attack_episodes(Dataset(spark, folder).syslog_events())


def addressless_event_attribution(spark: SparkSession, folder: str) -> DataFrame:
    """Infer the likely source IP for suspicious events that are missing one."""
    return attacks.infer_missing_source_ips(Dataset(spark, folder).syslog_events())


def distinct_attackers_approx(spark: SparkSession, folder: str) -> DataFrame:
    """Estimate daily and trailing 7-day distinct attacker IPs from stored daily sketches."""
    dataset = Dataset(spark, folder)
    daily_sketches = marts.build_attacker_sketches(
        dataset.new_warehouse(), dataset.syslog_events()
    )
    return sketches.estimate_daily_and_weekly_attackers(daily_sketches)


def attacker_summaries_daily_merge(spark: SparkSession, folder: str) -> DataFrame:
    """Merge the latest day into the stored sketches and estimate cumulative distinct attackers."""
    dataset = Dataset(spark, folder)
    lines = dataset.lines(SSH), dataset.lines(LINUX)
    merged_sketches = marts.merge_daily_sketches(
        dataset.new_warehouse(), *lines, get_last_received_date(*lines)
    )
    return sketches.estimate_cumulative_attackers(merged_sketches)


def heavy_sources_approx(spark: SparkSession, folder: str) -> DataFrame:
    """Find the source IPs with at least 0.1% of all attacks, using bounded memory."""
    return sketches.find_heavy_hitters(Dataset(spark, folder).staged())


def source_blocklist(spark: SparkSession, folder: str) -> DataFrame:
    """List the latest week's top attackers and flag those safe to block without manual review."""
    dataset = Dataset(spark, folder)
    return attacks.build_blocklist(
        dataset.staged(),
        get_last_received_date(dataset.lines(SSH), dataset.lines(LINUX)),
    )


def source_feature_drift(spark: SparkSession, folder: str) -> DataFrame:
    """Measure week-over-week drift in the clustering features to indicate when to refit."""
    dataset = Dataset(spark, folder)
    return drift.compute_feature_drift(
        dataset.staged(),
        get_last_received_date(dataset.lines(SSH), dataset.lines(LINUX)),
    )
