"""Queries for host health and unclassified log messages."""

from pyspark.sql import DataFrame, SparkSession

from logwarden.functions.rules import LINUX
from logwarden.plans import hosts, templates
from logwarden.queries.dataset import Dataset


def linux_sessions(spark: SparkSession, folder: str) -> DataFrame:
    """Match session open events with their close events."""
    return hosts.build_sessions(Dataset(spark, folder).events(LINUX))


def host_silences(spark: SparkSession, folder: str) -> DataFrame:
    """Find logging gaps longer than six hours for each host."""
    return hosts.find_logging_gaps(Dataset(spark, folder).syslog_events())


def host_warning_spikes(spark: SparkSession, folder: str) -> DataFrame:
    """Detect hourly warning spikes per host relative to the previous day."""
    return hosts.detect_warning_spikes(Dataset(spark, folder).events(LINUX))


def kernel_faults(spark: SparkSession, folder: str) -> DataFrame:
    """Summarise critical kernel errors per host."""
    return hosts.kernel_faults(Dataset(spark, folder).lines(LINUX))


def syslog_template_mining(spark: SparkSession, folder: str) -> DataFrame:
    """Mine message templates from both syslogs and flag rare and new templates."""
    return templates.mine_templates(Dataset(spark, folder).staged())
