"""End-to-end source and block anomaly detection pipelines, from raw logs to stored clusters.

A failed step raises, so downstream steps do not run. Both pipelines are safe to rerun. If the
warehouse has a ``run_id``, rerunning with the same id skips completed steps. Raw table row
counts are verified before downstream steps run, whether the tables are newly loaded or reused.
"""

import logging
from dataclasses import dataclass

from pyspark.sql import DataFrame

from logwarden.functions.rules import LINUX, SSH
from logwarden.jobs import ingest, marts, models
from logwarden.plans import severity
from logwarden.sources import tables
from logwarden.sources.lines import Input
from logwarden.sources.warehouse import Warehouse

logger = logging.getLogger(__name__)


@dataclass(frozen=True)
class Report:
    """Cluster sizes, the top ten critical rows and, for blocks, accuracy against the labels."""

    distribution: DataFrame
    critical: DataFrame
    accuracy: DataFrame | None = None

    def logged(self) -> "Report":
        """Collect and log the report, which is small by design, and return a materialized copy."""
        materialized = {}
        for section, df in vars(self).items():
            if df is not None:
                arrow_table = df.toArrow()
                for row in arrow_table.to_pylist():
                    logger.info("%s: %s", section, row)
                materialized[section] = df.sparkSession.createDataFrame(
                    arrow_table, df.schema
                )
        return Report(**materialized)


def detect_source_anomalies(
    warehouse: Warehouse, ssh_lines: Input, linux_lines: Input
) -> Report:
    """Load both syslogs, stage them, build the source mart and cluster it."""
    staged_dfs = []
    for log_source, lines in ((SSH, ssh_lines), (LINUX, linux_lines)):
        if warehouse.written_in_this_run(tables.RAW_SYSLOG[log_source]):
            warehouse.verify(tables.RAW_SYSLOG[log_source])
        else:
            ingest.load_syslog(warehouse, lines, log_source)
        staged_dfs.append(ingest.publish_staging(warehouse, log_source))
    if not warehouse.written_in_this_run(tables.CANDIDATES):
        marts.build_candidates(warehouse, *staged_dfs)
    if not warehouse.written_in_this_run(tables.SOURCE_CLUSTERS):
        models.cluster_sources(warehouse)

    clusters_df = warehouse.read(tables.SOURCE_CLUSTERS)
    return Report(
        severity.compute_source_distribution(clusters_df).orderBy("anomaly_label"),
        severity.get_critical_sources(clusters_df),
    ).logged()


def detect_block_anomalies(warehouse: Warehouse, lines: Input, labels: Input) -> Report:
    """Load the HDFS log and labels, cluster the blocks and evaluate against the labels."""
    if warehouse.written_in_this_run(tables.RAW_HDFS):
        warehouse.verify(tables.RAW_HDFS)
    else:
        ingest.load_hdfs(warehouse, lines, labels)
    if not warehouse.written_in_this_run(tables.BLOCK_CLUSTERS):
        models.cluster_blocks(warehouse)

    clusters_df = warehouse.read(tables.BLOCK_CLUSTERS)
    return Report(
        severity.compute_block_distribution(clusters_df).orderBy("anomaly_label"),
        severity.get_critical_blocks(clusters_df),
        severity.compute_block_accuracy(clusters_df),
    ).logged()
