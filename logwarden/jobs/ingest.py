"""Jobs that ingest logs into the ``raw`` layer and publish the staging views over it."""

import logging
from collections.abc import Mapping
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from logwarden.functions.rules import LINUX, SSH
from logwarden.plans import labels as label_plans
from logwarden.plans.parsing import (
    DELIVERY_COLUMNS,
    SYSLOG_COLUMNS,
    parse_syslog,
    get_rejected_lines,
)
from logwarden.plans.staging import build_staging_exprs
from logwarden.sources import tables
from logwarden.sources.labels import read_labels
from logwarden.sources.lines import Input, read_lines
from logwarden.sources.warehouse import Warehouse

logger = logging.getLogger(__name__)


def add_ingestion_timestamp(rows: DataFrame) -> DataFrame:
    """Add an ``ingested_at`` timestamp shared by all rows in the load."""
    return rows.withColumn("ingested_at", F.localtimestamp())


def _build_raw_syslog(warehouse: Warehouse, lines: Input, log_source: str) -> DataFrame:
    parsed_df = parse_syslog(read_lines(warehouse.spark, lines), log_source)
    return add_ingestion_timestamp(parsed_df.select(*SYSLOG_COLUMNS, *DELIVERY_COLUMNS))


def load_syslog(warehouse: Warehouse, lines: Input, log_source: str) -> DataFrame:
    """Replace the raw SSH or Linux table, verify its row count and return the table."""
    table_name = tables.RAW_SYSLOG[log_source]
    warehouse.replace(
        table_name, _build_raw_syslog(warehouse, lines, log_source), verify=True
    )
    return warehouse.read(table_name)


def load_syslogs(
    warehouse: Warehouse, ssh_lines: Input, linux_lines: Input
) -> DataFrame:
    """Replace both raw syslog tables and return read, stored, suspicious and rejected counts."""
    reports = []
    for log_source, lines in ((SSH, ssh_lines), (LINUX, linux_lines)):
        lines_read = F.lit(read_lines(warehouse.spark, lines).count()).cast("bigint")
        reports.append(
            load_syslog(warehouse, lines, log_source).agg(
                F.lit(log_source).alias("log_source"),
                lines_read.alias("lines_read"),
                F.count("*").alias("rows_stored"),
                F.count_if("is_suspicious").alias("suspicious_rows"),
                (lines_read - F.count("*")).alias("lines_rejected"),
            )
        )
    return reduce(DataFrame.unionByName, reports)


def refresh_ssh(warehouse: Warehouse, lines: Input) -> int:
    """Run the daily full refresh of the raw SSH table and return the number of rows loaded.

    An existing table's schema is preserved so that dependent views keep working.
    """
    table_name = tables.RAW_SYSLOG[SSH]
    raw_df = _build_raw_syslog(warehouse, lines, SSH)
    if snapshot := warehouse.snapshot(table_name):
        raw_df = raw_df.to(snapshot.schema)
    row_count = warehouse.replace(table_name, raw_df, verify=True).row_count
    logger.info("daily refresh loaded %d SSH rows", row_count)
    return row_count


def publish_staging(warehouse: Warehouse, log_source: str) -> DataFrame:
    """Publish and return the staging view over a raw syslog table."""
    source_table = warehouse.register(tables.RAW_SYSLOG[log_source])
    query = f"SELECT {', '.join(build_staging_exprs(log_source))} FROM {source_table}"
    view = warehouse.catalog.replace_view(tables.STAGED_SYSLOG[log_source], query)
    return warehouse.spark.table(view)


def load_hdfs(warehouse: Warehouse, lines: Input, labels: Input) -> DataFrame:
    """Replace the label and raw HDFS tables, and return the raw HDFS table."""
    labels_df = label_plans.label_map(read_labels(warehouse.spark, labels))
    warehouse.replace(
        tables.BLOCK_LABELS, labels_df.select("block_id", "label", "is_anomaly")
    )
    labelled_df = label_plans.parse_and_label(
        read_lines(warehouse.spark, lines), warehouse.read(tables.BLOCK_LABELS)
    )
    columns = (*label_plans.LABELLED_COLUMNS, *DELIVERY_COLUMNS)
    warehouse.replace(
        tables.RAW_HDFS,
        add_ingestion_timestamp(labelled_df.select(*columns)),
        verify=True,
    )
    return warehouse.read(tables.RAW_HDFS)


def load_and_validate_hdfs(
    warehouse: Warehouse, lines: Input, labels: Input
) -> DataFrame:
    """Run :func:`load_hdfs` and return a single-row summary of input and output counts."""
    hdfs_df = load_hdfs(warehouse, lines, labels)
    counts = {
        "label_rows": read_labels(warehouse.spark, labels).count(),
        "known_anomalies": warehouse.read(tables.BLOCK_LABELS)
        .filter("is_anomaly")
        .count(),
        "lines_read": read_lines(warehouse.spark, lines).count(),
    }
    return hdfs_df.agg(
        *(F.lit(count).cast("bigint").alias(name) for name, count in counts.items()),
        F.count("*").alias("rows_stored"),
        F.count_if("is_anomaly").alias("anomaly_rows"),
        F.count_distinct("block_id").alias("blocks"),
    )


def quarantine(warehouse: Warehouse, lines_by_source: Mapping[str, Input]) -> DataFrame:
    """Replace and return the quarantine table of lines rejected by the parsers."""
    lines = {
        name: read_lines(warehouse.spark, source)
        for name, source in lines_by_source.items()
    }
    warehouse.replace(tables.REJECTED_LINES, get_rejected_lines(lines))
    return warehouse.read(tables.REJECTED_LINES)
