"""Long-term archive of parsed log lines, partitioned by log source and event date."""

import logging
from collections.abc import Mapping
from functools import partial, reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from logwarden.functions.rules import HDFS
from logwarden.plans.staging import (
    HDFS_EVENT_COLUMNS,
    SYSLOG_EVENT_COLUMNS,
    parse_events,
)
from logwarden.sources import tables
from logwarden.sources.lines import Input, read_lines
from logwarden.sources.warehouse import Warehouse

logger = logging.getLogger(__name__)

_PARTITION_COLUMNS = ("log_source", "event_date")


def archive_lines(
    warehouse: Warehouse, lines_by_source: Mapping[str, Input], load_id: str
) -> None:
    """Append one batch of log lines to the archive.

    Each date partition has a subdirectory per load, so late-arriving lines are written to their
    event date without rewriting existing files. Completed loads are skipped.
    """
    if load_id in warehouse.loads(tables.ARCHIVE):
        logger.info("%s already holds load %s", tables.ARCHIVE, load_id)
        return
    spark = warehouse.spark
    input_dfs = {
        name: read_lines(spark, source) for name, source in lines_by_source.items()
    }
    parsed_dfs = (
        parse_events(lines, log_source).select(
            *(
                ("log_source", *HDFS_EVENT_COLUMNS)
                if log_source == HDFS
                else SYSLOG_EVENT_COLUMNS
            )
        )
        for log_source, lines in input_dfs.items()
    )
    events_df = reduce(
        partial(DataFrame.unionByName, allowMissingColumns=True), parsed_dfs
    )
    archive_df = events_df.withColumn("event_date", F.to_date("event_time"))
    # Rebalance to avoid small files while still splitting skewed date partitions.
    warehouse.append(
        tables.ARCHIVE,
        archive_df.hint("rebalance", *_PARTITION_COLUMNS),
        load_id,
        _PARTITION_COLUMNS,
    )


def summarise_archive(warehouse: Warehouse, load_id: str) -> DataFrame:
    """Count total rows, late rows and rows from ``load_id`` per log source and event date."""
    return (
        warehouse.read(tables.ARCHIVE)
        .groupBy(*_PARTITION_COLUMNS)
        .agg(
            F.count("*").alias("row_count"),
            F.count_if(F.to_date("received_at") > F.col("event_date")).alias(
                "late_rows"
            ),
            F.count_if(F.col("load_id") == load_id).alias("last_load_rows"),
        )
    )
