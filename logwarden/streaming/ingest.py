"""Streaming ingestion jobs that stage log lines or deduplicate SSH lines."""

from collections.abc import Mapping
from functools import partial, reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from logwarden.functions.rules import HDFS, SSH
from logwarden.functions.times import (
    HOUR,
    floor_to_interval,
    from_epoch_seconds,
    to_epoch_seconds,
)
from logwarden.jobs.ingest import add_ingestion_timestamp
from logwarden.plans.parsing import (
    DELIVERY_COLUMNS,
    parse_hdfs,
    parse_syslog,
    rejection_reason,
)
from logwarden.plans.staging import (
    STAGED_COLUMNS,
    stage_syslogs,
    stage_lines,
    syslog_events,
)
from logwarden.sources import tables
from logwarden.sources.warehouse import Warehouse
from logwarden.streaming import runner
from logwarden.streaming.clock import (
    EXCLUDED_LINES_KEY,
    is_on_time,
    with_watermark,
    with_timeliness,
)

DISTINCT_LINE_COLUMNS = (
    "sender_ip",
    "raw_line",
    "event_time",
    "source_ip",
    "attack_type",
)
_FILES_PER_BATCH = 20_000


def ingest_syslog(
    warehouse: Warehouse,
    ssh_lines: DataFrame,
    linux_lines: DataFrame,
    interval: str | None = None,
) -> StreamingQuery:
    """Append each line exactly once, staging parsed lines and quarantining the rest.

    Both outputs are partitions of one table, so each batch is parsed once and committed atomically.
    """
    is_parsed = F.col("message").isNotNull()
    lines = stage_syslogs(ssh_lines, linux_lines, keep_unparsed=True).select(
        *STAGED_COLUMNS,
        *DELIVERY_COLUMNS,
        F.when(~is_parsed, F.col("raw_line")).alias("raw_line"),
        F.when(~is_parsed, rejection_reason(F.col("raw_line"))).alias("reason"),
        F.when(is_parsed, "staged").otherwise("quarantine").alias("outcome"),
    )
    return runner.start_append_stream(
        warehouse,
        tables.LIVE_SYSLOG,
        add_ingestion_timestamp(lines),
        interval,
        partition_by=["outcome"],
    )


def ingest_log_folders(
    warehouse: Warehouse,
    folders_by_source: Mapping[str, str],
    interval: str | None = None,
) -> StreamingQuery:
    """Load each log text file that lands in these folders into typed rows, exactly once."""

    def parse_folder(log_source: str, folder: str) -> DataFrame:
        lines = runner.stream_log_files(
            warehouse.spark, folder, files_per_batch=_FILES_PER_BATCH
        )
        return (
            parse_hdfs(lines) if log_source == HDFS else parse_syslog(lines, log_source)
        )

    streams = (
        parse_folder(log_source, folder)
        for log_source, folder in folders_by_source.items()
    )
    parsed_lines = reduce(
        partial(DataFrame.unionByName, allowMissingColumns=True), streams
    ).drop("raw_line")
    return runner.start_append_stream(
        warehouse,
        tables.LIVE_FILE_LINES,
        add_ingestion_timestamp(parsed_lines),
        interval,
    )


def read_staged_lines(warehouse: Warehouse) -> DataFrame:
    """Return the lines staged by :func:`ingest_syslog`."""
    staged = warehouse.read(tables.LIVE_SYSLOG).filter(F.col("outcome") == "staged")
    return staged.select(*STAGED_COLUMNS, *DELIVERY_COLUMNS, "ingested_at")


def read_quarantined_lines(warehouse: Warehouse) -> DataFrame:
    """Return the lines that :func:`ingest_syslog` could not parse, with their rejection reasons."""
    rejected = warehouse.read(tables.LIVE_SYSLOG).filter(
        F.col("outcome") == "quarantine"
    )
    return rejected.select("log_source", "line_id", "raw_line", "reason")


def deduplicate_ssh(
    warehouse: Warehouse, ssh_lines: DataFrame, interval: str | None = None
) -> StreamingQuery:
    """Append deduplicated on-time SSH lines, and count lines not on time by reason and hour.

    ``dropDuplicates`` would send every duplicate of a line to one task, whereas an aggregation
    combines them before the shuffle. A line is new if it has appeared only in the current batch.
    """
    events = with_timeliness(syslog_events(stage_lines(ssh_lines, SSH)))
    seconds = F.when(is_on_time(), to_epoch_seconds("event_time")).otherwise(
        floor_to_interval(to_epoch_seconds("received_at"), HOUR)
    )
    dedup_keys = (
        F.when(is_on_time(), F.col(name)).alias(name) for name in DISTINCT_LINE_COLUMNS
    )
    line_counts = (
        with_watermark(events, seconds)
        .withColumn("batch_time", F.current_timestamp())
        .groupBy("clock", "timeliness", *dedup_keys)
        .agg(
            F.count("*").alias("line_count"),
            (F.min("batch_time") == F.max("batch_time")).alias("is_new"),
        )
    )

    def write_batch(batch: DataFrame, batch_id: int) -> None:
        with runner.read_twice(batch):
            new_lines = batch.filter(is_on_time() & F.col("is_new")).select(
                *DISTINCT_LINE_COLUMNS
            )
            warehouse.append(tables.LIVE_DISTINCT_LINES, new_lines, batch_id)
            excluded_counts = batch.filter(~is_on_time()).select(
                F.col("timeliness").alias("reason"),
                from_epoch_seconds(F.unix_seconds("clock")).alias("received_from"),
                "line_count",
            )
            warehouse.upsert(
                tables.LIVE_DISTINCT_LINES_LEFT_OUT, excluded_counts, EXCLUDED_LINES_KEY
            )

    return runner.start_on_changes(
        warehouse, tables.LIVE_DISTINCT_LINES, line_counts, write_batch, interval
    )
