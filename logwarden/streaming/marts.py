"""Streaming jobs that maintain running totals. Late data is included and state never expires."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from logwarden.jobs.models import load_model, save_model
from logwarden.operators.skew import lookup_join
from logwarden.plans import blocks, candidates
from logwarden.plans.candidates import COUNT_COLUMNS, GROUP_KEY, MART_COLUMNS
from logwarden.plans.labels import filter_anomalous_blocks, label_map
from logwarden.plans.parsing import parse_hdfs
from logwarden.plans.severity import SOURCE_FEATURES, SeverityModel
from logwarden.plans.staging import stage_syslogs
from logwarden.sources import tables
from logwarden.sources.labels import read_labels
from logwarden.sources.lines import Input, read_lines
from logwarden.sources.warehouse import Warehouse
from logwarden.streaming import runner


def maintain_candidates(
    warehouse: Warehouse,
    ssh_lines: DataFrame,
    linux_lines: DataFrame,
    interval: str | None = None,
) -> StreamingQuery:
    """Incrementally update the source mart, including each group's latest arrival time."""
    last_received_at = F.max("received_at").alias("last_received_at")
    counts = candidates.count_group_events(
        stage_syslogs(ssh_lines, linux_lines), last_received_at
    )
    mart = candidates.with_risk(counts).select(*MART_COLUMNS, "last_received_at")

    def write_batch(batch: DataFrame, _batch_id: int) -> None:
        warehouse.upsert(tables.LIVE_CANDIDATES, batch, GROUP_KEY)

    return runner.start_on_changes(
        warehouse, tables.LIVE_CANDIDATES, mart, write_batch, interval
    )


def maintain_blocks(
    warehouse: Warehouse,
    hdfs_lines: DataFrame,
    labels: Input,
    interval: str | None = None,
) -> StreamingQuery:
    """Incrementally update the labelled block summary. The labels must not change.

    Labels are resolved once at startup and joined to the updated blocks rather than to every line.
    """
    anomalous_blocks = filter_anomalous_blocks(
        label_map(read_labels(warehouse.spark, labels))
    )
    warehouse.replace(tables.LIVE_BLOCK_LABELS, anomalous_blocks)
    anomalous_blocks = warehouse.read(tables.LIVE_BLOCK_LABELS)

    def write_batch(batch: DataFrame, _batch_id: int) -> None:
        warehouse.upsert(
            tables.LIVE_BLOCKS,
            blocks.label_blocks(batch, anomalous_blocks),
            ["block_id"],
        )

    counts = blocks.count_block_events(parse_hdfs(hdfs_lines))
    return runner.start_on_changes(
        warehouse, tables.LIVE_BLOCKS, counts, write_batch, interval
    )


def prepare_scoring(
    warehouse: Warehouse, ssh_history: Input, linux_history: Input
) -> None:
    """Save the historical baseline mart and a model fitted on it, for :func:`score_sources`."""
    history = (
        read_lines(warehouse.spark, lines) for lines in (ssh_history, linux_history)
    )
    warehouse.replace(
        tables.LIVE_SCORING_BASELINE,
        candidates.anomaly_candidates(stage_syslogs(*history)),
    )
    model = SeverityModel.fit(
        warehouse.read(tables.LIVE_SCORING_BASELINE), SOURCE_FEATURES
    )
    save_model(warehouse, tables.LIVE_SCORING_MODEL, model)


def score_sources(
    warehouse: Warehouse,
    ssh_lines: DataFrame,
    linux_lines: DataFrame,
    interval: str | None = None,
) -> StreamingQuery:
    """Add streaming counts to the baseline and score the updated groups with the saved model."""
    model = load_model(warehouse, tables.LIVE_SCORING_MODEL)
    baseline = warehouse.read(tables.LIVE_SCORING_BASELINE).select(
        *GROUP_KEY,
        *(F.col(column).alias(f"earlier_{column}") for column in COUNT_COLUMNS),
    )
    centre_columns = model.centre_columns(
        ["centre_total", "centre_suspicious", "centre_rate"]
    )

    def write_batch(batch: DataFrame, _batch_id: int) -> None:
        totals = lookup_join(batch, baseline, GROUP_KEY).withColumns(
            {
                column: F.col(column) + F.coalesce(f"earlier_{column}", F.lit(0))
                for column in COUNT_COLUMNS
            }
        )
        scored = model.apply(candidates.with_risk(totals)).withColumns(centre_columns)
        columns = (*GROUP_KEY, *SOURCE_FEATURES, "anomaly_label", *centre_columns)
        warehouse.upsert(tables.LIVE_SCORED_SOURCES, scored.select(*columns), GROUP_KEY)

    counts = candidates.count_group_events(stage_syslogs(ssh_lines, linux_lines))
    return runner.start_on_changes(
        warehouse, tables.LIVE_SCORED_SOURCES, counts, write_batch, interval
    )
