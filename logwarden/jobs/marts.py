"""Full builds and daily incremental updates of the source mart and attacker sketches."""

import logging
from collections.abc import Callable
from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from logwarden.plans import candidates, sketches
from logwarden.plans.staging import stage_syslogs, syslog_events
from logwarden.sources import tables
from logwarden.sources.lines import (
    Input,
    read_dated_lines,
    received_before,
    received_on,
)
from logwarden.sources.warehouse import Warehouse

logger = logging.getLogger(__name__)


def build_candidates(
    warehouse: Warehouse, ssh_staged: DataFrame, linux_staged: DataFrame
) -> DataFrame:
    """Rebuild the source mart from the two staging models and return it."""
    mart_df = candidates.anomaly_candidates(ssh_staged.unionByName(linux_staged))
    warehouse.replace(tables.CANDIDATES, mart_df)
    return warehouse.read(tables.CANDIDATES)


def _stage_syslogs(
    warehouse: Warehouse, ssh_lines: Input, linux_lines: Input
) -> DataFrame:
    return stage_syslogs(
        *(read_dated_lines(warehouse.spark, log) for log in (ssh_lines, linux_lines))
    )


def _init_daily_table(
    warehouse: Warehouse, name: str, rows: DataFrame, before: date
) -> None:
    warehouse.replace(
        name, rows, {"built_before": before.isoformat(), "merged_days": []}
    )


def _merge_day_if_absent(
    warehouse: Warehouse,
    name: str,
    day: date,
    merge_fn: Callable[[DataFrame], DataFrame],
) -> DataFrame:
    """Apply ``merge_fn`` to a daily table and overwrite it, unless it already includes ``day``.

    The list of merged days is committed atomically with the data, so merging the same day again
    is a no-op. Days can be merged in any order.
    """
    existing_df = warehouse.read(name)
    metadata = warehouse.snapshot(name).notes
    if (
        day.isoformat() < metadata["built_before"]
        or day.isoformat() in metadata["merged_days"]
    ):
        logger.info("%s already holds %s", name, day)
        return existing_df
    merged_days = sorted([*metadata["merged_days"], day.isoformat()])
    warehouse.replace(
        name, merge_fn(existing_df), {**metadata, "merged_days": merged_days}
    )
    return warehouse.read(name)


def init_daily_candidates(
    warehouse: Warehouse, ssh_lines: Input, linux_lines: Input, before: date
) -> None:
    """Build the initial mart for :func:`merge_day` from lines received before the given date."""
    history_df = received_before(
        _stage_syslogs(warehouse, ssh_lines, linux_lines), before
    )
    _init_daily_table(
        warehouse,
        tables.DAILY_CANDIDATES,
        candidates.anomaly_candidates(history_df),
        before,
    )


def merge_day(
    warehouse: Warehouse, ssh_lines: Input, linux_lines: Input, day: date
) -> DataFrame:
    """Idempotently merge lines received on a completed day into the daily mart and return it."""
    counts_df = candidates.count_group_events(
        received_on(_stage_syslogs(warehouse, ssh_lines, linux_lines), day)
    )
    return _merge_day_if_absent(
        warehouse,
        tables.DAILY_CANDIDATES,
        day,
        lambda df: candidates.merge_counts(df, counts_df),
    )


def merge_daily_sketches(
    warehouse: Warehouse, ssh_lines: Input, linux_lines: Input, day: date
) -> DataFrame:
    """Idempotently merge a completed arrival day into the attacker sketches and return them.

    The first run also backfills earlier days. Late-arriving lines are assigned to their event date.
    """
    table_name = tables.RUNNING_ATTACKER_SKETCHES
    staged_df = _stage_syslogs(warehouse, ssh_lines, linux_lines)
    history_df, increment_df = (
        sketches.build_daily_attacker_sketches(
            syslog_events(date_filter(staged_df, day))
        )
        for date_filter in (received_before, received_on)
    )
    if warehouse.snapshot(table_name) is None:
        _init_daily_table(
            warehouse, table_name, history_df.withColumn("added_events", F.lit(0)), day
        )
    return _merge_day_if_absent(
        warehouse, table_name, day, lambda df: sketches.merge_sketches(df, increment_df)
    )


def build_attacker_sketches(warehouse: Warehouse, events: DataFrame) -> DataFrame:
    """Rebuild and return the daily sketches of attacker IP addresses."""
    warehouse.replace(
        tables.ATTACKER_SKETCHES, sketches.build_daily_attacker_sketches(events)
    )
    return warehouse.read(tables.ATTACKER_SKETCHES)
