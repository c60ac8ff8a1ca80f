"""Streaming alert jobs. They expect lines in arrival order and alert only on on-time lines."""

import math
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from logwarden.functions import rules
from logwarden.functions.rules import LINUX, SSH
from logwarden.functions.times import (
    DELIVERY_TOLERANCE,
    HOUR,
    MINUTE,
    floor_to_interval,
    from_epoch_seconds,
    to_epoch_seconds,
)
from logwarden.operators.extract import computed_once, where_present
from logwarden.operators.frames import materialize, materialize_and_measure
from logwarden.plans.attacks import attack_events
from logwarden.plans.blocks import (
    ALLOCATED,
    REPLICATION_FACTOR,
    STORED,
    message_starts_with,
)
from logwarden.plans.logins import login_attempts
from logwarden.plans.staging import parse_events
from logwarden.sources import tables
from logwarden.sources.lines import Input, read_lines
from logwarden.sources.warehouse import Warehouse
from logwarden.streaming import runner
from logwarden.streaming.clock import (
    EXCLUDED_LINES_KEY,
    is_on_time,
    with_watermark,
    with_timeliness,
)

_BURST_WINDOW = 10 * MINUTE
_BURST_SLIDE = 5 * MINUTE
_BURST_THRESHOLD = rules.RISK_THRESHOLDS["HIGH"]

_LOGIN_LOOKBACK = HOUR
# The join key includes a time bucket, so a login is not compared with an entire large batch.
_LOGIN_TIME_BUCKET = 4 * HOUR
_LOGIN_SETTINGS_TABLE = "settings.login_alerts"
LOGIN_ALERT_COLUMNS = (
    "login_line_id",
    "linux_line_id",
    "client",
    "account",
    "host",
    "attack_type",
    "seconds_before",
)

_WRITE_DEADLINE = 10 * MINUTE
STALLED_WRITE_COLUMNS = ("block_id", "allocated_at", "stored_nodes")
_WRITE_STATUS_SCHEMA = (
    "block_id string, allocated_at timestamp_ntz, stored_nodes bigint"
)


def alert_on_bursts(
    warehouse: Warehouse,
    ssh_lines: DataFrame,
    linux_lines: DataFrame,
    interval: str | None = None,
) -> StreamingQuery:
    """Alert on source IPs with more than 20 suspicious events in a ten-minute sliding window.

    Counts only increase, so an alert is upserted as soon as it exceeds the threshold and then kept
    up to date. Attacks that are not on time are counted by reason and ten-minute arrival window.
    """
    seconds = to_epoch_seconds(
        F.when(is_on_time(), F.col("event_time")).otherwise(F.col("received_at"))
    )
    # Each log source has its own watermark, so a lagging source keeps the windows open.
    attacks = (
        with_watermark(
            with_timeliness(attack_events(parse_events(lines, log_source))), seconds
        ).select(
            "clock",
            "timeliness",
            F.when(is_on_time(), F.col("source_ip")).alias("source_ip"),
        )
        for log_source, lines in ((SSH, ssh_lines), (LINUX, linux_lines))
    )
    window = F.window("clock", f"{_BURST_WINDOW} seconds", f"{_BURST_SLIDE} seconds")
    counts = (
        reduce(DataFrame.unionByName, attacks)
        .groupBy(window, "timeliness", "source_ip")
        .agg(F.count("*").alias("events"))
        .filter(~is_on_time() | (F.col("events") > _BURST_THRESHOLD))
    )

    def write_batch(batch: DataFrame, _batch_id: int) -> None:
        window_start = F.unix_seconds("window.start")
        with runner.read_twice(batch):
            alerts = batch.filter(is_on_time()).select(
                "source_ip",
                from_epoch_seconds(window_start).alias("window_start"),
                from_epoch_seconds(window_start + _BURST_WINDOW).alias("window_end"),
                F.col("events").alias("suspicious_events"),
                rules.risk_level(F.col("events")).alias("risk_level"),
            )
            warehouse.upsert(
                tables.LIVE_WINDOW_ALERTS, alerts, ["source_ip", "window_start"]
            )
            # Windows overlap by half, so keep every second one to avoid double counting.
            excluded_counts = batch.filter(
                ~is_on_time() & (window_start % _BURST_WINDOW == 0)
            ).select(
                F.col("timeliness").alias("reason"),
                from_epoch_seconds(window_start).alias("received_from"),
                F.col("events").alias("line_count"),
            )
            warehouse.upsert(
                tables.LIVE_WINDOW_ALERTS_LEFT_OUT, excluded_counts, EXCLUDED_LINES_KEY
            )

    return runner.start_on_changes(
        warehouse, tables.LIVE_WINDOW_ALERTS, counts, write_batch, interval
    )


def alert_on_logins(
    warehouse: Warehouse,
    ssh_lines: DataFrame,
    linux_lines: DataFrame,
    interval: str | None = None,
    fan_out: int | None = None,
) -> StreamingQuery:
    """Join each successful SSH login to its client's suspicious Linux events in the previous hour.

    The join is salted: each IP's Linux events are spread over ``fan_out`` salt values and stored
    once, while the far fewer logins are replicated to every salt value. The streaming state depends
    on ``fan_out``, so it is saved on the first run and cannot be changed later. It defaults to the
    square root of the core count.
    """
    fan_out = _get_or_init_fan_out(warehouse, fan_out)
    event_seconds = to_epoch_seconds("event_time")
    time_buckets = F.array(
        *(
            floor_to_interval(event_seconds - offset, _LOGIN_TIME_BUCKET)
            for offset in (0, _LOGIN_LOOKBACK)
        )
    )

    logins = with_timeliness(
        login_attempts(parse_events(ssh_lines, SSH)).filter("succeeded")
    )
    logins = (
        with_watermark(logins.filter(is_on_time()), name="login_clock")
        .withColumn("slot", F.explode(F.array_distinct(time_buckets)))
        .select(
            "client",
            "slot",
            F.explode(F.sequence(F.lit(0), F.lit(fan_out - 1))).alias("cell"),
            "login_clock",
            F.col("line_id").alias("login_line_id"),
            "account",
            "host",
        )
    )
    attacks = with_timeliness(attack_events(parse_events(linux_lines, LINUX)))
    attacks = with_watermark(attacks.filter(is_on_time()), name="linux_clock").select(
        "source_ip",
        floor_to_interval(event_seconds, _LOGIN_TIME_BUCKET).alias("linux_slot"),
        F.pmod(F.hash("line_id"), F.lit(fan_out)).alias("linux_cell"),
        "linux_clock",
        F.col("line_id").alias("linux_line_id"),
        "attack_type",
    )
    joined = logins.join(
        attacks,
        F.expr(
            "client = source_ip AND slot = linux_slot AND cell = linux_cell"
            " AND login_clock >= linux_clock"
            f" AND login_clock <= linux_clock + INTERVAL {_LOGIN_LOOKBACK} SECONDS"
        ),
    )
    alerts = joined.withColumn(
        "seconds_before", F.unix_seconds("login_clock") - F.unix_seconds("linux_clock")
    ).select(*LOGIN_ALERT_COLUMNS)
    return runner.start_append_stream(
        warehouse, tables.LIVE_LOGIN_ALERTS, alerts, interval
    )


def _get_or_init_fan_out(warehouse: Warehouse, requested_fan_out: int | None) -> int:
    settings = warehouse.load_document(_LOGIN_SETTINGS_TABLE)
    if settings is None:
        default = math.isqrt(warehouse.spark.sparkContext.defaultParallelism)
        settings = {"fan_out": max(requested_fan_out or default, 1)}
        warehouse.save_document(_LOGIN_SETTINGS_TABLE, settings)
    if requested_fan_out not in (None, settings["fan_out"]):
        raise ValueError(
            f"this job's state was built with a fan-out of {settings['fan_out']}"
        )
    return settings["fan_out"]


def _compute_write_status(hdfs_lines: DataFrame) -> DataFrame:
    """Return each block's first allocation per ten minutes and its replica count at the deadline.

    Windows last twice the deadline and slide by half their length, so an allocation in the first
    half has its deadline in the second half. State is one row per block and open window. Each row
    holds at most one entry per node and second, regardless of how often the block is logged.
    """
    events = with_timeliness(parse_events(hdfs_lines, rules.HDFS)).filter(is_on_time())
    # Filter by message only after applying the watermark, so every on-time line advances it.
    watermarked = computed_once(with_watermark(events), "message")
    write_events = where_present(
        watermarked.filter(
            message_starts_with(ALLOCATED) | message_starts_with(STORED)
        ),
        "block_id",
    ).select(
        F.window(
            "clock", f"{2 * _WRITE_DEADLINE} seconds", f"{_WRITE_DEADLINE} seconds"
        ),
        "block_id",
        F.when(message_starts_with(STORED), F.col("sender_ip")).alias("node"),
        message_starts_with(ALLOCATED).alias("allocates"),
        F.unix_seconds("clock").alias("second"),
    )
    event_seconds = F.col("second")
    allocation_seconds = F.col("allocated")
    is_store_event = F.col("node").isNotNull()
    is_first_half_allocation = F.col("allocates") & (
        event_seconds < F.unix_seconds("window.start") + _WRITE_DEADLINE
    )
    block_windows = write_events.groupBy("window", "block_id").agg(
        F.min(F.when(is_first_half_allocation, event_seconds)).alias("allocated"),
        F.collect_set(F.when(is_store_event, F.struct("node", "second"))).alias(
            "stores"
        ),
    )
    stores_within_deadline = F.filter(
        "stores",
        lambda store: store["second"].between(
            allocation_seconds, allocation_seconds + _WRITE_DEADLINE
        ),
    )
    return block_windows.filter(allocation_seconds.isNotNull()).select(
        "block_id",
        from_epoch_seconds(allocation_seconds).alias("allocated_at"),
        F.size(F.array_distinct(stores_within_deadline["node"]))
        .cast("bigint")
        .alias("stored_nodes"),
    )


def _get_first_allocation_status(statuses: DataFrame, *aggregates: Column) -> DataFrame:
    """Return the write status of each block's first allocation, plus per-block ``aggregates``."""
    status = F.when(
        F.isnotnull("allocated_at"), F.struct("allocated_at", "stored_nodes")
    )
    blocks = statuses.groupBy("block_id").agg(F.min(status).alias("first"), *aggregates)
    return blocks.select("*", "first.*").drop("first")


def _filter_stalled_writes(
    statuses: DataFrame, allocation_history: DataFrame
) -> DataFrame:
    """Return the under-replicated writes in ``statuses``, excluding previously allocated blocks."""
    under_replicated = statuses.filter(F.col("stored_nodes") < REPLICATION_FACTOR)
    # This join order avoids shuffling the large history, provided few writes are under-replicated.
    known_blocks = allocation_history.select("block_id").join(
        under_replicated, "block_id", "left_semi"
    )
    return under_replicated.join(known_blocks, "block_id", "left_anti")


def alert_on_stalled_writes(
    warehouse: Warehouse, hdfs_lines: DataFrame, interval: str | None = None
) -> StreamingQuery:
    """Alert on blocks with fewer than three replicas ten minutes after their first allocation.

    A block is evaluated when the watermark passes its window, even if it has no further events.
    Previously allocated blocks are looked up by key in the state store, so no batch reads the
    stored history.
    """
    # Add a null sentinel row to each status. Only a block's first sentinel survives deduplication.
    status_with_sentinel = F.inline(
        F.array(F.struct("allocated_at", "stored_nodes"), F.lit(None))
    )
    deduplicated_statuses = (
        _compute_write_status(hdfs_lines)
        .select("block_id", status_with_sentinel)
        .dropDuplicates(["block_id", "allocated_at"])
    )

    def write_batch(batch: DataFrame, batch_id: int) -> None:
        blocks = _get_first_allocation_status(
            batch, F.bool_or(F.isnull("allocated_at")).alias("is_new")
        )
        new_blocks = blocks.filter("is_new").drop("is_new")
        statuses, metrics = materialize_and_measure(
            new_blocks, allocations=F.count("*")
        )
        if not metrics["allocations"]:
            return
        warehouse.append(tables.LIVE_ALLOCATIONS, statuses, batch_id)
        stalled = statuses.filter(F.col("stored_nodes") < REPLICATION_FACTOR)
        warehouse.append(tables.LIVE_STALLED_WRITES, stalled, batch_id)

    for table_name in (tables.LIVE_ALLOCATIONS, tables.LIVE_STALLED_WRITES):
        warehouse.declare(
            table_name, StructType.fromDDL(_WRITE_STATUS_SCHEMA), in_loads=True
        )
    return runner.start_on_closed_windows(
        warehouse,
        tables.LIVE_STALLED_WRITES,
        deduplicated_statuses,
        write_batch,
        interval,
    )


def finalize_stalled_writes(warehouse: Warehouse, hdfs_lines: Input) -> DataFrame:
    """Write all alerts once the input has ended, evaluating pending blocks on the lines received.

    Only the last few hours of input are reread. The streaming job's tables are not modified, so
    it can still be resumed.
    """
    allocation_history = warehouse.read(tables.LIVE_ALLOCATIONS)
    lines = read_lines(warehouse.spark, hdfs_lines)
    last_window_start = allocation_history.agg(
        floor_to_interval(to_epoch_seconds(F.max("allocated_at")), _WRITE_DEADLINE)
    ).first()[0]
    if last_window_start is None:
        pending = _compute_write_status(lines)
    else:
        recent_lines = lines.filter(
            F.col("received_at")
            >= from_epoch_seconds(F.lit(last_window_start - DELIVERY_TOLERANCE))
        )
        pending = _compute_write_status(recent_lines).filter(
            to_epoch_seconds("allocated_at") >= last_window_start + _WRITE_DEADLINE
        )
    existing_alerts = warehouse.read(tables.LIVE_STALLED_WRITES).select(
        *STALLED_WRITE_COLUMNS
    )
    stalled = _filter_stalled_writes(
        materialize(_get_first_allocation_status(pending)), allocation_history
    )
    warehouse.replace(tables.FINAL_STALLED_WRITES, existing_alerts.unionByName(stalled))
    return warehouse.read(tables.FINAL_STALLED_WRITES)
