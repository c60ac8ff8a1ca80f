"""Log ingestion quality metrics and clock offset estimates per sender."""

from collections.abc import Mapping
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from logwarden.functions.numbers import percent
from logwarden.functions.times import MINUTE, is_late_arrival, to_epoch_seconds
from logwarden.operators.extract import where_present
from logwarden.plans.staging import parse_events


def compute_sender_quality(lines_by_source: Mapping[str, DataFrame]) -> DataFrame:
    """Compute the parse rate and duplicate, undated and late counts per log source and sender."""
    source_dfs = (
        parse_events(lines, log_source, keep_unparsed=True).select(
            "log_source",
            "sender_ip",
            F.unhex(F.sha2("raw_line", 256)).alias("digest"),
            F.col("message").isNotNull().alias("parsed"),
            "event_time",
            "received_at",
        )
        for log_source, lines in lines_by_source.items()
    )
    sender_stats = (
        reduce(DataFrame.unionByName, source_dfs)
        .groupBy("log_source", "sender_ip")
        .agg(
            F.count("*").alias("lines_read"),
            F.count_if("parsed").alias("lines_parsed"),
            (F.count("digest") - F.count_distinct("digest")).alias("repeated_lines"),
            F.count_if(F.col("parsed") & F.col("event_time").isNull()).alias(
                "undated_lines"
            ),
            F.count_if(
                is_late_arrival(F.col("event_time"), F.col("received_at"))
            ).alias("late_lines"),
        )
    )
    return sender_stats.select(
        "log_source",
        "sender_ip",
        "lines_read",
        "lines_parsed",
        percent("lines_parsed", "lines_read").alias("parse_rate"),
        "repeated_lines",
        "undated_lines",
        "late_lines",
    )


def estimate_clock_offsets(lines_by_source: Mapping[str, DataFrame]) -> DataFrame:
    """Estimate each sender's clock offset in minutes, as event time minus arrival time.

    Delivery delays vary, while clock skew shifts every line equally. The estimate is therefore
    the mode of the offsets rounded to the nearest minute; ties go to the offset closest to 0.
    """
    offset_seconds = to_epoch_seconds("event_time") - to_epoch_seconds("received_at")
    offset_dfs = (
        where_present(
            parse_events(lines.dropna(subset="sender_ip"), log_source), "event_time"
        ).select("sender_ip", F.floor(offset_seconds / MINUTE + 0.5).alias("minutes"))
        for log_source, lines in lines_by_source.items()
    )
    modal_offset = F.min_by(
        "minutes", F.struct(-F.col("count"), F.abs("minutes"), "minutes")
    )
    return (
        reduce(DataFrame.unionByName, offset_dfs)
        .groupBy("sender_ip", "minutes")
        .count()
        .groupBy("sender_ip")
        .agg(
            F.sum("count").alias("dated_lines"),
            modal_offset.alias("minutes_ahead"),
            percent(F.max("count"), F.sum("count")).alias("agreeing_pct"),
        )
    )
