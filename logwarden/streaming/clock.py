"""Timeliness classification and event-time watermarks for streams that evict state."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from logwarden.functions.times import (
    DELIVERY_TOLERANCE,
    is_late_arrival,
    on_time,
    to_epoch_seconds,
)
from logwarden.operators.extract import computed_once

ON_TIME = "ON_TIME"
# Upsert key for the tables that count a stream's excluded lines.
EXCLUDED_LINES_KEY = ("reason", "received_from")

# One line's timestamp may be the full tolerance ahead and the next the full tolerance behind. With
# this delay the watermark drops no on-time line, so results do not depend on batch boundaries.
_WATERMARK_DELAY = f"{2 * DELIVERY_TOLERANCE + 1} seconds"


def with_timeliness(events: DataFrame) -> DataFrame:
    """Add ``timeliness``: ON_TIME, UNDATED, LATE, or EARLY for a timestamp far in the future."""
    event_time = F.col("event_time")
    received_at = F.col("received_at")
    return computed_once(events, "event_time").withColumn(
        "timeliness",
        F.when(on_time(event_time, received_at), ON_TIME)
        .when(event_time.isNull(), "UNDATED")
        .when(is_late_arrival(event_time, received_at), "LATE")
        .otherwise("EARLY"),
    )


def is_on_time() -> Column:
    """Return a predicate matching rows that :func:`with_timeliness` marked ON_TIME."""
    return F.col("timeliness") == ON_TIME


def with_watermark(
    events: DataFrame, epoch_seconds: Column | None = None, name: str = "clock"
) -> DataFrame:
    """Add a watermarked timestamp column from ``epoch_seconds``, or from ``event_time`` by default.

    Watermarks require an instant, so wall-clock time is treated as UTC to avoid zone conversion.
    """
    epoch_seconds = (
        to_epoch_seconds("event_time") if epoch_seconds is None else epoch_seconds
    )
    timestamped = events.withColumn(name, F.timestamp_seconds(epoch_seconds))
    return (
        timestamped.withWatermark(name, _WATERMARK_DELAY)
        if events.isStreaming
        else timestamped
    )
