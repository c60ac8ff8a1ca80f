"""Column expressions for log timestamps.

Log timestamps are timezone-naive wall-clock times. ``date_trunc`` and ``timestampdiff`` would
apply the session time zone and shift them around daylight saving transitions, so all
arithmetic here uses epoch seconds.
"""

from datetime import date

from pyspark.sql import Column
from pyspark.sql import functions as F

MINUTE = 60
HOUR = 60 * MINUTE
DAY = 24 * HOUR

MONTHS = (
    "Jan",
    "Feb",
    "Mar",
    "Apr",
    "May",
    "Jun",
    "Jul",
    "Aug",
    "Sep",
    "Oct",
    "Nov",
    "Dec",
)

# Maximum gap between event time and arrival time for a line to count as on time.
DELIVERY_TOLERANCE = HOUR


def to_epoch_seconds(timestamp: Column | str) -> Column:
    """Convert a wall-clock timestamp to whole epoch seconds."""
    return F.unix_timestamp(timestamp)


def add_seconds(timestamp: Column | str, seconds: Column | int) -> Column:
    """Add ``seconds`` to a wall-clock timestamp."""
    return F.timestamp_add("SECOND", F.lit(seconds), timestamp)


def start_of_day(day: date) -> Column:
    """Return the start of ``day`` as a literal to allow predicate pushdown."""
    return F.lit(day.isoformat()).cast("timestamp_ntz")


def from_epoch_seconds(seconds: Column) -> Column:
    """Convert epoch seconds to a timestamp; the inverse of :func:`to_epoch_seconds`."""
    return add_seconds(start_of_day(date(1970, 1, 1)), seconds)


def floor_to_interval(seconds: Column, interval_seconds: int) -> Column:
    """Round ``seconds`` down to a multiple of ``interval_seconds``."""
    return seconds - F.pmod(seconds, F.lit(interval_seconds))


def _extract_number_sql(ascii_column: str, start: int, length: int | str = 2) -> str:
    """Build SQL to extract an integer by position. Slicing bytes avoids a character scan."""
    return (
        f"try_cast(string(substring(binary({ascii_column}), {start}, {length})) AS int)"
    )


def _make_timestamp_if(is_valid: Column, *fields_sql: str) -> Column:
    return F.when(is_valid, F.expr(f"try_make_timestamp_ntz({', '.join(fields_sql)})"))


def parse_syslog_timestamp(timestamp_col: str, received_at_col: str) -> Column:
    """Parse a syslog timestamp such as ``Jan  5 09:14:02``, returning null if it is invalid.

    Syslog omits the year, so it is inferred from the arrival time. If the two months are seven
    or more apart, the year is adjusted by one to account for year rollover.
    """
    month = f"find_in_set(left({timestamp_col}, 3), '{','.join(MONTHS)}')"
    year = f"year({received_at_col}) - int(({month} - month({received_at_col})) div 7)"
    day = _extract_number_sql(
        timestamp_col, 4, f"octet_length({timestamp_col}) - length('MmmHH:MM:SS')"
    )
    is_valid = F.col(timestamp_col).rlike(r"\A\w{3}\s+\d\d?\s+\d\d:\d\d:[0-5]\d\z")
    return _make_timestamp_if(
        is_valid,
        year,
        month,
        day,
        *(_extract_number_sql(timestamp_col, pos) for pos in (-8, -5, -2)),
    )


def parse_hdfs_timestamp(date_col: str, time_col: str) -> Column:
    """Parse ``YYMMDD`` (years 2000-2099) and ``HHMMSS`` into a timestamp, or null if invalid."""
    year, month, day = (_extract_number_sql(date_col, pos) for pos in (1, 3, 5))
    hour, minute, second = (_extract_number_sql(time_col, pos) for pos in (1, 3, 5))
    # Spark would roll a seconds value of 60 over to the next minute.
    is_valid = F.expr(f"{second} < 60")
    return _make_timestamp_if(
        is_valid, f"2000 + {year}", month, day, hour, minute, second
    )


def is_late_arrival(event_time: Column, received_at: Column) -> Column:
    """Return whether the arrival delay exceeds the tolerance; null if the event time is null."""
    return received_at > add_seconds(event_time, DELIVERY_TOLERANCE)


def on_time(event_time: Column, received_at: Column) -> Column:
    """Return whether event time is within +/- tolerance of arrival; null if event time is null."""
    return event_time.between(
        add_seconds(received_at, -DELIVERY_TOLERANCE),
        add_seconds(received_at, DELIVERY_TOLERANCE),
    )
