"""Read log lines from text files, Parquet or catalog tables into a common schema."""

from datetime import date, timedelta
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from logwarden.functions.text import decode_utf8
from logwarden.functions.times import from_epoch_seconds, start_of_day

LINE_SCHEMA = (
    "line_id bigint, sender_ip string, received_at timestamp_ntz, raw_line string"
)

# An input is a DataFrame, "table:NAME", "parquet:PATH" or a path ending in ".parquet". Any other
# string is treated as a path to plain files.
Input = DataFrame | str


def resolve_table(spark: SparkSession, source: Input, schema: str) -> DataFrame | None:
    """Resolve ``source`` to a DataFrame, or return None if it refers to plain files."""
    if isinstance(source, DataFrame):
        return source
    if source.startswith("table:"):
        return spark.table(source.removeprefix("table:"))
    if source.startswith("parquet:") or source.rstrip("/").endswith(".parquet"):
        return spark.read.schema(schema).parquet(source.removeprefix("parquet:"))
    return None


def to_utc_wall_clock(timestamp: Column | str) -> Column:
    """Convert a timestamp, such as a file's modification time, to UTC wall-clock time."""
    return from_epoch_seconds(F.unix_seconds(timestamp))


def read_lines(spark: SparkSession, source: Input) -> DataFrame:
    """Read log lines in :data:`LINE_SCHEMA`.

    Text files may be of any size and are split across tasks. Invalid UTF-8 bytes are dropped.
    For text files, ``sender_ip`` is null and ``received_at`` is the file's modification time.
    """
    table = resolve_table(spark, source, LINE_SCHEMA)
    if table is not None:
        return table.select("line_id", "sender_ip", "received_at", "raw_line")
    return spark.read.text(source).select(
        F.monotonically_increasing_id().alias("line_id"),
        F.lit(None).cast("string").alias("sender_ip"),
        to_utc_wall_clock("_metadata.file_modification_time").alias("received_at"),
        decode_utf8(F.col("value").cast("binary")).alias("raw_line"),
    )


def read_dated_lines(spark: SparkSession, source: Input) -> DataFrame:
    """Read lines like :func:`read_lines`, but reject text files, for jobs filtering by arrival.

    Appending to a text file changes ``received_at`` for all its lines, causing double counting.
    """
    if resolve_table(spark, source, LINE_SCHEMA) is None:
        raise ValueError(
            f"{source} is plain text, which does not say when each line arrived"
        )
    return read_lines(spark, source)


def get_last_received_date(*line_dfs: DataFrame) -> date:
    """Return the latest ``received_at`` date across the inputs, or today if they are all empty."""
    received_times = reduce(
        DataFrame.union, (lines.select("received_at") for lines in line_dfs)
    )
    return (
        received_times.agg(F.max("received_at").cast("date")).first()[0] or date.today()
    )


def received_before(lines: DataFrame, day: date) -> DataFrame:
    """Return the lines received before the start of ``day``."""
    return lines.filter(F.col("received_at") < start_of_day(day))


def filter_received_since(lines: DataFrame, day: date) -> DataFrame:
    """Return the lines received on or after ``day``."""
    return lines.filter(F.col("received_at") >= start_of_day(day))


def filter_received_between(
    lines: DataFrame, start_date: date, end_date: date
) -> DataFrame:
    """Return the lines received in an inclusive date range, regardless of their event time."""
    return received_before(
        filter_received_since(lines, start_date), end_date + timedelta(days=1)
    )


def received_on(lines: DataFrame, day: date) -> DataFrame:
    """Return the lines received on ``day``."""
    return filter_received_between(lines, day, day)
