"""Read rotated log files and label correction files from a folder or a table."""

from pyspark.sql import Column, DataFrame, DataFrameReader, SparkSession
from pyspark.sql import functions as F

from logwarden.functions.rules import HDFS, LINUX, SSH
from logwarden.functions.text import decode_utf8, split_lines
from logwarden.operators.frames import materialize, ensure_rereadable
from logwarden.operators.sequences import with_lags_and_running_sums
from logwarden.sources.lines import Input, resolve_table, to_utc_wall_clock

_FILE_COLUMNS = "file_id bigint, file_name string, received_at timestamp_ntz"
LOG_FILE_SCHEMA = f"{_FILE_COLUMNS}, log_source string, file_bytes binary"
LABEL_FILE_SCHEMA = f"{_FILE_COLUMNS}, csv_text string"


def _create_folder_reader(spark: SparkSession) -> DataFrameReader:
    """Create a recursive reader that skips corrupt or missing files with a warning."""
    return spark.read.options(
        recursiveFileLookup=True, ignoreCorruptFiles=True, ignoreMissingFiles=True
    )


def _deduplicate_files(files: DataFrame) -> DataFrame:
    """Deduplicate by ``file_id``. Duplicates are found first so only their content is sorted."""
    files = ensure_rereadable(files)
    dup_ids = materialize(
        files.groupBy("file_id").count().filter("count > 1").drop("count")
    )
    unique, duplicates = (
        files.join(dup_ids, "file_id", how) for how in ("left_anti", "left_semi")
    )
    return unique.union(duplicates.dropDuplicates(["file_id"]))


def file_metadata_columns() -> list[Column]:
    """Return columns for the ID, name and arrival time of each row's source file."""
    return [
        F.xxhash64("_metadata.file_path").alias("file_id"),
        F.col("_metadata.file_path").alias("file_name"),
        to_utc_wall_clock("_metadata.file_modification_time").alias("received_at"),
    ]


def read_log_files(
    spark: SparkSession,
    source: Input,
    log_source: str | None = None,
    split_above: int = 64 << 20,
) -> DataFrame:
    """Read log files as chunks in :data:`LOG_FILE_SCHEMA`, each with a ``lines_before`` offset.

    Each file is a single chunk unless it is read from a folder and exceeds ``split_above`` bytes.

    For a folder, ``log_source`` sets the log type. If omitted, the type is inferred from the
    prefix of the file or parent folder name, as in ``ssh/auth.log.1`` or ``Linux_old.log``.
    """
    zero_offset = F.lit(0).cast("bigint").alias("lines_before")
    table = resolve_table(spark, source, LOG_FILE_SCHEMA)
    if table is not None:
        return _deduplicate_files(table).select("*", zero_offset)

    small_files = (
        _create_folder_reader(spark)
        .load(source, "binaryFile")
        .filter(F.col("length") <= split_above)
        .select(
            *file_metadata_columns(), F.col("content").alias("file_bytes"), zero_offset
        )
    )
    inferred_sources = (
        F.when(F.col("file_name").rlike(f"(?i)/{name}[^/]*{path_suffix}$"), name)
        for path_suffix in ("", "/[^/]+")
        for name in (SSH, LINUX, HDFS)
    )
    return small_files.unionByName(
        _split_large_files(spark, source, split_above)
    ).withColumn(
        "log_source", F.lit(log_source) if log_source else F.coalesce(*inferred_sources)
    )


def _split_large_files(spark: SparkSession, folder: str, split_above: int) -> DataFrame:
    """Split large files on line feeds so that multiple tasks can read each file in parallel."""
    file_bytes = F.concat("value", F.lit("\n")).cast("binary")
    chunks = (
        _create_folder_reader(spark)
        .text(folder, lineSep="\n")
        .filter(F.col("_metadata.file_size") > split_above)
        .select(
            *file_metadata_columns(),
            file_bytes.alias("file_bytes"),
            F.size(split_lines(decode_utf8(file_bytes))).alias("lines"),
            F.col("_metadata.file_block_start").alias("split"),
            F.monotonically_increasing_id().alias("place"),
        )
    )
    with_offsets = with_lags_and_running_sums(
        chunks, ["file_id"], ["split", "place"], sums={"lines_before": "lines"}
    )
    return with_offsets.drop("lines", "split", "place")


def read_label_files(spark: SparkSession, source: Input) -> DataFrame:
    """Read label CSV files in :data:`LABEL_FILE_SCHEMA`, with one row per distinct file."""
    table = resolve_table(spark, source, LABEL_FILE_SCHEMA)
    if table is not None:
        return _deduplicate_files(table)
    files = _create_folder_reader(spark).load(source, "binaryFile")
    return files.select(
        *file_metadata_columns(), decode_utf8(F.col("content")).alias("csv_text")
    )
