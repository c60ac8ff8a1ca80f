"""Helpers for streaming log lines from files and starting streaming queries.

A job triggers every ``interval``, such as ``"1 minute"``. Without an interval it processes all
available data and stops. Checkpoints are stored in the warehouse, so a restarted job resumes.
"""

import uuid
from collections.abc import Callable, Iterator, Mapping, Sequence
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamReader, DataStreamWriter, StreamingQuery

from logwarden.plans.parsing import split_into_numbered_lines
from logwarden.sources import folders
from logwarden.sources.files import file_metadata_columns
from logwarden.sources.lines import LINE_SCHEMA
from logwarden.sources.warehouse import Warehouse

BatchWriter = Callable[[DataFrame, int], None]

BATCH_BYTES_SETTING = "spark.logwarden.batchBytes"
_BATCH_BYTES_PER_CORE = 64 << 20
_BINARY_FILE_SCHEMA = (
    "path string, modificationTime timestamp, length bigint, content binary"
)
_FILE_OPEN_COST_BYTES = 32 << 10

# State grows with the number of distinct IPs and blocks, so store it on disk, not on the heap.
_STATE_STORE_DEFAULTS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
}


def batch_bytes(spark: SparkSession) -> int:
    """Return the bytes per batch: ``spark.logwarden.batchBytes``, or enough for a task per core."""
    default = spark.sparkContext.defaultParallelism * _BATCH_BYTES_PER_CORE
    return int(spark.conf.get(BATCH_BYTES_SETTING, str(default)))


def _create_stream_reader(
    spark: SparkSession, schema: str, all_at_once: bool
) -> DataStreamReader:
    # By default Spark ignores new files whose modification time is more than a week old.
    reader = spark.readStream.schema(schema).option("maxFileAge", "36500d")
    return (
        reader
        if all_at_once
        else reader.option("maxBytesPerTrigger", batch_bytes(spark))
    )


def stream_lines(
    spark: SparkSession, path: str, all_at_once: bool = False
) -> DataFrame:
    """Stream lines from existing and new Parquet files at ``path``.

    Use ``text:FOLDER`` to read the log text files in a folder. Files are processed oldest first,
    up to :func:`batch_bytes` bytes per batch unless ``all_at_once`` is set.
    """
    if path.startswith("text:"):
        return stream_log_files(spark, path.removeprefix("text:"), all_at_once).select(
            F.xxhash64("file_name", "line_no").alias("line_id"),
            F.lit(None).cast("string").alias("sender_ip"),
            "received_at",
            "raw_line",
        )
    parent, _, name = path.removeprefix("parquet:").rstrip("/").rpartition("/")
    # Use a glob so the path can also be a single file, which the file source otherwise rejects.
    return _create_stream_reader(spark, LINE_SCHEMA, all_at_once).parquet(
        f"{parent or '.'}/{{{name}}}"
    )


def stream_log_files(
    spark: SparkSession,
    folder: str,
    all_at_once: bool = False,
    files_per_batch: int | None = None,
) -> DataFrame:
    """Stream numbered lines from log text files in ``folder`` and its subfolders.

    Files must be complete on arrival, as rotated logs are. Each is read once, by a single task.

    ``files_per_batch`` replaces the default :func:`batch_bytes` limit, which does not bound
    the file list used to plan a batch when the files are small.
    """
    use_file_limit = (
        files_per_batch is not None
        and spark.conf.get(BATCH_BYTES_SETTING, None) is None
    )
    reader = _create_stream_reader(
        _create_small_files_session(spark),
        _BINARY_FILE_SCHEMA,
        all_at_once or use_file_limit,
    ).options(
        recursiveFileLookup=True, ignoreCorruptFiles=True, ignoreMissingFiles=True
    )
    if use_file_limit and not all_at_once:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    files = reader.load(folder, "binaryFile").select(
        *file_metadata_columns(),
        F.col("content").alias("file_bytes"),
        F.lit(0).cast("bigint").alias("lines_before"),
    )
    return split_into_numbered_lines(_rebind_to_session(spark, files))


def _create_small_files_session(spark: SparkSession) -> SparkSession:
    """Clone the session to pack small files into fewer tasks, keeping any user overrides.

    By default Spark runs one listing task per file in a batch and assumes a 4 MB open cost. A file
    source reads both settings from its session on every batch, so they must remain set.
    """
    parallelism = spark.sparkContext.defaultParallelism
    defaults = {
        "spark.sql.files.openCostInBytes": str(_FILE_OPEN_COST_BYTES),
        "spark.sql.sources.parallelPartitionDiscovery.parallelism": str(parallelism),
    }
    session = spark.newSession()
    for key, value in (
        defaults | spark.conf.getAll
    ).items() - session.conf.getAll.items():
        session.conf.set(key, value)
    return session


def _rebind_to_session(spark: SparkSession, df: DataFrame) -> DataFrame:
    """Rebind ``df`` from another session so that queries on it run in ``spark``."""
    view = f"files_{uuid.uuid4().hex}"
    df.createGlobalTempView(view)
    try:
        return spark.table(f"{spark.conf.get('spark.sql.globalTempDatabase')}.{view}")
    finally:
        spark.catalog.dropGlobalTempView(view)


def start_append_stream(
    warehouse: Warehouse,
    name: str,
    df: DataFrame,
    interval: str | None,
    partition_by: Sequence[str] = (),
) -> StreamingQuery:
    """Append ``df`` to the table ``name`` through Spark's file sink, with exactly-once semantics.

    As with any file-based table, a session needs ``REFRESH TABLE`` to see new rows via the catalog.
    """
    path = warehouse.declare(name, df.schema)
    warehouse.catalog.point_table(name, path, df.schema)
    writer = df.writeStream.format("parquet").option("path", path)
    return _start_query(warehouse, name, writer.partitionBy(*partition_by), interval)


def start_on_changes(
    warehouse: Warehouse,
    name: str,
    aggregates: DataFrame,
    write_batch: BatchWriter,
    interval: str | None,
) -> StreamingQuery:
    """Start an update-mode query that passes each batch's changed groups to ``write_batch``.

    Spark replays the uncommitted batch after a restart, so ``write_batch`` must be idempotent.
    """
    writer = aggregates.writeStream.outputMode("update").foreachBatch(
        _wrap_batch_writer(write_batch)
    )
    return _start_query(warehouse, name, writer, interval)


def start_on_closed_windows(
    warehouse: Warehouse,
    name: str,
    windows: DataFrame,
    write_batch: BatchWriter,
    interval: str | None,
) -> StreamingQuery:
    """Emit each window to an idempotent ``write_batch`` once the watermark has passed it."""
    writer = windows.writeStream.outputMode("append").foreachBatch(
        _wrap_batch_writer(write_batch)
    )
    return _start_query(warehouse, name, writer, interval, watermark_gives_rows=True)


def _wrap_batch_writer(write_batch: BatchWriter) -> BatchWriter:
    def wrapper(batch: DataFrame, batch_id: int) -> None:
        with folders.short_lived_scratch(batch.sparkSession):
            write_batch(batch, batch_id)

    return wrapper


def _start_query(
    warehouse: Warehouse,
    name: str,
    writer: DataStreamWriter,
    interval: str | None,
    watermark_gives_rows: bool = False,
) -> StreamingQuery:
    """Start the query, enabling no-data micro-batches only if they can emit rows.

    Otherwise, expired state is evicted in the next batch that has data.
    """
    trigger = {"processingTime": interval} if interval else {"availableNow": True}
    settings = _STATE_STORE_DEFAULTS | {
        "spark.sql.streaming.noDataMicroBatches.enabled": str(
            watermark_gives_rows
        ).lower(),
        "spark.sql.shuffle.partitions": str(
            _get_state_partition_count(warehouse.spark)
        ),
    }
    with _apply_default_settings(warehouse.spark, settings):
        return writer.trigger(**trigger).start(
            checkpointLocation=f"{warehouse.root}/checkpoints/{name}"
        )


def _get_state_partition_count(spark: SparkSession) -> int:
    """Return the state partition count: one per core, and at least 200 on a cluster.

    The count cannot change once checkpointed, so the minimum leaves room to scale out.
    """
    cores = spark.sparkContext.defaultParallelism
    return cores if folders.is_local_mode(spark) else max(cores, 200)


@contextmanager
def _apply_default_settings(
    spark: SparkSession, settings: Mapping[str, str]
) -> Iterator[None]:
    """Temporarily apply any ``settings`` the user has not set; a stream copies them at startup."""
    unset_keys = [key for key in settings if spark.conf.get(key, None) is None]
    for key in unset_keys:
        spark.conf.set(key, settings[key])
    try:
        yield
    finally:
        for key in unset_keys:
            spark.conf.unset(key)


@contextmanager
def read_twice(batch: DataFrame) -> Iterator[DataFrame]:
    """Cache a batch while it is written to more than one table."""
    batch.persist()
    try:
        yield batch
    finally:
        batch.unpersist()
