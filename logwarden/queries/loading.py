"""Log and label ingestion, with data quality checks."""

import uuid

from pyspark.sql import DataFrame, SparkSession

from logwarden.functions.rules import HDFS, LINUX, SSH
from logwarden.jobs import archive, ingest, publishing
from logwarden.jobs import labels as label_jobs
from logwarden.plans import blocks, delivery, labels, parsing, staging
from logwarden.queries.dataset import Dataset
from logwarden.sources import tables
from logwarden.sources.database import Database
from logwarden.sources.files import read_log_files
from logwarden.sources.lines import get_last_received_date, received_before, received_on


def _run_ingest(dataset: Dataset, log_source: str) -> DataFrame:
    ingested = ingest.load_syslog(
        dataset.new_warehouse(), dataset.lines(log_source), log_source
    )
    return ingested.select(*parsing.SYSLOG_COLUMNS)


def _run_staging(dataset: Dataset, log_source: str) -> DataFrame:
    warehouse = dataset.new_warehouse()
    ingest.load_syslog(warehouse, dataset.lines(log_source), log_source)
    return ingest.publish_staging(warehouse, log_source).select(*staging.STAGED_COLUMNS)


def ssh_ingest(spark: SparkSession, folder: str) -> DataFrame:
    """Load the SSH log into its raw table with log level, suspicious flag and source IP."""
    return _run_ingest(Dataset(spark, folder), SSH)


def linux_ingest(spark: SparkSession, folder: str) -> DataFrame:
    """Load the Linux log into its raw table with log level, suspicious flag and source IP."""
    return _run_ingest(Dataset(spark, folder), LINUX)


def syslog_load(spark: SparkSession, folder: str) -> DataFrame:
    """Load both syslogs and report counts of lines read, stored, flagged and rejected."""
    dataset = Dataset(spark, folder)
    return ingest.load_syslogs(
        dataset.new_warehouse(), dataset.lines(SSH), dataset.lines(LINUX)
    )


def ssh_daily_refresh(spark: SparkSession, folder: str) -> DataFrame:
    """Refresh the raw SSH table without and then with the latest day, and return it."""
    dataset = Dataset(spark, folder)
    warehouse = dataset.new_warehouse()
    lines = dataset.lines(SSH)
    ingest.refresh_ssh(warehouse, received_before(lines, get_last_received_date(lines)))
    ingest.refresh_ssh(warehouse, lines)
    return warehouse.read(tables.RAW_SYSLOG[SSH]).select(*parsing.SYSLOG_COLUMNS)


def ssh_database_refresh(spark: SparkSession, folder: str) -> DataFrame:
    """Run two daily refreshes of an SSH database table and read a view created between them."""
    database = Database.from_settings(spark, or_in_memory=True)
    lines = Dataset(spark, folder).lines(SSH)
    table = f"ssh_logs_{uuid.uuid4().hex[:8]}"
    publishing.refresh_ssh_table(
        received_before(lines, get_last_received_date(lines)), database, table
    )
    database.execute(spark, f"CREATE VIEW {table}_view AS SELECT * FROM {table}")
    publishing.refresh_ssh_table(lines, database, table)
    view_rows = database.read(spark, f"{table}_view", publishing.integer_range(lines))
    return view_rows.select(*parsing.SYSLOG_COLUMNS)


def ssh_staging(spark: SparkSession, folder: str) -> DataFrame:
    """Publish the SSH staging view, which adds attack type and time of day."""
    return _run_staging(Dataset(spark, folder), SSH)


def linux_staging(spark: SparkSession, folder: str) -> DataFrame:
    """Publish the Linux staging view, which adds attack type and time of day."""
    return _run_staging(Dataset(spark, folder), LINUX)


def syslog_events(spark: SparkSession, folder: str) -> DataFrame:
    """Return the combined SSH and Linux events with parsed timestamps."""
    return Dataset(spark, folder).syslog_events().select(*staging.SYSLOG_EVENT_COLUMNS)


def hdfs_ingest(spark: SparkSession, folder: str) -> DataFrame:
    """Load the HDFS log into its raw table with block ID, source IP and ground-truth label."""
    dataset = Dataset(spark, folder)
    ingested = ingest.load_hdfs(
        dataset.new_warehouse(), dataset.lines(HDFS), dataset.labels()
    )
    return ingested.select(*labels.LABELLED_COLUMNS)


def hdfs_load_check(spark: SparkSession, folder: str) -> DataFrame:
    """Load the HDFS log and report counts of labels read, lines read and rows stored."""
    dataset = Dataset(spark, folder)
    return ingest.load_and_validate_hdfs(
        dataset.new_warehouse(), dataset.lines(HDFS), dataset.labels()
    )


def hdfs_events(spark: SparkSession, folder: str) -> DataFrame:
    """Return HDFS events with parsed timestamps and message templates."""
    return Dataset(spark, folder).events(HDFS).select(*staging.HDFS_EVENT_COLUMNS)


def rejected_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Quarantine unparsable lines with their rejection reasons."""
    dataset = Dataset(spark, folder)
    return ingest.quarantine(dataset.new_warehouse(), dataset.all_lines())


def sender_delivery_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Count unparsable, duplicate, undated and late-arriving lines per sender."""
    return delivery.compute_sender_quality(Dataset(spark, folder).all_lines())


def sender_clock_offsets(spark: SparkSession, folder: str) -> DataFrame:
    """Estimate each sender's clock offset from the collector, which skews all time windows."""
    return delivery.estimate_clock_offsets(Dataset(spark, folder).all_lines())


def log_file_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Decode rotated log files into numbered lines with their parse status."""
    return parsing.extract_file_lines(
        read_log_files(spark, Dataset(spark, folder).location("log_files"))
    )


def event_archive(spark: SparkSession, folder: str) -> DataFrame:
    """Backfill the archive, load the latest day and return counts per date."""
    dataset = Dataset(spark, folder)
    warehouse = dataset.new_warehouse()
    lines = dataset.all_lines()
    last_day = get_last_received_date(*lines.values())
    for load_id, date_filter in (
        (f"before-{last_day}", received_before),
        (f"on-{last_day}", received_on),
    ):
        batch = {
            log_source: date_filter(df, last_day) for log_source, df in lines.items()
        }
        archive.archive_lines(warehouse, batch, load_id)
    return archive.summarise_archive(warehouse, f"on-{last_day}")


def block_label_map(spark: SparkSession, folder: str) -> DataFrame:
    """Deduplicate labels by block, keeping the last record and flagging conflicts."""
    return Dataset(spark, folder).label_map()


def label_file_import(spark: SparkSession, folder: str) -> DataFrame:
    """Import label CSV files with differing headers into a common schema."""
    dataset = Dataset(spark, folder)
    imported = label_jobs.import_label_files(
        dataset.new_warehouse(), dataset.location("label_files")
    )
    return imported.drop("received_at")


def label_corrections_merge(spark: SparkSession, folder: str) -> DataFrame:
    """Apply label corrections to the stored labels and HDFS rows, and return the changes."""
    dataset = Dataset(spark, folder)
    warehouse = dataset.new_warehouse()
    ingest.load_hdfs(warehouse, dataset.lines(HDFS), dataset.labels())
    return label_jobs.apply_corrections(warehouse, dataset.location("label_files"))


def label_coverage(spark: SparkSession, folder: str) -> DataFrame:
    """Count blocks with valid, missing or invalid labels, and blocks absent from the log."""
    dataset = Dataset(spark, folder)
    counts = blocks.count_block_events(parsing.parse_hdfs(dataset.lines(HDFS)))
    return labels.compute_label_coverage(counts, dataset.label_map())
