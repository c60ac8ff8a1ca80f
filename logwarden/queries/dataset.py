"""Access to a folder of landing tables and the base models shared by most queries."""

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from logwarden.functions.rules import HDFS, LINUX, SSH
from logwarden.plans import blocks, candidates, labels, logins, staging
from logwarden.plans.parsing import parse_hdfs
from logwarden.sources.folders import new_scratch_path
from logwarden.sources.labels import read_labels
from logwarden.sources.lines import read_lines
from logwarden.sources.warehouse import Warehouse
from logwarden.streaming.runner import stream_lines

LINE_TABLES = {SSH: "ssh_lines", LINUX: "linux_lines", HDFS: "hdfs_lines"}


@dataclass(frozen=True)
class Dataset:
    """Lazy access to the tables in ``folder``."""

    spark: SparkSession
    folder: str

    def location(self, table: str) -> str:
        """Return the path of a landing table."""
        return f"{str(self.folder).rstrip('/')}/{table}.parquet"

    def log(self, log_source: str) -> str:
        """Return the path of a log source's raw lines."""
        return self.location(LINE_TABLES[log_source])

    def new_warehouse(self) -> Warehouse:
        """Create an empty warehouse in the shared scratch folder.

        In a persistent catalog, table names are prefixed to avoid colliding with production tables.
        """
        is_persistent_catalog = (
            self.spark.conf.get("spark.sql.catalogImplementation") != "in-memory"
        )
        root = new_scratch_path(self.spark, "warehouse")
        return Warehouse(
            self.spark, root, prefix="scratch_" if is_persistent_catalog else ""
        )

    def lines(self, log_source: str) -> DataFrame:
        """Read the raw lines of a log source."""
        return read_lines(self.spark, self.log(log_source))

    def all_lines(self) -> dict[str, DataFrame]:
        """Read the raw lines of all three logs, keyed by log source."""
        return {log_source: self.lines(log_source) for log_source in LINE_TABLES}

    def stream(self, log_source: str) -> DataFrame:
        """Read the raw lines of a log source as a stream."""
        return stream_lines(self.spark, self.log(log_source))

    def labels(self) -> DataFrame:
        """Read the block label records."""
        return read_labels(self.spark, self.location("block_labels"))

    def label_map(self) -> DataFrame:
        """Return the labels deduplicated to one per block."""
        return labels.label_map(self.labels())

    def staged(self) -> DataFrame:
        """Return the staged SSH and Linux lines."""
        return staging.stage_syslogs(self.lines(SSH), self.lines(LINUX))

    def syslog_events(self) -> DataFrame:
        """Return the combined SSH and Linux events."""
        return staging.syslog_events(self.staged())

    def events(self, log_source: str) -> DataFrame:
        """Return the parsed events of a log source."""
        return staging.parse_events(self.lines(log_source), log_source)

    def attempts(self) -> DataFrame:
        """Return the SSH login attempts."""
        return logins.login_attempts(self.events(SSH))

    def mart(self) -> DataFrame:
        """Build the source mart."""
        return candidates.anomaly_candidates(self.staged())

    def blocks(self) -> DataFrame:
        """Build the labelled block summary."""
        counts = blocks.count_block_events(parse_hdfs(self.lines(HDFS)))
        return blocks.label_blocks(counts, self.label_map())
