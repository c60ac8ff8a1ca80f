"""The jobs as commands that a scheduler can call. A job that fails ends with a non-zero status."""

import argparse
import inspect
import json
import logging
from collections.abc import Callable, Sequence
from datetime import date

from pyspark.sql import DataFrame, SparkSession

from logwarden.functions.rules import HDFS, LINUX, SSH
from logwarden.jobs import archive, detection, ingest, labels, marts, models, publishing
from logwarden.plans.sketches import estimate_cumulative_attackers
from logwarden.queries import blocks, clusters, hosts, loading, logins, sources, streams
from logwarden.sources import tables
from logwarden.sources.database import Database
from logwarden.sources.lines import read_lines
from logwarden.sources.warehouse import Warehouse
from logwarden.streaming import alerts
from logwarden.streaming import ingest as live_ingest
from logwarden.streaming import marts as live_marts
from logwarden.streaming.backfill import backfill
from logwarden.streaming.runner import stream_lines

Arguments = argparse.Namespace

QUERIES = {
    name: function
    for module in (loading, sources, logins, hosts, blocks, clusters, streams)
    for name, function in inspect.getmembers(module, inspect.isfunction)
    if function.__module__ == module.__name__ and not name.startswith("_")
}

# Each streaming job with the options that name its inputs.
_STREAMING_JOBS = {
    "syslog": (live_ingest.ingest_syslog, ["ssh", "linux"]),
    "distinct-lines": (live_ingest.deduplicate_ssh, ["ssh"]),
    "candidates": (live_marts.maintain_candidates, ["ssh", "linux"]),
    "blocks": (live_marts.maintain_blocks, ["hdfs", "labels"]),
    "scores": (live_marts.score_sources, ["ssh", "linux"]),
    "bursts": (alerts.alert_on_bursts, ["ssh", "linux"]),
    "logins": (alerts.alert_on_logins, ["ssh", "linux"]),
    "stalled-writes": (alerts.alert_on_stalled_writes, ["hdfs"]),
}
# These need their lines in order of arrival.
_BACKFILL_JOBS = ("distinct-lines", "bursts", "logins", "stalled-writes")
_TRIGGER_INTERVAL_HELP = "such as '1 minute'; default: catch up and stop"

_INPUT_HELP = {
    "ssh": "the SSH log",
    "linux": "the Linux log",
    "hdfs": "the HDFS log",
    "labels": "the list of block labels",
    "files": "the label corrections",
}


def _get_log_paths(args: Arguments) -> dict[str, str]:
    return {SSH: args.ssh, LINUX: args.linux, HDFS: args.hdfs}


def load_syslog(warehouse: Warehouse, args: Arguments) -> DataFrame:
    """Replace the raw SSH and Linux tables."""
    return ingest.load_syslogs(warehouse, args.ssh, args.linux)


def load_hdfs(warehouse: Warehouse, args: Arguments) -> DataFrame:
    """Replace the raw HDFS table and the block labels."""
    return ingest.load_and_validate_hdfs(warehouse, args.hdfs, args.labels)


def refresh_ssh(warehouse: Warehouse, args: Arguments) -> None:
    """Refill the raw SSH table from the current log, keeping its schema."""
    ingest.refresh_ssh(warehouse, args.ssh)


def refresh_ssh_database(warehouse: Warehouse, args: Arguments) -> None:
    """Empty and refill the SSH table of the database, keeping its views and grants."""
    lines = read_lines(warehouse.spark, args.ssh)
    database = Database.from_settings(warehouse.spark)
    publishing.refresh_ssh_table(lines, database, args.to)


def quarantine(warehouse: Warehouse, args: Arguments) -> None:
    """Store the lines that the parsers drop."""
    ingest.quarantine(warehouse, _get_log_paths(args))


def archive_logs(warehouse: Warehouse, args: Arguments) -> None:
    """Add one delivery of all three logs to the archive."""
    archive.archive_lines(warehouse, _get_log_paths(args), args.load_id)


def correct_labels(warehouse: Warehouse, args: Arguments) -> DataFrame:
    """Apply later label files to the stored labels and HDFS rows."""
    return (
        labels.apply_corrections(warehouse, args.files).groupBy("merge_action").count()
    )


def build_mart(warehouse: Warehouse, _args: Arguments) -> None:
    """Publish the staging views over the raw tables and rebuild the source mart."""
    marts.build_candidates(
        warehouse, *(ingest.publish_staging(warehouse, s) for s in (SSH, LINUX))
    )


def merge_day(warehouse: Warehouse, args: Arguments) -> None:
    """Merge one finished day into the daily mart; the first run also builds the days before."""
    if warehouse.snapshot(tables.DAILY_CANDIDATES) is None:
        marts.init_daily_candidates(warehouse, args.ssh, args.linux, before=args.day)
    marts.merge_day(warehouse, args.ssh, args.linux, args.day)


def merge_sketches(warehouse: Warehouse, args: Arguments) -> DataFrame:
    """Merge one finished day into the attacker sketches, and show the attackers so far."""
    return estimate_cumulative_attackers(
        marts.merge_daily_sketches(warehouse, args.ssh, args.linux, args.day)
    )


def cluster_sources(warehouse: Warehouse, _args: Arguments) -> None:
    """Cluster the stored source mart."""
    models.cluster_sources(warehouse)


def cluster_blocks(warehouse: Warehouse, _args: Arguments) -> None:
    """Cluster the blocks of the raw HDFS table."""
    models.cluster_blocks(warehouse)


def refit_sources(warehouse: Warehouse, args: Arguments) -> None:
    """Cluster the stored source mart from earlier centres, which keep their identity."""
    models.refit_sources(warehouse, warehouse.read(tables.CANDIDATES), args.start)


def train_classifier(warehouse: Warehouse, args: Arguments) -> None:
    """Train the block classifier, test it on the latest week and score all blocks."""
    models.train_classifier(warehouse, args.hdfs, args.labels)


def classify_blocks(warehouse: Warehouse, args: Arguments) -> None:
    """Score the blocks of an unlabelled log with the stored classifier."""
    models.classify_blocks(warehouse, args.hdfs)


def detect_sources(warehouse: Warehouse, args: Arguments) -> None:
    """Run both syslogs from raw text to stored source clusters."""
    detection.detect_source_anomalies(warehouse, args.ssh, args.linux)


def detect_blocks(warehouse: Warehouse, args: Arguments) -> None:
    """Run the HDFS log from raw text to stored block clusters."""
    detection.detect_block_anomalies(warehouse, args.hdfs, args.labels)


def prepare_scoring(warehouse: Warehouse, args: Arguments) -> None:
    """Fit the model for `stream scores` on earlier lines."""
    live_marts.prepare_scoring(warehouse, args.ssh, args.linux)


def stream(warehouse: Warehouse, args: Arguments) -> None:
    """Run a streaming job on folders of Parquet lines or, given as text:FOLDER, of log text."""
    start_job, inputs = _STREAMING_JOBS[args.job]
    paths = [getattr(args, name) for name in inputs if name != "labels"]
    options = {
        name: value
        for name, value in vars(args).items()
        if name in ("labels", "fan_out")
    }
    if getattr(args, "backfill", False):
        backfill(warehouse, start_job, paths, **options)
        return
    lines = (stream_lines(warehouse.spark, path) for path in paths)
    start_job(warehouse, *lines, interval=args.every, **options).awaitTermination()


def watch_folders(warehouse: Warehouse, args: Arguments) -> None:
    """Load each log text file that lands in the three folders into typed rows."""
    live_ingest.ingest_log_folders(
        warehouse, _get_log_paths(args), args.every
    ).awaitTermination()


def close_stalled_writes(warehouse: Warehouse, args: Arguments) -> DataFrame:
    """After `stream stalled-writes` on a log that has ended, judge the blocks still waiting."""
    return alerts.finalize_stalled_writes(warehouse, args.hdfs)


def query(warehouse: Warehouse, args: Arguments) -> DataFrame:
    """Run a named analysis on a folder of landed tables, and store it as reports.NAME."""
    warehouse.replace(
        f"reports.{args.name}", QUERIES[args.name](warehouse.spark, args.tables)
    )
    return warehouse.read(f"reports.{args.name}")


def publish(warehouse: Warehouse, args: Arguments) -> None:
    """Copy a table to the database named by spark.logwarden.jdbc.url, .user and .password."""
    database = Database.from_settings(warehouse.spark)
    publishing.publish(
        warehouse.read(args.table), database, args.to or args.table, args.keep_table
    )


def fetch(warehouse: Warehouse, args: Arguments) -> None:
    """Replace a table by one from that database, or by a subquery that the database runs."""
    database = Database.from_settings(warehouse.spark)
    rows = database.read(warehouse.spark, args.source or args.table, args.split)
    warehouse.replace(args.table, rows, verify=True)


def show(warehouse: Warehouse, args: Arguments) -> DataFrame:
    """Print the first rows of a table."""
    return warehouse.read(args.table)


def superseded(warehouse: Warehouse, args: Arguments) -> None:
    """Print the folders of a table's earlier states, which no job reads any more."""
    for path in warehouse.superseded(args.table):
        print(path)


def _add_command(commands, name: str, job: Callable, inputs: Sequence[str]):
    summary = inspect.getdoc(job).splitlines()[0]
    parser = commands.add_parser(name, help=summary, description=summary)
    for option in inputs:
        parser.add_argument(
            f"--{option}", required=True, metavar="INPUT", help=_INPUT_HELP[option]
        )
    return parser


def build_parser() -> argparse.ArgumentParser:
    """The parser for all commands. Each leaves its function in ``run``."""
    parser = argparse.ArgumentParser(
        prog="logwarden",
        description="Security and reliability analytics over SSH, Linux and HDFS logs.",
        epilog="An INPUT is a path of plain files, PATH.parquet, parquet:PATH or table:NAME.",
    )
    parser.add_argument(
        "--warehouse", required=True, help="the folder that holds all results"
    )
    parser.add_argument(
        "--run-id", help="give a stopped detection run's id again to resume it"
    )
    parser.add_argument(
        "--prefix", default="", help="goes before the layer names in the catalog"
    )
    commands = parser.add_subparsers(required=True, metavar="COMMAND")

    def command(run: Callable, *inputs: str) -> argparse.ArgumentParser:
        added = _add_command(commands, run.__name__.replace("_", "-"), run, inputs)
        added.set_defaults(run=run)
        return added

    command(detect_sources, "ssh", "linux")
    command(detect_blocks, "hdfs", "labels")
    command(load_syslog, "ssh", "linux")
    command(load_hdfs, "hdfs", "labels")
    command(refresh_ssh, "ssh")
    command(refresh_ssh_database, "ssh").add_argument(
        "--to", default=tables.RAW_SYSLOG[SSH], help="the name in the database"
    )
    command(quarantine, "ssh", "linux", "hdfs")
    command(archive_logs, "ssh", "linux", "hdfs").add_argument(
        "--load-id",
        required=True,
        help="names the delivery, which is archived only once",
    )
    command(correct_labels, "files")
    command(build_mart)
    for daily in (merge_day, merge_sketches):
        command(daily, "ssh", "linux").add_argument(
            "--day",
            required=True,
            type=date.fromisoformat,
            help="the day of arrival, YYYY-MM-DD",
        )
    command(cluster_sources)
    command(cluster_blocks)
    command(refit_sources).add_argument(
        "--start",
        type=json.loads,
        help="standardised centres as JSON; default: the last ones",
    )
    command(train_classifier, "hdfs", "labels")
    command(classify_blocks, "hdfs")
    command(prepare_scoring, "ssh", "linux")

    jobs = command(stream).add_subparsers(dest="job", required=True, metavar="JOB")
    for name, (start_job, inputs) in _STREAMING_JOBS.items():
        job = _add_command(jobs, name, start_job, inputs)
        if name == "logins":
            job.add_argument(
                "--fan-out", type=int, help="tasks per busy address; fixed once set"
            )
        pace = job.add_mutually_exclusive_group()
        pace.add_argument("--every", help=_TRIGGER_INTERVAL_HELP)
        if name in _BACKFILL_JOBS:
            pace.add_argument(
                "--backfill", action="store_true", help="the files are in any order"
            )
    command(close_stalled_writes, "hdfs")
    command(watch_folders, "ssh", "linux", "hdfs").add_argument(
        "--every", help=_TRIGGER_INTERVAL_HELP
    )

    analyses = command(query).add_subparsers(dest="name", required=True, metavar="NAME")
    for name, analysis in QUERIES.items():
        _add_command(analyses, name, analysis, ()).add_argument(
            "--tables",
            required=True,
            help="the folder with ssh_lines.parquet and the others",
        )

    publisher = command(publish)
    publisher.add_argument("--to", help="the name in the database; default: the same")
    publisher.add_argument(
        "--keep-table",
        action="store_true",
        help="empty the table instead of dropping it",
    )
    fetcher = command(fetch)
    fetcher.add_argument(
        "--source", help="a name, or '(SELECT ...) alias'; default: the same"
    )
    fetcher.add_argument(
        "--split",
        nargs=3,
        metavar=("COLUMN", "LOWEST", "HIGHEST"),
        help="read ranges of this integer column over separate connections",
    )
    for reader in (publisher, fetcher, command(show), command(superseded)):
        reader.add_argument("table", help="a warehouse table, as layer.table")
    return parser


def main(argv: Sequence[str] | None = None) -> None:
    """Run one command in the session that ``spark-submit`` or Spark's defaults set up."""
    args = build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(name)s: %(message)s")
    logging.getLogger("logwarden").setLevel(logging.INFO)
    spark = SparkSession.builder.appName(f"logwarden {args.run.__name__}").getOrCreate()
    result = args.run(Warehouse(spark, args.warehouse, args.run_id, args.prefix), args)
    if result is not None:
        result.show(truncate=80)
