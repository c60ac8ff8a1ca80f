"""End-to-end CLI tests, from input files to stored tables, using synthetic logs."""

import pytest

from logwarden.cli import main
from logwarden.sources import tables
from tests.support import (
    assert_same_rows,
    timestamp_at,
    run_sql_query,
    make_hdfs_line,
    settings,
    make_syslog_line,
    to_sorted_tuples,
)


@pytest.fixture
def run(warehouse):
    return lambda *args: main(["--warehouse", warehouse.root, *map(str, args)])


def write_log(path, lines):
    path.write_text("".join(f"{text}\n" for *_, text in lines) + "not a log line\n")
    return path


def test_sources_are_detected_from_text_files(spark, run, warehouse, tmp_path):
    def make_failed_logins(ip, count):
        return [
            make_syslog_line(
                timestamp_at(0), f"Failed password for root from {ip} port 22"
            )
        ] * count

    ssh = write_log(
        tmp_path / "ssh.log",
        make_failed_logins("192.0.2.1", 200) + make_failed_logins("192.0.2.2", 30),
    )
    linux = write_log(
        tmp_path / "linux.log",
        [make_syslog_line(timestamp_at(0), "call from 192.0.2.3")],
    )
    run("detect-sources", "--ssh", ssh, "--linux", linux)
    clusters_df = warehouse.read(tables.SOURCE_CLUSTERS)
    assert to_sorted_tuples(
        clusters_df.select("source_ip", "risk_level", "anomaly_label")
    ) == [
        ("192.0.2.1", "CRITICAL", "CRITIQUE"),
        ("192.0.2.2", "HIGH", "SUSPECT"),
        ("192.0.2.3", "LOW", "NORMAL"),
    ]

    run("refit-sources", "--start", "[[0, 0, -1], [0, 0, 1], [1, 1, 1]]")
    run("refit-sources")
    columns = ("source_ip", "anomaly_label")
    refitted_df = warehouse.read(tables.WARM_SOURCE_CLUSTERS)
    assert_same_rows(refitted_df.select(*columns), clusters_df.select(*columns))

    url = "jdbc:derby:memory:dashboards;create=true"
    with settings(spark, {"spark.logwarden.jdbc.url": url}):
        run("publish", tables.SOURCE_CLUSTERS)
        run("publish", tables.SOURCE_CLUSTERS, "--keep-table")
        partition_args = ("--split", "cluster_id", 0, 3)
        run("fetch", "ml.fetched", "--source", tables.SOURCE_CLUSTERS, *partition_args)
    assert_same_rows(warehouse.read("ml.fetched"), clusters_df)
    assert_same_rows(spark.read.jdbc(url, tables.SOURCE_CLUSTERS), clusters_df)


def test_blocks_are_detected_from_text_and_csv_files(run, tmp_path, capsys):
    blocks = ["blk_1"] + ["blk_2"] * 9 + ["blk_-3"] * 2
    log = write_log(
        tmp_path / "hdfs.log",
        [make_hdfs_line(timestamp_at(0), f"Served {b}") for b in blocks],
    )
    (tmp_path / "labels.csv").write_text(
        "BlockId,Label\nblk_1,Normal\nblk_-3,Anomaly\n"
    )
    run("detect-blocks", "--hdfs", log, "--labels", tmp_path / "labels.csv")
    run("show", tables.BLOCK_CLUSTERS)
    rows = (
        line.replace(" ", "").split("|")
        for line in capsys.readouterr().out.splitlines()
    )
    labels_by_block = {
        row[1]: row[-3] for row in rows if len(row) > 1 and row[1].startswith("blk_")
    }
    assert labels_by_block == {
        "blk_1": "NORMAL",
        "blk_2": "SUSPECT",
        "blk_-3": "CRITIQUE",
    }


def test_named_query_is_stored_as_report(run, warehouse, odd):
    run("query", "kernel_faults", "--tables", odd)
    assert_same_rows(
        warehouse.read("reports.kernel_faults"), run_sql_query("kernel_faults", odd)
    )


def test_stream_processes_available_data_and_terminates(run, warehouse, odd):
    lines_path = f"{odd}/hdfs_lines.parquet"
    labels_path = f"{odd}/block_labels.parquet"
    run("stream", "blocks", "--hdfs", lines_path, "--labels", labels_path)
    assert_same_rows(
        warehouse.read(tables.LIVE_BLOCKS), run_sql_query("block_aggregate", odd)
    )


def test_missing_required_input_is_rejected(run, capsys):
    with pytest.raises(SystemExit):
        run("detect-sources", "--ssh", "ssh.log")
    assert "--linux" in capsys.readouterr().err


def test_streams_read_text_log_folders(spark, run, warehouse, tmp_path):
    log_dirs = {name: tmp_path / name for name in ("ssh", "linux", "hdfs")}
    for folder in log_dirs.values():
        folder.mkdir()
    write_log(
        log_dirs["hdfs"] / "node.log", [make_hdfs_line(timestamp_at(0), "Served blk_1")]
    )
    for day in (1, 2):
        write_log(
            log_dirs["ssh"] / f"auth.{day}",
            [make_syslog_line(timestamp_at(0), "Invalid user a")],
        )
        run(
            "watch-folders",
            *(f"--{name}={folder}" for name, folder in log_dirs.items()),
        )
    spark.catalog.refreshTable(tables.LIVE_FILE_LINES)
    stored_df = spark.table(tables.LIVE_FILE_LINES).select(
        "log_source", "line_no", "block_id"
    )
    assert to_sorted_tuples(stored_df) == [
        ("HDFS", 1, "blk_1"),
        ("SSH", 1, None),
        ("SSH", 1, None),
    ]

    run(
        "stream",
        "syslog",
        *(f"--{name}=text:{log_dirs[name]}" for name in ("ssh", "linux")),
    )
    spark.catalog.refreshTable(tables.LIVE_SYSLOG)
    outcome_counts = spark.table(tables.LIVE_SYSLOG).groupBy("outcome").count()
    assert to_sorted_tuples(outcome_counts) == [("quarantine", 2), ("staged", 2)]


@pytest.mark.parametrize("command", ["merge-day", "merge-sketches"])
def test_day_filter_is_rejected_for_plain_text_input(run, tmp_path, command):
    log = write_log(tmp_path / "growing.log", [])
    with pytest.raises(ValueError, match="plain text"):
        run(command, "--ssh", log, "--linux", log, "--day", "2025-01-10")


def test_login_alert_fan_out_cannot_change_on_restart(run, warehouse, odd):
    log_args = (
        "--ssh",
        f"{odd}/ssh_lines.parquet",
        "--linux",
        f"{odd}/linux_lines.parquet",
    )
    run("stream", "logins", *log_args, "--backfill", "--fan-out", 5)
    assert_same_rows(
        warehouse.read(tables.LIVE_LOGIN_ALERTS),
        run_sql_query("stream_login_alerts", odd),
    )
    with pytest.raises(ValueError, match="fan-out of 5"):
        run("stream", "logins", *log_args, "--fan-out", 6)
