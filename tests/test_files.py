"""Tests for reading log and label files. All contents, including corrupt data, are synthetic."""

import csv
import io
import random
import re
from collections import Counter

import pytest

from logwarden.functions.text import WHITESPACE
from logwarden.jobs.labels import import_label_files
from logwarden.plans.labels import label_map
from logwarden.plans.parsing import LAYOUTS, extract_file_lines
from logwarden.sources import tables
from logwarden.sources.files import read_log_files
from logwarden.sources.labels import read_labels
from logwarden.sources.lines import read_lines
from tests.support import (
    timestamp_at,
    run_sql_query,
    add_row_ids,
    read_table,
    to_records,
    settings,
    to_sorted_tuples,
    write_folder,
)


def read_distinct_files(folder, table):
    return {file["file_id"]: file for file in read_table(folder, table)}.values()


def reference_log_lines(folder):
    for file in read_distinct_files(folder, "log_files"):
        text = (file["file_bytes"] or b"").decode(errors="ignore")
        layout = LAYOUTS.get(file["log_source"])
        for line_no, line in enumerate(io.StringIO(text, newline=None), 1):
            line = line.strip(WHITESPACE)
            is_parsed = bool(layout and re.fullmatch(layout.pattern, line, re.ASCII))
            yield file["file_id"], line_no, file["log_source"], line, is_parsed


def reference_label_rows(folder):
    """Yield the rows of all label files in the order they are applied."""
    files = read_distinct_files(folder, "label_files")
    for file in sorted(files, key=lambda file: (file["received_at"], file["file_id"])):
        text = (file["csv_text"] or "").removeprefix("\ufeff").lstrip("\r\n")
        reader = csv.DictReader(io.StringIO(text, newline=""))
        for block_col, label_col in (("BlockId", "Label"), ("block_id", "label")):
            if {block_col, label_col} <= set(reader.fieldnames or ()):
                for row_no, row in enumerate(reader, 1):
                    yield file["file_id"], row_no, row[block_col] or None, row[
                        label_col
                    ] or None
                break


@pytest.fixture(params=["sample", "odd"])
def folder(request):
    return request.getfixturevalue(request.param)


def test_log_file_decoding_and_line_splitting_match_python(result, folder):
    assert Counter(to_sorted_tuples(result("log_file_lines", folder))) == Counter(
        reference_log_lines(folder)
    )


def test_random_byte_decoding_matches_python(result, tmp_path):
    rng = random.Random(3)
    alphabet = b"a \r\n\x80\x8f\x90\x9f\xa0\xbf\xc0\xc2\xe0\xe2\xed\xef\xf0\xf4\xf5\xff"
    contents = (
        bytes(rng.choices(alphabet, k=rng.randint(0, 60))) for _ in range(2_000)
    )
    folder = write_folder(
        tmp_path,
        log_files=add_row_ids(("f", timestamp_at(0), "SSH", c) for c in contents),
    )
    assert Counter(to_sorted_tuples(result("log_file_lines", folder))) == Counter(
        reference_log_lines(folder)
    )


def test_label_file_parsing_matches_csv_module(result, folder):
    rows = to_sorted_tuples(result("label_file_import", folder))
    assert Counter(rows) == Counter(reference_label_rows(folder))


def test_corrections_apply_in_arrival_order(result, folder):
    old_labels = {
        row["block_id"]: row["label"]
        for row in to_records(run_sql_query("block_label_map", folder))
    }
    new_labels = old_labels | {
        block_id: label
        for *_, block_id, label in reference_label_rows(folder)
        if block_id
    }
    log_row_counts = Counter(
        run_sql_query("hdfs_ingest", folder)["block_id"].to_pylist()
    )

    def build_expected_row(block_id, label):
        old_label = old_labels.get(block_id)
        action = (
            "INSERTED"
            if block_id not in old_labels
            else "UNCHANGED" if old_label == label else "UPDATED"
        )
        flag_changed = (old_label == "Anomaly") != (label == "Anomaly")
        return (
            block_id,
            label,
            old_label,
            action,
            label == "Anomaly",
            log_row_counts[block_id] * flag_changed,
        )

    expected = Counter(
        build_expected_row(block_id, label) for block_id, label in new_labels.items()
    )
    assert (
        Counter(to_sorted_tuples(result("label_corrections_merge", folder))) == expected
    )


def test_read_lines_drops_only_invalid_bytes(spark, tmp_path):
    (tmp_path / "ssh.log").write_bytes(b"a\xff\xfeb\r\n\xef\xbf\xbd\rlast")
    lines = to_records(read_lines(spark, str(tmp_path / "ssh.log")).orderBy("line_id"))
    assert [line["raw_line"] for line in lines] == ["ab", "\ufffd", "last"]


def test_read_lines_supports_catalog_tables(spark, odd):
    landed_df = read_lines(spark, f"{odd}/ssh_lines.parquet")
    landed_df.createOrReplaceTempView("landed_ssh")
    assert read_lines(spark, "table:landed_ssh").count() == landed_df.count()


def test_log_source_is_inferred_from_file_path(spark, tmp_path):
    (tmp_path / "ssh").mkdir()
    (tmp_path / "ssh" / "auth.log.1").write_bytes(b"Jan 1 00:00:00 h sshd[1]: h\xffi\n")
    (tmp_path / "HDFS_old.log").write_bytes(b"\x00\xff\xfe")
    (tmp_path / "notes.txt").write_bytes(b"hello")
    lines_df = extract_file_lines(read_log_files(spark, str(tmp_path))).drop(
        "file_id", "line_no"
    )
    assert set(to_sorted_tuples(lines_df)) == {
        ("SSH", "Jan 1 00:00:00 h sshd[1]: hi", True),
        ("HDFS", "\x00", False),
        (None, "hello", False),
    }


@pytest.mark.usefixtures("as_if_large")
def test_line_numbers_are_consecutive_across_file_splits(spark, tmp_path):
    rng = random.Random(4)
    content = bytes(rng.choices(b"abc \r\n\xc3\xa9\xff", k=20_000)) + b"end"
    (tmp_path / "large.log").write_bytes(content)
    (tmp_path / "small.log").write_bytes(b"only line")
    with settings(spark, {"spark.sql.files.maxPartitionBytes": 1_000}):
        lines_df = extract_file_lines(
            read_log_files(spark, str(tmp_path), split_above=100)
        )
        actual = Counter(to_sorted_tuples(lines_df.select("line_no", "line_text")))
    decoded = io.StringIO(content.decode(errors="ignore"), newline=None)
    assert actual == Counter([(1, "only line"), *enumerate(map(str.strip, decoded), 1)])


def test_label_files_with_unknown_header_are_reported(warehouse, tmp_path):
    label_dir = tmp_path / "files"
    label_dir.mkdir()
    (label_dir / "good.csv").write_text("label,block_id\nAnomaly,blk_1\n")
    (label_dir / "other.csv").write_text("id,verdict\nblk_2,Anomaly\n")
    imported_df = import_label_files(warehouse, str(label_dir))
    assert to_sorted_tuples(imported_df.select("block_id", "label")) == [
        ("blk_1", "Anomaly")
    ]
    rejected_df = warehouse.read(tables.UNUSABLE_LABEL_FILES).select("reason", "header")
    assert to_sorted_tuples(rejected_df) == [("UNKNOWN_HEADER", ["id", "verdict"])]


@pytest.mark.parametrize(
    ("text", "expected"),
    [
        ("BlockId,Label\nblk_1,Anomaly\nblk_1,Normal\n", [("blk_1", "Normal")]),
        ("\ufefflabel,block_id\r\nAnomaly,blk_1\r\n,blk_1\r\n", [("blk_1", None)]),
        (
            "block_id,label,BlockId,Label\nblk_1,Normal,blk_2,Anomaly\n",
            [("blk_2", "Anomaly")],
        ),
        ("BLOCKID,LABEL\nblk_1,Anomaly\n", []),
        ("", []),
    ],
)
def test_read_labels_supports_csv(spark, tmp_path, text, expected):
    (tmp_path / "labels.csv").write_bytes(text.encode())
    labels_df = label_map(read_labels(spark, str(tmp_path / "labels.csv")))
    assert to_sorted_tuples(labels_df.select("block_id", "label")) == expected


def test_label_map_keeps_last_label_across_file_splits(spark, tmp_path):
    csv_body = "".join(f"blk_{i % 7},{i}\n" for i in range(2_100))
    (tmp_path / "labels.csv").write_text("BlockId,Label\n" + csv_body)
    with settings(spark, {"spark.sql.files.maxPartitionBytes": 1_000}):
        labels_df = label_map(read_labels(spark, str(tmp_path / "labels.csv")))
        actual = to_sorted_tuples(labels_df.select("block_id", "label"))
    assert actual == [(f"blk_{i}", str(2_093 + i)) for i in range(7)]
