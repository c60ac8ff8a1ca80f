"""Shared test helpers for building inputs, running DuckDB queries and comparing rows."""

import math
import os
from contextlib import contextmanager
from datetime import datetime, timedelta
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame

from logwarden.queries import sql
from logwarden.sources import folders

_FILE_FIELDS = [
    ("file_id", pa.int64()),
    ("file_name", pa.string()),
    ("received_at", pa.timestamp("us")),
]
_LINE_SCHEMA = pa.schema(
    [
        ("line_id", pa.int64()),
        ("sender_ip", pa.string()),
        ("received_at", pa.timestamp("us")),
        ("raw_line", pa.string()),
    ]
)
SCHEMAS = {
    "ssh_lines": _LINE_SCHEMA,
    "linux_lines": _LINE_SCHEMA,
    "hdfs_lines": _LINE_SCHEMA,
    "block_labels": pa.schema(
        [("label_no", pa.int64()), ("block_id", pa.string()), ("label", pa.string())]
    ),
    "label_files": pa.schema([*_FILE_FIELDS, ("csv_text", pa.string())]),
    "log_files": pa.schema(
        [*_FILE_FIELDS, ("log_source", pa.string()), ("file_bytes", pa.binary())]
    ),
}

START_TIME = datetime(2025, 1, 10, 12)


def get_sample_folder(scale: str) -> str:
    """Return the sample data folder for a scale factor, such as ``sf0.01``."""
    return str(Path(os.environ["TEST_DATA_DIR"]) / scale)


def timestamp_at(seconds: float) -> datetime:
    """Return ``START_TIME`` offset by ``seconds``."""
    return START_TIME + timedelta(seconds=seconds)


def make_syslog_line(
    time, message, host="gate", process="sshd", pid=7, sender="10.0.0.1", delay=1.0
):
    """Build a landed syslog row without an ID, received ``delay`` seconds after ``time``."""
    raw_line = (
        f"{time:%b} {time.day:2} {time:%H:%M:%S} {host} {process}[{pid}]: {message}"
    )
    return sender, time + timedelta(seconds=delay), raw_line


def make_hdfs_line(time, message, level="INFO", sender="10.0.1.1", delay=1.0):
    """Build a landed HDFS row without an ID, received ``delay`` seconds after ``time``."""
    raw_line = f"{time:%y%m%d %H%M%S} 7 {level} fs.Node: {message}"
    return sender, time + timedelta(seconds=delay), raw_line


def add_row_ids(rows, first: int = 1) -> list[tuple]:
    """Prepend a sequential ID to each row, starting at ``first``."""
    return [(row_id, *row) for row_id, row in enumerate(rows, first)]


def write_table(path, table: str, rows) -> str:
    """Write rows to a single Parquet file using the landed table's schema."""
    schema = SCHEMAS[table]
    Path(path).parent.mkdir(parents=True, exist_ok=True)
    records = [dict(zip(schema.names, row, strict=True)) for row in rows]
    pq.write_table(pa.Table.from_pylist(records, schema), path)
    return str(path)


def write_folder(folder, **tables) -> str:
    """Write all landed tables to ``folder``; omitted tables are written empty."""
    for table in SCHEMAS:
        write_table(Path(folder) / f"{table}.parquet", table, tables.get(table, []))
    return str(folder)


def read_table(folder: str, table: str) -> list[dict]:
    """Read a landed table as a list of dictionaries."""
    return pq.read_table(Path(folder) / f"{table}.parquet").to_pylist()


@contextmanager
def settings(spark, values: dict):
    """Temporarily set Spark session config values, unsetting them on exit."""
    for key, value in values.items():
        spark.conf.set(key, value)
    try:
        yield
    finally:
        for key in values:
            spark.conf.unset(key)


class SimulatedCrash(RuntimeError):
    """Raised to simulate the job being killed."""


@contextmanager
def stopping_at(monkeypatch, owner, function: str, when=lambda *args: True):
    """Patch a function to raise :class:`SimulatedCrash` if ``when(*args)`` is true."""
    original = getattr(owner, function)

    def maybe_crash(*args, **kwargs):
        if when(*args):
            raise SimulatedCrash(function)
        return original(*args, **kwargs)

    with monkeypatch.context() as patch:
        patch.setattr(owner, function, maybe_crash)
        yield


def crash_before_commit(monkeypatch):
    """Simulate a crash after a load writes its rows but before it commits."""
    return stopping_at(
        monkeypatch, folders, "create_json", lambda _, path, __: "receipts" in path
    )


def connect_duckdb(folder: str) -> duckdb.DuckDBPyConnection:
    """Open a DuckDB connection with the landed tables in ``folder`` registered as views."""
    connection = duckdb.connect()
    for table in SCHEMAS:
        path = Path(folder) / f"{table}.parquet"
        files = path / "*.parquet" if path.is_dir() else path
        connection.sql(f"CREATE VIEW {table} AS SELECT * FROM read_parquet('{files}')")
    return connection


def run_sql_query(name: str, folder: str) -> pa.Table:
    """Run the named SQL query in DuckDB against the tables in ``folder``."""
    return connect_duckdb(folder).sql(sql.build_statement(name)).to_arrow_table()


def to_records(data: DataFrame | pa.Table) -> list[dict]:
    """Return rows as dictionaries, using Arrow to avoid local time zone conversion."""
    return (data.toArrow() if isinstance(data, DataFrame) else data).to_pylist()


def to_sorted_tuples(data: DataFrame | pa.Table) -> list[tuple]:
    """Return rows as tuples in a deterministic order."""
    return sorted(
        (tuple(record.values()) for record in to_records(data)), key=_sort_key
    )


def _sort_key(row: tuple) -> tuple:
    non_floats = [
        (value is not None, value) for value in row if not isinstance(value, float)
    ]
    return [repr(value) for value in non_floats], [
        value for value in row if isinstance(value, float)
    ]


def _values_equal(left, right) -> bool:
    if isinstance(left, float) and isinstance(right, float):
        return math.isclose(left, right, rel_tol=1e-9, abs_tol=1e-9)
    return type(left) is type(right) and left == right


def assert_same_rows(
    actual: DataFrame | pa.Table, expected: DataFrame | pa.Table
) -> None:
    """Assert that both inputs have the same columns and rows, ignoring row order."""
    actual, expected = (
        t.toArrow() if isinstance(t, DataFrame) else t for t in (actual, expected)
    )
    assert actual.column_names == expected.column_names
    assert (
        actual.num_rows == expected.num_rows
    ), f"{actual.num_rows} != {expected.num_rows} rows"
    for left, right in zip(to_sorted_tuples(actual), to_sorted_tuples(expected)):
        assert all(map(_values_equal, left, right)), f"{left} != {right}"
