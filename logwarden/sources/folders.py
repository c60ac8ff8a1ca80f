"""File system operations that Spark's readers and writers do not provide.

They use the Hadoop FileSystem API, so they work on any storage that the session can read.
"""

import json
import tempfile
import uuid
from collections.abc import Iterator, Mapping
from contextlib import contextmanager
from contextvars import ContextVar
from functools import cache

from pyspark import SparkContext
from pyspark.sql import SparkSession

SHARED_FOLDER_SETTING = "spark.checkpoint.dir"

_temp_folder: ContextVar[str | None] = ContextVar("short_lived_folder", default=None)


def _get_fs_and_path(spark: SparkSession | SparkContext, path: str):
    context = getattr(spark, "sparkContext", spark)
    hadoop_path = getattr(context._jvm, "org.apache.hadoop.fs.Path")(path)
    return hadoop_path.getFileSystem(context._jsc.hadoopConfiguration()), hadoop_path


def qualify_path(spark: SparkSession, path: str) -> str:
    """Return ``path`` as a fully qualified path, including its scheme."""
    fs, hadoop_path = _get_fs_and_path(spark, path)
    return fs.makeQualified(hadoop_path).toString()


def exists(spark: SparkSession, path: str) -> bool:
    """Return whether a file or folder exists at ``path``."""
    fs, hadoop_path = _get_fs_and_path(spark, path)
    return fs.exists(hadoop_path)


def make_folder(spark: SparkSession, path: str) -> None:
    """Create a folder and its parents if they do not exist."""
    fs, hadoop_path = _get_fs_and_path(spark, path)
    fs.mkdirs(hadoop_path)


def move(spark: SparkSession, path: str, to: str) -> None:
    """Rename a file or folder."""
    fs, hadoop_path = _get_fs_and_path(spark, path)
    if not fs.rename(hadoop_path, _get_fs_and_path(spark, to)[1]):
        raise OSError(f"could not move {path} to {to}")


@contextmanager
def work_folder(spark: SparkSession, parent: str) -> Iterator[str]:
    """Yield a new folder under ``parent``, deleted on success and kept for recovery on failure."""
    folder = f"{parent}/{uuid.uuid4().hex}"
    fs, hadoop_path = _get_fs_and_path(spark, folder)
    fs.mkdirs(hadoop_path)
    yield folder
    fs.delete(hadoop_path, True)


def list_children(spark: SparkSession, path: str) -> list[str]:
    """Return the entry names directly under ``path``, or an empty list if it does not exist."""
    fs, hadoop_path = _get_fs_and_path(spark, path)
    if not fs.exists(hadoop_path):
        return []
    return [status.getPath().getName() for status in fs.listStatus(hadoop_path)]


def size_in_bytes(spark: SparkSession, path: str) -> int:
    """Return the total size of the files under ``path``."""
    fs, hadoop_path = _get_fs_and_path(spark, path)
    return fs.getContentSummary(hadoop_path).getLength()


def read_json(spark: SparkSession, path: str) -> dict | None:
    """Read a small JSON file, or return None if it does not exist."""
    fs, hadoop_path = _get_fs_and_path(spark, path)
    if not fs.exists(hadoop_path):
        return None
    stream = fs.open(hadoop_path)
    try:
        return json.loads(bytes(stream.readAllBytes()))
    finally:
        stream.close()


def create_json(spark: SparkSession, path: str, content: Mapping) -> None:
    """Atomically create a small JSON file, failing if it already exists."""
    fs, temp_path = _get_fs_and_path(
        spark, f"{path.rpartition('/')[0]}/_{uuid.uuid4().hex}"
    )
    stream = fs.create(temp_path)
    try:
        stream.write(json.dumps(content).encode())
    finally:
        stream.close()
    target_path = _get_fs_and_path(spark, path)[1]
    if fs.exists(target_path) or not fs.rename(temp_path, target_path):
        raise OSError(f"could not create {path}; is another job writing there?")


def is_local_mode(spark: SparkSession) -> bool:
    """Return whether the session runs in local mode, with no separate executor processes."""
    return spark.sparkContext.master.partition("[")[0] == "local"


@cache
def _get_application_folder(context: SparkContext, shared_folder: str | None) -> str:
    if shared_folder is None:
        folder = "file:" + tempfile.mkdtemp(prefix="logwarden-")
    else:
        folder = f"{shared_folder.rstrip('/')}/logwarden-{uuid.uuid4().hex}"
    fs, hadoop_path = _get_fs_and_path(context, folder)
    fs.mkdirs(hadoop_path)
    fs.deleteOnExit(hadoop_path)
    return folder


def new_scratch_path(spark: SparkSession, purpose: str) -> str:
    """Return a new scratch path that is accessible to all executors and survives executor loss.

    The path is inside a per-application folder under ``spark.checkpoint.dir``. That folder is
    deleted when the application exits.
    """
    shared_folder = (
        spark.conf.get(SHARED_FOLDER_SETTING, None)
        or spark.sparkContext.getCheckpointDir()
    )
    if shared_folder is None and not is_local_mode(spark):
        raise ValueError(
            f"set {SHARED_FOLDER_SETTING} to a folder that all executors share"
        )
    parent = _temp_folder.get() or _get_application_folder(
        spark.sparkContext, shared_folder
    )
    return f"{parent}/{purpose}-{uuid.uuid4().hex[:12]}"


@contextmanager
def short_lived_scratch(spark: SparkSession) -> Iterator[None]:
    """Put scratch paths created in this context in a temporary folder that is deleted on exit.

    A streaming application runs indefinitely, so each micro-batch must clean up its own files.
    """
    folder = new_scratch_path(spark, "batch")
    fs, hadoop_path = _get_fs_and_path(spark, folder)
    fs.mkdirs(hadoop_path)
    token = _temp_folder.set(folder)
    try:
        yield
    finally:
        _temp_folder.reset(token)
        fs.delete(hadoop_path, True)
