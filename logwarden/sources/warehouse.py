"""Parquet tables under one root folder, named ``layer.table`` and registered in the Spark catalog.

Spark's overwrite mode deletes existing data before writing, so a job that fails midway would
leave neither the old rows nor the new. Instead, every write goes to a new folder and is committed
by a small metadata file written last. Existing data is never modified or deleted by a write.
"""

import logging
import time
import uuid
from bisect import bisect_left
from collections.abc import Callable, Collection, Mapping, Sequence
from dataclasses import dataclass, replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from logwarden.operators.frames import write_and_measure
from logwarden.sources import folders
from logwarden.sources.catalog import Catalog

logger = logging.getLogger(__name__)


class RowCountError(RuntimeError):
    """Raised when a table's row count does not match the number of rows written."""


@dataclass(frozen=True)
class Snapshot:
    """The complete state of a table at one version.

    Without ``keys``, ``row_count`` is the total across all ``paths``. With ``keys``, the first
    path is the base data with ``row_count`` rows, and the rest are deltas from later upserts.
    """

    paths: Sequence[str]
    schema: StructType
    row_count: int
    keys: Sequence[str]
    run_id: str | None
    notes: Mapping


class Warehouse:
    """Manage the tables under ``root``. Each table supports one writer at a time.

    ``run_id`` is recorded with every table written, so that a resumed run can detect completed
    steps. ``prefix`` is prepended to the layer names in the catalog, so that multiple
    warehouses can share one catalog.
    """

    def __init__(
        self,
        spark: SparkSession,
        root: str,
        run_id: str | None = None,
        prefix: str = "",
    ):
        self.spark = spark
        self.root = folders.qualify_path(spark, str(root))
        self.run_id = run_id
        self.catalog = Catalog(spark, self.root, prefix)
        self._listed: set[str] = set()

    def path(self, name: str) -> str:
        """Return the storage location of ``layer.table``."""
        layer, _, table = name.partition(".")
        if not (layer.isidentifier() and table.isidentifier()):
            raise ValueError(f"a table is named layer.table, not {name!r}")
        return f"{self.root}/{layer}/{table}"

    def read(self, name: str) -> DataFrame:
        """Read a table's current rows, regardless of its write mode."""
        if snapshot := self.snapshot(name):
            if snapshot.keys and len(snapshot.paths) > 1:
                return self.spark.sql(_build_latest_rows_sql(snapshot))
            return self.spark.read.schema(snapshot.schema).parquet(*snapshot.paths)
        if schema := folders.read_json(self.spark, f"{self.path(name)}/_schema.json"):
            df = self.spark.read.schema(StructType.fromJson(schema)).parquet(
                self.path(name)
            )
            return self._finished_loads_only(name, df) if "load" in df.columns else df
        raise LookupError(f"there is no table {name} in {self.root}")

    def replace(
        self,
        name: str,
        df: DataFrame,
        notes: Mapping | None = None,
        verify: bool = False,
    ) -> Snapshot:
        """Atomically overwrite a table with ``df``, which may be derived from the table itself.

        ``notes`` is JSON metadata committed together with the data. With ``verify``, the row
        count is validated before the commit, and a mismatch leaves the table unchanged.
        """
        path, row_count = self._write_new_folder(name, df)
        written_df = self.spark.read.schema(df.schema).parquet(path)
        if verify:
            _validate_row_count(name, written_df, row_count)
        snapshot = Snapshot(
            [path], written_df.schema, row_count, [], self.run_id, dict(notes or {})
        )
        self._make_current(name, snapshot)
        self.catalog.point_table(name, path, written_df.schema)
        logger.info("%s now holds %d rows", name, row_count)
        return snapshot

    def rewrite(
        self,
        name: str,
        file_names: Collection[str],
        transform: Callable[[DataFrame], DataFrame],
    ) -> None:
        """Apply a row-wise ``transform`` to only the given files of a replaced table."""
        current = self.snapshot(name)
        files = self.read(name).inputFiles()
        paths = (
            "/".join([self.path(name), *file.split("/")[-2:]]) for file in sorted(files)
        )
        active_paths, rewrite_paths = [], []
        for path in paths:
            (
                rewrite_paths if path.rpartition("/")[2] in file_names else active_paths
            ).append(path)
        if rewrite_paths:
            df = transform(
                self.spark.read.schema(current.schema).parquet(*rewrite_paths)
            )
            active_paths.append(self._write_new_folder(name, df)[0])
            self._make_current(
                name, replace(current, paths=active_paths, run_id=self.run_id)
            )
            self.register(name)

    def upsert(self, name: str, df: DataFrame, keys: Sequence[str]) -> None:
        """Upsert ``df``, which must have one row per key. Retrying the last upsert is idempotent.

        Rows are written as a delta, and the catalog view ``name`` selects the latest row per key
        (merge-on-read). A folder is compacted with newer ones only once their total size exceeds
        its own, so a row is rewritten O(log n) times and small batches never rewrite a large table.
        """
        current = self.snapshot(name)
        path, row_count = self._write_new_folder(name, df)
        paths = [*(current.paths if current else ()), path]
        sizes = [folders.size_in_bytes(self.spark, path) for path in paths]
        snapshot = Snapshot(paths, df.schema, row_count, list(keys), self.run_id, {})
        if compact_indices := [
            i for i, size in enumerate(sizes) if size < sum(sizes[i + 1 :])
        ]:
            merge_sql = _build_latest_rows_sql(
                replace(snapshot, paths=paths[compact_indices[0] :])
            )
            path, row_count = self._write_new_folder(name, self.spark.sql(merge_sql))
            paths = [*paths[: compact_indices[0]], path]
        row_count = current.row_count if len(paths) > 1 else row_count
        snapshot = replace(snapshot, paths=paths, row_count=row_count)
        self._make_current(name, snapshot)
        self.catalog.replace_view(name, _build_latest_rows_sql(snapshot))

    def append(
        self,
        name: str,
        df: DataFrame,
        load_id: int | str,
        partition_by: Sequence[str] = (),
    ) -> None:
        """Append ``df`` to a table. The rows are read back with their ``load_id``.

        Each load attempt writes to its own partitions and adds a commit marker on completion.
        Only the latest committed attempt is read, so retrying a load creates no duplicates. The
        table is registered as a catalog view once it has at least one row.
        """
        if not str(load_id).replace("-", "").replace("_", "").isalnum():
            raise ValueError(
                f"a load id has only letters, digits, '-' and '_', not {load_id!r}"
            )
        attempt_id = f"{load_id}@{time.time_ns()}"
        path = self.declare(name, df.schema, in_loads=True)
        load_df = df.withColumn("load", F.lit(attempt_id))
        load_df.write.mode("append").partitionBy(*partition_by, "load").parquet(path)
        commit_marker = {"load_id": str(load_id), "attempt": attempt_id}
        folders.create_json(
            self.spark, f"{self._receipts(name)}/{attempt_id}.json", commit_marker
        )
        if (
            name not in self._listed
            and self.spark.read.schema(load_df.schema).parquet(path).head()
        ):
            self.catalog.replace_view(name, self._finished_loads_sql(name, df.schema))
            self._listed.add(name)

    def declare(self, name: str, schema: StructType, in_loads: bool = False) -> str:
        """Initialize an append-only table so that it is readable while empty, and return its path.

        Set ``in_loads`` if it is written by :meth:`append` rather than by a streaming file sink.
        """
        if in_loads:
            schema = StructType([*schema]).add("load", "string")
            folders.make_folder(self.spark, self._receipts(name))
        if not folders.exists(self.spark, f"{self.path(name)}/_schema.json"):
            folders.create_json(
                self.spark, f"{self.path(name)}/_schema.json", schema.jsonValue()
            )
        return self.path(name)

    def loads(self, name: str) -> set[str]:
        """Return the IDs of a table's committed loads."""
        return {
            file.split("@")[0]
            for file in folders.list_children(self.spark, self._receipts(name))
        }

    def snapshot(self, name: str) -> Snapshot | None:
        """Return the current snapshot of a replaced or upserted table, or None if never written."""
        manifest = self.load_document(name)
        if manifest is None or "folders" not in manifest:
            return None
        paths = [f"{self.path(name)}/{folder}" for folder in manifest.pop("folders")]
        return Snapshot(paths, StructType.fromJson(manifest.pop("schema")), **manifest)

    def written_in_this_run(self, name: str) -> bool:
        """Return whether the table's current snapshot has this warehouse's ``run_id``."""
        snapshot = self.snapshot(name) if self.run_id is not None else None
        return snapshot is not None and snapshot.run_id == self.run_id

    def verify(self, name: str) -> None:
        """Raise :class:`RowCountError` if a replaced table's row count changed since its commit."""
        _validate_row_count(name, self.read(name), self.snapshot(name).row_count)

    def register(self, name: str) -> str:
        """Register a replaced table in this session's catalog and return its catalog name."""
        snapshot = self.snapshot(name)
        if snapshot is None:
            raise LookupError(f"there is no table {name} in {self.root}")
        rel_paths = self._parts(name, snapshot)
        location = (
            rel_paths[0] if len(rel_paths) == 1 else "{" + ",".join(rel_paths) + "}"
        )
        return self.catalog.point_table(
            name, f"{self.path(name)}/{location}", snapshot.schema
        )

    def superseded(self, name: str) -> list[str]:
        """Return the folders of superseded snapshots, for cleanup under a retention policy."""
        snapshot = self.snapshot(name)
        if snapshot is None:
            return []
        referenced = {
            rel_path.partition("/")[0] for rel_path in self._parts(name, snapshot)
        }
        unreferenced = (
            set(folders.list_children(self.spark, self.path(name))) - referenced
        )
        stale_folders = (
            folder for folder in unreferenced if "v" < folder < max(referenced)
        )
        return sorted(f"{self.path(name)}/{folder}" for folder in stale_folders)

    def save_document(self, name: str, content: Mapping) -> None:
        """Save a JSON document, such as a fitted model, as the next version of ``name``."""
        folders.create_json(
            self.spark, self._version_file(name, self._version(name) + 1), content
        )

    def load_document(self, name: str) -> dict | None:
        """Load the latest version of a document, or return None if it does not exist."""
        return folders.read_json(
            self.spark, self._version_file(name, self._version(name))
        )

    def _version_file(self, name: str, version: int) -> str:
        return f"{self.path(name)}/_versions/{version}.json"

    def _version(self, name: str) -> int:
        """Find the latest version (or 0) by exponential search; streams create too many to list."""

        def is_missing(version: int) -> bool:
            return not folders.exists(self.spark, self._version_file(name, version))

        upper_bound = 1
        while not is_missing(upper_bound):
            upper_bound *= 2
        return bisect_left(
            range(1, upper_bound), True, lo=upper_bound // 2, key=is_missing
        )

    def _write_new_folder(self, name: str, df: DataFrame) -> tuple[str, int]:
        path = f"{self.path(name)}/v{self._version(name) + 1:09}-{uuid.uuid4().hex[:8]}"
        return path, write_and_measure(df, path, row_count=F.count("*"))["row_count"]

    def _make_current(self, name: str, snapshot: Snapshot) -> None:
        manifest = vars(snapshot) | {"schema": snapshot.schema.jsonValue()}
        del manifest["paths"]
        self.save_document(name, manifest | {"folders": self._parts(name, snapshot)})

    def _parts(self, name: str, snapshot: Snapshot) -> list[str]:
        return [path.removeprefix(f"{self.path(name)}/") for path in snapshot.paths]

    def _receipts(self, name: str) -> str:
        return f"{self.path(name)}.receipts"

    def _finished_loads_only(self, name: str, df: DataFrame) -> DataFrame:
        markers = self.spark.read.json(
            self._receipts(name), "load_id string, attempt string"
        )
        latest_attempts = markers.groupBy("load_id").agg(F.max("attempt").alias("load"))
        return df.join(latest_attempts, "load").drop("load")

    def _finished_loads_sql(self, name: str, schema: StructType) -> str:
        columns = ", ".join(
            f"{f.name}::{f.dataType.simpleString()} {f.name}" for f in schema
        )
        markers = f"json.`{self._receipts(name)}`"
        latest_attempts = (
            f"SELECT load_id, max(attempt) AS load FROM {markers} GROUP BY load_id"
        )
        from_clause = (
            f"parquet.`{self.path(name)}` JOIN ({latest_attempts}) USING (load)"
        )
        return f"SELECT {columns}, load_id FROM {from_clause}"


def _validate_row_count(name: str, df: DataFrame, expected_count: int) -> None:
    if (actual_count := df.count()) != expected_count:
        raise RowCountError(
            f"{name}: wrote {expected_count} rows, found {actual_count}"
        )


def _build_latest_rows_sql(snapshot: Snapshot) -> str:
    """Build SQL for the latest row per key. Only deltas are sorted; the base is anti-joined."""
    columns = ", ".join(snapshot.schema.names)
    base, *deltas = (f"parquet.`{path}`" for path in snapshot.paths)
    if not deltas:
        return f"SELECT {columns} FROM {base}"
    deltas_sql = " UNION ALL ".join(
        f"SELECT {columns}, {version} AS _version FROM {delta}"
        for version, delta in enumerate(deltas)
    )
    row_num = f"row_number() OVER (PARTITION BY {', '.join(snapshot.keys)} ORDER BY _version DESC)"
    join_condition = " AND ".join(
        f"copied.{key} <=> newer.{key}" for key in snapshot.keys
    )
    return (
        f"SELECT {columns} FROM {base} copied ANTI JOIN ({deltas_sql}) newer ON {join_condition}"
        f" UNION ALL SELECT {columns} FROM (SELECT *, {row_num} _age FROM ({deltas_sql})) WHERE _age = 1"
    )
